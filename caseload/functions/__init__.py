"""Row-level expressions built entirely from Spark's built-in functions.

`sqltext`, `parsing` and `text` take and return Spark SQL strings. They are applied to hundreds of
columns at a time, and sending one string per column to the JVM is ten times faster than building
the same expression trees from `Column` calls. The other modules work with `Column` objects.
"""
