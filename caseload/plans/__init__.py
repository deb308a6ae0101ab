"""Batch jobs on case notifications, built from the operators.

Jobs take DataFrames, or tables and paths if they write output. In each package, `queries` binds
the jobs to the tables of a data folder as functions of `(spark, data_dir)`, and `sql/` holds DuckDB
reference queries that the tests compare the results against.
"""
