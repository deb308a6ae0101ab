"""Read exports and feeds, and write tables, on any file system that Spark supports."""
