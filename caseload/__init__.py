"""Load, validate and analyse severe respiratory illness notifications on Apache Spark."""

__version__ = "0.1.0"
