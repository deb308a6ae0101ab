"""Registry of the named queries that the CLI can list and run against a data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "plans.loading",
    "plans.quality",
    "plans.reports",
    "plans.models",
    "plans.linkage",
    "streaming",
    "plans.steps",
)


def all_queries() -> dict[str, Query]:
    """Discover the public `(spark, data_dir)` functions in each package's `queries` module."""
    queries = {}
    for package in _QUERY_PACKAGES:
        module = import_module(f"caseload.{package}.queries")
        for name, function in vars(module).items():
            if inspect.isfunction(function) and not name.startswith("_"):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    queries[name] = function
    return queries
