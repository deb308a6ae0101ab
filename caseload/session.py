"""SparkSession configuration tuned for wide, skewed case tables."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Concurrent writers avoid a sort when writing few partitions, such as by year or verdict.
PARTITIONED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile methods over 8,000 bytes, which whole-stage codegen produces
    # for projections over dozens of columns. Above this limit Spark splits the code instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A single job on a wide table generates more classes than the default cache size of 100, so a
    # streaming query would recompile its code for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Halves the shuffle size of full records, the bottleneck of large loads, for 10% more CPU.
    "spark.io.compression.codec": "zstd",
    "spark.sql.parquet.compression.codec": "zstd",
    **PARTITIONED_WRITE_SETTINGS,
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "caseload",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the `spark-submit` value is used."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
