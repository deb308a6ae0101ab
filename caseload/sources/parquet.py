"""Parquet readers for raw exports, streaming file sources and tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caseload.operators.columns import lowercase_columns
from caseload.sources.files import Location
from caseload.sources.table import Table


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Lazily read a Parquet file, directory or glob, using the schema stored in its files."""
    return Location(spark, path).scan()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the table at `path`. Raise if it is only partially written."""
    return Table(spark, path).read()


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw export and lowercase its column names, as all jobs expect."""
    return lowercase_columns(scan_parquet(spark, path))


def stream_files(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, with lowercase column names.

    Each micro-batch is limited to `max_files` files, or to 256 GB by default, so that a backlog is
    processed in checkpointed increments. If `path` is a single file, only that file is streamed.
    """
    location = Location(spark, path)
    parent_dir, _, name = location.uri.rpartition("/")
    # The file source only accepts directories and globs; braces turn a file name into a glob.
    pattern = f"{parent_dir}/{{{name}}}" if location.is_file() else location.uri
    limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": 256 << 30}
    )
    # By default Spark silently skips files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(schema).options(maxFileAge="36500d", **limit)
    return lowercase_columns(reader.parquet(pattern))
