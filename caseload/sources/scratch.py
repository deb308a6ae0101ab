"""Scratch storage in the shared directory configured by `spark.checkpoint.dir`.

Intermediate results go to shared storage rather than executors, so they survive executor loss.
Each application creates its own scratch directory, which is deleted when the application ends.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from caseload.errors import CaseloadError
from caseload.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_NARROW_ROWS_PER_FILE = 100_000
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# By default Parquet first checks its buffer size after 100 rows, too late for very large rows.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.page.size.row.check.min": "1"}

_workspaces: dict[str, str] = {}
_scoped_paths: ContextVar[list[str] | None] = ContextVar("scoped_paths", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise CaseloadError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def has_workspace(spark: SparkSession) -> bool:
    """Return whether scratch storage is available, for steps that use it only to reduce cost."""
    try:
        _get_scratch_root(spark)
    except CaseloadError:
        return False
    return True


def _get_workspace(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _workspaces:
        _workspaces[app_id] = Location(spark, _get_scratch_root(spark)).make_transient(
            "caseload"
        )
    return _workspaces[app_id]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in the scratch directory."""
    path = f"{_get_workspace(spark)}/{label}-{uuid.uuid4().hex}"
    if (scoped_paths := _scoped_paths.get()) is not None:
        scoped_paths.append(path)
    return path


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch paths created in the block on exit, e.g. after a micro-batch."""
    created_paths: list[str] = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in created_paths:
            Location(spark, path).discard_own()


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a write's shuffle files on completion, not at a later GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(df: DataFrame, label: str, from_rows: int | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, to truncate lineage or reuse the result.

    Downstream steps get column pruning, and Spark plans their joins from the actual size. For a
    cheap step over narrow rows, pass a known upper bound on the row count as `from_rows`: the
    output is then coalesced to as many files as needed, instead of one per shuffle partition.
    """
    spark = df.sparkSession
    if from_rows is not None:
        df = df.coalesce(1 + from_rows // _NARROW_ROWS_PER_FILE)
    path = new_scratch_path(spark, label)
    with _eager_shuffle_cleanup(spark):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, label: str, key: str) -> DataFrame:
    """Materialize a DataFrame bucketed by `key`, so joins and aggregations on it avoid a shuffle.

    Each task writes one file per bucket it has rows for, so this works best when each task holds
    only a few distinct keys. The number of buckets equals the number of shuffle partitions.
    """
    spark = df.sparkSession
    table_name = f"caseload_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key)
    try:
        writer.saveAsTable(
            table_name,
            "parquet",
            path=new_scratch_path(spark, label),
            **_PARQUET_OPTIONS,
        )
        return spark.table(table_name)
    finally:
        # The DataFrame retains the file list and bucket spec, so the catalog entry is not needed.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def materialize_with_count(
    df: DataFrame, label: str, from_rows: int | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count. Counting reads no columns."""
    # An Observation would save this job, but in Spark 4.1 a session that has used one can no longer
    # be serialised, and so cannot apply a freshly fitted ML model.
    materialized_df = materialize(df, label, from_rows)
    return materialized_df, materialized_df.count()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, preserving row order. Cheaper than `materialize` for small data."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_workspace(df.sparkSession))
    return df.checkpoint()
