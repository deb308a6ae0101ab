"""Tables stored as plain Parquet, readable by any tool at the table's path.

Overwrites use Spark's dynamic partition overwrite, which stages the new files and swaps them in on
job commit. As a result, rows are encoded only once, a query may read the table it overwrites, and a
failed job leaves the old table intact with no leftover files. The swap renames files and is not
atomic: a table supports one writer at a time, and a writer interrupted mid-swap must be rerun.
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseload.errors import TableNotFoundError, UnsafeTargetError
from caseload.functions.sqltext import literal
from caseload.operators.columns import select_columns
from caseload.session import PARTITIONED_WRITE_SETTINGS, defaults
from caseload.sources import scratch
from caseload.sources.files import Location

# Prefix of the internal columns used by writers, which `read` drops.
INTERNAL_PREFIX = "caseload_"

_PARTITION_SPEC_FILE = "_division.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_UNPARTITIONED = f"{INTERNAL_PREFIX}whole"
# Entries expected in a Parquet table directory. One containing anything else is never overwritten.
_TABLE_FILE_PATTERNS = (
    "*[0-9]*.parquet",
    "part-*",
    "*=*",
    "_SUCCESS",
    "_metadata",
    "_common_metadata",
    "_temporary",
    ".spark-staging-*",
    ".*.crc",
    _PARTITION_SPEC_FILE,
)


@dataclass(frozen=True)
class PartitionSpec:
    """A table's partition column, plus metadata that cannot be inferred from directory names.

    Attributes:
        buckets: Number of hash buckets, if the partition column is a hash.
        key: The column that is hashed.
        folders: Partition directories after the last completed write, used to detect missing ones.
    """

    column: str
    schema: dict
    buckets: int | None = None
    key: str | None = None
    folders: Sequence[str] = ()


class Table:
    """A table at a path: a Parquet file or a directory of Parquet files, written by any tool."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)

    @classmethod
    def in_scratch(cls, spark: SparkSession, label: str) -> "Table":
        """Return a new table in scratch storage, which lasts until the application ends."""
        return cls(spark, scratch.new_scratch_path(spark, label))

    def companion(self, name: str) -> "Table":
        """Return an internal companion table, in a subdirectory that readers of this table skip."""
        return Table(self.spark, f"{self.location}/_{name}")

    def exists(self) -> bool:
        """Return whether the path contains anything that a reader would treat as data."""
        return self.location.is_file() or self.location.count("[^_.]*") > 0

    def division(self) -> PartitionSpec | None:
        """Return the partition spec, or None if this library did not partition the table."""
        if not self.location.has(_PARTITION_SPEC_FILE):
            return None
        return PartitionSpec(
            **json.loads(self.location.read_text(_PARTITION_SPEC_FILE))
        )

    def lost(self) -> list[str]:
        """Return the missing partitions, e.g. after a writer was interrupted mid-swap."""
        spec = self.division()
        return sorted(set(spec.folders) - set(self._folders())) if spec else []

    def read(self) -> DataFrame:
        """Read the table without internal columns. Raises if it is known to be incomplete."""
        if missing := self.lost():
            raise TableNotFoundError(
                f"there is no whole table at {self.location}: {missing} are lost"
            )
        df = self.read_state()
        return df.drop(
            *(name for name in df.columns if name.startswith(INTERNAL_PREFIX))
        )

    def read_state(self) -> DataFrame:
        """Read the table with its internal columns, without checking for missing partitions."""
        if self.location.has("_temporary"):
            raise TableNotFoundError(
                f"there is no whole table at {self.location}: a job is writing it, or was stopped"
                " and must be run again"
            )
        if spec := self.division():
            schema = StructType.fromJson(spec.schema)
            return select_columns(
                self.spark.read.schema(schema).parquet(self.location.uri), schema.names
            )
        return self.location.scan()

    def size(self) -> int:
        """Return the table's storage size in bytes."""
        return self.location.size()

    def create(self, spec: PartitionSpec) -> None:
        """Create an empty partitioned table, to be populated by `replace_partitions`."""
        if self.exists():
            raise UnsafeTargetError(
                f"{self.location} holds other data; use a new target"
            )
        self._record(spec)

    def replace(
        self, df: DataFrame, partition_by: str | PartitionSpec | None = None
    ) -> None:
        """Create the table, or overwrite all of its data and its schema. `df` may read the table.

        The data is written once, unless an existing table is partitioned by a new column.
        """
        spec = partition_by
        if isinstance(partition_by, str):
            spec = PartitionSpec(partition_by, df.schema.jsonValue())
        if (
            spec
            and (stored_spec := self.division())
            and stored_spec.column == spec.column
        ):
            self._swap_partitions(df, self._folders(), spec)
        elif not self._holds_table():
            self._write(df, spec)
        elif spec:
            self._divide_anew(df, spec)
        else:
            self._swap_whole(df)

    def replace_partitions(self, df: DataFrame, values: Iterable[object]) -> None:
        """Overwrite the partitions with the given date or numeric `values` with `df`.

        All rows of `df` must belong to those partitions. Other partitions' files are untouched,
        and `df` may read the table. A partition that becomes empty is left with one empty file.
        """
        spec = self.division()
        names = (_NULL_PARTITION if value is None else value for value in values)
        self._swap_partitions(df, [f"{spec.column}={name}" for name in names], spec)

    def _swap_partitions(
        self, df: DataFrame, folders: list[str], spec: PartitionSpec
    ) -> None:
        old_files = {
            folder: self.location.last_name(f"{folder}/part-*") for folder in folders
        }
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        with defaults(df.sparkSession, PARTITIONED_WRITE_SETTINGS):
            writer.parquet(self.location.uri, partitionBy=spec.column)
        stale_folders = [
            f
            for f, file in old_files.items()
            if file and self.location.has(f"{f}/{file}")
        ]
        # Even an empty table needs one file, so that readers can infer its schema.
        for folder in stale_folders if self.exists() else folders[:1]:
            empty_df = df.drop(spec.column).limit(0)
            empty_df.write.mode("overwrite").parquet(f"{self.location}/{folder}")
        self._record(spec)

    def _swap_whole(self, df: DataFrame) -> None:
        """Overwrite the directory as the only partition of a temporary catalog table.

        Spark swaps files on commit only for partitions. A plain overwrite deletes the data first.
        """
        table_name = f"{INTERNAL_PREFIX}{uuid.uuid4().hex}"
        staging = self._beside(table_name).location
        df = df.withColumn(_UNPARTITIONED, F.lit(1))
        old_file = self.location.last_name("*")
        try:
            options = {"path": staging.uri, "partitionOverwriteMode": "dynamic"}
            df.limit(0).write.saveAsTable(
                table_name, "parquet", partitionBy=_UNPARTITIONED, **options
            )
            partition_clause = f"PARTITION ({_UNPARTITIONED} = 1) LOCATION {literal(self.location.uri)}"
            df.sparkSession.sql(f"ALTER TABLE {table_name} ADD {partition_clause}")
            with defaults(df.sparkSession, PARTITIONED_WRITE_SETTINGS):
                df.write.insertInto(table_name, overwrite=True)
        finally:
            df.sparkSession.sql(f"DROP TABLE IF EXISTS {table_name}")
            staging.discard_own()
        if self.location.is_file() or (old_file and self.location.has(old_file)):
            # The job produced no rows, so there was no file to swap in.
            self._write(df.drop(_UNPARTITIONED).limit(0), None)
        self.spark.catalog.refreshByPath(self.location.uri)

    def _divide_anew(self, df: DataFrame, spec: PartitionSpec) -> None:
        """Change the partitioning by writing a staging copy, then overwriting the table from it.

        If the second write fails, the copy remains at `_<name>.staged`. At most one copy exists.
        """
        staging_table = self._beside("staged")
        staging_table._write(df, spec)
        self._write(staging_table.read_state(), spec)
        staging_table.location.discard_own()

    def _beside(self, suffix: str) -> "Table":
        parent_dir, _, name = self.location.uri.rpartition("/")
        return Table(self.spark, f"{parent_dir}/_{name}.{suffix}")

    def _folders(self) -> list[str]:
        return self.location.names("*=*")

    def _holds_table(self) -> bool:
        """Return whether there is a table to overwrite. Raises if the path has unrelated files."""
        if self.location.is_file():
            has_unrelated_files = not self.location.uri.endswith(".parquet")
            entry_count = 1
        else:
            entry_count = self.location.count("*")
            has_unrelated_files = entry_count > self.location.count(
                f"{{{','.join(_TABLE_FILE_PATTERNS)}}}"
            )
        if has_unrelated_files:
            raise UnsafeTargetError(
                f"{self.location} holds files that are not a Parquet table"
            )
        return entry_count > 0

    def _write(self, df: DataFrame, spec: PartitionSpec | None) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        with defaults(df.sparkSession, PARTITIONED_WRITE_SETTINGS):
            writer.parquet(self.location.uri, partitionBy=spec and spec.column)
        if spec:
            self._record(spec)

    def _record(self, spec: PartitionSpec) -> None:
        spec = replace(spec, folders=self._folders())
        if spec != self.division():
            self.location.write_text(_PARTITION_SPEC_FILE, json.dumps(asdict(spec)))


def overwrite_table(
    df: DataFrame, target: str, partition_by: str | None = None
) -> DataFrame:
    """Create or overwrite the table at `target` with `df`, and read it back."""
    table = Table(df.sparkSession, target)
    table.replace(df, partition_by)
    return table.read()
