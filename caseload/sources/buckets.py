"""Upsert and delete by key in a Parquet table that is partitioned by a hash of the key.

A batch rewrites only the buckets that contain its keys. Existing rows are already bucketed and go
straight from the scan to the writer, so only the new rows are shuffled. Applying a batch is
idempotent. Other tools can read the table as plain Parquet with an extra `caseload_bucket` column.
"""

from collections import Counter
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.errors import UnsafeTargetError
from caseload.functions.sqltext import quote
from caseload.operators import sieve, skew
from caseload.operators.columns import conform_to_schema
from caseload.session import defaults
from caseload.sources.table import INTERNAL_PREFIX, PartitionSpec, Table

BUCKET_COLUMN = f"{INTERNAL_PREFIX}bucket"
BUCKETS_SETTING = "spark.caseload.buckets"

_TARGET_BUCKET_BYTES = 256 << 20
_FEWEST_BUCKETS, _MOST_BUCKETS = 8, 1 << 16
# Broadcast keys up to this size, including per-key overhead. Larger key sets use a Bloom filter.
_MOST_BROADCAST_BYTES = 64 << 20
_KEY_OVERHEAD = 48
# Each batch adds a file to a bucket. At this file count, the bucket's small files are compacted.
_CROWDED_FILES, _SMALL_FILE_BYTES = 12, 32 << 20
# Avoid packing files from many buckets into one task, which would force a sort before the write.
_BUCKET_SCAN_SETTINGS = {"spark.sql.files.openCostInBytes": "48m"}


def _with_bucket(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    return rows.withColumn(
        BUCKET_COLUMN, F.pmod(F.xxhash64(quote(key)), F.lit(buckets)).cast("int")
    )


def in_buckets(buckets: Iterable[int], column: str = BUCKET_COLUMN) -> Column:
    """Return a predicate matching rows in `buckets`, which may be a large or empty collection."""
    return F.expr(f"{column} IN ({', '.join(map(str, buckets)) or -1})")


def store(table: Table, rows: DataFrame, key: str, size_bytes: int = 0) -> None:
    """Overwrite a table with `rows`, deriving the bucket count from `size_bytes`."""
    buckets = min(
        max(size_bytes // _TARGET_BUCKET_BYTES, _FEWEST_BUCKETS), _MOST_BUCKETS
    )
    rows = _with_bucket(rows, key, buckets).hint("rebalance", BUCKET_COLUMN)
    table.replace(
        rows, PartitionSpec(BUCKET_COLUMN, rows.schema.jsonValue(), buckets, key)
    )


def create_table_if_missing(table: Table, rows: DataFrame, key: str) -> None:
    """Create an empty bucketed table with the schema of `rows` if it does not exist.

    The final size is unknown, so the bucket count comes from `spark.caseload.buckets`. It defaults
    to the number of shuffle partitions, like a streaming state store.
    """
    if table.division() is None:
        conf = table.spark.conf
        buckets = int(
            conf.get(BUCKETS_SETTING, conf.get("spark.sql.shuffle.partitions"))
        )
        schema = _with_bucket(rows, key, buckets).schema
        table.create(PartitionSpec(BUCKET_COLUMN, schema.jsonValue(), buckets, key))


def overwrite_report(table: Table, report: DataFrame) -> None:
    """Overwrite a small report as one bucket, preserving other files its writer stores there."""
    report = report.repartition(1).withColumn(BUCKET_COLUMN, F.lit(0))
    if table.division() is None:
        table.create(PartitionSpec(BUCKET_COLUMN, report.schema.jsonValue(), buckets=1))
    elif table.division().buckets != 1 or table.division().key:
        raise UnsafeTargetError(f"{table.location} holds other data; use a new target")
    table.replace_partitions(report, [0])


class KeyBatch:
    """A batch of keys to look up or replace in a bucketed table.

    `keys` must have a single column with no nulls. It is evaluated several times.

    Attributes:
        touched: Sorted IDs of the buckets that the keys hash to.
    """

    def __init__(self, table: Table, keys: DataFrame):
        self._table, self._keys, (self._key,) = table, keys, keys.columns
        self._division = table.division()
        if self._division.column != BUCKET_COLUMN or self._division.key not in (
            self._key,
            None,
        ):
            raise UnsafeTargetError(
                f"{table.location} is divided, but not by {self._key}"
            )
        key_bytes = F.sum(F.octet_length(quote(self._key)) + _KEY_OVERHEAD)
        bytes_by_bucket = dict(
            self._placed(keys).groupBy(BUCKET_COLUMN).agg(key_bytes).collect()
        )
        self.touched = sorted(bytes_by_bucket)
        self._bytes = sum(bytes_by_bucket.values())

    def stored(self) -> DataFrame:
        """Return the existing table rows that match the batch's keys."""
        return self._join(self._in_touched(self._table.read_state()), "semi").drop(
            BUCKET_COLUMN
        )

    def replace_by(self, added: DataFrame) -> None:
        """Delete all rows matching the batch's keys and insert `added`.

        Every key in `added` must be in the batch. Columns missing from `added` are set to null.
        New columns are added to the table schema, which requires a full rewrite.
        """
        stored, added = self._table.read_state(), self._placed(added)
        types = dict(stored.dtypes)
        if mismatched := [
            name for name, dtype in added.dtypes if types.get(name, dtype) != dtype
        ]:
            raise UnsafeTargetError(
                f"columns are stored with another type: {', '.join(mismatched)}"
            )
        if not types.keys() >= set(added.columns):
            rows = self._join(stored, "anti").unionByName(
                added.hint("rebalance", BUCKET_COLUMN), True
            )
            self._table.replace(
                rows, replace(self._division, schema=rows.schema.jsonValue())
            )
        elif not self._table.exists():
            self._table.replace_partitions(added.hint("rebalance", BUCKET_COLUMN), [0])
        elif self.touched:
            with defaults(stored.sparkSession, _BUCKET_SCAN_SETTINGS):
                self._table.replace_partitions(
                    self._rewritten(stored, added), self.touched
                )

    def _rewritten(self, stored: DataFrame, added: DataFrame) -> DataFrame:
        stored, added = self._in_touched(stored), conform_to_schema(
            added, stored.schema
        )
        file_counts = Counter(
            int(uri.split("/")[-2].partition("=")[2]) for uri in stored.inputFiles()
        )
        if to_compact := [
            bucket for bucket in self.touched if file_counts[bucket] >= _CROWDED_FILES
        ]:
            is_small = in_buckets(to_compact) & (
                F.col("_metadata.file_size") < _SMALL_FILE_BYTES
            )
            added = added.unionByName(self._join(stored.filter(is_small), "anti"))
            stored = stored.filter(~is_small)
        if self._bytes > _MOST_BROADCAST_BYTES:
            candidates, unmatched = sieve.split_by_bloom_filter(
                stored, [self._key], self._keys
            )
            added = added.unionByName(self._join(candidates, "anti"))
        else:
            unmatched = self._join(stored, "anti")
        return unmatched.unionByName(added.hint("rebalance", BUCKET_COLUMN))

    def _placed(self, rows: DataFrame) -> DataFrame:
        return _with_bucket(rows, self._key, self._division.buckets)

    def _in_touched(self, stored: DataFrame) -> DataFrame:
        return stored.filter(in_buckets(self.touched))

    def _join(self, stored: DataFrame, how: str) -> DataFrame:
        if self._bytes <= _MOST_BROADCAST_BYTES:
            joined = stored.join(F.broadcast(self._keys), self._key, how)
        else:
            keys = self._keys.hint("merge")
            joined = skew.join(
                stored, keys, [self._key], how, [*map(quote, stored.columns)]
            )
        return joined.select(*map(quote, stored.columns))


def upsert(table: Table, keys: DataFrame, added: DataFrame) -> list[int]:
    """Replace the rows matching `keys` with `added` and return the affected bucket IDs.

    The table is created if it does not exist.
    """
    create_table_if_missing(table, added, *keys.columns)
    batch = KeyBatch(table, keys)
    batch.replace_by(added)
    return batch.touched
