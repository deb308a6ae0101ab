"""Batch merge of change feed messages into the case table.

The latest message for a case overwrites any existing rows with its key, so batches must be applied
in edit order. For out-of-order feeds, see `caseload.streaming`.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.errors import UnsafeTargetError
from caseload.functions import text
from caseload.functions.dates import month_start
from caseload.functions.sqltext import is_in
from caseload.operators import skew
from caseload.operators.columns import conform_to_schema, require_columns
from caseload.operators.rows import union_all
from caseload.plans.loading import messages
from caseload.plans.loading.messages import KEY
from caseload.sources import buckets, scratch
from caseload.sources.table import Table

log = logging.getLogger(__name__)

MONTH_COLUMN = "onset_month"

# Batches with at most this many keys are broadcast, which skips hot key detection on the table.
_MAX_BROADCAST_KEYS = 100_000


@dataclass(frozen=True)
class MergeCounts:
    """Counts of rows removed, rows added, and messages ignored because they have no key."""

    removed: int
    added: int
    ignored: int


class _ChangeSet:
    """The rows that a batch of messages deletes from and inserts into one table."""

    def __init__(self, target_df: DataFrame, revisions: DataFrame):
        require_columns(target_df, [KEY], "applying revisions")
        # Materialise the batch so Spark knows its size: a small batch is broadcast to avoid
        # shuffling the table, while a large one falls back to a shuffle join.
        latest_df = messages.latest(revisions)
        self.latest, self._numbers = scratch.materialize_with_count(latest_df, "latest")

    def removed(self, target_df: DataFrame) -> DataFrame:
        return self._join(target_df, "semi")

    def added(self) -> DataFrame:
        return self.latest.filter(messages.is_admitted_upsert())

    def applied(self, target_df: DataFrame, added_df: DataFrame) -> DataFrame:
        """Union the unaffected rows with the added rows, conformed to the target schema."""
        return union_all(
            conform_to_schema(df, target_df.schema)
            for df in (self._join(target_df, "anti"), added_df)
        )

    def _join(self, target_df: DataFrame, how: str) -> DataFrame:
        keys_df = self.latest.select(KEY)
        if self._numbers <= _MAX_BROADCAST_KEYS:
            return target_df.join(F.broadcast(keys_df), KEY, how)
        salt_columns = [
            name
            for name in ("src_seq", "rev_id", "dt_nasc")
            if name in target_df.columns
        ]
        return skew.join(target_df, keys_df, [KEY], how, salt_columns)


def _with_rev_id(cases: DataFrame) -> DataFrame:
    if "rev_id" in cases.columns:
        return cases
    return cases.withColumn("rev_id", F.lit(None).cast("bigint"))


def write_bucketed_by_key(cases: DataFrame, table: Table, size_bytes: int = 0) -> None:
    """Overwrite the table with `cases`, hash-bucketed by key with a size-based bucket count."""
    require_columns(cases, [KEY], "applying revisions")
    buckets.store(table, _with_rev_id(cases), KEY, size_bytes)


def upsert_revisions(table: Table, revisions: DataFrame) -> MergeCounts:
    """Insert, update and delete cases by key. The merge is idempotent.

    Only buckets containing a key from the batch are read and rewritten, and their rows are not
    shuffled unless the batch has too many keys to broadcast (about a million). An unpartitioned
    table is first bucketed with `write_bucketed_by_key`, which is a one-time full rewrite.
    """
    if table.division() is None:
        write_bucketed_by_key(table.read(), table, table.size())
    if is_partitioned_by_month(table):
        raise UnsafeTargetError(
            f"{table.location} is divided; use replace_touched_months"
        )
    target_df = table.read()
    changes = _ChangeSet(target_df, revisions)
    batch = buckets.KeyBatch(table, changes.latest.select(KEY))
    ignored_df = revisions.filter(text.is_blank(KEY))
    counts_df = _count_rows_by_key(
        [], removed=batch.stored(), added=changes.added(), ignored=ignored_df
    )
    counts = MergeCounts(**counts_df.first().asDict())
    batch.replace_by(conform_to_schema(changes.added(), target_df.schema))
    log.info("Revised %d buckets of %s: %s", len(batch.touched), table.location, counts)
    return counts


def _with_month(cases: DataFrame) -> DataFrame:
    return cases.withColumn(MONTH_COLUMN, month_start("dt_sin_pri"))


def _rebalance_by_month(cases: DataFrame) -> DataFrame:
    """Rebalance by month to avoid small files; unlike `repartition`, this splits skewed months."""
    return cases.hint("rebalance", MONTH_COLUMN)


def write_partitioned_by_month(cases: DataFrame, table: Table) -> None:
    """Overwrite the table with `cases`, partitioned by onset month. Nulls share one partition."""
    table.replace(
        _rebalance_by_month(_with_month(_with_rev_id(cases))), partition_by=MONTH_COLUMN
    )


def is_partitioned_by_month(table: Table) -> bool:
    """Return whether the table is partitioned as by `write_partitioned_by_month`."""
    return (
        partitioning := table.division()
    ) is not None and partitioning.column == MONTH_COLUMN


def replace_touched_months(table: Table, revisions: DataFrame) -> DataFrame:
    """Apply revisions to a month-partitioned table, overwriting only the affected partitions.

    The table must have been written by `write_partitioned_by_month`. Returns one row per month with
    `rows_before`, `removed`, `added`, `rows_after` (read back from the table) and a `rewritten`
    flag. To recover from an interrupted run, reapply the same revisions.
    """
    target_df = table.read()
    if not is_partitioned_by_month(table):
        raise UnsafeTargetError(f"{table.location} is not divided by {MONTH_COLUMN}")
    changes = _ChangeSet(target_df, revisions)
    added_df = _with_month(changes.added())
    change_counts = scratch.checkpoint(
        _count_rows_by_key(
            [MONTH_COLUMN],
            rows_before=target_df,
            removed=changes.removed(target_df),
            added=added_df,
        )
    )

    changed_months_df = change_counts.filter("removed + added > 0")
    months = [
        row[0]
        for row in changed_months_df.selectExpr(f"string({MONTH_COLUMN})").collect()
    ]
    if months:
        partition_filter = is_in(
            f"coalesce(string({MONTH_COLUMN}), '')", [month or "" for month in months]
        )
        table.replace_partitions(
            _rebalance_by_month(
                changes.applied(target_df.filter(partition_filter), added_df)
            ),
            months,
        )
    log.info("Rewrote %d months of %s", len(months), table.location)

    final_counts = _count_rows_by_key([MONTH_COLUMN], rows_after=table.read())
    count_columns = ("rows_before", "removed", "added", "rows_after")
    return (
        union_all([final_counts, change_counts], fill_missing=True)
        .groupBy(MONTH_COLUMN)
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns))
        .withColumn("rewritten", F.expr("removed + added > 0"))
    )


def _count_rows_by_key(keys: list[str], **dfs: DataFrame) -> DataFrame:
    """Count rows grouped by `keys`, with one count column per named DataFrame."""
    labelled_dfs = (
        df.select(*keys, F.lit(name).alias("frame")) for name, df in dfs.items()
    )
    count_exprs = (F.count_if(F.col("frame") == name).alias(name) for name in dfs)
    return union_all(labelled_dfs).groupBy(*keys).agg(*count_exprs)
