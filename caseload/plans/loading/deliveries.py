"""Incremental load of an export split into deliveries, with the same result as a full load.

A non-admitted record can be the first for its key, and must then suppress later duplicates whenever
they arrive. Each delivery's deduplicated records, admitted or not, are therefore stored in their
own subdirectory of the table. Only their keys and positions are reread, unless a bucket is missing
from the table and has to be rebuilt from them.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.sqltext import quote
from caseload.layout import NOTIFICATIONS, Layout
from caseload.operators import sieve
from caseload.operators.columns import require_columns
from caseload.operators.convert import normalize_strings
from caseload.operators.rows import dedup_by_key, filter_flag, union_all
from caseload.plans.loading.cleaning import (
    validate_export,
    convert_types,
    find_first_positions,
    deduplicate_records,
)
from caseload.sources import buckets, scratch
from caseload.sources.table import INTERNAL_PREFIX, Table

log = logging.getLogger(__name__)

# The unnormalised key used for deduplication. Null is a valid key, so it is mapped to a sentinel.
RAW_KEY = f"{INTERNAL_PREFIX}raw_key"

_DELIVERIES, _DONE = "deliveries", ".done"


def with_raw_key(raw_df: DataFrame, layout: Layout = NOTIFICATIONS) -> DataFrame:
    """Add the `RAW_KEY` column to a raw delivery. Raises if required columns are missing."""
    raw_df = require_columns(
        validate_export(raw_df, layout), [layout.sequence], "a load in pieces"
    )
    return raw_df.withColumn(
        RAW_KEY, F.expr(f"coalesce('=' || {quote(layout.key)}, '')")
    )


def convert_and_normalize(
    keyed_df: DataFrame, layout: Layout = NOTIFICATIONS
) -> DataFrame:
    """Convert types and normalise text. Keeps all columns, as null rates are not yet known."""
    return normalize_strings(convert_types(keyed_df, layout), exclude=[RAW_KEY])


def merge_first_records(
    table: Table,
    first_records: DataFrame,
    layout: Layout = NOTIFICATIONS,
    keys: DataFrame | None = None,
) -> None:
    """Upsert admitted typed records by key, and delete the rows for non-admitted ones.

    The keys are read several times, so they are materialised first unless `keys` is provided.
    """
    with scratch.scope(table.spark):
        keys = (
            scratch.materialize(first_records.select(RAW_KEY), "keys")
            if keys is None
            else keys
        )
        buckets.upsert(table, keys, filter_flag(first_records, layout.admitted))


def list_completed_deliveries(table: Table) -> list[int]:
    """Return the sorted IDs of the deliveries already merged into the table."""
    markers = table.companion(_DELIVERIES).location.names(f"*{_DONE}")
    return sorted(int(marker.removesuffix(_DONE)) for marker in markers)


def load_deliveries(
    table: Table, deliveries: Mapping[int, DataFrame], layout: Layout = NOTIFICATIONS
) -> list[int]:
    """Merge pending deliveries into the table and return their IDs.

    The completion marker is written after the merge, and the merge is idempotent, so an interrupted
    run resumes from the first incomplete delivery. Each row records its delivery ID in the
    `delivery` column.
    """
    completed_ids = list_completed_deliveries(table)
    pending_ids = sorted(deliveries.keys() - set(completed_ids))
    for delivery_id in pending_ids:
        raw_df = with_raw_key(
            deliveries[delivery_id].withColumn("delivery", F.lit(delivery_id)), layout
        )
        with scratch.scope(table.spark):
            first_positions = find_first_positions(raw_df, layout, store=True)
            records = convert_and_normalize(
                deduplicate_records(raw_df, layout, first_positions), layout
            )
            buckets.create_table_if_missing(table, records, RAW_KEY)
            _get_delivery_table(table, delivery_id).replace(records)
            first_records, keys = _find_new_first_records(
                table, delivery_id, completed_ids, layout
            )
            merge_first_records(table, first_records, layout, keys)
        table.companion(_DELIVERIES).location.write_text(f"{delivery_id}{_DONE}", "")
        completed_ids.append(delivery_id)
        log.info("Merged delivery %d into %s", delivery_id, table.location)
    return pending_ids


def _get_delivery_table(table: Table, delivery_id: int) -> Table:
    return table.companion(f"{_DELIVERIES}/{delivery_id}")


def _find_new_first_records(
    table: Table, delivery_id: int, completed_ids: list[int], layout: Layout
) -> tuple[DataFrame, DataFrame | None]:
    """Return the records that are now first for their key and may not be merged yet.

    Also returns their keys if these are already materialised, otherwise None.
    """
    *previous_dfs, current_df = (
        _get_delivery_table(table, n).read_state()
        for n in (*completed_ids, delivery_id)
    )
    position_col = quote(layout.sequence)
    if not previous_dfs:
        return current_df, current_df.select(RAW_KEY)
    if table.lost():
        combined_df = union_all([*previous_dfs, current_df], fill_missing=True)
        candidates_df, unique_df = sieve.repeated(combined_df, [RAW_KEY])
        return (
            unique_df.union(
                dedup_by_key(candidates_df, [RAW_KEY], [position_col, "delivery"])
            ),
            None,
        )
    superseded_keys, upsert_keys = _split_superseded_keys(
        current_df, previous_dfs, position_col
    )
    maybe_matched_df, unmatched_df = sieve.split_by_bloom_filter(
        current_df, [RAW_KEY], superseded_keys, subset=True
    )
    return (
        unmatched_df.unionByName(
            maybe_matched_df.join(superseded_keys.hint("merge"), RAW_KEY, "anti")
        ),
        upsert_keys,
    )


def _split_superseded_keys(
    current_df: DataFrame, previous_dfs: list[DataFrame], position_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split a delivery's keys into superseded keys and keys to upsert.

    A key is superseded if a previous delivery has it at the same or a lower position. One job
    writes both sets as separate partitions. The join has no skew, as keys are unique per delivery.
    """
    previous_keys = union_all(
        df.select(RAW_KEY, position_col) for df in previous_dfs
    ).toDF("_key", "_place")
    join_condition = F.expr(f"_key = {RAW_KEY} AND _place <= {position_col}")
    joined_df = current_df.select(RAW_KEY, position_col).join(
        previous_keys.hint("merge"), join_condition, "left"
    )
    keys_table = Table.in_scratch(current_df.sparkSession, "keys")
    keys_table.replace(
        joined_df.selectExpr(RAW_KEY, "_key IS NOT NULL AS beaten"),
        partition_by="beaten",
    )
    keys = keys_table.read_state()
    return keys.filter("beaten").select(RAW_KEY), keys.filter("NOT beaten").select(
        RAW_KEY
    )
