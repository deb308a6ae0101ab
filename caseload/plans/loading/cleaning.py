"""Transformations that turn a raw export into analysis-ready rows.

Step order affects the result. Values are decoded before text is trimmed, so `' 1'` is not a valid
code. Deduplication runs before trimming and before the admission filter, so keys that differ only
in padding are both kept, and a key whose first record is not admitted is dropped entirely. Null
rates are computed last.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from caseload.functions.sqltext import quote
from caseload.layout import NOTIFICATIONS, Layout
from caseload.operators import convert, profile, sieve
from caseload.operators.columns import (
    lowercase_columns,
    mark_categorical,
    require_columns,
    replace_columns,
    select_columns,
)
from caseload.operators.rows import dedup_by_key, materialize_locally, filter_flag

# Every null-count scan repeats the deduplication and admission filter, so minimise the scans. Spark
# reads up to 100 fields in columnar batches; the sequence column and admission flag use two.
_NULL_PROFILE_SCAN_WIDTH = 100 - 2


def conversion_sql(column: StructField, layout: Layout = NOTIFICATIONS) -> str | None:
    """Return the SQL expression that converts a raw column, or None if it needs no conversion."""
    match layout.role(column):
        case "date":
            return convert.date_sql(column, layout.extra_date_formats)
        case "number" if column.name in layout.integers:
            return convert.int_sql(column)
        case "number":
            return convert.double_sql(column)
        case "flag":
            return convert.flag_sql(column)
        case "coded":
            return convert.label_sql(column, layout.code_books[column.name])
    return None


def mark_layout_categoricals(
    df: DataFrame, layout: Layout = NOTIFICATIONS
) -> DataFrame:
    """Tag categorical and coded columns so that text normalisation skips them."""
    names = [c.name for c in df.schema if layout.role(c) in ("categorical", "coded")]
    return mark_categorical(df, names)


def convert_types(raw_df: DataFrame, layout: Layout = NOTIFICATIONS) -> DataFrame:
    """Convert the date, numeric, flag and coded columns present in `raw_df`, without a shuffle."""
    conversions = {
        column.name: conversion_sql(column, layout) for column in raw_df.schema
    }
    typed_df = replace_columns(
        raw_df, {name: sql for name, sql in conversions.items() if sql}
    )
    return mark_layout_categoricals(typed_df, layout)


def validate_export(export_df: DataFrame, layout: Layout = NOTIFICATIONS) -> DataFrame:
    """Lowercase the column names of a raw export and raise if required columns are missing."""
    return require_columns(lowercase_columns(export_df), layout.required, "the load")


def dedup_priority(df: DataFrame, layout: Layout = NOTIFICATIONS) -> Column:
    """Return the ascending deduplication sort key: the export position, or a row hash if absent.

    The hash order is arbitrary but deterministic, so every pass and retry keeps the same row.
    """
    if layout.sequence in df.columns:
        return F.col(quote(layout.sequence))
    columns = [quote(name) for name in df.columns]
    # The hash skips nulls, so the null masks are needed to distinguish which column is null.
    return F.xxhash64(F.struct(*columns, *profile.build_null_masks(columns)))


def find_first_positions(
    df: DataFrame, layout: Layout = NOTIFICATIONS, store: bool = False
) -> sieve.RowSelection:
    """Find each key's lowest export position. Runs a job; `store` persists the result for reuse."""
    if layout.sequence not in df.columns:
        return sieve.RowSelection(layout.sequence)
    min_positions = df.groupBy(quote(layout.key)).agg(
        F.min(quote(layout.sequence)).alias(layout.sequence)
    )
    return sieve.build_row_selection(df, layout.sequence, min_positions, store)


def _dedup_by_position(
    df: DataFrame, layout: Layout, places: sieve.RowSelection | None
) -> DataFrame | None:
    """Return the first record for each key, or None if position alone cannot identify it."""
    return sieve.apply_row_selection(df, places or find_first_positions(df, layout))


def deduplicate_records(
    df: DataFrame,
    layout: Layout = NOTIFICATIONS,
    places: sieve.RowSelection | None = None,
) -> DataFrame:
    """Keep the first record per unnormalised key. `places` defaults to `find_first_positions`.

    Duplicates are filtered out by position during the scan. If that is not possible, only records
    with a potentially duplicated key are sorted and shuffled.
    """
    keys = [layout.key]
    require_columns(df, keys, "deduplication")
    if (deduped_df := _dedup_by_position(df, layout, places)) is not None:
        return deduped_df
    candidates_df, unique_df = sieve.repeated(df, keys)
    return unique_df.union(
        dedup_by_key(candidates_df, keys, [dedup_priority(df, layout)])
    )


def normalize_admitted_records(
    typed_df: DataFrame, layout: Layout = NOTIFICATIONS
) -> DataFrame:
    """Normalise free-text columns and filter to admitted cases."""
    return filter_flag(convert.normalize_strings(typed_df), layout.admitted)


def clean_records(
    typed_df: DataFrame,
    layout: Layout = NOTIFICATIONS,
    places: sieve.RowSelection | None = None,
) -> DataFrame:
    """Deduplicate, normalise free-text columns and filter to admitted cases."""
    return normalize_admitted_records(
        deduplicate_records(typed_df, layout, places), layout
    )


def cleaned_null_profile(
    raw_df: DataFrame,
    layout: Layout = NOTIFICATIONS,
    by: Mapping[str, Column] | None = None,
    places: sieve.RowSelection | None = None,
) -> DataFrame:
    """Compute a raw export's null profile after conversion and cleaning, optionally per group.

    Normalisation never adds or fills nulls, and deduplication needs only the key and sort order.
    Duplicates are therefore filtered by `places` (default: `find_first_positions`) and nulls are
    counted during the scan. When grouping, or if filtering by position is not possible, one null
    bit per value is shuffled instead. Neither path sorts.
    """
    by = by or {}
    column_exprs = {
        c.name: conversion_sql(c, layout) or quote(c.name) for c in raw_df.schema
    }
    if (
        not by
        and (deduped_df := _dedup_by_position(raw_df, layout, places)) is not None
    ):
        admitted_df = deduped_df.filter(column_exprs[layout.admitted])
        return profile.null_profile(admitted_df, _NULL_PROFILE_SCAN_WIDTH, column_exprs)
    masks_df = raw_df.select(
        F.col(quote(layout.key)).alias("_key"),
        dedup_priority(raw_df, layout).alias("_order"),
        F.expr(column_exprs[layout.admitted]).alias("_admitted"),
        *(group.alias(name) for name, group in by.items()),
        *profile.build_null_masks(list(column_exprs.values())),
    )
    first_masks_df = masks_df.groupBy("_key").agg(
        *(F.min_by(n, "_order").alias(n) for n in masks_df.columns[2:])
    )
    return profile.null_profile_from_masks(
        first_masks_df.filter("_admitted"), list(column_exprs), list(by)
    )


@dataclass(frozen=True)
class PreparedExport:
    """A cleaned export that is ready to be written.

    Attributes:
        rows: The cleaned records with only the retained columns, in source order. Evaluated lazily.
        decisions: Null statistics per source column over those records, with a `kept` flag.
        dropped: The null percentage of each dropped column.
    """

    rows: DataFrame
    decisions: DataFrame
    dropped: Mapping[str, float]


def prepare_table(
    export_df: DataFrame, layout: Layout = NOTIFICATIONS, store_repeats: bool = False
) -> PreparedExport:
    """Convert and clean a raw export and drop its sparse columns. Runs the null profiling job.

    Records are not cached: rereading the retained columns is cheaper than caching the full export.
    With `store_repeats`, duplicates are identified once and persisted to scratch storage, so the
    rows must be consumed before the enclosing `scratch.scope` exits.
    """
    raw_df = validate_export(export_df, layout)
    first_positions = find_first_positions(raw_df, layout, store_repeats)
    null_profile_df = cleaned_null_profile(raw_df, layout, places=first_positions)
    decisions = materialize_locally(
        profile.evaluate_column_sparsity(
            null_profile_df, layout.max_null_pct, layout.protected
        )
    )
    dropped = profile.collect_dropped_columns(decisions)

    retained_columns = [name for name in raw_df.columns if name not in dropped]
    if layout.sequence not in raw_df.columns:
        # Audits and models use this column as a row ID, so fall back to the row hash.
        raw_df, first_positions = (
            raw_df.withColumn(layout.sequence, dedup_priority(raw_df, layout)),
            None,
        )
        retained_columns.insert(0, layout.sequence)
    elif any(
        conversion_sql(raw_df.schema[name], layout)
        for name in (layout.key, layout.sequence)
    ):
        # Type conversion may merge keys or reorder positions, changing which record is first.
        first_positions = None
    cleaned_df = clean_records(convert_types(raw_df, layout), layout, first_positions)
    return PreparedExport(
        select_columns(cleaned_df, retained_columns), decisions, dropped
    )
