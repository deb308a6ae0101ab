"""Per-column statistics for wide tables, and pruning of sparse columns."""

import logging
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions.sqltext import is_in, literal, quote
from caseload.operators.columns import select_columns
from caseload.operators.rows import union_all

log = logging.getLogger(__name__)

# Spark disables columnar batches and whole-stage codegen above 100 fields. Profiling a stored table
# in batches of this many columns still reads each column once, and runs about twice as fast.
COLUMNS_PER_SCAN = 50
# A whole number of bytes that avoids the sign bit.
_MASK_BITS = 56
_SKETCH_PARTITIONS = 1000

MetricExpr = Callable[[str], str]


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    metrics: Mapping[str, MetricExpr],
    by: Sequence[str] = (),
    scan_width: int | None = None,
) -> DataFrame:
    """Return one row per group and column, with `column_name`, `total_rows` and each metric.

    A metric maps a column name to an aggregate SQL expression. Aggregation happens in wide format
    and only the result is unpivoted, so input rows are never exploded per column. Set `scan_width`
    only if `df` is cheap to re-read, such as a table scan.
    """
    batch_size = scan_width or len(columns)
    batches = [
        columns[start : start + batch_size]
        for start in range(0, len(columns), batch_size)
    ]
    return union_all(
        _aggregate_column_batch(df, batch, metrics, by) for batch in batches
    )


def aggregate_columns_by_partition(
    df: DataFrame, columns: Sequence[str], metrics: Mapping[str, MetricExpr]
) -> DataFrame:
    """Run `aggregate_columns` on up to 1,000 groups of partitions, for the caller to merge.

    Intended for sketches. A global aggregate merges all partial state in a single task, which is
    negligible for counts but hundreds of gigabytes for the sketches of a very large scan.
    """
    bucketed = df.withColumn("_part", F.spark_partition_id() % _SKETCH_PARTITIONS)
    return aggregate_columns(
        bucketed, columns, metrics, ["_part"], COLUMNS_PER_SCAN
    ).drop("_part")


def _aggregate_column_batch(
    df: DataFrame,
    columns: Sequence[str],
    metrics: Mapping[str, MetricExpr],
    by: Sequence[str],
) -> DataFrame:
    def build_struct_sql(name: str) -> str:
        fields = ", ".join(
            f"{literal(label)}, {sql(name)}" for label, sql in metrics.items()
        )
        return f"named_struct('column_name', {literal(name)}, {fields})"

    entries = F.expr(f"array({', '.join(map(build_struct_sql, columns))})")
    totals = df.groupBy(*by).agg(
        F.count("*").alias("total_rows"), entries.alias("_entries")
    )
    return totals.select(*by, "total_rows", F.inline("_entries"))


def _format_null_profile(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    null_pct = F.try_divide(F.col("null_count") * 100.0, F.col("total_rows"))
    return counts.select(
        *by, "column_name", "null_count", "total_rows", null_pct.alias("null_pct")
    )


def null_profile(
    df: DataFrame, scan_width: int | None = None, exprs: Mapping[str, str] | None = None
) -> DataFrame:
    """Return `null_count`, `total_rows` and `null_pct` for each column.

    Empty strings and NaN count as non-null. If `exprs` is given, those SQL expressions are profiled
    instead. Spark then generates one method per expression, whereas a projection would generate a
    single method that is too large to compile.
    """
    exprs = exprs or {name: quote(name) for name in df.columns}
    metrics = {"null_count": lambda name: f"count(1) - count({exprs[name]})"}
    return _format_null_profile(
        aggregate_columns(df, list(exprs), metrics, scan_width=scan_width), ()
    )


def build_null_masks(exprs: Sequence[str]) -> list[Column]:
    """Pack the per-row null flags of SQL expressions into integer bitmasks.

    To profile a wide table after a shuffle, shuffle these masks instead of the values and then
    call `null_profile_from_masks`.
    """
    masks = []
    for start in range(0, len(exprs), _MASK_BITS):
        batch = enumerate(exprs[start : start + _MASK_BITS])
        mask_sql = " | ".join(
            f"if(({expr}) IS NULL, {1 << bit}L, 0L)" for bit, expr in batch
        )
        masks.append(F.expr(f"{mask_sql} AS _nulls_{start // _MASK_BITS}"))
    return masks


def null_profile_from_masks(
    masks: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the `null_profile` of `columns` per group from their `build_null_masks` bitmasks.

    Rows are counted by the value of each mask byte, which covers eight columns at once. Only those
    counts, at most 256 per byte, are then exploded by column.
    """
    byte_offsets = [divmod(start, _MASK_BITS) for start in range(0, len(columns), 8)]
    bytes_sql = ", ".join(
        f"shiftright(_nulls_{mask}, {shift}) & 255" for mask, shift in byte_offsets
    )
    byte_counts = (
        masks.selectExpr(*by, f"posexplode(array({bytes_sql})) AS (byte, bits)")
        .groupBy(*by, "byte", "bits")
        .count()
    )
    if not by:
        # Add zero counts so that an empty table still reports every column.
        byte_indexes = masks.sparkSession.range(len(byte_offsets), numPartitions=1)
        byte_counts = byte_counts.union(byte_indexes.selectExpr("int(id)", "0L", "0L"))
    byte_columns_sql = (
        f"slice(array({', '.join(map(literal, columns))}), 8 * byte + 1, 8)"
    )
    counts = (
        byte_counts.selectExpr(
            "*", f"posexplode({byte_columns_sql}) AS (bit, column_name)"
        )
        .groupBy(*by, "column_name")
        .agg(
            F.expr("sum(count * getbit(bits, bit)) AS null_count"),
            F.expr("sum(count) AS total_rows"),
        )
    )
    return _format_null_profile(counts, by)


def exceeds_pct(numerator: str, denominator: str, percent: float) -> Column:
    """Check whether `numerator` exceeds `percent` percent of `denominator`, without rounding."""
    threshold = Fraction(str(percent))
    return F.expr(
        f"CAST({numerator} AS DECIMAL(20)) * {100 * threshold.denominator}"
        f" > CAST({denominator} AS DECIMAL(20)) * {threshold.numerator}"
    )


def evaluate_column_sparsity(
    profile: DataFrame, threshold: float, protect: Sequence[str]
) -> DataFrame:
    """Add `protected` and `kept` flags to a null profile.

    A column exactly at the threshold is kept, as is every column of an empty table.
    """
    is_protected = F.expr(is_in("column_name", protect)) if protect else F.lit(False)
    is_sparse = exceeds_pct("null_count", "total_rows", threshold)
    return profile.withColumns(
        {"protected": is_protected, "kept": is_protected | ~is_sparse}
    )


def collect_dropped_columns(decisions: DataFrame) -> dict[str, float]:
    """Return the null percentage of each column that `evaluate_column_sparsity` does not keep.

    Triggers a Spark job.
    """
    dropped = {
        row.column_name: row.null_pct for row in decisions.filter("NOT kept").collect()
    }
    if dropped:
        details = ", ".join(
            f"{name} ({percent:.1f}%)" for name, percent in dropped.items()
        )
        log.warning("Dropping %d mostly empty columns: %s", len(dropped), details)
    return dropped


def drop_sparse_columns(
    df: DataFrame, threshold: float = 70.0, protect: Sequence[str] = ()
) -> tuple[DataFrame, dict[str, float]]:
    """Drop columns that are more than `threshold` percent null, except those in `protect`.

    Returns the pruned DataFrame and the null percentage of each dropped column. The output schema
    depends on the data, so this triggers one Spark job over `df`.
    """
    dropped = collect_dropped_columns(
        evaluate_column_sparsity(null_profile(df), threshold, protect)
    )
    return (
        select_columns(df, [name for name in df.columns if name not in dropped]),
        dropped,
    )
