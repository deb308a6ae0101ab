"""Joins and ordered window functions that stay parallel under key skew.

Aggregates and `dedup_by_key` need no skew handling, because each task reduces its rows before the
shuffle. A join or window, however, sends all rows of a key to one task. These operators detect hot
keys first and split only those. Splitting never changes the result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.sqltext import quote
from caseload.sources import scratch

HOT_KEY_THRESHOLD_SETTING = "spark.caseload.hotKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 100_000
_MAX_HOT_KEYS = 1000
# Expected sample count for a key at the threshold, which estimates its size to within about 10%.
_SAMPLES_PER_HOT_KEY = 100

# Maps the hash of each hot key to its number of splits.
HotKeys = Mapping[int, int]


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*map(quote, keys))


def is_hot_key(keys: Sequence[str], hot: HotKeys) -> Column:
    """Check whether a row's key is among those found by `detect_hot_keys`."""
    return _key_hash(keys).isin(list(hot))


def _max_splits_per_key(df: DataFrame) -> int:
    """Return enough splits to cover nearly every shuffle partition; more would not help."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], rows: int | None = None, most: int | None = None
) -> HotKeys:
    """Find keys with too many rows for one task, estimated from a random sample.

    Returns at most the 1,000 largest. Any other key then holds under 0.1% of the rows and is not
    split. Triggers a Spark job unless the known row count, `rows`, is within the threshold. For rows
    that are expensive to process, `most` lowers the session's threshold of rows per key.
    """
    threshold = int(
        df.sparkSession.conf.get(
            HOT_KEY_THRESHOLD_SETTING, str(DEFAULT_HOT_KEY_THRESHOLD)
        )
    )
    threshold = min(threshold, most or threshold)
    if rows is not None and rows <= threshold:
        return {}
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    split_counts = (
        df.select(_key_hash(keys).alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .agg(F.ceil(F.count("*") / (fraction * threshold)).alias("pieces"))
    )
    top_keys = (
        split_counts.filter("pieces > 1")
        .orderBy(F.desc("pieces"), "key")
        .take(_MAX_HOT_KEYS)
    )
    return {
        key: min(num_splits, _max_splits_per_key(df)) for key, num_splits in top_keys
    }


def join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join skewed `rows` to a lookup table with a salted inner, left, semi or anti join.

    Rows of a hot key are salted by `spread_by`, columns that vary within the key. Only the lookup
    rows of hot keys are replicated for each salt. The salt is a hash, so partitioning is
    deterministic across task retries. Pass `hot` to reuse the result of `detect_hot_keys`.
    """
    hot = detect_hot_keys(rows, keys) if hot is None else hot
    if not hot:
        return rows.join(lookup, list(keys), how)
    splits_by_key = F.expr(
        f"map({', '.join(f'{key}L, {count}' for key, count in hot.items())})"
    )
    num_salts = F.when(is_hot_key(keys, hot), splits_by_key[_key_hash(keys)]).otherwise(
        1
    )
    salted = rows.withColumn("_salt", F.pmod(F.hash(*keys, *spread_by), num_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def null_safe_join_condition(
    left_alias: str, right_alias: str, keys: Sequence[str]
) -> Column:
    """Build a null-safe equality condition on `keys` between two aliased DataFrames."""
    return F.expr(
        " AND ".join(
            f"{left_alias}.{key} <=> {right_alias}.{key}" for key in map(quote, keys)
        )
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add the non-key columns of `lookup` to `rows` with a null-safe join."""
    lookup_cols = [
        f"added.{quote(name)}" for name in lookup.columns if name not in keys
    ]
    joined = rows.alias("own").join(
        lookup.alias("added"), null_safe_join_condition("own", "added", keys), how
    )
    return joined.select("own.*", *lookup_cols)


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    running: Mapping[str, Column] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add running sums, `lag` and `lead` per key. `order_by` must totally order each key's rows.

    Args:
        running: Output column -> non-null integer expression to sum, including the current row.
        previous: Output column -> source column for `lag`.
        following: Output column -> source column for `lead`.
        hot: The result of `detect_hot_keys`, if it is cheaper to compute upstream of `df`.

    Hot keys are range-partitioned. Each range is windowed separately and then adjusted with values
    from the surrounding ranges, so the result equals that of a single window over the whole key.
    """
    running, previous, following = running or {}, previous or {}, following or {}
    unwrapped_cols = (f"{name}.value AS {name}" for name in previous | following)
    output_cols = [*map(quote, df.columns), *running, *unwrapped_cols]

    def apply_window(rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return rows.withColumns(
            {name: F.sum(expr).over(running_window) for name, expr in running.items()}
            | {
                name: F.lag(_wrap_in_struct(source)).over(window)
                for name, source in previous.items()
            }
            | {
                name: F.lead(_wrap_in_struct(source)).over(window)
                for name, source in following.items()
            }
        )

    hot = detect_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return apply_window(df, keys).selectExpr(*output_cols)

    # Range bounds are sampled, so materialize the ranges to keep them identical for both consumers.
    num_ranges = min(sum(hot.values()), _max_splits_per_key(df))
    partitioned = df.filter(is_hot_key(keys, hot)).repartitionByRange(
        num_ranges, *keys, *order_by
    )
    ranges = scratch.materialize(
        partitioned.withColumn("_range", F.spark_partition_id()), "ranges"
    )
    range_keys = [*keys, "_range"]
    boundaries = _compute_range_boundaries(
        ranges, keys, order_by, running, previous, following
    )
    # Safe to broadcast: one row per hot key and range, at most 1,000 more than the number of ranges.
    hot_df = join_lookup(
        apply_window(ranges, range_keys), F.broadcast(boundaries), range_keys
    ).withColumns(
        {name: F.col(name) + F.col(f"_{name}") for name in running}
        | {name: F.coalesce(name, f"_{name}") for name in previous | following}
    )
    non_hot_df = apply_window(df.filter(~is_hot_key(keys, hot)), keys)
    return non_hot_df.selectExpr(*output_cols).unionByName(
        hot_df.selectExpr(*output_cols)
    )


def _wrap_in_struct(name: str) -> Column:
    """Wrap a column in a struct to distinguish a null `lag` or `lead` value from a missing row."""
    return F.struct(F.col(name).alias("value"))


def _compute_range_boundaries(
    ranges: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    running: Mapping[str, Column],
    previous: Mapping[str, str],
    following: Mapping[str, str],
) -> DataFrame:
    """Compute each range's running sum offsets and the values just before and after it, per key."""
    sort_key = F.struct(*order_by)
    range_stats = ranges.groupBy(*keys, "_range").agg(
        *(F.sum(expr).alias(name) for name, expr in running.items()),
        *(
            F.max_by(_wrap_in_struct(source), sort_key).alias(name)
            for name, source in previous.items()
        ),
        *(
            F.min_by(_wrap_in_struct(source), sort_key).alias(name)
            for name, source in following.items()
        ),
    )
    window = Window.partitionBy(*keys).orderBy("_range")
    return range_stats.select(
        *keys,
        "_range",
        *(
            (F.sum(name).over(window) - F.col(name)).alias(f"_{name}")
            for name in running
        ),
        *(F.lag(name).over(window).alias(f"_{name}") for name in previous),
        *(F.lead(name).over(window).alias(f"_{name}") for name in following),
    )
