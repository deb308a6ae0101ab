"""Row-level operators for filtering, deduplication, union and sorting."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseload.functions.sqltext import quote
from caseload.operators.columns import require_columns


def filter_flag(df: DataFrame, flag_col: str) -> DataFrame:
    """Keep rows where `flag_col` is true, dropping false and null."""
    return require_columns(df, [flag_col], "the filter").filter(F.col(quote(flag_col)))


def filter_cohort(df: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Keep rows where every column in `filters` equals the given value."""
    require_columns(df, filters, "the cohort filter")
    for name, value in filters.items():
        df = df.filter(F.col(quote(name)) == value)
    return df


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Keep one row per key: the first by `order_by`, or an arbitrary one if no order is given.

    Null is treated as a regular key value. In both modes each task deduplicates before the shuffle
    (a partial `WindowGroupLimit` or aggregate), so even a heavily skewed key shuffles only one row
    per task.
    """
    require_columns(df, keys, "deduplication")
    if not order_by:
        return df.dropDuplicates(list(keys))
    row_number = F.row_number().over(
        Window.partitionBy(*map(quote, keys)).orderBy(*order_by)
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def dedup_latest_with_count(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], count_col: str
) -> DataFrame:
    """Return the latest row per key by `order_by` (nulls sort first), with the key's row count.

    A single aggregate computes both; a windowed count would send all rows of a key to one task.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = F.max(F.struct(*map(quote, (*order_by, *value_cols))))
    aggregated = df.groupBy(*keys).agg(
        latest.alias("_last"), F.count("*").alias(count_col)
    )
    return aggregated.select(*keys, "_last.*", count_col)


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With `fill_missing`, missing columns are set to null."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def sort_by_label(df: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Sort ascending by the labels cast to strings (e.g. `0`, `1`, `2`, `3+`), with nulls last."""
    require_columns(df, label_cols, "the sort")
    return df.orderBy(
        *(F.col(quote(name)).cast("string").asc_nulls_last() for name in label_cols)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python values without starting Python workers."""
    row_type = f"struct<{schema}>" if isinstance(schema, str) else schema.simpleString()
    parsed = F.from_json(
        F.lit(json.dumps(list(rows), default=str)), f"array<{row_type}>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def materialize_locally(summary: DataFrame) -> DataFrame:
    """Collect a small result into a local DataFrame that can be reused without recomputation.

    The rows pass through the driver, so their count must not depend on the data (e.g. one per
    column or per check). Use `caseload.sources.scratch` for anything else.
    """
    rows = (row.asDict() for row in summary.collect())
    return create_local_df(summary.sparkSession, rows, summary.schema)
