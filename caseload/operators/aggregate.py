"""Grouped counts, rates and exact quantiles. All use partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.sqltext import quote
from caseload.functions.stats import share
from caseload.operators.columns import select_columns


def count_rows(df: DataFrame, where: Column | None = None) -> DataFrame:
    """Return a single row with the `row_count`, optionally filtered by `where`."""
    return (df if where is None else df.filter(where)).agg(
        F.count("*").alias("row_count")
    )


def count_distinct(df: DataFrame, name: str) -> DataFrame:
    """Return a single row with a column's exact `non_null` and `distinct_values` counts."""
    column = F.col(quote(name))
    return df.agg(
        F.count(column).alias("non_null"),
        F.count_distinct(column).alias("distinct_values"),
    )


def distinct_values(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the distinct value combinations of the given columns, including nulls."""
    return select_columns(df, names).distinct()


def group_count(
    df: DataFrame, keys: Sequence[Column | str], count_col: str = "cases"
) -> DataFrame:
    """Count rows per group. Keys may be aliased expressions, and nulls form their own group."""
    return group_rates(df, keys, {}, count_col)


def group_rates(
    df: DataFrame,
    keys: Sequence[Column | str],
    conditions: Mapping[str, Column],
    count_col: str = "cases",
) -> DataFrame:
    """Count rows per group and compute the fraction that meets each condition.

    A null condition is treated as false, and the row still counts towards the denominator.
    """
    rates = [share(condition).alias(name) for name, condition in conditions.items()]
    return df.groupBy(*keys).agg(F.count("*").alias(count_col), *rates)


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count `rows` per group and value, with running total `rows_up_to` and total `group_rows`.

    Intended for low-cardinality values such as days, since the window runs over each group's
    histogram instead of its raw rows. Null values get a row but are excluded from both totals.
    """
    counts = group_count(df, [*keys, value_col], "rows")
    non_null_rows = F.sum(
        F.when(F.col(value_col).isNotNull(), F.col("rows")).otherwise(0)
    )
    window = Window.partitionBy(*keys)
    return counts.withColumns(
        {
            "rows_up_to": non_null_rows.over(window.orderBy(value_col)),
            "group_rows": non_null_rows.over(window),
        }
    )


def exact_percentile(value_col: str, percent: int) -> Column:
    """Aggregate a `cumulative_histogram` to the value at rank ceil(n * percent / 100)."""
    reaches_rank = F.col("rows_up_to") * 100 >= F.col("group_rows") * percent
    return F.min(F.when(reaches_rank, F.col(value_col)))
