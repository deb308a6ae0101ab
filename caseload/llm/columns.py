"""Column expressions shared across operators."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def word_count(col_name: str) -> Column:
    """Count the words delimited by ASCII whitespace. Null text returns 0."""
    return F.regexp_count(text_or_empty(col_name), F.lit(WORD_PATTERN)).cast("long")


def finite_vector(col_name: str) -> Column:
    """Cast vectors to `array<double>`, returning null if any element is null or non-finite."""
    values = F.col(col_name).cast("array<double>")
    return F.when(F.forall(values, lambda x: F.abs(x) < math.inf), values)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if a lambda references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
