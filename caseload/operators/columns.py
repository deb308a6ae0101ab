"""Helpers for selecting, renaming and transforming the columns of a wide table."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from caseload.errors import ColumnCollisionError, MissingColumnsError
from caseload.functions.sqltext import literal, quote

_CATEGORICAL_METADATA_KEY = "categorical"


def lowercase_names(names: Sequence[str]) -> list[str]:
    """Lowercase the names, raising `ColumnCollisionError` if any of them then collide."""
    lowercased = [name.lower() for name in names]
    name_counts = Counter(lowercased)
    collisions = [name for name in names if name_counts[name.lower()] > 1]
    if collisions:
        raise ColumnCollisionError(
            f"names collide in lower case: {', '.join(collisions)}"
        )
    return lowercased


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Rename all columns to lowercase."""
    lowercased = lowercase_names(df.columns)
    return df if lowercased == df.columns else df.toDF(*lowercased)


def require_columns(df: DataFrame, names: Iterable[str], needed_by: str) -> DataFrame:
    """Return `df` unchanged, or raise `MissingColumnsError` listing every missing column."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in dict.fromkeys(names) if name.lower() not in present]
    if missing:
        raise MissingColumnsError(missing, needed_by)
    return df


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return require_columns(df, names, "the projection").selectExpr(*map(quote, names))


def conform_to_schema(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    """Select the given fields in order, filling missing columns with typed nulls."""
    present = set(df.columns)
    return df.selectExpr(
        *(
            (
                quote(field.name)
                if field.name in present
                else f"CAST(NULL AS {field.dataType.simpleString()}) AS {quote(field.name)}"
            )
            for field in fields
        )
    )


def match_columns(
    df: DataFrame,
    prefixes: Sequence[str] = (),
    dtype: type[DataType] | None = None,
    names: Sequence[str] = (),
) -> list[str]:
    """Return the columns that match any of `prefixes`, `dtype` or `names`, in schema order.

    A prefix may match nothing, but every name must exist. The empty prefix matches every column.
    """
    require_columns(df, names, "the column selection")
    return [
        field.name
        for field in df.schema
        if field.name.startswith(tuple(prefixes))
        or field.name in names
        or (dtype is not None and isinstance(field.dataType, dtype))
    ]


def apply_to_columns(
    df: DataFrame,
    func: Callable[[Column], Column],
    prefixes: Sequence[str] = (),
    dtype: type[DataType] | None = None,
    names: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` in place to every column selected by `match_columns`, in one projection."""
    matched = match_columns(df, prefixes, dtype, names)
    return df.withColumns({name: func(F.col(quote(name))) for name in matched})


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns in place with SQL expressions, in one projection."""
    if not expressions:
        return df
    return df.selectExpr(
        *(
            f"{expressions[n]} AS {quote(n)}" if n in expressions else quote(n)
            for n in df.columns
        )
    )


def mark_categorical(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Tag columns as categorical so that text normalisation skips them.

    Spark has no categorical type, so the tag is stored in field metadata. It survives shuffles and
    storage but is dropped by any expression over the column, so apply it last.
    """
    require_columns(df, names, "marking categoricals")
    tagged = {
        n: F.expr(quote(n)).alias(n, metadata={_CATEGORICAL_METADATA_KEY: True})
        for n in names
    }
    return df.withColumns(tagged) if tagged else df


def is_categorical(field: StructField) -> bool:
    """Return whether the field was tagged by `mark_categorical`."""
    return bool(field.metadata.get(_CATEGORICAL_METADATA_KEY))


def stack_columns(
    df: DataFrame,
    names: Sequence[str],
    keep: Sequence[str] = (),
    label: str = "column_name",
) -> DataFrame:
    """Unpivot the named columns to long format: the `keep` columns, `label` and `value`."""
    pairs = ", ".join(f"{literal(name)}, {quote(name)}" for name in names)
    return require_columns(df, names, "stacking").selectExpr(
        *map(quote, keep), f"stack({len(names)}, {pairs}) AS ({quote(label)}, value)"
    )
