"""Type casting and decoding of raw columns. Each operator is one projection and drops no rows.

The `*_sql` functions return the SQL expression for a single column, for jobs that combine several
kinds of conversion in one projection or that measure data loss from a conversion.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from caseload.functions import parsing, text
from caseload.functions.sqltext import quote
from caseload.operators.columns import (
    is_categorical,
    mark_categorical,
    require_columns,
    replace_columns,
)


def text_sql(column: StructField) -> str:
    """Return SQL that casts a column to string, for exports that store codes or keys as numbers."""
    name = quote(column.name)
    return (
        name if isinstance(column.dataType, StringType) else f"CAST({name} AS STRING)"
    )


def date_sql(column: StructField, extra_formats: Sequence[str] = ()) -> str:
    if isinstance(column.dataType, DateType | TimestampType | TimestampNTZType):
        return f"CAST({quote(column.name)} AS DATE)"
    return parsing.to_date(text_sql(column), extra_formats)


def int_sql(column: StructField) -> str:
    if isinstance(column.dataType, NumericType):
        return f"try_cast({quote(column.name)} AS INT)"
    return parsing.to_int(text_sql(column))


def double_sql(column: StructField) -> str:
    if isinstance(column.dataType, NumericType):
        return f"CAST({quote(column.name)} AS DOUBLE)"
    return parsing.to_double(text_sql(column))


def flag_sql(column: StructField, true_code: str = "1", false_code: str = "2") -> str:
    if isinstance(column.dataType, BooleanType):
        return quote(column.name)
    return parsing.to_flag(text_sql(column), true_code, false_code)


def label_sql(column: StructField, code_book: Mapping[str, str]) -> str:
    return parsing.to_label(text_sql(column), code_book)


def _convert_columns(
    df: DataFrame, names: Sequence[str], to_sql: Callable[[StructField], str]
) -> DataFrame:
    selected = {name.lower() for name in names}
    schema = require_columns(df, names, "the conversion").schema
    return replace_columns(
        df, {c.name: to_sql(c) for c in schema if c.name.lower() in selected}
    )


def parse_dates(
    df: DataFrame, names: Sequence[str], extra_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse mixed-format date and datetime strings as dates; unparseable values become null."""
    return _convert_columns(df, names, lambda column: date_sql(column, extra_formats))


def cast_int_lenient(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cast columns to 32-bit integers; malformed or overflowing values become null."""
    return _convert_columns(df, names, int_sql)


def cast_double_lenient(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cast columns to doubles; malformed values, including decimal commas, become null."""
    return _convert_columns(df, names, double_sql)


def decode_flags(
    df: DataFrame, names: Sequence[str], true_code: str = "1", false_code: str = "2"
) -> DataFrame:
    """Decode yes/no codes as booleans; all other codes, including padded ones, become null."""
    return _convert_columns(
        df, names, lambda column: flag_sql(column, true_code, false_code)
    )


def decode_labels(
    df: DataFrame, code_books: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Replace codes with labels and mark the columns categorical; unmapped codes become null."""
    books_by_column = {
        name.lower(): code_book for name, code_book in code_books.items()
    }
    labelled = _convert_columns(
        df, list(code_books), lambda c: label_sql(c, books_by_column[c.name.lower()])
    )
    return mark_categorical(labelled, list(code_books))


def normalize_strings(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Trim and lowercase every string column that is neither categorical nor excluded."""
    string_cols = [
        column.name
        for column in df.schema
        if isinstance(column.dataType, StringType)
        and not is_categorical(column)
        and column.name not in exclude
    ]
    return replace_columns(
        df, {name: text.normalize(quote(name)) for name in string_cols}
    )
