"""SQL expressions that parse raw strings, returning null for malformed values instead of failing.

Spark's casts are too permissive (they accept `' 42 '`, `1.5d` and `2024-03-05 junk`), so each
is guarded by a regex that must match the entire untrimmed string.
"""

from collections.abc import Mapping, Sequence

from caseload.functions.sqltext import literal

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_YEAR_FIRST_PATTERN = (
    _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}(?:[ T]" + _TIME_PATTERN + r"(?:\.[0-9]{1,6})?)?"
)
_DAY_FIRST_PATTERN = (
    "[0-9]{2}/[0-9]{2}/" + _YEAR_PATTERN + "(?: " + _TIME_PATTERN + ")?"
)
_INTEGER_PATTERN = "[+-]?[0-9]+"
_FLOAT_PATTERN = (
    r"(?i)[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:e[+-]?[0-9]+)?|inf|infinity)"
)
_NAN_PATTERN = "(?i)[+-]?nan"


def _full_match_sql(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'\A(?:{pattern})\z'"


def to_date(expr: str, extra_formats: Sequence[str] = ()) -> str:
    """Parse a zero-padded `yyyy-MM-dd` or `dd/MM/yyyy` date, with an optional time of day.

    Uses a cast, which drops the time, rather than a datetime formatter per format, because
    formatters throw an exception on every mismatch. No time zone conversion is applied.
    """
    reordered = f"concat_ws('-', substr({expr}, 7, 4), substr({expr}, 4, 2), substr({expr}, 1, 2))"
    date_sql = (
        f"try_cast(CASE WHEN {_full_match_sql(expr, _YEAR_FIRST_PATTERN)} THEN {expr}"
        f" WHEN {_full_match_sql(expr, _DAY_FIRST_PATTERN)} THEN {reordered} END AS DATE)"
    )
    fallbacks = [
        f"try_to_date({expr}, {literal(pattern)})" for pattern in extra_formats
    ]
    return f"coalesce({', '.join([date_sql, *fallbacks])})" if fallbacks else date_sql


def to_int(expr: str) -> str:
    """Parse a 32-bit integer from an optional sign and ASCII digits."""
    return f"CASE WHEN {_full_match_sql(expr, _INTEGER_PATTERN)} THEN try_cast({expr} AS INT) END"


def to_double(expr: str) -> str:
    """Parse a double from decimal or scientific notation, infinity or NaN."""
    return (
        f"CASE WHEN {_full_match_sql(expr, _FLOAT_PATTERN)} THEN try_cast({expr} AS DOUBLE)"
        f" WHEN {_full_match_sql(expr, _NAN_PATTERN)} THEN double('NaN') END"
    )


def to_flag(expr: str, true_code: str, false_code: str) -> str:
    """Map exact matches of the two codes to true and false, and any other value to null."""
    true_sql = literal(true_code)
    false_sql = literal(false_code)
    return f"CASE {expr} WHEN {true_sql} THEN true WHEN {false_sql} THEN false END"


def to_label(expr: str, code_labels: Mapping[str, str]) -> str:
    """Map a code to its label by exact match, or to null if it is not in `code_labels`."""
    branches = " ".join(
        f"WHEN {literal(code)} THEN {literal(label)}"
        for code, label in code_labels.items()
    )
    return f"CASE {expr} {branches} END"
