"""SQL expressions that normalise free text and manually entered identifiers."""

from caseload.functions.sqltext import literal

# Characters with the Unicode White_Space property. Spark's `trim` only removes ASCII spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(expr: str) -> str:
    """Trim leading and trailing whitespace."""
    return f"btrim({expr}, {literal(WHITESPACE)})"


def normalize(expr: str) -> str:
    """Trim and lowercase, preserving inner whitespace and accents. Blank strings become empty."""
    return f"lower({strip(expr)})"


def is_blank(expr: str) -> str:
    """Check whether a string is null, empty or whitespace-only. Never null."""
    return f"coalesce({strip(expr)} = '', true)"


def normalize_identifier(expr: str) -> str:
    """Normalise an identifier, mapping blank and all-zero placeholders to null."""
    return f"CASE WHEN ltrim('0', {strip(expr)}) != '' THEN {normalize(expr)} END"
