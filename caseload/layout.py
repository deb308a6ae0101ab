"""Load configuration that describes an export's columns and cleaning rules."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import StringType, StructField

from caseload import dictionary


@dataclass(frozen=True)
class Layout:
    """Rules for casting, deduplicating, filtering and pruning an export. Names are lowercase.

    Attributes:
        key: Business key used for deduplication.
        admitted: Flag that must be true for a record to be loaded.
        sequence: Column with the record's position in the export; the duplicate with the lowest
            value is kept. If the export lacks this column, record content is the tiebreaker.
        max_null_pct: Columns whose null percentage exceeds this threshold are dropped.
        protected: Columns that are kept regardless of `max_null_pct`.
        extra_date_formats: Spark datetime patterns to try after the built-in date formats.
    """

    key: str
    admitted: str
    sequence: str = "src_seq"
    date_prefixes: tuple[str, ...] = ()
    categorical_prefixes: tuple[str, ...] = ()
    integers: tuple[str, ...] = ()
    doubles: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    code_books: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    coded_with_unknown: tuple[str, ...] = ()
    max_null_pct: float = 70.0
    protected: tuple[str, ...] = ()
    extra_date_formats: tuple[str, ...] = ()

    @property
    def required(self) -> tuple[str, ...]:
        """Columns that an export must have. Prefixes are not required to match any column."""
        return (self.key, *self.integers, *self.doubles, *self.flags, *self.code_books)

    def role(self, column: StructField) -> str:
        """Return the role that determines how a column is parsed during the load."""
        name = column.name
        if name.startswith(self.date_prefixes):
            return "date"
        if name.startswith(self.categorical_prefixes):
            return "categorical"
        if name in self.integers or name in self.doubles:
            return "number"
        if name in self.flags:
            return "flag"
        if name in self.code_books:
            return "coded"
        return "text" if isinstance(column.dataType, StringType) else "other"

    def allows_unknown(self, name: str) -> bool:
        """Return whether the "unknown" code is valid for this column."""
        return name in self.flags or name in self.coded_with_unknown

    def listed_codes(self, name: str) -> tuple[str, ...]:
        """Return the valid raw codes for a flag or coded column."""
        codes = self.code_books.get(name, (dictionary.YES, dictionary.NO))
        return (
            (*codes, dictionary.UNKNOWN) if self.allows_unknown(name) else tuple(codes)
        )


NOTIFICATIONS = Layout(
    key="nu_notific",
    admitted="hospital",
    date_prefixes=("dt_", "dose_", "dos_"),
    categorical_prefixes=("sg_", "fab_"),
    integers=("nu_idade_n",),
    doubles=("obes_imc",),
    flags=dictionary.FLAGS,
    code_books=dictionary.CODE_LABELS,
    coded_with_unknown=dictionary.CODED_WITH_UNKNOWN,
    protected=dictionary.PROTECTED_COLUMNS,
)
