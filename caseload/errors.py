"""Exceptions raised explicitly by jobs, as opposed to failures inside Spark."""

from collections.abc import Iterable


class CaseloadError(Exception):
    """Base class for the library's input and table errors."""


class MissingColumnsError(CaseloadError):
    """The input is missing columns that a job requires."""

    def __init__(self, columns: Iterable[str], required_by: str):
        self.columns = tuple(columns)
        super().__init__(
            f"{required_by} needs missing columns: {', '.join(self.columns)}"
        )


class ColumnCollisionError(CaseloadError):
    """Two column names collide after lowercasing."""


class TableNotFoundError(CaseloadError):
    """No table exists at the input path."""


class UnsafeTargetError(CaseloadError):
    """Writing to the target path would overwrite or mix with data that the job does not own."""


class ReconciliationError(CaseloadError):
    """A job's output row counts do not reconcile with its input row count."""


class ConvergenceError(CaseloadError):
    """A model fit did not converge within the iteration limit, so its estimates are invalid."""
