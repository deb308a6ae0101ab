"""Quarantine for raw records whose critical fields the load would silently convert to null."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.errors import ReconciliationError
from caseload.functions import parsing, text
from caseload.functions.sqltext import is_in, literal
from caseload.layout import NOTIFICATIONS
from caseload.operators.columns import require_columns
from caseload.sources.table import Table

log = logging.getLogger(__name__)


def _unparseable_sql(column: str, parse_sql: str) -> str:
    return f"{column} IS NOT NULL AND ({parse_sql}) IS NULL"


def _unlisted_code_sql(column: str) -> str:
    return f"({is_in(column, NOTIFICATIONS.listed_codes(column))}) IS FALSE"


# SQL predicates that flag an invalid raw record, in reporting order. They never evaluate to null.
QUARANTINE_RULES = {
    "no_key": text.is_blank("nu_notific"),
    "bad_onset": _unparseable_sql("dt_sin_pri", parsing.to_date("dt_sin_pri")),
    "bad_age": _unparseable_sql("nu_idade_n", parsing.to_int("string(nu_idade_n)")),
    "bad_hospital": _unlisted_code_sql("hospital"),
    "bad_outcome": _unlisted_code_sql("evolucao"),
    "bad_diagnosis": _unlisted_code_sql("classi_fin"),
}
_VALIDATED_COLUMNS = (
    "nu_notific",
    "dt_sin_pri",
    "nu_idade_n",
    "hospital",
    "evolucao",
    "classi_fin",
)


def with_quarantine_reasons(export_df: DataFrame) -> DataFrame:
    """Add a `reasons` column with the comma-separated failed rules, or null for valid records."""
    reason_exprs = ", ".join(
        f"if({predicate}, {literal(name)}, NULL)"
        for name, predicate in QUARANTINE_RULES.items()
    )
    reasons = F.expr(f"nullif(concat_ws(',', {reason_exprs}), '')")
    return require_columns(export_df, _VALIDATED_COLUMNS, "the screening").withColumn(
        "reasons", reasons
    )


def validate_and_store_records(export_df: DataFrame, table: Table) -> dict[str, int]:
    """Write every raw record as `accepted` or `quarantined`, and return the count of each.

    The two sets are partitions of one table, written in a single scan and committed together.
    """
    verdict = F.expr("if(reasons IS NULL, 'accepted', 'quarantined')")
    table.replace(
        with_quarantine_reasons(export_df).withColumn("verdict", verdict),
        partition_by="verdict",
    )

    counts_df = table.read().groupBy("verdict").count()
    counts = {"accepted": 0, "quarantined": 0} | dict(counts_df.collect())
    source_count = export_df.count()
    if sum(counts.values()) != source_count:
        raise ReconciliationError(f"read {source_count} records but stored {counts}")
    log.info("Screened %d records: %s", source_count, counts)
    return counts


def read_accepted_records(table: Table) -> DataFrame:
    """Read the records that passed validation, in their original raw form."""
    return table.read().filter("verdict = 'accepted'").drop("verdict", "reasons")


def read_quarantined_records(table: Table) -> DataFrame:
    """Read the records that failed validation, with their `reasons`."""
    return table.read().filter("verdict = 'quarantined'").drop("verdict")
