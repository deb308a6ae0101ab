"""Audits of the stored case table: label validity, referential integrity and completeness.

Cases are aggregated by code before any lookup table is joined, so a hot key that covers a third of
the table reaches the join as a single row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.sqltext import is_in, literal
from caseload.layout import NOTIFICATIONS, Layout
from caseload.operators.aggregate import group_count, group_rates
from caseload.operators.columns import stack_columns
from caseload.operators.rows import union_all
from caseload.operators.sampling import stratified_sample

# Maps each completeness metric to the source column it measures.
REPORT_FIELDS = {
    "outcome_filled": "evolucao",
    "diagnosis_filled": "classi_fin",
    "icu_filled": "uti",
    "race_filled": "cs_raca",
}


def categorical_value_counts(
    cases: DataFrame, layout: Layout = NOTIFICATIONS
) -> DataFrame:
    """Return the row count, share and validity of each value in each categorical column.

    `accepted` is null for a column without a code book.
    """
    columns = [
        c.name for c in cases.schema if layout.role(c) in ("categorical", "coded")
    ]
    counts = group_count(
        stack_columns(cases, columns), ["column_name", "value"], "row_count"
    )
    when_clauses = " ".join(
        f"WHEN {literal(name)} THEN ({is_in('value', code_book.values())}) IS NOT FALSE"
        for name, code_book in layout.code_books.items()
    )
    total = cases.agg(F.count("*")).scalar()
    return counts.withColumns(
        {
            "share": F.col("row_count") / total,
            "accepted": F.expr(f"CASE column_name {when_clauses} END"),
        }
    )


def orphan_codes(
    cases: DataFrame, municipalities: DataFrame, units: DataFrame
) -> DataFrame:
    """Find unmatched municipality and unit codes, with their row count and first `src_seq`."""
    lookups = {
        "co_mun_res": municipalities.select(F.col("co_mun").alias("code")),
        "co_mu_inte": municipalities.select(F.col("co_mun").alias("code")),
        "co_uni_not": units.select(F.col("co_uni").alias("code")),
    }
    code_counts = (
        stack_columns(cases, list(lookups), keep=["src_seq"])
        .filter("value IS NOT NULL")
        .groupBy("column_name", F.col("value").alias("code"))
        .agg(F.count("*").alias("row_count"), F.min("src_seq").alias("first_seq"))
    )
    known_codes = union_all(
        codes.withColumn("column_name", F.lit(name)) for name, codes in lookups.items()
    )
    # An anti join would be pushed below the aggregate and run on every case, including hot keys.
    joined = code_counts.join(
        known_codes.withColumn("known", F.lit(True)), ["column_name", "code"], "left"
    )
    return joined.filter("known IS NULL").drop("known")


def completeness_by_unit(cases: DataFrame, units: DataFrame) -> DataFrame:
    """Compute the non-null rate of each required report field per notifying unit."""
    not_null_checks = {
        metric: F.col(name).isNotNull() for metric, name in REPORT_FIELDS.items()
    }
    not_null_checks["all_filled"] = F.expr(
        " AND ".join(f"{n} IS NOT NULL" for n in REPORT_FIELDS.values())
    )
    unit_names = units.selectExpr("co_uni AS co_uni_not", "nm_uni")
    rates = group_rates(cases, ["co_uni_not"], not_null_checks).join(
        unit_names, "co_uni_not", "left"
    )
    return rates.select("co_uni_not", "nm_uni", "cases", *not_null_checks)


def audit_sample(cases: DataFrame, one_in: int = 50, seed: int = 0) -> DataFrame:
    """Sample one in `one_in` full records per state and diagnosis, at least one per stratum."""
    return stratified_sample(cases, ["sg_uf", "classi_fin"], "src_seq", one_in, seed)
