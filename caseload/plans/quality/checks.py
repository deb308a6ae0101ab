"""Pass/fail data quality checks on the stored case table."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.layout import NOTIFICATIONS, Layout
from caseload.operators import checks
from caseload.operators.rows import materialize_locally, create_local_df, union_all
from caseload.sources.parquet import read_table

log = logging.getLogger(__name__)

# Reports filter and aggregate on these coded columns, so an invalid label changes their results.
CHECKED_LABEL_COLUMNS = ("evolucao", "classi_fin")

# Row-level rules as SQL predicates. Each evaluates to null (undecided) if any input is null.
CONSISTENCY_RULES = {
    "admitted": "hospital",
    "birth_onset": "dt_nasc <= dt_sin_pri",
    "onset_notification": "dt_sin_pri <= dt_notific",
    "admission_outcome": "dt_interna <= dt_evoluca",
    "icu_dates": "dt_entuti <= dt_saiduti",
    "dose_order": "dose_1_cov <= dose_2_cov",
    "age_range": "nu_idade_n BETWEEN 0 AND 120",
}


@dataclass(frozen=True)
class ValidationResult:
    """Results of the standard checks.

    Attributes:
        report: One row per check.
        offending_labels: Every invalid `value` of each `column_name`, with its `row_count`.
    """

    report: DataFrame
    passed: bool
    offending_labels: DataFrame


def standard_checks(layout: Layout = NOTIFICATIONS) -> list[checks.Check]:
    """Build the checks for a unique, non-null key, admitted cases only, and valid labels."""
    label_checks = (
        checks.accepted_values(name, layout.code_books[name].values())
        for name in CHECKED_LABEL_COLUMNS
    )
    admitted_check = checks.rule(layout.admitted, F.col(layout.admitted))
    return [
        checks.unique(layout.key),
        checks.not_null(layout.key),
        admitted_check,
        *label_checks,
    ]


def quality_report(cases: DataFrame, layout: Layout = NOTIFICATIONS) -> DataFrame:
    """Return the violation count and pass/fail status of each standard check."""
    return checks.run_checks(cases, standard_checks(layout))


def find_failing_records(cases: DataFrame, layout: Layout = NOTIFICATIONS) -> DataFrame:
    """Return one row per record and failed standard check, with the invalid value to correct."""
    return checks.find_failing_rows(
        cases, standard_checks(layout), [layout.sequence, layout.key]
    )


def check_cases(cases: DataFrame, layout: Layout = NOTIFICATIONS) -> ValidationResult:
    """Run all standard checks, log any failures and return the overall result."""
    report_df = materialize_locally(quality_report(cases, layout))
    failed_checks = report_df.filter("NOT passed").collect()
    invalid_label_dfs = [
        create_local_df(
            cases.sparkSession, [], "column_name string, value string, row_count bigint"
        )
    ]
    for check_name, column, violations, _ in failed_checks:
        if check_name == "accepted_values" and violations:
            invalid_df = checks.count_invalid_values(
                cases, column, layout.code_books[column].values()
            )
            invalid_label_dfs.append(
                invalid_df.withColumn("column_name", F.lit(column))
            )
        reason = f"{violations} found" if violations else "the column is missing"
        log.warning("Check %s failed on %s: %s", check_name, column, reason)
    log.info("Overall verdict: %s", "failed" if failed_checks else "passed")
    return ValidationResult(report_df, not failed_checks, union_all(invalid_label_dfs))


def check_table(
    spark: SparkSession, path: str, layout: Layout = NOTIFICATIONS
) -> ValidationResult:
    """Run `check_cases` on the table at `path`. A missing table raises before any check runs."""
    return check_cases(read_table(spark, path), layout)


def consistency_rules(
    cases: DataFrame, rules: Mapping[str, Column | str] = CONSISTENCY_RULES
) -> DataFrame:
    """Count the passing, failing and undecided rows for each named rule in a single scan."""
    conditions = {
        name: F.expr(rule) if isinstance(rule, str) else rule
        for name, rule in rules.items()
    }
    return checks.summarize_rules(cases, conditions, row_id="src_seq")
