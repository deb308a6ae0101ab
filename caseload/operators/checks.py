"""Data-quality checks that return their findings as rows instead of raising."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions.sqltext import quote
from caseload.operators import skew
from caseload.operators.columns import require_columns
from caseload.sources import scratch


@dataclass(frozen=True)
class Check:
    """A single-column check, defined so that any number of checks can share one scan.

    Attributes:
        evidence: A string grouping key for rows that may violate the check, and null otherwise.
        violations: The violation count for one distinct `evidence` value, as an expression over
            `copies`, the number of rows with that value.
    """

    name: str
    column: str
    evidence: Column
    violations: Column


def _as_string(column: str) -> Column:
    return F.col(quote(column)).cast("string")


def unique(column: str) -> Check:
    """Build a check that counts each duplicate of a non-null value as a violation."""
    return Check("unique", column, _as_string(column), F.col("copies") - 1)


def not_null(column: str) -> Check:
    """Build a check that counts each null as a violation."""
    return Check(
        "not_null", column, F.when(_as_string(column).isNull(), ""), F.col("copies")
    )


def rule(column: str, condition: Column, null_is_violation: bool = False) -> Check:
    """Build a check that counts rows where `condition` is false (or null, if requested)."""
    is_violation = ~F.coalesce(condition, F.lit(not null_is_violation))
    return Check("rule", column, F.when(is_violation, ""), F.col("copies"))


def accepted_values(column: str, allowed: Iterable[str | None]) -> Check:
    """Build a check that counts one violation per distinct non-null value not in `allowed`."""
    return Check(
        "accepted_values", column, _disallowed_value(column, allowed), F.lit(1)
    )


def _disallowed_value(column: str, allowed: Iterable[str | None]) -> Column:
    # NOT IN is never true if the list contains a null, which would hide every violation.
    non_null_allowed = [value for value in allowed if value is not None]
    return F.when(~_as_string(column).isin(non_null_allowed), _as_string(column))


def count_invalid_values(
    df: DataFrame, column: str, allowed: Iterable[str | None]
) -> DataFrame:
    """Return each non-null `value` of a column that is not in `allowed`, with its `row_count`."""
    values = require_columns(df, [column], "the check").select(
        _disallowed_value(column, allowed).alias("value")
    )
    return (
        values.filter("value IS NOT NULL")
        .groupBy("value")
        .agg(F.count("*").alias("row_count"))
    )


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run all checks in one scan, returning `check_name`, `column_name`, `violations`, `passed`.

    A check on a missing column cannot validate the table, so it fails with null `violations`.
    Only `evidence` values are shuffled, which for valid data is little more than the unique keys.
    """
    null_string = F.lit(None).cast("string")
    runnable = [check.column in df.columns for check in checks]
    evidence = F.array(
        *(c.evidence if ok else null_string for c, ok in zip(checks, runnable))
    )
    evidence_counts = (
        df.select(F.posexplode(evidence).alias("check", "evidence"))
        .filter("evidence IS NOT NULL")
        .groupBy("check", "evidence")
        .agg(F.count("*").alias("copies"))
    )

    def build_result(index: int, check: Check) -> Column:
        total = F.sum(F.when(F.col("check") == index, check.violations))
        violations = F.coalesce(total, F.lit(0)) if runnable[index] else F.lit(None)
        return F.struct(
            F.lit(check.name).alias("check_name"),
            F.lit(check.column).alias("column_name"),
            violations.cast("bigint").alias("violations"),
        )

    results = evidence_counts.agg(
        F.array(*(build_result(i, c) for i, c in enumerate(checks))).alias("all")
    )
    return results.select(F.inline("all")).withColumn(
        "passed", F.expr("violations <=> 0")
    )


def find_failing_rows(
    df: DataFrame, checks: Sequence[Check], keep: Sequence[str]
) -> DataFrame:
    """Return one row per input row and failed check, with `check_name`, `column_name`, the `keep`
    columns, the string `value`, and `value_rows`, the count of rows failing with that same value.

    All rows that share a duplicate key fail. The first `keep` column must distinguish them.
    """
    require_columns(
        df, [*keep, *(check.column for check in checks)], "listing failures"
    )

    def build_finding(index: int, check: Check) -> Column:
        finding = F.struct(
            F.lit(index).alias("check"), _as_string(check.column).alias("value")
        )
        return F.when(check.evidence.isNotNull(), finding)

    findings = F.array_compact(
        F.array(*(build_finding(i, check) for i, check in enumerate(checks)))
    )
    candidates = df.select(*keep, F.explode(findings).alias("finding"))
    check_index = F.col("finding.check")
    counts = candidates.groupBy("finding").agg(F.count("*").alias("copies"))
    counts = counts.filter(
        F.array(*(c.violations.cast("bigint") for c in checks))[check_index] > 0
    )
    failures = skew.join(
        candidates,
        scratch.materialize(counts, "findings"),
        ["finding"],
        "inner",
        keep[:1],
    )
    return failures.select(
        F.lit([c.name for c in checks])[check_index].alias("check_name"),
        F.lit([c.column for c in checks])[check_index].alias("column_name"),
        *keep,
        "finding.value",
        F.col("copies").alias("value_rows"),
    )


def summarize_rules(
    df: DataFrame, rules: Mapping[str, Column], row_id: str
) -> DataFrame:
    """Count the rows where each rule is true (`holds`), false (`broken`) or null (`undecided`).

    `first_broken` is the lowest `row_id` that violates the rule.
    """

    def summarize(name: str, condition: Column) -> Column:
        return F.struct(
            F.lit(name).alias("rule"),
            F.count_if(condition).alias("holds"),
            F.count_if(~condition).alias("broken"),
            F.count_if(condition.isNull()).alias("undecided"),
            F.min(F.when(~condition, F.col(row_id))).alias("first_broken"),
        )

    summary = df.agg(
        F.array(*(summarize(name, cond) for name, cond in rules.items())).alias("all")
    )
    return summary.select(F.inline("all")).selectExpr(
        "rule",
        "holds",
        "broken",
        "undecided",
        "broken = 0 AS passed",
        "broken = 0 AND undecided = 0 AS passed_strict",
        "first_broken",
    )
