"""Prevalence, co-occurrence and outcome reports for risk factors, symptoms and viruses."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload import dictionary
from caseload.dictionary import COMORBIDITIES, COVID, SYMPTOMS, VIRUS_MARKERS
from caseload.functions import cohorts, text
from caseload.functions.dates import week_start
from caseload.functions.sqltext import literal
from caseload.functions.stats import risk_ratio
from caseload.operators.profile import aggregate_columns
from caseload.plans.loading import cleaning
from caseload.plans.reports.severity import (
    filter_by_diagnosis,
    pooled_severity_aggs,
    severity_counts,
)

# Lab result codes (`pcr_resul`) for a conclusive test: detected and not detected.
TESTED_CODES = ("1", "2")


def risk_factor_ratios(
    cases: DataFrame, diagnosis: str = COVID, factors: Sequence[str] = COMORBIDITIES
) -> DataFrame:
    """Compute the mortality risk ratio of each factor, with a 95% confidence interval."""
    cohort = filter_by_diagnosis(cases, diagnosis).select(
        *factors, cohorts.died().alias("died")
    )
    measures = {
        "exposed": lambda factor: f"count_if({factor})",
        "exposed_deaths": lambda factor: f"count_if({factor} AND died)",
        "deaths": lambda factor: "count_if(died)",
    }
    exposure_counts = aggregate_columns(cohort, factors, measures).selectExpr(
        "column_name AS factor",
        "exposed",
        "total_rows - exposed AS unexposed",
        "exposed_deaths",
        "deaths - exposed_deaths AS unexposed_deaths",
    )
    estimate = risk_ratio(
        *map(F.col, ("exposed_deaths", "exposed", "unexposed_deaths", "unexposed"))
    )
    return exposure_counts.withColumns(
        dict(zip(("risk_ratio", "ci_low", "ci_high"), estimate))
    )


def comorbidity_combinations(
    cases: DataFrame, diagnosis: str = COVID, min_support: float = 0.005
) -> DataFrame:
    """Find frequent comorbidity itemsets with support of at least `min_support`, with severity.

    Cases are first aggregated by comorbidity bitmask. There are at most 1,024 bitmasks, so the cost
    of enumerating their subsets does not depend on the number of cases.
    """
    flags = sorted(COMORBIDITIES)
    pattern_counts = severity_counts(
        filter_by_diagnosis(cases, diagnosis),
        [cohorts.flag_mask(flags).alias("pattern")],
    )
    subsets_sql = "filter(sequence(0, pattern), part -> (part & pattern) = part)"
    itemsets = (
        pattern_counts.withColumn("subset", F.explode(F.expr(subsets_sql)))
        .groupBy("subset")
        .agg(*pooled_severity_aggs())
        # Every case contains the empty set, so the maximum count is the cohort size.
        .selectExpr("*", "max(cases) OVER () AS cohort")
    )
    threshold = Fraction(str(min_support))
    factor_names_sql = ", ".join(
        f"if(getbit(subset, {i}) = 1, {literal(f)}, NULL)" for i, f in enumerate(flags)
    )
    return itemsets.filter(
        f"subset > 0 AND cases * {threshold.denominator} >= cohort * {threshold.numerator}"
    ).selectExpr(
        f"concat_ws('+', {factor_names_sql}) AS factors",
        "bit_count(subset) AS size",
        "cases",
        "cases / cohort AS support",
        "icu_rate",
        "death_rate",
    )


def symptom_profile(cases: DataFrame) -> DataFrame:
    """Count how often each symptom is present, absent or not recorded, by diagnosis."""
    measures = {
        "present": lambda symptom: f"count_if({symptom})",
        "recorded": lambda symptom: f"count({symptom})",
    }
    return aggregate_columns(cases, SYMPTOMS, measures, by=["classi_fin"]).selectExpr(
        "classi_fin",
        "column_name AS symptom",
        "present",
        "recorded - present AS absent",
        "total_rows - recorded AS not_recorded",
        "present / total_rows AS prevalence",
        "try_divide(present, recorded) AS prevalence_known",
    )


def other_conditions(cases: DataFrame) -> DataFrame:
    """Compute the case count and death rate for each condition in the free-text field.

    The text is split on commas, semicolons and slashes, and a case counts once per condition.
    """
    tokens_sql = (
        f"transform(split(morb_desc, '[,;/]'), piece -> {text.normalize('piece')})"
    )
    conditions = cases.filter("morb_desc IS NOT NULL").select(
        F.explode(F.expr(f"array_remove(array_distinct({tokens_sql}), '')")).alias(
            "condition"
        ),
        cohorts.died().alias("died"),
    )
    return (
        conditions.groupBy("condition")
        .agg(F.count("*").alias("cases"), F.count_if("died").alias("deaths"))
        .withColumn("death_rate", F.col("deaths") / F.col("cases"))
    )


def virus_positivity(
    export: DataFrame, markers: Sequence[str] = VIRUS_MARKERS
) -> DataFrame:
    """Count tested admissions, positives and coinfections by onset week and virus.

    Reads the raw export because the marker columns are blank unless positive, so the load prunes them.
    """
    projected = export.select(
        "src_seq", "nu_notific", "hospital", "dt_sin_pri", "pcr_resul", *markers
    )
    tested = cleaning.clean_records(cleaning.convert_types(projected)).filter(
        F.col("dt_sin_pri").isNotNull() & F.col("pcr_resul").isin(*TESTED_CODES)
    )
    detections = tested.select(
        week_start("dt_sin_pri").alias("week_start"),
        *((F.col(marker) == dictionary.YES).alias(marker) for marker in markers),
    ).withColumn("viruses", cohorts.count_true(markers))
    measures = {
        "positive": lambda marker: f"count_if({marker})",
        "coinfected": lambda marker: f"count_if({marker} AND viruses > 1)",
    }
    return aggregate_columns(
        detections, markers, measures, by=["week_start"]
    ).selectExpr(
        "week_start",
        "column_name AS virus",
        "total_rows AS tested",
        "positive",
        "coinfected",
        "positive / total_rows AS positivity",
    )
