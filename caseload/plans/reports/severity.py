"""Severity reports: ICU and death rates by age, comorbidity, demographics and vaccination."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.dictionary import COMORBIDITIES, COVID, HOME_MUNICIPALITY, VACCINE_DOSES
from caseload.errors import MissingColumnsError
from caseload.functions import cohorts
from caseload.functions.cohorts import AGE_COLUMNS, SEVERITY_COLUMNS
from caseload.functions.stats import wilson_interval
from caseload.operators.aggregate import group_rates
from caseload.operators.columns import require_columns, stack_columns
from caseload.operators.rows import (
    filter_cohort,
    create_local_df,
    sort_by_label,
    union_all,
)

log = logging.getLogger(__name__)

DEMOGRAPHICS = ("cs_sexo", "cs_raca", "cs_escol_n")
# Column names for the case count, ICU rate and death rate in the city report.
AGE_REPORT_METRICS = ("quantidade", "taxa_uti", "taxa_obito")


def filter_by_diagnosis(cases: DataFrame, diagnosis: str) -> DataFrame:
    """Return the cases whose final diagnosis exactly matches `diagnosis`."""
    return filter_cohort(cases, {"classi_fin": diagnosis})


def aggregate_severity(
    cases: DataFrame,
    keys: Sequence[Column | str],
    metric_names: tuple[str, str, str] = ("cases", "icu_rate", "death_rate"),
) -> DataFrame:
    """Compute the case count, ICU rate and death rate per group, aliased to `metric_names`."""
    count, icu_rate, death_rate = metric_names
    return group_rates(
        cases, keys, {icu_rate: cohorts.in_icu(), death_rate: cohorts.died()}, count
    )


def severity_counts(cases: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Count `cases`, `icu` and `deaths` per group. Unlike rates, counts can be re-aggregated."""
    return cases.groupBy(*keys).agg(
        F.count("*").alias("cases"),
        F.count_if(cohorts.in_icu()).alias("icu"),
        F.count_if(cohorts.died()).alias("deaths"),
    )


def pooled_severity_aggs() -> list[Column]:
    """Return aggregates that roll `severity_counts` up to `cases`, `icu_rate` and `death_rate`."""
    return [
        F.expr("sum(cases) AS cases"),
        F.expr("sum(icu) / sum(cases) AS icu_rate"),
        F.expr("sum(deaths) / sum(cases) AS death_rate"),
    ]


def severity_by_age(
    cases: DataFrame, diagnosis: str = COVID, municipality: str = HOME_MUNICIPALITY
) -> DataFrame:
    """Build the city report: severity by age band for the residents of one municipality."""
    filters = {"classi_fin": diagnosis, "co_mun_res": municipality}
    require_columns(
        cases, [*filters, *AGE_COLUMNS, *SEVERITY_COLUMNS], "the age report"
    )
    age_band = cohorts.age_band().alias("grupo_risco")
    return aggregate_severity(
        filter_cohort(cases, filters), [age_band], AGE_REPORT_METRICS
    )


def severity_by_comorbidity(
    cases: DataFrame,
    diagnosis: str = COVID,
    flags: Sequence[str] = COMORBIDITIES,
    cap: int = 3,
) -> DataFrame:
    """Build the national report: severity by comorbidity count, sorted by bucket."""
    require_columns(
        cases, ["classi_fin", *flags, *SEVERITY_COLUMNS], "the comorbidity report"
    )
    report = aggregate_severity(
        filter_by_diagnosis(cases, diagnosis),
        [cohorts.comorbidity_bucket(flags, cap).alias("n_comorbidades")],
        ("total_casos", "taxa_uti", "taxa_letalidade"),
    )
    return sort_by_label(report, ["n_comorbidades"])


def standard_reports(
    cases: DataFrame, diagnosis: str = COVID, municipality: str = HOME_MUNICIPALITY
) -> DataFrame:
    """Union the city and national reports into one DataFrame.

    The load may have pruned a column that a report requires. In that case the report is skipped
    and its missing columns are logged; the other report is still returned.
    """
    report_builders = {
        "age": lambda: severity_by_age(cases, diagnosis, municipality),
        "comorbidity": lambda: severity_by_comorbidity(cases, diagnosis),
    }
    schema = (
        "report string, label string, cases bigint, icu_rate double, death_rate double"
    )
    empty_df = create_local_df(cases.sparkSession, [], schema)
    reports = []
    for name, build_report in report_builders.items():
        try:
            reports.append(
                build_report().select(F.lit(name), "*").toDF(*empty_df.columns)
            )
        except MissingColumnsError as error:
            log.error("Skipping a report: %s", error)
    return union_all(reports or [empty_df])


def cohort_line_list(cases: DataFrame, diagnosis: str = COVID) -> DataFrame:
    """Return one row per admitted case of a diagnosis, with its report groups and outcomes."""
    comorbidity_count = cohorts.count_true(COMORBIDITIES)
    return filter_cohort(cases, {"hospital": True, "classi_fin": diagnosis}).select(
        "src_seq",
        "nu_notific",
        "co_mun_res",
        cohorts.age_band().alias("grupo_risco"),
        comorbidity_count.alias("total_comorbidades"),
        cohorts.top_code(comorbidity_count).alias("n_comorbidades"),
        cohorts.in_icu().alias("icu"),
        cohorts.died().alias("died"),
    )


def severity_cube(cases: DataFrame) -> DataFrame:
    """Compute severity by state, diagnosis and age band, with all subtotals.

    `level` is the grouping ID: the sum of 4 (state), 2 (diagnosis) and 1 (age band) for each
    rolled-up dimension. Cases are pre-aggregated so that the cube's eightfold row expansion
    applies to the counts rather than to the individual cases.
    """
    dimensions = ["sg_uf", "classi_fin", "grupo_risco"]
    counts = severity_counts(
        cases.withColumn("grupo_risco", cohorts.age_band()), dimensions
    )
    cube = counts.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"), *pooled_severity_aggs()
    )
    return cube.select("level", *dimensions, "cases", "icu_rate", "death_rate")


def severity_by_demographics(cases: DataFrame, diagnosis: str = COVID) -> DataFrame:
    """Compute severity by sex, by race and by education, with 95% Wilson CIs for death rates."""
    counts = severity_counts(filter_by_diagnosis(cases, diagnosis), DEMOGRAPHICS)
    low, high = wilson_interval(F.sum("deaths"), F.sum("cases"))
    return (
        stack_columns(
            counts, DEMOGRAPHICS, keep=["cases", "icu", "deaths"], label="dimension"
        )
        .groupBy("dimension", "value")
        .agg(*pooled_severity_aggs(), low.alias("death_low"), high.alias("death_high"))
    )


def count_effective_doses(min_days_before_onset: int = 14) -> Column:
    """Count the distinct vaccine doses given early enough before symptom onset to be effective."""
    dose_exprs = (
        f"if(datediff(dt_sin_pri, {dose}) >= {min_days_before_onset}, {dose}, NULL)"
        for dose in VACCINE_DOSES
    )
    return F.expr(
        f"size(array_distinct(array_compact(array({', '.join(dose_exprs)}))))"
    )


def vaccination_outcomes(
    cases: DataFrame, diagnosis: str = COVID, min_days_before_onset: int = 14
) -> DataFrame:
    """Compute severity by age band and effective dose count for cases with an onset date."""
    cohort = filter_by_diagnosis(cases, diagnosis).filter("dt_sin_pri IS NOT NULL")
    age_band = cohorts.age_band()
    doses = count_effective_doses(min_days_before_onset)
    return aggregate_severity(
        cohort, [age_band.alias("grupo_risco"), doses.alias("doses")]
    )
