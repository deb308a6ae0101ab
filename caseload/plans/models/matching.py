"""Estimate the effect of vaccination on the death rate using propensity score matching.

Age is a confounder: older patients have higher vaccination and death rates, so a crude comparison
makes vaccines look harmful.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.dictionary import AGE_IN_YEARS, COMORBIDITIES, COVID, VACCINE_DOSES
from caseload.functions import cohorts
from caseload.functions.stats import Z_95
from caseload.plans.models import classifier
from caseload.plans.models.classifier import AGE_BIN_EDGES, FeatureSpec
from caseload.plans.reports.severity import filter_by_diagnosis, count_effective_doses

CONFOUNDERS = FeatureSpec(COMORBIDITIES, onset_month=True)


def matched_vaccine_effect(
    cases: DataFrame, diagnosis: str = COVID, caliper: float = 0.2
) -> DataFrame:
    """Compare the death rates of vaccinated cases and matched unvaccinated controls by age band.

    A closed case is vaccinated if it had a dose at least 14 days before onset, and unvaccinated if
    the form says so and records no dose; all other cases are excluded. Cases are stratified by age
    group and by log-odds of vaccination, in bins of width `caliper`. Each vaccinated case is
    matched to all controls in its stratum, which split its weight. This uses every available
    control and needs only aggregate counts, not explicit pairs. `matched` counts the vaccinated
    cases with at least one control; the `all` row pools the age bands.

    `risk_difference` is the average treatment effect on the treated (ATT), reported with a 95%
    confidence interval. `effectiveness` is one minus the risk ratio. `propensity_gap_after` should
    be near zero.
    """
    has_no_dose = F.coalesce(*VACCINE_DOSES).isNull()
    is_vaccinated = F.when(count_effective_doses() > 0, True).when(
        ~F.col("vacina_cov") & has_no_dose, False
    )
    cohort_df = filter_by_diagnosis(cases, diagnosis).filter(
        cohorts.has_outcome() & is_vaccinated.isNotNull()
    )
    death_count = F.count_if(cohorts.died()).alias("deaths")
    counts_df = classifier.count_feature_combinations(
        cohort_df, CONFOUNDERS, is_vaccinated, death_count
    )
    scored_df = classifier.with_probabilities(
        counts_df, CONFOUNDERS, classifier.fit(counts_df, CONFOUNDERS)
    )

    def build_arm_aggs(arm: str, label: int) -> list[Column]:
        metrics = {
            "cases": "weight",
            "deaths": "deaths",
            "propensity": "weight * probability[1]",
        }
        return [
            F.expr(f"sum(if(label = {label}, {sql}, 0)) AS {arm}_{name}")
            for name, sql in metrics.items()
        ]

    logit_bin = F.expr(
        f"floor(ln(probability[1] / probability[0]) / {caliper}) AS like_odds"
    )
    min_age = F.get(F.lit([0, *AGE_BIN_EDGES]), F.col("age_group"))
    strata_df = (
        scored_df.groupBy("age_group", logit_bin)
        .agg(*build_arm_aggs("treated", 1), *build_arm_aggs("control", 0))
        .withColumns({"years": min_age, "unit": F.lit(AGE_IN_YEARS)})
        .withColumn("grupo_risco", cohorts.age_band("years", "unit"))
        .withColumn("paired", F.expr("treated_cases > 0 AND control_cases > 0"))
        .withColumn(
            "control_weight", F.expr("if(paired, treated_cases / control_cases, 0)")
        )
    )
    return _estimate_effects(strata_df)


def _estimate_effects(strata_df: DataFrame) -> DataFrame:
    def crude_diff_sql(metric: str) -> str:
        means = (
            f"try_divide(sum({arm}_{metric}), sum({arm}_cases))"
            for arm in ("treated", "control")
        )
        return " - ".join(means)

    matched_count_sql = "sum(if(paired, treated_cases, 0))"

    def treated_mean_sql(metric: str) -> str:
        return f"try_divide(sum(if(paired, treated_{metric}, 0)), {matched_count_sql})"

    def control_mean_sql(metric: str) -> str:
        return (
            f"try_divide(sum(control_weight * control_{metric}), {matched_count_sql})"
        )

    agg_exprs = {
        "vaccinated": "sum(treated_cases)",
        "matched": matched_count_sql,
        "controls": "sum(if(paired, control_cases, 0))",
        "crude_difference": crude_diff_sql("deaths"),
        "vaccinated_death_rate": treated_mean_sql("deaths"),
        "control_death_rate": control_mean_sql("deaths"),
        "propensity_gap_before": crude_diff_sql("propensity"),
        "propensity_gap_after": f"{treated_mean_sql('propensity')} - {control_mean_sql('propensity')}",
        # Unequal weights reduce the effective sample size of the controls (Kish's formula).
        "effective": f"try_divide(pow({matched_count_sql}, 2), sum(pow(control_weight, 2) * control_cases))",
    }
    pooled_df = strata_df.rollup("grupo_risco").agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )
    margin_sql = (
        f"{Z_95} * sqrt(try_divide(vaccinated_death_rate * (1 - vaccinated_death_rate), matched)"
        " + greatest(control_death_rate * (1 - control_death_rate), 0) / effective)"
    )
    return pooled_df.selectExpr(
        "coalesce(grupo_risco, 'all') AS grupo_risco",
        "vaccinated",
        "matched",
        "controls",
        "crude_difference",
        "vaccinated_death_rate",
        "control_death_rate",
        "vaccinated_death_rate - control_death_rate AS risk_difference",
        f"vaccinated_death_rate - control_death_rate - {margin_sql} AS ci_low",
        f"vaccinated_death_rate - control_death_rate + {margin_sql} AS ci_high",
        "1 - try_divide(vaccinated_death_rate, control_death_rate) AS effectiveness",
        "propensity_gap_before",
        "propensity_gap_after",
    )
