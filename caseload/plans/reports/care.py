"""Hospital care reports: length of stay, ICU occupancy, survival and unit comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload import dictionary
from caseload.functions import cohorts
from caseload.operators.aggregate import cumulative_histogram, exact_percentile
from caseload.operators.columns import stack_columns
from caseload.operators.skew import join_lookup
from caseload.plans.reports.severity import filter_by_diagnosis, severity_counts


def _with_length_of_stay(cases: DataFrame, output_col: str) -> DataFrame:
    """Keep cases admitted on or before their outcome date and add the length of stay in days."""
    closed_cases = cases.filter("dt_interna <= dt_evoluca")
    return closed_cases.withColumn(output_col, F.datediff("dt_evoluca", "dt_interna"))


def length_of_stay(cases: DataFrame) -> DataFrame:
    """Summarise length of stay by diagnosis, outcome and ICU status, with exact percentiles."""
    group_cols = ["classi_fin", "evolucao", "icu"]
    stays = _with_length_of_stay(cases, "days").withColumn("icu", cohorts.in_icu())
    bed_days = F.sum(F.col("days") * F.col("rows"))
    return (
        cumulative_histogram(stays, group_cols, "days")
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("stays"),
            bed_days.alias("bed_days"),
            (bed_days / F.sum("rows")).alias("mean_days"),
            exact_percentile("days", 50).alias("median_days"),
            exact_percentile("days", 90).alias("p90_days"),
        )
    )


def icu_daily_census(cases: DataFrame, units: DataFrame) -> DataFrame:
    """Compare daily ICU occupancy per unit with bed capacity, including entry and exit days.

    Stays are not exploded into one row per day. Entries and exits are counted per day, a running
    sum gives the occupancy, and only the gaps between consecutive events are forward-filled.
    """
    stays = cases.filter("uti AND co_uni_not IS NOT NULL AND dt_entuti <= dt_saiduti")
    events = (
        stays.selectExpr(
            "co_uni_not",
            "stack(2, dt_entuti, true, dt_saiduti, false) AS (since, entry)",
        )
        .groupBy("co_uni_not", "since")
        .agg(
            F.expr("count_if(entry) AS entered"), F.expr("count_if(NOT entry) AS left")
        )
    )
    unit_window = Window.partitionBy("co_uni_not").orderBy("since")
    intervals = events.withColumns(
        {
            "staying": F.sum(F.col("entered") - F.col("left")).over(unit_window),
            "next_event": F.lead("since").over(unit_window),
        }
    )
    beds = units.selectExpr("co_uni AS co_uni_not", "leitos_uti")
    last_offset = "if(staying > 0, datediff(next_event, since) - 1, 0)"
    days = intervals.join(beds, "co_uni_not", "left").selectExpr(
        "*", f"explode(sequence(0, {last_offset})) AS offset"
    )
    return days.selectExpr(
        "co_uni_not",
        "date_add(since, offset) AS day",
        "staying + if(offset = 0, left, 0) AS patients",
        "if(offset = 0, entered, 0) AS entries",
        "if(offset = 0, left, 0) AS exits",
        "leitos_uti",
    ).withColumn("over_capacity", F.col("patients") > F.col("leitos_uti"))


def survival_by_comorbidity(
    cases: DataFrame, diagnosis: str = dictionary.COVID
) -> DataFrame:
    """Estimate Kaplan-Meier survival by days since admission for each comorbidity bucket.

    Any outcome other than death from the illness, including unknown, censors the case on that day.
    """
    stays = _with_length_of_stay(filter_by_diagnosis(cases, diagnosis), "day")
    daily = severity_counts(
        stays, [cohorts.comorbidity_bucket().alias("n_comorbidades"), "day"]
    )
    bucket_window = Window.partitionBy("n_comorbidades")
    running_window = bucket_window.orderBy("day")
    at_risk = (
        F.sum("cases").over(bucket_window)
        - F.sum("cases").over(running_window)
        + F.col("cases")
    )
    return daily.withColumn("at_risk", at_risk).select(
        "n_comorbidades",
        "day",
        "at_risk",
        "deaths",
        (F.col("cases") - F.col("deaths")).alias("censored"),
        F.product(1 - F.col("deaths") / F.col("at_risk"))
        .over(running_window)
        .alias("survival"),
    )


def unit_mortality_ratios(cases: DataFrame) -> DataFrame:
    """Compute each unit's ratio of observed deaths to deaths expected at national rates.

    Rates are stratified by diagnosis, age band and comorbidity bucket (indirect standardisation).
    """
    strata_cols = ["classi_fin", "band", "bucket"]
    stratified = cases.withColumns(
        {"band": cohorts.age_band(), "bucket": cohorts.comorbidity_bucket()}
    )
    counts = severity_counts(stratified, ["co_uni_not", *strata_cols])
    national_rates = counts.groupBy(*strata_cols).agg(
        F.expr("sum(deaths) / sum(cases) AS risk")
    )
    return (
        join_lookup(counts, national_rates, strata_cols)
        .groupBy("co_uni_not")
        .agg(
            F.sum("cases").alias("cases"),
            F.sum("deaths").alias("deaths"),
            F.expr("sum(cases * risk) AS expected"),
        )
        .withColumn("ratio", F.try_divide("deaths", "expected"))
    )


def care_quantiles(
    cases: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 1000,
) -> DataFrame:
    """Compute approximate quantiles of age, BMI and days to admission by diagnosis.

    Each quantile is an observed value with a relative rank error of at most 1 / `accuracy`.
    """
    measures = {
        "age_years": F.when(
            F.col("tp_idade") == dictionary.AGE_IN_YEARS, F.col("nu_idade_n")
        ),
        "bmi": F.col("obes_imc"),
        "days_to_admission": F.datediff("dt_interna", "dt_sin_pri"),
    }
    values = cases.select(
        "classi_fin", *(m.cast("double").alias(n) for n, m in measures.items())
    )
    quantiles = F.percentile_approx(
        "value", [percent / 100 for percent in percentiles], accuracy
    )
    return (
        stack_columns(values, list(measures), keep=["classi_fin"], label="measure")
        # Spark orders NaN above infinity, so this filters out both.
        .filter(F.abs("value") < float("inf"))
        .groupBy("classi_fin", "measure")
        .agg(
            F.count("*").alias("n"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("at"),
        )
        .selectExpr("classi_fin", "measure", "explode(at) AS (percent, value)", "n")
        .select("classi_fin", "measure", "percent", "n", "value")
    )
