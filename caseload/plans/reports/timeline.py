"""Time series reports: epidemic curve, outbreak alerts, reporting delay and nowcasting.

Cases are first aggregated by week or day. Window functions then run over one row per period in
each series, so window partitions do not grow with the number of cases.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from caseload import dictionary
from caseload.functions import text
from caseload.functions.dates import month_start, week_start, weeks_between
from caseload.functions.stats import sum_if
from caseload.operators.aggregate import (
    cumulative_histogram,
    exact_percentile,
    group_count,
)
from caseload.plans.loading.cleaning import convert_types
from caseload.plans.reports.severity import severity_counts


def with_onset_week(cases: DataFrame) -> DataFrame:
    """Drop cases without an onset date and add the `week_start` of the onset week."""
    return cases.filter("dt_sin_pri IS NOT NULL").withColumn(
        "week_start", week_start("dt_sin_pri")
    )


def count_weekly_cases(
    cases: DataFrame, municipalities: DataFrame, area_col: str
) -> DataFrame:
    """Count `cases` per `week_start` and `area_col`, looked up by municipality of residence."""
    counts = group_count(
        with_onset_week(cases), [F.col("co_mun_res").alias("co_mun"), "week_start"]
    )
    area_lookup = municipalities.filter(F.col(area_col).isNotNull()).select(
        "co_mun", area_col
    )
    joined = counts.join(area_lookup, "co_mun")
    return joined.groupBy(area_col, "week_start").agg(F.sum("cases").alias("cases"))


def weekly_range_window(
    partition_cols: list[str], start: int | None, end: int
) -> WindowSpec:
    """Return a range window between week offsets `start` (None: unbounded) and `end` (0: current)."""
    start_days = Window.unboundedPreceding if start is None else 7 * start
    window = Window.partitionBy(*partition_cols).orderBy(F.unix_date("week_start"))
    return window.rangeBetween(start_days, 7 * end)


def weekly_case_curve(cases: DataFrame) -> DataFrame:
    """Count weekly cases and deaths by state and diagnosis.

    Includes the 4-week moving average, running total and week-over-week growth ratio of cases.
    """
    series_keys = ["sg_uf", "classi_fin"]
    weekly = severity_counts(with_onset_week(cases), [*series_keys, "week_start"]).drop(
        "icu"
    )
    total = F.sum("cases")
    return weekly.withColumns(
        {
            "avg_4_weeks": total.over(weekly_range_window(series_keys, -3, 0)) / 4,
            "cumulative_cases": total.over(weekly_range_window(series_keys, None, 0)),
            "growth": F.col("cases")
            / total.over(weekly_range_window(series_keys, -1, -1)),
        }
    )


def outbreak_alerts(
    cases: DataFrame,
    municipalities: DataFrame,
    baseline_weeks: int = 8,
    z_threshold: int = 3,
    min_cases: int = 5,
) -> DataFrame:
    """Return the weeks in which a health region's case count is unusually high.

    A week alerts if it has at least `min_cases` cases and exceeds the baseline mean by more than
    `z_threshold` standard deviations. Weeks without cases count as zero. The comparison is scaled
    by `baseline_weeks` to use integer arithmetic, so that floating-point error cannot turn a tie
    into an alert.
    """
    baseline_window = weekly_range_window(["co_regiao"], -baseline_weeks, -1)
    count = F.col("cases").cast("decimal(16)")
    total = F.coalesce(F.sum(count).over(baseline_window), F.lit(0)).cast("decimal(17)")
    sum_of_squares = F.coalesce(F.sum(count * count).over(baseline_window), F.lit(0))
    weekly = count_weekly_cases(cases, municipalities, "co_regiao").withColumns(
        {
            "total": total,
            "excess": (count * baseline_weeks - total).cast("decimal(18)"),
            "spread": sum_of_squares * baseline_weeks - total * total,
        }
    )
    alerts = weekly.filter(
        f"cases >= {min_cases} AND excess > 0 AND excess * excess > {z_threshold**2} * spread"
    )
    return alerts.selectExpr(
        "co_regiao",
        "week_start",
        "cases",
        f"double(total) / {baseline_weeks} AS baseline_mean",
        f"sqrt(spread) / {baseline_weeks} AS baseline_sd",
    )


def reporting_delay(cases: DataFrame) -> DataFrame:
    """Summarise days from onset to data entry by state and month, with exact median and p90.

    Records entered before their onset date are counted as `negative` and excluded from the other
    metrics.
    """
    delay = F.datediff("dt_digita", "dt_sin_pri")
    delays = cases.filter(delay.isNotNull()).select(
        "sg_uf",
        month_start("dt_sin_pri").alias("onset_month"),
        F.when(delay >= 0, delay).alias("days"),
    )
    days = F.col("days")
    valid_count = F.max("group_rows")
    return (
        cumulative_histogram(delays, ["sg_uf", "onset_month"], "days")
        .groupBy("sg_uf", "onset_month")
        .agg(
            valid_count.alias("cases"),
            sum_if(days.isNull(), "rows").alias("negative"),
            exact_percentile("days", 50).alias("median_days"),
            exact_percentile("days", 90).alias("p90_days"),
            F.try_divide(F.sum(days * F.col("rows")), valid_count).alias("mean_days"),
            F.try_divide(sum_if(days <= 7, "rows"), valid_count).alias("within_7_days"),
        )
    )


def nowcast_recent_weeks(
    cases: DataFrame, as_of: date = date(2023, 12, 30), horizon: int = 12
) -> DataFrame:
    """Return the cases `reported` by `as_of` and the `expected` final count for each onset week.

    Uses the chain-ladder method: older weeks give a development factor for each week of reporting
    delay, and recent weeks are scaled by their remaining factors, up to `horizon` weeks of delay.
    """
    known = cases.filter(
        (F.col("dt_sin_pri") <= F.col("dt_digita")) & (F.col("dt_digita") <= as_of)
    )
    delay = weeks_between("dt_sin_pri", "dt_digita").alias("delay")
    triangle = group_count(with_onset_week(known), ["week_start", delay]).withColumn(
        "age_weeks", weeks_between("week_start", F.lit(as_of))
    )

    def sum_sql(lag: int, max_delay: int) -> str:
        return f"sum(if(age_weeks > {lag} AND delay <= {max_delay}, cases, 0))"

    factor_exprs = (
        f"coalesce(try_divide({sum_sql(d, d + 1)}, {sum_sql(d, d)}), 1D)"
        for d in range(horizon)
    )
    factors = triangle.selectExpr(f"array({', '.join(factor_exprs)})").scalar()
    remaining = f"slice(factors, age_weeks + 1, {horizon})"
    return (
        triangle.groupBy("week_start", "age_weeks")
        .agg(F.sum("cases").alias("reported"))
        .withColumn("factors", factors)
        .withColumn(
            "expected",
            F.expr(f"reduce({remaining}, double(reported), (n, by) -> n * by)"),
        )
        .drop("factors")
    )


def distinct_patients(export: DataFrame, precision: int = 14) -> DataFrame:
    """Count admissions and approximate distinct patient IDs by state and month, with subtotals.

    `level` is 0 for state and month, 1 for state, 2 for month and 3 for the grand total. Subtotals
    merge the per-group HyperLogLog sketches, so a patient in several groups is counted once.
    """
    admitted = export.filter(F.col("hospital") == dictionary.YES)
    records = convert_types(
        admitted.select("sg_uf", "dt_sin_pri", "id_pacient")
    ).select(
        "sg_uf",
        month_start("dt_sin_pri").alias("onset_month"),
        F.expr(text.normalize_identifier("id_pacient")).alias("patient"),
    )
    sketches = (
        records.filter("patient IS NOT NULL")
        .groupBy("sg_uf", "onset_month")
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg("patient", precision).alias("sketch"),
        )
    )
    totals = sketches.cube("sg_uf", "onset_month").agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("records").alias("records"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_patients"),
    )
    return totals.select("level", "sg_uf", "onset_month", "records", "approx_patients")
