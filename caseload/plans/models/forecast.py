"""Forecast weekly case counts by state."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.dates import weeks_between
from caseload.plans.reports.timeline import count_weekly_cases

FORECAST_START_DATE = date(2023, 10, 1)

_LEVEL_WEEKS = 4
_WEEKS_PER_YEAR = 52
# Shrinkage priors: the case counts at which a state's own level and seasonality carry the same
# weight as the national pattern.
_LEVEL_PRIOR = 50
_SEASON_PRIOR = 300


def forecast_weekly_cases(
    cases: DataFrame,
    municipalities: DataFrame,
    start: date = FORECAST_START_DATE,
    weeks: int = 4,
) -> DataFrame:
    """Return each state's weekly `forecast`, `actual` and `naive` counts from the Sunday `start`.

    The forecast is the state's level over the last four weeks, times a seasonal factor: the change
    that followed the same four weeks a year earlier. Small counts are noisy, so both are shrunk
    towards the national pattern, more strongly with fewer cases. The `naive` baseline repeats the
    last observed week. Data on or after `start` is used only for `actual`.
    """
    if start.isoweekday() != 7 or not 0 < weeks < _WEEKS_PER_YEAR - 1:
        raise ValueError("a forecast starts on a Sunday and covers less than a year")
    weekly_df = count_weekly_cases(cases, municipalities, "sg_uf").withColumn(
        "week", weeks_between(F.lit(start), "week_start")
    )

    def sum_cases_sql(first_week: int, last_week: int) -> str:
        return (
            f"coalesce(sum(if(week BETWEEN {first_week} AND {last_week}, cases, 0)), 0)"
        )

    targets_sql = ", ".join(
        f"struct({w} AS week, {sum_cases_sql(w, w)} AS actual,"
        f" {sum_cases_sql(w - _WEEKS_PER_YEAR - 1, w - _WEEKS_PER_YEAR + 1)} / 3 * {_LEVEL_WEEKS} AS then_after)"
        for w in range(weeks)
    )
    state_weeks_df = (
        municipalities.select("sg_uf")
        .distinct()
        .join(weekly_df, "sg_uf", "left")
        .groupBy("sg_uf")
        .agg(
            F.expr(f"{sum_cases_sql(-1, -1)} AS naive"),
            F.expr(f"{sum_cases_sql(-_LEVEL_WEEKS, -1)} AS recent"),
            F.expr(f"{sum_cases_sql(-_WEEKS_PER_YEAR, -1)} AS year"),
            F.expr(
                f"{sum_cases_sql(-_WEEKS_PER_YEAR - _LEVEL_WEEKS, -_WEEKS_PER_YEAR - 1)} AS then_before"
            ),
            F.expr(f"array({targets_sql}) AS targets"),
        )
        .select("*", F.inline("targets"))
    )

    def national_sum_sql(column: str) -> str:
        return f"double(sum({column}) OVER (PARTITION BY week))"

    # Seasonality cannot be estimated without prior-year cases, so the level is carried forward.
    before_sql = national_sum_sql("then_before")
    after_sql = national_sum_sql("then_after")
    with_national_df = state_weeks_df.selectExpr(
        "*",
        f"coalesce(try_divide(year * {national_sum_sql('recent')}, {national_sum_sql('year')}), 0) AS usual",
        f"if({before_sql} = 0, 1, ({after_sql} + {_LEVEL_PRIOR}) / ({before_sql} + {_LEVEL_PRIOR}))"
        " AS national_change",
    )
    level_sql = (
        f"usual * (recent + {_LEVEL_PRIOR}) / (usual + {_LEVEL_PRIOR}) / {_LEVEL_WEEKS}"
    )
    seasonal_sql = f"(then_after + {_SEASON_PRIOR} * national_change) / (then_before + {_SEASON_PRIOR})"
    return with_national_df.select(
        "sg_uf",
        F.date_add(F.lit(start), 7 * F.col("week")).alias("week_start"),
        "actual",
        "naive",
        F.expr(
            f"{level_sql} * if(then_before = 0, national_change, {seasonal_sql})"
        ).alias("forecast"),
    )
