"""Estimate the effective reproduction number, which shows whether an epidemic is growing."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.dictionary import COVID
from caseload.functions.dates import week_start
from caseload.functions.stats import Z_95
from caseload.operators.aggregate import group_count
from caseload.plans.reports.severity import filter_by_diagnosis

# The usual weak gamma prior on the reproduction number, with mean and standard deviation 5.
_PRIOR_SHAPE, _PRIOR_RATE = 1.0, 0.2


def serial_interval(
    mean: float = 4.7, stddev: float = 2.9, max_days: int = 21
) -> list[float]:
    """Return the serial interval probabilities for lags of 1 to `max_days` days.

    Uses a discretised gamma distribution. The defaults are the published estimates for COVID-19
    (Nishiura et al., 2020).
    """
    shape = (mean / stddev) ** 2
    rate = mean / stddev**2
    density = [
        day ** (shape - 1) * math.exp(-rate * day) for day in range(1, max_days + 1)
    ]
    return [value / sum(density) for value in density]


def reproduction_number(
    cases: DataFrame,
    municipalities: DataFrame,
    diagnosis: str = COVID,
    interval_weights: list[float] | None = None,
) -> DataFrame:
    """Estimate each state's weekly reproduction number `r` (Cori et al., 2013).

    `expected` is the weekly count if every earlier case caused exactly one secondary case, and `r`
    is roughly `cases / expected`, reported with a 95% credible interval. Weeks where either count
    is zero are excluded. Cases are aggregated to daily counts per state before exploding by lag,
    so individual cases are never exploded.
    """
    cohort = filter_by_diagnosis(cases, diagnosis).filter("dt_sin_pri IS NOT NULL")
    daily = (
        group_count(cohort, [F.col("co_mun_res").alias("co_mun"), "dt_sin_pri"])
        .join(municipalities, "co_mun")
        .groupBy("sg_uf", "dt_sin_pri")
        .agg(F.sum("cases").alias("onsets"))
    )
    lag_weights = F.lit([0.0, *(interval_weights or serial_interval())])
    weekly = (
        daily.select("*", F.posexplode(lag_weights).alias("lag", "share"))
        .groupBy(
            "sg_uf", week_start(F.date_add("dt_sin_pri", "lag")).alias("week_start")
        )
        .agg(
            F.expr("sum(if(lag = 0, onsets, 0)) AS cases"),
            F.expr("sum(onsets * share) AS expected"),
        )
        .filter("cases > 0 AND expected > 0")
    )
    shape = F.col("cases") + _PRIOR_SHAPE
    mean = shape / (F.col("expected") + _PRIOR_RATE)
    # Quantiles of the gamma posterior, using the Wilson-Hilferty approximation.
    low, high = (
        mean * (1 - 1 / (9 * shape) + z / (3 * F.sqrt(shape))) ** 3
        for z in (-Z_95, Z_95)
    )
    return weekly.withColumns(
        {"r": mean, "r_low": low, "r_high": high, "growing": low > 1}
    )
