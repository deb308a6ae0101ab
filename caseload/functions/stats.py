"""Proportions, conditional aggregates and confidence intervals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

Z_95 = 1.96


def share(condition: Column) -> Column:
    """Aggregate the fraction of rows that match a condition, treating null as false."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum a value over the rows that match a condition, returning 0 if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def wilson_interval(
    events: Column, trials: Column, z: float = Z_95
) -> tuple[Column, Column]:
    """Return the Wilson score interval, which is reliable for small samples and rare events."""
    centre = events + z * z / 2
    margin = z * F.sqrt(events * (1 - events / trials) + z * z / 4)
    denominator = trials + z * z
    lower = F.when(events == 0, 0.0).otherwise((centre - margin) / denominator)
    upper = F.when(events == trials, 1.0).otherwise((centre + margin) / denominator)
    return lower, upper


def risk_ratio(
    exposed_events: Column,
    exposed: Column,
    unexposed_events: Column,
    unexposed: Column,
    z: float = Z_95,
) -> tuple[Column, Column, Column]:
    """Return the risk ratio and its log-normal bounds, all null if either group has no events."""
    is_defined = (exposed_events > 0) & (unexposed_events > 0)
    ratio = (exposed_events / exposed) / (unexposed_events / unexposed)
    margin = z * F.sqrt(
        (1 / exposed_events - 1 / exposed) + (1 / unexposed_events - 1 / unexposed)
    )
    return (
        F.when(is_defined, ratio),
        F.when(is_defined, ratio * F.exp(-margin)),
        F.when(is_defined, ratio * F.exp(margin)),
    )
