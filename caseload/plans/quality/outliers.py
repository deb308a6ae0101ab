"""Outlier detection for notifying units whose data entry patterns differ from their peers'."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload import dictionary
from caseload.functions import parsing, text
from caseload.functions.sqltext import is_in, literal
from caseload.layout import NOTIFICATIONS
from caseload.operators import skew
from caseload.operators.profile import aggregate_columns
from caseload.sources import scratch

LATE_AFTER_DAYS = 21


def _any_of_sql(conditions: Iterable[str]) -> str:
    return " OR ".join(conditions)


def anomaly_signal_exprs() -> dict[str, str]:
    """Return SQL predicates on raw records for signals that reflect the unit, not the patient."""
    coded_cols = ("hospital", "uti", *dictionary.CODE_LABELS)
    delay = f"datediff({parsing.to_date('dt_digita')}, {parsing.to_date('dt_sin_pri')})"
    return {
        "blank_outcome": text.is_blank("evolucao"),
        "blank_diagnosis": text.is_blank("classi_fin"),
        "blank_symptom": _any_of_sql(f"{name} IS NULL" for name in dictionary.SYMPTOMS),
        "unknown_code": _any_of_sql(
            f"{name} = {literal(dictionary.UNKNOWN)}" for name in coded_cols
        ),
        "unlisted_code": _any_of_sql(
            f"NOT {is_in(n, NOTIFICATIONS.listed_codes(n))}" for n in coded_cols
        ),
        "undatable": f"({delay} >= 0) IS NOT TRUE",
        "late_entry": f"{delay} > {LATE_AFTER_DAYS}",
    }


def rank_outlier_units(export: DataFrame, units: DataFrame) -> DataFrame:
    """Rank all notifying units by how far their anomaly signal rates deviate from their peers'.

    Peers are units of the same type. Unit codes missing from the lookup table, including null, are
    not `registered` and form their own peer group. Each signal rate is converted to a funnel plot
    z-score (Spiegelhalter, 2005): the difference from the peer rate on the arcsine scale, scaled by
    the unit's sampling variance plus the between-unit variance. This keeps both a tiny unit with
    one bad record and a huge unit with a slight difference from ranking first. `score` is the L2
    norm of the z-scores; `main_signal` is the signal with the largest absolute z-score, reported
    with its unit and peer rates.
    """
    conditions = anomaly_signal_exprs()
    signals = export.selectExpr(
        f"{text.normalize('co_uni_not')} AS co_uni",
        *(f"{condition} AS {name}" for name, condition in conditions.items()),
    )
    measures = {"hits": lambda name: f"count_if({name})"}
    counts = aggregate_columns(signals, list(conditions), measures, by=["co_uni"])
    unit_lookup = units.select(
        "co_uni", "nm_uni", "tp_uni", F.lit(True).alias("registered")
    )
    rates = counts.join(unit_lookup, "co_uni", "left").fillna({"registered": False})
    rates = rates.withColumn("peers", F.struct("registered", "tp_uni", "column_name"))
    rates = scratch.materialize(rates, "rates")

    # The right side of both joins has only one row per unit type and signal.
    peer_rates = rates.groupBy("peers").agg(
        F.expr("sum(hits) / sum(total_rows) AS peer_rate")
    )
    deviations = rates.join(peer_rates, "peers").withColumn(
        "unit_rate", F.col("hits") / F.col("total_rows")
    )
    deviations = deviations.withColumn(
        "gap", F.expr("asin(sqrt(unit_rate)) - asin(sqrt(peer_rate))")
    )
    # Method-of-moments estimate of the between-unit variance not explained by sampling.
    weight = 4.0 * F.col("total_rows")
    excess = F.sum(weight * F.col("gap") ** 2) - (F.count("*") - 1)
    scale = F.sum(weight) - F.sum(weight**2) / F.sum(weight)
    between_variance = F.greatest(F.try_divide(excess, scale), F.lit(0.0)).alias(
        "spread"
    )
    z_scores = deviations.join(
        deviations.groupBy("peers").agg(between_variance), "peers"
    )
    z_scores = z_scores.withColumn(
        "z", F.col("gap") / F.sqrt(1 / weight + F.col("spread"))
    )

    main_signal_sql = (
        "max(struct(abs(z) AS size, column_name, z, unit_rate, peer_rate)) AS main"
    )
    unit_scores = z_scores.groupBy(
        "co_uni", "nm_uni", "tp_uni", "registered", "total_rows"
    ).agg(F.expr("bround(sqrt(sum(z * z)), 9) AS score"), F.expr(main_signal_sql))
    unit_scores = unit_scores.withColumns(
        {"_all": F.lit(0), "_lowest_first": -F.col("score")}
    )
    unit_scores = scratch.materialize(unit_scores, "scores")
    ranked = skew.with_window_columns(
        unit_scores, ["_all"], ["_lowest_first", "co_uni"], {"rank": F.lit(1)}
    )
    return ranked.selectExpr(
        "rank",
        "co_uni",
        "nm_uni",
        "tp_uni",
        "registered",
        "total_rows AS records",
        "score",
        "main.column_name AS main_signal",
        "main.z AS main_z",
        "main.unit_rate",
        "main.peer_rate",
    )
