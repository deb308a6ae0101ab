"""Adjust death rates for missing outcomes by raking the weights of closed cases."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.dictionary import AGE_BANDS, COVID
from caseload.functions import cohorts
from caseload.plans.reports.severity import filter_by_diagnosis
from caseload.sources import scratch

# Each state's cases are cross-tabulated by ICU status (yes, no, unknown) and age band.
_GRID_SHAPE = (3, len(AGE_BANDS))
_CELL_INDICES = range(_GRID_SHAPE[0] * _GRID_SHAPE[1])


def raked_death_rates(
    cases: DataFrame, diagnosis: str = COVID, iterations: int = 20
) -> DataFrame:
    """Return each state's unweighted and raked death rates among closed cases.

    Each iteration scales the weights of closed cases to match the marginal totals of all cases by
    state, then by ICU status, then by age band (iterative proportional fitting). Every weight is
    the product of a state factor and a grid cell factor. State factors are computed on the
    executors, so each iteration collects only the nine grid totals to the driver.
    """
    state_counts_df = scratch.checkpoint(
        _counts_by_state(filter_by_diagnosis(cases, diagnosis))
    )
    target_totals = _collect_grid_totals(state_counts_df, "all_cases")
    state_counts_df = state_counts_df.filter("closed > 0")

    cell_factors = np.ones(_GRID_SHAPE)
    state_factor = F.lit(1.0)
    for _ in range(iterations):
        state_factor = F.col("cases") / _weighted_sum("closed_cases", cell_factors)
        scaled_totals = _collect_grid_totals(
            state_counts_df.withColumn("factor", state_factor), "factor * closed_cases"
        )
        for axis in (1, 0):
            marginals = (scaled_totals * cell_factors).sum(axis, keepdims=True)
            target_marginals = target_totals.sum(axis, keepdims=True)
            cell_factors *= np.divide(
                target_marginals,
                marginals,
                out=np.ones_like(marginals),
                where=marginals > 0,
            )

    weighted_closed = _weighted_sum("closed_cases", cell_factors)
    return state_counts_df.select(
        "sg_uf",
        "cases",
        "closed",
        (state_factor * weighted_closed).alias("weight_sum"),
        (_weighted_sum("deaths", np.ones(_GRID_SHAPE)) / F.col("closed")).alias(
            "closed_rate"
        ),
        (_weighted_sum("deaths", cell_factors) / weighted_closed).alias("raked_rate"),
    )


def _counts_by_state(cohort_df: DataFrame) -> DataFrame:
    """Return one row per state, with arrays of case, closed case and death counts per grid cell."""
    icu_index = F.when(F.col("uti"), 0).when(~F.col("uti"), 1).otherwise(2)
    band_index = F.array_position(F.lit(list(AGE_BANDS)), cohorts.age_band()) - 1
    indexed_df = cohort_df.select(
        "sg_uf",
        (icu_index * _GRID_SHAPE[1] + band_index).alias("cell"),
        cohorts.has_outcome().alias("is_closed"),
        cohorts.died().alias("died"),
    )

    def count_per_cell(condition: str) -> Column:
        return F.expr(
            f"array({', '.join(f'count_if(cell = {c} AND {condition})' for c in _CELL_INDICES)})"
        )

    return indexed_df.groupBy("sg_uf").agg(
        F.count("*").alias("cases"),
        F.count_if("is_closed").alias("closed"),
        count_per_cell("true").alias("all_cases"),
        count_per_cell("is_closed").alias("closed_cases"),
        count_per_cell("died").alias("deaths"),
    )


def _weighted_sum(counts_col: str, factors: np.ndarray) -> Column:
    """Return the dot product of a state's array of counts and the cell factors."""
    factors_sql = (
        f"array({', '.join(f'{factor!r}D' for factor in factors.ravel().tolist())})"
    )
    return F.expr(
        f"reduce(zip_with({counts_col}, {factors_sql}, (n, by) -> n * by), 0D, (a, b) -> a + b)"
    )


def _collect_grid_totals(state_counts_df: DataFrame, counts_sql: str) -> np.ndarray:
    totals_df = state_counts_df.selectExpr(
        *(f"coalesce(double(sum({counts_sql}[{c}])), 0D)" for c in _CELL_INDICES)
    )
    return np.reshape(totals_df.collect()[0], _GRID_SHAPE)
