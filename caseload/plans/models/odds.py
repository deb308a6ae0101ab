"""Adjusted odds ratios of death by comorbidity, and bootstrap intervals for death rate gaps."""

import numpy as np
from pyspark.sql import DataFrame

from caseload.dictionary import AGE_BANDS, COMORBIDITIES, COVID
from caseload.errors import ConvergenceError
from caseload.functions import cohorts
from caseload.operators.rows import create_local_df
from caseload.plans.reports.severity import filter_by_diagnosis, severity_counts

# Age bands encoded as dummy variables; adults are the reference category.
_AGE_BAND_TERMS = (AGE_BANDS[0], AGE_BANDS[-1])
_NEWTON_STEPS = 200


def adjusted_death_odds(
    cases: DataFrame, diagnosis: str = COVID, penalty: float = 1.0
) -> DataFrame:
    """Estimate the odds ratio of death for each comorbidity and age band, adjusted for the others.

    Fits a logistic regression with a ridge `penalty` on all terms except the intercept. Cases with
    identical features enter the likelihood only through their counts, so one pass aggregates any
    cohort to at most 3,072 groups, on which Newton's method finds the exact optimum. Returns an
    empty DataFrame if no cases or all cases died.
    """
    feature_cols = [
        cohorts.flag_mask(COMORBIDITIES).alias("flags"),
        cohorts.age_band().alias("band"),
    ]
    counts = sorted(
        severity_counts(filter_by_diagnosis(cases, diagnosis), feature_cols).collect()
    )
    trials = np.array([row.cases for row in counts])
    deaths = np.array([row.deaths for row in counts])

    terms = []
    if 0 < deaths.sum() < trials.sum():
        design_matrix = np.array(
            [
                [1, *(row.flags >> bit & 1 for bit in range(len(COMORBIDITIES)))]
                + [row.band == band for band in _AGE_BAND_TERMS]
                for row in counts
            ]
        )
        odds_ratios = np.exp(_fit_ridge_logit(design_matrix, trials, deaths, penalty))
        term_names = ("intercept", *COMORBIDITIES, *_AGE_BAND_TERMS)
        terms = [
            {"term": name, "cases": int(count), "odds_ratio": float(ratio)}
            for name, count, ratio in zip(
                term_names, trials @ design_matrix, odds_ratios
            )
        ]
    return create_local_df(
        cases.sparkSession, terms, "term string, cases bigint, odds_ratio double"
    )


def _fit_ridge_logit(
    design_matrix: np.ndarray, trials: np.ndarray, events: np.ndarray, penalty: float
) -> np.ndarray:
    """Return binomial logit coefficients, treating the first column as an unpenalised intercept."""
    ridge = np.diag([0.0] + [penalty] * (design_matrix.shape[1] - 1))
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -design_matrix @ coefficients))
        gradient = design_matrix.T @ (events - trials * probs) - ridge @ coefficients
        neg_hessian = (
            design_matrix.T * (trials * probs * (1 - probs))
        ) @ design_matrix + ridge
        step = np.linalg.solve(neg_hessian, gradient)
        # A full step can overshoot far from the optimum, so cap each group's log-odds change at 1.
        max_logit_change = np.abs(design_matrix @ step).max()
        coefficients += step / max(max_logit_change, 1.0)
        if max_logit_change < 1e-10:
            return coefficients
    raise ConvergenceError(
        f"the odds still moved after {_NEWTON_STEPS} steps; raise the penalty"
    )


def bootstrap_death_rate_gaps(
    cases: DataFrame, diagnosis: str = COVID, num_resamples: int = 4000, seed: int = 0
) -> DataFrame:
    """Return each comorbidity bucket's death rate minus bucket `0`'s, with a 95% bootstrap CI.

    The number of deaths in n rows sampled with replacement from a bucket is exactly binomial, so
    each resample is a single binomial draw and no resampled rows are materialised.
    """
    bucket = cohorts.comorbidity_bucket().alias("bucket")
    counts = sorted(
        severity_counts(filter_by_diagnosis(cases, diagnosis), [bucket]).collect()
    )
    rng = np.random.default_rng(seed)
    rates = {row.bucket: row.deaths / row.cases for row in counts}
    resampled_rates = {
        row.bucket: rng.binomial(row.cases, rates[row.bucket], num_resamples)
        / row.cases
        for row in counts
    }

    gaps = []
    for row in counts:
        if row.bucket != "0" and "0" in rates:
            low, high = np.percentile(
                resampled_rates[row.bucket] - resampled_rates["0"], [2.5, 97.5]
            ).tolist()
            gap = rates[row.bucket] - rates["0"]
            gaps.append(
                dict(
                    n_comorbidades=row.bucket,
                    cases=row.cases,
                    gap=gap,
                    ci_low=low,
                    ci_high=high,
                )
            )
    schema = (
        "n_comorbidades string, cases bigint, gap double, ci_low double, ci_high double"
    )
    return create_local_df(cases.sparkSession, gaps, schema)
