"""Test statistical estimates against their definitions, and predictions against held-out cases."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseload.dictionary import (
    COMORBIDITIES,
    COVID,
    DEATH,
    OUTCOMES,
    SYMPTOMS,
    VACCINE_DOSES,
)
from caseload.plans.models import clusters, forecast, matching, odds, raking, risk
from caseload.plans.reports import transmission
from caseload.sources import folder
from tests import brute_force
from tests.made_up import frame
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def odd_cases(spark, odd_dir):
    return folder.cases(spark, odd_dir)


@pytest.fixture(scope="module")
def cases(spark, large_dir):
    return folder.cases(spark, large_dir)


def collect_covid_cohort(cases_df) -> list:
    columns = ("sg_uf", "uti", "evolucao", "tp_idade", "nu_idade_n", *COMORBIDITIES)
    return cases_df.filter(F.col("classi_fin") == COVID).select(*columns).collect()


@pytest.mark.parametrize("separated", [False, True])
def test_odds_ratios_maximise_penalised_likelihood(odd_cases, separated):
    if separated:
        odd_cases = odd_cases.withColumn("evolucao", F.when(F.col("renal"), DEATH))
    estimates = odds.adjusted_death_odds(odd_cases).collect()
    rows = collect_covid_cohort(odd_cases)

    def get_feature_value(row, term: str) -> bool:
        if term in COMORBIDITIES:
            return bool(row[term])
        return term in ("intercept", brute_force.age_band(row))

    design = np.array(
        [
            [get_feature_value(row, estimate.term) for estimate in estimates]
            for row in rows
        ],
        dtype=float,
    )
    coefficients = np.log([estimate.odds_ratio for estimate in estimates])
    probabilities = 1 / (1 + np.exp(-design @ coefficients))
    residuals = np.array([row.evolucao == DEATH for row in rows]) - probabilities
    penalty = coefficients * [estimate.term != "intercept" for estimate in estimates]
    assert len(estimates) == 13 and np.abs(design.T @ residuals - penalty).max() < 1e-8
    assert [estimate.cases for estimate in estimates] == design.sum(axis=0).tolist()


def test_odds_ratios_are_empty_when_all_cases_died(odd_cases):
    assert (
        odds.adjusted_death_odds(
            odd_cases.withColumn("evolucao", F.lit(DEATH))
        ).collect()
        == []
    )


def test_raking_matches_row_level_reweighting(odd_cases):
    # One state and one ICU group have no closed cases and must be skipped.
    is_open = F.col("sg_uf").eqNullSafe("CC") | F.col("uti").isNull()
    odd_cases = odd_cases.withColumn("evolucao", F.when(~is_open, F.col("evolucao")))
    rows = collect_covid_cohort(odd_cases)
    weights = {i: 1.0 for i, row in enumerate(rows) if row.evolucao in OUTCOMES}
    for margin in [
        lambda row: row.sg_uf,
        lambda row: row.uti,
        brute_force.age_band,
    ] * 20:
        sizes = Counter(map(margin, rows))
        groups = brute_force.group_by(weights, lambda i: margin(rows[i]))
        for group, indices in groups.items():
            scale = sizes[group] / sum(weights[i] for i in indices)
            weights |= {i: weights[i] * scale for i in indices}

    expected = []
    for state, indices in brute_force.group_by(
        weights, lambda i: rows[i].sg_uf
    ).items():
        death_indices = [i for i in indices if rows[i].evolucao == DEATH]
        total_weight = sum(weights[i] for i in indices)
        size = sum(row.sg_uf == state for row in rows)
        raked_rate = sum(weights[i] for i in death_indices) / total_weight
        expected.append(
            (
                state,
                size,
                len(indices),
                total_weight,
                len(death_indices) / len(indices),
                float(raked_rate),
            )
        )
    assert_rows_equal(raking.raked_death_rates(odd_cases), expected)


def test_bootstrap_intervals_match_row_level_resampling(odd_cases):
    rng = np.random.default_rng(1)
    resampled_rates = {
        name: rng.choice(
            [row.evolucao == DEATH for row in rows], (4000, len(rows))
        ).mean(axis=1)
        for name, rows in brute_force.group_by(
            collect_covid_cohort(odd_cases), brute_force.bucket
        ).items()
    }
    rate_diffs = odds.bootstrap_death_rate_gaps(odd_cases).collect()
    assert {diff.n_comorbidades for diff in rate_diffs} == resampled_rates.keys() - {
        "0"
    }
    for diff in rate_diffs:
        replicates = resampled_rates[diff.n_comorbidades] - resampled_rates["0"]
        bounds = np.percentile(replicates, [2.5, 97.5])
        assert (diff.ci_low, diff.ci_high) == pytest.approx(
            bounds, abs=0.5 * replicates.std()
        )


def test_bootstrap_intervals_match_normal_approximation(cases):
    groups = brute_force.group_by(collect_covid_cohort(cases), brute_force.bucket)
    rate = {
        name: np.mean([row.evolucao == DEATH for row in rows])
        for name, rows in groups.items()
    }
    variance = {
        name: rate[name] * (1 - rate[name]) / len(rows) for name, rows in groups.items()
    }
    rate_diffs = odds.bootstrap_death_rate_gaps(cases).collect()
    assert [diff.n_comorbidades for diff in rate_diffs] == ["1", "2", "3+"]
    for name, size, diff, ci_low, ci_high in rate_diffs:
        std_error = math.sqrt(variance[name] + variance["0"])
        assert (size, diff) == (
            len(groups[name]),
            pytest.approx(rate[name] - rate["0"]),
        )
        assert (ci_low, ci_high) == pytest.approx(
            (diff - 1.96 * std_error, diff + 1.96 * std_error), abs=0.3 * std_error
        )
    assert odds.bootstrap_death_rate_gaps(cases.repartition(3)).collect() == rate_diffs
    assert odds.bootstrap_death_rate_gaps(cases.filter("diabetes")).collect() == []


@pytest.mark.parametrize(
    ("predict", "least_auc", "calibration"),
    [(risk.predict_death_risk, 0.75, 0.03), (risk.predict_icu_need, 0.64, 0.04)],
)
def test_risk_model_meets_auc_and_calibration_thresholds_on_holdout(
    cases, tmp_path, predict, least_auc, calibration
):
    prediction = predict(cases, str(tmp_path / "model"))
    scored = prediction.scores.collect()
    assert (
        len(scored)
        == cases.filter(F.col("dt_sin_pri") >= risk.SCORING_START_DATE).count()
    )
    assert all(0 <= row.risk <= 1 for row in scored)

    positives, negatives = (
        np.array([row.risk for row in scored if row[2] is label])
        for label in (True, False)
    )
    auc = np.mean(
        (positives[:, None] > negatives) + (positives[:, None] == negatives) / 2
    )
    assert auc >= least_auc and prediction.quality["auc"] == pytest.approx(
        auc, abs=1e-3
    )
    assert (
        abs(
            np.concatenate([positives, negatives]).mean()
            - len(positives) / (len(positives) + len(negatives))
        )
        <= calibration
    )


def test_holdout_labels_do_not_leak_into_risk_scores(odd_cases, tmp_path):
    is_holdout = F.col("dt_sin_pri") >= risk.SCORING_START_DATE
    relabelled_df = odd_cases.withColumn(
        "evolucao", F.when(is_holdout, DEATH).otherwise(F.col("evolucao"))
    )
    original_scores_df, relabelled_scores_df = (
        risk.predict_death_risk(df, str(tmp_path / name)).scores.drop("died")
        for name, df in (("first", odd_cases), ("second", relabelled_df))
    )
    assert_rows_equal(original_scores_df, relabelled_scores_df.collect())


def test_risk_defaults_to_half_without_training_data(odd_cases, tmp_path):
    prediction = risk.predict_icu_need(
        odd_cases, str(tmp_path / "model"), start=date(1, 1, 1)
    )
    assert {round(row.risk, 6) for row in prediction.scores.collect()} == {0.5}


def test_diagnosis_model_outperforms_majority_class_baseline(cases):
    prediction = risk.infer_diagnosis(cases)
    rows = prediction.scores.join(
        cases.select("src_seq", "classi_fin"), "src_seq"
    ).collect()
    assert len(rows) == cases.count()
    assert all(
        row.predicted in risk.DIAGNOSIS_CLASSES and 0.25 <= row.confidence <= 1
        for row in rows
    )
    assert all(
        (row.split == "unclassified") == (row.classi_fin not in risk.DIAGNOSIS_CLASSES)
        for row in rows
    )

    test_rows = [row for row in rows if row.split == "test"]
    accuracy = np.mean([row.predicted == row.classi_fin for row in test_rows])
    baseline_accuracy = max(
        Counter(row.classi_fin for row in test_rows).values()
    ) / len(test_rows)
    assert accuracy >= baseline_accuracy + 0.04
    assert prediction.quality["accuracy"] == pytest.approx(accuracy)


def test_edge_cases_get_diagnosis_and_correct_split(odd_cases):
    def get_expected_split(case) -> str:
        if case.classi_fin not in risk.DIAGNOSIS_CLASSES:
            return "unclassified"
        return (
            "test"
            if case.dt_sin_pri and case.dt_sin_pri >= risk.SCORING_START_DATE
            else "train"
        )

    rows = risk.infer_diagnosis(odd_cases).scores.collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(c.src_seq, get_expected_split(c)) for c in odd_cases.collect()],
    )
    assert all(
        row.predicted in risk.DIAGNOSIS_CLASSES and 0.25 <= row.confidence <= 1
        for row in rows
    )


def test_clusters_are_compact_deterministic_and_correctly_summarised(cases):
    result = clusters.symptom_clusters(cases)
    rows = result.cases.join(cases.select("src_seq", *SYMPTOMS), "src_seq").collect()
    points = np.array(
        [[bool(row[name]) for name in SYMPTOMS] for row in rows], dtype=float
    )
    labels = np.array([row.cluster for row in rows])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])

    distances = ((points - centroids[labels]) ** 2).sum(axis=1)
    assert np.allclose([row.distance for row in rows], distances)
    assert [row.symptoms for row in rows] == points.sum(axis=1).tolist()
    assert distances.sum() <= 0.77 * ((points - points.mean(axis=0)) ** 2).sum()
    assert [cluster.cases for cluster in result.presentations] == np.bincount(
        labels
    ).tolist()
    assert np.allclose(
        [list(cluster.shares.values()) for cluster in result.presentations], centroids
    )
    assert (
        clusters.symptom_clusters(cases.repartition(5)).presentations
        == result.presentations
    )


@pytest.mark.parametrize(("kept", "used"), [(1, 2), (2, 4)])
def test_each_symptom_pattern_gets_own_cluster_when_at_most_k_patterns(
    odd_cases, kept, used
):
    few_symptoms_df = odd_cases.withColumns(
        {name: F.lit(False) for name in SYMPTOMS[kept:]}
    )
    clusters_df = (
        clusters.symptom_clusters(few_symptoms_df)
        .cases.select("cluster", "distance")
        .distinct()
    )
    assert_rows_equal(clusters_df, [(label, 0.0) for label in range(used)])


@pytest.mark.parametrize("tables", ["large_dir", "odd_dir"])
def test_forecast_outperforms_naive_baseline_without_future_leakage(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    cases_df = folder.cases(spark, data_dir)
    municipalities_df = folder.municipalities(spark, data_dir)
    state_by_municipality = dict(municipalities_df.select("co_mun", "sg_uf").collect())
    weekly_counts = Counter(
        (state_by_municipality.get(municipality), day - timedelta(day.isoweekday() % 7))
        for municipality, day in cases_df.select("co_mun_res", "dt_sin_pri")
        .dropna()
        .collect()
    )

    rows = forecast.forecast_weekly_cases(cases_df, municipalities_df).collect()
    assert len(rows) == 4 * len(set(state_by_municipality.values()))
    for row in rows:
        assert row.actual == weekly_counts[row.sg_uf, row.week_start]
        assert row.naive == weekly_counts[row.sg_uf, date(2023, 9, 24)]
        assert 0 <= row.forecast < math.inf
    history_df = cases_df.filter(F.col("dt_sin_pri") < forecast.FORECAST_START_DATE)
    assert_rows_equal(
        forecast.forecast_weekly_cases(history_df, municipalities_df).drop("actual"),
        [(*r[:2], *r[3:]) for r in rows],
    )
    # Dates in the edge-case dataset are random, so they have no signal to forecast.
    if tables == "large_dir":
        errors = {
            column: sum(abs(row[column] - row.actual) for row in rows)
            for column in ("forecast", "naive")
        }
        assert errors["forecast"] < errors["naive"]


def test_recovers_reproduction_number_of_simulated_epidemic(spark):
    # Simulate an epidemic with a reproduction number of 1.3.
    weights = transmission.serial_interval()
    onsets = [200]
    for _ in range(41):
        onsets.append(
            round(1.3 * sum(n * weight for n, weight in zip(reversed(onsets), weights)))
        )
    daily_counts = [
        (date(2023, 1, 1) + timedelta(day), count) for day, count in enumerate(onsets)
    ]
    cases_df = frame(spark, "dt_sin_pri date, onsets int", *daily_counts).selectExpr(
        "dt_sin_pri",
        "explode(array_repeat('1', onsets)) AS co_mun_res",
        f"'{COVID}' AS classi_fin",
    )
    municipalities_df = frame(spark, "co_mun string, sg_uf string", ("1", "AA"))
    _, *weeks = (
        transmission.reproduction_number(cases_df, municipalities_df)
        .orderBy("week_start")
        .collect()
    )
    assert [week.r for week in weeks] == pytest.approx([1.3] * 5, abs=0.01)
    assert all(week.growing and week.r_low < 1.3 < week.r_high for week in weeks)


def test_matching_assigns_edge_cases_to_correct_treatment_groups(odd_cases):
    closed_df = odd_cases.filter(
        (F.col("classi_fin") == COVID) & F.col("evolucao").isin(*OUTCOMES)
    )
    vaccinated, unvaccinated = [], []
    for case in closed_df.collect():
        doses = [case[name] for name in VACCINE_DOSES if case[name]]
        if case.dt_sin_pri and any(
            (case.dt_sin_pri - dose).days >= 14 for dose in doses
        ):
            vaccinated.append(case.evolucao == DEATH)
        elif case.vacina_cov is False and not doses:
            unvaccinated.append(case.evolucao == DEATH)

    (overall,) = (
        matching.matched_vaccine_effect(odd_cases)
        .filter("grupo_risco = 'all'")
        .collect()
    )
    assert overall.matched <= overall.vaccinated == len(vaccinated)
    assert overall.controls <= len(unvaccinated)
    assert overall.crude_difference == pytest.approx(
        np.mean(vaccinated) - np.mean(unvaccinated)
    )


def test_matching_recovers_effect_confounded_by_age(spark):
    # Synthetic cases: the elderly have higher vaccination and death rates, and a dose halves the death rate.
    def uniform_expr(salt: int) -> str:
        return f"pmod(xxhash64(id, {salt}), 1000) / 1000"

    simulated_df = (
        spark.range(60_000)
        .selectExpr(
            "id",
            "if(id % 2 = 0, 75, 25) AS nu_idade_n",
            f"{uniform_expr(1)} < 0.3 AS diabetes",
        )
        .selectExpr(
            "*",
            f"{uniform_expr(2)} < 0.1 + (nu_idade_n - 25) / 80 + if(diabetes, 0.2, 0) AS vacina_cov",
        )
    )
    death_probability = "(if(nu_idade_n > 60, 0.4, 0.02) + if(diabetes, 0.1, 0)) * if(vacina_cov, 0.5, 1)"
    simulated_df = simulated_df.selectExpr(
        "*",
        f"'{COVID}' AS classi_fin",
        "'3' AS tp_idade",
        "string(NULL) AS cs_sexo",
        "DATE '2023-05-01' AS dt_sin_pri",
        "if(vacina_cov, DATE '2023-01-01', NULL) AS dose_1_cov",
        *(f"date(NULL) AS {name}" for name in ("dose_2_cov", "dose_ref", "dos_re_bi")),
        *(f"false AS {name}" for name in COMORBIDITIES if name != "diabetes"),
        f"if({uniform_expr(3)} < {death_probability}, '{DEATH}', 'Cura') AS evolucao",
    )
    effects = {
        row.grupo_risco: row
        for row in matching.matched_vaccine_effect(simulated_df).collect()
    }
    overall = effects["all"]
    assert (
        effects.keys() == {"adulto", "idoso", "all"}
        and overall.matched == overall.vaccinated
    )
    assert (
        overall.crude_difference
        > 0
        > overall.ci_high
        > overall.risk_difference
        > overall.ci_low
    )
    assert overall.effectiveness == pytest.approx(0.5, abs=0.03)
    assert abs(overall.propensity_gap_after) < 0.01 < overall.propensity_gap_before
