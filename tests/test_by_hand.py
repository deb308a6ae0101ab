"""Tests for reports and audits on small synthetic inputs with hand-computed expected values."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from caseload import dictionary
from caseload.dictionary import COVID, DEATH
from caseload.errors import ConvergenceError
from caseload.plans.loading import history
from caseload.plans.models import odds, risk
from caseload.plans.quality import checks, exports, keys, stored
from caseload.plans.reports import care, factors, geography, publish, severity, timeline
from tests.made_up import frame
from tests.support import assert_rows_equal

SUNDAY = date(2023, 1, 1)
CASE_FIELDS = {
    "nu_notific": "string",
    "dt_sin_pri": "date",
    "dt_digita": "date",
    "dt_interna": "date",
    "dt_evoluca": "date",
    "dt_entuti": "date",
    "dt_saiduti": "date",
    "sg_uf": "string",
    "co_mun_res": "string",
    "co_uni_not": "string",
    "nu_idade_n": "int",
    "tp_idade": "string",
    "cs_sexo": "string",
    "classi_fin": "string",
    "evolucao": "string",
    "hospital": "boolean",
    "uti": "boolean",
    "co_mu_inte": "string",
    "morb_desc": "string",
    **dict.fromkeys(dictionary.COMORBIDITIES, "boolean"),
    **dict.fromkeys(dictionary.VACCINE_DOSES, "date"),
}


def day(offset: int) -> date:
    return SUNDAY + timedelta(offset)


def cases(spark, *rows: dict):
    """Create a DataFrame of COVID-19 cases with `src_seq` from 0 and unspecified fields null."""
    schema = ", ".join(
        ["src_seq bigint", *(f"{n} {dtype}" for n, dtype in CASE_FIELDS.items())]
    )
    records = ({"classi_fin": COVID} | row for row in rows)
    return frame(
        spark,
        schema,
        *((n, *map(row.get, CASE_FIELDS)) for n, row in enumerate(records)),
    )


def raw(spark, schema: str, *rows: tuple):
    """Create a DataFrame of raw records, adding core fields missing from `schema` as nulls."""
    df = frame(spark, schema, *rows)
    missing_columns = [
        name for name in dictionary.CORE_FIELDS if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(missing_columns, F.lit(None).cast("string")))


def feed(spark, *rows: tuple):
    """Create a change feed from (revision ID, January day, operation, notification number, outcome code)."""
    schema = (
        "rev_id bigint, changed_at timestamp_ntz, tp_oper string, nu_notific string, "
        "evolucao string"
    )
    revisions_df = raw(
        spark,
        schema,
        *(
            (rev_id, f"2025-01-{change_day:02d}T00:00:00", *rest)
            for rev_id, change_day, *rest in rows
        ),
    )
    return revisions_df.withColumns(
        {"received_at": F.col("changed_at"), "hospital": F.lit("1")}
    )


def test_weekly_curve_counts_missing_weeks_as_zero(spark):
    onsets = [0, 6, 7, 7, 7, 13, 21, 35]
    rows = [
        {"dt_sin_pri": day(n), "evolucao": DEATH if n == 6 else None} for n in onsets
    ]
    assert_rows_equal(
        timeline.weekly_case_curve(cases(spark, *rows, {})).drop("sg_uf", "classi_fin"),
        [
            (day(0), 2, 1, 0.5, 2, None),
            (day(7), 4, 0, 1.5, 6, 2.0),
            (day(21), 1, 0, 1.75, 7, None),
            (day(35), 1, 0, 0.5, 8, None),
        ],
    )


def test_count_equal_to_threshold_does_not_trigger_outbreak_alert(spark):
    # Both baselines alternate 1 and 3, giving mean 2, standard deviation 1 and threshold 5.
    rows = [
        {"co_mun_res": municipality, "dt_sin_pri": day(7 * week)}
        for municipality, latest_count in (("tie", 5), ("above", 6))
        for week, count in enumerate([1, 3] * 4 + [latest_count])
        for _ in range(count)
    ]
    municipalities_df = frame(
        spark, "co_mun string, co_regiao string", ("tie", "A"), ("above", "B")
    )
    assert_rows_equal(
        timeline.outbreak_alerts(cases(spark, *rows), municipalities_df),
        [("B", day(56), 6, 2.0, 1.0)],
    )


def test_nowcast_factor_defaults_to_one_without_data(spark):
    def run_nowcast(*weeks: tuple[int, int]):
        rows = (
            {"dt_sin_pri": day(7 * onset), "dt_digita": day(7 * entry)}
            for onset, entry in weeks
        )
        return timeline.nowcast_recent_weeks(cases(spark, *rows), as_of=day(20))

    # Factor 0 is (3 + 1) / (2 + 1), factor 1 is 4 / 3, and no week is old enough for the others.
    nowcast_df = run_nowcast(
        (0, 0), (0, 0), (0, 1), (0, 2), (1, 1), (2, 2), (2, 2), (2, 2), (2, 3)
    )
    assert_rows_equal(
        nowcast_df,
        [(day(0), 2, 4, 4.0), (day(7), 1, 1, 4 / 3), (day(14), 0, 3, 16 / 3)],
    )
    assert_rows_equal(
        run_nowcast((0, 2), (2, 2)), [(day(0), 2, 1, 1.0), (day(14), 0, 1, 1.0)]
    )


def test_icu_census_counts_same_day_stay_once(spark):
    stays = [(0, 3), (1, 1), (6, 6), (9, 8)]
    rows = [
        {
            "uti": True,
            "co_uni_not": "u",
            "dt_entuti": day(start),
            "dt_saiduti": day(end),
        }
        for start, end in stays
    ]
    units_df = frame(spark, "co_uni string, leitos_uti int", ("u", 1))
    assert_rows_equal(
        care.icu_daily_census(cases(spark, *rows), units_df).drop(
            "co_uni_not", "leitos_uti"
        ),
        [
            (day(0), 1, 1, 0, False),
            (day(1), 2, 1, 1, True),
            (day(2), 1, 0, 0, False),
            (day(3), 1, 0, 1, False),
            (day(6), 1, 1, 1, False),
        ],
    )


def test_survival_reaches_zero_when_last_patient_at_risk_dies(spark):
    outcomes = [(0, DEATH), (2, None), (2, DEATH), (3, "Cura"), (5, DEATH)]
    rows = [
        {"dt_interna": day(0), "dt_evoluca": day(n), "evolucao": outcome}
        for n, outcome in outcomes
    ]
    curve = (
        care.survival_by_comorbidity(cases(spark, *rows))
        .drop("n_comorbidades")
        .collect()
    )
    assert_rows_equal(
        curve,
        [(0, 5, 1, 0, 0.8), (2, 4, 1, 1, 0.6), (3, 2, 0, 1, 0.6), (5, 1, 1, 0, 0.0)],
    )
    assert min(row.survival for row in curve) == 0


def test_death_rates_are_standardized_to_national_age_distribution(spark):
    municipalities_df = frame(
        spark,
        "co_mun string, sg_uf string, pop_pediatrico bigint, pop_adulto bigint, pop_idoso bigint",
        ("young", "AA", 500, 400, 100),
        ("old", "BB", 100, 400, 500),
    )
    # Unknown ages count as elderly. Elderly mortality is 1% in both states, and the elderly
    # are 30% of the national population.
    rows = [
        {"co_mun_res": municipality, "evolucao": DEATH}
        for municipality in ["young"] + ["old"] * 5
    ]
    assert_rows_equal(
        geography.age_standardized_rates(
            cases(spark, *rows, {"co_mun_res": "young"}), municipalities_df
        ),
        [
            ("AA", 1000, 2, 1, 200.0, 100.0, 300.0),
            ("BB", 1000, 5, 5, 500.0, 500.0, 300.0),
        ],
    )


def test_risk_ratio_treats_null_factor_as_unexposed(spark):
    groups = [(True, DEATH, 2), (True, None, 2), (False, DEATH, 1), (None, "Cura", 7)]
    rows = [
        {"renal": flag, "evolucao": outcome}
        for flag, outcome, n in groups
        for _ in range(n)
    ]
    ci_factor = math.exp(1.96 * math.sqrt(1 / 2 - 1 / 4 + 1 / 1 - 1 / 8))
    assert_rows_equal(
        factors.risk_factor_ratios(cases(spark, *rows), factors=["renal"]),
        [("renal", 4, 8, 2, 1, 4.0, 4 / ci_factor, 4 * ci_factor)],
    )


def test_tied_revisions_are_ordered_by_id_and_yield_zero_length_version(spark):
    revisions_df = feed(
        spark,
        (3, 1, "I", "a", None),
        (2, 4, "U", " A", "2"),
        (1, 4, "U", "a", "1"),
        (1, 4, "U", "a", "1"),
        (4, 9, "D", "a", None),
        (5, 12, "U", "a", None),
    )
    jan_1, jan_4, jan_9, jan_12 = (datetime(2025, 1, n) for n in (1, 4, 9, 12))
    versions_df = history.revision_history(revisions_df)
    assert_rows_equal(
        versions_df.select("version", "rev_id", "valid_from", "valid_to", "evolucao"),
        [
            (1, 3, jan_1, jan_4, None),
            (2, 1, jan_4, jan_4, "Cura"),
            (3, 2, jan_4, jan_9, DEATH),
            (4, 5, jan_12, None, None),
        ],
    )
    assert_rows_equal(history.cases_as_of(versions_df, jan_4).select("rev_id"), [(2,)])
    assert history.cases_as_of(versions_df, jan_9).isEmpty()
    assert_rows_equal(
        history.field_corrections(versions_df), [("evolucao", 1, 1, 1, (3 + 0 + 8) / 3)]
    )


def test_export_diff_classifies_new_withdrawn_changed_and_same(spark):
    export_df = raw(
        spark,
        "src_seq bigint, nu_notific string, hospital string, evolucao string",
        (1, "a", "1", "1"),
        (2, "b", "1", "9"),
        (3, "c", "1", "1"),
        (4, "B ", "1", "2"),
    )
    revisions_df = feed(
        spark,
        (1, 1, "U", "a", "2"),
        (2, 1, "U", "b", None),
        (3, 1, "D", "c", None),
        (4, 1, "I", "d", None),
    )
    assert_rows_equal(
        history.export_diff(export_df, revisions_df),
        [
            ("a", 1, 1, "changed", "evolucao"),
            ("b", 2, 2, "same", None),
            ("c", 3, 3, "withdrawn", None),
            ("d", 4, None, "new", None),
        ],
    )


def test_load_funnel_accounts_for_every_row(spark):
    rows = [
        ("a", "1"),
        ("a", "1"),
        ("b", "2"),
        ("b", "1"),
        ("c", "9"),
        (None, "1"),
        (None, "1"),
    ]
    export_df = raw(
        spark,
        "src_seq bigint, nu_notific string, hospital string",
        *((n, *r) for n, r in enumerate(rows)),
    )
    assert_rows_equal(exports.load_funnel(export_df), [(None, 7, 3, 1, 1, 2)])


def test_failing_records_include_every_row_with_duplicate_key(spark):
    cases_df = cases(
        spark,
        {"nu_notific": "a", "hospital": False},
        {"nu_notific": "a", "evolucao": "cura"},
        {"nu_notific": "A", "evolucao": "Cura", "hospital": True},
        {"classi_fin": ""},
    )
    assert_rows_equal(
        checks.find_failing_records(cases_df),
        [
            ("unique", "nu_notific", 0, "a", "a", 2),
            ("unique", "nu_notific", 1, "a", "a", 2),
            ("rule", "hospital", 0, "a", "false", 1),
            ("accepted_values", "evolucao", 1, "a", "cura", 1),
            ("not_null", "nu_notific", 3, None, None, 1),
            ("accepted_values", "classi_fin", 3, None, "", 1),
        ],
    )


def test_invalid_labels_are_reported_without_truncation(spark):
    cases_df = cases(
        spark, *({"nu_notific": str(n), "evolucao": f"stray {n}"} for n in range(50))
    )
    expected = [("evolucao", f"stray {n}", 1) for n in range(50)]
    assert_rows_equal(checks.check_cases(cases_df).offending_labels, expected)


def test_records_are_generalized_until_k_anonymous_or_suppressed(spark):
    locations = [("AA", "x")] * 2 + [
        ("AA", "y"),
        ("AA", None),
        ("BB", "z"),
        ("CC", "w"),
    ]
    rows = [
        {"sg_uf": state, "co_mun_res": municipality, "dt_sin_pri": day(9)}
        for state, municipality in locations
    ]
    released_df = publish.deidentified_cases(
        cases(spark, *rows, {"cs_sexo": "feminino"}), limit=2
    )
    assert_rows_equal(
        released_df.select("level", "sg_uf", "co_mun_res", "onset_month", "group_size"),
        [
            (0, "AA", "x", SUNDAY, 2),
            (1, "AA", None, SUNDAY, 2),
            (2, None, None, None, 2),
        ]
        * 2,
    )


def test_adjusted_odds_raises_when_fit_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(odds, "_NEWTON_STEPS", 1)
    with pytest.raises(ConvergenceError):
        odds.adjusted_death_odds(
            cases(spark, {"evolucao": DEATH}, {}, {}, {"renal": True})
        )


def test_counts_distinct_doses_given_at_least_two_weeks_before_onset(spark):
    adult = {"dt_sin_pri": day(20), "nu_idade_n": 30, "tp_idade": "3"}
    rows = (
        adult
        | {"dose_1_cov": day(0), "dose_2_cov": day(6), "dose_ref": day(7), "uti": True},
        adult | {"dose_1_cov": day(0), "dose_2_cov": day(0), "evolucao": DEATH},
        adult | {"dose_ref": day(1)},
        {"dt_sin_pri": day(20), "dose_1_cov": day(30)},
        {"dose_1_cov": day(0)},
    )
    expected = [
        ("adulto", 2, 1, 1.0, 0.0),
        ("adulto", 1, 2, 0.0, 0.5),
        ("idoso", 0, 1, 0.0, 0.0),
    ]
    assert_rows_equal(severity.vaccination_outcomes(cases(spark, *rows)), expected)


def test_case_counts_toward_every_subset_of_its_comorbidities(spark):
    diabetes_renal = {"diabetes": True, "renal": True}
    rows = (
        diabetes_renal | {"evolucao": DEATH},
        diabetes_renal | {"hepatica": True},
        {"renal": True, "uti": True},
        {},
    )
    assert_rows_equal(
        factors.comorbidity_combinations(cases(spark, *rows), min_support=0.5),
        [
            ("renal", 1, 3, 0.75, 1 / 3, 1 / 3),
            ("diabetes", 1, 2, 0.5, 0.0, 0.5),
            ("diabetes+renal", 2, 2, 0.5, 0.0, 0.5),
        ],
    )


def test_free_text_conditions_are_deduplicated_per_case(spark):
    rows = (
        {"morb_desc": "gout, Gout ;low iron/", "evolucao": DEATH},
        {"morb_desc": "gout"},
        {},
    )
    expected = [("gout", 2, 1, 0.5), ("low iron", 1, 1, 1.0)]
    assert_rows_equal(factors.other_conditions(cases(spark, *rows)), expected)


def test_positivity_denominator_is_deduplicated_tested_admissions(spark):
    schema = (
        "src_seq bigint, nu_notific string, hospital string, pcr_resul string, pcr_flu string, "
        "pcr_vsr string"
    )
    export_df = raw(
        spark,
        schema,
        (1, "a", "1", "1", "1", "1"),
        (2, "b", "1", "1", " 1", None),
        (3, "c", "1", "2", None, None),
        (4, "c", "1", "1", "1", None),
        (5, "d", "2", "1", "1", None),
        (6, "e", "1", "4", None, None),
    ).withColumn("dt_sin_pri", F.lit("03/01/2023"))
    expected = [
        (SUNDAY, "pcr_flu", 3, 2, 1, 2 / 3),
        (SUNDAY, "pcr_vsr", 3, 1, 1, 1 / 3),
    ]
    assert_rows_equal(
        factors.virus_positivity(export_df, ["pcr_flu", "pcr_vsr"]), expected
    )


def make_three_municipalities(spark):
    schema = "co_mun string, nm_mun string, sg_uf string, co_regiao string"
    return frame(
        spark,
        schema,
        ("1", "A", "PE", "r"),
        ("2", "B", "PE", "r"),
        ("3", "C", "PE", "s"),
    )


def test_death_rate_ranking_breaks_ties_by_case_count(spark):
    outcomes_by_code = {
        "1": [DEATH, None],
        "2": [DEATH, DEATH, None, None],
        "3": [DEATH],
        "9": [DEATH] * 2,
    }
    rows = [
        {"co_mun_res": code, "evolucao": outcome}
        for code, outcomes in outcomes_by_code.items()
        for outcome in outcomes
    ]
    actual_df = geography.top_death_rate_towns(
        cases(spark, *rows), make_three_municipalities(spark), min_cases=2
    )
    assert_rows_equal(
        actual_df, [("PE", 1, "2", "B", 4, 2, 0.5), ("PE", 2, "1", "A", 2, 1, 0.5)]
    )


def test_patient_flow_shares_are_relative_to_residence_region(spark):
    flows = [("1", "1", DEATH), ("1", "2", None), ("2", "3", None), ("1", None, None)]
    rows = [dict(zip(("co_mun_res", "co_mu_inte", "evolucao"), flow)) for flow in flows]
    assert_rows_equal(
        geography.patient_flows(cases(spark, *rows), make_three_municipalities(spark)),
        [
            ("r", "r", 2, 0.5, 1, 0.5),
            ("r", "s", 1, 0.25, 1, 0.0),
            ("r", None, 1, 0.25, 0, 0.0),
        ],
    )


def test_negative_reporting_delays_are_counted_separately(spark):
    rows = [
        {"dt_sin_pri": day(5), "dt_digita": day(5 + n)} for n in (-1, 0, 2, 7, 8, 33)
    ]
    actual_df = timeline.reporting_delay(cases(spark, *rows, {"dt_sin_pri": day(5)}))
    assert_rows_equal(actual_df, [(None, SUNDAY, 5, 1, 7, 33, 10.0, 0.6)])


def test_length_of_stay_excludes_missing_and_reversed_dates(spark):
    admitted = {"dt_interna": day(5), "evolucao": DEATH}
    rows = [admitted | {"dt_evoluca": day(5 + n)} for n in (-1, 0, 4, 11)]
    actual_df = care.length_of_stay(cases(spark, admitted, *rows))
    assert_rows_equal(actual_df, [(COVID, DEATH, False, 3, 15, 5.0, 4, 11)])


def test_expected_deaths_are_adjusted_for_unit_case_mix(spark):
    young = {"nu_idade_n": 30, "tp_idade": "3"}
    died = {"evolucao": DEATH}
    patients_by_unit = {
        "a": [died, died, {}, young],
        "b": [{}, young | died, young, young],
    }
    rows = [
        {"co_uni_not": unit} | patient
        for unit, patients in patients_by_unit.items()
        for patient in patients
    ]
    # Overall mortality is 50% for elderly patients and 25% for young patients.
    expected = [("a", 4, 2, 1.75, 2 / 1.75), ("b", 4, 1, 1.25, 0.8)]
    assert_rows_equal(care.unit_mortality_ratios(cases(spark, *rows)), expected)


def test_severity_cube_distinguishes_null_state_from_total(spark):
    cube_df = severity.severity_cube(
        cases(spark, {"sg_uf": "PE", "uti": True}, {"evolucao": DEATH})
    )
    other_groups = list(
        enumerate([(COVID, "idoso"), (COVID, None), (None, "idoso"), (None, None)])
    )
    state_groups = [
        (0, "PE", (1, 1.0, 0.0)),
        (0, None, (1, 0.0, 1.0)),
        (4, None, (2, 0.5, 0.5)),
    ]
    expected = [
        (state_bit + other_bits, state, *dims, *metrics)
        for state_bit, state, metrics in state_groups
        for other_bits, dims in other_groups
    ]
    assert_rows_equal(cube_df, expected)


def test_reports_duplicate_conflicts_and_normalized_key_collisions(spark):
    export_df = raw(
        spark,
        "src_seq bigint, nu_notific string, hospital string, evolucao string",
        (1, "p1", "2", None),
        (2, "p1", "1", "2"),
        (3, "P1", "1", "2"),
        (4, "P1", "1", "2"),
        (5, " p1", "1", None),
        (6, "p2", "1", None),
    )
    expected = [("p1", 2, 1, 2, True, True), ("P1", 2, 3, 1, False, False)]
    assert_rows_equal(keys.duplicate_conflicts(export_df), expected)
    assert_rows_equal(keys.key_collisions(export_df), [("p1", 3, 5, 1, 2)])


def test_orphan_codes_checks_each_column_against_its_own_lookup_table(spark):
    rows = (
        {"co_mun_res": "1", "co_uni_not": "u"},
        {"co_mun_res": "u", "co_uni_not": "1"},
    ) * 2
    units_df = frame(spark, "co_uni string", ("u",))
    actual_df = stored.orphan_codes(
        cases(spark, *rows), make_three_municipalities(spark), units_df
    )
    assert_rows_equal(actual_df, [("co_mun_res", "u", 2, 1), ("co_uni_not", "1", 2, 1)])


def test_code_for_unknown_is_not_counted_as_conversion_loss(spark):
    values = [("1", "9"), ("9", "4.5"), ("01", None), (" 2", None), (None, None)]
    actual_df = exports.conversion_loss(
        frame(spark, "uti string, nu_idade_n string", *values)
    )
    expected = [
        ("uti", "flag", 1, 1, 1, 2, 0.5),
        ("nu_idade_n", "number", 3, 1, 0, 1, 0.5),
    ]
    assert_rows_equal(actual_df, expected)


def test_null_drift_flags_month_whose_null_rate_would_drop_column(spark):
    schema = "src_seq bigint, nu_notific string, hospital string, dt_notific string, uti string"
    dated_flags = [
        ("2024-01-09", "1"),
        ("2024-01-20", "2"),
        ("2024-02-01", "9"),
        ("2024-02-02", None),
    ]
    export_df = raw(
        spark,
        schema,
        *((n, str(n), "1", *values) for n, values in enumerate(dated_flags)),
    )
    assert_rows_equal(
        exports.null_drift_by_month(export_df)
        .filter("column_name = 'uti'")
        .drop("column_name"),
        [
            (date(2024, 1, 1), 2, 0.0, 50.0, False),
            (date(2024, 2, 1), 2, 100.0, 50.0, True),
        ],
    )


def test_auc_matches_brute_force_pairwise_comparison(spark, as_if_large):
    rows = [(0.3 + n % 37 * 1e-9, n % 37 + n % 11 > 25) for n in range(200)]
    positives, negatives = (
        [score for score, died in rows if died is label] for label in (True, False)
    )
    u_statistic = sum((a > b) + (a == b) / 2 for a in positives for b in negatives)
    metrics = risk.evaluate_risk_scores(
        frame(spark, "risk double, died boolean", *rows, (0.9, None)), "died"
    )
    assert (metrics["cases"], metrics["auc"]) == (
        200,
        pytest.approx(u_statistic / len(positives) / len(negatives), 1e-12),
    )
