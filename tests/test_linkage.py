"""Tests for record linkage, referral catchments and outlier unit ranking.

Results are checked against brute-force reference implementations and synthetic cases.
"""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseload.dictionary import DEATH, IDENTIFIERS, SYMPTOMS
from caseload.plans.linkage import episodes, identifiers, similarity
from caseload.plans.loading import cleaning
from caseload.plans.quality import outliers
from caseload.plans.reports import geography
from caseload.sources import folder, scratch
from tests import brute_force
from tests.made_up import frame
from tests.support import assert_rows_equal, get_physical_plan


def expected_clusters(export_df) -> list[tuple]:
    records = {
        row[0]: [*map(brute_force.identifier, row[1:])]
        for row in export_df.select("src_seq", *IDENTIFIERS).collect()
    }
    edges = [(seq, seq) for seq in records]
    for column_idx in range(len(IDENTIFIERS)):
        groups = brute_force.group_by(records, lambda seq: records[seq][column_idx])
        for value, seqs in groups.items():
            edges += pairwise(seqs) if value else []
    cluster_by_seq = brute_force.connected_components(edges)
    return [
        (
            seq,
            cluster,
            len(members),
            len({records[member][0] for member in members} - {None}),
        )
        for cluster, members in brute_force.group_by(
            records, cluster_by_seq.get
        ).items()
        for seq in members
    ]


def test_clusters_on_realistic_records(spark, sample_dir):
    export_df = folder.export(spark, sample_dir)
    assert_rows_equal(
        identifiers.link_duplicate_cases(export_df), expected_clusters(export_df)
    )


def test_clusters_on_edge_case_records_with_skewed_identifiers(
    spark, odd_dir, as_if_large
):
    export_df = folder.export(spark, odd_dir)
    assert_rows_equal(
        identifiers.link_duplicate_cases(export_df), expected_clusters(export_df)
    )


def test_episodes_merge_admissions_per_patient(spark, odd_dir):
    export_df = folder.export(spark, odd_dir)
    cluster_by_seq = {
        seq: cluster for seq, cluster, _, _ in expected_clusters(export_df)
    }
    admissions = (
        cleaning.convert_types(export_df)
        .filter("hospital")
        .orderBy("src_seq")
        .collect()
    )

    expected = []
    for cluster, records in brute_force.group_by(
        admissions, lambda r: cluster_by_seq[r.src_seq]
    ).items():
        non_null = {
            n: [r[n] for r in records if r[n] is not None] or [None]
            for n in export_df.columns
        }
        expected.append(
            (
                cluster,
                len(records),
                len(set(map(brute_force.identifier, non_null["co_uni_not"])) - {None}),
                min(non_null["dt_sin_pri"]),
                min(non_null["dt_interna"]),
                max(non_null["dt_evoluca"]),
                non_null["classi_fin"][-1],
                DEATH if DEATH in non_null["evolucao"] else non_null["evolucao"][-1],
                max(non_null["uti"]),
            )
        )
    assert_rows_equal(episodes.patient_episodes(export_df), expected)


def test_fuzzy_linkage_allows_one_mismatch_and_excludes_identifier_matches(spark):
    # Repeated notifications for one synthetic patient, each with some fields overridden.
    base_record = {
        "nu_notific": "1",
        "id_pacient": "77",
        "nu_requis": "000",
        "dt_nasc": "1950-04-03",
        "cs_sexo": "1",
        "co_mun_res": "261160",
        "dt_sin_pri": "2024-02-01",
        "dt_interna": "2024-02-05",
        "nu_idade_n": "73",
        "tp_idade": "3",
        **dict.fromkeys(SYMPTOMS, "2"),
    }
    variants = {
        2: ({"dt_nasc": "03/04/1950", "co_mun_res": " 261160 "}, None),
        3: ({"dt_nasc": "1950-03-04"}, "birth"),
        4: ({"cs_sexo": None}, "sex"),
        5: ({"dt_sin_pri": "2024-02-03"}, "onset"),
        6: ({"febre": "1"}, "symptoms"),
        7: ({"id_pacient": " 77"}, "shares a card"),
        8: ({"dt_interna": "2024-02-09", "tosse": "1"}, "another patient"),
        9: ({"co_mun_res": "355030"}, "another state"),
        10: ({"dt_sin_pri": "2024-01-01"}, "a month earlier"),
        11: ({"cs_sexo": "2"}, "a twin"),
    }
    records = [(1, *base_record.values())] + [
        (
            seq,
            *(
                base_record | {"nu_notific": str(seq), "id_pacient": None} | overrides
            ).values(),
        )
        for seq, (overrides, _) in variants.items()
    ]
    export_df = frame(
        spark,
        ", ".join(["src_seq bigint", *(f"{name} string" for name in base_record)]),
        *records,
    )
    links_df = similarity.link_cases_without_ids(export_df).select(
        "src_seq", "matched_seq", "differs_in"
    )
    # The opposite-sex twin (11) does not match the base record, but matches record 4 (null sex).
    assert_rows_equal(
        links_df, [*((seq, 1, variants[seq][1]) for seq in range(2, 7)), (11, 4, "sex")]
    )


def test_match_key_links_equal_all_pairs_comparison(spark, as_if_large):
    # Low-cardinality synthetic data: each raw value maps to a token for its normalized value.
    choices = {
        "dt_nasc": {"1950-04-03": 1, "03/04/1950": 1, "1950-04-04": 2, "1950": None},
        "cs_sexo": {"1": 1, "2": 2, "M": None},
        "co_mun_res": {"261160": 1, " 261160": 1, "000": None},
        "dt_sin_pri": {
            "2024-02-01": 1,
            "2024-02-01T08:00:00": 1,
            "2024-02-02": 2,
            None: None,
        },
        "dt_interna": {"2024-02-05": 1, "": None},
        "febre": {"1": 1, "2": 2, "9": None},
        "nu_idade_n": {"73": 1, "+73": 1, "74": 2, "abc": None},
        "id_pacient": {"77": 1, "0": None, " ": None, None: None},
    }
    rng = random.Random(3)
    raw_records = [
        [rng.choice(list(values)) for values in choices.values()] for _ in range(250)
    ]
    normalized = [
        [values[v] for values, v in zip(choices.values(), record)]
        for record in raw_records
    ]

    def shares_match_key(left: list, right: list, excluded_idx: int) -> bool:
        excludes_personal_field = 0 <= excluded_idx < len(similarity.PERSONAL_FIELDS)
        key_indices = {0, 1, 2, 3, 4, 5, *[6] * (excluded_idx == 0)} - {excluded_idx}
        nullable_indices = {4} if excludes_personal_field else {4, 5}
        return all(
            left[i] == right[i] and (left[i] or i in nullable_indices)
            for i in key_indices
        )

    expected = set()
    for (seq, record), excluded_idx in product(
        enumerate(normalized), range(-1, len(similarity.MATCH_FIELDS))
    ):
        candidates = [
            s
            for s in range(seq)
            if shares_match_key(normalized[s], record, excluded_idx)
        ]
        # Among the values above, only conflicting sexes fail the similarity check.
        matches = [s for s in candidates if {record[1], normalized[s][1]} != {1, 2}]
        first_seq_by_value = {normalized[s][excluded_idx]: s for s in reversed(matches)}
        has_new_value = (
            excluded_idx >= 0 and record[excluded_idx] not in first_seq_by_value
        )
        for matched_seq in (
            first_seq_by_value.values() if has_new_value else matches[:1]
        ):
            if not (record[-1] and normalized[matched_seq][-1]):
                expected.add((seq, matched_seq))

    schema = ", ".join(["src_seq bigint", *(f"{name} string" for name in choices)])
    blank_cols = {n: F.lit("") for n in (*IDENTIFIERS, *SYMPTOMS) if n not in choices}
    export_df = frame(
        spark, schema, *((seq, *record) for seq, record in enumerate(raw_records))
    )
    links_df = similarity.link_cases_without_ids(
        export_df.withColumns(blank_cols | {"tp_idade": F.lit("3")})
    )
    assert len(expected) > 100
    assert_rows_equal(links_df.select("src_seq", "matched_seq"), expected)


def link_variants(spark, variants: list[dict]) -> list[tuple]:
    """Return the links among records built by applying field overrides to a synthetic patient."""
    base_record = {
        "birth": "1950-04-03",
        "sex": "1",
        "residence": "261160",
        "onset": "2024-02-01",
        "admission": "2024-02-05",
        "symptoms": "2" * len(SYMPTOMS),
    }
    columns = (
        "dt_nasc",
        "cs_sexo",
        "co_mun_res",
        "dt_sin_pri",
        "dt_interna",
        *SYMPTOMS,
    )
    records = []
    for seq, overrides in enumerate(variants):
        *field_values, symptoms = (base_record | overrides).values()
        records.append((seq, *field_values, *(symptoms or "-" * len(SYMPTOMS))))
    schema = ", ".join(["src_seq bigint", *(f"{name} string" for name in columns)])
    constant_cols = dict.fromkeys(IDENTIFIERS, F.lit("")) | dict.fromkeys(
        ("nu_idade_n", "tp_idade"), F.lit("3")
    )
    links_df = similarity.link_cases_without_ids(
        frame(spark, schema, *records).withColumns(constant_cols)
    )
    return [
        *map(tuple, links_df.select("src_seq", "matched_seq", "differs_in").collect())
    ]


def test_finds_matches_when_first_record_in_block_is_dissimilar(spark):
    residences = [{"residence": code} for code in ("355030", "261160", "260790")]
    # The last onset date is within tolerance of the other two, which do not match each other.
    onsets = [{"onset": f"2023-06-{day}"} for day in ("01", "15", "08")]
    assert_rows_equal(
        link_variants(spark, residences + onsets),
        [(2, 1, "residence"), (5, 3, "onset"), (5, 4, "onset")],
    )


def test_connected_components_equal_all_pairs_comparison(spark, as_if_large):
    rng = random.Random(7)

    def random_date(span_days: int) -> str:
        return str(date(2001, 1, 1) + timedelta(rng.randrange(span_days)))

    def days_between(left: str, right: str) -> int:
        return abs(date.fromisoformat(left) - date.fromisoformat(right)).days

    def random_symptoms() -> str:
        start = rng.randrange(4)
        codes = list("12-1221-2-112-21-"[start:][: len(SYMPTOMS)])
        for idx in rng.sample(range(len(SYMPTOMS)), 2):
            codes[idx] = rng.choice("12-")
        return "".join(codes)

    # Map each match field to (value generator, similarity predicate).
    field_specs = {
        "birth": (
            lambda: random_date(9000),
            lambda a, b: brute_force.edit_distance(a, b) <= 2,
        ),
        "sex": (lambda: rng.choice("12"), str.__eq__),
        "residence": (
            lambda: str(rng.randrange(110000, 200000)),
            lambda a, b: a[:2] == b[:2],
        ),
        "onset": (lambda: random_date(120), lambda a, b: days_between(a, b) <= 7),
        "admission": (lambda: random_date(500), lambda a, b: days_between(a, b) <= 30),
        "symptoms": (
            random_symptoms,
            lambda a, b: brute_force.edit_distance(a, b) <= 3,
        ),
    }
    # Each group varies in one field and differs from all other groups in at least two.
    records = []
    for group, (field, null_count) in enumerate(product(field_specs, (0, 0, 1))):
        group_dates = {
            name: f"{1900 + group}-01-01" for name in ("birth", "onset", "admission")
        }
        values = [field_specs[field][0]() for _ in range(25)] + [None] * null_count
        records += [
            (group, field, group_dates | {field: v}) for v in values + values[-5:]
        ]
    rng.shuffle(records)

    matches, earliest_matches = set(), {}
    for (a, (group, field, left)), (b, (other_group, _, right)) in combinations(
        enumerate(records), 2
    ):
        x, y = left[field], right.get(field)
        if group == other_group and (not x or not y or field_specs[field][1](x, y)):
            matches.add((b, a, None if x == y else field))
            earliest_matches.setdefault(b, (b, a, None if x == y else field))

    links = link_variants(spark, [overrides for _, _, overrides in records])
    assert (
        len(links) == len(set(links))
        and set(earliest_matches.values()) <= set(links) <= matches
    )
    components = [
        brute_force.connected_components(p[:2] for p in pairs)
        for pairs in (links, matches)
    ]
    assert components[0] == components[1]


def test_precision_and_recall_in_dense_population(spark):
    # Synthetic infants from one season, with few municipalities and symptom patterns.
    # Every fifth patient is transferred and gets a second record.
    rng = random.Random(11)
    records = []
    patient_by_seq = {}

    def date_from_offset(offset: int) -> str:
        return str(date(2024, 3, 1) + timedelta(offset))

    for patient in range(3000):
        onset = rng.randrange(60)
        base_record = {
            "dt_nasc": date_from_offset(-rng.randrange(1, 300)),
            "cs_sexo": rng.choice("12"),
            "co_mun_res": rng.choice(["261160", "355030", "330455", "292740"]),
            "dt_sin_pri": date_from_offset(onset),
            "dt_interna": date_from_offset(onset + rng.randrange(4)),
            "febre": rng.choice("12"),
            "tosse": rng.choice("12"),
            "nu_idade_n": str(rng.randrange(12)),
            "id_pacient": None,
        }
        overrides = [
            {"dt_interna": date_from_offset(onset + 9)},
            {"dt_sin_pri": date_from_offset(onset + 2)},
            {"cs_sexo": None},
        ]
        for record in [base_record] + [base_record | rng.choice(overrides)] * (
            patient % 5 == 0
        ):
            patient_by_seq[len(records)] = patient
            records.append((len(records), *record.values()))

    export_df = frame(
        spark,
        ", ".join(["src_seq bigint", *(f"{n} string" for n in base_record)]),
        *records,
    )
    blank_cols = {
        n: F.lit("") for n in (*IDENTIFIERS, *SYMPTOMS) if n not in base_record
    }
    links_df = similarity.link_cases_without_ids(
        export_df.withColumns(blank_cols | {"tp_idade": F.lit("2")})
    )
    is_true_match = [
        patient_by_seq[row.src_seq] == patient_by_seq[row.matched_seq]
        for row in links_df.collect()
    ]
    precision = sum(is_true_match) / len(is_true_match)
    recall = sum(is_true_match) / 600
    assert precision > 0.95 and recall > 0.98


def test_flags_pairs_transitively_linked_by_identifiers(spark):
    # Synthetic records: 1 and 3 share no identifier, but 2 shares its patient ID with 1
    # and its request number with 3.
    patient = ("1950-04-03", "1", "261160", "2024-02-01", "2024-02-05", "1")
    schema = (
        "src_seq bigint, id_pacient string, nu_requis string, dt_nasc string, cs_sexo string, "
        "co_mun_res string, dt_sin_pri string, dt_interna string, febre string"
    )
    id_rows = [(1, "7", None), (2, "7", "8"), (3, None, "8"), (4, None, None)]
    export_df = frame(spark, schema, *((*ids, *patient) for ids in id_rows))
    missing_cols = ("nu_notific", "nu_idade_n", "tp_idade", *SYMPTOMS[1:])
    links_df = similarity.link_cases_without_ids(
        export_df.withColumns(dict.fromkeys(missing_cols, F.lit("")))
    )
    assert_rows_equal(
        links_df.select("src_seq", "matched_seq", "already_linked"),
        [(3, 1, True), (4, 1, False)],
    )


def test_fuzzy_linkage_finds_transfers_when_patient_ids_are_masked(spark, large_dir):
    export_df = folder.export(spark, large_dir)
    null_string = F.lit(None).cast("string")
    masked_df = export_df.withColumns(
        {"id_pacient": null_string, "nu_requis": null_string}
    )
    links = (
        similarity.link_cases_without_ids(masked_df)
        .select("src_seq", "matched_seq")
        .collect()
    )
    cluster_by_seq = brute_force.connected_components(map(tuple, links))

    records = export_df.select("src_seq", "nu_notific", "id_pacient").collect()
    patient_ids = {
        row.src_seq: brute_force.identifier(row.id_pacient) for row in records
    }
    notification_ids = {
        row.src_seq: brute_force.identifier(row.nu_notific) for row in records
    }
    patient_groups = brute_force.group_by(
        sorted(filter(patient_ids.get, patient_ids)), patient_ids.get
    ).values()
    transfers = [
        (a, b)
        for seqs in patient_groups
        for a, b in pairwise(seqs)
        if notification_ids[a] != notification_ids[b]
    ]
    is_linked = [
        a in cluster_by_seq and cluster_by_seq[a] == cluster_by_seq.get(b)
        for a, b in transfers
    ]
    assert len(transfers) > 500 and sum(is_linked) / len(is_linked) > 0.9


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_referral_catchments(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    cases_df = folder.cases(spark, data_dir)
    municipalities_df = folder.municipalities(spark, data_dir)
    admission_counts = {row.co_mun: Counter() for row in municipalities_df.collect()}
    for residence, destination in cases_df.select("co_mun_res", "co_mu_inte").collect():
        if residence in admission_counts and destination in admission_counts:
            admission_counts[residence][destination] += 1
    refers_to = {
        municipality: min(
            counts, key=lambda code: (-counts[code], code), default=municipality
        )
        for municipality, counts in admission_counts.items()
    }
    hub_and_hops = {
        municipality: brute_force.find_hub_and_hops(refers_to, municipality)
        for municipality in refers_to
    }
    cases_by_hub = Counter()
    for municipality, (hub, _) in hub_and_hops.items():
        cases_by_hub[hub] += admission_counts[municipality].total()
    expected = [
        (code, refers_to[code], hub, hops, cases_by_hub[hub])
        for code, (hub, hops) in hub_and_hops.items()
    ]
    assert_rows_equal(
        geography.referral_catchments(cases_df, municipalities_df), expected
    )


def test_outlier_scores_on_edge_case_records(spark, odd_dir):
    export_df = folder.export(spark, odd_dir)
    units_df = folder.units(spark, odd_dir)
    unit_types = dict(units_df.select("co_uni", "tp_uni").collect())
    signals = export_df.selectExpr(
        "co_uni_not", *outliers.anomaly_signal_exprs().values()
    ).collect()
    rows_by_unit = brute_force.group_by(
        signals, lambda row: row[0] and row[0].strip().lower()
    )

    expected = []
    for peers in brute_force.group_by(
        rows_by_unit, lambda unit: unit_types.get(unit, "unknown")
    ).values():
        sizes = np.array([len(rows_by_unit[unit]) for unit in peers])
        signal_counts = np.array(
            [
                np.equal([r[1:] for r in rows_by_unit[u]], True).sum(axis=0)
                for u in peers
            ]
        )
        weights = 4.0 * sizes[:, None]
        pooled_rates = signal_counts.sum(axis=0) / sizes.sum()
        residuals = np.arcsin(np.sqrt(signal_counts / sizes[:, None])) - np.arcsin(
            np.sqrt(pooled_rates)
        )
        excess_dispersion = (weights * residuals**2).sum(axis=0) - (len(peers) - 1)
        between_unit_var = np.maximum(
            excess_dispersion / (weights.sum() - (weights**2).sum() / weights.sum()), 0
        )
        scores = np.linalg.norm(
            residuals / np.sqrt(1 / weights + between_unit_var), axis=1
        )
        expected += zip(peers, sizes.tolist(), scores.tolist())
    ranked = outliers.rank_outlier_units(export_df, units_df).orderBy("rank").collect()
    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )
    assert_rows_equal(
        [(row.co_uni, row.records, row.score) for row in ranked], expected
    )


def test_units_with_injected_anomalies_rank_first(spark, large_dir):
    export_df = folder.export(spark, large_dir)
    units_df = folder.units(spark, large_dir)
    counts_df = (
        export_df.groupBy("co_uni_not")
        .count()
        .join(units_df, F.col("co_uni") == F.col("co_uni_not"))
    )
    blank_outcome_unit, late_entry_unit = (
        row.co_uni
        for row in counts_df.filter("count BETWEEN 40 AND 60").orderBy("co_uni").take(2)
    )
    unit_col = F.col("co_uni_not")
    injected_df = export_df.withColumns(
        {
            "evolucao": F.when(unit_col != blank_outcome_unit, F.col("evolucao")),
            "dt_digita": F.when(unit_col == late_entry_unit, "2026-01-01").otherwise(
                F.col("dt_digita")
            ),
        }
    )
    ranked = (
        outliers.rank_outlier_units(injected_df, units_df).orderBy("rank").collect()
    )
    assert {(row.co_uni, row.main_signal) for row in ranked[:2]} == {
        (blank_outcome_unit, "blank_outcome"),
        (late_entry_unit, "late_entry"),
    }
    assert [row.rank for row in ranked] == list(range(1, len(ranked) + 1))


def test_unregistered_unit_is_ranked(spark, sample_dir):
    export_df = folder.export(spark, sample_dir)
    units_df = folder.units(spark, sample_dir)
    is_unregistered = F.col("src_seq") % 50 == 0
    injected_df = export_df.withColumn(
        "co_uni_not", F.when(is_unregistered, "ghost").otherwise(F.col("co_uni_not"))
    )
    ranked = outliers.rank_outlier_units(injected_df, units_df).collect()
    assert sum(row.records for row in ranked) == export_df.count()
    (unit_row,) = (row for row in ranked if row.co_uni == "ghost")
    assert (
        not unit_row.registered
        and unit_row.records == export_df.filter(is_unregistered).count()
    )


def test_linkage_uses_sort_merge_joins_without_broadcast(spark, tiny_dir, monkeypatch):
    plans, materialize = {}, scratch.materialize

    def materialize_spy(df, label, *args, **kwargs):
        plans[label] = get_physical_plan(df)
        return materialize(df, label, *args, **kwargs)

    monkeypatch.setattr(scratch, "materialize", materialize_spy)
    export_df = folder.export(spark, tiny_dir)
    plans["pairs"] = get_physical_plan(similarity.link_cases_without_ids(export_df))
    plans["first"] = get_physical_plan(
        identifiers.link_to_first_record(export_df, ["nu_notific"])
    )
    for step in ("first", "profiles", "members", "values", "near", "links", "pairs"):
        assert (
            "SortMergeJoin" in plans[step] and "BroadcastExchange" not in plans[step]
        ), step
