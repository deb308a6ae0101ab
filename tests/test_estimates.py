"""Tests that sketches and samples stay within their stated error bounds of the exact result."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from caseload.dictionary import DEATH
from caseload.plans.quality import exports, queries, stored
from caseload.plans.reports import care, timeline
from caseload.sources import folder
from caseload.twins import expand_fragments
from tests import brute_force
from tests.support import assert_rows_equal, connect_duckdb


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(expand_fragments(sql)).fetchall()


def test_column_cardinality(spark, data_dir):
    export_df = folder.export(spark, data_dir)
    non_null_counts = dict(
        zip(
            export_df.columns,
            run_exact_query(data_dir, "SELECT count(COLUMNS(*)) FROM notifications")[0],
        )
    )
    distinct_counts = dict(
        zip(
            export_df.columns,
            run_exact_query(
                data_dir, "SELECT count(DISTINCT COLUMNS(*)) FROM notifications"
            )[0],
        )
    )
    estimates = exports.column_cardinality(export_df).collect()
    assert {row.column_name: row.non_null for row in estimates} == non_null_counts
    for name, non_null, estimate in estimates:
        assert estimate == pytest.approx(distinct_counts[name], rel=0.05, abs=1)
        assert (estimate == 0) == (non_null == 0)


def test_duplicate_rows_do_not_change_cardinality(spark, large_dir):
    export_df = folder.export(spark, large_dir).select(
        "nu_notific", "co_uni_not", "dt_nasc", "uti"
    )
    baseline_df, duplicated_df = (
        exports.column_cardinality(df).drop("non_null")
        for df in (export_df, export_df.union(export_df))
    )
    assert_rows_equal(duplicated_df, baseline_df.collect())


def test_frequent_values(spark, data_dir):
    estimates = queries.approx_frequent_values(spark, data_dir).collect()
    names = ("nu_notific", "id_pacient", "nu_requis", "co_mun_res", "co_uni_not")
    rows = folder.export(spark, data_dir).select(*names).collect()
    counts = Counter(
        (name, row[name]) for row in rows for name in names if row[name] is not None
    )

    assert {key for key, n in counts.items() if n > len(rows) / 500} <= {
        row[:2] for row in estimates
    }
    for name, value, estimate, total in estimates:
        assert total == len(rows) and counts[name, value] >= total / 1000
        assert abs(estimate - counts[name, value]) <= total / 1000


def test_distinct_patients(spark, data_dir):
    sql = """
        WITH records AS (
          SELECT sg_uf AS state, {{month: dt_sin_pri}} AS month, id_pacient
          FROM {{converted_and_normalized: notifications}}
          WHERE hospital AND regexp_matches(id_pacient, '[^0]')
        )
        SELECT grouping(state, month), state, month, count(*), count(DISTINCT id_pacient)
        FROM records GROUP BY CUBE (state, month)
    """
    exact_counts = {row[:4]: row[4] for row in run_exact_query(data_dir, sql)}
    estimates = {
        row[:4]: row[4]
        for row in timeline.distinct_patients(folder.export(spark, data_dir)).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.04, abs=1)


def test_care_quantiles(spark, data_dir):
    sql = """
        SELECT classi_fin, measure, list(value ORDER BY value)
        FROM (
          SELECT classi_fin, if(tp_idade = '3', nu_idade_n, NULL)::DOUBLE AS age_years,
            obes_imc AS bmi,
            (dt_interna - dt_sin_pri)::DOUBLE AS days_to_admission
          FROM stored_cases
        ) UNPIVOT (value FOR measure IN (age_years, bmi, days_to_admission))
        WHERE isfinite(value) GROUP BY ALL
    """
    sorted_values = {row[:2]: row[2] for row in run_exact_query(data_dir, sql)}
    quantiles = care.care_quantiles(folder.cases(spark, data_dir)).collect()
    assert len(quantiles) == 5 * len(sorted_values)
    for diagnosis, measure, percent, count, value in quantiles:
        values = sorted_values[diagnosis, measure]
        target_rank = count * percent / 100
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        assert count == len(values) and min_rank <= max_rank
        assert (
            min_rank - (count / 500 + 1) <= target_rank <= max_rank + (count / 500 + 1)
        )


def test_audit_sample(spark, data_dir):
    cases_df = folder.cases(spark, data_dir)
    stratum_sizes = Counter(
        map(tuple, cases_df.select("sg_uf", "classi_fin").collect())
    )
    sample_df = stored.audit_sample(cases_df)
    rows_by_stratum = brute_force.group_by(
        sample_df.orderBy("src_seq").collect(), lambda r: (r.sg_uf, r.classi_fin)
    )
    assert rows_by_stratum.keys() == stratum_sizes.keys()
    for stratum, rows in rows_by_stratum.items():
        quota = math.ceil(stratum_sizes[stratum] / 50)
        expected = [
            (draw + 1, stratum_sizes[stratum], stratum_sizes[stratum] / quota)
            for draw in range(quota)
        ]
        assert [(row.draw, row.stratum_rows, row.weight) for row in rows] == expected
    assert sample_df.select(*cases_df.columns).exceptAll(cases_df).isEmpty()


def test_audit_sample_is_representative_and_deterministic_per_seed(spark, large_dir):
    cases_df = folder.cases(spark, large_dir).select(
        "src_seq", "sg_uf", "classi_fin", "evolucao"
    )
    sample, repartitioned_sample, reseeded_sample = (
        stored.audit_sample(df, seed=seed).collect()
        for df, seed in ((cases_df, 0), (cases_df.repartition(9), 0), (cases_df, 1))
    )
    assert sorted(sample) == sorted(repartitioned_sample) != sorted(reseeded_sample)
    estimated_deaths = sum(row.weight for row in sample if row.evolucao == DEATH)
    assert (
        abs(estimated_deaths - cases_df.filter(cases_df.evolucao == DEATH).count())
        / cases_df.count()
        < 0.06
    )
