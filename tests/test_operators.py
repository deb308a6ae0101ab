"""Tests for deduplication, profiling and data quality checks, and for query plan efficiency."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caseload.operators import aggregate, checks, profile, rows
from caseload.plans.loading import cleaning
from caseload.plans.reports import severity
from caseload.sources import folder
from tests.made_up import frame
from tests.support import assert_rows_equal, get_physical_plan

KEYED_ROWS = st.lists(
    st.tuples(
        st.sampled_from([None, "", "a", "A", " a"]), st.none() | st.integers(0, 3)
    )
)


@settings(max_examples=5, deadline=None, database=None)
@given(KEYED_ROWS, st.integers(1, 5))
def test_dedup_keeps_first_row_per_key_regardless_of_partitioning(
    spark, keyed_rows, num_partitions
):
    records = [(seq, *row) for seq, row in enumerate(keyed_rows)]
    df = frame(spark, "place int, key string, value int", *records).repartition(
        num_partitions
    )
    first_by_key = {record[1]: record for record in reversed(records)}
    deduped_df = rows.dedup_by_key(df, ["key"], ["place"])
    assert_rows_equal(deduped_df, first_by_key.values())
    assert_rows_equal(
        rows.dedup_by_key(deduped_df, ["key"], ["place"]), first_by_key.values()
    )

    arbitrary_rows = rows.dedup_by_key(df, ["key"]).collect()
    assert len(arbitrary_rows) == len(first_by_key) and set(
        map(tuple, arbitrary_rows)
    ) <= set(records)


def test_drops_only_unprotected_columns_above_null_threshold(spark):
    df = spark.range(10).selectExpr(
        "if(id < 8, NULL, 1) AS eight",
        "if(id < 7, NULL, 1) AS seven",
        "int(NULL) AS spared",
        "'' AS empty",
        "double('NaN') AS nan",
    )
    pruned_df, dropped = profile.drop_sparse_columns(df, protect=["spared"])
    assert (pruned_df.columns, dropped) == (
        ["seven", "spared", "empty", "nan"],
        {"eight": 80.0},
    )
    assert profile.drop_sparse_columns(df.limit(0))[0].columns == df.columns


def test_null_threshold_is_unaffected_by_rounding_error(spark):
    df = spark.range(100).selectExpr("if(id < 55, NULL, 1) AS value")
    assert profile.drop_sparse_columns(df, threshold=55)[1] == {}
    assert profile.drop_sparse_columns(df, threshold=54.99)[1] == {"value": 55.0}


def test_null_profile_from_masks_matches_direct_profile(spark, odd_dir):
    export_df = folder.export(spark, odd_dir)
    masks_df = export_df.select(*profile.build_null_masks(export_df.columns))
    assert_rows_equal(
        profile.null_profile_from_masks(masks_df, export_df.columns),
        profile.null_profile(export_df).collect(),
    )


def test_each_check_reports_expected_violations(spark):
    df = frame(
        spark,
        "id int, key string, flag boolean, label string",
        (1, "a", True, "Cura"),
        (2, "a", False, "cura"),
        (3, "a", None, "cura"),
        (4, "b", True, None),
        (5, None, True, None),
        (6, None, True, ""),
    )
    expected_violations = [
        (checks.unique("id"), 0),
        (checks.unique("key"), 2),
        (checks.not_null("id"), 0),
        (checks.not_null("key"), 2),
        (checks.rule("id", F.col("id") > 0), 0),
        (checks.rule("flag", F.col("flag")), 1),
        (checks.rule("flag", F.col("flag"), null_is_violation=True), 2),
        (checks.accepted_values("label", ["Cura", "cura", ""]), 0),
        (checks.accepted_values("label", ["Cura", None]), 2),
        (checks.unique("absent"), None),
    ]
    report = checks.run_checks(df, [check for check, _ in expected_violations])
    assert_rows_equal(
        report,
        [(c.name, c.column, count, count == 0) for c, count in expected_violations],
    )
    assert_rows_equal(
        checks.count_invalid_values(df, "label", ["Cura", None]), [("cura", 2), ("", 1)]
    )


@pytest.mark.parametrize(
    ("count", "median", "p90"), [(1, 1, 1), (10, 5, 9), (11, 6, 10), (70, 35, 63)]
)
def test_exact_percentile_uses_nearest_rank(spark, count, median, p90):
    values_df = spark.range(count + 1).selectExpr("1 AS key", "nullif(id, 0) AS value")
    histogram_df = aggregate.cumulative_histogram(values_df, ["key"], "value")
    assert_rows_equal(
        histogram_df.agg(*(aggregate.exact_percentile("value", p) for p in (50, 90))),
        [(median, p90)],
    )


def test_report_rows_are_ordered_by_bucket(spark, sample_dir):
    report = severity.severity_by_comorbidity(folder.cases(spark, sample_dir)).collect()
    assert [row.n_comorbidades for row in report] == ["0", "1", "2", "3+"]


def test_cleaning_broadcasts_duplicates_and_aggregates_before_shuffling(
    spark, tiny_dir
):
    plan = get_physical_plan(
        cleaning.prepare_table(folder.export(spark, tiny_dir)).rows
    )
    records_plan, duplicates_plan = plan.split("BroadcastExchange")
    assert (
        "FileScan" in records_plan
        and "Exchange" not in records_plan
        and "Sort" not in plan
    )
    final_stage, seq_stage, key_stage = duplicates_plan.split(
        "Exchange hashpartitioning"
    )
    assert (
        "partial_bit_or" in seq_stage
        and "partial_min" in key_stage
        and "Exchange" not in final_stage
    )


def test_city_report_prunes_columns_and_pushes_down_filters(spark, tiny_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    scan = get_physical_plan(
        severity.severity_by_age(folder.cases(spark, tiny_dir))
    ).partition("FileScan")[2]
    assert (
        "EqualTo(classi_fin,SRAG por covid-19)" in scan
        and "EqualTo(co_mun_res,261160)" in scan
    )
    assert scan.partition("ReadSchema: ")[2].count(":") == 6
