"""Tests for deduplicating by key and sequence number without shuffling full records."""

import pytest

from caseload.operators import sieve
from caseload.operators.rows import dedup_by_key
from caseload.plans.loading import cleaning
from tests.support import assert_rows_equal, get_physical_plan


def records(spark, seq_expr: str):
    key_expr = "if(id % 50 = 0, NULL, string(id % 900)) AS nu_notific"
    return spark.range(1000, numPartitions=3).selectExpr(
        key_expr, f"{seq_expr} AS src_seq", "id AS note"
    )


def test_deduplication_does_not_sort_or_shuffle_records(spark):
    plan = get_physical_plan(cleaning.deduplicate_records(records(spark, "id")))
    assert "Sort" not in plan and "Window" not in plan
    assert "Exchange" not in plan.partition("Range")[0]


@pytest.mark.parametrize(
    "place", ["500 - id", "id * 1000003", "id % 450", "nullif(id, 903)", "string(id)"]
)
def test_deduplication_matches_window_dedup_for_any_sequence(spark, place):
    df = records(spark, place)
    expected = dedup_by_key(df, ["nu_notific"], ["src_seq"]).drop("note").collect()
    assert_rows_equal(cleaning.deduplicate_records(df).drop("note"), expected)


@pytest.mark.parametrize("words", [1, 1 << 18])
def test_saturated_filter_adds_false_positives_without_losing_rows(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "_MOST_PLACE_WORDS", 0)
    monkeypatch.setattr(sieve, "_WORDS", words)
    df = records(spark, "id")
    expected = dedup_by_key(df, ["nu_notific"], ["src_seq"]).collect()
    assert_rows_equal(cleaning.deduplicate_records(df), expected)
    assert sieve.repeated(df, ["nu_notific"])[0].count() == (
        1000 if words == 1 else 216
    )
