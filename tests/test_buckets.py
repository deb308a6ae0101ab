"""Tests for bucketed upserts: correctness against a dict, and shuffle cost for unchanged rows."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caseload.errors import UnsafeTargetError
from caseload.sources import buckets
from caseload.sources.table import Table
from tests.made_up import frame
from tests.support import assert_rows_equal, get_physical_plan

ROW_SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path))


def upsert(table: Table, changes: dict[str, int | None]) -> None:
    """Upsert `changes` into the table, deleting keys whose value is None."""
    changes_df = frame(table.spark, ROW_SCHEMA, *changes.items())
    buckets.upsert(
        table, changes_df.select("key"), changes_df.filter("value IS NOT NULL")
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_plain_parquet_reader_sees_latest_row_per_key(
    table, tmp_path, monkeypatch, as_if_large, broadcast_bytes
):
    monkeypatch.setattr(buckets, "_MOST_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(buckets, "_CROWDED_FILES", 2)
    rng, expected = random.Random(1), {}
    batches = [
        {f"k{rng.randrange(60)}": rng.choice([None, n, n]) for _ in range(30)}
        for n in range(3)
    ]
    for changes in [{}, *batches, batches[-1], {f"k{n}": None for n in range(60)}]:
        upsert(table, changes)
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        actual = pq.read_table(tmp_path, columns=["key", "value"]).to_pydict()
        assert sorted(zip(actual["key"], actual["value"])) == sorted(expected.items())
        assert all(
            len(list(bucket_dir.glob("part-*"))) <= 2
            for bucket_dir in tmp_path.glob("*=*")
        )


def test_upsert_shuffles_only_incoming_rows(spark, table, monkeypatch):
    buckets.store(
        table, spark.range(999).selectExpr("string(id) AS key", "1 AS value"), "key"
    )
    plans = []
    monkeypatch.setattr(
        table, "replace_partitions", lambda df, _: plans.append(get_physical_plan(df))
    )
    upsert(table, {str(n): 2 for n in range(100)})
    above_scan, _, rest_of_plan = plans[0].partition("FileScan parquet")
    assert "Exchange" not in above_scan and "BroadcastHashJoin" in above_scan
    assert rest_of_plan.count("Exchange hashpartitioning") == 1


def test_upsert_allows_added_and_missing_columns_but_rejects_type_changes(spark, table):
    upsert(table, {"a": 1, "b": 2})
    evolved_df = frame(spark, "key string, note string", ("b", "new"))
    buckets.upsert(table, evolved_df.select("key"), evolved_df)
    actual_df = spark.read.parquet(table.location.uri).drop(buckets.BUCKET_COLUMN)
    assert_rows_equal(actual_df, [("a", 1, None), ("b", None, "new")])
    with pytest.raises(UnsafeTargetError, match="value"):
        buckets.upsert(
            table,
            evolved_df.select("key"),
            evolved_df.withColumn("value", F.lit("one")),
        )


def test_rejects_table_with_incompatible_layout(spark, table):
    df = frame(spark, ROW_SCHEMA, ("a", 1))
    for write_table in (
        table.replace,
        lambda source_df: buckets.store(table, source_df, "value"),
    ):
        write_table(df)
        with pytest.raises(UnsafeTargetError):
            upsert(table, {"b": 2})
        with pytest.raises(UnsafeTargetError):
            buckets.overwrite_report(table, df)
        assert_rows_equal(table.read(), [("a", 1)])


def test_batch_above_broadcast_threshold_does_not_shuffle_existing_rows(
    spark, table, monkeypatch
):
    monkeypatch.setattr(buckets, "_MOST_BROADCAST_BYTES", 0)
    buckets.store(
        table, spark.range(999).selectExpr("string(id) AS key", "1 AS value"), "key"
    )
    plans = []
    monkeypatch.setattr(
        table, "replace_partitions", lambda df, _: plans.append(get_physical_plan(df))
    )
    upsert(table, {str(n): 2 for n in range(100)})
    above_scan = plans[0].partition("FileScan parquet")[0]
    assert "Exchange" not in above_scan and "Sort" not in above_scan
