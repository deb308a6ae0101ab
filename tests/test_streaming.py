"""Test that streams match their batch equivalents despite out-of-order data, failures and replays."""

import random
import shutil
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from caseload.errors import UnsafeTargetError
from caseload.sources import folder
from caseload.sources.buckets import BUCKETS_SETTING
from caseload.sources.parquet import scan_parquet
from caseload.sources.table import Table
from caseload.streaming import cases, monitors, outcomes, queries
from caseload.streaming.feed import Feed, deduplicate_messages
from caseload.twins import get_equivalent_sql
from tests import made_up
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    simulate_interrupted_partition_swap,
)

JOBS = {
    queries.stream_load_cases: cases.load_cases,
    queries.stream_ingest_revisions: cases.ingest_revisions,
    queries.stream_current_cases: cases.current_cases,
    queries.stream_severity_by_comorbidity: outcomes.severity_by_comorbidity,
    queries.stream_outcome_changes: outcomes.outcome_changes,
    queries.stream_overdue_cases: outcomes.overdue_cases,
    queries.stream_daily_new_cases: monitors.daily_new_cases,
    queries.stream_quality_monitor: monitors.quality_monitor,
}


class FileArrivalSimulator:
    """Copy a data directory and deliver one table's rows in random order, one file at a time."""

    def __init__(self, source: str, copy: Path, table: str, files: int):
        self.data_dir = shutil.copytree(
            source, copy, ignore=shutil.ignore_patterns(f"{table}.parquet")
        )
        self.path = Path(folder.path(copy, table))
        self.path.mkdir()
        rows = pq.read_table(folder.path(source, table))
        shuffled_indices = random.Random(5).sample(range(len(rows)), len(rows))
        self._waiting = [
            rows.take(pa.array(shuffled_indices[i::files])) for i in range(files)
        ]

    def deliver(self, files: int = 1) -> None:
        for _ in range(files):
            pq.write_table(
                self._waiting.pop(), self.path / f"{len(self._waiting)}.parquet"
            )


def inject_commit_failure(
    monkeypatch: pytest.MonkeyPatch, target: Path, after_commit: bool
) -> None:
    """Fail the next write to the target, just before or just after it is committed."""
    original_replace_partitions = Table.replace_partitions

    def failing_replace_partitions(self, df, partition_values):
        is_target = self.location.uri.endswith(target.name)
        if after_commit or not is_target:
            original_replace_partitions(self, df, partition_values)
        if is_target:
            raise RuntimeError("stopped")

    monkeypatch.setattr(Table, "replace_partitions", failing_replace_partitions)


@pytest.mark.parametrize("query", JOBS, ids=lambda query: query.__name__)
def test_stream_recovers_from_failures_and_replays(
    spark, odd_dir, tmp_path, as_if_large, query: Callable
):
    job, target = JOBS[query], tmp_path / "target"
    table = folder.EXPORT if job is cases.load_cases else folder.REVISIONS
    simulator = FileArrivalSimulator(odd_dir, tmp_path / "feed", table, files=4)
    feed = Feed(
        spark,
        str(simulator.path),
        folder.read_raw_table(spark, odd_dir, table).schema,
        max_files=1,
    )

    def run_and_compare():
        job(feed, str(target)).awaitTermination()
        is_log = job is cases.ingest_revisions
        result_df = (cases.read_log if is_log else scan_parquet)(spark, str(target))
        with connect_duckdb(simulator.data_dir) as connection:
            expected = connection.sql(get_equivalent_sql(query))
            assert_rows_equal(result_df.select(*expected.columns), expected.fetchall())

    simulator.deliver()
    run_and_compare()

    simulator.deliver(2)
    if job is cases.ingest_revisions:
        # Delete the checkpoint's commit files so that Spark replays the last micro-batch.
        for commit_file in (target / "_checkpoint" / "commits").iterdir():
            commit_file.unlink()
    else:
        for after_commit in (False, True):
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException
            ):
                inject_commit_failure(patch, target, after_commit)
                job(feed, str(target)).awaitTermination()
    run_and_compare()

    simulator.deliver()
    for metadata_file in list(target.rglob("_division.json")):
        simulate_interrupted_partition_swap(metadata_file.parent)
    run_and_compare()


@pytest.mark.parametrize(
    "job",
    [
        outcomes.severity_by_comorbidity,
        outcomes.outcome_changes,
        outcomes.overdue_cases,
    ],
)
def test_single_message_update_has_low_write_amplification(
    spark, large_dir, tmp_path, configure, job
):
    configure(BUCKETS_SETTING, 32)
    messages = pq.read_table(folder.path(large_dir, folder.REVISIONS))
    (feed_dir := tmp_path / "feed").mkdir()
    target, bytes_written = tmp_path / "target", []
    for batch_index, batch in enumerate([messages[1:], messages[:1]]):
        pq.write_table(batch, feed_dir / f"{batch_index}.parquet")
        files_before = set(target.rglob("part-*"))
        job(Feed(spark, str(feed_dir)), str(target)).awaitTermination()
        bytes_written.append(
            sum(
                file.stat().st_size
                for file in set(target.rglob("part-*")) - files_before
            )
        )
    assert bytes_written[1] < bytes_written[0] / 10


def test_messages_without_case_key_are_quarantined(spark, odd_dir, tmp_path):
    feed = Feed(spark, folder.path(odd_dir, folder.REVISIONS))
    cases.ingest_revisions(feed, str(tmp_path)).awaitTermination()
    logged_df, quarantined_df = (
        cases.read_log(spark, str(tmp_path), status)
        for status in ("logged", "quarantined")
    )
    assert {row.nu_notific for row in quarantined_df.collect()} == {None, ""}
    message_ids_df = folder.revisions(spark, odd_dir).select("rev_id").distinct()
    assert logged_df.count() + quarantined_df.count() == message_ids_df.count()


def test_hot_key_is_deduplicated_before_shuffle(spark, tmp_path):
    skewed_df = spark.range(0, 90_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, -1, id) AS rev_id"
    )
    skewed_df.write.parquet(str(tmp_path / "feed"))
    feed = Feed(spark, str(tmp_path / "feed"), skewed_df.schema)
    query = feed.start(
        deduplicate_messages(feed.read()).writeStream.format("noop"),
        str(tmp_path / "target"),
    )
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numRowsTotal == 60_001
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 20


def test_rejects_target_inside_feed_directory(spark, tmp_path):
    with pytest.raises(UnsafeTargetError):
        cases.current_cases(Feed(spark, str(tmp_path)), str(tmp_path / "cases"))


@pytest.mark.parametrize("places", [(5, 6, 3, 9), (5, 5, 3, 3)])
def test_streaming_load_keeps_only_sequence_numbers_as_state(spark, tmp_path, places):
    (feed_dir := tmp_path / "feed").mkdir()
    records = [
        {"src_seq": src_seq, "nu_notific": key, "hospital": admitted}
        for src_seq, key, admitted in zip(places, "abac", "1121")
    ]
    for batch_index, batch in enumerate([records[:2], records[2:]]):
        made_up.write_export(feed_dir / f"{batch_index}.parquet", batch)
    target = str(tmp_path / "target")
    schema = scan_parquet(spark, str(feed_dir)).schema
    query = cases.load_cases(Feed(spark, str(feed_dir), schema, max_files=1), target)
    query.awaitTermination()
    assert not query.lastProgress.stateOperators
    assert_rows_equal(
        scan_parquet(spark, target).select("nu_notific"), [("b",), ("c",)]
    )
    assert Table(spark, target).companion("places").read().columns == ["src_seq"]
