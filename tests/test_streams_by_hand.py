"""Test each streaming job on a small synthetic feed against hand-computed expected rows.

The second batch contains late-arriving edits that predate those in the first, and one duplicate.
"""

from collections.abc import Callable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caseload.dictionary import DEATH
from caseload.sources import folder
from caseload.sources.parquet import scan_parquet
from caseload.streaming import cases, monitors, outcomes
from caseload.streaming.feed import Feed
from tests.support import assert_rows_equal

CURE = "Cura"
OTHER_DEATH = "Óbito por outras causas"


def at(days: int, hours: int = 0) -> datetime:
    return datetime(2025, 1, 1) + timedelta(days, hours=hours)


def day(days: int) -> date:
    return at(days).date()


def message(
    rev_id: int, edit_day: int, operation: str, case_key: str, delay: int = 1, **fields
) -> dict:
    """Build a message for an admitted COVID-19 case, received `delay` hours after the edit."""
    record = {} if operation == "D" else {"hospital": "1", "classi_fin": "5"} | fields
    timestamps = {"changed_at": at(edit_day), "received_at": at(edit_day, delay)}
    return (
        {"rev_id": rev_id, "tp_oper": operation, "nu_notific": case_key}
        | timestamps
        | record
    )


FIRST_BATCH = [
    message(1, 0, "I", "A1", sg_uf="PE", uti="1", diabetes="1"),
    message(3, 10, "U", " a1 ", evolucao="2", uti="1", diabetes="1", renal="1"),
    message(5, 5, "D", "b2"),
    message(
        6, 0, "I", "c3", delay=72, sg_uf="PE", uti="2", evolucao="9", co_uni_not=" U7 "
    ),
    message(7, 1, "I", "d4", uti="1"),
    message(8, 0, "I", "e5", delay=-2, sg_uf="SP"),
    message(9, 61, "I", "  ", hospital="2", classi_fin="05", evolucao="4"),
]
SECOND_BATCH = [
    message(2, 4, "U", "a1", delay=200, evolucao="1"),
    message(4, 0, "I", "b2", delay=73, sg_uf="PE", uti="1", evolucao="2"),
    message(10, 0, "U", "e5", delay=240, classi_fin="1", evolucao="3"),
    FIRST_BATCH[0],
]


@pytest.fixture
def deliver(spark, tiny_dir, tmp_path: Path, configure) -> Callable:
    """Return a helper that adds a file to the feed, runs a job and selects columns from its target."""
    configure("spark.sql.shuffle.partitions", 2)
    (feed_dir := tmp_path / "feed").mkdir()
    target = str(tmp_path / "target")

    def run(job: Callable, records: list[dict], columns: str):
        table = folder.EXPORT if job is cases.load_cases else folder.REVISIONS
        rows = [
            {name.upper(): value for name, value in record.items()}
            for record in records
        ]
        arrow_table = pa.Table.from_pylist(
            rows, pq.read_schema(folder.path(tiny_dir, table))
        )
        pq.write_table(
            arrow_table, feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet"
        )
        schema = folder.read_raw_table(spark, tiny_dir, table).schema
        job(Feed(spark, str(feed_dir), schema), target).awaitTermination()
        read_target = cases.read_log if job is cases.ingest_revisions else scan_parquet
        return read_target(spark, target).select(*columns.split())

    return run


def test_earlier_record_replaces_or_removes_loaded_record(deliver):
    def load(*rows: tuple):
        records = [
            dict(zip(("src_seq", "nu_notific", "hospital"), row)) for row in rows
        ]
        return deliver(cases.load_cases, records, "src_seq nu_notific")

    result_df = load(
        (3, "c3", "2"), (5, "A1", "1"), (6, "b2", "1"), (7, "a1 ", "1"), (8, None, "1")
    )
    assert_rows_equal(result_df, [(5, "a1"), (6, "b2"), (7, "a1"), (8, None)])
    result_df = load((1, "A1", "1"), (2, "b2", "2"), (9, "c3", "1"), (10, None, "1"))
    assert_rows_equal(result_df, [(1, "a1"), (7, "a1"), (8, None)])


def test_log_deduplicates_messages_and_excludes_missing_keys(deliver):
    deliver(cases.ingest_revisions, FIRST_BATCH, "rev_id")
    assert_rows_equal(
        deliver(
            cases.ingest_revisions,
            SECOND_BATCH,
            "rev_id received_day nu_notific evolucao",
        ),
        [
            (1, day(0), "a1", None),
            (2, day(12), "a1", CURE),
            (3, day(10), "a1", DEATH),
            (4, day(3), "b2", DEATH),
            (5, day(5), "b2", None),
            (6, day(3), "c3", None),
            (7, day(1), "d4", None),
            (8, day(-1), "e5", None),
            (10, day(10), "e5", OTHER_DEATH),
        ],
    )


def test_current_cases_ignores_stale_edits_and_breaks_ties_by_highest_rev_id(deliver):
    job = cases.current_cases
    columns = "nu_notific rev_id evolucao uti"
    unchanged_rows = [
        ("a1", 3, DEATH, True),
        ("c3", 6, None, False),
        ("d4", 7, None, True),
    ]
    assert_rows_equal(
        deliver(job, FIRST_BATCH, columns), [*unchanged_rows, ("e5", 8, None, None)]
    )
    assert_rows_equal(
        deliver(job, SECOND_BATCH, columns),
        [*unchanged_rows, ("e5", 10, OTHER_DEATH, None)],
    )


def test_changed_diagnosis_removes_case_from_severity_report(deliver):
    job = outcomes.severity_by_comorbidity
    columns = "n_comorbidades total_casos taxa_uti taxa_letalidade"
    assert_rows_equal(
        deliver(job, FIRST_BATCH, columns), [("0", 3, 1 / 3, 0.0), ("2", 1, 1.0, 1.0)]
    )
    assert_rows_equal(
        deliver(job, SECOND_BATCH, columns), [("0", 2, 0.5, 0.0), ("2", 1, 1.0, 1.0)]
    )


def test_late_edits_correct_adjacent_outcome_changes(deliver):
    job = outcomes.outcome_changes
    columns = "rev_id old_outcome new_outcome death_delta"
    assert_rows_equal(deliver(job, FIRST_BATCH, columns), [(3, None, DEATH, 1)])
    assert_rows_equal(
        deliver(job, SECOND_BATCH, columns),
        [
            (2, None, CURE, 0),
            (3, CURE, DEATH, 1),
            (4, None, DEATH, 1),
            (5, DEATH, None, -1),
            (10, None, OTHER_DEATH, 0),
        ],
    )


def test_case_is_overdue_after_more_than_sixty_days_without_outcome(deliver):
    job = outcomes.overdue_cases
    columns = "nu_notific opened_at rev_id co_uni_not"
    assert_rows_equal(
        deliver(job, FIRST_BATCH, columns),
        [("c3", at(0), 6, "u7"), ("e5", at(0), 8, None)],
    )
    assert_rows_equal(deliver(job, SECOND_BATCH, columns), [("c3", at(0), 6, "u7")])


def test_admission_is_late_after_more_than_three_days(deliver):
    job = monitors.daily_new_cases
    columns = "day sg_uf on_time late icu"
    unchanged_rows = [(day(0), "SP", 1, 0, 0), (day(1), None, 1, 0, 1)]
    assert_rows_equal(
        deliver(job, FIRST_BATCH, columns), [*unchanged_rows, (day(0), "PE", 2, 0, 1)]
    )
    assert_rows_equal(
        deliver(job, SECOND_BATCH, columns), [*unchanged_rows, (day(0), "PE", 2, 1, 2)]
    )


def test_quality_monitor_counts_duplicates_and_violations_per_day(deliver):
    columns = (
        "day deliveries messages no_key not_admitted bad_outcome bad_diagnosis alert"
    )
    valid_day_counts = [
        (-1, 1, 1),
        (0, 2, 1),
        (1, 1, 1),
        (3, 2, 2),
        (5, 1, 1),
        (10, 2, 2),
        (12, 1, 1),
    ]
    expected = [
        (day(days), *counts, 0, 0, 0, 0, False) for days, *counts in valid_day_counts
    ]
    deliver(monitors.quality_monitor, FIRST_BATCH, columns)
    result_df = deliver(monitors.quality_monitor, SECOND_BATCH, columns)
    assert_rows_equal(result_df, [*expected, (day(61), 1, 1, 1, 1, 1, 1, True)])
