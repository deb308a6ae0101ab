"""Queries that run a streaming job to completion on a data directory and read back its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caseload.sources import folder, scratch
from caseload.sources.parquet import read_table
from caseload.streaming import cases, monitors, outcomes
from caseload.streaming.feed import Feed


def _get_revisions_feed(spark: SparkSession, data_dir: str) -> Feed:
    return Feed(spark, folder.path(data_dir, folder.REVISIONS))


def _run_to_completion(job: Callable[[Feed, str], StreamingQuery], feed: Feed) -> str:
    """Run a job over all available files into a new scratch target, and return the target path."""
    target = scratch.new_scratch_path(feed.spark, job.__name__)
    job(feed, target).awaitTermination()
    return target


def _run_and_read(job: Callable[[Feed, str], StreamingQuery], feed: Feed) -> DataFrame:
    return read_table(feed.spark, _run_to_completion(job, feed))


def stream_load_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case table that the streaming load builds from the export files."""
    schema = folder.read_raw_table(spark, data_dir, folder.EXPORT).schema
    feed = Feed(spark, folder.path(data_dir, folder.EXPORT), schema)
    return _run_and_read(cases.load_cases, feed).select(
        "src_seq",
        "nu_notific",
        "dt_sin_pri",
        "sg_uf",
        "co_mun_res",
        "nu_idade_n",
        "classi_fin",
        "evolucao",
        "uti",
    )


def stream_ingest_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, deduplicated log of change feed messages that have a case key."""
    target = _run_to_completion(
        cases.ingest_revisions, _get_revisions_feed(spark, data_dir)
    )
    return cases.read_log(spark, target).select(
        "rev_id",
        "received_day",
        "changed_at",
        "tp_oper",
        "nu_notific",
        "dt_sin_pri",
        "nu_idade_n",
        "classi_fin",
        "evolucao",
        "hospital",
    )


def stream_current_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current record of each admitted case in the change feed."""
    return _run_and_read(
        cases.current_cases, _get_revisions_feed(spark, data_dir)
    ).select(
        "nu_notific",
        "rev_id",
        "changed_at",
        "dt_sin_pri",
        "co_mun_res",
        "classi_fin",
        "evolucao",
        "uti",
    )


def stream_severity_by_comorbidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national report, updated as cases are classified, corrected and withdrawn."""
    return _run_and_read(
        outcomes.severity_by_comorbidity, _get_revisions_feed(spark, data_dir)
    )


def stream_outcome_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that set, correct or clear an outcome, e.g. a new or retracted death."""
    return _run_and_read(outcomes.outcome_changes, _get_revisions_feed(spark, data_dir))


def stream_overdue_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admitted cases that still have no outcome 60 days after they were opened."""
    return _run_and_read(outcomes.overdue_cases, _get_revisions_feed(spark, data_dir))


def stream_daily_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return newly opened admissions per day and state, with late arrivals counted separately."""
    return _run_and_read(monitors.daily_new_cases, _get_revisions_feed(spark, data_dir))


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed's duplicate and quality metrics per arrival date, with an alert flag."""
    return _run_and_read(monitors.quality_monitor, _get_revisions_feed(spark, data_dir))
