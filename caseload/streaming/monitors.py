"""Streaming jobs that count messages per day, after stateful deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseload import dictionary
from caseload.functions.sqltext import literal
from caseload.operators.profile import exceeds_pct
from caseload.plans.loading import messages
from caseload.plans.loading.quarantine import QUARANTINE_RULES
from caseload.sources import buckets
from caseload.sources.table import Table
from caseload.streaming.feed import Feed, deduplicate_messages


def _start_complete_mode_query(
    feed: Feed, metrics_df: DataFrame, target: str
) -> StreamingQuery:
    """Overwrite the full result on each batch, as it grows with the date range, not feed volume."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        buckets.overwrite_report(Table(feed.spark, target), batch_df)

    return feed.start(
        metrics_df.writeStream.outputMode("complete").foreachBatch(write_batch), target
    )


def daily_new_cases(
    feed: Feed, target: str, late_after_hours: int = 72
) -> StreamingQuery:
    """Count newly opened admissions by event date and state, with late arrivals counted separately."""
    opened_df = feed.read().filter(
        (F.col("tp_oper") == dictionary.OPENED) & (F.col("hospital") == dictionary.YES)
    )
    admissions_df = opened_df.select(
        "rev_id",
        F.to_date("changed_at").alias("day"),
        "sg_uf",
        F.expr(f"received_at > changed_at + INTERVAL {late_after_hours} HOURS").alias(
            "is_late"
        ),
        (F.col("uti") == dictionary.YES).alias("in_icu"),
    )
    counts_df = (
        deduplicate_messages(admissions_df)
        .groupBy("day", "sg_uf")
        .agg(
            F.expr("count_if(NOT is_late) AS on_time"),
            F.expr("count_if(is_late) AS late"),
            F.expr("count_if(in_icu) AS icu"),
        )
    )
    return _start_complete_mode_query(feed, counts_df, target)


def quality_monitor(feed: Feed, target: str, alert_pct: float = 1.0) -> StreamingQuery:
    """Count deliveries, distinct messages and data quality violations per arrival date.

    `alert` is set when missing case keys, unknown outcome codes or unknown diagnosis codes exceed
    `alert_pct` percent of a day's messages, which is the first sign of a data dictionary change.
    """
    has_record = ~messages.is_withdrawal()
    violations = {
        "no_key": F.expr(QUARANTINE_RULES["no_key"]),
        "not_admitted": has_record
        & F.expr(f"NOT hospital <=> {literal(dictionary.YES)}"),
        "bad_outcome": has_record & F.expr(QUARANTINE_RULES["bad_outcome"]),
        "bad_diagnosis": has_record & F.expr(QUARANTINE_RULES["bad_diagnosis"]),
    }
    deliveries_df = feed.read().select(
        "rev_id",
        F.to_date("received_at").alias("day"),
        *(condition.alias(name) for name, condition in violations.items()),
    )
    # Union all deliveries (day only) with the deduplicated messages so one aggregation counts both.
    combined_df = deliveries_df.select("day").unionByName(
        deduplicate_messages(deliveries_df), allowMissingColumns=True
    )
    metrics_df = combined_df.groupBy("day").agg(
        F.expr("count_if(rev_id IS NULL) AS deliveries"),
        F.expr("count(rev_id) AS messages"),
        *(F.count_if(name).alias(name) for name in violations),
    )
    alert = exceeds_pct(
        "greatest(no_key, bad_outcome, bad_diagnosis)", "messages", alert_pct
    )
    return _start_complete_mode_query(
        feed, metrics_df.withColumn("alert", alert), target
    )
