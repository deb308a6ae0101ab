"""Streaming jobs that maintain one record per case or per message."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseload.functions import text
from caseload.functions.sqltext import quote
from caseload.layout import NOTIFICATIONS, Layout
from caseload.operators import sieve
from caseload.operators.rows import dedup_by_key
from caseload.plans.loading import deliveries, messages
from caseload.plans.loading.messages import KEY
from caseload.sources import buckets, scratch
from caseload.sources.table import Table
from caseload.streaming.feed import Feed, get_latest_per_case, deduplicate_messages


def load_cases(
    feed: Feed, target: str, layout: Layout = NOTIFICATIONS
) -> StreamingQuery:
    """Stream the case load. After each batch, the table matches a batch load of all files so far.

    A narrow companion table tracks the minimum sequence number per key, so a non-admitted first
    record suppresses later ones regardless of arrival order. It is written after the cases, and a
    record is never superseded by its own sequence number, so a batch can be replayed after a
    failure at any point. No columns are dropped.
    """
    table = Table(feed.spark, target)
    min_seq_table = table.companion("places")
    key_col = deliveries.RAW_KEY
    seq_col = quote(layout.sequence)

    def drop_superseded(records_df: DataFrame, stored_seq_df: DataFrame) -> DataFrame:
        first_df = dedup_by_key(records_df, [key_col], [F.asc_nulls_last(seq_col)])
        is_superseded = F.expr(
            f"_key = {key_col} AND coalesce(_place < {seq_col}, _place IS NOT NULL)"
        )
        return first_df.join(
            stored_seq_df.toDF("_key", "_place").hint("merge"), is_superseded, "anti"
        )

    def validate_input(raw_df: DataFrame) -> DataFrame:
        return deliveries.with_raw_key(raw_df, layout).drop(key_col)

    def process_batch(raw_df: DataFrame) -> None:
        records_df = deliveries.with_raw_key(raw_df, layout)
        batch_seq_df = scratch.materialize(
            records_df.select(key_col, seq_col), "arrived"
        )
        buckets.create_table_if_missing(min_seq_table, batch_seq_df, key_col)
        stored_seq_df = scratch.materialize(
            buckets.KeyBatch(min_seq_table, batch_seq_df.select(key_col)).stored(),
            "known",
        )
        min_seq_df = scratch.materialize(
            drop_superseded(batch_seq_df, stored_seq_df), "places"
        )

        first_df = sieve.apply_row_selection(
            records_df,
            sieve.build_row_selection(batch_seq_df, layout.sequence, min_seq_df),
        )
        if first_df is None:
            duplicate_df, unique_df = sieve.repeated(
                records_df, [key_col], among=batch_seq_df.union(stored_seq_df)
            )
            first_df = unique_df.union(drop_superseded(duplicate_df, stored_seq_df))
        typed_df = deliveries.convert_and_normalize(first_df, layout)
        deliveries.merge_first_records(
            table, typed_df, layout, min_seq_df.select(key_col)
        )
        buckets.upsert(min_seq_table, min_seq_df.select(key_col), min_seq_df)

    return feed.keep_current(
        validate_input, process_batch, target, [table, min_seq_table], stateful=False
    )


def current_cases(feed: Feed, target: str) -> StreamingQuery:
    """Maintain the current record of each admitted case, based on its latest message.

    The state store retains the latest message even if it is a withdrawal, so an older message that
    arrives late cannot restore the case.
    """
    table = Table(feed.spark, target)

    def get_latest_records(raw_df: DataFrame) -> DataFrame:
        return messages.convert_core_fields(
            get_latest_per_case(messages.normalize_case_key(raw_df))
        )

    def process_batch(batch_df: DataFrame) -> None:
        admitted_df = batch_df.filter(messages.is_admitted_upsert()).drop("tp_oper")
        buckets.upsert(table, batch_df.select(KEY), admitted_df)

    return feed.keep_current(get_latest_records, process_batch, target, [table])


def _build_log_rows(raw_df: DataFrame) -> DataFrame:
    return messages.convert_core_fields(raw_df).withColumns(
        {
            "received_day": F.to_date("received_at"),
            "verdict": F.expr(f"if({text.is_blank(KEY)}, 'quarantined', 'logged')"),
        }
    )


def ingest_revisions(feed: Feed, target: str) -> StreamingQuery:
    """Append each message exactly once to a typed log, quarantining those without a case key.

    Only message ids are kept in state. The log and the quarantine are two partitions of one file
    sink, which commits both atomically and ignores replayed batches.
    """
    log_df = _build_log_rows(deduplicate_messages(feed.read()))
    writer = (
        log_df.writeStream.format("parquet")
        .partitionBy("verdict")
        .option("path", target)
    )
    return feed.start(writer, target)


def read_log(spark: SparkSession, target: str, verdict: str = "logged") -> DataFrame:
    """Read the `logged` or `quarantined` messages written by `ingest_revisions`."""
    schema = _build_log_rows(spark.createDataFrame([], messages.SCHEMA)).schema
    log_df = spark.read.schema(schema).parquet(target)
    return log_df.filter(F.col("verdict") == verdict).drop("verdict")
