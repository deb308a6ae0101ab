"""Helpers for streaming a directory of files and applying its micro-batches to tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from caseload.operators.columns import lowercase_columns
from caseload.plans.loading import messages
from caseload.session import defaults
from caseload.sources import scratch
from caseload.sources.files import check_no_path_overlap
from caseload.sources.parquet import stream_files
from caseload.sources.table import Table

# Without a watermark, state grows with the feed, so keep it on disk (RocksDB) instead of the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """A source directory of Parquet files with a declared schema (change messages by default).

    Attributes:
        max_files: Maximum number of files per batch. By default, batches are limited by size.
        every: Trigger interval, such as "5 minutes". If unset, the job processes all available
            files and stops, and the next run resumes from its checkpoint.
    """

    spark: SparkSession
    path: str
    schema: StructType = field(default_factory=lambda: messages.SCHEMA)
    max_files: int | None = None
    every: str | None = None

    def read(self) -> DataFrame:
        return stream_files(self.spark, self.path, self.schema, self.max_files)

    def start(self, writer: DataStreamWriter, target: str) -> StreamingQuery:
        """Start a query with its checkpoint inside the target, so that the two stay in sync."""
        check_no_path_overlap(self.spark, target, self.path)
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{target}/_checkpoint"
        )
        # The query copies the session config when it starts.
        with defaults(self.spark, _STATE_STORE_SETTINGS):
            return writer.start()

    def keep_current(
        self,
        transform: Callable[[DataFrame], DataFrame],
        process_batch: Callable[[DataFrame], None],
        target: str,
        tables: Sequence[Table],
        stateful: bool = True,
    ) -> StreamingQuery:
        """Apply `transform` to the feed, and write each batch to `tables` with `process_batch`.

        A replayed batch contains the same rows, so `process_batch` only needs to be idempotent,
        like an upsert by key. If an interrupted write left a table with a missing partition, all
        files in the feed directory are reprocessed instead to restore it. Scratch storage is freed
        after each batch. If `stateful` is false, the batch is not cached and is re-read from its
        source files whenever `process_batch` needs it.
        """

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            if any(table.lost() for table in tables):
                if stateful:
                    # Stateful operators commit their state only if the batch is fully consumed.
                    batch_df.write.format("noop").mode("append").save()
                full_feed_df = self.spark.read.schema(self.schema).parquet(self.path)
                batch_df = transform(lowercase_columns(full_feed_df))
            batch_context = cached(batch_df) if stateful else nullcontext(batch_df)
            with scratch.scope(self.spark), batch_context as df:
                process_batch(df)

        writer = transform(self.read()).writeStream.outputMode("update")
        return self.start(writer.foreachBatch(handle_batch), target)


def get_latest_per_case(rows: DataFrame) -> DataFrame:
    """Return the latest message per case. A stream keeps it in state and emits a batch's cases."""
    latest = F.max_by(F.struct("*"), F.struct(*messages.ORDER_COLUMNS)).alias("latest")
    return rows.groupBy(messages.KEY).agg(latest).select("latest.*")


def deduplicate_messages(df: DataFrame) -> DataFrame:
    """Deduplicate a message stream, however late duplicates arrive. Only ids are kept in state.

    Unlike an aggregation, streaming `dropDuplicates` shuffles every row, so a message that a stuck
    sender keeps resending would overload one task. To avoid this skew, each task first deduplicates
    within each of its Arrow batches, which Spark has no built-in operator for.
    """

    def dedup_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["rev_id"].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return df.mapInArrow(dedup_within_batches, df.schema).dropDuplicates(["rev_id"])


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a batch. Unlike materializing, this leaves no files."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
