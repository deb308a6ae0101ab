"""Incrementally maintained token totals by source, language and tokenizer version.

The corpus is counted once, and each later batch contains only changes: an insert adds a count, a
delete subtracts it, and a revision does both. Totals are additive, so a batch is aggregated to one
signed delta per group and merged into the stored totals without rescanning other documents.

Storage is plain Parquet: `deltas` is partitioned by batch id and holds each batch's signed rollup,
and `totals` holds their sum. A batch is committed once its partition exists. Commits are idempotent
by batch id, so retries never double count, regardless of batch order.
"""

from collections.abc import Mapping
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm import bpe
from caseload.llm.columns import word_count
from caseload.operators.rows import create_local_df, union_all
from caseload.sources.files import Location
from caseload.sources.table import Table

GROUP_KEYS = ("source", "lang", "tokenizer")
WORD_TOKENIZER_VERSION = "words@ascii-space"

_AGGREGATED_MARKER_FILE = "_summed"
_MEASURES = (
    "documents",
    "tokens",
    "inserted_tokens",
    "deleted_tokens",
    "revised_tokens",
)
_SCHEMA = ", ".join(
    [*(f"{name} string" for name in GROUP_KEYS), *(f"{n} long" for n in _MEASURES)]
)


def count_tokens(
    docs: DataFrame, tokenizers: list[bpe.Tokenizer], text_col: str = "text"
) -> DataFrame:
    """Return `doc_id`, `source`, `lang` and `n_tokens` for each row and `tokenizer` version.

    A plain word count is always included under `WORD_TOKENIZER_VERSION`. Texts are not truncated,
    and null text has zero tokens. Duplicate rows are counted separately, empty input returns no
    rows, and other columns are ignored.
    """
    counts: Mapping[str, Column] = {WORD_TOKENIZER_VERSION: word_count(text_col)} | {
        tokenizer.version: bpe.token_count(text_col, tokenizer)
        for tokenizer in tokenizers
    }
    by_version = F.create_map(
        *(part for v, count in counts.items() for part in (F.lit(v), count))
    )
    # With a plain explode, Spark adds a filter for non-empty maps that tokenizes every text twice.
    exploded = F.explode_outer(by_version).alias("tokenizer", "n_tokens")
    return docs.select("doc_id", "source", "lang", exploded)


def _to_signed_deltas(counts: DataFrame, sign: int, measure_col: str) -> DataFrame:
    tokens = F.coalesce(F.col("n_tokens").cast("long"), F.lit(0))
    measures = dict.fromkeys(_MEASURES, F.lit(0)) | {
        "documents": F.lit(sign),
        "tokens": sign * tokens,
        measure_col: sign * tokens,
    }
    return counts.select(
        *(F.col(name).cast("string") for name in GROUP_KEYS),
        *(value.cast("long").alias(name) for name, value in measures.items()),
    )


class TokenLedger:
    """Token deltas and totals stored under a path. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._deltas = Location(spark, f"{path}/deltas")
        self._totals = Table(spark, f"{path}/totals")
        self._nothing = create_local_df(spark, [], _SCHEMA)

    def batches(self) -> list[str]:
        """Return the ids of the committed batches."""
        encoded_ids = (
            name.removeprefix("batch=id-") for name in self._deltas.names("batch=*")
        )
        return [unquote(encoded_id.replace("~", "%")) for encoded_id in encoded_ids]

    def commit(
        self,
        batch_id: str | int,
        inserted: DataFrame | None = None,
        deleted: DataFrame | None = None,
        revised: tuple[DataFrame, DataFrame] | None = None,
    ) -> bool:
        """Apply a batch of changes and return True, or return False if its id is already committed.

        Inputs use the `count_tokens` output schema. Null is a valid source, language or version, a
        null count is treated as 0, and duplicate rows are counted separately. A batch may be empty.

        Args:
            inserted: Counts for new documents.
            deleted: Counts for removed documents, as originally inserted.
            revised: Counts for updated documents as (before, after). Group keys may change.
        """
        partition_value = "id-" + quote(str(batch_id), safe="").replace(
            "~", "%7E"
        ).replace("%", "~")
        partition_dir = f"batch={partition_value}"
        if self._deltas.has(partition_dir):
            if self._unsummed():
                self._store(self.totals())
            return False
        before, after = revised or (None, None)
        changes = (
            (inserted, 1, "inserted_tokens"),
            (deleted, -1, "deleted_tokens"),
            (before, -1, "revised_tokens"),
            (after, 1, "revised_tokens"),
        )
        deltas = [
            _to_signed_deltas(*change) for change in changes if change[0] is not None
        ]
        rollup = _summed(self._nothing, *deltas)
        writer = rollup.withColumn("batch", F.lit(partition_value)).write.mode(
            "overwrite"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._deltas.uri, None, "batch"
        )
        if not self._deltas.has(partition_dir):
            self._nothing.write.parquet(f"{self._deltas}/{partition_dir}")
        if self._totals.exists() and self._unsummed() == 1:
            self._store(_summed(self._totals.read(), self._read_deltas(partition_dir)))
        else:
            self._store(self.totals())
        return True

    def totals(self) -> DataFrame:
        """Return `documents` and `tokens` per group, with a token breakdown by change type.

        A group whose documents were all deleted is retained with zero totals. A new ledger has no
        rows. If a commit was interrupted before storing the totals, they are recomputed from the
        deltas.
        """
        if self._unsummed():
            return _summed(self._read_deltas())
        return self._totals.read() if self._totals.exists() else self._nothing

    def _unsummed(self) -> int:
        """Return the number of committed batches missing from the stored totals."""
        marker = (
            self._deltas.read_text(_AGGREGATED_MARKER_FILE)
            if self._deltas.has(_AGGREGATED_MARKER_FILE)
            else ""
        )
        return self._deltas.count("batch=*") - int(marker or 0)

    def _read_deltas(self, partition_dir: str = "") -> DataFrame:
        reader = self._totals.spark.read.schema(_SCHEMA)
        return reader.parquet(f"{self._deltas}/{partition_dir}").drop("batch")

    def _store(self, totals: DataFrame) -> None:
        # Clear the marker during the file swap so a partial write is never treated as complete.
        self._deltas.write_text(_AGGREGATED_MARKER_FILE, "")
        self._totals.replace(totals)
        self._deltas.write_text(
            _AGGREGATED_MARKER_FILE, str(self._deltas.count("batch=*"))
        )


def _summed(*dfs: DataFrame) -> DataFrame:
    return (
        union_all(dfs)
        .groupBy(*GROUP_KEYS)
        .agg(*(F.sum(name).alias(name) for name in _MEASURES))
    )
