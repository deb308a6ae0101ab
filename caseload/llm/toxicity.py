"""Toxicity scoring with a bidirectional GRU and attention over sliding windows of a document.

Each document is split into overlapping word windows and takes its maximum window score, so a short
insult in a long text is not averaged away. A word is represented by its own embedding and by the
sum of its character n-gram embeddings, which makes the model robust to misspellings. Both are
learned from the labels, and no other features are used.

The network is trained on a bounded sample of labelled documents. Scoring requires no shuffle.
"""

import json
import logging
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm.batches import slices
from caseload.llm.columns import text_or_empty
from caseload.llm.toxicity_network import ToxicityModel, fit
from caseload.llm.word_encoder import Vocabulary
from caseload.sources import scratch
from caseload.sources.files import Location

log = logging.getLogger(__name__)

THRESHOLD = 0.5

_SLICE_BYTES = 2 << 20


def train(
    docs: DataFrame,
    labels: DataFrame,
    most_clean: int = 4500,
    most_toxic: int = 1500,
    most_bytes: int = 16 << 20,
) -> ToxicityModel:
    """Train a model on the `text` of a bounded sample of `docs`, using `toxic` from `labels`.

    The inputs are joined on `doc_id`. Null ids and labels are ignored, an id with conflicting
    labels is treated as toxic, and texts are deduplicated. If either class has no examples, as with
    empty input, a warning is logged and the model gives every text the same score.

    Args:
        most_clean: Maximum number of clean documents to sample, by a hash of their id.
        most_toxic: Maximum number of toxic documents to sample.
        most_bytes: Maximum bytes of text to collect to the driver. Sampled documents are added
            untruncated, in pseudorandom order, until the limit is reached.
    """
    id_hash = F.xxhash64("doc_id")
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .filter(F.col("toxic").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    valid_labels = scratch.materialize(valid_labels, "labels")
    clean, toxic = (
        valid_labels.filter(F.col("toxic") == label)
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
        for label, max_rows in enumerate((most_clean, most_toxic))
    )
    # The limits above bound the broadcast size, and the groupBy below bounds the rows collected.
    sample = docs.select("doc_id", _valid_utf8_text("text").alias("text")).join(
        F.broadcast(clean.unionByName(toxic)), "doc_id"
    )
    sample = sample.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    # Order by a second hash so the byte limit downsamples both classes at the same rate.
    sample = sample.withColumns(
        {"turn": F.xxhash64(id_hash), "bytes": F.octet_length("text")}
    )
    sample = scratch.materialize(
        sample.filter(F.col("bytes") <= most_bytes), "examples"
    )
    sizes = np.array(
        sorted(sample.select("turn", "bytes").collect()), np.int64
    ).reshape(-1, 2)
    excluded_keys = sizes[np.cumsum(sizes[:, 1]) > most_bytes, 0]
    selected = (
        sample.filter(F.col("turn") < int(excluded_keys[0]))
        if len(excluded_keys)
        else sample
    )
    examples = (
        selected.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .toArrow()
        .sort_by("text")
    )
    if len(examples["toxic"].unique()) < 2:
        log.warning("Without toxic and clean examples, every text gets the same score")
    model = fit(examples["text"].combine_chunks(), examples["toxic"].to_numpy())
    del examples
    pa.default_memory_pool().release_unused()
    return model


def _valid_utf8_text(name: str) -> Column:
    return F.make_valid_utf8(text_or_empty(name))


def score(text: str, model: ToxicityModel) -> Column:
    """Return a toxicity score from 0 to 1 for each text. No other column affects the score.

    Null text is treated as empty, and empty text is scored as one window with no words. Long texts
    are not truncated. Scores are rounded to five decimal places to remove floating-point noise, so
    identical texts get identical scores. Empty input returns no rows.
    """

    @F.arrow_udf("double")
    def score_toxicity(texts: pa.Array) -> pa.Array:
        batch_scores = [
            model.scores(texts[rows]) for rows in slices(texts, _SLICE_BYTES)
        ]
        return pa.array(np.concatenate([np.zeros(0), *batch_scores]).round(5))

    return score_toxicity(_valid_utf8_text(text))


def without_toxic(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Return the rows scoring below `THRESHOLD`, preserving duplicates and all columns."""
    return docs.filter(score(text, model) < THRESHOLD)


def save(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Write a model to a JSON file so later jobs can reproduce its scores without the labels."""

    def encode_array(array: np.ndarray) -> dict:
        return {
            "dtype": array.dtype.name,
            "shape": array.shape,
            "values": array.ravel().tolist(),
        }

    Location(spark, path).write_text(
        "", json.dumps(asdict(model), default=encode_array)
    )


def load(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model written by `save`."""

    def decode_array(obj: dict) -> dict | np.ndarray:
        if "dtype" not in obj:
            return obj
        return np.array(obj["values"], obj["dtype"]).reshape(obj["shape"])

    payload = json.loads(Location(spark, path).read_text(), object_hook=decode_array)
    vocabulary = payload["vocabulary"] and Vocabulary(**payload["vocabulary"])
    return ToxicityModel(payload["base_rate"], vocabulary, payload["weights"])
