"""Score documents for similarity to a target by cross-entropy difference (Moore and Lewis, 2010).

Two word bigram models are built: a target model from the documents marked as the target, and a
background model from the whole corpus. Both use the full corpus vocabulary and the same smoothing,
and background counts are scaled to the target's token count, so neither model is favored for its
size. Scoring is leave-one-out: a document's own counts are excluded from both models.

Both models stay distributed, and neither is capped in size:

1. Each slice of text is materialized as word hashes and is not shuffled again. Its target ids, and
   later its count responses, are shuffled to it.
2. Each slice sends its pre-aggregated n-gram counts to the shards that own their hashes, so even
   the most frequent word is sent only once per slice.
3. Each shard sums the counts and responds to each slice with the global totals of its n-grams.
4. Each slice is scored from its responses.

With very many shards, each request would hold only a key or two. Requests are then routed through
relays, which aggregate those of several senders and repartition them into finer shards. Responses
return along the same route.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm.batches import (
    SLICE_BYTES,
    hash_ngrams,
    hash_strings,
    lengths_to_offsets,
    compress_uints,
    slices,
    split_words,
    decompress_uints,
)
from caseload.llm.columns import get_shuffle_partitions, text_or_empty
from caseload.operators import skew
from caseload.sources import scratch

_RESULT_SCHEMA = (
    "doc_id long, n_tokens long, target_entropy double, background_entropy double,"
    " difference double"
)
# An n-gram's key is its hash, with the lowest bit set for a bigram and cleared for a unigram.
_BIGRAM_FLAG = np.uint64(1)
_BUNDLE_BITS = 3
_COUNT_COLUMNS = ("background", "target")
# The shard id is the key's high-order bits. Keys are sent sorted and delta-encoded in `gaps`.
_REQUEST_SCHEMA = (
    "shard long, sender long, gaps binary, background binary, target binary"
)
_RESPONSE_SCHEMA = (
    "shard long, sender long, background binary, target binary, vocabulary long"
)


@dataclass(frozen=True)
class Smoothing:
    """Dirichlet prior weights for the unigram (`word`) and bigram (`pair`) probabilities.

    For N tokens and a vocabulary of V words:
    P(w) = (c(w) + word) / (N + word * V), and P(w | v) = (c(v w) + pair * P(w)) / (c(v) + pair).
    """

    word: float = 0.5
    pair: float = 100.0


class _SliceNgrams(NamedTuple):
    """A slice's sorted distinct n-gram `keys`, and the indices of each token's n-grams in them."""

    keys: np.ndarray
    previous: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    document: np.ndarray
    in_target: np.ndarray


def _materialize_slices(docs: DataFrame, slice_bytes: int) -> DataFrame:
    """Tokenize the documents and materialize them as one row per slice.

    Every text ends with a boundary token, which is also the context for the next text's first
    token. A task's consecutive slices form a `bundle`, the table's bucketing key.
    """

    def encode_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in slices(batch["text"], slice_bytes):
                words = split_words(batch["text"][rows])
                boundary_hash = hash_strings(pa.array([" "]))
                lengths = np.diff(words.offsets) + 1
                in_target = batch["in_target"][rows].to_numpy(zero_copy_only=False)
                yield pa.record_batch(
                    {
                        "slice": [slice_id],
                        "tokens": [int(lengths.sum())],
                        "target_tokens": [int(lengths[in_target].sum())],
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, len(lengths)], batch["doc_id"][rows]
                        ),
                        "lengths": [lengths],
                        "in_target": [compress_uints(in_target)],
                        "words": [
                            compress_uints(
                                np.append(boundary_hash, hash_strings(words.distinct))
                            )
                        ],
                        "index": [
                            compress_uints(
                                np.insert(words.index + 1, words.offsets[1:], 0)
                            )
                        ],
                    }
                )
                slice_id += 1

    schema = (
        "slice long, tokens long, target_tokens long, doc_ids array<long>, lengths array<long>,"
        " in_target binary, words binary, index binary"
    )
    slices_df = docs.mapInArrow(encode_slices, schema).withColumn(
        "bundle", _bundle_id("slice")
    )
    return scratch.materialize_bucketed(slices_df, "slices", "bundle")


def _bundle_id(slice_col: str) -> Column:
    return F.shiftright(slice_col, _BUNDLE_BITS)


def _with_target_ids(
    slices_df: DataFrame, target_docs: DataFrame
) -> tuple[DataFrame, int]:
    """Return the slices joined with their bundle's `target_ids`, and the target's token count."""
    doc_lengths = slices_df.selectExpr(
        "bundle", "inline(arrays_zip(doc_ids, lengths)) AS (id, length)"
    )
    target_ids = target_docs.select(F.col("doc_id").cast("long").alias("id")).distinct()
    bundle_targets = skew.join(
        doc_lengths, target_ids, ["id"], "semi", ["bundle"]
    ).groupBy("bundle")
    bundle_targets = bundle_targets.agg(
        F.collect_set("id").alias("target_ids"), F.sum("length").alias("marked")
    )
    bundle_targets = scratch.materialize(bundle_targets, "marks")
    # The target ids grow with the corpus, so sort-merge join to the buckets instead of broadcasting.
    joined = slices_df.join(
        bundle_targets.drop("marked").hint("merge"), "bundle", "left"
    )
    return joined, bundle_targets.agg(F.sum("marked")).first()[0] or 0


def _extract_ngrams(row: pa.RecordBatch | pa.Table) -> _SliceNgrams:
    in_target, words, index = (
        decompress_uints(row[n][0].as_py()) for n in ("in_target", "words", "index")
    )
    lengths = row["lengths"][0].values.to_numpy()
    if (
        "target_ids" in row.column_names
        and (target_ids := row["target_ids"][0]).is_valid
    ):
        in_target = np.asarray(pc.is_in(row["doc_ids"][0].values, target_ids.values))
    index = np.append(0, index.astype(np.int32))
    bigram_keys = hash_ngrams(words[index], 2) | _BIGRAM_FLAG
    keys, key_indices = np.unique(
        np.append(words & ~_BIGRAM_FLAG, bigram_keys), return_inverse=True
    )
    key_indices = key_indices.astype(np.int32)
    doc_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    return _SliceNgrams(
        keys,
        key_indices[index[:-1]],
        key_indices[index[1:]],
        key_indices[len(words) :],
        doc_indices,
        in_target.astype(bool)[doc_indices],
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))


def _split_by_shard(
    sender: int, keys: np.ndarray, counts: list[np.ndarray], shard_bits: int
) -> pa.RecordBatch:
    """Split sorted keys and their counts into one request per shard, by the top `shard_bits` bits."""
    shards, starts = np.unique(keys >> (64 - shard_bits), return_index=True)
    deltas = [
        np.diff(part, prepend=np.uint64(0)) for part in np.split(keys, starts[1:])
    ]
    columns = zip(
        ("gaps", *_COUNT_COLUMNS),
        (deltas, *(np.split(values, starts[1:]) for values in counts)),
    )
    return pa.record_batch(
        {"shard": shards.astype(np.int64), "sender": np.full(len(shards), sender)}
        | {name: [compress_uints(part) for part in parts] for name, parts in columns}
    )


def _build_count_requests(slices_df: DataFrame, shard_bits: int) -> DataFrame:
    """Count the n-grams in each slice and emit one request per slice and shard."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            ngrams = _extract_ngrams(row)
            occurrences = np.stack([ngrams.word, ngrams.pair])
            counts = [
                np.bincount(key_indices.ravel(), minlength=len(ngrams.keys))
                for key_indices in (occurrences, occurrences[:, ngrams.in_target])
            ]
            yield _split_by_shard(
                row["slice"][0].as_py(), ngrams.keys, counts, shard_bits
            )

    return slices_df.mapInArrow(build_requests, _REQUEST_SCHEMA)


def _unpack_column(table: pa.Table, name: str) -> np.ndarray:
    return np.concatenate(
        [decompress_uints(blob.as_py()) for blob in table[name]]
    ).astype(np.float64)


class _NgramCounts:
    """The distinct `keys` in a group of requests, and their aggregated `counts`."""

    def __init__(self, requests: pa.Table):
        request_keys = [
            np.cumsum(decompress_uints(deltas.as_py())) for deltas in requests["gaps"]
        ]
        self.askers = requests.select(["shard", "sender"])
        self.ends = lengths_to_offsets([len(keys) for keys in request_keys])[1:-1]
        self.keys, self.places = np.unique(
            np.concatenate(request_keys), return_inverse=True
        )
        self.counts = [
            np.bincount(self.places, _unpack_column(requests, name))
            for name in _COUNT_COLUMNS
        ]

    def answers(self, totals: list[np.ndarray], vocab_size: int) -> pa.Table:
        """Return the totals for each request's keys. Only the first response carries `vocab_size`."""
        responses = self.askers
        for name, values in zip(_COUNT_COLUMNS, totals):
            compressed = [
                compress_uints(part)
                for part in np.split(values[self.places], self.ends)
            ]
            responses = responses.append_column(name, [compressed])
        return responses.append_column(
            "vocabulary", [[vocab_size] + [0] * (len(responses) - 1)]
        )


def _build_count_responses(
    requests_df: DataFrame, shard_bits: int, final_bits: int, relay_bits: int
) -> DataFrame:
    """Materialize the responses to requests sharded by `shard_bits`, relaying up to `final_bits`."""
    next_bits = min(shard_bits + relay_bits, final_bits)

    def aggregate_shard(requests: pa.Table) -> pa.Table:
        ngram_counts = _NgramCounts(requests)
        vocab_size = np.count_nonzero(
            ngram_counts.counts[0][(ngram_counts.keys & _BIGRAM_FLAG) == 0]
        )
        return ngram_counts.answers(ngram_counts.counts, vocab_size)

    def relay_requests(requests: pa.Table) -> pa.Table:
        ngram_counts = _NgramCounts(requests)
        return pa.table(
            _split_by_shard(
                requests["relay"][0].as_py(),
                ngram_counts.keys,
                ngram_counts.counts,
                next_bits,
            )
        )

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        totals = [
            _unpack_column(responses.sort_by("shard"), name) for name in _COUNT_COLUMNS
        ]
        return _NgramCounts(requests).answers(
            totals, sum(responses["vocabulary"].to_pylist())
        )

    if shard_bits == final_bits:
        return scratch.materialize(
            requests_df.groupBy("shard").applyInArrow(
                aggregate_shard, _RESPONSE_SCHEMA
            ),
            "sums",
        )
    relay_id = F.pmod(F.xxhash64("sender"), F.lit(1 << (final_bits - shard_bits)))
    routed = scratch.materialize(requests_df.withColumn("relay", relay_id), "questions")
    routed = routed.groupBy("shard", "relay")
    responses_df = _build_count_responses(
        routed.applyInArrow(relay_requests, _REQUEST_SCHEMA),
        next_bits,
        final_bits,
        relay_bits,
    )
    responses_df = responses_df.withColumn(
        "coarse", F.shiftright("shard", next_bits - shard_bits)
    )
    cogrouped = routed.cogroup(responses_df.groupBy("coarse", "sender"))
    return scratch.materialize(
        cogrouped.applyInArrow(relay_responses, _RESPONSE_SCHEMA), "sums"
    )


def _in_document_counts(ngrams: _SliceNgrams, key_indices: np.ndarray) -> np.ndarray:
    """Count how often each token's n-gram occurs in that token's document."""
    composite_keys = ngrams.document.astype(np.int64) * len(ngrams.keys) + key_indices
    _, inverse, counts = np.unique(
        composite_keys, return_inverse=True, return_counts=True
    )
    return counts[inverse]


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column | DataFrame,
    text_col: str = "text",
    smoothing: Smoothing = Smoothing(),
    slice_bytes: int = SLICE_BYTES,
    shard_tokens: int = 1_500_000,
    relay_bits: int = 9,
) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, cross-entropies in bits per token, and `difference`.

    The difference is target minus background entropy, so lower means more similar to the target.
    Text is split on ASCII whitespace, A to Z are lowercased, and a boundary token is appended.
    Null text is treated as empty and has only that token; long text is never truncated. If the
    target is empty, both models are uniform and every difference is 0. Duplicate rows are each
    counted and scored, ids may be null, empty input returns no rows, and other columns are ignored.

    Args:
        in_target: A row predicate, with null treated as false, or a DataFrame with the `doc_id` of
            each target document. No text is shuffled in either case.
        slice_bytes: Approximate amount of text that a task processes at once.
        shard_tokens: Approximate number of tokens whose n-grams one task aggregates.
        relay_bits: Limits each task's fan-out to `2 ** relay_bits`. None of these three tuning
            parameters affects the result.
    """
    target_by_id = isinstance(in_target, DataFrame)
    labeled_docs = docs.select(
        F.col("doc_id").cast("long"),
        (
            F.lit(False) if target_by_id else in_target.cast("boolean").eqNullSafe(True)
        ).alias("in_target"),
        text_or_empty(text_col).alias("text"),
    )
    slices_df = _materialize_slices(labeled_docs, slice_bytes)
    total_tokens, target_tokens = slices_df.agg(
        F.sum("tokens"), F.sum("target_tokens")
    ).first()
    if not total_tokens:
        return docs.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    if target_by_id:
        slices_df, target_tokens = _with_target_ids(slices_df, in_target)
    final_bits = max(
        total_tokens // shard_tokens, get_shuffle_partitions(docs) - 1, 1
    ).bit_length()
    shard_bits = min(final_bits, relay_bits)
    responses_df = _build_count_responses(
        _build_count_requests(slices_df, shard_bits), shard_bits, final_bits, relay_bits
    )
    vocab_size = responses_df.agg(F.sum("vocabulary")).first()[0]

    def score_slice(row: pa.Table, totals: pa.Table) -> pa.Table:
        ngrams, totals = _extract_ngrams(row), totals.sort_by("shard")
        lengths = np.bincount(ngrams.document)
        doc_unigram_counts = _in_document_counts(ngrams, ngrams.word)
        doc_bigram_counts = _in_document_counts(ngrams, ngrams.pair)
        # The context is the previous token. A text's first token follows the boundary, whose count is 1.
        doc_context_counts = np.append(1, doc_unigram_counts[:-1])
        target_mass = target_tokens - lengths[ngrams.document] * ngrams.in_target
        background_mass = total_tokens - lengths[ngrams.document]

        def compute_entropy(
            count_col: str, in_model: np.ndarray | int, scale: np.ndarray | int
        ) -> np.ndarray:
            counts = _unpack_column(totals, count_col)
            unigram_prob = (
                scale * (counts[ngrams.word] - in_model * doc_unigram_counts)
                + smoothing.word
            )
            unigram_prob /= target_mass + smoothing.word * vocab_size
            bigram_prob = (
                scale * (counts[ngrams.pair] - in_model * doc_bigram_counts)
                + smoothing.pair * unigram_prob
            )
            bigram_prob /= (
                scale * (counts[ngrams.previous] - in_model * doc_context_counts)
                + smoothing.pair
            )
            return np.bincount(ngrams.document, -np.log2(bigram_prob)) / lengths

        target_entropy = compute_entropy("target", ngrams.in_target, 1)
        background_entropy = compute_entropy(
            "background", 1, target_mass / np.maximum(background_mass, 1)
        )
        return pa.table(
            {
                "doc_id": row["doc_ids"][0].values,
                "n_tokens": lengths,
                "target_entropy": target_entropy,
                "background_entropy": background_entropy,
                "difference": target_entropy - background_entropy,
            }
        )

    def score_bundle(rows: pa.Table, totals: pa.Table) -> pa.Table:
        return pa.concat_tables(
            score_slice(rows[i : i + 1], totals.filter(pc.field("sender") == slice_id))
            for i, slice_id in enumerate(rows["slice"].to_pylist())
        )

    responses_df = responses_df.drop("vocabulary").withColumn(
        "bundle", _bundle_id("sender")
    )
    cogrouped = slices_df.groupBy("bundle").cogroup(responses_df.groupBy("bundle"))
    return cogrouped.applyInArrow(score_bundle, _RESULT_SCHEMA)
