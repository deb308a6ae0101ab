"""Word encoding as a whole-word embedding and a sum of character n-gram embeddings.

The n-gram part (Wieting et al., 2016) lets misspelt or inflected words share features with words
seen in training. N-grams are byte sequences that include start-of-word and end-of-word markers.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caseload.llm.batches import (
    to_byte_buffer,
    hash_strings,
    lengths_to_offsets,
    slices,
)

NGRAM_LENGTHS = (3, 4, 5, 6, 8)

_HASH_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 1 << 20
_ROW_BATCH_SIZE = 1 << 18


class Bags(NamedTuple):
    """Embedding bags: word i has `counts[i]` consecutive embedding table indices in `rows`."""

    rows: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def thinned(self, mask: np.ndarray) -> "Bags":
        return Bags(
            self.rows[mask],
            np.diff(lengths_to_offsets(mask)[lengths_to_offsets(self.counts)]),
        )

    def embed(self, table: np.ndarray) -> np.ndarray:
        """Look up and sum each word's rows in the embedding table."""
        word_ids = self.owners()
        sums = np.zeros((len(self.counts), table.shape[1]), table.dtype)
        for i in range(0, len(word_ids), _ROW_BATCH_SIZE):
            batch_ids = word_ids[i : i + _ROW_BATCH_SIZE]
            rows = self.rows[i : i + _ROW_BATCH_SIZE]
            starts = np.flatnonzero(np.diff(batch_ids, prepend=-1))
            sums[batch_ids[starts]] += np.add.reduceat(table.take(rows, axis=0), starts)
        return sums

    def gradient(self, grad_output: np.ndarray, num_rows: int) -> np.ndarray:
        """Backpropagate the gradient of `embed`'s output to a table with `num_rows` rows."""
        return scatter_add(
            self.rows, np.repeat(grad_output, self.counts, axis=0), num_rows
        )


def scatter_add(indices: np.ndarray, values: np.ndarray, num_rows: int) -> np.ndarray:
    """Sum the vectors in `values` into a table with `num_rows` rows, at the given `indices`."""
    columns = values.reshape(-1, values.shape[-1]).T
    sums = [np.bincount(indices.ravel(), column, num_rows) for column in columns]
    return np.stack(sums, axis=1).astype(values.dtype)


def _hash_char_ngrams(words: pa.Array) -> Bags:
    """Hash each word's character n-grams. An empty word has none."""
    start, end, separator = (
        pa.scalar(marker, pa.large_string()) for marker in ("<", ">", "")
    )
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(start, words, end, separator)
    )
    windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    hashes = np.empty((len(data), len(NGRAM_LENGTHS)), np.int32)
    for column, length in enumerate(NGRAM_LENGTHS):
        ngram = windows & np.uint64((1 << 8 * length) - 1)
        hashes[:, column] = (ngram ^ ngram >> 29) * _HASH_MULTIPLIER >> 64 - _HASH_BITS
    counts = (np.diff(offsets)[:, None] + 1 - NGRAM_LENGTHS).clip(0).sum(axis=1)
    return Bags(hashes[remaining_bytes[:, None] >= NGRAM_LENGTHS], counts)


def _hash_whole_words(words: pa.Array) -> Bags:
    hashes = (hash_strings(words) >> 64 - _HASH_BITS).astype(np.int32)
    return Bags(hashes, np.ones(len(words), np.int64))


_HASHERS = {"words": _hash_whole_words, "grams": _hash_char_ngrams}


def _hash_in_slices(kind: str, words: pa.Array) -> Iterator[tuple[slice, Bags]]:
    return (
        (chunk, _HASHERS[kind](words[chunk])) for chunk in slices(words, _SLICE_BYTES)
    )


@dataclass(frozen=True)
class Vocabulary:
    """The hashes of the `words` and `grams` that have a row in their embedding table."""

    known: dict[str, np.ndarray]

    @classmethod
    def of(cls, words: pa.Array, counts: np.ndarray, least: int) -> "Vocabulary":
        """Build a vocabulary from word counts, keeping words and n-grams with count >= `least`."""
        vocab_hashes = {}
        for kind in _HASHERS:
            freqs = np.zeros(1 << _HASH_BITS, np.int32)
            for chunk, bags in _hash_in_slices(kind, words):
                np.add.at(
                    freqs,
                    bags.rows,
                    np.repeat(counts[chunk], bags.counts).astype(np.int32),
                )
            vocab_hashes[kind] = np.flatnonzero(freqs >= least).astype(np.int32)
        return cls(vocab_hashes)

    def bags(self, words: pa.Array) -> dict[str, Bags]:
        """Map one or more words to row indices per table, dropping out-of-vocabulary hashes."""
        bags_by_kind = {}
        for kind, vocab_hashes in self.known.items():
            hash_to_row = np.full(1 << _HASH_BITS, -1, np.int32)
            hash_to_row[vocab_hashes] = np.arange(len(vocab_hashes))
            chunks = (
                bags._replace(rows=hash_to_row[bags.rows])
                for _, bags in _hash_in_slices(kind, words)
            )
            chunks = [bags.thinned(bags.rows >= 0) for bags in chunks]
            bags_by_kind[kind] = Bags(*map(np.concatenate, zip(*chunks)))
        return bags_by_kind
