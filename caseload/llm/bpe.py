"""Byte-level BPE encoding and decoding using a pair occurrence index.

A standard encoder processes one word at a time and rescans it for the best pair after every merge.
Here each task deduplicates the words in a slice of its partition, indexes the positions of every
mergeable pair, and processes those pairs in rank order. Each step merges all occurrences of one
pair and indexes the newly adjacent pairs by rank. No shuffle is required.
"""

import hashlib
import heapq
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from caseload.errors import CaseloadError
from caseload.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    slices,
)
from caseload.llm.columns import text_or_empty

DEFAULT_VOCAB_FILE = "byte_bpe_50k.json"

# The standard byte-level pre-tokenization pattern. Merges never cross word boundaries.
_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"
# Each index iterates over thousands of ranks regardless of size; larger slices amortise that cost.
_SLICE_BYTES = 8 << 20
_REMOVED = -1


@dataclass(frozen=True)
class Tokenizer:
    """An array-backed byte-level BPE tokenizer. `version` changes whenever its source file does."""

    version: str
    spellings: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    added: dict[str, int]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        chunks, text_offsets = self._chunks(texts)
        ids, offsets = self._encode_chunks(chunks.dictionary)
        ids_per_unique_chunk = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
        ids_per_chunk = ids_per_unique_chunk.take(chunks.indices)
        return pa.ListArray.from_arrays(
            ids_per_chunk.offsets.take(text_offsets), ids_per_chunk.values
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        chunks, text_offsets = self._chunks(texts)
        _, offsets = self._encode_chunks(chunks.dictionary)
        return pa.array(
            np.diff(
                lengths_to_offsets(np.diff(offsets)[chunks.indices.to_numpy()])[
                    text_offsets
                ]
            )
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self.spellings))
        data, offsets = to_byte_buffer(
            self.spellings.take(pa.array(flat_ids, mask=~in_vocab))
        )
        text_offsets = offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        raw_texts = to_binary_array(data, text_offsets).to_numpy(zero_copy_only=False)
        return pa.array(
            [text.decode("utf-8", "replace") for text in raw_texts], pa.string()
        )

    def _chunks(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into chunks before each space that is guaranteed to start a word.

        Returns the dictionary-encoded chunks and each text's offset into them. Most chunks repeat,
        so the slow regex only runs on a small fraction of the input.
        """
        data, offsets = to_byte_buffer(texts)
        starts_word = np.ones(256, bool)
        starts_word[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in self.added)]
        ] = False
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & starts_word[data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all chunks and each chunk's offset into them."""
        words, words_per_chunk = self._words(chunks)
        words = words.dictionary_encode()
        data, offsets = to_byte_buffer(words.dictionary)
        symbols = self.byte_ids[data]
        for token, token_id in self.added.items():
            if (word_idx := words.dictionary.index(token).as_py()) >= 0:
                symbols[offsets[word_idx] : offsets[word_idx + 1]] = _REMOVED
                symbols[offsets[word_idx]] = token_id
        _PairIndex(symbols, offsets, self.merges).merge_all()

        is_token = symbols != _REMOVED
        offsets = lengths_to_offsets(is_token)[offsets]
        word_indices = words.indices.to_numpy()
        lengths = np.diff(offsets)[word_indices]
        ids = symbols[is_token][concat_ranges(offsets[word_indices], lengths)]
        return ids, lengths_to_offsets(lengths)[lengths_to_offsets(words_per_chunk)]

    def _words(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words and the word count of each chunk. An added token counts as one word."""
        longest_first = sorted(self.added, key=len, reverse=True)
        added_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        added_first_chars = {token[0] for token in self.added}
        pretokenize = _build_pretokenizer()
        words: list[str] = []
        offsets = [0]
        for raw_chunk in chunks.to_numpy(zero_copy_only=False):
            chunk = raw_chunk.decode("utf-8", "replace")
            if not added_first_chars.isdisjoint(chunk):
                for i, part in enumerate(added_pattern.split(chunk)):
                    words += [part] if i % 2 else pretokenize(part)
            elif chunk[0] == " " and chunk[1:].isalpha():
                words.append(chunk)
            else:
                words += pretokenize(chunk)
            offsets.append(len(words))
        return pa.array(words, pa.large_string()), np.diff(offsets)


def _build_pretokenizer() -> Callable[[str], list[str]]:
    """Return a function that splits text into words using `_WORD_PATTERN`.

    Regex engines support different Unicode versions and can disagree on whether a recently added
    character is a letter. Text with characters unknown to Python falls back to the slower
    `tokenizers` engine.
    """
    find_words = regex.compile(_WORD_PATTERN).findall
    fallback_split = Split(Regex(_WORD_PATTERN), "isolated").pre_tokenize_str

    def pretokenize(text: str) -> list[str]:
        if text.isascii() or text.replace("\n", "").isprintable():
            return find_words(text)
        return [word for word, _ in fallback_split(text)]

    return pretokenize


class _PairIndex:
    """A doubly linked list of symbols per word, with an index from merge rank to pair positions.

    Uses lazy deletion: a merge leaves stale positions for the pairs it breaks up. These are skipped
    when their rank is processed, which is cheaper than removing them eagerly.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, merges: np.ndarray):
        self.symbols, self.merges = symbols, merges
        keys = self._key(merges[:, 0], merges[:, 1])
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.after = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self.before = np.arange(-1, len(symbols) - 1, dtype=np.int32)
        self.after[offsets[1:] - 1] = self.before[offsets[:-1]] = _REMOVED
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        if len(merges):
            self._file(np.arange(len(symbols), dtype=np.int32))

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32) + right

    def _file(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs starting at `positions` by merge rank."""
        positions = positions[self.after[positions] != _REMOVED]
        keys = self._key(self.symbols[positions], self.symbols[self.after[positions]])
        order = np.argsort(keys)
        positions, keys = positions[order], keys[order]
        starts = np.flatnonzero(np.diff(keys, prepend=np.iinfo(np.int64).min // 2))
        ends = np.append(starts[1:], len(positions))[: len(starts)]
        key_indices = np.searchsorted(self.keys, keys[starts]).clip(
            max=len(self.keys) - 1
        )
        is_mergeable = self.keys[key_indices] == keys[starts]
        matches = (
            self.ranks[key_indices[is_mergeable]],
            starts[is_mergeable],
            ends[is_mergeable],
        )
        for rank, start, end in zip(*(column.tolist() for column in matches)):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active, rank)
            self.positions[rank].append(positions[start:end])

    def merge_all(self) -> None:
        symbols = self.symbols
        after = self.after
        before = self.before
        while self.active:
            rank = heapq.heappop(self.active)
            left, right, merged = self.merges[rank].tolist()
            pos = np.concatenate(self.positions.pop(rank))
            pos = pos[
                (symbols[pos] == left)
                & (after[pos] != _REMOVED)
                & (symbols[after[pos]] == right)
            ]
            if not len(pos):
                continue
            if left == right:
                pos = self._without_overlaps(np.unique(pos))
            right_pos = after[pos]
            next_pos = after[right_pos]
            symbols[pos], symbols[right_pos], after[pos] = merged, _REMOVED, next_pos
            has_next = next_pos != _REMOVED
            before[next_pos[has_next]] = pos[has_next]
            prev_pos = before[pos]
            prev_pos = prev_pos[(prev_pos != _REMOVED) & (symbols[prev_pos] != merged)]
            self._file(np.concatenate([prev_pos, pos]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep the leftmost non-overlapping pairs in each symbol run: `aaaaa` becomes `aa aa a`."""
        indices = np.arange(len(positions))
        overlaps_prev = np.append(False, self.after[positions[:-1]] == positions[1:])
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps_prev, 0, indices))) % 2
            == 0
        ]


def load(path: str | None = None) -> Tokenizer:
    """Load a `tokenizers` JSON file, defaulting to the one in `$TOKENIZER_DIR`.

    The file is only needed on the driver. Its truncation and padding settings are ignored.
    """
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCAB_FILE))
    content = file.read_bytes()
    spec = json.loads(content)
    _validate_tokenizer_spec(spec, file)
    vocab = spec["model"]["vocab"]
    added_tokens = {
        token["content"]: token["id"] for token in spec.get("added_tokens") or []
    }
    byte_chars = _bytes_to_unicode()
    char_to_byte = {ord(char): byte for byte, char in enumerate(byte_chars)}
    id_to_bytes = {token_id: token.encode() for token, token_id in added_tokens.items()}
    for token, token_id in vocab.items():
        id_to_bytes.setdefault(
            token_id, token.translate(char_to_byte).encode("latin-1", "replace")
        )
    pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    merges = np.array(
        [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
    ).reshape(-1, 3)

    rank_by_id = np.full(max(id_to_bytes) + 1, -1)
    np.maximum.at(rank_by_id, merges[:, 2], np.arange(len(merges)))
    if (rank_by_id[merges[:, :2]] >= np.arange(len(merges))[:, None]).any():
        raise CaseloadError(
            f"{file} has a merge that outranks the merge of one of its parts"
        )
    return Tokenizer(
        f"{file.stem}@{hashlib.sha256(content).hexdigest()[:12]}",
        pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(len(rank_by_id))],
            pa.large_binary(),
        ),
        np.array([vocab[char] for char in byte_chars], np.int32),
        merges,
        added_tokens,
    )


def _bytes_to_unicode() -> list[str]:
    """Return the vocabulary character for each byte. Printable non-space bytes map to themselves."""
    remapped = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _validate_tokenizer_spec(spec: dict, file: Path) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type") != "BPE"
        or any(map(model.get, unsupported_options))
        or spec.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            " " in token["content"]
            or any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in spec.get("added_tokens") or []
        )
    ):
        raise CaseloadError(f"{file} is not a plain byte-level BPE tokenizer")


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each row's full text, returning the `keep` columns, `n_tokens` and `ids`.

    The ids match the `tokenizers` library with `add_special_tokens=False`; a special token that
    appears literally in the text is encoded as its id. Null text is treated as empty and has no ids.
    Duplicate rows are preserved, empty input returns no rows, and other columns are ignored.

    Args:
        keep: Columns to pass through. Output columns replace any with the same name.
        packed: Return `ids` as a binary of little-endian uint32 values instead of an array.
        decoded: Also return a `decoded` column with the ids decoded back to text in the same pass.
    """
    output_types = {"n_tokens": "long", "ids": "binary" if packed else "array<int>"}
    output_types |= {"decoded": "string"} if decoded else {}
    keep_cols = [name for name in keep if name.lower() not in output_types]
    schema = docs.select(
        *keep_cols, *(F.lit(None).cast(t).alias(n) for n, t in output_types.items())
    ).schema

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch.columns[-1], _SLICE_BYTES):
                *passthrough, texts = batch[row_slice].columns
                ids = tokenizer.encode(texts)
                columns = [
                    ids.value_lengths().cast(pa.int64()),
                    _pack_token_ids(ids) if packed else ids,
                ]
                columns += [tokenizer.decode(ids)] if decoded else []
                yield pa.record_batch(
                    [*passthrough, *columns], names=[*keep_cols, *output_types]
                )

    return docs.select(*keep_cols, text_or_empty(text_col).alias("ids")).mapInArrow(
        encode_batches, schema
    )


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    data = ids.values.to_numpy().astype("<u4").view(np.uint8)
    return to_binary_array(data, 4 * ids.offsets.to_numpy().astype(np.int64)).cast(
        pa.binary()
    )


def decode(ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode a column of token id arrays to text, including special tokens.

    A null array decodes to an empty string. Null and out-of-vocabulary ids are skipped, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        parts = [
            tokenizer.decode(id_lists[start : start + 256])
            for start in range(0, len(id_lists), 256)
        ]
        return pa.chunked_array(parts, pa.string()).combine_chunks()

    return decode_ids(ids)


def token_count(text_col: str, tokenizer: Tokenizer) -> Column:
    """Count the tokens `encode` would produce without materialising them. Null text returns 0."""

    @F.arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        parts = [
            tokenizer.count(texts[row_slice])
            for row_slice in slices(texts, _SLICE_BYTES)
        ]
        return pa.chunked_array(parts, pa.int64()).combine_chunks()

    return count_tokens(text_or_empty(text_col))
