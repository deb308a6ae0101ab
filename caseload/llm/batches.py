"""Arrow and NumPy helpers for the work inside a task, which is done in slices of bounded size."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of rows that hold about `most_bytes` of text. A longer text is never cut."""
    # Each row also counts for itself, so that a run of empty texts is bounded too.
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 64, dtype=np.int64
    )
    start = 0
    while start < len(texts):
        limit = most_bytes + (ends[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each run of the given lengths starts, and then where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of `range(start, start + length)` for each run."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of some strings, and the offsets between them. Null counts as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of `bytes_of`, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = float
) -> np.ndarray:
    """Lists of numbers as the rows of a matrix. Shorter ones are padded with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


class TokenizedTexts(NamedTuple):
    """The words of some texts: text `i` is `distinct[index[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, separators: bytes = b"") -> TokenizedTexts:
    """Words between ASCII white space or further `separators`, with A to Z in lower case."""
    table = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
    table[list(separators)] = ord(" ")
    data, offsets = to_byte_buffer(texts)
    lists = pc.ascii_split_whitespace(
        to_binary_array(table[data], offsets).view(pa.large_string())
    )
    words = lists.values
    filled = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy()[filled],
        lengths_to_offsets(filled)[lists.offsets.to_numpy()],
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same on every machine."""
    raw = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Spread each bit of 64-bit values over all others. No two values get the same result."""
    # The multipliers and shifts of the SplitMix64 finaliser.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of `length` consecutive word hashes."""
    count = max(len(hashes) - length + 1, 0)
    grams = hashes[:count]
    for place in range(1, length):
        grams = mix_bits(grams) + hashes[place : place + count]
    return grams


def compress_uints(values: np.ndarray) -> bytes:
    """Unsigned integers in few bytes: all first bytes, then all second ones, and so on, in zstd."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def decompress_uints(blob: bytes) -> np.ndarray:
    """The 64-bit values that were given to `pack`."""
    count = int.from_bytes(blob[:8], "little")
    planes = np.frombuffer(pa.decompress(blob[8:], 8 * count, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, count).T).view("<u8").ravel()
