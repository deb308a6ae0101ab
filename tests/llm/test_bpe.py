"""Test that BPE token IDs match the `tokenizers` library and decode to the original text."""

import hashlib
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from caseload.errors import CaseloadError
from caseload.llm import bpe, queries
from tests.llm.corpus import table
from tests.support import assert_rows_equal, get_physical_plan

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER = bpe.load()
REFERENCE_TOKENIZER = tokenizers.Tokenizer.from_file(
    str(TOKENIZER_DIR / bpe.DEFAULT_VOCAB_FILE)
)
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x1c",
    "\x85",
    "a",
    "aa",
    "the",
    "'s",
    "'LL",
    "0",
    "00",
    ".",
    "-",
    "=",
    "é",
    "日本",
    "🙂",
    "<",
    "<|endoftext|>",
    "\x00",
    "\u0558",
    "\u1c89",
]


def reference_token_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join) | st.text(),
        max_size=6,
    )
)
def test_encode_matches_reference_and_round_trips(texts):
    text_array = pa.array(texts, pa.string())
    ids = TOKENIZER.encode(text_array)
    assert ids.to_pylist() == [reference_token_ids(text) for text in texts]
    assert TOKENIZER.count(text_array).to_pylist() == ids.value_lengths().to_pylist()
    assert TOKENIZER.decode(ids).to_pylist() == texts


def test_text_exceeding_slice_size_is_fully_encoded(spark):
    sentence = " Rivers rise in spring, 日本 too."
    suffix = " The end"
    repeats = bpe._SLICE_BYTES // len(sentence) + 1
    texts = ["before", sentence * repeats + suffix, "after"]
    docs_df = table(spark, "doc_id long, text string", list(enumerate(texts))).coalesce(
        1
    )
    actual = bpe.encode(docs_df, TOKENIZER, decoded=True).toArrow().sort_by("doc_id")
    long_text_ids = reference_token_ids(sentence) * repeats + reference_token_ids(
        suffix
    )
    assert actual["ids"].to_pylist() == [
        reference_token_ids("before"),
        long_text_ids,
        reference_token_ids("after"),
    ]
    assert actual["decoded"].to_pylist() == texts


def test_repeated_symbols_merge_left_to_right():
    texts = [symbol * n for symbol in "a.-0 \n" for n in (2, 3, 7, 64, 65, 5001)]
    assert TOKENIZER.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(text) for text in texts
    ]


def test_encodes_edge_case_documents_without_shuffle(odd_docs, odd_rows, no_docs):
    encoded_df = bpe.encode(odd_docs, TOKENIZER, keep=("doc_id", "ids"))
    assert "hashpartitioning" not in get_physical_plan(encoded_df)
    assert_rows_equal(
        encoded_df.withColumn("text", bpe.decode("ids", TOKENIZER)),
        [
            (doc_id, len(ids := reference_token_ids(text)), ids, text or "")
            for doc_id, text, *_ in odd_rows
        ],
    )
    assert bpe.encode(no_docs, TOKENIZER, packed=True, decoded=True).collect() == []


def test_decoding_invalid_ids_matches_reference(spark):
    truncated_ids = reference_token_ids("🙂")[:1]
    ids_df = table(
        spark,
        "n int, ids array<int>",
        [(0, None), (1, [64, None, 99999, -1]), (2, truncated_ids)],
    )
    expected = [(0, ""), (1, "a"), (2, REFERENCE_TOKENIZER.decode(truncated_ids))]
    assert_rows_equal(ids_df.select("n", bpe.decode("ids", TOKENIZER)), expected)


def test_round_trip_query_hashes_ids_and_text(spark, tiny_dir):
    expected = []
    for row in queries.documents(spark, tiny_dir).collect():
        ids = reference_token_ids(row.text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), (row.text or "").encode()
        expected.append(
            (row.doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert_rows_equal(queries.bpe_round_trip(spark, tiny_dir), expected)


def test_load_rejects_non_byte_level_tokenizer():
    with pytest.raises(CaseloadError, match="byte-level"):
        bpe.load(str(TOKENIZER_DIR / "word_bpe_49k.json"))
