"""Test that incremental token totals match a full recount and that batch replays are idempotent."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caseload.llm import bpe, queries, token_counts
from caseload.llm.token_counts import GROUP_KEYS, TokenLedger
from caseload.sources.table import Table
from tests.llm.corpus import table, words_of
from tests.support import assert_rows_equal

COUNT_SCHEMA = "source string, lang string, tokenizer string, n_tokens long"


@pytest.fixture
def ledger(spark, tmp_path) -> TokenLedger:
    return TokenLedger(spark, str(tmp_path / "ledger"))


def test_incremental_totals_match_recount_for_edge_case_documents(
    ledger, odd_docs, odd_rows, no_docs
):
    tokenizer = bpe.load()

    def count_tokens(docs_df):
        return token_counts.count_tokens(docs_df, [tokenizer])

    before_df = odd_docs.filter("doc_id = 4")
    after_df = before_df.withColumns({"text": F.lit("Two words"), "lang": F.lit("en")})
    assert ledger.totals().collect() == []
    ledger.commit(2, deleted=count_tokens(odd_docs.filter("doc_id = 6")))
    ledger.commit(
        "a/b c",
        inserted=count_tokens(odd_docs),
        revised=(count_tokens(before_df), count_tokens(after_df)),
    )
    ledger.commit(3, inserted=count_tokens(no_docs))

    doc_counts, token_totals = Counter(), Counter()
    for id_, text, lang, source in odd_rows:
        text, lang = ("Two words", "en") if id_ == 4 else (text, lang)
        lengths = len(words_of(text)), len(
            tokenizer.encode(pa.array([text], pa.string()))[0]
        )
        for version, num_tokens in zip(
            (token_counts.WORD_TOKENIZER_VERSION, tokenizer.version),
            lengths * (id_ != 6),
        ):
            doc_counts[source, lang, version] += 1
            token_totals[source, lang, version] += num_tokens
    totals_df = ledger.totals().filter("documents != 0 OR tokens != 0")
    expected = [
        (*group, count, token_totals[group]) for group, count in doc_counts.items()
    ]
    assert_rows_equal(totals_df.select(*GROUP_KEYS, "documents", "tokens"), expected)
    assert sorted(ledger.batches()) == ["2", "3", "a/b c"]


def test_replayed_and_interrupted_batches_are_counted_exactly_once(
    spark, ledger, tmp_path, monkeypatch
):
    def make_counts(*lengths):
        return table(
            spark,
            COUNT_SCHEMA,
            [("s", None, "v1", num_tokens) for num_tokens in lengths],
        )

    assert ledger.commit(1, inserted=make_counts(10, 10, 5, None))
    assert not ledger.commit(1, inserted=make_counts(999))

    def raise_interrupt(self, rows):
        raise KeyboardInterrupt

    second_batch = {
        "deleted": make_counts(10),
        "revised": (make_counts(5), make_counts(8)),
    }
    with pytest.raises(Exception, match="lost"):
        ledger.commit(
            2, make_counts(1).filter("raise_error('lost') IS NULL"), **second_batch
        )
    assert_rows_equal(ledger.totals(), [("s", None, "v1", 4, 25, 25, 0, 0)])
    assert [ledger.commit(2, **second_batch) for _ in range(2)] == [True, False]
    assert_rows_equal(ledger.totals(), [("s", None, "v1", 3, 18, 25, -10, 3)])

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "replace", raise_interrupt)
        ledger.commit(3, inserted=make_counts(2))
    assert_rows_equal(ledger.totals(), [("s", None, "v1", 4, 20, 27, -10, 3)])
    assert not ledger.commit(3, inserted=make_counts(2))
    for table_name in ("totals", "deltas"):
        assert (
            sum(pq.read_table(tmp_path / "ledger" / table_name)["tokens"].to_pylist())
            == 20
        )


def test_query_matches_recount_of_non_toxic_documents(spark, tiny_dir):
    toxic_ids = {
        row.doc_id
        for row in queries.labels(spark, tiny_dir).filter("toxic = 1").collect()
    }
    doc_rows = queries.documents(spark, tiny_dir).collect()
    tokenizer = bpe.load()
    inserted_tokens = Counter()
    remaining_tokens = Counter()
    for row, num_tokens in zip(
        doc_rows, tokenizer.count(pa.array([row.text for row in doc_rows])).to_pylist()
    ):
        inserted_tokens[row.source, row.lang] += num_tokens
        remaining_tokens[row.source, row.lang] += num_tokens * (
            row.doc_id not in toxic_ids
        )
    totals_df = queries.token_totals(spark, tiny_dir).filter(
        F.col("tokenizer") == tokenizer.version
    )
    assert_rows_equal(
        totals_df.select("source", "lang", "inserted_tokens", "tokens"),
        [
            (*group, count, remaining_tokens[group])
            for group, count in inserted_tokens.items()
        ],
    )
