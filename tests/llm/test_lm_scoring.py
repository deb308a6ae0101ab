"""Test the sharded language models against an in-memory n-gram counting reference."""

import math
import random
from collections import Counter
from itertools import pairwise

from pyspark.sql import functions as F

from caseload.llm import queries
from caseload.llm.lm_scoring import Smoothing, cross_entropy_difference
from tests.llm.corpus import DOCUMENT_SCHEMA, SYLLABLES, prose, table, words_of
from tests.support import assert_rows_equal, get_physical_plan


def expected_scores(rows: list[tuple], target_source: str) -> list[tuple]:
    smoothing = Smoothing()
    tokens = [[*words_of(text), " "] for _, text, *_ in rows]
    ngram_counts = [
        Counter(words) + Counter(pairwise([" ", *words])) for words in tokens
    ]
    vocab_size = len({word for words in tokens for word in words})
    expected = []
    for n, words in enumerate(tokens):
        other_docs = [m for m in range(len(rows)) if m != n]
        training_sets = [
            m for m in other_docs if rows[m][3] == target_source
        ], other_docs
        token_totals = [
            sum(len(tokens[m]) for m in training_docs)
            for training_docs in training_sets
        ]
        entropies = []
        for training_docs, token_total in zip(training_sets, token_totals):
            counts = Counter()
            scale = token_totals[0] / max(token_total, 1)
            bits = 0.0
            for m in training_docs:
                counts.update(ngram_counts[m])
            for bigram in pairwise([" ", *words]):
                unigram_prob = scale * counts[bigram[1]] + smoothing.word
                unigram_prob /= token_totals[0] + smoothing.word * vocab_size
                bits -= math.log2(
                    (scale * counts[bigram] + smoothing.pair * unigram_prob)
                    / (scale * counts[bigram[0]] + smoothing.pair)
                )
            entropies.append(bits / len(words))
        expected.append(
            (rows[n][0], len(words), *entropies, entropies[0] - entropies[1])
        )
    return expected


def test_edge_case_scores_match_reference(odd_docs, odd_rows, no_docs):
    in_target = F.col("source") == "b"
    assert_rows_equal(
        cross_entropy_difference(odd_docs, in_target), expected_scores(odd_rows, "b")
    )
    scores_without_target = cross_entropy_difference(odd_docs, F.lit(None)).collect()
    assert {row.difference for row in scores_without_target} == {0}
    assert cross_entropy_difference(no_docs, in_target).collect() == []


def test_selecting_target_by_ids_does_not_shuffle_text(spark, odd_docs, odd_rows):
    target_ids_df = table(spark, "doc_id int", [(5,), (6,), (6,), (None,), (99,)])
    scores_df = cross_entropy_difference(odd_docs, target_ids_df)
    plan_above_scan, file_scan, _ = get_physical_plan(scores_df).partition(
        "FileScan parquet"
    )
    assert file_scan and "Exchange" not in plan_above_scan
    assert_rows_equal(scores_df, expected_scores(odd_rows, "b"))


def test_unlabelled_in_domain_documents_score_lowest_regardless_of_sharding(spark):
    rng = random.Random(7)
    source_syllables = {
        "marked": SYLLABLES[:6],
        "alike": SYLLABLES[:6],
        "other": SYLLABLES[4:],
    }
    rows = [
        (n, prose(rng, 80, source_syllables[source]), "en", source)
        for n, source in enumerate([*source_syllables] * 20)
    ]
    scores = cross_entropy_difference(
        table(spark, DOCUMENT_SCHEMA, rows),
        F.col("source") == "marked",
        slice_bytes=2000,
        shard_tokens=300,
        relay_bits=2,
    ).collect()
    assert_rows_equal(scores, expected_scores(rows, "marked"))
    in_domain, out_of_domain = (
        [row.difference for row in scores if row.doc_id % 3 == n] for n in (1, 2)
    )
    assert max(in_domain) < 0 < min(out_of_domain)


def test_query_scores_all_documents_and_prefers_non_toxic(spark, sample_dir):
    scores_df = queries.language_model_scores(spark, sample_dir)
    assert scores_df.count() == queries.documents(spark, sample_dir).count()
    labelled_df = scores_df.join(queries.labels(spark, sample_dir), "doc_id")
    medians = dict(labelled_df.groupBy("toxic").agg(F.median("difference")).collect())
    assert medians[0] < medians[1]
