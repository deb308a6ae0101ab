"""Test text features against pure-Python counts and the label model against known accuracies."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseload.llm import quality_rules, queries
from caseload.llm.quality_rules import ABSTAIN, BAD, GOOD, LabelModel, Rule
from caseload.llm.text_measures import measure
from tests.llm.corpus import prose, uses_python_udf, table
from tests.support import assert_rows_equal, get_physical_plan

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
TEXT_SCHEMA = "doc_id long, text string"
TWO_RULES = [
    Rule("short", "n_words < 2", "n_words > 2"),
    Rule("digits", "n_digits > 0", "true"),
]
# A BAD vote from the first rule always rejects a document; one from the second rule does not.
TWO_RULE_MODEL = LabelModel(0.8, on_good=[0.99, 0.6], on_bad=[0.9, 0.6])


def expected_features(id_: int | None, text: str | None) -> tuple:
    text = text or ""
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        id_,
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_base_features_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "a",
        "a",
        "A",
        "🙂#",
        "\u00a0",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "<|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(400)]
    texts += ["a " * n for n in (4, 5, 6, 300_000)]
    texts += ["a b c d e x a b c d e", "ab c d e f a bc d e f"]
    features_df = measure(table(spark, TEXT_SCHEMA, list(enumerate(texts))))
    assert_rows_equal(
        features_df.select(*BASE_COLUMNS),
        [expected_features(*row) for row in enumerate(texts)],
    )
    assert get_physical_plan(features_df).count("split(spaced") == 1


def test_additional_features_for_single_text(spark):
    text = 'The end of 42 Éclairs."\nBUY NOW!! *** | now\n\nand so on...'
    (features,) = (
        measure(table(spark, TEXT_SCHEMA, [(1, text)])).drop(*BASE_COLUMNS).collect()
    )
    assert features.asDict() == {
        "n_lines": 3,
        "n_ended_lines": 1,
        "n_letters": 31,
        "n_capitals": 8,
        "n_digits": 2,
        "n_unlettered_words": 3,
        "n_function_words": 2,
        "n_mark_runs": 2,
    }


def test_posterior_matches_bayes_rule(spark):
    model = LabelModel(0.8, on_good=[0.9, 0.6, 0.3], on_bad=[0.7, 0.5, 0.4])
    votes_df = table(
        spark, "votes array<int>", [([BAD, GOOD, 0],), ([0, 0, 0],), ([0, 0, BAD],)]
    )
    joint_good = 0.8 * 0.1 * 0.6
    joint_bad = 0.2 * 0.7 * 0.5
    expected = [(joint_good / (joint_good + joint_bad),), (0.8,), (0.8,)]
    assert_rows_equal(votes_df.select(model.quality(F.col("votes"))), expected)


def test_fit_recovers_accuracies_without_labels_and_beats_majority_vote(spark):
    rng = np.random.default_rng(2)
    accuracy_on_good = [0.99, 0.95, 0.9, 0.6, 0.6, 0.55]
    accuracy_on_bad = [0.7, 0.9, 0.85, 0.6, 0.55, 0.6]
    is_good = rng.random(30_000) < 0.7
    is_correct = rng.random((30_000, 6)) < np.where(
        is_good[:, None], accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good[:, None], GOOD, BAD) * (
        rng.random(is_correct.shape) < 0.8
    )
    votes_df = table(
        spark,
        "votes array<int>, good boolean",
        list(zip(votes.tolist(), is_good.tolist())),
    )
    model = quality_rules.fit(votes_df, 6)
    assert model.distance(LabelModel(0.7, accuracy_on_good, accuracy_on_bad)) < 0.02
    model_accuracy = (
        votes_df.filter((model.quality(F.col("votes")) >= 0.5) == F.col("good")).count()
        / 30_000
    )
    majority = votes.sum(axis=1) >= 0
    unanimous = votes.min(axis=1) >= 0
    assert (
        model_accuracy
        > (majority == is_good).mean() + 0.03
        > (unanimous == is_good).mean()
    )


def test_drops_junk_and_keeps_document_with_one_bad_vote(spark):
    rng = random.Random(3)
    # Synthetic prose, plus three kinds of junk derived from it.
    clean = [f"{prose(rng, 120).replace(' ba', ' the ba')} of it." for _ in range(240)]
    junk = [
        corrupt(text.split())
        for text in clean[:15]
        for corrupt in (
            "### ".join,
            lambda w: "!! ".join(w).upper(),
            lambda w: " | ".join(set(w)),
        )
    ]
    unpunctuated = clean[0].replace(".", "") + "\nand the end"
    docs_df = table(spark, TEXT_SCHEMA, list(enumerate([unpunctuated, *clean, *junk])))
    scored_df, model = quality_rules.assess_quality(docs_df)
    assert BAD in scored_df.filter("doc_id = 0").first().votes
    filtered_df = quality_rules.drop_low_quality(docs_df, model)
    assert (
        not uses_python_udf(filtered_df)
        and get_physical_plan(filtered_df).count("split(spaced") == 1
    )
    assert_rows_equal(filtered_df, enumerate([unpunctuated, *clean]))


def test_edge_case_documents(odd_docs, odd_rows, no_docs):
    scored_df, model = quality_rules.assess_quality(
        odd_docs.withColumn("words", F.lit("extra"))
    )
    assert_rows_equal(
        scored_df.select(*BASE_COLUMNS),
        [expected_features(*row[:2]) for row in odd_rows],
    )
    assert scored_df.filter("quality BETWEEN 0 AND 1").count() == len(odd_rows)
    assert quality_rules.drop_low_quality(odd_docs, model).columns == odd_docs.columns
    empty_df, untrained_model = quality_rules.assess_quality(no_docs)
    assert (empty_df.collect(), untrained_model.good_share) == ([], pytest.approx(0.8))


def test_query_computes_exact_features_and_agrees_with_unseen_labels(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    doc_rows = queries.documents(spark, sample_dir).select("doc_id", "text").collect()
    assert_rows_equal(
        verdicts_df.select(*BASE_COLUMNS), [expected_features(*row) for row in doc_rows]
    )
    assert verdicts_df.filter("base_failed AND kept").isEmpty() and not uses_python_udf(
        verdicts_df
    )
    labels_df = queries.labels(spark, sample_dir).selectExpr(
        "doc_id", "quality AS label"
    )
    labeled_df = verdicts_df.filter("NOT base_failed").join(labels_df, "doc_id")
    assert labeled_df.agg(F.expr("avg(int(int(kept) = label))")).first()[0] > 0.93


def test_report_counts_votes_per_rule(spark):
    vote_arrays = [
        [BAD, GOOD],
        [BAD, BAD],
        [ABSTAIN, BAD],
        [GOOD, BAD],
        [GOOD, BAD],
        [GOOD, GOOD],
    ]
    votes_df = table(
        spark,
        "votes array<int>, kept string",
        [(votes, "extra") for votes in vote_arrays],
    )
    report_df = quality_rules.rule_report(votes_df, TWO_RULE_MODEL, TWO_RULES)
    assert_rows_equal(
        report_df,
        [("short", 3, 1, 2, 1, 0, 0.99, 0.9), ("digits", 2, 0, 4, 3, 3, 0.6, 0.6)],
    )
    assert not uses_python_udf(report_df)
    no_votes_report_df = quality_rules.rule_report(
        votes_df.limit(0), TWO_RULE_MODEL, TWO_RULES
    )
    assert_rows_equal(
        no_votes_report_df.select("rule", "objects"), [("short", 0), ("digits", 0)]
    )


def test_save_and_load_round_trips_model_and_rules(spark, tmp_path):
    quality_rules.save(spark, TWO_RULE_MODEL, str(tmp_path / "trust.json"), TWO_RULES)
    loaded = quality_rules.load(spark, str(tmp_path / "trust.json"))
    assert loaded == (TWO_RULE_MODEL, TWO_RULES)
    docs_df = table(spark, TEXT_SCHEMA, [(1, "one"), (2, "one 2 three"), (3, None)])
    assert_rows_equal(
        quality_rules.drop_low_quality(docs_df, *loaded), [(2, "one 2 three")]
    )


def test_rule_count_mismatch_raises_instead_of_dropping_all_rows(spark):
    with pytest.raises(ValueError, match="weighs 2 rules, not 12"):
        quality_rules.drop_low_quality(
            table(spark, TEXT_SCHEMA, [(1, "one")]), TWO_RULE_MODEL
        )
