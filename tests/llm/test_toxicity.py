"""Test the toxicity classifier's gradients and its accuracy on held-out documents."""

import random
import re
import string
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caseload.llm import gru, queries, toxicity
from caseload.llm.toxicity_network import STRIDE, WINDOW, ToxicityModel
from caseload.llm.word_encoder import NGRAM_LENGTHS, Bags, Vocabulary
from tests.llm.corpus import prose, table

# Made-up insults.
INSULTS = ["grolp", "snarf", "Wuzzik", "blörg"]


def examples(count: int, seed: int) -> list[tuple[int, str, int]]:
    rng, rows = random.Random(seed), []
    for n in range(count):
        words = prose(rng, rng.randint(5, 150)).split(" ")
        is_toxic = int(n % 5 == 0)
        for _ in range(2 * is_toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((n, " ".join(words), is_toxic))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = (
        examples(400, seed=1)
        + [(None, "grolp", 0), (400, None, 0), (401, "snarf", None)] * 2
    )
    labeled_df = table(spark, "doc_id long, text string, toxic int", rows)
    return toxicity.train(labeled_df, labeled_df)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: w.astype(float) * 3 for name, w in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    labels = np.array([0, 1, 1, 0])

    def compute_loss() -> float:
        logits = gru.forward(weights, inputs)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    weight_grads, input_grads = gru.compute_gradients(weights, inputs, labels)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            values[index] -= 1e-7


def test_classifies_unseen_documents(model):
    _, texts, labels = zip(*examples(300, seed=2))
    assert ((model.scores(pa.array(texts)) >= 0.5) == np.array(labels)).mean() >= 0.99


def test_detects_single_insult_at_any_position_in_long_text(model):
    words = prose(random.Random(3), 5000).split(" ")
    positions = [0, STRIDE, WINDOW - 1, WINDOW, 2500, len(words)]
    texts = [" ".join([*words[:i], "you,BLÖRG!", *words[i:]]) for i in positions]
    scores = model.scores(pa.array([" ".join(words), *texts]))
    assert scores[0] < 0.5 <= scores[1:].min()


def test_bags_have_one_entry_per_in_vocabulary_ngram():
    def get_ngrams(word: str) -> list[bytes]:
        encoded = f"<{word}>".encode()
        return [
            encoded[i : i + n]
            for n in NGRAM_LENGTHS
            for i in range(len(encoded) - n + 1)
        ]

    known_words = ["blörg", "snarfing"]
    words = ["", "blörg", "blörgg", "xsnarfing", "a", "ing" * 50]
    vocabulary = Vocabulary.of(
        pa.array(known_words, pa.large_string()), np.ones(2, int), least=1
    )
    known_ngrams = {ngram for word in known_words for ngram in get_ngrams(word)}
    bags = vocabulary.bags(pa.array(words, pa.large_string()))
    assert bags["grams"].counts.tolist() == [
        sum(g in known_ngrams for g in get_ngrams(w)) for w in words
    ]
    assert bags["words"].counts.tolist() == [word in known_words for word in words]


def test_embedding_gradient_is_transpose_of_lookup():
    bags = Bags(np.array([0, 2, 2, 1]), np.array([0, 3, 0, 1]))
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(3, 2))
    word_grads = rng.normal(size=(4, 2))
    incidence = np.array([[0, 0, 0], [1, 0, 2], [0, 0, 0], [0, 1, 0]])
    assert np.allclose(bags.embed(embeddings), incidence @ embeddings)
    assert np.allclose(bags.gradient(word_grads, 3), incidence.T @ word_grads)


def reference_logit(weights: gru.Weights, vectors: np.ndarray) -> float:
    """Compute the logit for one window by running the bidirectional GRU one word at a time."""
    states = []
    for direction, sequence in enumerate((vectors, vectors[::-1])):
        hidden = [np.zeros(weights["recurrent"].shape[2])]
        for vector in sequence:
            input_proj = np.split(
                weights["input"][direction] @ vector + weights["bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(weights["recurrent"][direction] @ hidden[-1], 3)
            update, reset = (
                1 / (1 + np.exp(-input_proj[n] - hidden_proj[n])) for n in (0, 1)
            )
            hidden.append(
                (1 - update) * hidden[-1]
                + update * np.tanh(input_proj[2] + reset * hidden_proj[2])
            )
        states.append(hidden[:0:-1] if direction else hidden[1:])
    states = np.hstack(states)
    attention = np.exp(states @ weights["attention"])
    return (
        attention @ states @ weights["output"] / attention.sum() + weights["offset"][0]
    )


def test_scores_match_sliding_window_reference(model):
    texts = ["", *(text for _, text, _ in examples(15, seed=4))]
    expected = []
    for text in texts:
        words = re.sub(f"[{re.escape(string.punctuation)}]", " ", text).lower().split()
        words += [""] * (WINDOW - len(words))
        vectors = model.vectors(pa.array(words, pa.large_string()))
        starts = [*range(0, len(words) - WINDOW, STRIDE), len(words) - WINDOW]
        max_logit = max(
            reference_logit(model.weights, vectors[i : i + WINDOW]) for i in starts
        )
        expected.append(1 / (1 + np.exp(-max_logit)))
    assert model.scores(pa.array(texts)) == pytest.approx(expected, rel=1e-3)


def test_detects_insult_at_end_of_text_longer_than_slice(spark, model):
    long_text = " ".join([prose(random.Random(5), 200)] * 2500)
    docs_df = table(
        spark, "doc_id long, text string", [(1, long_text), (2, f"{long_text} grolp")]
    )
    assert len(long_text) > toxicity._SLICE_BYTES
    assert toxicity.without_toxic(docs_df, model).select("doc_id").collect() == [(1,)]


def test_edge_case_documents(spark, model, odd_docs, odd_rows, no_docs, caplog):
    scores = odd_docs.select(
        "doc_id", toxicity.score("text", model).alias("score")
    ).collect()
    assert len(scores) == len(odd_rows) and all(0 <= row.score < 0.5 for row in scores)
    assert len({row.score for row in scores if row.doc_id in (1, 2, 3)}) == 1
    toxic_df = odd_docs.limit(1).withColumn("text", F.lit("grolp snarf"))
    filtered_df = toxicity.without_toxic(odd_docs.union(toxic_df), model)
    assert (filtered_df.columns, filtered_df.count()) == (
        odd_docs.columns,
        len(odd_rows),
    )

    untrained_model = toxicity.train(
        no_docs, table(spark, "doc_id long, toxic int", [])
    )
    assert "Without toxic and clean examples" in caplog.text
    assert toxicity.without_toxic(odd_docs, untrained_model).count() == len(odd_rows)
    assert toxicity.without_toxic(no_docs, model).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit", lambda texts, labels: (texts.to_pylist(), labels.tolist())
    )
    labeled_df = table(
        spark, "doc_id long, text string, toxic int", examples(400, seed=1)
    )
    texts, labels = toxicity.train(labeled_df, labeled_df, most_clean=30, most_toxic=10)
    assert (len(texts), sum(labels)) == (40, 10)
    capped_sample = toxicity.train(labeled_df, labeled_df, most_bytes=20_000)
    assert sum(len(text.encode()) for text in capped_sample[0]) <= 20_000 and set(
        capped_sample[1]
    ) == {0, 1}
    assert capped_sample == toxicity.train(
        labeled_df.repartition(7), labeled_df, most_bytes=20_000
    )


def test_query_is_accurate_on_held_out_labels(spark, large_dir, monkeypatch):
    docs_df = queries.documents(spark, large_dir)
    model = queries.toxicity_model(docs_df, large_dir)
    monkeypatch.setattr(queries, "toxicity_model", lambda *_: model)
    scores_df = queries.toxicity_scores(spark, large_dir).filter("held_out")
    held_out = (
        scores_df.join(queries.labels(spark, large_dir), "doc_id")
        .join(docs_df, "doc_id")
        .toArrow()
    )
    is_toxic = held_out["toxic"].to_numpy() == 1
    predicted = held_out["predicted"].to_numpy()
    assert predicted[is_toxic].mean() > 0.9 and predicted[~is_toxic].mean() < 0.02

    def predict(texts: list[str], *zeroed_weights: str) -> np.ndarray:
        weights = model.weights | {
            name: 0 * model.weights[name] for name in zeroed_weights
        }
        return replace(model, weights=weights).scores(pa.array(texts)) >= 0.5

    # Simulate typos in the same texts by doubling the last letter of every word.
    texts = held_out["text"].to_pylist()
    misspelt = [re.sub(r"(\w)\b", r"\1\1", text) for text in texts]
    assert (
        predict(misspelt)[is_toxic].mean() > 0.85
        and predict(misspelt)[~is_toxic].mean() < 0.05
    )
    assert predict(misspelt, "grams")[is_toxic].mean() < 0.05
    assert not predict(texts, "words", "grams").any()


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    texts = pa.array(["", *(text for _, text, _ in examples(40, seed=9))])
    for saved in (model, ToxicityModel(base_rate=0.25)):
        toxicity.save(spark, saved, str(tmp_path / "model.json"))
        loaded = toxicity.load(spark, str(tmp_path / "model.json"))
        assert np.array_equal(loaded.scores(texts), saved.scores(texts))
