"""NumPy implementation of the toxicity network: windowing, inference and training.

Labels are document-level, although only a few words in a toxic document are toxic. Training
therefore has two phases, both using gradient descent:

1. Pretrain the word and character embeddings on all words of each example. Any word can make its
   document toxic (a noisy OR), so weight concentrates on the words that explain the most labels.
2. Train the GRU, attention and embeddings jointly. A document's label is assigned to its top window
   from phase 1, or to a random window if that scores higher.

Dropout on words and n-grams lets the model recognise an insult from part of its spelling.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caseload.llm import gru
from caseload.llm.batches import lengths_to_offsets, concat_ranges, slices, split_words
from caseload.llm.word_encoder import Bags, Vocabulary, scatter_add

WINDOW, STRIDE = 48, 36

_WIDTHS, _HIDDEN = {"words": 2, "grams": 4}, 12
# Fraction of a word's embedding rows dropped to simulate a misspelling.
_DROPOUT = {"words": 1.0, "grams": 0.45}
_MIN_EMBEDDING_COUNT = 3
_WINDOW_BATCH_SIZE = 1024
_READ_BYTES = 1 << 20
_BATCH, _TOXIC_IN_BATCH = 96, 24
# Probability that an example is labelled toxic with no evidence in its text.
_LABEL_NOISE = 0.1
_ENCODER_RATE = 0.05
_NETWORK_RATE = 0.01
_TUNING_RATE = 0.001
# Subtracted from every embedding at each phase 1 step, so only consistent signals persist.
_WEIGHT_DECAY = 0.01
# L1 penalty (log-likelihood per unit of weight) to prevent overfitting on small samples.
_PENALTY = 0.03
# Initial log-odds that a word is toxic, and the scale applied to log-odds as GRU inputs.
_FIRST_WORD_ODDS, _SCALE = -8.0, 0.25


class _WindowedTexts(NamedTuple):
    """Texts encoded as windows of indices into their distinct `words`. Index 0 is padding."""

    words: pa.Array
    windows: np.ndarray
    window_offsets: np.ndarray


def _tokenize_windows(texts: pa.Array) -> _WindowedTexts:
    chunks = [
        split_words(texts[s], string.punctuation.encode())
        for s in slices(texts, _READ_BYTES)
    ]
    chunk_vocabs = [
        pa.array([""], pa.large_string()),
        *(chunk.distinct for chunk in chunks),
    ]
    encoded = pc.utf8_lower(pa.concat_arrays(chunk_vocabs)).dictionary_encode()
    id_maps = np.split(
        encoded.indices.to_numpy(), np.cumsum([len(vocab) for vocab in chunk_vocabs])
    )
    word_ids = np.concatenate(
        [*(ids[chunk.index] for ids, chunk in zip(id_maps[1:], chunks)), id_maps[0]]
    )

    lengths = np.concatenate([np.diff(chunk.offsets) for chunk in chunks])
    offsets = lengths_to_offsets(lengths)
    last_start = np.maximum(lengths - WINDOW, 0)
    counts = -(-last_start // STRIDE) + 1
    text_ids = np.repeat(np.arange(len(texts)), counts)
    starts = np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * STRIDE, last_start[text_ids]
    )
    positions = (offsets[text_ids] + starts)[:, None] + np.arange(WINDOW)
    positions[positions >= offsets[text_ids + 1, None]] = len(word_ids) - 1
    return _WindowedTexts(
        encoded.dictionary, word_ids[positions], lengths_to_offsets(counts)
    )


def _embed_bags(bags: dict[str, Bags], weights: gru.Weights) -> np.ndarray:
    return np.hstack([bag.embed(weights[kind]) for kind, bag in bags.items()])


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary and network `weights`, which hold its embeddings under `words` and `grams`.

    If training saw fewer than two classes, `weights` is None and every text scores `base_rate`.
    """

    base_rate: float
    vocabulary: Vocabulary | None = None
    weights: gru.Weights | None = None

    def vectors(self, words: pa.Array) -> np.ndarray:
        """Return the network input vector for each word. Words must be lowercase."""
        return _embed_bags(self.vocabulary.bags(words), self.weights)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum toxicity probability across its windows."""
        if self.weights is None or not len(texts):
            return np.full(len(texts), self.base_rate)
        words, windows, offsets = _tokenize_windows(texts)
        vectors = self.vectors(words)
        logits = [
            gru.forward(
                self.weights,
                vectors.take(windows[i : i + _WINDOW_BATCH_SIZE].T, axis=0),
            )
            for i in range(0, len(windows), _WINDOW_BATCH_SIZE)
        ]
        return gru.sigmoid(
            np.maximum.reduceat(np.concatenate(logits), offsets[:-1]).astype(float)
        )


class _Trainer:
    def __init__(self, texts: pa.Array, toxic: np.ndarray, seed: int):
        self.random = np.random.default_rng(seed)
        self.toxic = toxic
        words, self.windows, self.offsets = _tokenize_windows(texts)
        self.words_of = [
            np.unique(ids) for ids in np.split(self.windows, self.offsets[1:-1])
        ]
        # Features that are rare in toxic examples carry no signal, so they get no embedding.
        toxic_words = np.concatenate(
            [self.words_of[text_id] for text_id in np.flatnonzero(toxic)]
        )
        toxic_words, counts = np.unique(
            toxic_words[toxic_words > 0], return_counts=True
        )
        self.vocabulary = Vocabulary.of(
            words.take(toxic_words), counts, _MIN_EMBEDDING_COUNT
        )
        self.bags = self.vocabulary.bags(words)
        self.starts = {
            kind: lengths_to_offsets(bags.counts) for kind, bags in self.bags.items()
        }
        self.sizes = {
            kind: len(entries) for kind, entries in self.vocabulary.known.items()
        }

    def _examples(self) -> np.ndarray:
        counts = enumerate((_BATCH - _TOXIC_IN_BATCH, _TOXIC_IN_BATCH))
        samples = [
            self.random.choice(np.flatnonzero(self.toxic == label), n)
            for label, n in counts
        ]
        return np.concatenate(samples)

    def _blurred(self, words: np.ndarray) -> dict[str, Bags]:
        """Return the words' embedding bags, with dropout on about half to simulate misspellings."""
        augmented = {}
        misspelt = self.random.random(len(words)) < 0.5
        for kind, (rows, counts) in self.bags.items():
            bag = Bags(
                rows[concat_ranges(self.starts[kind][words], counts[words])],
                counts[words],
            )
            drop_mask = self.random.random(len(bag.rows), np.float32) < _DROPOUT[kind]
            augmented[kind] = bag.thinned(
                ~(drop_mask & np.repeat(misspelt, bag.counts))
            )
        return augmented

    def fit_encoder(self, steps: int) -> gru.Weights:
        """Train one-dimensional embeddings whose sum is the log-odds that a word is toxic."""
        weights = {
            kind: np.zeros((size, 1), np.float32) for kind, size in self.sizes.items()
        }
        weights["offset"] = np.full(1, _FIRST_WORD_ODDS, np.float32)
        optimiser = gru.Adam(weights, dict.fromkeys(weights, _ENCODER_RATE))
        for step in range(steps):
            batch = self._examples()
            batch_words = [self.words_of[text_id] for text_id in batch]
            text_index = np.repeat(
                np.arange(_BATCH), [len(words) for words in batch_words]
            )
            words, inverse = np.unique(np.concatenate(batch_words), return_inverse=True)
            bags = self._blurred(words)
            logits = (
                _embed_bags(bags, weights).sum(axis=1, dtype=float) + weights["offset"]
            )[inverse]
            p_clean = (1 - _LABEL_NOISE) * np.exp(
                -np.bincount(text_index, np.logaddexp(0, logits))
            )
            text_grad = np.where(self.toxic[batch], -p_clean / (1 - p_clean), 1)
            word_grad = np.bincount(
                inverse, text_grad[text_index] * gru.sigmoid(logits)
            )[:, None]
            penalty = (
                _PENALTY * min(1, 2 * step / steps) * _TOXIC_IN_BATCH / self.toxic.sum()
            )
            grads = {
                kind: bags[kind].gradient(word_grad, n) + penalty
                for kind, n in self.sizes.items()
            }
            lr_scale = _learning_rate_scale(step, steps)
            optimiser.step(grads | {"offset": word_grad.sum(axis=0)}, lr_scale)
            for kind in self.sizes:
                weights[kind] = (weights[kind] - lr_scale * _WEIGHT_DECAY).clip(0)
        return weights

    def fit_network(self, encoder: gru.Weights, steps: int) -> gru.Weights:
        word_scores = _embed_bags(self.bags, encoder).sum(axis=1)
        window_scores = np.logaddexp.reduce(word_scores[self.windows], axis=1)
        top_windows = [
            scores.argmax() for scores in np.split(window_scores, self.offsets[1:-1])
        ]
        top_windows = self.offsets[:-1] + top_windows

        weights = gru.init_weights(sum(_WIDTHS.values()), _HIDDEN, self.random)
        rates = dict.fromkeys(weights, _NETWORK_RATE) | dict.fromkeys(
            _WIDTHS, _TUNING_RATE
        )
        for kind, width in _WIDTHS.items():
            weights[kind] = np.repeat(
                encoder[kind] * (_SCALE / width**0.5), width, axis=1
            )
        optimiser = gru.Adam(weights, rates)
        for step in range(steps):
            batch = self._examples()
            random_windows = self.random.integers(
                self.offsets[batch], self.offsets[batch + 1]
            )
            windows = self.windows[np.append(top_windows[batch], random_windows)].T
            words, inverse = np.unique(windows, return_inverse=True)
            bags = self._blurred(words)
            vectors = _embed_bags(bags, weights)
            top_ids, random_ids = np.split(inverse, 2, axis=1)
            if step >= steps // 4:
                logits = gru.forward(weights, vectors[inverse])
                top_ids = np.where(
                    logits[_BATCH:] > logits[:_BATCH], random_ids, top_ids
                )

            labels = self.toxic[batch]
            grads, input_grad = gru.compute_gradients(
                weights, vectors[top_ids], labels, _LABEL_NOISE
            )
            word_grads = np.split(
                scatter_add(top_ids, input_grad, len(words)), [_WIDTHS["words"]], axis=1
            )
            for (kind, bag), word_grad in zip(bags.items(), word_grads):
                grads[kind] = bag.gradient(word_grad, self.sizes[kind])
            optimiser.step(grads, _learning_rate_scale(step, steps))
        # Batches have a fixed toxic ratio, so correct the bias to match the sample's class prior.
        priors = np.array([self.toxic.mean(), _TOXIC_IN_BATCH / _BATCH])
        weights["offset"] -= np.diff(np.log(priors / (1 - priors)))
        return weights


def _learning_rate_scale(step: int, steps: int) -> float:
    return min(1.0, 2 - 2 * step / steps)


def fit(
    texts: pa.Array, toxic: np.ndarray, steps: int = 200, seed: int = 0
) -> ToxicityModel:
    """Fit the network to texts and their 0/1 labels. Training is deterministic for a given seed."""
    base_rate = float((toxic.sum() + 0.1) / (len(toxic) + 1))
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(base_rate)
    trainer = _Trainer(texts, toxic, seed)
    weights = trainer.fit_network(trainer.fit_encoder(2 * steps), steps)
    return ToxicityModel(base_rate, trainer.vocabulary, weights)
