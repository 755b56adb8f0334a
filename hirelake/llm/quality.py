"""Quality scores from random-indexing word vectors and a small neural network.

Every token (a word, a run of signs, or a mark for how a word is written) has a
fixed sparse random vector.  A token's word vector is its own random vector
plus the mean of those of its neighbours in the training texts.  A document is
the mean of its tokens' vectors, and a network with one hidden layer turns that
into a probability, which a temperature, fitted on examples that the network
has not seen, calibrates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.llm.learning import sample_by_class
from hirelake.llm.rows import text_slices, with_results
from hirelake.llm.words import RangeHasher, lower_ascii, text_bytes

#: Tokens share this many vectors by hash.
SLOTS = 1 << 14
DIMENSIONS = 32
#: Non-zero entries of a random vector.
NON_ZERO = 4
#: Neighbours on either side that shape a token's vector.
WINDOW = 2
HIDDEN = 24
#: Labelled documents of each class that the model learns from at most.
EXAMPLES_PER_CLASS = 3_000

# Slots for marks, after those of words.
_UPPER, _TITLE, _REPEATED, _LONG = range(SLOTS, SLOTS + 4)
_SPACE, _SIGN, _DIGIT, _LETTER = range(4)
_KINDS = np.full(256, _SIGN, np.uint8)
_KINDS[[0x20, *range(0x09, 0x0E)]] = _SPACE
_KINDS[0x30:0x3A] = _DIGIT
_KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = _LETTER


def random_vectors() -> np.ndarray:
    """The fixed sparse vectors of +1 and -1 entries, one for each slot."""
    rng = np.random.Generator(np.random.PCG64(7))
    vectors = np.zeros((SLOTS + 4, DIMENSIONS), np.float32)
    for _ in range(NON_ZERO):
        vectors[np.arange(len(vectors)), rng.integers(0, DIMENSIONS, len(vectors))] = rng.choice([-1, 1], len(vectors))
    return vectors


def token_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all tokens and marks in order, and ``len(texts) + 1`` offsets into them."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    kinds = _KINDS[data]
    new = np.ones(len(data) + 1, bool)
    new[1:-1] = kinds[1:] != kinds[:-1]
    new[offsets[:-1]] = True
    borders = np.flatnonzero(new)
    starts, ends = borders[:-1], borders[1:]
    full = kinds[starts] != _SPACE
    starts, ends = starts[full], ends[full]
    slots = (RangeHasher(lower_ascii(data))(starts, ends) % np.uint64(SLOTS)).astype(np.int64)
    word = kinds[starts] == _LETTER
    capital = (data >= 65) & (data <= 90)
    capitals = np.concatenate([[0], np.cumsum(capital)])
    n_capitals, sizes = capitals[ends] - capitals[starts], ends - starts
    marks = np.full(len(starts), -1)
    marks[word & capital[starts]] = _TITLE
    marks[word & (sizes > 1) & (2 * n_capitals > sizes)] = _UPPER
    marks[word & (sizes > 24)] = _LONG
    again = np.zeros(len(starts), bool)
    again[1:] = word[1:] & (slots[1:] == slots[:-1])
    again[2:] |= word[2:] & (slots[2:] == slots[:-2])
    marks[again] = _REPEATED
    both = np.stack([slots, marks], axis=1).ravel()
    present = both >= 0
    before = np.concatenate([[0], np.cumsum(present)])
    return both[present], before[2 * np.searchsorted(starts, offsets)]


def pool(vectors: np.ndarray, slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The mean vector of each text; zeros where it has no token."""
    out = np.zeros((len(offsets) - 1, vectors.shape[1]), np.float32)
    full = np.flatnonzero(offsets[1:] > offsets[:-1])
    if len(full):
        out[full] = np.add.reduceat(vectors[slots], offsets[full], axis=0)
        out[full] /= (offsets[full + 1] - offsets[full])[:, None]
    return out


def word_vectors(texts: pa.Array) -> np.ndarray:
    """Random vectors plus the mean random vector of the neighbours seen in ``texts``."""
    own = random_vectors()
    sums, seen = np.zeros(own.shape, np.float64), np.zeros(len(own))
    for start, end in text_slices(texts):
        slots, offsets = token_slots(texts.slice(start, end - start))
        text_of = np.repeat(np.arange(end - start), np.diff(offsets))
        for step in range(1, WINDOW + 1):
            near = text_of[step:] == text_of[:-step]
            for a, b in ((slots[step:][near], slots[:-step][near]), (slots[:-step][near], slots[step:][near])):
                seen += np.bincount(a, minlength=len(own))
                for d in range(own.shape[1]):
                    sums[:, d] += np.bincount(a, own[b, d], len(own))
    return (own + sums / np.maximum(seen, 1)[:, None]).astype(np.float32)


@dataclass
class QualityModel:
    """Word vectors, network weights and the temperature; ``prior`` answers where only one class was seen."""

    vectors: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float
    prior: float | None = None

    def score(self, texts: pa.Array) -> np.ndarray:
        if self.prior is not None:
            return np.full(len(texts), self.prior)
        return sigmoid(logits(pool(self.vectors, *token_slots(texts)), self.layers) / self.temperature)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def logits(features: np.ndarray, layers: tuple[np.ndarray, ...]) -> np.ndarray:
    shift, scale, w1, b1, w2, b2 = layers
    return np.tanh((features - shift) / scale @ w1 + b1) @ w2 + b2


def train_network(features: np.ndarray, labels: np.ndarray, counts: np.ndarray, steps: int = 600) -> tuple[np.ndarray, ...]:
    """A network with one hidden layer, by full-batch Adam on the cross entropy; each row counts ``counts`` times."""
    rng = np.random.Generator(np.random.PCG64(11))
    shift, scale = features.mean(0), features.std(0) + 1e-3
    x = (features - shift) / scale
    shares = counts / counts.sum()
    weights = [rng.normal(0, DIMENSIONS ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
               rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    for step in range(1, steps + 1):
        hidden = np.tanh(x @ weights[0] + weights[1])
        error = (sigmoid(hidden @ weights[2] + weights[3]) - labels) * shares
        back = error[:, None] * weights[2] * (1 - hidden ** 2)
        slopes = [x.T @ back + 1e-4 * weights[0], back.sum(0), hidden.T @ error + 1e-4 * weights[2], error.sum(keepdims=True)]
        for w, g, m in zip(weights, slopes, moments):
            m[0] = 0.9 * m[0] + 0.1 * g
            m[1] = 0.999 * m[1] + 0.001 * g ** 2
            w -= 0.02 * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)
    return (shift, scale, *weights)


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = EXAMPLES_PER_CLASS) -> QualityModel:
    """Learn from ``labels(doc_id, label)``, 1 for good and 0 for bad, and the texts of ``docs``.

    At most ``per_class`` documents of each class teach, weighted so that scores
    reflect how common the classes are among all labelled documents.  Without an
    example of both classes, every score is the share of good examples, or one half.
    """
    sample = sample_by_class(docs, labels, per_class)
    y = np.array(sample["label"].to_pylist(), float)
    if len(set(y)) < 2:
        return QualityModel(np.zeros((0, 0)), (), 1, float(y.mean()) if len(y) else 0.5)
    counts = sample["weight"].to_numpy()
    texts = sample["text"].combine_chunks()
    vectors = word_vectors(texts)
    features = np.concatenate([pool(vectors, *token_slots(texts.slice(a, b - a))) for a, b in text_slices(texts)])
    aside = np.arange(len(y)) % 5 == 4
    layers = train_network(features[~aside], y[~aside], counts[~aside])
    unseen = logits(features[aside], layers)
    choices = np.geomspace(0.5, 20, 60)
    loss = [counts[aside] @ np.logaddexp(0, np.where(y[aside] == 1, -1, 1) * unseen / t) for t in choices]
    return QualityModel(vectors, layers, float(choices[int(np.argmin(loss))]))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Rows ``(document, result)``: every input row, and a ``score`` from 0 to 1, higher for better text.

    Only the whole text counts.  A null or empty text is scored as one without any word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # about 2 MB, whatever the input

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        return lambda texts: [pa.array(shared.value.score(texts).astype(float), pa.float64())]

    return with_results(docs, text, T.StructType([T.StructField("score", T.DoubleType())]), make)
