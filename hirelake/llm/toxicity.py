"""Toxicity by nearest labelled examples, with the examples as evidence.

Texts are compared by the cosine of their TF-IDF vectors.  A text that holds words,
or beginnings of words, that tell toxic examples from others is compared by these;
any other by all its words but the most common.  The examples lie in inverted
indexes whose lists are cut into blocks; the largest weight of a block bounds what
its examples can reach, so blocks that can't hold a nearer neighbour are skipped
and the neighbours found are still the exact ones.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hirelake.llm.learning import sample_by_class
from hirelake.llm.quality import sigmoid
from hirelake.llm.rows import text_slices, with_results
from hirelake.llm.words import RangeHasher, Words, byte_set, find_words, lower_ascii, text_bytes

NEIGHBOURS = 15
BLOCK = 64
#: Labelled documents of each class in the index at most.
EXAMPLES_PER_CLASS = 3_000
#: Bytes of a word's beginnings that count as terms of their own.
BEGINNINGS = (4, 5, 6, 7, 8)
#: A term counts if it stands in this many examples of a class, and this share of them, and from this chi-square value on.
LEAST_EXAMPLES, LEAST_SHARE, LEAST_CHI_SQUARE = 4, 0.01, 40.0
#: How many times as common it must be in one class as in the other.
LEAST_RATIO = 8
#: Ordinary words stand in two examples at least, and in at most this share of them or this many.
COMMON_SHARE, COMMON = 0.02, 20

_SEPARATORS = byte_set(bytes([*range(0x61), *range(0x7B, 0x80)]))


def openings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 16-bit hash of each word's first three bytes."""
    padded = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.uint32)
    code = padded[starts] * np.uint32(0x9E3779B1)
    code += np.where(sizes > 1, padded[starts + 1], 0).astype(np.uint32) * np.uint32(0x85EBCA77)
    code += np.where(sizes > 2, padded[starts + 2], 0).astype(np.uint32) * np.uint32(0xC2B2AE3D)
    return code >> np.uint32(16)


def text_words(texts: pa.Array) -> tuple[np.ndarray, Words, np.ndarray]:
    """The texts' bytes, A-Z lower-cased, their words, and the number of each word's text."""
    data, offsets = text_bytes(texts)
    data = lower_ascii(data)
    words = find_words(data, offsets, _SEPARATORS)
    return data, words, np.repeat(np.arange(len(texts)), np.diff(words.first))


def text_terms(found: tuple[np.ndarray, Words, np.ndarray],
               opened: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text numbers and hashes of all terms in the result of :func:`text_words`, and the openings of their words.

    Terms are the words and their beginnings, which catch inflected forms.
    ``opened`` is a table of the openings that matter; other words are skipped.
    """
    data, words, text_of = found
    starts, hashes, sizes = words.starts, words.hashes, words.ends - words.starts
    opening = openings(data, starts, sizes)
    if opened is not None:
        some = np.flatnonzero(opened[opening])
        text_of, starts, hashes, sizes, opening = (x[some] for x in (text_of, starts, hashes, sizes, opening))
    hasher = RangeHasher(data)
    parts = [(text_of, hashes ^ np.uint64(1), opening)]
    for size in BEGINNINGS:
        longer = np.flatnonzero(sizes >= size)
        parts.append((text_of[longer], hasher(starts[longer], starts[longer] + size), opening[longer]))
    return tuple(map(np.concatenate, zip(*parts)))


def count_pairs(text_of: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of text and term, in order, and how often each occurs."""
    order = np.lexsort([terms, text_of])
    text_of, terms = text_of[order], terms[order]
    new = np.ones(len(order) + 1, bool)
    new[1:-1] = (text_of[1:] != text_of[:-1]) | (terms[1:] != terms[:-1])
    at = np.flatnonzero(new)
    return text_of[at[:-1]], terms[at[:-1]], np.diff(at)


def telling_terms(texts: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Terms that mark toxic or other examples, and in how many examples each occurs."""
    terms, seen = np.zeros(0, np.uint64), np.zeros((0, 2))
    for start, end in text_slices(texts):
        text_of, some, _ = count_pairs(*text_terms(text_words(texts.slice(start, end - start)))[:2])
        both = np.concatenate([terms, some])
        counts = np.concatenate([seen, np.eye(2)[toxic[start + text_of]]])
        terms, number = np.unique(both, return_inverse=True)
        seen = np.stack([np.bincount(number, counts[:, c], len(terms)) for c in (0, 1)], 1)
    sizes = np.bincount(toxic, minlength=2)
    clean, bad = seen.T
    n, total = len(texts), clean + bad
    chi = (n * (bad * (sizes[0] - clean) - clean * (sizes[1] - bad)) ** 2
           / (sizes[0] * sizes[1] * total * np.maximum(n - total, 1)))
    shares = (seen + 0.5) / (sizes + 1)
    telling = (chi >= LEAST_CHI_SQUARE) & (shares.max(1) >= LEAST_RATIO * shares.min(1)) & (seen >= np.maximum(LEAST_EXAMPLES, LEAST_SHARE * sizes)).any(1)
    return terms[telling], total[telling]


def ordinary_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words that several examples share but few texts hold, and in how many examples each occurs."""
    terms, seen = np.zeros(0, np.uint64), np.zeros(0)
    for start, end in text_slices(texts):
        _, words, text_of = text_words(texts.slice(start, end - start))
        _, some, _ = count_pairs(text_of, words.hashes)
        terms, number = np.unique(np.concatenate([terms, some]), return_inverse=True)
        seen = np.bincount(number, np.concatenate([seen, np.ones(len(some))]), len(terms))
    ordinary = (seen >= 2) & (seen <= max(COMMON, COMMON_SHARE * len(texts)))
    return terms[ordinary], seen[ordinary]


@dataclass
class ExampleIndex:
    """Inverted lists of the examples' normalised weights, in blocks of examples."""

    terms: np.ndarray
    idf: np.ndarray
    labels: np.ndarray
    #: Examples and their weights, list after list.
    examples: np.ndarray
    weights: np.ndarray
    #: Where each block of each list begins, and the largest weight within each.
    borders: np.ndarray
    block_max: np.ndarray
    #: The calibration: score = sigmoid(slope * vote + shift).
    slope: float = 0.0
    shift: float = 0.0

    @classmethod
    def of(cls, terms: np.ndarray, idf: np.ndarray, labels: np.ndarray, text_of: np.ndarray, at: np.ndarray,
           weights: np.ndarray) -> ExampleIndex:
        """An index of examples ``text_of`` that hold the terms numbered ``at``."""
        blocks = max(1, -(-len(labels) // BLOCK))
        order = np.lexsort([text_of, at])
        text_of, at, weights = text_of[order], at[order], weights[order]
        cells = at * blocks + text_of // BLOCK
        highest = np.zeros(len(terms) * blocks)
        np.maximum.at(highest, cells, weights)
        # Rounded up, so that it stays a bound.
        highest = np.where(highest > 0, np.nextafter(highest.astype(np.float32), np.float32(np.inf)), np.float32(0))
        return cls(terms, idf, labels, text_of, weights, np.searchsorted(cells, np.arange(len(terms) * blocks + 1)),
                   highest.reshape(len(terms), blocks))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the exact :data:`NEIGHBOURS` nearest examples, nearest first.

        Blocks are visited from the highest bound down, until no other can
        hold a nearer example.  Ties go to the smaller number.
        """
        bounds = weights @ self.block_max[terms]
        order = np.argsort(-bounds, kind="stable")
        best_at, best = np.zeros(0, np.int64), np.zeros(0)
        start, at_once = 0, 8
        while start < len(order) and bounds[order[start]] > 0:
            if len(best) == NEIGHBOURS and bounds[order[start]] < best[-1] - 1e-12:
                break
            cells = (terms[:, None] * len(bounds) + order[start:start + at_once]).ravel()
            sizes = self.borders[cells + 1] - self.borders[cells]
            entries = np.repeat(self.borders[cells + 1] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
            shares = self.weights[entries] * np.repeat(np.repeat(weights, len(cells) // len(terms)), sizes)
            sums = np.bincount(self.examples[entries], shares)
            some = np.flatnonzero(sums)
            some = some[some != leave_out]
            best_at, best = np.concatenate([best_at, some]), np.concatenate([best, sums[some]])
            first = np.lexsort([best_at, -best])[:NEIGHBOURS]
            best_at, best = best_at[first], best[first]
            start, at_once = start + at_once, 2 * at_once
        return best_at, best

    def vote(self, numbers: np.ndarray, cosines: np.ndarray) -> float:
        """The neighbours' mean label, each weighted by its cosine."""
        return float(cosines @ self.labels[numbers] / cosines.sum()) if len(numbers) else 0.0

    def score(self, numbers: np.ndarray, cosines: np.ndarray) -> float:
        return sigmoid(self.slope * self.vote(numbers, cosines) + self.shift)


def weigh(terms: np.ndarray, idf: np.ndarray, text_of: np.ndarray, hashes: np.ndarray,
          texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text numbers, numbers of the known terms and TF-IDF weights, each text's weights of length one."""
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    known = terms[at] == hashes
    text_of, at, counts = count_pairs(text_of[known], at[known])
    weights = (1 + np.log(counts)) * idf[at]
    lengths = np.sqrt(np.bincount(text_of, weights ** 2, texts))
    return text_of, at, weights / lengths[text_of]


@dataclass
class ToxicityModel:
    """Two indexes of the same examples: by telling terms, and by ordinary words for texts without those."""

    #: The score of a text that has nothing in common with any example.
    silent: float
    doc_ids: np.ndarray | None = None
    telling: ExampleIndex | None = None
    ordinary: ExampleIndex | None = None
    #: Openings of the words that hold a telling term.
    opened: np.ndarray | None = None

    def score(self, texts: pa.Array) -> list[pa.Array]:
        """``score`` and ``evidence`` of each text."""
        scores, evidence = np.full(len(texts), self.silent), [[] for _ in range(len(texts))]
        if self.telling is not None:
            data, words, text_of = text_words(texts)
            told = self._judge(self.telling, *text_terms((data, words, text_of), self.opened)[:2], scores, evidence)
            rest = ~told[text_of]
            self._judge(self.ordinary, text_of[rest], words.hashes[rest], scores, evidence)
        kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("label", pa.int32()), ("similarity", pa.float64())]))
        return [pa.array(scores, pa.float64()), pa.array(evidence, kind)]

    def _judge(self, index: ExampleIndex, text_of: np.ndarray, hashes: np.ndarray, scores: np.ndarray, evidence: list) -> np.ndarray:
        """Fill in score and evidence of the texts that have neighbours in an index; says which those are."""
        text_of, terms, weights = weigh(index.terms, index.idf, text_of, hashes, len(scores))
        first = np.searchsorted(text_of, np.arange(len(scores) + 1))
        told = np.zeros(len(scores), bool)
        for i in np.flatnonzero(np.diff(first)):
            numbers, cosines = index.nearest(terms[first[i]:first[i + 1]], weights[first[i]:first[i + 1]])
            if len(numbers):
                told[i], scores[i] = True, index.score(numbers, cosines)
                evidence[i] = [{"doc_id": int(self.doc_ids[n]), "label": int(index.labels[n]), "similarity": float(c)}
                               for n, c in zip(numbers[:3], cosines[:3])]
        return told


def _fit_index(terms: np.ndarray, seen: np.ndarray, texts: pa.Array, labels: np.ndarray, counts: np.ndarray, among: np.ndarray,
               terms_of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]) -> tuple[ExampleIndex, np.ndarray]:
    """Index all examples by ``terms``, and calibrate on those ``among`` them, each judged by the others.

    Also returns which examples hold a term.
    """
    n = len(labels)
    idf = np.log((1 + n) / (1 + seen)) + 0.1
    parts = [(start, weigh(terms, idf, *terms_of(texts.slice(start, end - start)), end - start)) for start, end in text_slices(texts)]
    text_of, at, weights = map(np.concatenate, zip(*[(start + x, a, w) for start, (x, a, w) in parts]))
    index = ExampleIndex.of(terms, idf, labels, text_of, at, weights)
    first = np.searchsorted(text_of, np.arange(n + 1))
    told = np.diff(first) > 0
    judged = np.flatnonzero(told & among)
    votes = np.array([index.vote(*index.nearest(at[first[i]:first[i + 1]], weights[first[i]:first[i + 1]], i)) for i in judged])
    index.slope, index.shift = _fit_line(votes, labels[judged], counts[judged])
    return index, told


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = EXAMPLES_PER_CLASS) -> ToxicityModel:
    """Index labelled examples: ``labels(doc_id, label)``, 1 for toxic, and the texts of ``docs``.

    At most ``per_class`` documents of each class are indexed.  Votes are
    calibrated on the examples themselves, each judged by the others and weighted
    so that scores reflect how common toxic texts are among all labelled ones.  Without
    examples of both classes every score is the share of toxic ones.
    """
    sample = sample_by_class(docs, labels, per_class)
    y = np.array(sample["label"].to_pylist(), float)
    if len(set(y)) < 2:
        return ToxicityModel(float(y.mean()) if len(y) else 0.0)
    counts = sample["weight"].to_numpy()
    texts = sample["text"].combine_chunks()
    terms, seen = telling_terms(texts, y.astype(int))
    opened = np.zeros(1 << 16, bool)
    for start, end in text_slices(texts):
        _, hashes, opening = text_terms(text_words(texts.slice(start, end - start)))
        opened[opening[np.isin(hashes, terms)]] = True

    def all_words(some: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        _, words, text_of = text_words(some)
        return text_of, words.hashes

    telling, told = _fit_index(terms, seen, texts, y, counts, np.ones(len(y), bool),
                               lambda some: text_terms(text_words(some), opened)[:2])
    ordinary, known = _fit_index(*ordinary_terms(texts), texts, y, counts, ~told, all_words)
    rest = ~told & ~known
    silent = float((counts[rest] @ y[rest] + 0.01) / (counts[rest].sum() + 1))
    return ToxicityModel(silent, np.array(sample["doc_id"].to_pylist()), telling, ordinary, opened)


def _fit_line(votes: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one feature by Newton's method, with a slight pull towards zero.

    Each row counts ``counts`` times.
    """
    x = np.stack([votes, np.ones(len(votes))], 1)
    line = np.zeros(2)
    for _ in range(30):
        p = sigmoid(x @ line)
        slope = x.T @ (counts * (p - labels)) + 0.01 * line
        line = line - np.linalg.solve(x.T @ (x * (counts * p * (1 - p))[:, None]) + 0.01 * np.eye(2), slope)
    return float(line[0]), float(line[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Rows ``(document, result)``: every input row, its ``score`` from 0 to 1, and the nearest examples as ``evidence``.

    A text that shares no word with any example, such as a null or empty one, has no
    evidence and gets the share of toxic examples among such texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # grows with per_class only
    evidence = T.ArrayType(T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("label", T.IntegerType()),
                                         T.StructField("similarity", T.DoubleType())]))
    fields = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("evidence", evidence)])

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        return shared.value.score

    return with_results(docs, text, fields, make)
