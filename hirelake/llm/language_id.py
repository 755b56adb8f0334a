"""Language of texts, and of the parts of texts that mix languages.

Every word gets a score for each language from the letter trigrams that the
language's training texts use.  The word's script rules languages out first.
A Viterbi pass over the words, in which each change of language costs a fixed
penalty, then labels the text in spans.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.llm.learning import sample_by_class
from hirelake.llm.rows import text_slices, with_results
from hirelake.llm.words import lower_ascii, text_bytes

UNDETERMINED = "und"
#: Trigrams share this many counts by hash.
SLOTS = 1 << 16
#: What a change of language costs, in natural logarithms of likelihood.
SWITCH_PENALTY = 12.0
#: A script counts as a language's own from this share of its words on.
LEAST_SCRIPT_SHARE = 0.01
#: What a word costs in a language that doesn't use its script.
WRONG_SCRIPT = -50.0
#: Documents of each language that the model learns from at most.
EXAMPLES_PER_LANGUAGE = 1_500

#: Scripts and the first bytes of their characters in UTF-8; a later one wins within a word.
SCRIPT_LEAD_BYTES = {
    "latin": (0xC3, 0xCA), "greek": (0xCD, 0xCF), "cyrillic": (0xD0, 0xD4), "hebrew": (0xD6, 0xD7),
    "arabic": (0xD8, 0xDB), "indic": (0xE0, 0xE0), "georgian and others": (0xE1, 0xE1),
    "kana": (0xE3, 0xE3), "han": (0xE4, 0xE9), "hangul": (0xEA, 0xED),
}
_SCRIPT = np.zeros(256, np.uint8)
for _number, (_low, _high) in enumerate(SCRIPT_LEAD_BYTES.values()):
    _SCRIPT[_low:_high + 1] = _number
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def letter_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of letters: their starts and ends, the first run of each text, and a trigram slot for every byte.

    The trigram of a byte is the byte with its two neighbours; what isn't a
    letter counts as a border, whichever sign it is.
    """
    padded = np.zeros(len(data) + 2, np.uint8)
    padded[1:-1] = np.where(_LETTER[data], lower_ascii(data), 0)
    begins, stops = (padded[1:-1] > 0) & (padded[:-2] == 0), (padded[1:-1] > 0) & (padded[2:] == 0)
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = padded[1:-1][cuts] > 0
    stops[cuts - 1] = padded[1:-1][cuts - 1] > 0
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    wide = padded.astype(np.uint32)
    slots = (wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA77) + wide[2:] * np.uint32(0xC2B2AE3D))
    slots = (slots ^ (slots >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)
    return starts, ends, np.searchsorted(starts, offsets), slots


def script_of(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.maximum.reduceat(_SCRIPT[data], starts) if len(starts) else np.zeros(0, np.uint8)


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The labels of highest total score, less ``penalty`` for each change; ``scores`` has a row per word."""
    total = scores.cumsum(0)
    best = int(total[-1].argmax())
    # No detour pays if no stretch of words favours another language by half a penalty.
    lead = total - total[:, best:best + 1]
    floor = np.minimum(np.minimum.accumulate(lead, 0), 0)
    if (lead - floor).max() <= penalty / 2:
        return np.full(len(scores), best)
    value, back = scores[0].copy(), np.zeros(scores.shape, np.int32)
    stay = np.arange(scores.shape[1])
    for i in range(1, len(scores)):
        top = int(value.argmax())
        back[i] = np.where(value >= value[top] - penalty, stay, top)
        value = np.maximum(value, value[top] - penalty) + scores[i]
    path = np.zeros(len(scores), np.int64)
    path[-1] = value.argmax()
    for i in range(len(scores) - 1, 0, -1):
        path[i - 1] = back[i, path[i]]
    return path


@dataclass
class LanguageModel:
    languages: list[str]
    #: Logarithm of each trigram's share, by language and slot.
    trigrams: np.ndarray
    #: Whether a language uses a script, by script and language.
    scripts: np.ndarray

    def word_scores(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, slots: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(starts), len(self.languages)), np.float32)
        for number, shares in enumerate(self.trigrams):
            running = np.concatenate([[0], np.cumsum(shares[slots], dtype=np.float64)])
            sums[:, number] = running[ends] - running[starts]
        allowed = self.scripts[script_of(data, starts)]
        sums = np.where(allowed | ~allowed.any(1, keepdims=True), sums, sums + WRONG_SCRIPT)
        return np.where(allowed.any(1, keepdims=True), sums, 0)

    def label(self, texts: pa.Array) -> list[pa.Array]:
        """``lang_pred``, ``score`` and ``spans`` of each text."""
        data, offsets = text_bytes(texts)
        starts, ends, first, slots = letter_words(data, offsets)
        scores = self.word_scores(data, starts, ends, slots)
        char_at = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        ascii_letters = np.concatenate([[0], np.cumsum(_LETTER[data] & (data < 0x80))])
        labels, sure, spans = [], [], []
        for i in range(len(texts)):
            a, b = first[i], first[i + 1]
            plain = ascii_letters[offsets[i + 1]] > ascii_letters[offsets[i]]
            if a == b or not self.languages or not plain and not any(map(str.isalpha, texts[i].as_py())):
                labels.append(UNDETERMINED)
                sure.append(0.0)
                spans.append([])
                continue
            own = scores[a:b]
            path = best_path(own, SWITCH_PENALTY)
            sizes = np.bincount(path, ends[a:b] - starts[a:b], len(self.languages))
            top = int(sizes.argmax())
            others = np.delete(own[path == top].sum(0), top)
            margin = own[path == top, top].sum() - (others.max() if len(others) else 0)
            labels.append(self.languages[top])
            sure.append(float(sizes[top] / sizes.sum() / (1 + np.exp(-np.clip(margin, -40, 40)))))
            changes = np.concatenate([[0], np.flatnonzero(path[1:] != path[:-1]) + 1, [b - a]])
            zero = char_at[offsets[i]]
            spans.append([{"lang": self.languages[path[x]], "start": int(char_at[starts[a + x]] - zero),
                           "end": int(char_at[ends[a + y - 1]] - zero)} for x, y in zip(changes, changes[1:])])
        return [pa.array(labels, pa.string()), pa.array(sure, pa.float64()),
                pa.array(spans, pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))]


def fit_languages(docs: DataFrame, per_language: int = EXAMPLES_PER_LANGUAGE) -> LanguageModel:
    """Learn from documents whose ``lang`` is known, at most ``per_language`` of each."""
    sample = sample_by_class(docs, docs.select("doc_id", F.col("lang").alias("label")), per_language)
    languages = sorted(set(sample["label"].to_pylist()))
    counts = np.zeros((SLOTS, len(languages)))
    scripts = np.zeros((len(SCRIPT_LEAD_BYTES), len(languages)))
    for number, language in enumerate(languages):
        texts = sample.filter(pc.equal(sample["label"], language))["text"].combine_chunks()
        for start, end in text_slices(texts):
            data, offsets = text_bytes(texts.slice(start, end - start))
            starts, _, _, slots = letter_words(data, offsets)
            counts[:, number] += np.bincount(slots[_LETTER[data]], minlength=SLOTS)
            scripts[:, number] += np.bincount(script_of(data, starts), minlength=len(scripts))
    shares = (counts + 0.5) / (counts.sum(0) + 0.5 * SLOTS)
    own = scripts >= np.maximum(1, LEAST_SCRIPT_SHARE * scripts.sum(0))
    return LanguageModel(languages, np.ascontiguousarray(np.log(shares).T, np.float32), own)


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Rows ``(document, result)``: every input row, and ``lang_pred``, ``score`` and ``spans``.

    ``lang_pred`` is the language of most letters, ``score`` (0 to 1) how sure
    that is, and ``spans`` lists the language of each part by characters.  A
    null text or one without a letter is ``und`` with score 0 and no span.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # about 1 MB for four languages
    spans = T.ArrayType(T.StructType([T.StructField("lang", T.StringType()), T.StructField("start", T.LongType()),
                                      T.StructField("end", T.LongType())]))
    fields = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("spans", spans)])

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        return shared.value.label

    return with_results(docs, text, fields, make)
