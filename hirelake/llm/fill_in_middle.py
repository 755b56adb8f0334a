"""Fill-in-the-middle training texts: a middle part moves to the end, where a model learns to predict it.

Cuts fall between tokens (a run of ASCII letters, or any other single
character), so a text's tokens must be counted before its cuts are known.
Texts that share passages share that work: a rolling hash divides each text
into chunks whose borders depend on the content alone, and a memory keyed by a
chunk's bytes keeps how many tokens it holds and whether letters touch its ends.
Running totals of these counts lead to the chunk that holds a cut, and only
that chunk is read again.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.llm.rows import text_slices
from hirelake.llm.words import byte_set, mix, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

#: Bytes that the rolling hash covers.
WINDOW = 32
#: A border falls where so many leading bits of the hash are zero: every 512 bytes on average.
BORDER_BITS = 9
#: Bytes of chunks that a task remembers; beyond it, it starts anew.
MEMORY_BYTES = 32 << 20

RESULT = T.StructType([
    T.StructField("n", T.LongType()), T.StructField("form", T.StringType()), T.StructField("output", T.StringType()),
    T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType())])

_LETTERS = byte_set(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
_BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def chunk_borders(data: np.ndarray) -> np.ndarray:
    """Positions at which the hash of the ``WINDOW`` bytes before them marks a border."""
    rolling, reach = _BYTE_HASHES[data], 1
    while reach < WINDOW:
        rolling[reach:] = rolling[reach:] + (rolling[:-reach] << np.uint32(reach))
        reach *= 2
    return np.flatnonzero(rolling >> np.uint32(32 - BORDER_BITS) == 0) + 1


def _token_starts(chunk: bytes) -> np.ndarray:
    """Where tokens begin in a chunk, as if no letter stood before it."""
    data = np.frombuffer(chunk, np.uint8)
    letter = _LETTERS[data]
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(starts)


class TokenCounter:
    """Counts the tokens of texts chunk by chunk, and remembers the chunks."""

    def __init__(self) -> None:
        self._known: dict[bytes, tuple[int, bool, bool]] = {}
        self._size = 0

    def _summary(self, chunk: bytes) -> tuple[int, bool, bool]:
        """Tokens in a chunk, and whether it begins and ends with a letter."""
        found = self._known.get(chunk)
        if found is None:
            found = (len(_token_starts(chunk)), bool(_LETTERS[chunk[0]]), bool(_LETTERS[chunk[-1]]))
            if self._size > MEMORY_BYTES:
                self._known.clear()
                self._size = 0
            self._known[chunk] = found
            self._size += len(chunk)
        return found

    def count(self, text: bytes, borders: list[int]) -> CountedText:
        """Count a text that ``borders`` divide."""
        edges, totals, joined = [0, *borders, len(text)], [0], []
        letter_before = False
        for start, end in zip(edges, edges[1:]):
            n, first, last = self._summary(text[start:end]) if end > start else (0, False, letter_before)
            joined.append(letter_before and first)
            totals.append(totals[-1] + n - joined[-1])
            letter_before = last
        return CountedText(text, edges, totals, joined)


class CountedText:
    """A text with the running token totals of its chunks."""

    def __init__(self, text: bytes, edges: list[int], totals: list[int], joined: list[bool]) -> None:
        self._text, self._edges, self._totals, self._joined = text, edges, totals, joined
        self.n = totals[-1]

    def position(self, tokens: int) -> int:
        """The byte at which the first ``tokens`` tokens end."""
        if tokens >= self.n:
            return len(self._text)
        chunk = bisect_right(self._totals, tokens) - 1
        start = self._edges[chunk]
        starts = _token_starts(self._text[start:self._edges[chunk + 1]])
        return start + int(starts[tokens - self._totals[chunk] + self._joined[chunk]])


def _transform(counted: CountedText, text: bytes, draws: list[int], share: int, suffix_first: int) -> tuple:
    if not text or draws[2] % 100 >= share or any(m.encode() in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return counted.n, PLAIN, text.decode(), None, None
    low, high = sorted(draw % (counted.n + 1) for draw in draws[:2])
    a, b = counted.position(low), counted.position(high)
    prefix, middle, suffix = text[:a].decode(), text[a:b].decode(), text[b:].decode()
    if draws[3] % 100 < suffix_first:
        form, output = SUFFIX_FIRST, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = PREFIX_FIRST, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return counted.n, form, output, len(prefix), len(middle)


def fill_in_middle(docs: DataFrame, seed: int = 1, share: int = 90, suffix_first: int = 20) -> DataFrame:
    """Rows ``(document, result)``: every row of ``docs`` as a struct, and its training text.

    ``result`` holds the number of tokens ``n``, the ``form``, the ``output``,
    and the lengths of prefix and middle in characters.  ``share`` percent of the
    texts are transformed, ``suffix_first`` percent of these with the suffix in
    front; both and the cuts depend on ``seed`` and ``doc_id`` only.  The rest,
    empty texts and texts that contain a marker stay plain, with null lengths.
    A null text is empty; a null id counts as an empty one.  Rows that repeat
    an id get cuts by the same draws.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs["doc_id"].cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])
    source = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), draws.alias("draws"))
    position = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter()
        for batch in batches:
            documents, drawn = batch.column(0), batch.column(1).to_pylist()
            texts = documents.field(position)
            for start, end in text_slices(texts):
                data, offsets = text_bytes(texts.slice(start, end - start))
                borders = chunk_borders(data)
                rows = []
                for i, (a, b) in enumerate(zip(offsets.tolist(), offsets.tolist()[1:])):
                    # The first hashes of a text cover bytes of the one before it.
                    low, high = np.searchsorted(borders, [a + WINDOW, b])
                    text = data[a:b].tobytes()
                    counted = counter.count(text, (borders[low:high] - a).tolist() if low < high else [])
                    rows.append(_transform(counted, text, drawn[start + i], share, suffix_first))
                results = [pa.array(column, pa.string() if field.dataType == T.StringType() else pa.int64())
                           for column, field in zip(zip(*rows), RESULT)]
                yield pa.RecordBatch.from_arrays(
                    [documents.slice(start, end - start), pa.StructArray.from_arrays(results, RESULT.fieldNames())],
                    ["document", "result"])

    return source.mapInArrow(run, T.StructType([source.schema["document"], T.StructField("result", RESULT)]))


def restored_text(output: Column, form: Column) -> Column:
    """The original text, from the training text and its form alone."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    part = lambda i: F.get(parts, F.lit(i))
    return (F.when(form == PLAIN, output)
            .when(form == PREFIX_FIRST, F.concat(part(1), part(3), part(2)))
            .otherwise(F.concat(part(2), part(3), part(1))))
