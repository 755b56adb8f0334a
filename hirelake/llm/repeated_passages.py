"""Passages that an earlier document already holds, found by sorting suffixes.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id.  What is sorted are the leading ``length`` bytes of
suffixes, as 64-bit fingerprints: they are range-partitioned into buckets by
their leading bits (evenly spread, so the splitters are known), each bucket is
sorted on its own, and equal neighbours are compared by document.

Most suffixes need no such comparison.  Three rounds narrow them down:

1. The suffixes of a text fall into runs that share their smallest k-gram.  A
   run can repeat only if that k-gram also occurs in another document.
2. Of such runs, those whose bytes as a whole stand in an earlier document are
   settled at once.
3. Only for the others is every suffix compared.

Texts stay in files of the shared folder, read again in each round; only
fingerprints are exchanged.  Each file sends a fingerprint once, however often
it occurs, so no passage is too frequent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.rows import text_slices
from hirelake.llm.shared_files import list_files, locate
from hirelake.llm.words import RangeHasher, text_bytes
from hirelake.session import new_work_dir, stage

#: Documents in a file, which one task holds in memory.
BLOCK_DOCUMENTS = 2_500
#: Bytes of the k-grams that pick candidates.
GRAM = 24
#: Stands for a null id.
_NO_ID = -(1 << 63)
_MESSAGE = "bucket int, block int, keys binary, docs binary"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


@dataclass
class _Slice:
    """Some texts of a block, and the runs of their suffixes that share a smallest k-gram."""

    data: np.ndarray
    offsets: np.ndarray
    ids: np.ndarray
    length: int

    def __post_init__(self) -> None:
        self.low = self.high = np.zeros(0, np.int64)
        self.grams = self.whole = np.zeros(0, np.uint64)
        self.docs = np.zeros(0, np.int64)
        if len(self.data) < self.length:
            return
        hashes = RangeHasher(self.data)
        at = np.arange(len(self.data) - GRAM + 1)
        least = _sliding_minimum(hashes(at, at + GRAM), self.length - GRAM + 1)
        text_of = np.repeat(np.arange(len(self.ids)), np.diff(self.offsets))[:len(least)]
        fits = np.arange(len(least)) + self.length <= self.offsets[text_of + 1]
        new = np.ones(len(least) + 1, bool)
        new[1:-1] = (least[1:] != least[:-1]) | (text_of[1:] != text_of[:-1]) | (fits[1:] != fits[:-1])
        borders = np.flatnonzero(new)
        full = fits[borders[:-1]]
        self.low, self.high = borders[:-1][full], borders[1:][full]
        self.grams, self.docs = least[self.low], self.ids[text_of[self.low]]
        self.whole = hashes(self.low, self.high - 1 + self.length)

    def suffixes(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places, fingerprints and documents of all suffixes in some runs."""
        sizes = self.high[runs] - self.low[runs]
        at = np.repeat(self.low[runs] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        return at, RangeHasher(self.data)(at, at + self.length), np.repeat(self.docs[runs], sizes)


def _read_block(path: str, length: int) -> Iterator[tuple[_Slice, pa.Array]]:
    system, place = locate(path)
    table = pq.read_table(place, filesystem=system, columns=["doc_id", "text"]).combine_chunks()
    ids = table["doc_id"].fill_null(_NO_ID).to_numpy()
    texts = table["text"].combine_chunks() if table["text"].num_chunks != 1 else table["text"].chunk(0)
    for start, end in text_slices(texts):
        data, offsets = text_bytes(texts.slice(start, end - start))
        yield _Slice(data, offsets, ids[start:end], length), table["doc_id"].slice(start, end - start).combine_chunks()


def _pack(ids: np.ndarray) -> bytes:
    """Ids as bytes, all lowest ones first, so that the many zeros of high ones compress well."""
    return np.ascontiguousarray(ids).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _least_docs(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the smallest document of each."""
    order = np.lexsort([docs, keys])
    keys, docs = keys[order], docs[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    return keys[first], docs[first]


def _among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of ``keys`` are in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def _repeated(keys: np.ndarray, docs: np.ndarray, elsewhere: np.ndarray) -> np.ndarray:
    """Which keys also occur in an earlier document, in this block or (``elsewhere``) in another."""
    known, least = _least_docs(keys, docs)
    return (docs > least[np.searchsorted(known, keys)]) | _among(keys, elsewhere)


def _several(keys: np.ndarray, docs: np.ndarray, elsewhere: np.ndarray) -> np.ndarray:
    """Which keys occur in more than one document, in this block or another."""
    known, least = _least_docs(keys, docs)
    other = np.zeros(len(known), bool)
    at = np.searchsorted(known, keys)
    other[at[docs != least[at]]] = True
    return other[at] | _among(keys, elsewhere)


class _Rounds:
    """What each round computes from one block of texts and the answers of earlier rounds."""

    def __init__(self, length: int, bits: int) -> None:
        self.length, self.bits = length, bits

    def short(self, grams: np.ndarray) -> np.ndarray:
        """K-grams cut to the bucket's bits and 32 more; the few that then coincide only cost time."""
        return grams >> np.uint64(32 - self.bits)

    def send(self, block: int, keys: np.ndarray, docs: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        """Sorted keys, cut into buckets by their leading bits."""
        width = 32 + self.bits if docs is None else 64
        edges = np.arange(1, 1 << self.bits, dtype=np.uint64) << np.uint64(width - self.bits)
        cuts = [0, *np.searchsorted(keys, edges), len(keys)]
        full = [(b, x, y) for b, (x, y) in enumerate(zip(cuts, cuts[1:])) if y > x]
        if full:
            kind = np.uint32 if docs is None else np.uint64
            yield pa.RecordBatch.from_arrays([
                pa.array([b for b, _, _ in full], pa.int32()), pa.array([block] * len(full), pa.int32()),
                pa.array([keys[x:y].astype(kind).tobytes() for _, x, y in full], pa.binary()),
                pa.array([None if docs is None else _pack(docs[x:y]) for _, x, y in full], pa.binary())],
                ["bucket", "block", "keys", "docs"])

    def grams(self, block: int, path: str) -> Iterator[pa.RecordBatch]:
        parts = [np.unique(self.short(s.grams)) for s, _ in _read_block(path, self.length)]
        yield from self.send(block, np.unique(np.concatenate(parts)) if parts else np.zeros(0, np.uint64), None)

    def load(self, path: str, shared: np.ndarray) -> tuple[list, np.ndarray, list[np.ndarray]]:
        """Slices, the borders of their runs in the block, and which runs can repeat."""
        slices = list(_read_block(path, self.length))
        borders = np.cumsum([0, *(len(s.low) for s, _ in slices)])
        several = _several(self.short(self.join(slices, "grams")), self.join(slices, "docs"), shared)
        return slices, borders, several

    @staticmethod
    def join(slices: list, name: str) -> np.ndarray:
        return np.concatenate([getattr(s, name) for s, _ in slices]) if slices else np.zeros(0, np.uint64)

    def runs(self, block: int, path: str, shared: np.ndarray) -> Iterator[pa.RecordBatch]:
        slices, _, several = self.load(path, shared)
        yield from self.send(block, *_least_docs(self.join(slices, "whole")[several], self.join(slices, "docs")[several]))

    def open_suffixes(self, path: str, shared: np.ndarray, settled: np.ndarray) -> tuple:
        """The slices, which runs are repeated as a whole, and the suffixes of the others that may be."""
        slices, borders, several = self.load(path, shared)
        whole = np.zeros(len(several), bool)
        whole[several] = _repeated(self.join(slices, "whole")[several], self.join(slices, "docs")[several], settled)
        found = [s.suffixes(np.flatnonzero((several & ~whole)[a:b]))
                 for (s, _), a, b in zip(slices, borders, borders[1:])]
        return slices, borders, whole, found

    def suffixes(self, block: int, path: str, shared: np.ndarray, settled: np.ndarray) -> Iterator[pa.RecordBatch]:
        found = self.open_suffixes(path, shared, settled)[3]
        if found:
            yield from self.send(block, *_least_docs(*(np.concatenate([x[i] for x in found]) for i in (1, 2))))

    def cut(self, block: int, path: str, shared: np.ndarray, settled: np.ndarray,
            earlier: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The texts without their repeated bytes."""
        slices, borders, whole, found = self.open_suffixes(path, shared, settled)
        if not slices:
            return
        repeated = _repeated(np.concatenate([x[1] for x in found]), np.concatenate([x[2] for x in found]), earlier)
        at = 0
        for (s, ids), a, b, (places, _, _) in zip(slices, borders, borders[1:], found):
            gone = np.zeros(len(s.data) + 1, np.int64)
            runs = whole[a:b]
            count = len(places)
            places = places[repeated[at:at + count]]
            at += count
            np.add.at(gone, s.low[runs], 1)
            np.add.at(gone, s.high[runs] - 1 + self.length, -1)
            np.add.at(gone, places, 1)
            np.add.at(gone, places + self.length, -1)
            yield self.result(s, ids, np.cumsum(gone[:-1]) > 0)

    def result(self, s: _Slice, ids: pa.Array, gone: np.ndarray) -> pa.RecordBatch:
        first = np.zeros(len(gone), bool)
        first[1:] = gone[1:] & ~gone[:-1]
        starts = s.offsets[:-1][s.offsets[:-1] < len(gone)]
        first[starts] = gone[starts]
        last = np.zeros(len(gone), bool)
        last[:-1] = gone[:-1] & (~gone[1:] | first[1:])
        if len(gone):
            last[-1] = gone[-1]
        ends = s.offsets[1:][s.offsets[1:] > s.offsets[:-1]] - 1
        last[ends] = gone[ends]
        begins, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
        span_at = np.searchsorted(begins, s.offsets)
        text_of = np.repeat(np.arange(len(ids)), np.diff(span_at))
        spans = pa.ListArray.from_arrays(pa.array(span_at, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(begins - s.offsets[text_of], pa.int64()), pa.array(stops - begins, pa.int64())], ["start", "length"]))
        kept = np.concatenate([[0], np.cumsum(~gone)])[s.offsets]
        rest = s.data[~gone].tobytes()
        texts = pa.array([rest[x:y] for x, y in zip(kept, kept[1:])], pa.binary())
        return pa.RecordBatch.from_arrays([ids, pa.array(np.diff(s.offsets), pa.int64()), spans, texts],
                                          ["doc_id", "n_bytes", "removed", "kept"])


def _answer(table: pa.Table) -> pa.Table:
    """For one bucket, tell each block which of its keys others hold too, or hold in an earlier document."""
    kind = np.uint32 if table["docs"].null_count else np.uint64
    keys = [np.frombuffer(x, kind) for x in table["keys"].to_pylist()]
    every = np.concatenate(keys)
    if kind is np.uint32:
        every.sort()
        shared = np.unique(every[1:][every[1:] == every[:-1]])
        told = [k[_among(k, shared)] for k in keys]
    else:
        docs = [_unpack(x) for x in table["docs"].to_pylist()]
        known, least = _least_docs(every, np.concatenate(docs))
        told = [k[least[np.searchsorted(known, k)] < d] for k, d in zip(keys, docs)]
    return pa.table({"bucket": table["bucket"], "block": table["block"],
                     "keys": pa.array([x.tobytes() for x in told], pa.binary()), "docs": pa.nulls(len(keys), pa.binary())})


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """One row per document: ``(doc_id, n_bytes, removed, kept)``.

    Texts are UTF-8 bytes; a null text is empty.  ``removed`` lists the ranges
    ``(start, length)`` that went and ``kept`` holds the other bytes.  Strings
    are judged on the input, not on what is left, and never cross documents.
    Rows that share a ``doc_id`` don't take from each other; a null id counts
    as the smallest.  Other columns are ignored.
    """
    if length < GRAM:
        raise ValueError(f"passages have {GRAM} bytes at least")
    spark = docs.sparkSession
    folder = new_work_dir(spark, "texts")
    (docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
     .write.option("maxRecordsPerFile", BLOCK_DOCUMENTS).parquet(folder))
    paths = list_files(folder, ".parquet")
    rounds = _Rounds(length, max(1, len(paths) - 1).bit_length())
    blocks = spark.createDataFrame([(i,) for i in range(len(paths))], "block int")

    def per_block(step: Callable, answers: list[DataFrame], out: str) -> DataFrame:
        """Run a step for each block with the keys that earlier rounds told it."""
        rows = blocks.select("block", F.lit(-1).alias("round"), F.lit(0).alias("bucket"), F.lit(b"").alias("keys"))
        for number, answer in enumerate(answers):
            rows = rows.unionByName(answer.select("block", F.lit(number).alias("round"), "bucket", "keys"))

        def run(table: pa.Table) -> pa.Table:
            block = table["block"][0].as_py()
            told = [[] for _ in range(count)]
            for number, bucket, keys in zip(*(table[c].to_pylist() for c in ("round", "bucket", "keys"))):
                if number == 0:
                    told[0].append(np.frombuffer(keys, np.uint32).astype(np.uint64) | np.uint64(bucket << 32))
                elif number > 0:
                    told[number].append(np.frombuffer(keys, np.uint64))
            known = [np.sort(np.concatenate([np.zeros(0, np.uint64), *x])) for x in told]
            found = list(step(block, paths[block], *known))
            return pa.Table.from_batches(found) if found else empty

        count = len(answers)
        empty = pa.table({name: pa.array([], kind) for name, kind in _ARROW[out]})
        return rows.repartitionByRange(max(1, len(paths)), "block").groupBy("block").applyInArrow(run, out)

    answers: list[DataFrame] = []
    for step in (rounds.grams, rounds.runs, rounds.suffixes):
        sent = per_block(step, answers, _MESSAGE)
        answers.append(stage(sent.groupBy("bucket").applyInArrow(_answer, _MESSAGE), new_work_dir(spark, "answers")))
    return per_block(rounds.cut, answers, _RESULT)


_RESULT = "doc_id long, n_bytes long, removed array<struct<start:long,length:long>>, kept binary"
_ARROW = {
    _MESSAGE: [("bucket", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("docs", pa.binary())],
    _RESULT: [("doc_id", pa.int64()), ("n_bytes", pa.int64()),
              ("removed", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))), ("kept", pa.binary())],
}
