"""Token files: documents as token ids in compressed frames that can be read one at a time.

A file holds documents in ascending order of id:

* one zstandard frame per document, its ids as little-endian unsigned integers
  of 2 bytes (vocabularies up to 65,536) or 4 bytes;
* a skippable frame with the width of an id and the document ids (64-bit, the
  smallest value standing for null);
* a seek table as zstandard's seekable format defines it: compressed size,
  size and checksum (low half of XXH64) of each document's frame.

Any zstandard tool can unpack the whole file, and a reader that wants a few
documents fetches the two tables at the end and then only those frames.
A ``manifest`` folder beside the files lists those that count: a task that is
run again writes a new file, and only the successful one enters the manifest.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.llm.rows import text_slices
from hirelake.llm.shared_files import locate

ID_FRAME, SEEK_FRAME, SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
NULL_ID = -(1 << 63)
#: Encoded words that a worker remembers, between tasks too (about 200 bytes each).
REMEMBERED_WORDS = 500_000
#: Ids that a task hands on at once.
IDS_AT_ONCE = 2_000_000

MANIFEST = "path string, part int, first_id long, last_id long, documents long, tokens long"
_loaded: dict[str, tuple] = {}


#: The rule by which a tokenizer must divide texts for its words to be encoded apart.
WORD_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _encodes_words_apart(definition: str) -> bool:
    """Whether a tokenizer ignores case, drops white space and never merges letters with signs."""
    parts = json.loads(definition)
    normalizers = (parts.get("normalizer") or {}).get("normalizers", [])
    dividers = (parts.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
    return ([x["type"] for x in normalizers] == ["NFC", "Replace", "Lowercase"]
            and (dividers[0].get("pattern") or {}).get("Regex") == WORD_RULE and dividers[0].get("behavior") == "Removed"
            and not any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in parts.get("added_tokens", [])))


class WordwiseEncoder:
    """Token ids by the ``tokenizers`` library, each distinct word encoded once where the tokenizer allows it.

    With tokenizers that :func:`_encodes_words_apart` accepts, the ids of a text
    are those of its words in a row, and those of ``word,`` are the ids of
    ``word`` and of the comma.  All others get whole texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark runs a task on each core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        if definition not in _loaded:
            _loaded[definition] = Tokenizer.from_str(definition), {}, _encodes_words_apart(definition)
        self._tokenizer, self._known, self._apart = _loaded[definition]
        self.width = 2 if self._tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4

    def _learn(self, words: list[bytes]) -> None:
        kind = "H" if self.width == 2 else "I"
        # ASCII letters alone need no normalising but for their case, and no splitting.
        merge = self._tokenizer.model.tokenize
        self._known.update((word, array(kind, [token.id for token in merge(word.decode().lower())]).tobytes())
                           for word in words if word.isalpha())
        words = [word for word in words if not word.isalpha()]
        for start in range(0, len(words), 20_000):
            some = words[start:start + 20_000]
            encoded = self._tokenizer.encode_batch_fast([x.decode() for x in some], add_special_tokens=False)
            self._known.update((word, array(kind, found.ids).tobytes()) for word, found in zip(some, encoded))

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The packed ids of each text, little-endian; a null text is empty."""
        if not self._apart:
            kind = "H" if self.width == 2 else "I"
            found = self._tokenizer.encode_batch_fast([text or "" for text in texts], add_special_tokens=False)
            return [array(kind, x.ids).tobytes() for x in found]
        split = [(text or "").encode().split() for text in texts]
        known = self._known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        new = set().union(*split).difference(known)
        ended = [word for word in new if word[-1:] in b",." and word[-2:-1].isalpha()]
        new.difference_update(ended)
        new.update(word[:-1] for word in ended)
        self._learn([word for word in new.union((b",", b".")) if word not in known])
        known.update((word, known[word[:-1]] + known[word[-1:]]) for word in ended)
        return [b"".join(map(known.__getitem__, words)) for words in split]


def _finish(out, ids: list[int], seek: list[tuple[int, int, int]], width: int) -> None:
    index = struct.pack("<B", width) + np.array(ids, "<i8").tobytes()
    out.write(struct.pack("<II", ID_FRAME, len(index)) + index)
    table = np.array(seek, "<u4").tobytes()
    out.write(struct.pack("<II", SEEK_FRAME, len(table) + 9) + table
              + struct.pack("<IBI", len(seek), 0x80, SEEK_END))


def write_token_files(docs: DataFrame, definition: str, folder: str, end_token: int,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text, append ``end_token`` and write token files under ``folder``, a new path.

    ``definition`` is the JSON text of a tokenizer (see :class:`WordwiseEncoder`).
    Documents are sorted by id over all files; rows that repeat an id are all
    kept, in an order set by their text.  Null ids come first, a null or empty
    text is the end token alone, other columns are ignored, and an empty table
    gives an empty manifest.  Returns the manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, path, out = TaskContext.get().partitionId(), "", None
        encoder, pack = WordwiseEncoder(definition), zstandard.ZstdCompressor(level=1)
        end = np.array([end_token], f"<u{encoder.width}").tobytes()
        ids: list[int] = []
        seek: list[tuple[int, int, int]] = []
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                if out is None:
                    path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:8]}.tokens.zst"
                    system, place = locate(path)
                    out = system.open_output_stream(place, compression=None)
                ids += [NULL_ID if x is None else x for x in batch.column(0)[start:stop].to_pylist()]
                for tokens in encoder(batch.column(1)[start:stop].to_pylist()):
                    tokens += end
                    frame = pack.compress(tokens)
                    seek.append((len(frame), len(tokens), xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF))
                    out.write(frame)
        if out is not None:
            _finish(out, ids, seek, encoder.width)
            out.close()
            tokens = sum(x[1] for x in seek) // encoder.width
            yield pa.RecordBatch.from_pylist([{
                "path": path, "part": part, "first_id": ids[0], "last_id": ids[-1],
                "documents": len(ids), "tokens": tokens}], schema=pa.schema([
                    ("path", pa.string()), ("part", pa.int32()), ("first_id", pa.int64()),
                    ("last_id", pa.int64()), ("documents", pa.int64()), ("tokens", pa.int64())]))

    locate(folder)[0].create_dir(locate(folder)[1], recursive=True)
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest"))
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


class TokenFile:
    """One token file, open for reading single documents."""

    def __init__(self, path: str) -> None:
        system, place = locate(path)
        self._file = system.open_input_file(place)
        size = self._file.size()
        count, _, magic = struct.unpack("<IBI", self._file.read_at(9, size - 9))
        if magic != SEEK_END:
            raise ValueError(f"{path} is no token file")
        seek_at = size - 17 - 12 * count
        self._seek = np.frombuffer(self._file.read_at(12 * count, seek_at + 8), "<u4").reshape(-1, 3)
        self._starts = np.concatenate([[0], np.cumsum(self._seek[:, 0], dtype=np.int64)])
        index = self._file.read_at(1 + 8 * count, int(self._starts[-1]) + 8)
        self.width = index[0]
        self.ids = np.frombuffer(index, "<i8", offset=1)
        self._unpack = zstandard.ZstdDecompressor()

    def tokens_before(self) -> np.ndarray:
        """For each document, the tokens of those before it in this file."""
        return np.cumsum(self._seek[:, 1], dtype=np.int64) // self.width - self._seek[:, 1] // self.width

    def read(self, number: int) -> np.ndarray:
        """The ids of one document; fails if its checksum doesn't match."""
        packed, size, checksum = map(int, self._seek[number])
        tokens = self._unpack.decompress(self._file.read_at(packed, int(self._starts[number])), size)
        if xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF != checksum:
            raise ValueError(f"document {number} is damaged")
        return np.frombuffer(tokens, f"<u{self.width}").astype("<u4")


def read_token_files(spark: SparkSession, folder: str, wanted: list[int] | None = None) -> DataFrame:
    """Documents of the token files under ``folder``: ``(doc_id, start, n_tokens, token_ids)``.

    ``start`` counts the tokens of all documents before this one, over all
    files, and ``token_ids`` packs the ids as little-endian unsigned 32-bit
    integers.  With ``wanted``, only the frames of those document ids are
    fetched and unpacked.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    # One row per file, so the running sum over all of them is small.
    files = manifest.withColumn("before", F.sum("tokens").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
    if wanted is not None:
        files = files.where(F.exists(F.array(*[F.lit(int(x)) for x in wanted]).cast("array<long>"),
                                     lambda x: x.between(F.col("first_id"), F.col("last_id"))))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("token_ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(path)
                starts = file.tokens_before() + (before or 0)
                numbers = range(len(file.ids)) if wanted is None else np.flatnonzero(np.isin(file.ids, wanted))
                rows, held = [], 0
                for n in numbers:
                    tokens = file.read(n)
                    own = int(file.ids[n])
                    rows.append((None if own == NULL_ID else own, int(starts[n]), len(tokens), tokens.tobytes()))
                    held += len(tokens)
                    if held > IDS_AT_ONCE:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x, t) for x, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*rows), schema.types)], schema=schema)

    return (files.select("path", "before").repartition(max(1, manifest.count()))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, token_ids binary"))
