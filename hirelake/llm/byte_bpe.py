"""Byte-level BPE by tree reduction: halves are encoded apart and then joined.

A text is first cut by a split pattern; no token crosses such a cut.  Within a
piece, the tokens of two neighbouring halves are joined by encoding a window
around their border anew, and widening it until its outermost tokens are the
old ones.  Tokens beyond it can then no longer change: a row of tokens is the
encoding of its bytes exactly when each neighbouring pair is the encoding of
the pair's own bytes.  So a piece of any length takes near-linear time.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.llm.rows import with_results

#: The split pattern that the published 50k byte-level vocabularies were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that are merged directly; longer pieces are halved.
LEAF_BYTES = 32
#: Encoded units that a worker remembers, between tasks too (about 200 bytes each).
REMEMBERED_UNITS = 300_000
_remembered: dict[int, dict[bytes, bytes]] = {}

# White space outside ASCII, and the ASCII separators 1C-1F, on which patterns
# for text and for bytes disagree.
_RARE_SPACE = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_UNITS = re.compile(rb"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks by token from the text of a rank file: base64 token, space, rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class TreeEncoder:
    """Encodes texts with a rank table, and decodes ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN,
                 units: dict[bytes, bytes] | None = None) -> None:
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._pieces = regex.compile(pattern).findall
        self._by_unit = pattern == SPLIT_PATTERN
        self._known = {} if units is None else units

    def _merge(self, piece: bytes) -> list[bytes]:
        """Merge the neighbours of lowest rank, leftmost first, until no pair is a token."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        rank = self._ranks.get
        scores = [rank(a + b, 1 << 60) for a, b in zip(parts, parts[1:])]
        while scores:
            best = min(scores)
            if best == 1 << 60:
                break
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = rank(parts[i - 1] + parts[i], 1 << 60)
            if i < len(scores):
                scores[i] = rank(parts[i] + parts[i + 1], 1 << 60)
        return parts

    def _merge_window(self, window: bytes) -> list[bytes]:
        """What :meth:`_merge` gives, for long windows: pairs wait in a heap by rank and place."""
        rank, end = self._ranks.get, len(window)
        stops = list(range(1, end + 1))  # the token that starts at i ends at stops[i]; 0 where none starts
        before = list(range(-1, end - 1))
        heap = [(r, i, i + 2) for i in range(end - 1) if (r := rank(window[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = stops[i]
            if not middle or middle == end or stops[middle] != stop:
                continue  # one of the two has been merged meanwhile
            stops[i], stops[middle] = stop, 0
            if stop < end:
                before[stop] = i
                if (r := rank(window[i:stops[stop]])) is not None:
                    heapq.heappush(heap, (r, i, stops[stop]))
            if i and (r := rank(window[before[i]:stop])) is not None:
                heapq.heappush(heap, (r, before[i], stop))
        return [window[i:stop] for i, stop in enumerate(stops) if stop]

    def _join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        a = b = 1
        while True:
            a, b = min(a, len(left)), min(b, len(right))
            window = self._encode_leaf(b"".join(left[len(left) - a:] + right[:b]))
            left_holds = a == len(left) or window[0] == left[-a]
            right_holds = b == len(right) or window[-1] == right[b - 1]
            if left_holds and right_holds:
                return left[:len(left) - a] + window + right[b:]
            a, b = a if left_holds else 2 * a, b if right_holds else 2 * b

    def _encode_leaf(self, piece: bytes) -> list[bytes]:
        return self._merge(piece) if len(piece) <= 4 * LEAF_BYTES else self._merge_window(piece)

    def _encode(self, piece: bytes) -> list[bytes]:
        if len(piece) <= LEAF_BYTES:
            return self._merge(piece)
        half = len(piece) // 2
        return self._join(self._encode(piece[:half]), self._encode(piece[half:]))

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        return [self._ranks[token] for token in self._encode(piece)]

    def _encode_text(self, text: str) -> bytes:
        return np.array([i for piece in self._pieces(text) for i in self.encode_piece(piece.encode())], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers.

        The split pattern always cuts before white space that follows something
        else, so what lies between two such cuts (a unit, mostly a word) is
        encoded once and remembered.
        """
        if not self._by_unit or _RARE_SPACE.search(text):
            return self._encode_text(text)
        units = _UNITS.findall(text.encode())
        known = self._known
        for unit in set(units).difference(known):
            known[unit] = self._encode_text(unit.decode())
        out = b"".join(map(known.__getitem__, units))
        if len(known) > REMEMBERED_UNITS:
            known.clear()
        return out

    def decode(self, ids: bytes) -> bytes:
        """The bytes behind packed ids."""
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _encoder(content: bytes, pattern: str) -> TreeEncoder:
    return TreeEncoder(parse_ranks(content), pattern, _remembered.setdefault(hash((content, pattern)), {}))


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Rows ``(document, result)``: every input row, and its text's ``token_ids`` and ``n_tokens``.

    ``ranks`` is the content of a rank file.  Ids are packed as little-endian
    unsigned 32-bit integers.  A null or empty text has no tokens; special
    tokens' strings are ordinary text.
    """
    fields = T.StructType([T.StructField("token_ids", T.BinaryType()), T.StructField("n_tokens", T.LongType())])

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        encoder = _encoder(ranks, pattern)

        def run(texts: pa.Array) -> list[pa.Array]:
            ids = [encoder.encode(x or "") for x in texts.to_pylist()]
            return [pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())]
        return run

    return with_results(docs, text, fields, make)


def decode_tokens(encoded: DataFrame, ranks: bytes, token_ids: str = "token_ids") -> DataFrame:
    """Rows ``(document, result)``: every input row, and the ``bytes`` that its packed ids stand for.

    No or null ids give no bytes; an id outside the rank file fails.
    """
    def make() -> Callable[[pa.Array], list[pa.Array]]:
        encoder = _encoder(ranks, SPLIT_PATTERN)
        return lambda packed: [pa.array([encoder.decode(x or b"") for x in packed.to_pylist()], pa.binary())]

    return with_results(encoded, token_ids, T.StructType([T.StructField("bytes", T.BinaryType())]), make)


def round_trip_digest(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` of every text, encoded and decoded again."""
    encoded = encode_texts(docs.select("doc_id", "text"), ranks).select("document.doc_id", "result.*")
    return decode_tokens(encoded, ranks).select(
        "document.doc_id", "document.n_tokens",
        F.sha2("document.token_ids", 256).alias("ids_sha256"),
        F.sha2("result.bytes", 256).alias("decoded_sha256"))
