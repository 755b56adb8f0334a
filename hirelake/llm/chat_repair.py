"""Find faults in conversations and the cheapest edits that put their turns in order.

A conversation is in order when its roles are an optional system turn and then
user and assistant in turns, ending with the assistant.  Turns may be kept,
deleted, given another role or inserted, each at a price.

1. Every turn becomes one symbol: its role's initial and its fault.  Sorted by
   range, even one conversation's turns spread over many tasks, which write them
   down in segments of a bounded length.
2. Segments with the same symbols are solved once.  Pairs of symbols that recur
   become rules of a grammar (Re-Pair).  Each rule has one transfer matrix: what
   it costs to get from any state of the order to any other, and by which edits,
   as a rope of the edits of its two halves.  Matrices multiply with minimum and
   sum, from the rules' bottom up.
3. A conversation's segments are joined in order, and the best path through
   their matrices gives each segment its edits.

No edits have to be compared letter by letter: two ways from one state to
different states differ before either ends, so ranks decide ties.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.words import WHITE_SPACE
from hirelake.operators.joins import small_side
from hirelake.session import new_work_dir, stage

#: Prices: another role, deletion, insertion, and what keeping a truncated turn adds.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Symbols by role (system, user, assistant, other): sound turns, truncated ones, and ones that must go.
SOUND, CUT_OFF, UNWANTED = "suao", "SUAO", "0123"
#: Turns in a segment at most.
SEGMENT = 512
#: Distinct segments up to which their solutions are sent to all executors.
SENT_SOLUTIONS = 20_000
#: How often a pair must recur to become a rule.
LEAST_USES = 16

# States of the order: nothing yet, after a system turn, after a user's, after an assistant's.
_STATES = range(4)
_AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_NEXT_ROLE = ["user", "user", "assistant", "user"]
_NEXT_STATE = [2, 2, 3, 2]
#: Insertions that lead from each state to a complete conversation.
_TO_END = [0, 2, 1, 0]


@dataclass
class Way:
    """The cheapest way between two states: its price, its edits as a rope, and its rank among ways from the same state."""

    cost: int
    edits: str | tuple
    rank: int = 0


Matrix = list[list[Way | None]]


def spelled(edits: str | tuple) -> str:
    """A rope as a string."""
    out, waiting = [], [edits]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            waiting.extend((part[1], part[0]))
    return "".join(out)


def turn_matrix(symbol: str) -> Matrix:
    """The ways through one turn, with insertions before it."""
    kind = next(k for k in (SOUND, CUT_OFF, UNWANTED) if symbol in k)
    initial, extra = SOUND[kind.index(symbol)], TRUNCATED if kind == CUT_OFF else 0
    matrix: Matrix = []
    for start in _STATES:
        ways: dict[int, tuple[int, str]] = {}
        state = start
        for inserted in range(3):
            choices = [(DELETE, "D", state)]
            if kind != UNWANTED:
                choices.append((REROLE + extra, "R", _NEXT_STATE[state]))
                if (state, initial) in _AFTER:
                    choices.append((extra, "K", _AFTER[state, initial]))
            for cost, edit, end in choices:
                way = (cost + INSERT * inserted, "I" * inserted + edit)
                ways[end] = min(ways.get(end, way), way)
            state = _NEXT_STATE[state]
        order = sorted(ways, key=lambda end: ways[end][1])
        matrix.append([Way(*ways[end], order.index(end)) if end in ways else None for end in _STATES])
    return matrix


def product(left: Matrix, right: Matrix) -> Matrix:
    """The ways through two parts, one after the other."""
    matrix: Matrix = []
    for first in left:
        row: list[Way | None] = []
        order = []
        for end in _STATES:
            best = min(((a.cost + b.cost, a.rank, b.rank, a, b) for a, second in zip(first, right)
                        if a and (b := second[end])), key=lambda way: way[:3], default=None)
            row.append(Way(best[0], (best[3].edits, best[4].edits)) if best else None)
            if best:
                order.append((best[1], best[2], end))
        for rank, (_, _, end) in enumerate(sorted(order)):
            row[end].rank = rank
        matrix.append(row)
    return matrix


def solve(segments: list[str]) -> list[Matrix]:
    """The matrix of each segment, by one grammar for all."""
    matrices: dict[int, Matrix] = {i: turn_matrix(s) for i, s in enumerate(SOUND + CUT_OFF + UNWANTED)}
    numbers = {s: i for i, s in enumerate(SOUND + CUT_OFF + UNWANTED)}
    rows = [[numbers[s] for s in segment] for segment in segments]
    while True:
        pairs = Counter(pair for row in rows for pair in zip(row, row[1:]))
        pair, uses = max(pairs.items(), key=lambda item: (item[1], item[0]), default=(None, 0))
        if uses < LEAST_USES:
            break
        rule = len(matrices)
        matrices[rule] = product(matrices[pair[0]], matrices[pair[1]])
        for i, row in enumerate(rows):
            if pair[0] in row:
                rows[i] = _with_rule(row, pair, rule)
    solved = []
    for row in rows:
        matrix = matrices[row[0]]
        for number in row[1:]:
            matrix = product(matrix, matrices[number])
        solved.append(matrix)
    return solved


def _with_rule(row: list[int], pair: tuple[int, int], rule: int) -> list[int]:
    out, i = [], 0
    while i < len(row):
        if row[i] == pair[0] and i + 1 < len(row) and row[i + 1] == pair[1]:
            out.append(rule)
            i += 2
        else:
            out.append(row[i])
            i += 1
    return out


def _fault(text: Column, copy: Column) -> Column:
    space = "".join(f"\\x{byte:02X}" for byte in WHITE_SPACE)
    return (F.when(~text.rlike(f"[^{space}]"), "blank").when(copy > 1, "duplicate")
            .when(~text.rlike(rf"[.!?][{space}]*\z"), "truncated"))


def turns_with_faults(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, copy, fault)``; a turn's first fault counts, null if it is sound.

    A turn is blank if it holds white space only, a duplicate if an earlier one
    of its conversation has the same role and text, and truncated if it doesn't
    end with a full stop, exclamation or question mark.  Null texts and roles count as empty.
    """
    turns = turns.select(turns["conv_id"], turns["turn"], F.coalesce(turns["role"], F.lit("")).alias("role"),
                         F.coalesce(turns["text"], F.lit("")).alias("text"))
    copy = F.expr("row_number() OVER (PARTITION BY conv_id, role, sha2(text, 256) ORDER BY turn)")
    return turns.withColumn("copy", copy).withColumn("fault", _fault(F.col("text"), F.col("copy")))


def _segments(faulty: DataFrame) -> DataFrame:
    """``(conv_id, place, symbols, blank, roles, texts)``: places ascend with the turns of a conversation."""
    initial = F.substring("role", 1, 1)
    kind = (F.when(F.col("fault").isin("blank", "duplicate"), F.lit(UNWANTED)).when(F.col("fault") == "truncated", F.lit(CUT_OFF))
            .otherwise(F.lit(SOUND)))
    number = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(4)
    ordered = (faulty.select("conv_id", "turn", "role", "text", "copy", F.substring(kind, number, F.lit(1)).alias("symbol"),
                             (F.col("fault") == "blank").alias("blank"))
               .repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
               .sortWithinPartitions("conv_id", "turn", "role", "text", "copy").select("conv_id", "role", "text", "symbol", "blank"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids, symbols, blank = (batch.column(c).to_pylist() for c in (0, 3, 4))
            starts = [0]
            for i in range(1, len(ids)):
                if ids[i] != ids[starts[-1]] or i - starts[-1] == SEGMENT:
                    starts.append(i)
            if not ids:
                continue
            ends = [*starts[1:], len(ids)]
            offsets = pa.array([*starts, len(ids)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(starts)), pa.array(range(place, place + len(starts)), pa.int64()),
                 pa.array(["".join(symbols[a:b]) for a, b in zip(starts, ends)], pa.string()),
                 pa.array([blank[a:b].count(True) for a, b in zip(starts, ends)], pa.int64()),
                 pa.ListArray.from_arrays(offsets, batch.column(1)), pa.ListArray.from_arrays(offsets, batch.column(2))],
                ["conv_id", "place", "symbols", "blank", "roles", "texts"])
            place += len(starts)

    return ordered.mapInArrow(cut, "conv_id long, place long, symbols string, blank long, "
                                   "roles array<string>, texts array<string>")


def _solutions(segments: DataFrame) -> DataFrame:
    """``(symbols, costs, edits)``: each distinct segment's matrix, row by row; null where there is no way."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ways = [[way for row in matrix for way in row] for matrix in solve(batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([[w and w.cost for w in row] for row in ways], pa.list_(pa.int64())),
                 pa.array([[w and spelled(w.edits) for w in row] for row in ways], pa.list_(pa.string()))],
                ["symbols", "costs", "edits"])

    return segments.select("symbols").distinct().mapInArrow(run, "symbols string, costs array<long>, edits array<string>")


class _Path:
    """The best ways through a conversation's segments so far, from its start to each state."""

    def __init__(self) -> None:
        self.costs: list[int | None] = [0, None, None, None]
        self.ranks = [0, 0, 0, 0]
        self.steps: list[tuple[int, list, list]] = []
        self.illegal, self.last = 0, ""

    def add(self, place: int, symbols: str, costs: list, edits: list) -> None:
        chosen: list[int | None] = []
        new_costs: list[int | None] = []
        keys = []
        for end in _STATES:
            best = min(((self.costs[s] + costs[4 * s + end], self.ranks[s], edits[4 * s + end], s) for s in _STATES
                        if self.costs[s] is not None and costs[4 * s + end] is not None), default=None)
            chosen.append(best and best[3])
            new_costs.append(best and best[0])
            if best:
                keys.append((best[1], best[2], end))
        for rank, (_, _, end) in enumerate(sorted(keys)):
            self.ranks[end] = rank
        self.costs = new_costs
        self.steps.append((place, chosen, edits))
        roles = self.last + "".join(SOUND[UNWANTED.index(s)] if s in UNWANTED else s.lower() for s in symbols)
        self.illegal += sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        self.last = roles[-1]

    def finish(self) -> tuple[int, str, int, list[dict]]:
        """The price, all edits, the wrong changes of role, and each segment's edits with the state they start from."""
        cost, _, state = min((self.costs[s] + INSERT * _TO_END[s], self.ranks[s], s) for s in _STATES if self.costs[s] is not None)
        tail, parts = "I" * _TO_END[state], []
        for place, chosen, edits in reversed(self.steps):
            start = chosen[state]
            parts.append({"place": place, "state": start, "edits": edits[4 * start + state] + tail})
            state, tail = start, ""
        parts.reverse()
        return cost, "".join(part["edits"] for part in parts), self.illegal, parts


_PATHS = ("conv_id long, cost long, audit string, illegal long, parts array<struct<place: long, state: int, edits: string>>")
_PART = pa.list_(pa.struct([("place", pa.int64()), ("state", pa.int32()), ("edits", pa.string())]))


def _best_paths(segments: DataFrame) -> DataFrame:
    """One row per conversation, from its segments with their solutions."""
    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "place").select(
        "conv_id", "place", "symbols", "costs", "edits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def written(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), _PART]
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                              ["conv_id", "cost", "audit", "illegal", "parts"])
        current, path = None, None
        for batch in batches:
            done = []
            for conv_id, *segment in zip(*(column.to_pylist() for column in batch.columns)):
                if path is None or conv_id != current:
                    if path:
                        done.append((current, *path.finish()))
                    current, path = conv_id, _Path()
                path.add(*segment)
            if done:
                yield written(done)
        if path:
            yield written([(current, *path.finish())])

    return ordered.mapInArrow(run, _PATHS)


def edited(edits: str, state: int, roles: list[str], texts: list[str]) -> Iterator[tuple[str, str]]:
    """The turns ``(role, text)`` that edits leave, when the turns before them led to ``state``."""
    at = 0
    for edit in edits:
        if edit == "I":
            yield _NEXT_ROLE[state], ""
            state = _NEXT_STATE[state]
            continue
        if edit == "R":
            yield _NEXT_ROLE[state], texts[at]
            state = _NEXT_STATE[state]
        elif edit == "K":
            yield roles[at], texts[at]
            state = _AFTER[state, roles[at][0]]
        at += 1


@dataclass
class Repair:
    """``report``: one row per conversation with its faults, the edits and their cost; ``turns``: what the edits leave.

    ``report(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)``;
    ``turns(conv_id, place, roles, texts)`` in pieces of many turns, in order of ``place``.
    """

    report: DataFrame
    turns: DataFrame


def repair_chats(turns: DataFrame) -> Repair:
    """Repair conversations given as ``turns(conv_id, turn, role, text)``; other columns are ignored.

    Turns are taken in order of ``turn``, nulls first and ties by role and text;
    repeated rows are turns of their own, and rows with a null ``conv_id`` form
    one conversation.  ``gaps`` counts the numbers missing between the first and
    last turn, and ``illegal`` the places where neighbours' roles don't follow
    each other.  ``audit`` has a letter for each edit: K keeps a turn, R gives
    it the role due, D deletes it and I inserts an empty one.  Of equally cheap
    edits, the first in the alphabet are taken.
    """
    spark = turns.sparkSession
    segments = stage(_segments(turns_with_faults(turns)), new_work_dir(spark, "chat-segments"))
    solutions = small_side(stage(_solutions(segments), new_work_dir(spark, "chat-solutions")), SENT_SOLUTIONS)
    paths = stage(_best_paths(segments.select("conv_id", "place", "symbols").join(solutions, "symbols")),
                  new_work_dir(spark, "chat-paths"))
    numbers = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")).select(
        F.col("conv_id").alias("id"), "gaps")
    faults = segments.groupBy(F.col("conv_id").alias("id")).agg(
        F.sum("blank").alias("blank"), F.sum(F.regexp_count("symbols", F.lit(f"[{UNWANTED}]")) - F.col("blank")).alias("duplicate"),
        F.sum(F.regexp_count("symbols", F.lit(f"[{CUT_OFF}]"))).cast("long").alias("truncated"))
    report = (paths.join(faults, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")
              .join(numbers, F.col("conv_id").eqNullSafe(F.col("id")))
              .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = [list(edited(*row)) for row in zip(*(batch.column(c).to_pylist() for c in range(2, 6)))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array([[turn[i] for turn in row] for row in left], pa.list_(pa.string()))
                                                     for i in (0, 1))], ["conv_id", "place", "roles", "texts"])

    edits = paths.select(F.explode("parts").alias("part")).select("part.*")
    repaired = segments.join(edits, "place").select("conv_id", "place", "edits", "state", "roles", "texts").mapInArrow(
        edit, "conv_id long, place long, roles array<string>, texts array<string>")
    return Repair(report, repaired)


def chat_digests(turns: DataFrame) -> DataFrame:
    """``(id, sha256)`` of each conversation's ``role:text`` lines, from the ``turns`` of a :class:`Repair`.

    A conversation is read piece by piece, never whole.
    """
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, lines = None, None, 0
        for batch in batches:
            done = []
            for conv_id, _, roles, texts in zip(*(column.to_pylist() for column in batch.columns)):
                if digest is None or conv_id != current:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest, lines = conv_id, hashlib.sha256(), 0
                for role, text in zip(roles, texts):
                    digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                    lines += 1
            yield _digest_rows(done)
        if digest:
            yield _digest_rows([(current, digest.hexdigest())])

    return ordered.mapInArrow(run, "id long, sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())],
                                      ["id", "sha256"])
