"""Near-duplicate documents by inverted lists, and the groups they form.

1. Each text becomes the set of its word shingles, as 64-bit hashes.  Texts with
   the same set are one node.
2. Lists bring nodes together.  A short text stands on the lists of its rarest shingles,
   as many as it takes to meet every node that is similar enough.  A long text stands
   on the lists of its bands: many hash functions each pick one shingle of a set, and a
   band is what a few of them pick.  Similar texts agree in many bands, while a phrase
   that unrelated texts have in common hardly ever fills one.
3. Short lists give all their pairs.  On long ones, each node is compared with a few
   promising partners, and links join groups.  Nodes of different groups are
   then told apart by how they differ from what most texts of the largest group have in
   common, so a large group of near copies never yields all its pairs.
4. Outlines of a few bits rule out pairs that share little more than a list.  The full
   sets decide about all others.

Texts whose shingles fill less than four fifths of a sketch always meet.  Of longer ones, a
pair at the threshold of 0.8 is missed with a probability of less than one in a billion.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.rows import text_slices
from hirelake.llm.shared_files import list_files, locate
from hirelake.llm.words import WHITE_SPACE, byte_set, find_words, lower_ascii, mix, text_bytes
from hirelake.operators.components import connected_components
from hirelake.operators.joins import small_side
from hirelake.session import new_work_dir, stage

#: Values that a sketch retains.  Sets that fill up to the threshold of one are listed by their values, larger ones by bands.
SKETCH = 192
#: Cells in which values are counted to tell rare ones from common ones; their number doesn't grow with the corpus.
COUNT_CELLS = 1 << 21
#: Bands of a set at a threshold of 0.8, and hash functions in each: all bands of a pair differ with a probability of (1 - 0.8 ** 4) ** 40.
BANDS, BAND_WIDTH = 40, 4
#: Nodes on a list up to which all its pairs are looked at: at most half as many for each entry.
SHORT_LIST = 8
#: Rounds in which nodes on long lists are compared with a few partners each; what they leave is settled by shared changes.
ROUNDS, PARTNERS = 1, 4
#: Bits of a set's outline.  Those of two sets at the threshold differ in a share set by the angle between the sets.
OUTLINE_BITS = 128
#: Shingles up to which outlines are too coarse to rule out a pair.
COARSE = 24
#: Standard deviations by which an estimate may fall short of the threshold.
SLACK = 6

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SEPARATORS = byte_set(WHITE_SPACE)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """For each text, its distinct shingles' hashes in ascending order.

    Words are runs without white space, A-Z lower-cased.  A text of fewer
    words than a shingle has is one shingle; without words the set is empty.
    """
    data, offsets = text_bytes(texts)
    found = find_words(lower_ascii(data), offsets, _SEPARATORS)
    sums = np.zeros(max(0, len(found.hashes) - words + 1), np.uint64)
    for i in range(words):
        sums = sums * _STEP + found.hashes[i:i + len(sums)]
    rolled = mix(sums) >> np.uint64(1)
    sets = []
    for a, b in zip(found.first, found.first[1:]):
        if b - a >= words:
            sets.append(np.unique(rolled[a:b - words + 1]))
        else:
            few = found.hashes[a:b].tobytes()
            sets.append(np.frombuffer(hashlib.blake2b(few, digest_size=8).digest(), np.uint64) >> np.uint64(1)
                        if few else np.zeros(0, np.uint64))
    return sets


def lists_needed(n: int, threshold: float) -> int:
    """On how many of its values' lists a node with ``n`` shingles must stand to meet all that are similar enough.

    Of two such nodes' retained values at least some number is common to both,
    so the rarest common one is among the first that remain without the others.
    Sketches of larger sets end at different values, which takes away from what they share.
    """
    if not n:
        return 0
    # A sketch shows all of a set that is hardly larger, so chance only governs what it leaves out of the largest partner.
    unseen = max(0.0, 1 - SKETCH * threshold / n)
    retained = threshold * SKETCH - SLACK * math.sqrt(SKETCH * threshold * (1 - threshold) * unseen)
    return min(n, SKETCH) - min(math.ceil(threshold * n - 1e-9), math.floor(retained)) + 1


def outline(shingles: np.ndarray) -> np.ndarray:
    """Two words of 64 bits; each bit says which value most shingles have in that bit of their hash."""
    if not len(shingles):
        return np.zeros(2, np.int64)
    hashed = np.stack([mix(shingles), mix(shingles ^ _STEP)], axis=1)
    ones = np.unpackbits(hashed.view(np.uint8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > len(shingles)).view(np.int64)


def bands_needed(threshold: float) -> int:
    """How many bands make a pair at ``threshold`` as unlikely to be missed as :data:`BANDS` do at 0.8."""
    agree = min(threshold, 1 - 1e-9) ** BAND_WIDTH
    return max(1, math.ceil(BANDS * math.log1p(-0.8 ** BAND_WIDTH) / math.log1p(-agree) - 1e-9))


def band_keys(sets: list[np.ndarray], bands: int) -> np.ndarray:
    """One row of ``bands`` keys for each set, none of which may be empty."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    factors = mix(np.arange(1, bands * BAND_WIDTH + 1, dtype=np.uint64) * _STEP) | np.uint64(1)
    keys = np.zeros((len(sets), bands), np.uint64)
    for i, factor in enumerate(factors):
        band = i // BAND_WIDTH
        keys[:, band] = mix(keys[:, band] + np.minimum.reduceat(values * factor, starts) + np.uint64(i))
    return keys.view(np.int64)


def _signatures(docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """``(doc_id, text_hash, node, n_shingles, sketch, bands)``; each task gives a node's lists once, and null for its copies.

    Only small sets have a sketch and only large ones have bands; those in between, which may be similar to either, have both.
    """
    number, small = bands_needed(threshold), threshold * SKETCH

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for start, end in text_slices(batch.column(2)):
                sets = shingle_sets(batch.column(2).slice(start, end - start), words)
                nodes = [int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True)
                         for s in sets]
                new = {node: i for i, node in enumerate(nodes) if len(sets[i]) and node not in seen}
                seen.update(new)
                sketches: list[np.ndarray | None] = [None] * len(sets)
                bands: list[np.ndarray | None] = [None] * len(sets)
                for i in new.values():
                    if len(sets[i]) <= small:
                        sketches[i] = sets[i].view(np.int64)
                large = [i for i in new.values() if len(sets[i]) >= threshold * small - 1]
                if large:
                    for i, keys in zip(large, band_keys([sets[i] for i in large], number)):
                        bands[i] = keys
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(start, end - start) for c in (0, 1)), pa.array(nodes, pa.int64()),
                     pa.array([len(s) for s in sets], pa.int64()), pa.array(sketches, pa.list_(pa.int64())),
                     pa.array(bands, pa.list_(pa.int64()))],
                    ["doc_id", "text_hash", "node", "n_shingles", "sketch", "bands"])

    return docs.mapInArrow(run, "doc_id long, text_hash long, node long, n_shingles long, sketch array<long>, bands array<long>")


def _cell(values: np.ndarray) -> np.ndarray:
    return (mix(values) % np.uint64(COUNT_CELLS)).astype(np.int64)


def _value_counts(signatures: DataFrame) -> str:
    """A folder of the shared one with ``(cell, n)``: how often the values of each cell are retained."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_CELLS, np.int64)
        for batch in batches:
            counts += np.bincount(_cell(batch.column(0).flatten().to_numpy().view(np.uint64)), minlength=COUNT_CELLS)
        cells = np.flatnonzero(counts)
        for start in range(0, len(cells), 1 << 16):
            some = cells[start:start + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["cell", "n"])

    folder = new_work_dir(signatures.sparkSession, "value-counts")
    stage(signatures.select("sketch").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")), folder)
    return folder


def _read_counts(folder: str) -> np.ndarray:
    """What :func:`_value_counts` wrote, by cell; every task reads it for itself, so it never passes through the driver."""
    counts = np.zeros(COUNT_CELLS, np.uint32)
    for uri in list_files(folder, ".parquet"):
        system, path = locate(uri)
        with system.open_input_file(path) as file:
            part = pq.read_table(file, use_threads=False)
        counts[part["cell"].to_numpy()] = np.minimum(part["n"].to_numpy(), 0xFFFFFFFF)
    return counts


def _inverted_lists(signatures: DataFrame, threshold: float) -> DataFrame:
    """``(key, node, n, rank, members)``, with ``rank`` a value's place among the node's rarest, and 0 for a band.

    Entries are left out if no other set on their list is similar enough in size.
    """
    sketched = signatures.where("sketch is not null").select("node", "n_shingles", "sketch")
    folder = _value_counts(sketched)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = None
        for batch in batches:
            counts = _read_counts(folder) if counts is None else counts
            values = batch.column(2).flatten().to_numpy().view(np.uint64)
            common = counts[_cell(values)]
            columns, start = [], 0
            for node, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = values[start:start + n]
                rarest = own[np.lexsort((own, common[start:start + n]))[:lists_needed(n, threshold)]].view(np.int64)
                columns.append((rarest, np.full(len(rarest), node), np.full(len(rarest), n), np.arange(len(rarest))))
                start += n
            if columns:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*columns)],
                                                 ["key", "node", "n", "rank"])

    by_value = sketched.mapInArrow(run, "key long, node long, n long, rank long")
    by_band = signatures.select(F.explode("bands").alias("key"), "node", F.col("n_shingles").alias("n"), F.lit(0).cast("long").alias("rank"))
    distinct = by_value.unionByName(by_band).repartition("key").dropDuplicates(["key", "node"])
    # The next smaller and the next larger set are the closest in size.
    by_size = Window.partitionBy("key").orderBy("n")
    smaller, larger = F.lag("n").over(by_size), F.lead("n").over(by_size)
    return (distinct.withColumn("smaller", smaller).withColumn("larger", larger)
            .where((F.col("smaller") >= threshold * F.col("n") - 1e-9) | (F.col("n") >= threshold * F.col("larger") - 1e-9))
            .drop("smaller", "larger").withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("key"))))


def _similar_sizes(n: Column, m: Column, threshold: float) -> Column:
    return (m >= threshold * n - 1e-9) & (n >= threshold * m - 1e-9)


def _may_meet(one: Column, other: Column, threshold: float) -> Column:
    """Whether two entries of one list are worth a comparison on account of this list.

    A pair is left to the list of its rarest common value: from others, too few
    values follow in both nodes' order.
    """
    needed = threshold / (1 + threshold) * (one["n"] + other["n"]) - 1e-6
    return _similar_sizes(one["n"], other["n"], threshold) & (F.least(one["n"] - one["rank"], other["n"] - other["rank"]) >= needed)


def _short_list_pairs(lists: DataFrame, threshold: float) -> DataFrame:
    """All pairs ``(a, b)``, a > b, that lists of at most :data:`SHORT_LIST` nodes bring together."""
    def pairs(members: Column) -> Column:
        def with_later(one: Column, place: Column) -> Column:
            later = F.filter(F.slice(members, place + 2, SHORT_LIST), lambda other: _may_meet(one, other, threshold))
            return F.transform(later, lambda other: F.struct(F.greatest(one["node"], other["node"]).alias("a"),
                                                             F.least(one["node"], other["node"]).alias("b")))
        return F.flatten(F.transform(members, with_later))

    members = lists.where(F.col("members") <= SHORT_LIST).groupBy("key").agg(F.collect_list(F.struct("node", "n", "rank")).alias("all"))
    return members.select(F.explode(pairs(F.col("all"))).alias("pair")).select("pair.*").distinct()


def _full_sets(docs: DataFrame, signatures: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``(node, shingles, bits_1, bits_2)``: full sets and outlines of the distinct ``nodes``, each from one text that has it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch.column(1)):
                sets = shingle_sets(batch.column(1).slice(start, end - start), words)
                outlines = np.array([outline(s) for s in sets], np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                     pa.array(outlines[:, 0].copy()), pa.array(outlines[:, 1].copy())], ["node", "shingles", "bits_1", "bits_2"])

    chosen = (signatures.join(small_side(nodes), "node", "left_semi")
              .groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("own"))
              .select("node", F.col("own.doc_id").alias("own_id"), F.col("own.text_hash").alias("own_hash")))
    texts = docs.join(small_side(chosen), F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_hash") == F.col("own_hash")))
    return texts.select("node", "text").mapInArrow(run, "node long, shingles array<long>, bits_1 long, bits_2 long").dropDuplicates(["node"])


def _likely(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs that the sets' outlines don't rule out."""
    # The sets' cosine is least where both have the same size.
    share = math.acos(2 * threshold / (1 + threshold)) / math.pi
    most = OUTLINE_BITS * share + SLACK * math.sqrt(OUTLINE_BITS * share * (1 - share))
    outlines = small_side(sets.select("node", F.size("shingles").alias("n"), "bits_1", "bits_2"))
    one, other = (outlines.select([F.col(c).alias(f"{c}_{end}") for c in outlines.columns]) for end in "ab")
    differing = sum((F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in ("bits_1", "bits_2")), F.lit(0))
    return (pairs.join(one, pairs["a"] == one["node_a"]).join(other, pairs["b"] == other["node_b"])
            .where((F.least("n_a", "n_b") <= COARSE) | (differing <= most)).select("a", "b"))


def _links(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Those of the distinct ``pairs(a, b)`` whose full sets reach the threshold."""
    shingles, common = sets.select("node", "shingles"), F.size(F.array_intersect("set_a", "set_b"))
    return stage(
        shingles.toDF("a", "set_a").join(small_side(_likely(pairs, sets, threshold)), "a").join(shingles.toDF("b", "set_b"), "b")
        .where(100 * common >= round(100 * threshold) * (F.size("set_a") + F.size("set_b") - common)).select("a", "b"),
        new_work_dir(pairs.sparkSession, "links"))


def _mixed_lists(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The lists with nodes from several groups, and each node's ``component``."""
    on_list = Window.partitionBy("key")
    return (lists.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
            .withColumn("low", F.min("component").over(on_list)).withColumn("high", F.max("component").over(on_list))
            .where("low < high").drop("low", "high"))


def _partners(lists: DataFrame, tried: DataFrame, number: int, threshold: float) -> DataFrame:
    """For each node a few nodes of other groups, not tried before, that share many of its lists: ``(a, b)`` with a > b.

    Each list proposes one node to all others: one that stands on many lists, as
    texts do that have few changes of their own.  Lists and rounds prefer different ones.
    """
    standing = lists.groupBy("node").agg(F.count(F.lit(1)).alias("standing"))
    luck = 1 - F.pmod(F.xxhash64("node", "key", F.lit(number)), F.lit(1000)) / 1000 * 0.3
    proposed = (lists.join(standing, "node").withColumn("score", luck * F.col("standing"))
                .withColumn("hub", F.max(F.struct("score", "node", "component", "n")).over(Window.partitionBy("key")))
                .where((F.col("component") != F.col("hub.component")) & _similar_sizes(F.col("n"), F.col("hub.n"), threshold))
                .select("node", F.col("hub.node").alias("other")))
    counted = (proposed.groupBy("node", "other").agg(F.count(F.lit(1)).alias("shared"))
               .withColumn("a", F.greatest("node", "other")).withColumn("b", F.least("node", "other"))
               .join(tried, ["a", "b"], "left_anti"))
    best = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("shared"), "other"))
    return counted.withColumn("place", best).where(F.col("place") <= PARTNERS).select("a", "b").distinct()


def _families(lists: DataFrame) -> DataFrame:
    """``(family, node, component)``: the nodes that share a list, under the name of the largest group that any of them meets.

    So lists on which that group itself doesn't stand, but only texts around it, make no families of their own.
    """
    sizes = lists.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    met = lists.select("key", "node", "component").join(sizes, "component").select("key", "node", F.struct("size", "component").alias("top"))
    for end in ("key", "node", "key"):
        tops = met.groupBy(end).agg(F.max("top").alias("top"))
        met = met.drop("top").join(tops, end)
    return (lists.join(tops.select("key", F.col("top.component").alias("family")), "key")
            .select("family", "node", "component").distinct())


def _changes(families: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``(family, node, component, changes, excess)``: how each node differs from the centre of its family.

    The centre holds the shingles that most nodes of the family's own group have.  ``changes``
    are those that only the node or only the centre has.  Two nodes are similar enough
    if the changes they share are at least half the sum of their ``excess``.
    """
    with_sets = families.join(sets.select("node", "shingles"), "node")
    own = with_sets.where("component = family")
    sizes = own.groupBy("family").agg(F.count(F.lit(1)).alias("members"))
    centres = (own.select("family", F.explode("shingles").alias("value")).groupBy("family", "value").agg(F.count(F.lit(1)).alias("holders"))
               .join(sizes, "family").where("2 * holders > members").groupBy("family").agg(F.collect_list("value").alias("centre")))
    centre = F.coalesce("centre", F.array().cast("array<long>"))
    changes = F.concat(F.array_except("shingles", centre), F.array_except(centre, "shingles"))
    # Sets at the threshold differ in this share of the sum of their sizes.
    share = (1 - threshold) / (1 + threshold)
    return (with_sets.join(centres, "family", "left").select("family", "node", "component", changes.alias("changes"), F.size("shingles").alias("n"))
            .select("family", "node", "component", "changes", (F.size("changes") - share * F.col("n")).alias("excess")))


def _remaining_pairs(changes: DataFrame) -> DataFrame:
    """Pairs ``(a, b)``, a > b, that link all groups of a family which have similar nodes.

    The node closest to the centre is similar to every node that isn't too far from it:
    one pair for each.  Others are only similar to nodes with which they share changes,
    and are paired on the rarest of these.  So neither the size of a group nor
    what all its texts have in common makes pairs.
    """
    nearest = changes.groupBy("family").agg(
        F.min(F.struct("excess", "node", "component")).alias("hub"), F.min(F.when(F.col("component") == F.col("family"), F.col("excess"))).alias("own"))
    near = F.col("excess") + F.col("hub.excess") <= 1e-6
    joined = F.when(F.col("own") + F.col("hub.excess") <= 1e-6, F.col("family")).otherwise(F.col("hub.component"))
    placed = changes.join(nearest, "family").withColumn("near", near).withColumn("group", F.when(near, joined).otherwise(F.col("component")))
    to_hub = placed.where("near and component <> hub.component").select(F.col("node").alias("x"), F.col("hub.node").alias("y"))

    several = placed.groupBy("family").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("family")
    # Changes that no other node has come first in the order of rarity, so what is left after them can be counted without them.
    shared = (changes.join(several, "family").select("family", "node", F.explode("changes").alias("value"))
              .withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("family", "value"))).where("holders > 1"))
    commonest = Window.partitionBy("family", "node").orderBy(F.desc("holders"), F.desc("value"))
    # Of two nodes in different groups by now, one at least is far from the centre: its excess is more than the hub falls short.
    partner = F.when(F.col("near"), -F.col("least")).otherwise(F.col("least"))
    entries = (shared.withColumn("left", F.row_number().over(commonest)).drop("holders")
               .join(placed.select("family", "node", "group", "excess", "near", F.col("hub.excess").alias("least")), ["family", "node"])
               .where(2 * F.col("left") >= F.col("excess") + partner - 1e-6).drop("least"))
    entries = stage(entries, new_work_dir(changes.sparkSession, "shared-changes"))
    far = entries.where("not near").select("family", "value", *[F.col(c).alias(f"far_{c}") for c in ("node", "group", "excess", "left")])
    enough = 2 * F.least("left", "far_left") >= F.col("excess") + F.col("far_excess") - 1e-6
    sharing = (entries.join(far, ["family", "value"]).where((F.col("group") != F.col("far_group")) & enough)
               .select("family", F.col("node").alias("x"), F.col("far_node").alias("y")).distinct())
    # One rare change in common is only a hint; all that two nodes share decide.
    one, other = (changes.select("family", F.col("node").alias(end), F.col("changes").alias(f"changes_{end}"), F.col("excess").alias(f"excess_{end}"))
                  for end in "xy")
    sharing = (sharing.join(one, ["family", "x"]).join(other, ["family", "y"])
               .where(2 * F.size(F.array_intersect("changes_x", "changes_y")) >= F.col("excess_x") + F.col("excess_y") - 1e-6).select("x", "y"))
    return to_hub.unionByName(sharing).select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct()


def find_near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row per document: ``(doc_id, text_hash, n_shingles, component_id, kept)``.

    Two documents are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``threshold`` (in whole hundredths);
    ``component_id`` is the smallest ``doc_id`` that links lead to, and ``kept``
    says that it is the document's own.  A text without words, or null, is
    linked with nothing.  A null ``doc_id`` counts as larger than all others.
    ``text_hash`` tells rows that repeat an id apart; other columns are ignored.
    """
    return _grouped(docs, words, threshold).drop("stays")


def _grouped(docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """The result of :func:`find_near_duplicates`, and ``stays``: true for one ``(doc_id, text_hash)`` of each group."""
    spark = docs.sparkSession
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash"),
                       docs["text"].alias("text"))
    signatures = stage(_signatures(docs, words, threshold), new_work_dir(spark, "signatures"))
    lists = stage(_inverted_lists(signatures, threshold), new_work_dir(spark, "inverted-lists"))
    sets = stage(_full_sets(docs, signatures, lists.select("node").distinct(), words), new_work_dir(spark, "shingle-sets"))

    tried = stage(_short_list_pairs(lists, threshold), new_work_dir(spark, "short-list-pairs"))
    links = _links(tried, sets, threshold)
    groups = connected_components(links)
    lists = lists.where(F.col("members") > SHORT_LIST).drop("members")
    for number in range(ROUNDS):
        mixed = stage(_mixed_lists(lists, groups), new_work_dir(spark, "mixed-lists"))
        pairs = stage(_partners(mixed, tried, number, threshold), new_work_dir(spark, "partners"))
        tried = tried.unionByName(pairs)
        links = links.unionByName(_links(pairs, sets, threshold))
        groups = connected_components(links)
    families = stage(_families(_mixed_lists(lists, groups)), new_work_dir(spark, "families"))
    changes = stage(_changes(families, sets, threshold), new_work_dir(spark, "changes"))
    rest = stage(_remaining_pairs(changes).join(tried, ["a", "b"], "left_anti"), new_work_dir(spark, "remaining-pairs"))
    if rest.head(1):
        groups = connected_components(links.unionByName(_links(rest, sets, threshold)))

    members = signatures.select("doc_id", "text_hash", "node", "n_shingles").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = members.where("n_shingles > 0").groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("least"),
        F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "component", F.col("least.doc_id").alias("least_id"), F.col("least.text_hash").alias("least_hash"))
    linked = members.join(least, "component", "left")
    alone = (F.col("n_shingles") == 0) | F.col("least_hash").isNull()
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("least_id"))
    first = F.col("doc_id").eqNullSafe(F.col("least_id")) & (F.col("text_hash") == F.col("least_hash"))
    return linked.select("doc_id", "text_hash", "n_shingles", component.alias("component_id"),
                         component.eqNullSafe(F.col("doc_id")).alias("kept"), (alone | first).alias("stays"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that stay, one of each group even where ids repeat or are null, with all their columns."""
    found = (_grouped(docs, words, threshold).where("n_shingles > 0")
             .groupBy(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"))
             .agg(F.first("stays").alias("stays"), F.count(F.lit(1)).alias("n")).where("not stays or n > 1"))
    found = stage(found, new_work_dir(docs.sparkSession, "near-duplicates"))

    def matching(rows: DataFrame, how: str) -> DataFrame:
        return docs.join(small_side(rows), docs["doc_id"].eqNullSafe(rows["found_id"])
                         & (F.xxhash64(docs["text"]) == rows["found_hash"]), how)

    rest, repeated = matching(found, "left_anti"), found.where("stays")
    if not repeated.head(1):
        return rest
    # Rows with the same id and text: one of them stays.
    return rest.unionByName(matching(repeated, "left_semi").dropDuplicates(["doc_id", "text"]))
