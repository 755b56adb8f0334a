"""Benchmark passages inside training texts, by a positional inverted index.

The terms of the index are pairs of neighbouring words, so that a list is
short even where each word is common.  Only pairs that the benchmark holds are
posted.  For each benchmark window the lists are intersected from its rarest
pair, with positions shifted by the pair's place in the window.

Everything here is made of Spark's built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators.joins import small_side
from hirelake.session import new_work_dir, stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What lies between words: all of ASCII but digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words in a window of a benchmark item.
WINDOW_WORDS = 10

_DOCUMENT = ["doc_id", "text_hash"]


def words_of(text: F.Column) -> F.Column:
    """The words of a text, with only A-Z lower-cased; null has none."""
    # lower() is much faster than translate() and does the same to plain ASCII.
    folded = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(F.coalesce(folded, F.lit("")), BETWEEN_WORDS), "")


@dataclass
class BenchmarkWindows:
    """``terms(window, size, offset, term)`` and ``items(window, item_id)``; ``singles``: some window has one word."""

    terms: DataFrame
    items: DataFrame
    singles: bool


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> BenchmarkWindows:
    """Every run of ``size`` words of each item; an item of fewer words is one window.

    Items without words have no window.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))
    runs = (benchmark.select("item_id", words_of(F.col("text")).alias("words"))
            .where(F.size("words") > 0)
            .select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.slice("words", F.col("start") + 1, F.lit(size)).alias("words"))
            .withColumn("window", F.xxhash64("words")))
    runs = stage(runs, new_work_dir(benchmark.sparkSession, "benchmark-windows"))
    terms = runs.dropDuplicates(["window"]).select(
        "window", F.size("words").alias("size"), "words",
        F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - 2, F.lit(0)))).alias("offset"))
    term = F.xxhash64(F.get("words", F.col("offset")), F.get("words", F.col("offset") + 1))
    return BenchmarkWindows(terms.select("window", "size", "offset", term.alias("term")),
                            runs.select("window", "item_id").distinct(), bool(runs.where(F.size("words") == 1).head(1)))


def post_terms(docs: DataFrame, windows: BenchmarkWindows) -> DataFrame:
    """The index, written to the shared folder: ``(doc_id, text_hash, position, term)`` for the benchmark's terms."""
    vocabulary = small_side(windows.terms.select("term").distinct())
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    each = words.select(*_DOCUMENT, "words", F.posexplode("words").alias("position", "word"))
    after = F.get("words", F.col("position") + 1)
    postings = (each.where(after.isNotNull())
                .select(*_DOCUMENT, "position", F.xxhash64("word", after).alias("term")).join(vocabulary, "term"))
    if windows.singles:
        postings = postings.unionByName(
            each.select(*_DOCUMENT, "position", F.xxhash64("word").alias("term")).join(vocabulary, "term"))
    return stage(postings, new_work_dir(docs.sparkSession, "postings"))


def find_windows(postings: DataFrame, windows: BenchmarkWindows, least_share: float = 1.0) -> DataFrame:
    """Where windows occur: ``(doc_id, text_hash, window, start, size)``, with ``start`` counted in words.

    With ``least_share`` under 1, places where that share of the window's terms
    stand at their distance from each other match too.
    """
    frequency = postings.groupBy("term").agg(F.count(F.lit(1)).alias("postings"))
    ranked = windows.terms.join(small_side(frequency), "term", "left").select(
        "*", F.count(F.lit(1)).over(Window.partitionBy("window")).alias("terms"),
        F.row_number().over(Window.partitionBy("window").orderBy(
            F.coalesce("postings", F.lit(0)), "offset")).alias("rank"))
    needed = F.ceil(F.col("terms") * F.lit(least_share))
    # A match has all but (terms - needed) of the terms, so one of the rarest (terms - needed + 1).
    rarest = ranked.where(F.col("rank") <= F.col("terms") - needed + 1).select(
        "window", "size", "offset", "term", needed.alias("needed"))
    places = (postings.join(small_side(rarest), "term")
              .select(*_DOCUMENT, "window", "size", "needed", (F.col("position") - F.col("offset")).alias("start"))
              .where("start >= 0").distinct())
    wanted = (places.join(small_side(windows.terms.select("window", "offset", "term")), "window")
              .withColumn("position", F.col("start") + F.col("offset")))
    same = [wanted["doc_id"].eqNullSafe(postings["doc_id"]),
            *[wanted[c] == postings[c] for c in ("text_hash", "position", "term")]]
    return (wanted.join(postings.distinct(), same, "left_semi")
            .groupBy(*_DOCUMENT, "window", "start", "size", "needed").agg(F.count(F.lit(1)).alias("found"))
            .where("found >= needed").select(*_DOCUMENT, "window", "start", "size"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS,
                       least_share: float = 1.0) -> DataFrame:
    """One row per document: ``(doc_id, text_hash, n_words, n_hit, item_ids, contaminated)``.

    ``n_hit`` counts the words that lie inside an occurrence of a window of
    ``benchmark(item_id, text)``, and ``item_ids`` lists the items concerned,
    sorted as strings, but for null ids.  ``text_hash`` tells rows that repeat a ``doc_id``
    apart.  A null text has no words; other columns are ignored.
    """
    windows = benchmark_windows(benchmark, size)
    hits = stage(find_windows(post_terms(docs, windows), windows, least_share),
                 new_work_dir(docs.sparkSession, "occurrences"))
    before = F.max("end").over(Window.partitionBy(*_DOCUMENT).orderBy("start", "end")
                               .rowsBetween(Window.unboundedPreceding, -1))
    covered = (hits.select(*_DOCUMENT, "start", (F.col("start") + F.col("size")).alias("end")).distinct()
               .withColumn("new", F.col("end") - F.greatest("start", F.least("end", F.coalesce(before, "start"))))
               .groupBy(*_DOCUMENT).agg(F.sum("new").alias("n_hit")))
    items = (hits.select(*_DOCUMENT, "window").distinct().join(small_side(windows.items), "window")
             .groupBy(*_DOCUMENT).agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    found = covered.join(items, (covered["doc_id"].eqNullSafe(items["doc_id"]))
                         & (covered["text_hash"] == items["text_hash"])).select(
        covered["doc_id"].alias("hit_id"), covered["text_hash"].alias("hit_hash"), "n_hit", "item_ids")
    sizes = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return (sizes.join(found, sizes["doc_id"].eqNullSafe(found["hit_id"]) & (sizes["text_hash"] == found["hit_hash"]), "left")
            .select(*_DOCUMENT, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` that hold no window of the benchmark, with all their columns."""
    windows = benchmark_windows(benchmark, size)
    hits = small_side(stage(find_windows(post_terms(docs, windows), windows).select(
        F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash")).distinct(),
        new_work_dir(docs.sparkSession, "contaminated")))
    return docs.join(hits, docs["doc_id"].eqNullSafe(hits["hit_id"])
                     & (F.xxhash64(docs["text"]) == hits["hit_hash"]), "left_anti")
