"""Training rows for the text classifiers: which rows may teach, and bounded samples of them."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of text from which on a class gets no further examples: whole texts are taken until this much is reached.
TEXT_BYTES = 48_000_000


def is_held_out(doc_id: F.Column) -> F.Column:
    """True for the quarter of documents, by a checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def sample_by_class(docs: DataFrame, examples: DataFrame, per_class: int, text_bytes: int = TEXT_BYTES) -> pa.Table:
    """Texts of at most ``per_class`` examples of each class, chosen by a hash of the id.

    ``examples`` holds ``(doc_id, label)``; rows with a null and held-out ids
    are left out, and an id with several labels counts under the smallest.  Whole
    texts of any length are taken, until those of a class reach ``text_bytes``.
    Returns ``(doc_id, label, weight, text)``, in order of id.  ``weight`` is the
    number of examples that a chosen one stands for: a bounded class is a
    smaller share of the sample than of the examples, and weights undo that.
    """
    known = (examples.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~is_held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min("label").alias("label")))
    sizes = known.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    # Ids with a low hash, half as many again as are needed, so that few rows are put in order.
    place = F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5
    in_order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (known.join(F.broadcast(sizes), "label").where(place * F.col("n") <= 1.5 * per_class + 50)
              .withColumn("place", F.row_number().over(in_order)).where(F.col("place") <= per_class))
    # At most per_class rows for each class are broadcast.
    texts = (docs.select(docs["doc_id"], docs["text"]).where(F.col("text").isNotNull())
             .join(F.broadcast(chosen.select("doc_id", "label", "n")), "doc_id"))
    before = F.sum(F.octet_length("text").cast("long")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    sample = (texts.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < text_bytes)
              .select("doc_id", "label", "n", "text").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")]))
    used = {row["label"]: row["doc_id_count_distinct"] for row in sample.group_by("label").aggregate(
        [("doc_id", "count_distinct")]).to_pylist()}
    weights = [n / used[label] for label, n in zip(sample["label"].to_pylist(), sample["n"].to_pylist())]
    return sample.set_column(2, "weight", pa.array(weights, pa.float64()))
