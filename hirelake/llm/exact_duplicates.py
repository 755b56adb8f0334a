"""Texts that are equal but for white space, found by sorting all texts.

Documents are range-partitioned by the leading characters of the normalised
text and a digest of the whole, by sampled splitters, and sorted; equal texts
then stand side by side and neighbours are compared in full.  Length and id
end the sort key, so the document to keep comes first, and a text with very
many copies spreads over several partitions.  Only the runs at the two ends of
each partition have to be matched with those of other partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.session import new_work_dir, stage

#: What normalising deletes: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
#: Characters of a text that take part in a splitter.
LEADING_CHARS = 64


def without_blanks(text: F.Column) -> F.Column:
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def _runs(docs: DataFrame, doc_id: str, text: str, carry: bool) -> DataFrame:
    """One row per document with the run of equal texts it belongs to within its partition."""
    plain = F.coalesce(docs[text], F.lit(""))
    squeezed = without_blanks(plain)
    document = F.struct(*[docs[c] for c in docs.columns])
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), F.length(plain).cast("long").alias("n_chars"),
                       F.sha2(squeezed, 256).alias("text_sha256"), F.left(squeezed, F.lit(LEADING_CHARS)).alias("leading"),
                       (document if carry else squeezed).alias("content"))
    order = [F.col("leading"), F.col("text_sha256"), F.col("n_chars").desc(), F.col("doc_id")]
    content = rows.schema["content"].dataType
    fields = [T.StructField("doc_id", T.LongType()), T.StructField("keep_id", T.LongType()),
              T.StructField("group_size", T.LongType()), T.StructField("kept", T.BooleanType()),
              T.StructField("text_sha256", T.StringType()), T.StructField("n_chars", T.LongType()),
              T.StructField("part", T.IntegerType()), T.StructField("at_end", T.BooleanType())]
    fields += [T.StructField("document", content)] * carry
    position = docs.columns.index(text)
    blanks = BLANKS.encode()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        ids: list[int | None] = []  # of the present run, the one to keep first
        digest = squeezed_text = chars = document = None

        def run(at_end: bool) -> pa.RecordBatch:
            n = len(ids)
            columns = [pa.array(ids, pa.int64()), pa.array([ids[0]] * n, pa.int64()), pa.array([n] * n, pa.int64()),
                       pa.array([True] + [False] * (n - 1)), pa.array([digest] * n, pa.string()),
                       pa.array([chars] * n, pa.int64()), pa.array([part] * n, pa.int32()), pa.array([at_end] * n)]
            if carry:
                columns.append(pa.concat_arrays([document, pa.nulls(n - 1, document.type)]))
            return pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

        first, waiting, held = True, [], 0
        for batch in batches:
            texts = batch.column("content").field(position) if carry else batch.column("content")
            for i, (own, n_chars, sha) in enumerate(zip(*[batch.column(c).to_pylist()
                                                         for c in ("doc_id", "n_chars", "text_sha256")])):
                text = (texts[i].as_py() or "").encode().translate(None, blanks)
                if ids and sha == digest and text == squeezed_text:
                    ids.append(own)
                    continue
                if ids:
                    waiting.append(run(first))
                    held, first = held + len(ids) + carry * len(squeezed_text) // 100, False
                if held > 20_000:
                    yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                    waiting, held = [], 0
                ids, digest, squeezed_text, chars = [own], sha, text, n_chars
                document = batch.column("content").slice(i, 1) if carry else None
        if ids:
            waiting.append(run(True))
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()

    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(find, T.StructType(fields))


def find_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          carry: bool = False) -> DataFrame:
    """One row per document: ``(doc_id, keep_id, group_size, kept, text_sha256)``.

    Texts are equal when the same characters remain after white space is
    deleted; null counts as empty.  Of equal texts, the longest original stays,
    then the one with the smallest id (null before all others); of identical
    rows one stays.  ``text_sha256`` is the digest of the normalised text.
    With ``carry``, rows that stay also hold the whole input row as
    ``document``; on the other rows it is null.
    """
    runs = stage(_runs(docs, doc_id, text, carry), new_work_dir(docs.sparkSession, "exact-duplicates"))
    # At most two runs per partition reach its ends, so this table is small.
    ends = (runs.where("at_end and kept").groupBy("text_sha256")
            .agg(F.sum("group_size").alias("total"),
                 F.min(F.struct((-F.col("n_chars")).alias("n"), "keep_id", "part")).alias("best")))
    joined = runs.join(F.broadcast(ends), "text_sha256", "left")
    return joined.select(
        "doc_id", F.when(F.col("best").isNull(), F.col("keep_id")).otherwise(F.col("best.keep_id")).alias("keep_id"),
        F.coalesce("total", "group_size").alias("group_size"),
        (F.col("kept") & (F.col("best").isNull() | (F.col("best.part") == F.col("part")))).alias("kept"),
        "text_sha256", *["document"] * carry)


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The input rows that :func:`find_exact_duplicates` keeps, with all their columns."""
    return find_exact_duplicates(docs, doc_id, text, carry=True).where("kept").select("document.*")
