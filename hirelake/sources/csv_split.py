"""One large CSV file read by many tasks, though its records may hold line breaks.

Spark divides a file at line breaks, but only quotes tell whether a line break
ends a record, and a quote may have opened far before.  So the file is read twice:

1. Each block of the file is summed up: its lines, whether its quotes come in
   pairs, and where its last record starts, once if a quote was open before it
   and once if none was.  Summaries are one row for a block; put in order, they
   tell what each block begins with.
2. With that, every task finds the record that each of its lines belongs to.
   Most lines are a record alone.  Only the lines of longer ones are gathered.

Records follow the rules of :mod:`hirelake.sources.csv_files`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.operators.joins import BROADCAST_MAX_ROWS, fits_broadcast
from hirelake.session import new_work_dir, stage
from hirelake.sources.csv_files import typed_fields
from hirelake.tables import TableSpec


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The file's lines without their line feeds, in order within each block, and their quotes."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("_metadata.file_block_start").alias("block"),
                        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"), "value")


def _runs(column: pa.Array) -> Iterator[tuple[int, int, int]]:
    """``(block, start, end)`` for each run of equal values."""
    blocks = column.to_numpy(zero_copy_only=False)
    edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield int(blocks[start]), start, end


def _summaries(lines: DataFrame) -> DataFrame:
    """``(block, lines, quotes, start_closed, start_open)``: counts, and the last line (from 0) that starts a record."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for batch in batches:
            quotes = batch.column(1).to_numpy(zero_copy_only=False)
            for block, start, end in _runs(batch.column(0)):
                row = found.setdefault(block, [0, 0, None, None])
                before = (row[1] + np.cumsum(quotes[start:end]) - quotes[start:end]) % 2
                for odd in (0, 1):
                    starts = np.flatnonzero(before == odd)
                    if len(starts):
                        row[2 + odd] = row[0] + int(starts[-1])
                row[0] += end - start
                row[1] += int(quotes[start:end].sum())
        columns = zip(*([block, *row] for block, row in found.items())) if found else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                         ["block", "lines", "quotes", "start_closed", "start_open"])

    return lines.select("block", "quotes").mapInArrow(
        run, "block long, lines long, quotes long, start_closed long, start_open long")


def _beginnings(summaries: DataFrame) -> DataFrame:
    """``(block, line, open, record)``: its first line's number, whether a quote is open there, and the record's first line."""
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = summaries.select("*", (F.coalesce(F.sum("lines").over(before), F.lit(0)) + 1).alias("line"),
                              (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2).alias("open"))
    last = F.col("line") + F.when(F.col("open") == 0, F.col("start_closed")).otherwise(F.col("start_open"))
    return placed.withColumn("last", last).select(
        "block", "line", "open", F.coalesce(F.last("last", ignorenulls=True).over(before), F.lit(0)).alias("record"))


def split_records(spark: SparkSession, path: str) -> DataFrame:
    """``(line, text, closed)`` for each record of a CSV file after its first line.

    ``line`` is the number of the line that a record starts on; every line feed
    ends a line, quoted or not.  If the file's last quote never closes, no
    record can be trusted: each line is one, and ``closed`` is false.
    """
    lines = _lines(spark, path)
    summaries = stage(_summaries(lines), new_work_dir(spark, "csv-blocks"))
    beginnings = _beginnings(summaries)
    if not fits_broadcast(beginnings):
        raise ValueError(f"{path} has over {BROADCAST_MAX_ROWS} blocks; set spark.sql.files.maxPartitionBytes higher")
    closed = summaries.agg(F.coalesce(F.sum("quotes"), F.lit(0)) % 2 == 0).head()[0]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, line, quotes_before, record = None, 0, 0, 0
        for batch in batches:
            quotes = batch.column(1).to_numpy(zero_copy_only=False)
            numbers, records = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            alone = np.zeros(len(batch), bool)
            for block, start, end in _runs(batch.column(0)):
                if block != current:
                    current = block
                    line, quotes_before, record = (batch.column(c)[start].as_py() for c in (3, 4, 5))
                some = quotes[start:end]
                after = quotes_before + np.cumsum(some)
                starts = (after - some) % 2 == 0 if closed else np.ones(end - start, bool)
                numbers[start:end] = np.arange(line, line + end - start)
                records[start:end] = np.maximum.accumulate(np.where(starts, numbers[start:end], record))
                alone[start:end] = starts & (after % 2 == 0) if closed else True
                line, quotes_before, record = line + end - start, int(after[-1]), int(records[end - 1])
            yield pa.RecordBatch.from_arrays([pa.array(records), pa.array(numbers), pa.array(alone), batch.column(2)],
                                             ["record", "line", "alone", "value"])

    # A broadcast join keeps each block's lines in order.
    placed = lines.join(F.broadcast(beginnings), "block").select("block", "quotes", "value", "line", "open", "record").mapInArrow(
        place, "record long, line long, alone boolean, value string")
    longer = (placed.where("not alone").groupBy("record").agg(F.array_sort(F.collect_list(F.struct("line", "value"))).alias("parts"))
              .select(F.col("record").alias("line"), F.array_join("parts.value", "\n").alias("value")))
    whole = placed.where("alone").select("line", "value").unionByName(longer)
    return whole.select("line", F.regexp_replace("value", r"\r\z", "").alias("text"), F.lit(closed).alias("closed")).where(
        "line > 1 and text <> ''")


def read_single_file(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """``(line, ok, <fields>)`` for each record of one CSV file, typed onto ``spec``."""
    return typed_fields(split_records(spark, path), spec, ["line"])
