"""Received ingest requests (JSON bodies) as a DataFrame.

A request is one row ``(batch_id, target, received_at, payload)``.  Rows that
repeat a ``batch_id`` are redeliveries of the same request, so every job keeps
one delivery per ``batch_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.tables import HIRE_BATCHES_SCHEMA


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read received requests stored as Parquet, with the fixed request schema."""
    df = spark.read.schema(HIRE_BATCHES_SCHEMA).parquet(path)
    return df.select([F.col(f.name).cast(f.dataType) for f in HIRE_BATCHES_SCHEMA.fields])


def read_request_files(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Read raw JSON request bodies dropped as files, one file per request.

    The file path is the ``batch_id`` and the file's modification time is its
    arrival time.  Useful when requests are landed in object storage instead of
    a table.
    """
    df = spark.read.text(path, wholetext=True)
    return df.select(
        F.col("_metadata.file_path").alias("batch_id"),
        F.lit(target).alias("target"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("payload"),
    )


def spread(batches: DataFrame) -> DataFrame:
    """``batches`` dealt by ``batch_id`` over at least as many partitions as the cluster has cores.

    Batches are few but large, and parsing and typing them is CPU-bound.  A file
    of them is read by a task or two, which would otherwise do all that work.
    """
    spark = batches.sparkSession
    parts = max(spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    return batches.repartition(parts, "batch_id")


def one_delivery_per_batch(batches: DataFrame) -> DataFrame:
    """Keep one row per ``batch_id``; redelivered copies are identical rows.

    The rows are dealt by :func:`spread` (into an explicit count of partitions,
    which adaptive execution does not coalesce into a handful of large ones).
    The deduplication reuses that partitioning, and so do later per-batch steps.
    """
    if batches.isStreaming:
        return batches.dropDuplicates(["batch_id"])
    return spread(batches).dropDuplicates(["batch_id"])
