"""Structured Streaming over arriving batches: continuous ingest and running reports.

Received requests land as Parquet files in a folder (one row per delivery,
the fixed request schema).  Every query here reads that folder as a stream,
keeps its progress in a checkpoint folder, and can be stopped and restarted
at any time: a restart resumes after the last committed micro-batch.

* :func:`start_continuous_ingest` validates, appends, quarantines and writes
  receipts per micro-batch, exactly as one batch run would.  A ``batch_id``
  already receipted (in an earlier micro-batch, before a restart or by another
  stream) is skipped, and a micro-batch that is run again after a crash adds
  only what is still missing.
* :func:`start_department_counts`, :func:`start_hires_by_quarter` and
  :func:`start_ingest_monitor` keep running aggregates in Spark's state store
  (no watermark, so no late batch is dropped) and rewrite a small result
  table after each micro-batch.
* :func:`start_late_records` appends flagged records to an alert folder with
  the exactly-once file sink.

The running reports remove redelivered requests with streaming deduplication
on ``batch_id``; its state holds one key per request, not per record.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hirelake.catalog import HiringCatalog, replace_table
from hirelake.operators.ingest import RECEIPT_SCHEMA, IngestPlan, plan_ingest, prepare_ingest, write_quarantine
from hirelake.operators.publishing import Files
from hirelake.plans import ingest_reports, reports
from hirelake.session import configure
from hirelake.tables import HIRE_BATCHES_SCHEMA

RECEIPTS_TABLE = "ingest_receipts"


def batch_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Received requests landing in ``folder`` as a streaming DataFrame (fixed schema)."""
    reader = configure(spark).readStream.schema(HIRE_BATCHES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


# -- continuous ingest ---------------------------------------------------------------

class _Publisher:
    """Applies micro-batches so that a repeated one changes nothing.

    Everything a micro-batch will add is first written to an attempt folder,
    which one rename then declares ready.  Its files are moved into the tables
    and the quarantine folder under names made of the stream and the epoch.
    After a crash the same micro-batch comes again, finds its ready folder and
    moves whatever is still there; an attempt that never got ready is unused.
    """

    def __init__(self, catalog: HiringCatalog, quarantine_root: str, checkpoint: str) -> None:
        self.catalog, self.quarantine_root = catalog, quarantine_root.rstrip("/")
        self.epochs = f"{checkpoint.rstrip('/')}-epochs"
        self.stream = hashlib.sha256(self.epochs.encode()).hexdigest()[:12]

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        ready = self._path(f"{self.epochs}/{epoch_id}")
        files = ready.getFileSystem(self._hadoop())
        if not files.exists(ready):
            attempt = f"{self.epochs}/attempt-{epoch_id}-{uuid.uuid4().hex[:8]}"
            self.prepare(batch, epoch_id, attempt)
            if not files.rename(self._path(attempt), ready):
                raise OSError(f"cannot rename {attempt}")
        self.publish(epoch_id)

    def _hadoop(self):
        return self.catalog.spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self.catalog.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def prepare(self, batch: DataFrame, epoch_id: int, folder: str) -> None:
        """Write what the batches without a receipt add, below ``folder``."""
        fresh = batch.join(self.catalog.table(RECEIPTS_TABLE).select("batch_id"), "batch_id", "left_anti")
        plan, quarantined, receipts = prepare_ingest(self.catalog.specs, fresh, self.quarantine_root)
        for name in self.catalog.specs:
            self.catalog.conform(name, plan.appended(name)).write.parquet(f"{folder}/{name}")
        write_quarantine(quarantined, f"{folder}/quarantine", unseen=True)
        (receipts.withColumn("epoch_id", F.lit(epoch_id).cast("bigint"))
         .write.parquet(f"{folder}/{RECEIPTS_TABLE}"))

    def publish(self, epoch_id: int) -> None:
        """Move an epoch's files to where they belong; receipts go last."""
        folder = f"{self.epochs}/{epoch_id}"
        for name in self.catalog.specs:
            self._move(f"{folder}/{name}", self.catalog.location(name), f"{self.stream}-{epoch_id}-")
        self._move(f"{folder}/quarantine", self.quarantine_root, "")
        self._move(f"{folder}/{RECEIPTS_TABLE}", self.catalog.location(RECEIPTS_TABLE), f"{self.stream}-{epoch_id}-")

    def _move(self, source: str, target: str, prefix: str) -> None:
        Files(self.catalog.spark).move(source, target, prefix)


def ensure_receipts_table(catalog: HiringCatalog) -> None:
    """Create the receipts table (receipt columns plus the writing epoch) if missing."""
    if not catalog.exists(RECEIPTS_TABLE):
        schema = T.StructType([*RECEIPT_SCHEMA.fields, T.StructField("epoch_id", T.LongType())])
        (catalog.spark.createDataFrame([], schema).write.format("parquet")
         .saveAsTable(catalog.qualified(RECEIPTS_TABLE)))


def start_continuous_ingest(catalog: HiringCatalog, source: str, checkpoint: str,
                            quarantine_root: str, available_now: bool = True,
                            files_per_trigger: int | None = None) -> StreamingQuery:
    """Start ingesting batches landing in ``source`` into ``catalog``.

    Receipts go to the ``ingest_receipts`` table of the catalog, with the
    micro-batch (epoch) that wrote them.  What each micro-batch adds is kept in
    ``<checkpoint>-epochs`` until it is in place, so that folder, the tables
    and the quarantine folder must share a file system.
    """
    ensure_receipts_table(catalog)
    for name in catalog.specs:
        catalog.create_empty(name)
    if catalog.read_only:
        raise PermissionError(f"{', '.join(sorted(catalog.read_only))}: attached read-only")
    stream = batch_stream(catalog.spark, source, files_per_trigger)
    writer = (stream.writeStream.foreachBatch(_Publisher(catalog, quarantine_root, checkpoint))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def receipts(catalog: HiringCatalog) -> DataFrame:
    """The receipts written so far, one row per batch_id."""
    return catalog.table(RECEIPTS_TABLE).drop("epoch_id")


# -- running reports ----------------------------------------------------------------------

def _accepted_hires(stream: DataFrame) -> tuple[IngestPlan, DataFrame]:
    plan = plan_ingest(stream)
    return plan, plan.appended("hired_employees")


def _overwrite_table(spark: SparkSession, table: str, transform=None):
    """foreachBatch handler that replaces ``table`` with the current result, staged."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        out = transform(batch) if transform else batch
        replace_table(batch.sparkSession, table, out)
        spark.catalog.refreshTable(table)
    return handle


def start_department_counts(spark: SparkSession, source: str, checkpoint: str, table: str,
                            available_now: bool = True,
                            files_per_trigger: int | None = None) -> StreamingQuery:
    """Running ``(department_id, hires, latest_hire)`` over accepted complete hire records."""
    _, hires = _accepted_hires(batch_stream(spark, source, files_per_trigger))
    counts = (hires.groupBy("department_id")
              .agg(F.count(F.lit(1)).alias("hires"), F.max("datetime").alias("latest_hire")))
    writer = (counts.writeStream.outputMode("complete")
              .foreachBatch(_overwrite_table(spark, table))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def start_hires_by_quarter(spark: SparkSession, source: str, checkpoint: str, table: str,
                           departments: DataFrame, jobs: DataFrame, available_now: bool = True,
                           files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep Report 1 over the hires accepted from the stream, with static departments and jobs.

    Streaming aggregations cannot count distinct values, so each (department,
    job, quarter, id) match is deduplicated in state first and then counted;
    a null id is kept once and counts as 0, as in the batch report.
    """
    _, hires = _accepted_hires(batch_stream(spark, source, files_per_trigger))
    matches = reports.labelled_hires(hires, departments, jobs)
    counts = (matches.dropDuplicates(["department", "job", "quarter", "id"])
              .groupBy("department", "job", "quarter")
              .agg(F.count("id").alias("hires")))
    writer = (counts.writeStream.outputMode("complete")
              .foreachBatch(_overwrite_table(spark, table, reports.pivot_quarters))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def start_ingest_monitor(spark: SparkSession, source: str, checkpoint: str, table: str,
                         available_now: bool = True,
                         files_per_trigger: int | None = None) -> StreamingQuery:
    """Hourly ingest health per arrival hour and target, updated as (late) batches arrive."""
    plan = plan_ingest(batch_stream(spark, source, files_per_trigger))
    counts = plan.batch_counts()
    hourly = (counts.groupBy(F.window("received_at", "1 hour").start.alias("window_start"), "target")
              .agg(F.count(F.lit(1)).alias("batches"),
                   F.count_if(F.col("status") != "ok").alias("rejected"),
                   F.sum("complete_records").cast("bigint").alias("inserted"),
                   F.sum("incomplete_records").cast("bigint").alias("quarantined")))
    writer = (hourly.writeStream.outputMode("complete")
              .foreachBatch(_overwrite_table(spark, table))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def start_late_records(spark: SparkSession, source: str, checkpoint: str, alerts: str,
                       days: int = 30, available_now: bool = True,
                       files_per_trigger: int | None = None) -> StreamingQuery:
    """Append hire records arriving more than ``days`` days late to the ``alerts`` folder."""
    plan = plan_ingest(batch_stream(spark, source, files_per_trigger))
    late = ingest_reports.late_records(plan, days)
    writer = (late.writeStream.format("parquet").outputMode("append")
              .option("path", alerts).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()
