"""Batch ingest: validate received batches, append complete records, quarantine the rest.

Three outcomes exist for a record of a batch:

* the batch is rejected (bad shape, or one element cannot be typed): nothing
  of it is written and its receipt carries the reason;
* the record is complete (no null field; 0 and '' are values): it is appended
  to the target table;
* the record has a null field: it is written to quarantine as JSON, null
  fields kept, and counted as invalid.

One run handles any number of batches with one Spark write per output and
target, so small appends do not turn into many small files.  Receipts hold
one row per ``batch_id``: status, inserted and invalid counts (NULL when zero
or when the batch was rejected) and the quarantine path (NULL exactly when
invalid is NULL).
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.functions.predicates import all_present
from hirelake.functions.time import iso_timestamp
from hirelake.operators.batches import (
    OK, UNKNOWN_TARGET, add_verdict, explode_typed, final_status, gate, type_items, typed_column)
from hirelake.session import new_work_dir, stage
from hirelake.sources.batches import one_delivery_per_batch
from hirelake.tables import HIRING_TABLES, TableSpec

RECEIPT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("inserted", T.LongType()),
    T.StructField("invalid", T.LongType()),
    T.StructField("quarantine_path", T.StringType()),
])

RECORD_KEYS = ["batch_id", "target", "received_at"]


@dataclass
class IngestPlan:
    """Lazy outcome of ingesting a set of batches (nothing written yet).

    ``typed`` maps each target to its typed batches (one row per batch, with
    the element array).  ``other`` holds batches whose target is not a known
    table.
    """

    typed: dict[str, DataFrame]
    other: DataFrame
    specs: dict[str, TableSpec] = field(default_factory=lambda: HIRING_TABLES)

    def records(self, target: str) -> DataFrame:
        """Every element of the accepted batches of ``target``, with a ``complete`` flag."""
        spec = self.specs[target]
        rows = explode_typed(self.typed[target], spec, RECORD_KEYS)
        return rows.withColumn("complete", all_present(spec.columns))

    def appended(self, target: str) -> DataFrame:
        """The complete records ingest appends to ``target``."""
        return self.records(target).where("complete").select(self.specs[target].columns)

    def quarantined(self, target: str) -> DataFrame:
        """Incomplete records of accepted batches, with their batch and 0-based position."""
        cols = self.specs[target].columns
        return self.records(target).where(~F.col("complete")).select("batch_id", "position", *cols)

    def batch_counts(self) -> DataFrame:
        """One row per batch: batch_id, target, received_at, status, complete and incomplete counts."""
        parts = []
        for name, typed in self.typed.items():
            spec = self.specs[name]
            complete = F.aggregate(
                F.coalesce(F.col("_typed"), F.array()), F.lit(0).cast("bigint"),
                lambda acc, t: acc + F.when(_all_fields_present(t, spec), 1).otherwise(0))
            total = F.coalesce(F.size("_typed"), F.lit(0)).cast("bigint")
            status = final_status(typed)
            accepted = status == OK
            parts.append(typed.select(
                "batch_id", "target", "received_at", status.alias("status"),
                F.when(accepted, complete).otherwise(0).alias("complete_records"),
                F.when(accepted, total - complete).otherwise(0).alias("incomplete_records")))
        parts.append(self.other.select(
            "batch_id", "target", "received_at", F.lit(UNKNOWN_TARGET).alias("status"),
            F.lit(0).cast("bigint").alias("complete_records"),
            F.lit(0).cast("bigint").alias("incomplete_records")))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out


def _all_fields_present(t, spec: TableSpec):
    cond = F.lit(True)
    for c in spec.columns:
        cond = cond & t[c].isNotNull()
    return cond


def plan_ingest(batches: DataFrame, specs: dict[str, TableSpec] | None = None,
                max_records: int = 1000, missing: str = "reject") -> IngestPlan:
    """Gate and type batches (one delivery per ``batch_id``) without writing anything.

    ``missing="null"`` reads a missing key as NULL instead of rejecting the batch.
    """
    specs = specs or HIRING_TABLES
    gated = gate(one_delivery_per_batch(batches), max_records)
    typed = {name: type_items(gated, spec, missing) for name, spec in specs.items()}
    other = gated.where(~F.col("target").isin(*specs.keys()) | F.col("target").isNull())
    return IngestPlan(typed, other, specs)


def quarantine_file_name(target: Column, run_stamp: str, run_token: str, batch_id: Column):
    """``{target}_invalid_{yyyyMMdd-HHmmss}_{8 hex}.json`` for one batch of one run.

    The suffix is derived from the run token and the batch id, so a retried
    task writes to the same name rather than creating a second file set.
    """
    suffix = F.substring(F.sha2(F.concat_ws("/", F.lit(run_token), batch_id), 256), 1, 8)
    return F.concat(target, F.lit(f"_invalid_{run_stamp}_"), suffix, F.lit(".json"))


def receipts(counts: DataFrame, quarantine_root: str, run_stamp: str, run_token: str) -> DataFrame:
    """One receipt per batch from :meth:`IngestPlan.batch_counts`."""
    accepted = F.col("status") == OK
    inserted = F.when(accepted & (F.col("complete_records") > 0), F.col("complete_records"))
    invalid = F.when(accepted & (F.col("incomplete_records") > 0), F.col("incomplete_records"))
    name = quarantine_file_name(F.col("target"), run_stamp, run_token, F.col("batch_id"))
    path = F.when(invalid.isNotNull(),
                  F.concat(F.lit(quarantine_root.rstrip("/") + "/file="), name))
    return counts.select("batch_id", "target", "status", inserted.cast("bigint").alias("inserted"),
                         invalid.cast("bigint").alias("invalid"), path.alias("quarantine_path"))


@dataclass
class IngestResult:
    receipts: DataFrame
    appended: dict[str, DataFrame]
    quarantined: dict[str, DataFrame]


def prepare_ingest(specs: dict[str, TableSpec], batches: DataFrame, quarantine_root: str,
                   now: _dt.datetime | None = None, max_records: int = 1000,
                   missing: str = "reject") -> tuple[IngestPlan, list[DataFrame], DataFrame]:
    """What ingesting ``batches`` will write: the plan, quarantine rows by file, and receipts.

    The typed batches are staged as Parquet in the shared folder first, so
    every output is computed from one stable copy (payloads are parsed and
    typed once) and a lost executor does not re-parse payloads against a
    half-written table.
    """
    spark = batches.sparkSession
    now = now or _dt.datetime.now(_dt.timezone.utc)
    run_stamp = now.strftime("%Y%m%d-%H%M%S")
    run_token = uuid.uuid4().hex
    staging = new_work_dir(spark, "ingest-stage")
    # One pass over the requests: deduplicate, parse and type every batch for
    # its own target, and stage the result; every output below reads it.
    gated = gate(one_delivery_per_batch(batches), max_records)
    staged = stage(gated.select("batch_id", "target", "received_at", "status", "elements",
                                *[typed_column(spec, missing).alias(f"_typed_{name}")
                                  for name, spec in specs.items()]), staging)
    typed_cols = [f"_typed_{name}" for name in specs]
    typed = {name: add_verdict(staged.where(F.col("target") == name)
                               .withColumnRenamed(f"_typed_{name}", "_typed")
                               .drop(*[c for c in typed_cols if c != f"_typed_{name}"]))
             for name in specs}
    other = staged.where(~F.col("target").isin(*specs.keys()) | F.col("target").isNull())
    plan = IngestPlan(typed, other.drop(*typed_cols), specs)

    quarantine_parts = []
    for name, spec in plan.specs.items():
        file_name = quarantine_file_name(F.lit(name), run_stamp, run_token, F.col("batch_id"))
        quarantine_parts.append(quarantine_rows(plan.quarantined(name), spec, file_name))
    return plan, quarantine_parts, receipts(plan.batch_counts(), quarantine_root, run_stamp, run_token)


def quarantine_rows(records: DataFrame, spec: TableSpec, file_name: Column) -> DataFrame:
    """Incomplete records as they are written: their file, batch, position and fields, times as ISO-8601 text."""
    return records.select(file_name.alias("file"), "batch_id", "position",
                          *[iso_timestamp(c).alias(c) if spec.kind(c) == "timestamp" else F.col(c) for c in spec.columns])


def write_quarantine(parts: list[DataFrame], folder: str, unseen: bool = False) -> None:
    """Write quarantined records as JSON lines, one folder per batch, nulls kept.

    ``unseen`` says that nobody reads ``folder`` before all is written.  Then each
    task puts its own folders into place, instead of one process those of all tasks.
    """
    for part in parts:
        (part.write.mode("append").partitionBy("file")
             .option("mapreduce.fileoutputcommitter.algorithm.version", "2" if unseen else "1")
             .option("ignoreNullFields", "false").json(folder))


def read_quarantine(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Quarantined records of one table as they stand in the files: batch, position and the table's columns."""
    kinds = {c: spec.schema[c].dataType for c in spec.columns}
    written = T.StructType([T.StructField("batch_id", T.StringType()), T.StructField("position", T.LongType())] + [
        T.StructField(c, T.StringType() if spec.kind(c) == "timestamp" else kind) for c, kind in kinds.items()])
    return (spark.read.schema(written).json(folder)
            .where(F.col("_metadata.file_path").contains(f"/file={spec.name}_invalid_"))
            .select("batch_id", "position", *[F.col(c).cast(kind).alias(c) for c, kind in kinds.items()]))


def run_ingest(catalog, batches: DataFrame, quarantine_root: str,
               now: _dt.datetime | None = None, max_records: int = 1000,
               missing: str = "reject") -> IngestResult:
    """Ingest batches into ``catalog``: append, quarantine, and return receipts.

    Each target gets one append and one quarantine write (JSON lines
    partitioned by quarantine file name, nulls kept, times as ISO-8601 UTC
    text), and receipts are returned.
    """
    plan, quarantined, result_receipts = prepare_ingest(
        catalog.specs, batches, quarantine_root, now, max_records, missing)
    for name in plan.specs:
        catalog.append(name, plan.appended(name))
    write_quarantine(quarantined, quarantine_root)
    return IngestResult(result_receipts,
                        {name: plan.appended(name) for name in plan.specs},
                        {name: plan.quarantined(name) for name in plan.specs})


def upsert_by_id(stored: DataFrame, incoming: DataFrame, columns: list[str],
                 order: list[str]) -> DataFrame:
    """Merge ``incoming`` records into ``stored`` by ``id``, the latest record winning.

    The winner per incoming id is the record with the greatest ``order``
    tuple (e.g. received_at, batch_id, position), found with one partial
    aggregation of a struct maximum rather than a window over each id.  Stored
    rows whose id is null or not incoming stay as they are, repeats included;
    stored rows with an incoming id are replaced by the single winner.
    Running the merge twice gives the same table.  The winners are staged, so
    payloads behind ``incoming`` are typed once.
    """
    ranked = F.struct(*[F.col(c) for c in order], F.struct(*[F.col(c) for c in columns]).alias("_r"))
    winners = (incoming.where(F.col("id").isNotNull()).groupBy("id")
               .agg(F.max(ranked).alias("_w"))
               .select(*[F.col(f"_w._r.{c}").alias(c) for c in columns]))
    winners = stage(winners, new_work_dir(stored.sparkSession, "upsert-winners"))
    kept = stored.join(winners.select("id"), "id", "left_anti").select(*columns)
    return kept.unionByName(winners)
