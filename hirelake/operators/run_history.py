"""Scheduled ingest runs over received batches, with a lasting history of all their receipts.

A run takes the batches that had arrived by its start and that no earlier run
took.  A run that crashed took none, so each batch belongs to the first finished
run that started when the batch arrived or later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.catalog import HiringCatalog
from hirelake.operators.ingest import prepare_ingest, write_quarantine
from hirelake.operators.joins import small_side
from hirelake.operators.publishing import Publisher, ensure_table, not_in_table
from hirelake.session import new_work_dir, stage
from hirelake.sources.batches import one_delivery_per_batch

HISTORY = "ingest_history"
HISTORY_SCHEMA = ("run_id long, run_time timestamp, batch_id string, target string, status string, "
                  "inserted long, invalid long, quarantine_path string")


def assign_runs(arrivals: DataFrame, runs: DataFrame) -> DataFrame:
    """``(batch_id, run_id, run_time)`` for ``arrivals(batch_id, received_at)`` that a finished run took.

    Runs become spans of time that end with their start and begin after that of
    the finished run before.  Spans and arrivals meet by day, so no arrival is
    compared with all runs.  Of runs started at the same instant, the smallest id takes all.
    """
    first = arrivals.agg(F.min("received_at")).head()[0]
    finished = (runs.where(F.col("finished_at").isNotNull()).groupBy("started_at").agg(F.min("run_id").alias("run_id")))
    # One row for each run: few enough to be put in order by one task.
    spans = finished.withColumn("after", F.lag("started_at").over(Window.orderBy("started_at")))
    begin = F.greatest(F.coalesce("after", F.lit(first)), F.lit(first)).cast("date")
    by_day = (spans.where(F.col("started_at") >= F.lit(first))
              .withColumn("day", F.explode(F.sequence(begin, F.col("started_at").cast("date")))))
    return (arrivals.withColumn("day", F.col("received_at").cast("date")).join(small_side(by_day), "day")
            .where((F.col("received_at") <= F.col("started_at")) & (F.col("after").isNull() | (F.col("received_at") > F.col("after"))))
            .select("batch_id", "run_id", F.col("started_at").alias("run_time")))


def record_runs(catalog: HiringCatalog, runs: DataFrame, batches: DataFrame, quarantine_root: str, pending: str) -> DataFrame:
    """Ingest what finished ``runs(run_id, started_at, finished_at)`` take of ``batches``; return the whole history.

    Batches that are in the history already are left alone, so repeating runs
    adds nothing and receipts never change.  Appended rows, quarantine files and
    receipts appear together or, after a crash, on the next call.
    """
    ensure_table(catalog, HISTORY, HISTORY_SCHEMA)
    for name in catalog.specs:
        catalog.create_empty(name)
    publisher = Publisher(catalog, pending, [*catalog.specs, HISTORY], {"quarantine": quarantine_root})
    publisher.settle()
    # Payloads stay out of the search for runs.
    arrivals = batches.select("batch_id", "received_at").dropDuplicates(["batch_id"])
    taken = stage(assign_runs(not_in_table(arrivals, catalog, HISTORY, "batch_id"), runs), new_work_dir(catalog.spark, "run-batches"))
    if taken.head(1):
        def prepare(folder: str) -> None:
            due = one_delivery_per_batch(batches.join(small_side(taken.select("batch_id")), "batch_id", "left_semi"))
            plan, quarantined, receipts = prepare_ingest(catalog.specs, due, quarantine_root)
            for name in catalog.specs:
                catalog.conform(name, plan.appended(name)).write.parquet(f"{folder}/{name}")
            write_quarantine(quarantined, f"{folder}/quarantine", unseen=True)
            (receipts.join(taken, "batch_id").select("run_id", "run_time", "batch_id", "target", "status", "inserted",
                                                     "invalid", "quarantine_path").write.parquet(f"{folder}/{HISTORY}"))
        publisher.publish(prepare)
    return catalog.table(HISTORY)
