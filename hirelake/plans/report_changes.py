"""Which figures of Report 1 each ingest run changed.

Runs only add rows, so a hire counts in a cell of the report from the first run
after which the hire and both labels are there.  That moment is found for each
id once; the report itself is never computed again for each run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.time import quarter_of
from hirelake.operators.ingest import plan_ingest
from hirelake.operators.joins import small_side
from hirelake.operators.run_history import assign_runs
from hirelake.session import new_work_dir, stage
from hirelake.tables import HIRING_TABLES

#: Stands for the time before all runs.
_EVER = _dt.datetime(1, 1, 1, tzinfo=_dt.timezone.utc)


def _with_time(name: str, stored: DataFrame, batches: DataFrame, taken: DataFrame) -> DataFrame:
    """The rows of a table and those that runs added to it, each with the time of its run as ``since``."""
    spec = HIRING_TABLES[name]
    due = batches.where(F.col("target") == name).join(taken.select("batch_id"), "batch_id", "left_semi")
    added = plan_ingest(due, {name: spec}).records(name).where("complete").join(taken, "batch_id")
    return (stored.select(*spec.columns, F.lit(_EVER).alias("since"))
            .unionByName(added.select(*spec.columns, F.col("run_time").alias("since"))))


def _first(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.min("since").alias("since"))


def report_changes(tables: dict[str, DataFrame], batches: DataFrame, runs: DataFrame, job_key: str = "department_id") -> DataFrame:
    """``(run_id, run_time, department, job, quarter, before, after)``, a row for each figure that a run changed.

    ``tables`` holds the hiring tables as they stood before all ``runs(run_id,
    started_at, finished_at)``; each finished run adds what ingest takes from its
    ``batches``.  ``before`` is null where the report had no such figure, and a
    figure is 0 where only hires without an id match.  ``job_key`` is the column
    that the job label is matched on, as in the report.
    """
    spark = batches.sparkSession
    taken = small_side(stage(assign_runs(batches.select("batch_id", "received_at").dropDuplicates(["batch_id"]), runs),
                             new_work_dir(spark, "run-batches")))
    hires, departments, jobs = (_with_time(n, tables[n], batches, taken) for n in ("hired_employees", "departments", "jobs"))
    keys = sorted({"department_id", job_key})
    hires = _first(hires.where(" and ".join(f"{c} is not null" for c in ("datetime", *keys)))
                   .select("id", *keys, quarter_of("datetime").alias("quarter"), "since"), "id", *keys, "quarter")

    def labels(rows: DataFrame, label: str, key: str) -> DataFrame:
        known = _first(rows.where(F.col("id").isNotNull() & F.col(label).isNotNull()), "id", label)
        return known.select(F.col("id").alias(key), label, F.col("since").alias(f"{label}_since"))

    # Labels are numbered, so that the many rows of hires carry no text.
    def numbered(rows: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
        rows = stage(rows, new_work_dir(spark, f"{label}-labels"))
        numbers = stage(rows.select(label).distinct().withColumn(f"{label}_no", F.monotonically_increasing_id()),
                        new_work_dir(spark, f"{label}-numbers"))
        return rows.join(numbers, label).drop(label), numbers

    departments, department_names = numbered(labels(departments, "department", "department_id"), "department")
    jobs, job_names = numbered(labels(jobs, "job", job_key), "job")
    matched = hires.join(small_side(departments), "department_id").join(small_side(jobs), job_key)
    cell = ["department_no", "job_no", "quarter"]
    counted = _first(matched.withColumn("since", F.greatest("since", "department_since", "job_since")), *cell, "id")
    steps = counted.groupBy(*cell, "since").agg(F.count("id").alias("new"))
    # One row for each cell and run.
    so_far = Window.partitionBy(*cell).orderBy("since")
    figures = steps.withColumn("after", F.sum("new").over(so_far)).withColumn("before", F.lag("after").over(so_far))
    changed = figures.where((F.col("since") > F.lit(_EVER)) & (F.col("before").isNull() | (F.col("new") > 0)))
    run_ids = small_side(taken.select("run_id", F.col("run_time").alias("since")).distinct())
    return (changed.join(run_ids, "since").join(small_side(department_names), "department_no").join(small_side(job_names), "job_no")
            .select("run_id", F.col("since").alias("run_time"), "department", "job", "quarter", "before", "after"))
