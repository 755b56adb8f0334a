"""Which label each department and job id carried when, from the records that ingest accepted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators.ingest import IngestPlan

LABELS = {"departments": "department", "jobs": "job"}


def label_periods(changes: DataFrame) -> DataFrame:
    """Periods ``(target, id, label, valid_from, valid_to)`` from ``changes(target, id, label, received_at, batch_id, position)``.

    Of changes of one id at the same instant the last counts, by batch id and
    position.  Equal labels that follow each other are one period; a label that
    comes back later opens another.  ``valid_to`` is when the next period begins,
    null for the current one, so periods leave no gaps and never overlap.
    """
    last = (changes.groupBy("target", "id", "received_at")
            .agg(F.max_by("label", F.struct("batch_id", "position")).alias("label")))
    in_time = Window.partitionBy("target", "id").orderBy("received_at")
    before = F.lag("label").over(in_time)
    starts = last.withColumn("new", before.isNull() | (before != F.col("label"))).where("new")
    return starts.select("target", "id", "label", F.col("received_at").alias("valid_from"),
                         F.lead("received_at").over(in_time).alias("valid_to"))


def dimension_label_history(plan: IngestPlan) -> DataFrame:
    """The label periods of all department and job ids in the accepted batches."""
    parts = [plan.records(target).where("complete").select(
        F.lit(target).alias("target"), "id", F.col(label).alias("label"), "received_at", "batch_id", "position")
        for target, label in LABELS.items()]
    return label_periods(parts[0].unionByName(parts[1]))
