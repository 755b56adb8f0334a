"""Estimates for very large hire tables: distinct counts, quantiles, frequent jobs and samples.

Each estimate is a mergeable sketch or a partial aggregation, so it is
computed map-side and only small per-group states are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.time import year_of

# HyperLogLog++ relative standard error; 1% keeps estimates within 5% at
# five standard errors.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000


def distinct_employees_by_department_year(hires: DataFrame) -> DataFrame:
    """``(department_id, year, employees)`` with HyperLogLog++ distinct counts of non-null ids."""
    return (hires.where(F.col("department_id").isNotNull() & F.col("datetime").isNotNull())
            .groupBy("department_id", year_of("datetime").alias("year"))
            .agg(F.approx_count_distinct("id", DISTINCT_RSD).cast("bigint").alias("employees")))


def hire_time_quantiles(hires: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(department_id, p50, p90)``: estimated median and 90th percentile hire time."""
    q = F.percentile_approx("datetime", [0.5, 0.9], accuracy)
    return (hires.where(F.col("department_id").isNotNull() & F.col("datetime").isNotNull())
            .groupBy("department_id").agg(q.alias("q"))
            .select("department_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def frequent_jobs(hires: DataFrame, share: float = 0.0175) -> DataFrame:
    """``(job_id, hires)`` for job ids holding at least ``share`` of the rows with a job id.

    Job ids are few, so an exact partial aggregation is both cheaper and more
    precise than a frequency sketch: each task sends one count per job id.
    The total is a window sum over those aggregated rows (one per job id), so
    the fact table is scanned once.
    """
    counts = (hires.where(F.col("job_id").isNotNull())
              .groupBy("job_id").agg(F.count(F.lit(1)).alias("hires")))
    total = F.sum("hires").over(Window.partitionBy())
    return (counts.withColumn("_total", total)
            .where(F.col("hires") >= F.col("_total") * F.lit(share)).drop("_total"))


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample: each row, copies counted separately, kept with probability ``fraction``.

    A hash of the seed and of the row's place in its file decides, so the same
    files and seed give the same sample however Spark splits the files.
    ``df`` must read files.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return df.where(F.pmod(place, F.lit(1 << 40)) < F.lit(int(fraction * (1 << 40))))
