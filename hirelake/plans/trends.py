"""Hiring trends per department and job: yearly, quarterly and monthly counts, ranks and shares.

Every report aggregates the fact table first (a partial, map-side aggregation
before one shuffle on the group keys), so a department holding a large share
of the rows costs no more than any other.  Windows run only over the
aggregated rows, one per (department, period), which are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from hirelake.functions.time import quarter_of, year_of


def _dated(hires: DataFrame, key: str) -> DataFrame:
    return hires.where(F.col(key).isNotNull() & F.col("datetime").isNotNull())


def hires_by_year(hires: DataFrame, key: str = "department_id") -> DataFrame:
    """``(key, year, hires, employees)``: rows and distinct non-null ids per key and UTC year."""
    return (_dated(hires, key)
            .groupBy(key, year_of("datetime").alias("year"))
            .agg(F.count(F.lit(1)).alias("hires"), F.count_distinct("id").alias("employees")))


def hires_by_department_month(hires: DataFrame) -> DataFrame:
    """``(department_id, month, hires)``: month is the first day of the UTC calendar month."""
    month = F.trunc(F.to_date("datetime"), "month").alias("month")
    return (_dated(hires, "department_id").groupBy("department_id", month)
            .agg(F.count(F.lit(1)).alias("hires")))


def department_share_by_year(hires: DataFrame) -> DataFrame:
    """``(department_id, year, hires, share)``: a department's share of the year's dated rows."""
    counts = (_dated(hires, "department_id")
              .groupBy("department_id", year_of("datetime").alias("year"))
              .agg(F.count(F.lit(1)).alias("hires")))
    per_year = Window.partitionBy("year")
    return counts.withColumn("share", F.col("hires") / F.sum("hires").over(per_year))


def top_jobs_per_department(hires: DataFrame, k: int = 3) -> DataFrame:
    """``(department_id, rank, job_id, hires)``: the ``k`` most hired jobs of each department.

    Ordered by hire rows, highest first, ties broken by the smaller job id.
    """
    counts = (hires.where(F.col("department_id").isNotNull() & F.col("job_id").isNotNull())
              .groupBy("department_id", "job_id").agg(F.count(F.lit(1)).alias("hires")))
    order = Window.partitionBy("department_id").orderBy(F.desc("hires"), F.asc("job_id"))
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("department_id", "rank", "job_id", "hires")


def department_rank_by_year(hires: DataFrame) -> DataFrame:
    """``(year, department_id, hires, rank)``: rank 1 is the most hires; ties share a rank."""
    counts = (_dated(hires, "department_id")
              .groupBy(year_of("datetime").alias("year"), "department_id")
              .agg(F.count(F.lit(1)).alias("hires")))
    order = Window.partitionBy("year").orderBy(F.desc("hires"))
    return counts.withColumn("rank", F.rank().over(order).cast("int"))


def cumulative_hires_by_quarter(hires: DataFrame) -> DataFrame:
    """``(department_id, year, quarter, hires, cumulative_hires)`` with a running total per department."""
    counts = (_dated(hires, "department_id")
              .groupBy("department_id", year_of("datetime").alias("year"),
                       quarter_of("datetime").alias("quarter"))
              .agg(F.count(F.lit(1)).alias("hires")))
    running = (Window.partitionBy("department_id").orderBy("year", "quarter")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.withColumn("cumulative_hires", F.sum("hires").over(running).cast("bigint"))


def year_over_year_department_change(hires: DataFrame) -> DataFrame:
    """``(department_id, year, hires, prior_hires, change)`` against the previous calendar year.

    ``prior_hires`` is 0 when the department had no rows in the year before,
    including when that year is skipped in its history.
    """
    counts = (_dated(hires, "department_id")
              .groupBy("department_id", year_of("datetime").alias("year"))
              .agg(F.count(F.lit(1)).alias("hires")))
    order = Window.partitionBy("department_id").orderBy("year")
    prev_year = F.lag("year").over(order)
    prev_hires = F.lag("hires").over(order)
    prior = F.when(prev_year == F.col("year") - 1, prev_hires).otherwise(F.lit(0)).cast("bigint")
    return (counts.withColumn("prior_hires", prior)
                  .withColumn("change", (F.col("hires") - F.col("prior_hires")).cast("bigint")))


def first_last_hire_by_department(hires: DataFrame) -> DataFrame:
    """``(department_id, first_hire, last_hire, hires)`` over dated rows, to the microsecond."""
    return (_dated(hires, "department_id").groupBy("department_id")
            .agg(F.min("datetime").alias("first_hire"), F.max("datetime").alias("last_hire"),
                 F.count(F.lit(1)).alias("hires")))


def department_job_matrix(hires: DataFrame) -> DataFrame:
    """``(department_id, job_id, hires, employees)`` for every pair that occurs, any time."""
    return (hires.where(F.col("department_id").isNotNull() & F.col("job_id").isNotNull())
            .groupBy("department_id", "job_id")
            .agg(F.count(F.lit(1)).alias("hires"), F.count_distinct("id").alias("employees")))


# Check SQL (DuckDB dialect) for the trend reports, over views named after the
# tables.  Tests compare the DataFrame reports with them.
_YEAR = "CAST(year(timezone('UTC', datetime)) AS INTEGER)"

HIRES_BY_YEAR_SQL = f"""
SELECT {{key}}, {_YEAR} AS year, count(*) AS hires, count(DISTINCT id) AS employees
FROM hired_employees WHERE {{key}} IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2
"""

HIRES_BY_DEPARTMENT_MONTH_SQL = """
SELECT department_id, CAST(date_trunc('month', timezone('UTC', datetime)) AS DATE) AS month,
       count(*) AS hires
FROM hired_employees WHERE department_id IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2
"""

DEPARTMENT_SHARE_BY_YEAR_SQL = f"""
WITH c AS (SELECT department_id, {_YEAR} AS year, count(*) AS hires FROM hired_employees
           WHERE department_id IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2)
SELECT department_id, year, hires, hires / sum(hires) OVER (PARTITION BY year) AS share FROM c
"""

TOP_JOBS_PER_DEPARTMENT_SQL = """
WITH c AS (SELECT department_id, job_id, count(*) AS hires FROM hired_employees
           WHERE department_id IS NOT NULL AND job_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY department_id ORDER BY hires DESC, job_id)
                AS INTEGER) AS rank FROM c)
SELECT department_id, rank, job_id, hires FROM r WHERE rank <= 3
"""

DEPARTMENT_RANK_BY_YEAR_SQL = f"""
WITH c AS (SELECT {_YEAR} AS year, department_id, count(*) AS hires FROM hired_employees
           WHERE department_id IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2)
SELECT year, department_id, hires,
       CAST(rank() OVER (PARTITION BY year ORDER BY hires DESC) AS INTEGER) AS rank FROM c
"""

CUMULATIVE_HIRES_BY_QUARTER_SQL = f"""
WITH c AS (SELECT department_id, {_YEAR} AS year,
                  CAST(quarter(timezone('UTC', datetime)) AS INTEGER) AS quarter, count(*) AS hires
           FROM hired_employees WHERE department_id IS NOT NULL AND datetime IS NOT NULL
           GROUP BY 1, 2, 3)
SELECT department_id, year, quarter, hires,
       CAST(sum(hires) OVER (PARTITION BY department_id ORDER BY year, quarter) AS BIGINT)
         AS cumulative_hires
FROM c
"""

YEAR_OVER_YEAR_DEPARTMENT_CHANGE_SQL = f"""
WITH c AS (SELECT department_id, {_YEAR} AS year, count(*) AS hires FROM hired_employees
           WHERE department_id IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2)
SELECT c.department_id, c.year, c.hires, coalesce(p.hires, 0) AS prior_hires,
       c.hires - coalesce(p.hires, 0) AS change
FROM c LEFT JOIN c p ON p.department_id = c.department_id AND p.year = c.year - 1
"""

FIRST_LAST_HIRE_BY_DEPARTMENT_SQL = """
SELECT department_id, min(datetime) AS first_hire, max(datetime) AS last_hire, count(*) AS hires
FROM hired_employees WHERE department_id IS NOT NULL AND datetime IS NOT NULL GROUP BY 1
"""

DEPARTMENT_JOB_MATRIX_SQL = """
SELECT department_id, job_id, count(*) AS hires, count(DISTINCT id) AS employees
FROM hired_employees WHERE department_id IS NOT NULL AND job_id IS NOT NULL GROUP BY 1, 2
"""
