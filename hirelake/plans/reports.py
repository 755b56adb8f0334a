"""Report 1 (hires per department and job, by quarter) and Report 2 (departments above the mean).

Report 1, by its established definition, matches the job label on
``department_id`` as well as the department label (``job_key="department_id"``,
the default); ``job_key="job_id"`` matches the job label on the job id.  Distinct non-null hire ids are counted per (department
label, job label, UTC quarter), all years pooled; ids of different department
ids that share a label merge.  A quarter with no kept match is NULL, a quarter
whose matches all have null ids is 0.

Report 2 counts all-time hire rows per ``department_id`` (replays, null ids and
null times included) and keeps those strictly above the mean per-department
row count of ``baseline_year`` (2021).  Departments are joined after the
aggregation, so a department id listed twice repeats its row and a null label
is kept.

Plan shape: the fact table is filtered and projected at the scan (three of
five columns; ``IS NOT NULL`` and year-range filters are pushed down), joined
by broadcast to size-checked integer codes of the dimension labels, and
aggregated with partial (map-side) aggregations, so shuffles carry integers
only; the label strings are joined back onto the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.time import in_year, quarter_label, quarter_of, year_of
from hirelake.operators.joins import small_side, small_sides

QUARTERS = (1, 2, 3, 4)


def _labels(dim: DataFrame, label: str) -> DataFrame:
    """Distinct (id, label) of a dimension's rows with neither null; '' counts as a label.

    Ingest appends a label again whenever it is sent again.  The reports count
    distinct hires, so one row says as much as all of its copies, and copies in
    both dimensions would multiply each hire.
    """
    return dim.where(F.col("id").isNotNull() & F.col(label).isNotNull()).select("id", label).distinct()


def _attach_labels(facts: DataFrame, departments: DataFrame, jobs: DataFrame,
                   job_key: str) -> DataFrame:
    """Join department and job labels onto fact rows (inner: unlabelled rows drop out)."""
    dept = _labels(departments, "department")
    job = _labels(jobs, "job")
    if job_key == "department_id":
        # Both labels hang off department_id: pair them up on the small side.
        pairs = (dept.withColumnRenamed("id", "department_id")
                 .join(job.withColumnRenamed("id", "department_id"), "department_id"))
        return facts.join(small_side(pairs), "department_id")
    return (facts.join(small_side(dept.withColumnRenamed("id", "department_id")), "department_id")
                 .join(small_side(job.withColumnRenamed("id", "job_id")), "job_id"))


def _dated_facts(hires: DataFrame, job_key: str, *extra) -> DataFrame:
    if job_key not in ("department_id", "job_id"):
        raise ValueError("job_key must be 'department_id' or 'job_id'")
    keys = sorted({"department_id", job_key})
    facts = hires.where(F.col("datetime").isNotNull())
    for key in keys:
        facts = facts.where(F.col(key).isNotNull())
    return facts.select("id", *keys, *extra, quarter_of("datetime").alias("quarter"))


def labelled_hires(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
                   job_key: str = "department_id", extra: tuple[str, ...] = ()) -> DataFrame:
    """Hire rows with their department and job labels and UTC quarter.

    Rows without a department label, job label or time drop out (the report's
    filter turns the outer joins into inner ones).  A hire that matches
    several labels appears once for each pair of them.  ``extra`` columns of the hires come along.
    """
    facts = _dated_facts(hires, job_key, *extra)
    return _attach_labels(facts, departments, jobs, job_key).select("department", "job", "quarter", "id", *extra)


def _coded_labels(dim: DataFrame, label: str, code: str) -> tuple[DataFrame, DataFrame]:
    """``(id, code)`` for the labelled rows of a dimension, and ``(code, label)``.

    Codes are dense ranks of the distinct labels, computed on the (small)
    dimension, so equal labels of different ids share a code.
    """
    labels = _labels(dim, label)
    codes = (labels.select(label).distinct()
             .withColumn(code, F.dense_rank().over(Window.orderBy(label))))
    return labels.join(codes, label).select("id", code), codes


def _coded_facts(facts: DataFrame, departments: DataFrame, jobs: DataFrame, job_key: str):
    """Fact rows with integer label codes instead of label strings, plus the code tables.

    Aggregations then shuffle only integers; the labels are joined back onto
    the small aggregated result.  Every small table is size-checked (in one
    Spark job) before it is broadcast.
    """
    dept_ids, dept_codes = _coded_labels(departments, "department", "dept_code")
    job_ids, job_codes = _coded_labels(jobs, "job", "job_code")
    dept_ids = dept_ids.withColumnRenamed("id", "department_id")
    if job_key == "department_id":
        # Both labels hang off department_id: pair them up on the small side.
        pairs = dept_ids.join(job_ids.withColumnRenamed("id", "department_id"), "department_id")
        pairs, dept_codes, job_codes = small_sides(pairs, dept_codes, job_codes)
        coded = facts.join(pairs, "department_id")
    else:
        dept_ids, job_ids, dept_codes, job_codes = small_sides(
            dept_ids, job_ids.withColumnRenamed("id", "job_id"), dept_codes, job_codes)
        coded = facts.join(dept_ids, "department_id").join(job_ids, "job_id")
    return coded, dept_codes, job_codes


def _decode(df: DataFrame, dept_codes: DataFrame, job_codes: DataFrame) -> DataFrame:
    return df.join(dept_codes, "dept_code").join(job_codes, "job_code").drop("dept_code", "job_code")


def _quarter_cells(value: str = "hires") -> list:
    return [F.max(F.when(quarter_label("quarter") == f"Q{q}", F.col(value))).cast("bigint").alias(f"Q{q}")
            for q in QUARTERS]


def _distinct_ids(approximate: bool):
    return F.approx_count_distinct("id", 0.01) if approximate else F.count_distinct("id")


def hires_by_quarter_long(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
                          job_key: str = "department_id", approximate: bool = False) -> DataFrame:
    """``(department, job, quarter, hires)``: distinct non-null hire ids per label pair and quarter."""
    coded, dept_codes, job_codes = _coded_facts(_dated_facts(hires, job_key), departments, jobs, job_key)
    counts = (coded.groupBy("dept_code", "job_code", "quarter")
              .agg(_distinct_ids(approximate).cast("bigint").alias("hires")))
    return (_decode(counts, dept_codes, job_codes)
            .select("department", "job", "quarter", "hires")
            .orderBy("department", "job", "quarter"))


def pivot_quarters(long: DataFrame, value: str = "hires") -> DataFrame:
    """One row per (department, job) with Q1..Q4; NULL where the quarter has no row."""
    return long.groupBy("department", "job").agg(*_quarter_cells(value))


def hires_by_quarter(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
                     job_key: str = "department_id", approximate: bool = False) -> DataFrame:
    """Report 1: ``(department, job, Q1, Q2, Q3, Q4)`` ordered by department, then job.

    ``approximate=True`` estimates each distinct count with HyperLogLog++
    (1% relative standard error), for hire tables too large to count exactly.
    """
    coded, dept_codes, job_codes = _coded_facts(_dated_facts(hires, job_key), departments, jobs, job_key)
    counts = (coded.groupBy("dept_code", "job_code", "quarter")
              .agg(_distinct_ids(approximate).cast("bigint").alias("hires")))
    wide = counts.groupBy("dept_code", "job_code").agg(*_quarter_cells())
    return (_decode(wide, dept_codes, job_codes)
            .select("department", "job", *[f"Q{q}" for q in QUARTERS])
            .orderBy("department", "job"))


def hires_by_quarter_per_year(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
                              job_key: str = "department_id") -> DataFrame:
    """Report 1 per calendar year: ``(department, job, year, Q1, Q2, Q3, Q4)``.

    Same matching and counting as :func:`hires_by_quarter`, but years are not
    pooled: an id counts once per (department, job, year, quarter).
    """
    facts = _dated_facts(hires, job_key, year_of("datetime").alias("year"))
    coded, dept_codes, job_codes = _coded_facts(facts, departments, jobs, job_key)
    counts = (coded.groupBy("dept_code", "job_code", "year", "quarter")
              .agg(F.count_distinct("id").cast("bigint").alias("hires")))
    wide = counts.groupBy("dept_code", "job_code", "year").agg(*_quarter_cells())
    return (_decode(wide, dept_codes, job_codes)
            .select("department", "job", "year", *[f"Q{q}" for q in QUARTERS])
            .orderBy("department", "job", "year"))


def departments_above_mean(hires: DataFrame, departments: DataFrame,
                           baseline_year: int = 2021, count_year: int | None = None) -> DataFrame:
    """Report 2: ``(id, department, hires_count)`` ordered by hires_count, highest first.

    ``hires_count`` counts all rows of a department id (or only those of
    ``count_year`` when given).  The mean is taken over department ids with at
    least one row in ``baseline_year``, of their row counts in that year;
    department ids missing from ``departments`` take part in the mean but are
    never output.  With no rows in the baseline year, the result is empty.

    Both counts come from one scan and one aggregation.
    """
    facts = hires.where(F.col("department_id").isNotNull())
    in_base = in_year("datetime", baseline_year)
    counted = in_year("datetime", count_year) if count_year is not None else F.lit(True)
    if count_year is not None:
        facts = facts.where(in_year("datetime", count_year) | in_base)
    counts = facts.groupBy("department_id").agg(
        F.count_if(counted).alias("hires_count"),
        F.count_if(in_base).alias("base_count"))
    # The mean runs over the aggregated rows, one per department id, so the
    # fact table is scanned once; a scalar subquery would scan it again.
    everyone = Window.partitionBy()
    mean = F.avg(F.when(F.col("base_count") > 0, F.col("base_count"))).over(everyone)
    kept = counts.withColumn("mean", mean).where(F.col("hires_count") > F.col("mean"))
    labels = small_side(departments.select("id", "department"))
    joined = kept.join(labels, kept["department_id"] == labels["id"], "inner")
    return (joined.select(F.col("department_id").alias("id"), "department",
                          F.col("hires_count").cast("bigint").alias("hires_count"))
                  .orderBy(F.desc("hires_count"), "id", "department"))


def departments_above_year_mean(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """For every year: ``(year, id, department, hires_count)`` of departments above that year's mean."""
    counts = (hires.where(F.col("department_id").isNotNull() & F.col("datetime").isNotNull())
                   .groupBy(year_of("datetime").alias("year"), "department_id")
                   .agg(F.count(F.lit(1)).alias("hires_count")))
    # Per-year mean over the aggregated (year, department) rows: one scan.
    mean = F.avg("hires_count").over(Window.partitionBy("year"))
    kept = counts.withColumn("mean", mean).where(F.col("hires_count") > F.col("mean"))
    labels = small_side(departments.select("id", "department"))
    joined = kept.join(labels, kept["department_id"] == labels["id"], "inner")
    return (joined.select("year", F.col("department_id").alias("id"), "department",
                          F.col("hires_count").cast("bigint").alias("hires_count"))
                  .orderBy("year", F.desc("hires_count"), "id", "department"))




# Check SQL (DuckDB dialect) stating what the reports return, over views named
# after the tables.  Tests compare the DataFrame reports with them.
HIRES_BY_QUARTER_LONG_SQL = """
SELECT d.department, j.job,
       CAST(quarter(timezone('UTC', e.datetime)) AS INTEGER) AS quarter,
       CAST(count(DISTINCT e.id) AS BIGINT) AS hires
FROM hired_employees e
JOIN departments d ON d.id = e.department_id
JOIN jobs j ON j.id = e.{job_key}
WHERE d.department IS NOT NULL AND j.job IS NOT NULL AND e.datetime IS NOT NULL
GROUP BY 1, 2, 3
"""

HIRES_BY_QUARTER_SQL = """
WITH long AS ({long})
SELECT department, job,
       CAST(max(CASE WHEN quarter = 1 THEN hires END) AS BIGINT) AS Q1,
       CAST(max(CASE WHEN quarter = 2 THEN hires END) AS BIGINT) AS Q2,
       CAST(max(CASE WHEN quarter = 3 THEN hires END) AS BIGINT) AS Q3,
       CAST(max(CASE WHEN quarter = 4 THEN hires END) AS BIGINT) AS Q4
FROM long GROUP BY department, job ORDER BY department, job
"""

DEPARTMENTS_ABOVE_MEAN_SQL = """
WITH base AS (
  SELECT department_id, count(*) AS n FROM hired_employees
  WHERE year(timezone('UTC', datetime)) = {baseline_year} AND department_id IS NOT NULL
  GROUP BY department_id),
mean AS (SELECT avg(n) AS avg_hires FROM base),
history AS (
  SELECT department_id, count(*) AS hires_count FROM hired_employees
  WHERE department_id IS NOT NULL {count_filter}
  GROUP BY department_id)
SELECT h.department_id AS id, d.department, CAST(h.hires_count AS BIGINT) AS hires_count
FROM history h CROSS JOIN mean a JOIN departments d ON h.department_id = d.id
WHERE h.hires_count > a.avg_hires
ORDER BY h.hires_count DESC
"""

DEPARTMENTS_ABOVE_YEAR_MEAN_SQL = """
WITH c AS (
  SELECT CAST(year(timezone('UTC', datetime)) AS INTEGER) AS year, department_id, count(*) AS n
  FROM hired_employees WHERE department_id IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2),
m AS (SELECT year, avg(n) AS mean FROM c GROUP BY year)
SELECT c.year, c.department_id AS id, d.department, CAST(c.n AS BIGINT) AS hires_count
FROM c JOIN m USING (year) JOIN departments d ON d.id = c.department_id
WHERE c.n > m.mean
"""


HIRES_BY_QUARTER_PER_YEAR_SQL = """
WITH long AS (
  SELECT d.department, j.job, CAST(year(timezone('UTC', e.datetime)) AS INTEGER) AS year,
         quarter(timezone('UTC', e.datetime)) AS quarter, count(DISTINCT e.id) AS hires
  FROM hired_employees e
  JOIN departments d ON d.id = e.department_id
  JOIN jobs j ON j.id = e.department_id
  WHERE d.department IS NOT NULL AND j.job IS NOT NULL AND e.datetime IS NOT NULL
  GROUP BY 1, 2, 3, 4)
SELECT department, job, year,
       CAST(max(CASE WHEN quarter = 1 THEN hires END) AS BIGINT) AS Q1,
       CAST(max(CASE WHEN quarter = 2 THEN hires END) AS BIGINT) AS Q2,
       CAST(max(CASE WHEN quarter = 3 THEN hires END) AS BIGINT) AS Q3,
       CAST(max(CASE WHEN quarter = 4 THEN hires END) AS BIGINT) AS Q4
FROM long GROUP BY department, job, year ORDER BY department, job, year
"""


def hires_by_quarter_sql(job_key: str = "department_id") -> str:
    """Check SQL for :func:`hires_by_quarter`."""
    return HIRES_BY_QUARTER_SQL.format(long=HIRES_BY_QUARTER_LONG_SQL.format(job_key=job_key))


def departments_above_mean_sql(baseline_year: int = 2021, count_year: int | None = None) -> str:
    """Check SQL for :func:`departments_above_mean`."""
    count_filter = (f"AND year(timezone('UTC', datetime)) = {count_year}"
                    if count_year is not None else "")
    return DEPARTMENTS_ABOVE_MEAN_SQL.format(baseline_year=baseline_year, count_filter=count_filter)
