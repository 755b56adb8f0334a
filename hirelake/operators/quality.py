"""Data checks on the hiring tables: completeness, replays, conflicts, orphans and nulls.

The tables enforce no key and no foreign key, so these checks are how a team
sees what the reports are built on.  Group-by checks use null-safe grouping
(a null equals a null) and partial aggregation, so a record copied many times
collapses map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.predicates import all_present, any_missing
from hirelake.operators.joins import small_side
from hirelake.tables import DEPARTMENTS, HIRED_EMPLOYEES, JOBS, TableSpec

HIRE_COLUMNS = HIRED_EMPLOYEES.columns


def complete_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with a value in every column (what ingest appends)."""
    return df.where(all_present(columns or df.columns))


def incomplete_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with at least one null column (what ingest quarantines)."""
    return df.where(any_missing(columns or df.columns))


def distinct_rows(df: DataFrame) -> DataFrame:
    """The table with exact repeated rows removed; nulls equal nulls."""
    return df.dropDuplicates()


def replayed_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Records stored two or more times, with ``copies``."""
    columns = columns or df.columns
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") >= 2))


def conflicting_ids(hires: DataFrame) -> DataFrame:
    """``(id, records, rows)``: ids carrying two or more different records."""
    per_record = (hires.where(F.col("id").isNotNull())
                  .groupBy(*HIRE_COLUMNS).agg(F.count(F.lit(1)).alias("n")))
    return (per_record.groupBy("id")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("n").cast("bigint").alias("rows"))
            .where(F.col("records") >= 2))


def conflicting_labels(dim: DataFrame, label: str) -> DataFrame:
    """``(id, rows, labels)``: dimension ids on two or more rows and how many labels they carry.

    A null label counts as one value; labels compare exactly.
    """
    per_label = (dim.where(F.col("id").isNotNull())
                 .groupBy("id", label).agg(F.count(F.lit(1)).alias("n")))
    return (per_label.groupBy("id")
            .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("labels"))
            .where(F.col("rows") >= 2))


def orphan_keys(hires: DataFrame, key: str, dim: DataFrame) -> DataFrame:
    """``(key, hire_rows)``: non-null key values of hires that no dimension row holds.

    The hire rows are counted first (partial aggregation), and only the small
    per-key result meets the dimension, in an anti join.
    """
    counts = (hires.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.count(F.lit(1)).alias("hire_rows")))
    ids = small_side(dim.where(F.col("id").isNotNull()).select(F.col("id").alias(key)).distinct())
    return counts.join(ids, key, "left_anti")


def unused_dimension_rows(dim: DataFrame, label: str, hires: DataFrame, key: str) -> DataFrame:
    """Distinct ``(id, label)`` rows of a dimension that no hire row points to through ``key``."""
    used = hires.where(F.col(key).isNotNull()).select(F.col(key).alias("id")).distinct()
    rows = dim.where(F.col("id").isNotNull()).select("id", label).distinct()
    return rows.join(used, "id", "left_anti")


def null_profile(tables: dict[str, DataFrame], specs: dict[str, TableSpec] | None = None) -> DataFrame:
    """``(table_name, column_name, rows, nulls)`` for every column, one scan per table."""
    specs = specs or {s.name: s for s in (HIRED_EMPLOYEES, DEPARTMENTS, JOBS)}
    parts = []
    for name, spec in specs.items():
        df = tables[name]
        aggs = [F.count(F.lit(1)).alias("rows")]
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(spec.columns)]
        wide = df.agg(*aggs)
        stacked = ", ".join(f"'{c}', n{i}" for i, c in enumerate(spec.columns))
        parts.append(wide.selectExpr(
            f"'{name}' AS table_name", "rows",
            f"stack({len(spec.columns)}, {stacked}) AS (column_name, nulls)")
            .select("table_name", "column_name", "rows", F.col("nulls").cast("bigint")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)``, repeated rows and rows with nulls included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Check SQL (DuckDB dialect) for the data checks, over views named after the
# tables.  Tests compare the DataFrame checks with them.
_HIRE_TUPLE = "id, name, datetime, department_id, job_id"

COMPLETE_HIRES_SQL = f"""
SELECT {_HIRE_TUPLE} FROM hired_employees
WHERE id IS NOT NULL AND name IS NOT NULL AND datetime IS NOT NULL
  AND department_id IS NOT NULL AND job_id IS NOT NULL
"""

INCOMPLETE_HIRES_SQL = f"""
SELECT {_HIRE_TUPLE} FROM hired_employees
WHERE id IS NULL OR name IS NULL OR datetime IS NULL OR department_id IS NULL OR job_id IS NULL
"""

DISTINCT_HIRES_SQL = f"SELECT DISTINCT {_HIRE_TUPLE} FROM hired_employees"

REPLAYED_HIRE_ROWS_SQL = f"""
SELECT {_HIRE_TUPLE}, count(*) AS copies FROM hired_employees
GROUP BY {_HIRE_TUPLE} HAVING count(*) >= 2
"""

CONFLICTING_HIRE_IDS_SQL = f"""
WITH r AS (SELECT {_HIRE_TUPLE}, count(*) AS n FROM hired_employees WHERE id IS NOT NULL
           GROUP BY {_HIRE_TUPLE})
SELECT id, count(*) AS records, CAST(sum(n) AS BIGINT) AS rows FROM r GROUP BY id HAVING count(*) >= 2
"""

CONFLICTING_LABELS_SQL = """
WITH r AS (SELECT id, {label}, count(*) AS n FROM {table} WHERE id IS NOT NULL GROUP BY id, {label})
SELECT id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS labels FROM r GROUP BY id HAVING sum(n) >= 2
"""

ORPHAN_KEYS_SQL = """
SELECT {key}, count(*) AS hire_rows FROM hired_employees e
WHERE {key} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {table} d WHERE d.id = e.{key})
GROUP BY {key}
"""

UNUSED_DIMENSION_ROWS_SQL = """
SELECT DISTINCT id, {label} FROM {table} d
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hired_employees e WHERE e.{key} = d.id)
"""

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS nulls FROM {t}"
    for t, cols in (("hired_employees", HIRE_COLUMNS), ("departments", DEPARTMENTS.columns),
                    ("jobs", JOBS.columns))
    for c in cols)

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("hired_employees", "departments", "jobs"))
