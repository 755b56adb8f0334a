"""Stored SQL reports: named ``.sql`` files run with Spark SQL against the hiring tables.

A report file refers to tables through named parameters
(``IDENTIFIER(:hired_employees)``), so the same file runs against any
catalog, database or set of temporary views.  Other parameters, such as
``:baseline_year``, are bound the same way.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.sources.exports import json_objects

DEFAULT_TABLES = {"hired_employees": "hired_employees", "departments": "departments", "jobs": "jobs"}


def report_names() -> list[str]:
    """Names of the stored reports shipped with the library."""
    folder = resources.files("hirelake.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def report_text(name: str) -> str:
    if name not in report_names():
        raise KeyError(f"no stored report named {name!r}; have {report_names()}")
    return (resources.files("hirelake.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def run_report(spark: SparkSession, name: str, tables: dict[str, str] | None = None,
               **params) -> DataFrame:
    """Run stored report ``name``; ``tables`` maps parameter names to table or view names."""
    text = "\n".join(line for line in report_text(name).splitlines()
                     if not line.lstrip().startswith("--"))
    args = {**DEFAULT_TABLES, **(tables or {}), **params}
    used = {k: v for k, v in args.items() if f":{k}" in text}
    return spark.sql(text, args=used)


def report_json(spark: SparkSession, name: str, tables: dict[str, str] | None = None, **params) -> DataFrame:
    """``(report, json)``: each row of a stored report as a JSON object, nulls kept, in the report's order."""
    rows = run_report(spark, name, tables, **params)
    return rows.select(F.lit(name).alias("report"), json_objects(rows).alias("json"))
