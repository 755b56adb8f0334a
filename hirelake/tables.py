"""The hiring tables: their schemas, in column order, and how to read them.

There is one registry for the three tables the service keeps.  CSV files bind
to these columns by position and ingested JSON records are typed onto them, so
the order of the fields matters.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """One hiring table: its name and typed, nullable columns in order."""

    name: str
    schema: T.StructType

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def kind(self, column: str) -> str:
        """'int', 'string' or 'timestamp': how a JSON or CSV value is typed."""
        dtype = self.schema[column].dataType
        if isinstance(dtype, T.LongType):
            return "int"
        if isinstance(dtype, T.TimestampType):
            return "timestamp"
        return "string"


HIRED_EMPLOYEES = TableSpec("hired_employees", T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("datetime", T.TimestampType()),
    T.StructField("department_id", T.LongType()),
    T.StructField("job_id", T.LongType()),
]))

DEPARTMENTS = TableSpec("departments", T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("department", T.StringType()),
]))

JOBS = TableSpec("jobs", T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("job", T.StringType()),
]))

# Fact table first: loads, backups and restores walk the tables in this order.
HIRING_TABLES: dict[str, TableSpec] = {
    spec.name: spec for spec in (HIRED_EMPLOYEES, DEPARTMENTS, JOBS)
}

# Received ingest requests: one row per delivery of a JSON body.
HIRE_BATCHES_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

# Uploaded CSV files: one row per file, its whole text in ``content``.
CSV_UPLOADS_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    **{name: spec.schema for name, spec in HIRING_TABLES.items()},
    "hire_batches": HIRE_BATCHES_SCHEMA,
    "csv_uploads": CSV_UPLOADS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables.

    A table is stored either as ``<name>.parquet`` (a file or a folder of part
    files) or as a plain ``<name>`` folder.
    """
    folder = folder.rstrip("/")
    local = folder.split(":", 1)[1] if folder.startswith("file:") else folder
    if "://" in folder or os.path.exists(f"{local}/{name}.parquet") or not os.path.exists(f"{local}/{name}"):
        return f"{folder}/{name}.parquet"
    return f"{folder}/{name}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from a folder of Parquet tables, with its declared schema.

    The schema is fixed, never inferred; columns are selected by name and cast
    to the declared types so every job sees the same shape.
    """
    df = spark.read.parquet(table_path(folder, name))
    schema = SOURCE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
