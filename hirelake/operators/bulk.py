"""Bulk loads: replace hiring tables from uploaded CSV files.

Every table is staged before any is replaced, so a failed run leaves all
tables as they were.  Files that hold a short record or an uncastable value
are rejected whole; the records of the other files are loaded, repeats kept.
Loading the same files twice gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.catalog import HiringCatalog
from hirelake.session import new_work_dir, stage
from hirelake.sources.csv_files import ACCEPTED, records, rows_of_good_files, verdicts_from_records
from hirelake.sources.csv_split import read_single_file


def load_tables(catalog: HiringCatalog, files: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """Replace ``tables`` (default: all hiring tables) from ``files`` and report what each holds.

    Returns ``(table_name, files_loaded, files_rejected, row_count)``; a table
    with no files is left empty and listed with zeros.
    """
    spark = files.sparkSession
    names = tables or list(catalog.specs)
    specs = {name: catalog.specs[name] for name in names}
    staging = new_work_dir(spark, "csv-stage")
    # Split and type every file once: the typed records are staged in the
    # shared folder, and both the file verdicts and the loaded rows read them.
    recs = {name: stage(records(files.where(F.col("target") == name), spec), f"{staging}/{name}")
            for name, spec in specs.items()}
    catalog.replace_all({name: rows_of_good_files(recs[name], spec) for name, spec in specs.items()})
    verdicts = [verdicts_from_records(files, recs[name], name) for name in names]
    per_table = verdicts[0]
    for part in verdicts[1:]:
        per_table = per_table.unionByName(part)
    per_table = per_table.groupBy("target").agg(
        F.count_if(F.col("status") == ACCEPTED).alias("files_loaded"),
        F.count_if(F.col("status") != ACCEPTED).alias("files_rejected"))
    counts = catalog.row_counts().where(F.col("table_name").isin(*names))
    listed = spark.createDataFrame([(n,) for n in names], "table_name STRING")
    return (listed.join(counts, "table_name", "left")
            .join(per_table.withColumnRenamed("target", "table_name"), "table_name", "left")
            .select("table_name",
                    F.coalesce("files_loaded", F.lit(0)).cast("bigint").alias("files_loaded"),
                    F.coalesce("files_rejected", F.lit(0)).cast("bigint").alias("files_rejected"),
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


def load_single_file(catalog: HiringCatalog, table: str, path: str) -> DataFrame:
    """Replace ``table`` from one CSV file of any size, read by many tasks; return its records with their line numbers.

    If a record doesn't fit the table, the load fails, names the first such line
    and leaves the table as it was.
    """
    spark, spec = catalog.spark, catalog.specs[table]
    typed = stage(read_single_file(spark, path, spec), new_work_dir(spark, "csv-file"))
    bad = typed.where("not ok").agg(F.min("line")).head()[0]
    if bad is not None:
        raise ValueError(f"{path}: the record on line {bad} doesn't fit {table}")
    catalog.replace(table, typed.select(*spec.columns))
    return typed.drop("ok")
