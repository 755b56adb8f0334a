"""Dated Avro snapshots of the hiring tables: back up and restore.

A snapshot of table ``t`` on date ``D`` is the folder
``{backup_root}/t/t_{D:yyyy-MM-dd}.avro`` of Avro part files.  A run takes
one UTC date for all of its tables (callers may pass another).  A snapshot is
written to a staging folder first and moved into place only when complete; a
same-day snapshot it replaces is moved aside under ``t/_replaced/``, never
deleted.

Restores read the snapshot of the exact date, conform it to the table's
declared schema and replace the table through a staged swap.  Restoring
several tables checks every snapshot and stages every table before swapping
any, so a missing snapshot leaves all tables untouched.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.catalog import HiringCatalog
from hirelake.operators.ingest import plan_ingest

# Spark's built-in Avro file format, addressed by class so it also works
# where the short name "avro" is not registered.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def utc_today() -> _dt.date:
    return _dt.datetime.now(_dt.timezone.utc).date()


def snapshot_path(backup_root: str, table: str, date: _dt.date) -> str:
    return f"{backup_root.rstrip('/')}/{table}/{table}_{date:%Y-%m-%d}.avro"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def write_snapshot(df: DataFrame, backup_root: str, table: str, date: _dt.date) -> str:
    """Write ``df`` as the snapshot of ``table`` on ``date``; return its path."""
    spark = df.sparkSession
    final = snapshot_path(backup_root, table, date)
    token = uuid.uuid4().hex[:10]
    staging = f"{backup_root.rstrip('/')}/{table}/_staging/{table}_{date:%Y-%m-%d}.{token}"
    df.write.format(AVRO_FORMAT).save(staging)
    if path_exists(spark, final):
        _move(spark, final, f"{backup_root.rstrip('/')}/{table}/_replaced/"
                            f"{table}_{date:%Y-%m-%d}.avro.{token}")
    _move(spark, staging, final)
    return final


def read_snapshot(spark: SparkSession, backup_root: str, table: str, date: _dt.date) -> DataFrame:
    """The rows of the snapshot of ``table`` on ``date``; fails when there is none."""
    path = snapshot_path(backup_root, table, date)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no snapshot of {table} for {date:%Y-%m-%d} at {path}")
    return spark.read.format(AVRO_FORMAT).load(path)


def backup_tables(catalog: HiringCatalog, backup_root: str, tables: list[str] | None = None,
                  date: _dt.date | None = None) -> DataFrame:
    """Snapshot tables under one date; return ``(table_name, snapshot_rows, snapshot_date)``."""
    spark = catalog.spark
    date = date or utc_today()
    names = tables or list(catalog.specs)
    for name in names:
        write_snapshot(catalog.table(name), backup_root, name, date)
    parts = [read_snapshot(spark, backup_root, name, date)
             .agg(F.count(F.lit(1)).alias("snapshot_rows"))
             .select(F.lit(name).alias("table_name"), "snapshot_rows",
                     F.lit(date).cast("date").alias("snapshot_date"))
             for name in names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def backup_all(catalog: HiringCatalog, backup_root: str, date: _dt.date | None = None) -> str:
    """Scheduled entry point: snapshot every hiring table under one date."""
    backup_tables(catalog, backup_root, None, date).collect()
    return "Backup complete"


def restore_tables(catalog: HiringCatalog, backup_root: str, date: _dt.date,
                   tables: list[str] | None = None) -> DataFrame:
    """Put tables back to their snapshots of ``date``; return ``(table_name, row_count)``.

    Every snapshot is located before anything is staged; a missing one raises
    and no table changes.
    """
    spark = catalog.spark
    names = tables or list(catalog.specs)
    snapshots = {name: read_snapshot(spark, backup_root, name, date) for name in names}
    conformed = {name: df.to(catalog.specs[name].schema) for name, df in snapshots.items()}
    catalog.replace_all(conformed)
    return catalog.row_counts().where(F.col("table_name").isin(*names))


def recover_table(catalog: HiringCatalog, backup_root: str, table: str, date: _dt.date, batches: DataFrame,
                  moment: _dt.datetime) -> DataFrame:
    """Put a table back to how it stood at ``moment``: its snapshot of ``date``, and what was ingested since.

    The snapshot holds all that arrived up to the end of its date (UTC).  Of
    ``batches``, those received after that and up to ``moment`` are replayed, each
    batch id once, under the rules of ingest.  The table is replaced only when all
    is written, so a failure leaves it as it was, and recovering again gives the same rows.
    """
    end = _dt.datetime.combine(date + _dt.timedelta(days=1), _dt.time(), _dt.timezone.utc)
    moment = moment if moment.tzinfo else moment.replace(tzinfo=_dt.timezone.utc)
    since = batches.where((F.col("target") == table) & (F.col("received_at") >= F.lit(end)) & (F.col("received_at") <= F.lit(moment)))
    stored = read_snapshot(catalog.spark, backup_root, table, date).to(catalog.specs[table].schema)
    catalog.replace(table, stored.unionByName(plan_ingest(since, catalog.specs).appended(table)))
    return catalog.table(table)


def copy_count_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Records whose number of copies differs between two states of a table.

    A record is the tuple of all columns, nulls equal to nulls.  Returns the
    columns plus ``before_copies`` and ``after_copies`` (0 when absent).  Each
    side is counted with a partial aggregation, so heavily repeated records
    collapse before the shuffle, and the counts meet in one full outer join
    on null-safe equality.
    """
    cols = before.columns
    b = before.groupBy(*cols).agg(F.count(F.lit(1)).alias("before_copies"))
    a = (after.groupBy(*cols).agg(F.count(F.lit(1)).alias("after_copies"))
         .select(*[F.col(c).alias(f"_after_{c}") for c in cols], "after_copies"))
    cond = [F.col(c).eqNullSafe(F.col(f"_after_{c}")) for c in cols]
    joined = b.join(a, cond, "full_outer")
    return (joined.select(*[F.coalesce(F.col(c), F.col(f"_after_{c}")).alias(c) for c in cols],
                          F.coalesce("before_copies", F.lit(0)).cast("bigint").alias("before_copies"),
                          F.coalesce("after_copies", F.lit(0)).cast("bigint").alias("after_copies"))
            .where(F.col("before_copies") != F.col("after_copies")))
