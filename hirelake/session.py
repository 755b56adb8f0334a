"""Spark session settings and the shared work folder.

Every job in this library reads and writes timestamps as UTC instants, so the
session time zone is pinned to UTC before any plan is built.  Jobs that write
tables, snapshots or stream checkpoints put them under the cluster's shared
folder, the one named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  They are runtime SQL settings, so they can be
# applied to a session that someone else built.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Write timestamps as INT64 micros so Parquet keeps min/max statistics and
    # range filters on hire times can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Replacing one table partition at a time must not wipe the others.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A JSON object that repeats a key keeps the last value, as common JSON
    # receivers do, instead of making the whole request unreadable.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Python workers get rows in batches of a few megabytes, even where each
    # row holds a whole text.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the hiring jobs depend on and return the session."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = "local[*]", app_name: str = "hirelake",
                  shuffle_partitions: int | None = 8, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session for local runs and tests.

    ``master=None`` leaves the master to ``spark-submit`` or the cluster's
    defaults, and ``shuffle_partitions=None`` keeps the cluster's setting.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in RUNTIME_SETTINGS.items():
        builder = builder.config(key, value)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh temporary folder, which is then also
    registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="hirelake-")
    sc.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/hirelake/{label}-{uuid.uuid4().hex[:12]}"


def stage(df, folder: str):
    """Write ``df`` as Parquet under ``folder`` (a new path) and return it read back.

    A written copy in the shared folder cuts the lineage like ``checkpoint()``
    does, but stores rows in a compact columnar form, which matters for
    nested arrays such as typed batches.
    """
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
