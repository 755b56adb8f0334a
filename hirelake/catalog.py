"""Hiring tables kept in the Spark session catalog.

Tables live in one database.  Appends go through ``insertInto``; whole-table
replacements are staged: the new contents are written to a staging table
first, and only after that write has succeeded is the live table swapped out
by two renames.  A failed load or restore therefore leaves the old table
readable, which a plain ``mode("overwrite")`` would not.

Swapping several tables takes several renames.  All of them are first written
down in a journal, which is itself one table and so appears at once.  If the
process dies in between, the next :class:`HiringCatalog` of that database
finishes the renames before anything is read: all tables are old or all are new.
One process at a time may replace tables of a database.

The replaced table is dropped only when this process created it; any other
table (one that existed before, or an attached one) is kept under a
``_<name>_retired_<token>`` name for its owner to remove.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.session import configure
from hirelake.tables import HIRING_TABLES, TableSpec

# Tables created by this process; only these are ever dropped.
_MADE_HERE: set[str] = set()
#: What the names of journals begin with.
JOURNAL = "_journal_"


def _key(identifier: str) -> str:
    return identifier.replace("`", "").lower()


def _rename(spark: SparkSession, old: str, new: str) -> None:
    spark.sql(f"ALTER TABLE {old} RENAME TO {new}")


def _finish(spark: SparkSession, swaps: list[tuple[str, str, str]], done: list[tuple[str, str]]) -> None:
    """Do those renames that are still to be done, and list them in ``done``.

    For each ``(live, staging, retired)``, the live table is renamed aside and
    the staged one into its place.
    """
    for live, staging, retired in swaps:
        if spark.catalog.tableExists(_key(staging)):
            if spark.catalog.tableExists(_key(live)):
                _rename(spark, live, retired)
                done.append((live, retired))
            _rename(spark, staging, live)
            done.append((staging, live))


def _clear(spark: SparkSession, swaps: list[tuple[str, str, str]], journal: str) -> None:
    """Drop the old tables and the journal if made here; a journal of another process is marked as settled."""
    for live, _, retired in swaps:
        if _key(live) in _MADE_HERE:
            spark.sql(f"DROP TABLE IF EXISTS {retired}")
    if _key(journal) in _MADE_HERE:
        spark.sql(f"DROP TABLE IF EXISTS {journal}")
    else:
        _rename(spark, journal, journal.replace(JOURNAL, "_settled_"))
    _MADE_HERE.update(_key(live) for live, _, _ in swaps)


def _swap(spark: SparkSession, swaps: list[tuple[str, str, str]], journal: str) -> None:
    """Put staged tables into place, all or none.

    If a rename fails, those already done are undone.  Old tables are dropped
    at the very end, and only if made here.
    """
    written = json.dumps(swaps).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {journal} (swap STRING) USING parquet TBLPROPERTIES ('swaps' = '{written}')")
    _MADE_HERE.add(_key(journal))
    done: list[tuple[str, str]] = []
    try:
        _finish(spark, swaps, done)
    except Exception:
        for old, new in reversed(done):
            _rename(spark, new, old)
        spark.sql(f"DROP TABLE IF EXISTS {journal}")
        raise
    _clear(spark, swaps, journal)


class HiringCatalog:
    """The hiring tables of one database in the session catalog."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None,
                 specs: dict[str, TableSpec] | None = None):
        self.spark = configure(spark)
        self.database = database
        self.specs = specs or HIRING_TABLES
        self.read_only: set[str] = set()
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
        self._recover()

    def _names(self) -> list[str]:
        return sorted(row.tableName for row in self.spark.sql(f"SHOW TABLES IN `{self.database}`").collect())

    def _recover(self) -> None:
        """Finish what a process began and then died: swaps with a journal, else put back tables that it set aside."""
        for name in self._names():
            if name.startswith(JOURNAL):
                journal = self.qualified(name)
                properties = {row.key: row.value for row in self.spark.sql(f"SHOW TBLPROPERTIES {journal}").collect()}
                swaps = [tuple(swap) for swap in json.loads(properties["swaps"])]
                _finish(self.spark, swaps, [])
                _clear(self.spark, swaps, journal)
        names = self._names()
        for name in set(self.specs) - set(names):
            if aside := [x for x in names if x.startswith(f"_{name}_retired_")]:
                self.spark.sql(f"ALTER TABLE {self.qualified(aside[-1])} RENAME TO {self.qualified(name)}")

    # -- names -------------------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    # -- reads -------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """Read a table, refreshing its file listing first.

        Streaming micro-batches write through a cloned session, so another
        session's cached listing of the table may be stale.
        """
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def row_counts(self) -> DataFrame:
        """``(table_name, row_count)`` for every hiring table, repeats and nulls included."""
        parts = [self.table(name).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(name).alias("table_name"), "row_count")
                 for name in self.specs if self.exists(name)]
        return _union_all(parts)

    def location(self, name: str) -> str:
        """The folder that holds a table's files."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").where("col_name = 'Location'")
        return rows.head().data_type

    # -- writes ------------------------------------------------------------
    def conform(self, name: str, df: DataFrame) -> DataFrame:
        """The table's columns, in order and cast to its types."""
        schema = self.specs[name].schema
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def create_empty(self, name: str) -> None:
        if not self.exists(name):
            empty = self.spark.createDataFrame([], self.specs[name].schema)
            empty.write.format("parquet").saveAsTable(self.qualified(name))
            _MADE_HERE.add(_key(self.qualified(name)))

    def attach(self, name: str, path: str) -> None:
        """Register Parquet data at ``path`` as table ``name`` without copying it.

        The table is read-only here: appends are refused, so the source files
        are never written.  Replacing it swaps in a new managed table and only
        unregisters the attached one; its files stay where they are.
        """
        self.spark.sql(f"CREATE TABLE {self.qualified(name)} USING parquet LOCATION '{path}'")
        self.read_only.add(name)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows without deduplicating; the first append creates the table."""
        if name in self.read_only:
            raise PermissionError(f"{name} is attached read-only; replace it before appending")
        rows = self.conform(name, df)
        if self.exists(name):
            rows.write.insertInto(self.qualified(name))
        else:
            rows.write.format("parquet").saveAsTable(self.qualified(name))
            _MADE_HERE.add(_key(self.qualified(name)))

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace a table's whole contents; on failure the old table stays."""
        self.replace_all({name: df})

    def replace_all(self, contents: dict[str, DataFrame]) -> None:
        """Replace several tables, staging every one before swapping any.

        If writing any staging table fails, no live table has been touched.
        The swaps are catalog renames, done only after every write succeeded.
        """
        # Starts with the time, so that the table set aside last sorts last.
        token = f"{time.time_ns():x}_{uuid.uuid4().hex[:8]}"
        staged: dict[str, str] = {}
        try:
            for name, df in contents.items():
                staging = f"_{name}_staging_{token}"
                self.conform(name, df).write.format("parquet").saveAsTable(self.qualified(staging))
                staged[name] = staging
        except Exception:
            for staging in staged.values():
                self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(staging)}")
            raise
        _swap(self.spark, [(self.qualified(name), self.qualified(staging), self.qualified(f"_{name}_retired_{token}"))
                           for name, staging in staged.items()], self.qualified(f"{JOURNAL}{token}"))
        self.read_only.difference_update(staged)

    def seed(self, tables: dict[str, DataFrame]) -> "HiringCatalog":
        """Create the tables from DataFrames (e.g. read from Parquet)."""
        self.replace_all(tables)
        return self


def replace_table(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Replace catalog table ``table`` (``db.name`` or a backticked form) by ``df``, staged.

    The new rows are written to a staging table first; only then is the live
    table renamed aside and the staging table renamed into place, so a failed
    write leaves the old table readable.  The old table is dropped only if
    this process created it.
    """
    token = uuid.uuid4().hex[:8]
    parts = _key(table).split(".")
    beside = lambda name: ".".join(f"`{part}`" for part in [*parts[:-1], name])
    staging, retired = beside(f"{parts[-1]}_staging_{token}"), beside(f"{parts[-1]}_retired_{token}")
    df.write.format("parquet").saveAsTable(staging)
    _swap(spark, [(table, staging, retired)], beside(f"{JOURNAL}{token}"))


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
