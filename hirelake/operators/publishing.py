"""Add rows to several tables and folders as one change that a crash can't halve or repeat.

Everything a change adds is first written to an attempt folder, which one
rename declares ready.  Its files are then moved into the tables under names
made of the change's key.  A change that is cut off while moving is finished by
:meth:`Publisher.settle` on the next start; an attempt that never got ready adds nothing.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from hirelake.catalog import HiringCatalog


#: Files moved at the same time: each waits for the file system, not for this process.
MOVERS = 16


class Files:
    """Renames and lists files in whatever file system a path names."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()

    def at(self, path: str):
        target = self._path(path)
        return target.getFileSystem(self._settings), target

    def names(self, folder: str) -> list[str]:
        files, path = self.at(folder)
        return sorted(s.getPath().getName() for s in files.listStatus(path)) if files.exists(path) else []

    def rename(self, old: str, new: str) -> None:
        files, source = self.at(old)
        if not files.rename(source, self._path(new)):
            raise OSError(f"cannot rename {old}")

    def move(self, source: str, target: str, prefix: str = "", rename: Callable[[str, str], None] | None = None) -> None:
        """Move table files and quarantine folders from ``source`` to ``target``, under names that begin with ``prefix``.

        There is a quarantine folder for each batch, so many are moved at a time.
        """
        files, folder = self.at(target)
        files.mkdirs(folder)
        names = [name for name in self.names(source) if name.startswith(("part-", "file="))]
        with ThreadPoolExecutor(MOVERS) as movers:
            for _ in movers.map(lambda name: (rename or self.rename)(f"{source}/{name}", f"{target}/{prefix}{name}"), names):
                pass


class Publisher:
    """Publishes changes by way of the ``pending`` folder, which shares a file system with the tables.

    ``tables`` are those that a change may add to; the last one is its record and
    gets its rows last.  ``folders`` maps names of other parts to where their subfolders go.
    """

    def __init__(self, catalog: HiringCatalog, pending: str, tables: list[str], folders: dict[str, str] | None = None) -> None:
        self.catalog, self.pending = catalog, pending.rstrip("/")
        self.tables, self.folders = tables, folders or {}
        self._files = Files(catalog.spark)
        self.name = hashlib.sha256(self.pending.encode()).hexdigest()[:12]

    def publish(self, prepare: Callable[[str], None]) -> None:
        """``prepare`` writes a Parquet folder for each table, and the other parts, below the folder it is given."""
        key = uuid.uuid4().hex[:12]
        prepare(f"{self.pending}/attempt-{key}")
        self._rename(f"{self.pending}/attempt-{key}", f"{self.pending}/ready-{key}")
        self.settle()

    def settle(self) -> None:
        """Finish changes that were ready when their process ended."""
        for ready in self._files.names(self.pending):
            if ready.startswith("ready-"):
                source = f"{self.pending}/{ready}"
                for name, target in self.folders.items():
                    self._move(f"{source}/{name}", target, "")
                for name in self.tables:
                    self._move(f"{source}/{name}", self.catalog.location(name), f"{self.name}-{ready[6:]}-")
                self._rename(source, f"{self.pending}/done-{ready[6:]}")

    def _move(self, source: str, target: str, prefix: str) -> None:
        self._files.move(source, target, prefix, self._rename)

    def _rename(self, old: str, new: str) -> None:
        self._files.rename(old, new)


def ensure_table(catalog: HiringCatalog, name: str, schema: str) -> None:
    """Create an empty table beside the hiring tables if it is missing."""
    if not catalog.exists(name):
        catalog.spark.createDataFrame([], schema).write.format("parquet").saveAsTable(catalog.qualified(name))


def not_in_table(rows: DataFrame, catalog: HiringCatalog, table: str, key: str) -> DataFrame:
    """Those of ``rows`` whose ``key`` the table doesn't hold yet."""
    return rows.join(catalog.table(table).select(key).distinct(), key, "left_anti")
