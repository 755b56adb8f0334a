"""A run's workspace: its own catalog database, quarantine folder and backup folder.

Jobs that write never touch their input folder.  They copy the input tables
into a database placed under the shared folder (``spark.checkpoint.dir``),
so every executor can reach it and concurrent runs do not collide.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from hirelake.catalog import HiringCatalog
from hirelake.session import configure, new_work_dir
from hirelake.tables import HIRING_TABLES, read_table, table_path


@dataclass
class Workspace:
    spark: SparkSession
    root: str
    catalog: HiringCatalog

    @property
    def quarantine_root(self) -> str:
        return f"{self.root}/log"

    @property
    def backup_root(self) -> str:
        return f"{self.root}/backups"

    @property
    def landing_root(self) -> str:
        return f"{self.root}/landing"

    @staticmethod
    def token() -> str:
        return uuid.uuid4().hex[:10]

    @classmethod
    def create(cls, spark: SparkSession, label: str) -> "Workspace":
        configure(spark)
        root = new_work_dir(spark, label)
        database = f"hirelake_{label}_{uuid.uuid4().hex[:10]}"
        catalog = HiringCatalog(spark, database, location=f"{root}/warehouse")
        return cls(spark, root, catalog)

    def attach_from(self, folder: str, names: tuple[str, ...] = tuple(HIRING_TABLES)) -> "Workspace":
        """Register the Parquet tables of a folder read-only, without copying them."""
        for name in names:
            self.catalog.attach(name, table_path(folder, name))
        return self

    def seed_from(self, folder: str, names: tuple[str, ...] = tuple(HIRING_TABLES)) -> "Workspace":
        """Copy the hiring tables of a Parquet folder into this workspace's catalog."""
        self.catalog.seed({name: read_table(self.spark, folder, name) for name in names})
        return self
