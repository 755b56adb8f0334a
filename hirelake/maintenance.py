"""Work on a lasting database of hiring tables: stored reports, CSV loads, snapshots.

Each job takes the database's catalog and returns a DataFrame.  The database
outlives the run where the session's catalog does (for example a Hive
metastore that the cluster configures).
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame

from hirelake.catalog import HiringCatalog
from hirelake.operators import bulk, snapshots
from hirelake.plans import stored
from hirelake.sources.csv_files import read_landing_files


def report(catalog: HiringCatalog, name: str, baseline_year: int = 2021) -> DataFrame:
    """Run the stored SQL report ``name``; see :func:`hirelake.plans.stored.report_names`."""
    return stored.run_report(catalog.spark, name, {t: catalog.qualified(t) for t in catalog.specs},
                             baseline_year=baseline_year)


def load(catalog: HiringCatalog, folder: str, tables: list[str] | None = None) -> DataFrame:
    """Replace tables by the CSV files in ``<folder>/<table>/``, all of them or none."""
    names = tables or list(catalog.specs)
    files = [read_landing_files(catalog.spark, f"{folder.rstrip('/')}/{name}", name) for name in names]
    return bulk.load_tables(catalog, reduce(DataFrame.unionByName, files), names)


def backup(catalog: HiringCatalog, folder: str, tables: list[str] | None = None,
           date: _dt.date | None = None) -> DataFrame:
    """Write dated snapshots of tables below ``folder``."""
    return snapshots.backup_tables(catalog, folder, tables, date)


def restore(catalog: HiringCatalog, folder: str, date: _dt.date, tables: list[str] | None = None) -> DataFrame:
    """Put tables back to their snapshots of ``date`` below ``folder``."""
    return snapshots.restore_tables(catalog, folder, date, tables)
