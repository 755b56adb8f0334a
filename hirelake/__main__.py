"""Command line: run one hiring job over a folder of Parquet tables, or on a lasting database.

    python -m hirelake hires_by_quarter /data/hiring            # print the result
    python -m hirelake ingest_batches /data/hiring --out /data/receipts
    python -m hirelake --list

    python -m hirelake report departments_above_mean --database hiring
    python -m hirelake load /data/csv --database hiring
    python -m hirelake backup /data/backups --database hiring
    python -m hirelake restore /data/backups --database hiring --date 2024-05-01

``--out`` writes the result as Parquet to a new folder instead of printing it.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import inspect
import sys

from pyspark.sql import DataFrame

from hirelake import commands, maintenance
from hirelake.catalog import HiringCatalog
from hirelake.plans.stored import report_names
from hirelake.session import build_session


def jobs() -> dict:
    """Every job of :mod:`hirelake.commands`: public functions taking (spark, folder)."""
    out = {}
    for name, fn in inspect.getmembers(commands, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != commands.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
            out[name] = fn
    return out


DATABASE_JOBS = ("report", "load", "backup", "restore")


def show(result: DataFrame, limit: int) -> None:
    """Print up to ``limit`` rows, and say so if there are more."""
    rows = result.take(limit + 1)
    result.sparkSession.createDataFrame(rows[:limit], result.schema).show(limit, truncate=False)
    if len(rows) > limit:
        print(f"only the first {limit} rows are shown; --rows shows more, --out writes all")


def _on_database(args: argparse.Namespace, catalog: HiringCatalog) -> DataFrame:
    if args.job == "report":
        return maintenance.report(catalog, args.folder, args.year)
    if args.job == "load":
        return maintenance.load(catalog, args.folder, args.table)
    if args.job == "backup":
        return maintenance.backup(catalog, args.folder, args.table, args.date)
    return maintenance.restore(catalog, args.folder, args.date, args.table)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hirelake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder of Parquet tables; for a database's jobs the report's name "
                                                    "or the folder of CSV files or snapshots")
    parser.add_argument("--database", help=f"lasting database for {', '.join(DATABASE_JOBS)}")
    parser.add_argument("--table", action="append", help="only this table (may be repeated)")
    parser.add_argument("--date", type=_dt.date.fromisoformat, help="snapshot date, e.g. 2024-05-01")
    parser.add_argument("--year", type=int, default=2021, help="baseline year of a report (default 2021)")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", default=None,
                        help="Spark master, e.g. local[8]; omit under spark-submit")
    parser.add_argument("--rows", type=int, default=50, help="rows to print (default 50)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:48s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        print(f"with --database: {', '.join(DATABASE_JOBS)}; stored reports: {', '.join(report_names())}")
        return 0
    if args.database:
        if args.job not in DATABASE_JOBS or not args.folder:
            parser.error(f"with --database, name one of {', '.join(DATABASE_JOBS)} and a report or folder")
        if args.job == "report" and args.folder not in report_names():
            parser.error(f"no stored report {args.folder!r}; have {', '.join(report_names())}")
        if args.job == "restore" and not args.date:
            parser.error("restore needs --date")
    elif args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; try --list")
    spark = build_session(args.master, shuffle_partitions=None)
    result = (_on_database(args, HiringCatalog(spark, args.database)) if args.database
              else available[args.job](spark, args.folder))
    if args.out:
        result.write.parquet(args.out)
    else:
        show(result, args.rows)
    return 0


if __name__ == "__main__":
    sys.exit(main())
