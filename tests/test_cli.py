"""The command line lists jobs and runs one."""

from __future__ import annotations

import uuid

from comparing import normalize
from hirelake import __main__ as cli
from hirelake import commands
from hirelake.catalog import HiringCatalog
from hirelake.tables import HIRING_TABLES, read_table


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert {"hires_by_quarter", "departments_above_mean", "ingest_batches", "csv_load_all"} <= listed


def test_runs_a_job_to_parquet(spark, sf_small, tmp_path):
    out = str(tmp_path / "report")
    assert cli.main(["table_row_counts", sf_small, "--out", out]) == 0
    rows = {r.table_name: r.row_count for r in spark.read.parquet(out).collect()}
    assert rows["departments"] == spark.read.parquet(f"{sf_small}/departments.parquet").count()


def test_says_when_rows_are_hidden(spark, capsys):
    cli.show(spark.range(3), 2)
    assert "only the first 2 rows" in capsys.readouterr().out
    cli.show(spark.range(3), 3)
    assert "only the first" not in capsys.readouterr().out


def test_reports_backups_and_restores_on_a_named_database(spark, sf_small, tmp_path):
    database = f"lasting_{uuid.uuid4().hex[:8]}"
    catalog = HiringCatalog(spark, database)
    catalog.seed({name: read_table(spark, sf_small, name) for name in HIRING_TABLES})
    for name, job in (("hires_by_quarter", commands.hires_by_quarter),
                      ("departments_above_mean", commands.departments_above_mean)):
        out = str(tmp_path / name)
        assert cli.main(["report", name, "--database", database, "--out", out]) == 0
        assert normalize(spark.read.parquet(out).collect()) == normalize(job(spark, sf_small).collect())

    backups, before = str(tmp_path / "backups"), catalog.table("jobs").count()
    assert cli.main(["backup", backups, "--database", database, "--date", "2024-05-01"]) == 0
    catalog.append("jobs", spark.createDataFrame([(1, "x")], "id long, job string"))
    assert cli.main(["restore", backups, "--database", database, "--date", "2024-05-01", "--table", "jobs"]) == 0
    assert catalog.table("jobs").count() == before


def test_loads_csv_files_into_a_named_database(spark, tmp_path):
    # Made-up upload: the first line is a header.
    (tmp_path / "jobs").mkdir()
    (tmp_path / "jobs" / "a.csv").write_text("id,job\n1,Welder\n2,Clerk\n")
    database = f"lasting_{uuid.uuid4().hex[:8]}"
    assert cli.main(["load", str(tmp_path), "--database", database, "--table", "jobs"]) == 0
    assert sorted(map(tuple, HiringCatalog(spark, database).table("jobs").collect())) == [(1, "Welder"), (2, "Clerk")]
