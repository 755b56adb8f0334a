"""Replacing several tables is all or nothing, wherever the process dies."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirelake import catalog as catalogs
from hirelake.catalog import HiringCatalog
from hirelake.functions.time import quarter_label
from hirelake.tables import HIRING_TABLES


class Killed(BaseException):
    """Stands for the end of a process: no clean-up code runs."""


@pytest.mark.parametrize("same_process", [True, False])
@pytest.mark.parametrize("renames", range(5))
def test_killed_between_renames(spark, tmp_path, monkeypatch, renames, same_process):
    catalog = HiringCatalog(spark, f"killed_{renames}_{same_process}", location=f"{tmp_path}/wh")
    rows = lambda text: {n: spark.createDataFrame([(1, text)], HIRING_TABLES[n].schema) for n in ("departments", "jobs")}
    catalog.replace_all(rows("it's old"))
    rename, done = catalogs._rename, []

    def killing(*names):
        if len(done) == renames:
            raise Killed
        rename(*names)
        done.append(names)

    if renames < 4:
        monkeypatch.setattr(catalogs, "_rename", killing)
        with pytest.raises(Killed):
            catalog.replace_all(rows("new"))
        monkeypatch.undo()
    else:
        catalog.replace_all(rows("new"))
    if not same_process:
        monkeypatch.setattr(catalogs, "_MADE_HERE", set())
    for _ in range(2):
        after = HiringCatalog(spark, catalog.database)
        assert [after.table(n).collect()[0][1] for n in ("departments", "jobs")] == ["new", "new"]
    names = {row.tableName for row in spark.sql(f"SHOW TABLES IN {catalog.database}").collect()}
    assert not any(name.startswith(catalogs.JOURNAL) or "_staging_" in name for name in names)
    if same_process:
        assert names == {"departments", "jobs"}


def test_killed_while_staging(spark, tmp_path, monkeypatch):
    catalog = HiringCatalog(spark, "killed_early", location=f"{tmp_path}/wh")
    old = spark.createDataFrame([(1, "old")], HIRING_TABLES["jobs"].schema)
    catalog.replace("jobs", old)
    monkeypatch.setattr(catalogs, "_swap", lambda *args: (_ for _ in ()).throw(Killed()))
    with pytest.raises(Killed):
        catalog.replace("jobs", old.limit(0))
    assert HiringCatalog(spark, catalog.database).table("jobs").count() == 1


def test_quarter_labels(spark):
    got = spark.createDataFrame([(q,) for q in (1, 4, 0, 5, None)], "q int").select(quarter_label(F.col("q"))).collect()
    assert [r[0] for r in got] == ["Q1", "Q4", "Q0", "Q0", "Q0"]
