"""Crashes and failures in the middle of a change, and the odd inputs that used to slip through."""

from __future__ import annotations

import datetime as dt
import json
import threading

import pytest
from comparing import normalize
from pyspark.sql import functions as F

from hirelake.catalog import HiringCatalog
from hirelake.operators.batches import gate
from hirelake.operators.components import connected_components
from hirelake.operators.identity import connected_ids
from hirelake.operators.publishing import Files
from hirelake.plans import approx, forecast
from hirelake.sources.csv_files import file_verdicts, records
from hirelake.streaming import ingest_stream
from hirelake.tables import CSV_UPLOADS_SCHEMA, DEPARTMENTS, HIRE_BATCHES_SCHEMA, HIRED_EMPLOYEES, HIRING_TABLES

NOW = dt.datetime(2023, 1, 5)


def land(spark, folder, *ids):
    """Made-up department requests, one row each, of which one record is incomplete."""
    rows = [(f"b{i}", "departments", NOW, json.dumps([{"id": i, "department": "D"}, {"id": None, "department": "E"}]))
            for i in ids]
    spark.createDataFrame(rows, HIRE_BATCHES_SCHEMA).write.mode("append").parquet(folder)


def state(catalog):
    got = ingest_stream.receipts(catalog).select("batch_id", "inserted", "invalid")
    return normalize(catalog.table("departments").collect()), normalize(got.collect())


@pytest.mark.parametrize("crash_after", ["departments", "quarantine", ingest_stream.RECEIPTS_TABLE])
def test_ingest_survives_a_crash(spark, tmp_path, monkeypatch, crash_after):
    catalog = HiringCatalog(spark, f"crash_{crash_after}", location=f"{tmp_path}/wh")
    source, log = f"{tmp_path}/in", f"{tmp_path}/log"
    land(spark, source, 1, 2, 2)
    move = ingest_stream._Publisher._move

    def failing(self, origin, *rest):
        move(self, origin, *rest)
        if origin.endswith(crash_after):
            raise RuntimeError("made-up crash")

    def run(source=source, checkpoint=f"{tmp_path}/cp"):
        ingest_stream.start_continuous_ingest(catalog, source, checkpoint, log).awaitTermination()

    monkeypatch.setattr(ingest_stream._Publisher, "_move", failing)
    with pytest.raises(Exception, match="made-up crash"):
        run()
    monkeypatch.setattr(ingest_stream._Publisher, "_move", move)
    run()
    expected = [(1, "D"), (2, "D")], [("b1", 1, 1), ("b2", 1, 1)]
    assert state(catalog) == expected
    assert spark.read.json(log).count() == 2
    # A second source feeds the same tables; what it repeats adds nothing.
    land(spark, f"{tmp_path}/in2", 2, 3)
    run(f"{tmp_path}/in2", f"{tmp_path}/cp2")
    assert state(catalog) == ([*expected[0], (3, "D")], [*expected[1], ("b3", 1, 1)])


@pytest.mark.parametrize("failing", range(4))
def test_failed_rename_leaves_all_tables(spark, tmp_path, monkeypatch, failing):
    catalog = HiringCatalog(spark, f"renames_{failing}", location=f"{tmp_path}/wh")
    old = {n: spark.createDataFrame([(1, "old")], HIRING_TABLES[n].schema) for n in ("departments", "jobs")}
    new = {n: spark.createDataFrame([(2, "new")], HIRING_TABLES[n].schema) for n in old}
    catalog.replace_all(old)
    sql, seen = type(spark).sql, []

    def broken(self, query, *args, **kw):
        if " RENAME TO " in query:
            seen.append(query)
            if len(seen) == failing + 1:
                raise RuntimeError("made-up failure")
        return sql(self, query, *args, **kw)

    monkeypatch.setattr(type(spark), "sql", broken)
    with pytest.raises(RuntimeError):
        catalog.replace_all(new)
    assert [catalog.table(n).collect()[0][1] for n in old] == ["old", "old"]
    monkeypatch.undo()
    sql(spark, f"ALTER TABLE {catalog.qualified('jobs')} RENAME TO {catalog.qualified('_jobs_retired_0_x')}")
    assert HiringCatalog(spark, catalog.database).table("jobs").count() == 1


def test_bodies_with_more_than_one_json_value(spark):
    bodies = {"[1] x": "malformed", "[1][2]": "malformed", "[1],[2]": "malformed", "[1]],[[2]": "malformed",
              "": "malformed", "[1]": "ok", " {} ": "not_array", "null": "not_array", "[]": "empty"}
    rows = spark.createDataFrame([(b, "jobs", NOW, b) for b in bodies], HIRE_BATCHES_SCHEMA)
    assert {r.batch_id: r.status for r in gate(rows).collect()} == bodies


def test_csv_blank_lines_and_open_quotes(spark):
    files = {"blank first": "\n1,a\n", "blank inside": "id,d\n1,a\n\n2,b\n", "open": 'id,d\n5,"3,foo\n6,b\n',
             "line feed in a number": 'id,d\n"1\n",a\n', "empty fields": 'id,d\n,""\n'}
    df = spark.createDataFrame([(n, "departments", NOW, t) for n, t in files.items()], CSV_UPLOADS_SCHEMA)
    status = {r.file_path: r.status for r in file_verdicts(df, {"departments": DEPARTMENTS}).collect()}
    assert [n for n in files if status[n] == "rejected"] == ["open", "line feed in a number"]
    good = records(df, DEPARTMENTS).where("ok").select("file_path", "id", "department").collect()
    assert normalize(good) == normalize([("blank first", 1, "a"), ("blank inside", 1, "a"), ("blank inside", 2, "b"),
                                         ("empty fields", None, "")])


def test_long_chain_is_one_cluster(spark):
    n = 1000
    chain = spark.range(n).select(F.explode(F.array("id", F.col("id") + 1)).alias("id"), F.col("id").alias("k"))
    hires = chain.select("id", F.concat(F.lit("Name "), F.chr(F.col("k") % 26 + 97), F.chr(F.floor(F.col("k") / 26) + 97)).alias("name"),
                         F.timestamp_seconds(F.col("k") * 60).alias("datetime"))
    assert {tuple(r)[1:] for r in connected_ids(hires).collect()} == {(0, n + 1)}
    links = spark.createDataFrame([(1, 2), (3, 2), (5, 5), (7, None), (8, 9)], "a int, b int")
    assert normalize(connected_components(links).collect()) == [(1, 1), (2, 1), (3, 1), (8, 8), (9, 8)]


def test_sample_does_not_depend_on_splits(spark, sf_mid):
    path = f"{sf_mid}/hired_employees.parquet"
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    some = normalize(approx.sample_rows(spark.read.parquet(path), 0.05, 7).collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert normalize(approx.sample_rows(spark.read.parquet(path), 0.05, 7).collect()) == some
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)
    assert 0.03 < len(some) / spark.read.parquet(path).count() < 0.07


def test_old_quarters_change_the_forecast(spark):
    def hires(first):
        rows = [(1, "n", dt.datetime(y, 2, 1), 1, 1) for y in range(2010, 2020) for _ in range(first if y < 2014 else 3)]
        return spark.createDataFrame(rows, HIRED_EMPLOYEES.schema)
    assert forecast.forecast_hires(hires(1)).collect() != forecast.forecast_hires(hires(9)).collect()


def test_many_files_are_moved_at_a_time(spark, tmp_path):
    for i in range(40):
        (tmp_path / "from" / f"file={i}").mkdir(parents=True)
    (tmp_path / "from" / "_SUCCESS").touch()
    files, waiting = Files(spark), threading.Barrier(8, timeout=20)

    def slow(old, new):
        # Goes on only when seven others are on their way, too.
        waiting.wait()
        files.rename(old, new)

    files.move(f"{tmp_path}/from", f"{tmp_path}/to", "x-", slow)
    assert sorted(p.name for p in (tmp_path / "to").iterdir()) == sorted(f"x-file={i}" for i in range(40))
    assert [p.name for p in (tmp_path / "from").iterdir()] == ["_SUCCESS"]
