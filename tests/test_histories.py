"""Run history, salvage, label periods, snapshot retention and recovery, against plain restatements."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from comparing import normalize
from pyspark.sql import functions as F

import ingest_rules as rules
from hirelake import commands
from hirelake.catalog import HiringCatalog
from hirelake.operators import run_history, salvage, snapshots
from hirelake.operators.publishing import Publisher
from hirelake.plans.label_history import label_periods
from hirelake.tables import DEPARTMENTS, HIRE_BATCHES_SCHEMA, read_table

RUNS = "run_id long, started_at timestamp, finished_at timestamp"
T0 = dt.datetime(2022, 1, 1)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def departments(i, *records, target="departments"):
    """A made-up request that arrives in hour ``i``."""
    return (f"b{i}", target, at(i), json.dumps([{"id": r, "department": "D"} for r in records]))


def test_first_finished_run_takes_a_batch(spark):
    rng = random.Random(2)
    runs = [(i, at(rng.randrange(2000)), at(9999) if rng.random() > .3 else None) for i in range(40)]
    runs += [(100, runs[0][1], at(1)), (101, runs[1][1], at(1))]
    batches = [(f"b{i}", at(rng.randrange(-50, 2100))) for i in range(300)] + [("same", runs[0][1])]
    expected = []
    for name, received in batches:
        later = [(start, i) for i, start, end in runs if end and start >= received]
        if later:
            expected.append((name, min(later)[1], min(later)[0]))
    got = run_history.assign_runs(spark.createDataFrame(batches, "batch_id string, received_at timestamp"), spark.createDataFrame(runs, RUNS))
    assert normalize(got.collect()) == normalize(expected)


@pytest.mark.parametrize("crash_at", ["attempt-", "departments", "done-"])
def test_history_grows_by_whole_runs(spark, tmp_path, monkeypatch, crash_at):
    catalog = HiringCatalog(spark, f"history_{crash_at.strip('-')}", location=f"{tmp_path}/wh")
    batches = spark.createDataFrame([departments(1, 1, None), departments(2, 2), departments(2, 2), departments(8, 3)], HIRE_BATCHES_SCHEMA)
    run = lambda *ids: run_history.record_runs(
        catalog, spark.createDataFrame([r for r in ((1, at(3), None), (2, at(5), at(6)), (3, at(9), at(9))) if r[0] in ids], RUNS),
        batches, f"{tmp_path}/log", f"{tmp_path}/pending")
    rename = Publisher._rename

    def failing(self, old, new):
        if crash_at in (new if crash_at == "done-" else old):
            raise RuntimeError("made-up crash")
        rename(self, old, new)

    assert run(1).count() == 0
    monkeypatch.setattr(Publisher, "_rename", failing)
    with pytest.raises(RuntimeError):
        run(1, 2)
    monkeypatch.undo()
    for _ in range(2):
        got = run(1, 2).select("run_id", "run_time", "batch_id", "status", "inserted", "invalid")
        assert normalize(got.collect()) == normalize([(2, at(5), "b1", "ok", 1, 1), (2, at(5), "b2", "ok", 1, None)])
        assert normalize(catalog.table("departments").collect()) == [(1, "D"), (2, "D")]
        assert spark.read.json(f"{tmp_path}/log").count() == 1
    assert run(1, 2, 3).where("run_id = 3").count() == 1
    assert catalog.table("departments").count() == 3


@pytest.mark.parametrize("tables", ["sf_small", "odd"])
def test_salvaged_elements_match_rules(spark, tmp_path, request, tables):
    batches = read_table(spark, request.getfixturevalue(tables), "hire_batches")
    made_up = [("m1", "departments", T0, '{"id": 1, "department": "alone"}'), ("m2", "jobs", T0, "null"), ("m3", "jobs", T0, "7"),
               ("m4", "departments", T0, "oops"), ("m5", "departments", T0, "[]"), ("m6", "elsewhere", T0, "[1]"),
               ("m7", "jobs", T0, json.dumps([{"id": i, "job": None if i % 9 else ""} for i in range(1200)]))]
    batches = batches.unionByName(spark.createDataFrame(made_up, HIRE_BATCHES_SCHEMA))
    expected, kept = [], {name: [] for name in rules.SCHEMAS}
    for batch_id, target, _, payload in {tuple(r) for r in batches.collect()}:
        readable, body = rules.parse(payload)
        if not readable or body == [] or target not in rules.SCHEMAS:
            continue
        elements = body if isinstance(body, list) else [body]
        typed = [rules.type_element(e, target) for e in elements]
        if isinstance(body, list) and len(body) <= 1000 and None not in typed:
            continue
        for i, record in enumerate(typed):
            outcome = "untypable" if record is None else "quarantined" if None in record else "recovered"
            expected.append((batch_id, i, target, record and record[0], outcome))
            if outcome == "recovered":
                kept[target].append(record)
    catalog = HiringCatalog(spark, f"salvage_{tables}", location=f"{tmp_path}/wh")
    for _ in range(2):
        got = salvage.salvage(catalog, batches, f"{tmp_path}/log", f"{tmp_path}/pending")
        assert normalize(got.collect()) == normalize(expected)
        for name, rows in kept.items():
            assert normalize(catalog.table(name).collect()) == normalize(rows)
    assert spark.read.json(f"{tmp_path}/log").count() == sum(row[4] == "quarantined" for row in expected)
    assert catalog.table(salvage.SALVAGED).where("batch_id = 'm3'").head().element == "7"


def test_label_periods(spark):
    rng = random.Random(8)
    changes = [("jobs", rng.randrange(5), rng.choice(["a", "A", "a ", ""]), at(rng.randrange(40)), f"b{rng.randrange(9)}", i) for i in range(300)]
    expected = []
    for i in range(5):
        last = {}
        for c in sorted((c for c in changes if c[1] == i), key=lambda c: c[3:]):
            last[c[3]] = c[2]
        periods = []
        for when, label in sorted(last.items()):
            if not periods or periods[-1][0] != label:
                periods.append((label, when))
        ends = [when for _, when in periods[1:]] + [None]
        expected += [("jobs", i, label, when, end) for (label, when), end in zip(periods, ends)]
    rng.shuffle(changes)
    got = label_periods(spark.createDataFrame(changes, "target string, id long, label string, received_at timestamp, batch_id string, position int"))
    assert normalize(got.collect()) == normalize(expected)


def test_listing_of_the_store_matches_rules(spark, sf_mid):
    import re
    found = {}
    for path, size, _ in spark.read.parquet(f"{sf_mid}/snapshot_files.parquet").collect():
        match = re.fullmatch(r"(hired_employees|departments|jobs)/\1_(\d{4}-\d\d-\d\d)\.avro(/.+)?", path, re.S | re.A)
        try:
            day = match and dt.date.fromisoformat(match[2])
        except ValueError:
            continue
        if match:
            found.setdefault((match[1], day), []).append(size)
    expected = [(*key, len(sizes), sum(sizes), (dt.date(2025, 1, 1) - key[1]).days > 365) for key, sizes in found.items()]
    assert normalize(commands.snapshot_retention(spark, sf_mid).collect()) == normalize(expected)


def test_recovery_to_a_moment(spark, tmp_path):
    catalog = HiringCatalog(spark, "recovery", location=f"{tmp_path}/wh")
    old = spark.createDataFrame([(1, "D"), (1, "D"), (None, None)], DEPARTMENTS.schema)
    catalog.replace("departments", old)
    day = dt.date(2021, 12, 31)
    snapshots.backup_tables(catalog, f"{tmp_path}/b", ["departments"], day)
    batches = spark.createDataFrame([departments(-1, 9), departments(0, 1), departments(3, 5, None), departments(3, 5, None),
                                     departments(4, 5), departments(5, 6)], HIRE_BATCHES_SCHEMA)
    recover = lambda hours: normalize(snapshots.recover_table(catalog, f"{tmp_path}/b", "departments", day, batches, at(hours)).collect())
    assert recover(-1) == normalize(old.collect())
    for _ in range(2):
        assert recover(4) == normalize([*old.collect(), (1, "D"), (5, "D"), (5, "D")])
    with pytest.raises(Exception):
        snapshots.recover_table(catalog, f"{tmp_path}/b", "departments", day, batches.withColumn("payload", F.expr("raise_error('gone')")), at(9))
    assert catalog.table("departments").count() == 6
