"""Batch ingest checked against a plain-Python restatement of its rules."""

from __future__ import annotations

import json
import os

import duckdb
import pytest
from pyspark.sql import Row

import ingest_rules as ref
from comparing import normalize
from hirelake import commands
from hirelake.catalog import HiringCatalog
from hirelake.operators.ingest import run_ingest
from hirelake.plans import ingest_reports
from hirelake.tables import HIRE_BATCHES_SCHEMA


def batch_rows(folder):
    con = duckdb.connect()
    path = os.path.join(folder, "hire_batches.parquet")
    cols = ["batch_id", "target", "received_at", "payload"]
    return [dict(zip(cols, r)) for r in
            con.execute(f"SELECT {', '.join(cols)} FROM read_parquet('{path}')").fetchall()]


@pytest.fixture(params=["sf_mid", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_gate_matches_rules(spark, folder):
    rows = batch_rows(folder)
    got = commands.batch_gate(spark, folder).collect()
    expected = []
    for row in ref.one_per_batch(rows):
        status, n, _ = ref.outcome(row)
        if status == "bad_record":
            status = "ok"
        expected.append((row["batch_id"], row["target"], status, n))
    assert normalize(got) == normalize(expected)


def test_receipt_counts_match_rules(spark, folder):
    rows = batch_rows(folder)
    got = [tuple(r)[:5] for r in commands.ingest_batches(spark, folder).collect()]
    assert normalize(got) == normalize(ref.expected_receipts(rows))


def test_typed_records_match_rules(spark, folder):
    rows = batch_rows(folder)
    got = commands.typed_records(spark, folder).collect()
    expected = []
    for row in ref.one_per_batch(rows):
        if row["target"] != "hired_employees":
            continue
        status, _, _ = ref.outcome(row)
        if status not in ("ok", "bad_record"):
            continue
        for pos, element in enumerate(json.loads(row["payload"])):
            t = ref.type_element(_reparse(element), "hired_employees")
            expected.append((row["batch_id"], pos, t is not None) + (t or (None,) * 5))
    assert normalize(got) == normalize(expected)


def _reparse(element):
    return ref.parse(json.dumps(element))[1] if not isinstance(element, float) else element


def test_appended_and_quarantined_partition_accepted_elements(spark, folder):
    rows = batch_rows(folder)
    plan = ingest_reports.ingest_plan(spark.createDataFrame(rows, HIRE_BATCHES_SCHEMA))
    appended = plan.records("hired_employees").where("complete").select(
        "batch_id", "position", "id", "name", "datetime", "department_id", "job_id").collect()
    quarantined = plan.quarantined("hired_employees").collect()
    assert normalize(appended) == normalize(ref.expected_records(rows, "hired_employees", True))
    assert normalize(quarantined) == normalize(ref.expected_records(rows, "hired_employees", False))
    for target in ("departments", "jobs"):
        got = plan.records(target).where("complete").drop(
            "target", "received_at", "complete").collect()
        assert normalize(got) == normalize(ref.expected_records(rows, target, True))


# Made-up request bodies for the edge cases of the gate and the typing rules.
EDGE_BATCHES = [
    ("b-object", "departments", '{"id":1,"department":"x"}'),
    ("b-empty", "departments", "[]"),
    ("b-1000", "departments", json.dumps([{"id": 10_000 + i, "department": "d"} for i in range(1000)])),
    ("b-1001", "departments", json.dumps([{"id": 10_000 + i, "department": "d"} for i in range(1001)])),
    ("b-malformed", "departments", "[{"),
    ("b-number", "departments", "[1]"),
    ("b-null", "departments", "[null]"),
    ("b-abc", "departments", '[{"id":1,"department":"ok"},{"id":"abc","department":"x"}]'),
    ("b-zero", "departments", '[{"id":0,"department":""}]'),
    ("b-nulls", "departments", '[{"id":null,"department":null}]'),
    ("b-twice", "departments", '[{"id":7,"department":"s"},{"id":7,"department":"s"}]'),
    ("b-extra", "departments", '[{"id":"2","department":"x","extra":1}]'),
    ("b-float-whole", "departments", '[{"id":2.0,"department":"x"}]'),
    ("b-fraction", "departments", '[{"id":1.5,"department":"x"}]'),
    ("b-number-label", "departments", '[{"id":1,"department":7}]'),
    ("b-missing-key", "departments", '[{"id":1}]'),
    ("b-overflow", "departments", '[{"id":9223372036854775808,"department":"x"}]'),
    ("b-max", "departments", '[{"id":9223372036854775807,"department":"x"}]'),
    ("b-times", "hired_employees", json.dumps([
        {"id": 1, "name": "a", "datetime": "2021-03-31T22:00:00-05:00", "department_id": 1, "job_id": 1},
        {"id": 2, "name": "b", "datetime": "2021-05-19", "department_id": 1, "job_id": 1},
        {"id": 3, "name": "c", "datetime": 1639510679, "department_id": 1, "job_id": 1},
        {"id": 4, "name": "d", "datetime": "2021-05-19 10:00:00", "department_id": 1, "job_id": 1},
        {"id": 5, "name": "e", "datetime": "2021-05-19T10:00:00.123456+0100", "department_id": 1,
         "job_id": 1},
        {"id": 6, "name": " f ", "datetime": None, "department_id": 1, "job_id": 1},
    ])),
    ("b-repeated-key", "departments", '[{"id":1,"department":"first","department":"last"}]'),
    ("b-trailing-comma", "departments", '[{"id":1,"department":"x"},]'),
    ("b-bad-time", "hired_employees",
     '[{"id":1,"name":"a","datetime":"yesterday","department_id":1,"job_id":1}]'),
]


def test_edge_batches(spark, tmp_path):
    df = spark.createDataFrame(
        [Row(batch_id=b, target=t, received_at=None, payload=p) for b, t, p in EDGE_BATCHES],
        HIRE_BATCHES_SCHEMA)
    catalog = HiringCatalog(spark, "edge_ingest", location=str(tmp_path / "wh"))
    result = run_ingest(catalog, df.unionByName(df.limit(3)), str(tmp_path / "log"))
    receipts = {r.batch_id: r for r in result.receipts.collect()}
    status = {k: v.status for k, v in receipts.items()}
    assert status["b-object"] == "not_array"
    assert status["b-empty"] == "empty"
    assert status["b-1000"] == "ok" and receipts["b-1000"].inserted == 1000
    assert status["b-1001"] == "too_large"
    assert status["b-malformed"] == "malformed"
    assert status["b-number"] == status["b-null"] == "bad_record"
    assert status["b-abc"] == "bad_record"
    assert status["b-zero"] == "ok" and receipts["b-zero"].inserted == 1
    nulls = receipts["b-nulls"]
    assert (nulls.status, nulls.inserted, nulls.invalid) == ("ok", None, 1)
    assert nulls.quarantine_path is not None
    assert receipts["b-twice"].inserted == 2
    assert status["b-extra"] == status["b-float-whole"] == "ok"
    assert status["b-fraction"] == status["b-number-label"] == "bad_record"
    assert status["b-missing-key"] == "bad_record"
    assert status["b-overflow"] == "bad_record" and status["b-max"] == "ok"
    assert status["b-bad-time"] == "bad_record"
    assert status["b-repeated-key"] == "ok" and status["b-trailing-comma"] == "malformed"
    assert ("last",) in {(r.department,) for r in catalog.table("departments").collect() if r.id == 1}
    assert receipts["b-times"].inserted == 5 and receipts["b-times"].invalid == 1
    assert all(r.quarantine_path is None for r in receipts.values() if r.invalid is None)
    depts = catalog.table("departments").collect()
    assert sorted(r.id for r in depts if r.id in (2, 0, 7)) == [0, 2, 2, 7, 7]
    hires = {r.id: r.datetime for r in catalog.table("hired_employees").collect()}
    import datetime as dt
    assert hires[1] == dt.datetime(2021, 4, 1, 3, 0)
    assert hires[2] == dt.datetime(2021, 5, 19)
    assert hires[3] == dt.datetime(2021, 12, 14, 19, 37, 59)
    assert hires[5] == dt.datetime(2021, 5, 19, 9, 0, 0, 123456)
    # Quarantine keeps null fields as JSON nulls.
    written = spark.read.text(str(tmp_path / "log")).collect()
    texts = [json.loads(r.value) for r in written]
    assert any(t.get("department", "absent") is None and "id" in t for t in texts)
    assert any(t.get("datetime", "absent") is None and t.get("name") == " f " for t in texts)


def test_upsert_latest_arrival_wins(spark):
    import datetime as dt
    from hirelake.operators.ingest import upsert_by_id
    from hirelake.tables import HIRED_EMPLOYEES
    t0, t1 = dt.datetime(2021, 1, 1), dt.datetime(2021, 6, 1)
    stored = spark.createDataFrame([
        (1, "old", t0, 1, 1), (1, "old", t0, 1, 1), (2, "keep", t0, 2, 2), (2, "keep", t0, 2, 2),
        (None, "no id", t0, 3, 3)], HIRED_EMPLOYEES.schema)
    incoming = spark.createDataFrame([
        (1, "early", t0, 1, 1, t0, "b-9", 0),
        (1, "late-small-batch", t0, 1, 1, t1, "b-1", 5),
        (1, "late-big-batch", t0, 1, 1, t1, "b-2", 0),
        (3, "first", t0, 1, 1, t0, "b-1", 1),
        (3, "second", t0, 1, 1, t0, "b-1", 2)],
        "id BIGINT, name STRING, datetime TIMESTAMP, department_id BIGINT, job_id BIGINT, "
        "received_at TIMESTAMP, batch_id STRING, position BIGINT")
    merged = upsert_by_id(stored, incoming, HIRED_EMPLOYEES.columns,
                          ["received_at", "batch_id", "position"])
    got = sorted((r.id or 0, r.name) for r in merged.collect())
    assert got == [(0, "no id"), (1, "late-big-batch"), (2, "keep"), (2, "keep"), (3, "second")]


def test_shape_reports_match_check_sql(spark, folder):
    from comparing import assert_same_rows
    assert_same_rows(commands.replayed_batches(spark, folder), folder,
                     ingest_reports.REPLAYED_BATCHES_SQL)


def test_missing_key_can_be_read_as_null(spark, tmp_path):
    # Made-up request bodies: one record lacks a key, one element is not an object.
    df = spark.createDataFrame([
        Row(batch_id="m-1", target="departments", received_at=None, payload='[{"id":1}]'),
        Row(batch_id="m-2", target="departments", received_at=None, payload='[7]')],
        HIRE_BATCHES_SCHEMA)
    strict = {r.batch_id: r.status for r in
              run_ingest(HiringCatalog(spark, "missing_strict", location=str(tmp_path / "a")),
                         df, str(tmp_path / "la")).receipts.collect()}
    assert strict == {"m-1": "bad_record", "m-2": "bad_record"}
    lenient = {r.batch_id: (r.status, r.inserted, r.invalid) for r in
               run_ingest(HiringCatalog(spark, "missing_null", location=str(tmp_path / "b")),
                          df, str(tmp_path / "lb"), missing="null").receipts.collect()}
    assert lenient == {"m-1": ("ok", None, 1), "m-2": ("bad_record", None, None)}


def test_arrival_lag_counts_match_late_records(spark, folder):
    lag = commands.arrival_lag_by_month(spark, folder).collect()
    late = commands.late_batch_records(spark, folder).count()
    assert sum(r.late_records for r in lag) == late
    plan = ingest_reports.ingest_plan(spark.createDataFrame(batch_rows(folder), HIRE_BATCHES_SCHEMA))
    dated = plan.records("hired_employees").where("datetime IS NOT NULL").count()
    assert sum(r.records for r in lag) == dated
    assert all(r.median_lag_days <= r.p90_lag_days for r in lag)


def test_volume_anomalies_flag_spikes_and_rejection_bursts(spark):
    import datetime as dt
    # Made-up traffic: one job batch of 5 records per hour for 40 hours, one hour
    # with 900 records, and one hour where four batches are malformed.
    def body(n):
        return json.dumps([{"id": i, "job": "x"} for i in range(n)])
    start = dt.datetime(2024, 1, 1)
    rows = [(f"n-{h}", "jobs", start + dt.timedelta(hours=h), body(5)) for h in range(40)]
    rows.append(("spike", "jobs", start + dt.timedelta(hours=50), body(900)))
    rows += [(f"bad-{k}", "jobs", start + dt.timedelta(hours=60), "[{") for k in range(4)]
    plan = ingest_reports.ingest_plan(spark.createDataFrame(rows, HIRE_BATCHES_SCHEMA))
    flagged = {r.window_start: r for r in ingest_reports.volume_anomalies(plan).collect() if r.is_anomaly}
    # From hour 40 on nothing arrives but in these two hours, which is an outage.
    assert set(flagged) == {start + dt.timedelta(hours=h) for h in range(40, 61)}
    assert {h.hour for h, r in flagged.items() if r.batches} == {2, 12}
    assert flagged[start + dt.timedelta(hours=60)].rejected == 4


def _accepted(rows):
    """(row, typed elements) for every ok batch, one delivery per batch_id."""
    out = []
    for row in ref.one_per_batch(rows):
        status, _, typed = ref.outcome(row)
        if status == "ok":
            out.append((row, typed))
    return out


def test_late_records_match_rules(spark, folder):
    import datetime as dt
    rows = batch_rows(folder)
    expected = []
    for row, typed in _accepted(rows):
        if row["target"] != "hired_employees":
            continue
        received = row["received_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        for pos, t in enumerate(typed):
            when = t[2]
            if when is not None and received - when > dt.timedelta(days=30):
                lag = (received - when) // dt.timedelta(days=1)
                expected.append((row["batch_id"], pos, t[0], when, received, lag))
    got = commands.late_batch_records(spark, folder).collect()
    assert expected and normalize(got) == normalize(expected)


def test_daily_summary_matches_rules(spark, folder):
    import datetime as dt
    rows = batch_rows(folder)
    summary = {}
    for row in ref.one_per_batch(rows):
        status, _, typed = ref.outcome(row)
        day = row["received_at"].astimezone(dt.timezone.utc).date()
        s = summary.setdefault((day, row["target"]), [0, 0, 0, 0])
        s[0] += 1
        if status != "ok":
            s[1] += 1
            continue
        complete = sum(1 for t in typed if all(v is not None for v in t))
        s[2] += complete
        s[3] += len(typed) - complete
    expected = [(d, t, *v) for (d, t), v in summary.items()]
    got = commands.ingest_daily_summary(spark, folder).collect()
    assert normalize(got) == normalize(expected)


def test_quarantine_reasons_match_rules(spark, folder):
    rows = batch_rows(folder)
    counts = {}
    for row, typed in _accepted(rows):
        fields = [name for name, _ in ref.SCHEMAS[row["target"]]]
        for t in typed:
            if any(v is None for v in t):
                for name, v in zip(fields, t):
                    if v is None:
                        counts[(row["target"], name)] = counts.get((row["target"], name), 0) + 1
    expected = [(t, f, n) for (t, f), n in counts.items()]
    got = commands.quarantine_reasons(spark, folder).collect()
    assert expected and normalize(got) == normalize(expected)


def test_resent_ids_match_rules(spark, folder):
    rows = batch_rows(folder)
    incoming = {}
    for row, typed in _accepted(rows):
        if row["target"] == "hired_employees":
            for t in typed:
                if all(v is not None for v in t):
                    incoming[t[0]] = incoming.get(t[0], 0) + 1
    path = os.path.join(folder, "hired_employees.parquet")
    stored = dict(duckdb.connect().execute(
        f"SELECT id, count(*) FROM read_parquet('{path}') WHERE id IS NOT NULL GROUP BY id").fetchall())
    expected = [(i, stored[i], n) for i, n in incoming.items() if i in stored]
    got = commands.resent_employee_ids(spark, folder).collect()
    assert expected and normalize(got) == normalize(expected)


def test_report_after_ingest_matches_rules(spark, folder):
    from hirelake.plans import reports
    from hirelake.tables import DEPARTMENTS, HIRED_EMPLOYEES, JOBS, read_table
    rows = batch_rows(folder)
    added = {target: [r[2:] for r in ref.expected_records(rows, target, True)]
             for target in ("hired_employees", "departments", "jobs")}
    specs = {"hired_employees": HIRED_EMPLOYEES, "departments": DEPARTMENTS, "jobs": JOBS}
    tables = {name: read_table(spark, folder, name).unionByName(
        spark.createDataFrame(added[name], spec.schema)) for name, spec in specs.items()}
    expected = reports.hires_by_quarter(tables["hired_employees"], tables["departments"],
                                        tables["jobs"]).collect()
    got = commands.hires_by_quarter_after_ingest(spark, folder).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in expected]


def test_batch_records_match_rules(spark, folder):
    from decimal import Decimal
    rows = batch_rows(folder)
    expected = {}
    for row in ref.one_per_batch(rows):
        ok, value = ref.parse(row["payload"])
        if ok and isinstance(value, list) and 1 <= len(value) <= 1000:
            for pos, element in enumerate(value):
                expected[(row["batch_id"], pos)] = (row["target"], isinstance(element, dict), element)
    got = commands.batch_records(spark, folder).collect()
    assert len(got) == len(expected)
    for r in got:
        target, is_object, element = expected[(r.batch_id, r.position)]
        assert (r.target, r.is_object) == (target, is_object)
        assert json.loads(r.element, parse_float=Decimal) == element


def test_batch_type_reject_matches_rules(spark, folder):
    rows = batch_rows(folder)
    expected = []
    for row in ref.one_per_batch(rows):
        status, _, typed = ref.outcome(row)
        if status == "bad_record":
            bad = [pos for pos, t in enumerate(typed) if t is None]
            expected.append((row["batch_id"], row["target"], bad[0], len(bad)))
    got = commands.batch_type_reject(spark, folder).collect()
    assert expected and normalize(got) == normalize(expected)
