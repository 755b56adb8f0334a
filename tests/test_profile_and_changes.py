"""The profile of sent fields and the changes of Report 1 by run, against plain restatements."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import pytest
from comparing import normalize

import ingest_rules as rules
from hirelake.plans import reports
from hirelake.plans.payload_profile import payload_fields
from hirelake.plans.report_changes import report_changes
from hirelake.tables import HIRE_BATCHES_SCHEMA, HIRING_TABLES, read_table

T0 = dt.datetime(2022, 1, 1)
RUNS = "run_id long, started_at timestamp, finished_at timestamp"


def kind(value):
    if value is None or isinstance(value, bool):
        return "null" if value is None else "boolean"
    return {str: "string", list: "array", dict: "object"}.get(type(value), "number")


@pytest.mark.parametrize("tables", ["sf_small", "odd"])
def test_sent_fields_match_plain_count(spark, request, tables):
    batches = read_table(spark, request.getfixturevalue(tables), "hire_batches")
    made_up = ['{"id": 1, "ID": [], " id": {"x": null}, "id": "last"}', '[{}, 1, null, [{"id": 2}], {"job": true, "\\u0061.b": -0.5e3}]',
               "[]", "oops", "3", '[{"": "é", "`q\'": false}] x']
    batches = batches.unionByName(spark.createDataFrame(
        [(f"m{i}", "elsewhere" if i == 1 else "jobs", T0 + dt.timedelta(hours=i), payload) for i, payload in enumerate(made_up)],
        HIRE_BATCHES_SCHEMA))
    counts, seen = defaultdict(int), defaultdict(dict)
    for batch_id, target, received, payload in {r[0]: tuple(r) for r in batches.collect()}.values():
        readable, body = rules.parse(payload)
        for record in (body if isinstance(body, list) else [body]) if readable else []:
            if isinstance(record, dict):
                fields = {k: kind(v) for k, v in record.items()}
                for field, found in ({c: "missing" for c, _ in rules.SCHEMAS.get(target, [])} | fields).items():
                    counts[target, field, found] += 1
                    seen[target, field, found][batch_id] = received
    expected = [(*k, n, len(seen[k]), min(seen[k].values()), max(seen[k].values())) for k, n in counts.items()]
    assert normalize(payload_fields(batches).collect()) == normalize(expected)


def figures(hires, departments, jobs, on_job):
    """Report 1 as a dictionary of its cells."""
    cells = defaultdict(set)
    for i, _, when, department_id, job_id in hires:
        for d, department in departments:
            for j, job in jobs:
                if None not in (when, d, j, department, job) and d == department_id and j == (job_id if on_job else department_id):
                    cells[department, job, (when.month + 2) // 3].add(i)
    return {cell: len(ids - {None}) for cell, ids in cells.items()}


@pytest.mark.parametrize("job_key", ["department_id", "job_id"])
def test_changes_match_reports_between_runs(spark, job_key):
    rng = random.Random(5)
    one = lambda *values: rng.choice(values)
    hire = lambda *odd: (one(1, 2, 3, 4, *odd), "made up", one(T0, T0 + dt.timedelta(days=100), *odd), one(1, 2, 3, *odd), one(1, 2, *odd))
    state = {"hired_employees": [hire(None) for _ in range(12)], "departments": [(1, "A"), (1, "A"), (None, "N")], "jobs": [(1, "x"), (3, None)]}
    tables = {n: spark.createDataFrame(rows, HIRING_TABLES[n].schema) for n, rows in state.items()}
    runs = [(i, T0 + dt.timedelta(hours=10 * i), None if i == 3 else T0) for i in range(1, 9)]
    new = {"hired_employees": hire, "departments": lambda: (one(1, 2, 3), one("A", "B", "")), "jobs": lambda: (one(1, 2, 3), one("x", "y"))}
    batches, due = [], defaultdict(list)
    for b in range(30):
        hour, name = rng.randrange(90), one(*new)
        rows = [new[name]() for _ in range(2)]
        columns = HIRING_TABLES[name].columns
        sent = [dict(zip(columns, [v.isoformat() if isinstance(v, dt.datetime) else v for v in row])) for row in rows]
        incomplete = dict.fromkeys(columns)
        batches += [(f"b{b}", name, T0 + dt.timedelta(hours=hour), json.dumps([*sent, incomplete]))] * one(1, 2)
        run = next((r[0] for r in runs if r[2] and r[1] >= T0 + dt.timedelta(hours=hour)), None)
        due[run].append((name, rows))
    expected, before = [], figures(*state.values(), job_key == "job_id")
    for run_id, start, _ in runs:
        for name, rows in due[run_id]:
            state[name] += rows
        after = figures(*state.values(), job_key == "job_id")
        expected += [(run_id, start, *cell, before.get(cell), n) for cell, n in after.items() if before.get(cell) != n]
        before = after
    got = report_changes(tables, spark.createDataFrame(batches, HIRE_BATCHES_SCHEMA), spark.createDataFrame(runs, RUNS), job_key)
    assert len(expected) > 10
    assert normalize(got.collect()) == normalize(expected)


def test_changes_lead_to_the_final_report(spark, sf_small):
    tables = {n: read_table(spark, sf_small, n) for n in HIRING_TABLES}
    batches = read_table(spark, sf_small, "hire_batches")
    run = spark.createDataFrame([(1, dt.datetime(2100, 1, 1), T0)], RUNS)
    changes = {tuple(r[2:5]): r[5:] for r in report_changes(tables, batches, run).collect()}
    rows = batches.collect()
    grown = {n: t.unionByName(spark.createDataFrame(
        [r[-len(t.columns):] for r in rules.expected_records(rows, n, True)], t.schema)) for n, t in tables.items()}
    start, end = ({tuple(r[:3]): r[3] for r in reports.hires_by_quarter_long(*t.values()).collect()} for t in (tables, grown))
    assert changes == {cell: (start.get(cell), n) for cell, n in end.items() if start.get(cell) != n}
