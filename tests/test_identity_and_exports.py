"""Identity matching against a brute-force union-find; stored SQL, JSON export and forecasts."""

from __future__ import annotations

import json
import os
import re
import unicodedata

import duckdb

from comparing import normalize
from hirelake import commands
from hirelake.operators import identity
from hirelake.tables import HIRED_EMPLOYEES


def _key(name: str) -> str:
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", name).lower().strip())


def _hire_rows(folder):
    path = os.path.join(folder, "hired_employees.parquet")
    return duckdb.connect().execute(
        f"SELECT id, name, timezone('UTC', datetime) FROM read_parquet('{path}')").fetchall()


def _groups(rows):
    groups = {}
    for i, name, t in rows:
        if i is None or name is None or t is None:
            continue
        k = _key(name)
        if k:
            groups.setdefault((k, t), set()).add(i)
    return groups


def test_potential_duplicates_match_brute_force(spark, odd):
    expected = [(k, t, sorted(ids)) for (k, t), ids in _groups(_hire_rows(odd)).items() if len(ids) >= 2]
    got = commands.potential_duplicate_hires(spark, odd).collect()
    assert expected and normalize(got) == normalize(expected)


def test_identity_clusters_match_union_find(spark, odd):
    rows = _hire_rows(odd)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, _, _ in rows:
        if i is not None:
            parent.setdefault(i, i)
    for ids in _groups(rows).values():
        ids = sorted(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            parent[max(a, b)] = min(a, b)
    members = {}
    for i in parent:
        members.setdefault(find(i), []).append(i)
    expected = [(i, min(ms), len(ms)) for ms in members.values() for i in ms]
    got = commands.employee_identity_clusters(spark, odd).collect()
    assert normalize(got) == normalize(expected)
    assert max(r[2] for r in expected) >= 2


def test_chain_of_links_is_one_cluster(spark):
    # Made-up rows: 1-2 share one key, 2-3 another, 3-4 a third; 5 stands alone.
    import datetime as dt
    t1, t2, t3 = dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1), dt.datetime(2021, 3, 1)
    rows = [(4, "Ana", t1, 1, 1), (3, " ana ", t1, 1, 1), (3, "Bo", t2, 1, 1), (2, "BO", t2, 1, 1),
            (2, "Cy Dee", t3, 1, 1), (1, "cy  dee", t3, 1, 1), (5, "", t1, 1, 1),
            (None, "Ana", t1, 1, 1)]
    df = spark.createDataFrame(rows, HIRED_EMPLOYEES.schema)
    got = sorted(tuple(r) for r in identity.connected_ids(df).collect())
    assert got == [(1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 1, 4), (5, 5, 1)]


def test_stored_sql_equals_dataframe_report(spark, sf_mid):
    stored = commands.stored_sql_report(spark, sf_mid).collect()
    frame = commands.hires_by_quarter(spark, sf_mid).collect()
    assert [tuple(r) for r in stored] == [tuple(r) for r in frame]


def test_json_export_keeps_null_cells(spark, odd):
    lines = [json.loads(r.json) for r in commands.report_json_export(spark, odd).collect()]
    report = commands.hires_by_quarter(spark, odd).collect()
    assert len(lines) == len(report)
    assert all(set(obj) == {"department", "job", "Q1", "Q2", "Q3", "Q4"} for obj in lines)
    expected = sorted(tuple(r) for r in report)
    assert sorted(tuple(o[k] for k in ("department", "job", "Q1", "Q2", "Q3", "Q4"))
                  for o in lines) == expected


def test_forecast_shape(spark, sf_mid):
    rows = commands.forecast_department_hires(spark, sf_mid).collect()
    assert rows and all(r.forecast_hires >= 0 for r in rows)
    per_department = {}
    for r in rows:
        per_department.setdefault(r.department_id, []).append((r.year, r.quarter))
    assert all(len(v) == 4 for v in per_department.values())


def test_stored_report2_equals_dataframe_report(spark, odd):
    from hirelake.plans import reports, stored
    from hirelake.tables import read_table
    hires, departments = read_table(spark, odd, "hired_employees"), read_table(spark, odd, "departments")
    hires.createOrReplaceTempView("stored_r2_hires")
    departments.createOrReplaceTempView("stored_r2_departments")
    got = stored.run_report(spark, "departments_above_mean",
                            {"hired_employees": "stored_r2_hires", "departments": "stored_r2_departments"},
                            baseline_year=2021)
    expected = reports.departments_above_mean(hires, departments, baseline_year=2021)
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in expected.collect()]
    assert stored.report_names() == ["departments_above_mean", "hires_by_quarter"]
    for view in ("stored_r2_hires", "stored_r2_departments"):
        spark.catalog.dropTempView(view)


def test_forecast_extends_a_linear_series(spark):
    import datetime as dt
    from hirelake.plans import forecast
    from hirelake.tables import HIRED_EMPLOYEES
    # Made-up history: department 1 hires 10, 20, ..., 120 in twelve consecutive quarters.
    rows, next_id = [], 1
    for k in range(12):
        year, quarter = 2021 + k // 4, k % 4 + 1
        when = dt.datetime(year, 3 * quarter - 2, 15)
        for _ in range(10 * (k + 1)):
            rows.append((next_id, "n", when, 1, 1))
            next_id += 1
    df = spark.createDataFrame(rows, HIRED_EMPLOYEES.schema)
    got = [(r.year, r.quarter, round(r.forecast_hires, 6))
           for r in forecast.forecast_hires(df, horizon=4).orderBy("year", "quarter").collect()]
    assert got == [(2024, 1, 130.0), (2024, 2, 140.0), (2024, 3, 150.0), (2024, 4, 160.0)]
