"""Estimates within their stated bounds, and plan properties that matter at scale."""

from __future__ import annotations

import math

import duckdb
import os

from hirelake import commands


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW hired_employees AS SELECT * FROM "
                f"read_parquet('{os.path.join(folder, 'hired_employees.parquet')}')")
    return con.execute(sql).fetchall()


def test_approx_distinct_within_bounds(spark, odd):
    exact = {(d, y): e for d, y, e in _duck(odd, """
        SELECT department_id, year(datetime), count(DISTINCT id) FROM hired_employees
        WHERE department_id IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2""")}
    got = {(r.department_id, r.year): r.employees
           for r in commands.approx_distinct_employees_by_department_year(spark, odd).collect()}
    assert got.keys() == exact.keys()
    for key, e in exact.items():
        assert abs(got[key] - e) <= max(2, 0.05 * e)


def test_approx_quarter_report_matches_exact_cells(spark, odd):
    exact = {(r.department, r.job): r for r in commands.hires_by_quarter(spark, odd).collect()}
    approx = {(r.department, r.job): r for r in commands.approx_hires_by_quarter(spark, odd).collect()}
    assert approx.keys() == exact.keys()
    for key, row in exact.items():
        for q in ("Q1", "Q2", "Q3", "Q4"):
            e, c = row[q], approx[key][q]
            if e is None or e == 0:
                assert c == e
            else:
                assert abs(c - e) <= max(2, 0.05 * e)


def test_quantiles_within_rank_error(spark, odd):
    times = {}
    for d, t in _duck(odd, """SELECT department_id, epoch_us(datetime) FROM hired_employees
                              WHERE department_id IS NOT NULL AND datetime IS NOT NULL"""):
        times.setdefault(d, []).append(t)
    rows = commands.approx_hire_time_quantiles(spark, odd).collect()
    assert {r.department_id for r in rows} == set(times)
    import datetime as dt
    epoch = dt.datetime(1970, 1, 1)
    for r in rows:
        ts = times[r.department_id]
        n = len(ts)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            micros = (v - epoch) // dt.timedelta(microseconds=1)
            assert sum(t < micros for t in ts) <= (q + 0.01) * n
            assert sum(t <= micros for t in ts) >= (q - 0.01) * n


def test_frequent_jobs(spark, odd):
    counts = dict(_duck(odd, "SELECT job_id, count(*) FROM hired_employees "
                             "WHERE job_id IS NOT NULL GROUP BY 1"))
    n = sum(counts.values())
    got = {r.job_id: r.hires for r in commands.approx_frequent_jobs(spark, odd).collect()}
    for job, c in counts.items():
        if c >= 0.02 * n:
            assert job in got
        if c < 0.015 * n:
            assert job not in got
    assert all(abs(h - counts[j]) <= 0.005 * n for j, h in got.items())


def test_sample_is_reproducible_and_sized(spark, sf_mid):
    a = commands.sample_hires(spark, sf_mid).collect()
    b = commands.sample_hires(spark, sf_mid).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    n = 32640
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_push_filters_and_prune_columns(spark, sf_mid):
    plan = _plan(commands.hires_by_quarter(spark, sf_mid))
    assert "PushedFilters: [IsNotNull(datetime), IsNotNull(department_id)]" in plan
    assert "ReadSchema: struct<id:bigint,datetime:timestamp,department_id:bigint>" in plan
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_year_filter_reaches_the_scan(spark, sf_mid):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = _plan(commands.departments_above_mean_same_year(spark, sf_mid))
    assert "GreaterThanOrEqual(datetime,2021-01-01" in plan
    assert "LessThan(datetime,2022-01-01" in plan


def test_ingest_typing_stays_on_the_jvm(spark, sf_mid):
    plan = _plan(commands.typed_records(spark, sf_mid))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_report1_shuffles_integer_codes(spark, sf_mid):
    plan = _plan(commands.hires_by_quarter(spark, sf_mid))
    assert "hashpartitioning(dept_code" in plan
    fact_shuffles = [line for line in plan.splitlines()
                     if "hashpartitioning(" in line and "id#" in line and "quarter" in line]
    assert fact_shuffles and all("department#" not in line and "job#" not in line for line in fact_shuffles)
