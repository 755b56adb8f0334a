"""Hand-derived expected results for the traps of Report 1 and Report 2 on small built tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from hirelake.catalog import HiringCatalog
from hirelake.operators import quality
from hirelake.operators.ingest import run_ingest
from hirelake.plans import reports
from hirelake.tables import DEPARTMENTS, HIRE_BATCHES_SCHEMA, HIRED_EMPLOYEES, JOBS


def utc(text):
    return dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.fixture(scope="module")
def tables(spark):
    departments = spark.createDataFrame(
        [(1, "Ops"), (2, "Sales"), (2, "Sales"), (3, None), (4, "Legal"), (5, "Idle")], DEPARTMENTS.schema)
    jobs = spark.createDataFrame([(1, "Analyst"), (2, "Manager"), (3, "Clerk")], JOBS.schema)
    rows = [
        (1, "a", "2021-01-15T00:00:00+00:00", 1, 2),
        (1, "a", "2021-01-15T00:00:00+00:00", 1, 2),
        (2, "", "2022-02-01T00:00:00+00:00", 1, 2),
        (3, "c", "2021-03-31T22:00:00-05:00", 1, 1),
        (None, "d", "2021-08-01T00:00:00+00:00", 2, 1),
        (4, "e", "2020-11-01T00:00:00+00:00", 2, None),
        (5, "f", None, 2, 1),
        (6, "g", "2021-05-01T00:00:00+00:00", 3, 3),
        (7, "h", "2020-05-01T00:00:00+00:00", 3, 3),
        (8, "i", "2020-06-01T00:00:00+00:00", 3, 3),
        (9, "j", "2021-10-01T00:00:00+00:00", 4, 1),
        (10, "k", "2021-12-01T00:00:00+00:00", 4, 1),
        (11, "l", "2021-02-01T00:00:00+00:00", 99, 1),
        (12, "m", "2021-02-02T00:00:00+00:00", 99, 1),
        (13, "n", "2021-02-03T00:00:00+00:00", 99, 1),
        (14, "o", "2021-06-01T00:00:00+00:00", None, 1),
    ]
    hires = spark.createDataFrame(
        [(i, n, utc(t) if t else None, d, j) for i, n, t, d, j in rows], HIRED_EMPLOYEES.schema)
    return hires, departments, jobs


def collect(df):
    return [tuple(r) for r in df.collect()]


def test_report1_as_published(tables):
    assert collect(reports.hires_by_quarter(*tables)) == [
        ("Ops", "Analyst", 2, 1, None, None), ("Sales", "Manager", None, None, 0, 1)]


def test_report1_job_key(tables):
    assert collect(reports.hires_by_quarter(*tables, job_key="job_id")) == [
        ("Legal", "Analyst", None, None, None, 2), ("Ops", "Analyst", None, 1, None, None),
        ("Ops", "Manager", 2, None, None, None), ("Sales", "Analyst", None, None, 0, None)]


def test_report2_as_published(tables):
    hires, departments, _ = tables
    assert collect(reports.departments_above_mean(hires, departments)) == [
        (1, "Ops", 4), (2, "Sales", 3), (2, "Sales", 3), (3, None, 3)]


def test_report2_counts_in_2021(tables):
    hires, departments, _ = tables
    assert collect(reports.departments_above_mean(hires, departments, 2021, 2021)) == [(1, "Ops", 3)]


def test_report2_year_without_hires(tables):
    hires, departments, _ = tables
    assert collect(reports.departments_above_mean(hires, departments, baseline_year=1990)) == []


def test_completeness_split(tables):
    hires, _, _ = tables
    assert quality.complete_rows(hires).count() == 12
    assert quality.incomplete_rows(hires).count() == 4


# Made up for this test: a few requests in which some records lack a value.
SMOKE = [
    ("first", "departments", [{"id": 7, "department": "Bakery"}, {"id": None, "department": "Garden"}]),
    ("second", "jobs", [{"id": 7, "job": "Miller"}, {"id": 8, "job": "Driver"}]),
    ("third", "hired_employees",
     [{"id": n, "name": f"N{n}", "datetime": f"2021-{month}-03T08:00:00Z", "department_id": 7, "job_id": 8}
      for n, month in ((11, "02"), (12, "02"), (13, "11"))]
     + [{"id": 14, "name": None, "datetime": "2021-05-03T08:00:00Z", "department_id": 7, "job_id": 8}]),
]


def test_smoke_batches_from_empty_tables(spark, tmp_path):
    batches = spark.createDataFrame(
        [(b, t, dt.datetime(2021, 7, 28), json.dumps(body)) for b, t, body in SMOKE], HIRE_BATCHES_SCHEMA)
    catalog = HiringCatalog(spark, "smoke_batches", location=str(tmp_path / "wh"))
    for name in ("hired_employees", "departments", "jobs"):
        catalog.create_empty(name)
    result = run_ingest(catalog, batches, str(tmp_path / "log"))
    got = {r.batch_id: (r.inserted, r.invalid) for r in result.receipts.collect()}
    assert got == {"first": (1, 1), "second": (2, None), "third": (3, 1)}
    hires, departments, jobs = (catalog.table(n) for n in ("hired_employees", "departments", "jobs"))
    assert collect(reports.hires_by_quarter(hires, departments, jobs)) == [
        ("Bakery", "Miller", 2, None, None, 1)]
    assert collect(reports.departments_above_mean(hires, departments)) == []
