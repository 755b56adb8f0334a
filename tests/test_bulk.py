"""Bulk CSV loads checked against a character-by-character reader."""

from __future__ import annotations

import os

import duckdb
import pytest

import csv_rules as ref
from comparing import normalize
from hirelake import commands
from hirelake.catalog import HiringCatalog
from hirelake.operators import bulk
from hirelake.tables import CSV_UPLOADS_SCHEMA


def upload_rows(folder):
    path = os.path.join(folder, "csv_uploads.parquet")
    return duckdb.connect().execute(
        f"SELECT file_path, target, content FROM read_parquet('{path}')").fetchall()


@pytest.fixture(params=["sf_mid", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_file_check_matches_rules(spark, folder):
    expected = []
    for path, target, content in upload_rows(folder):
        status, n, first_bad, _ = ref.check_file(content, target)
        expected.append((path, target, status, n, first_bad))
    got = commands.csv_file_check(spark, folder).collect()
    assert normalize(got) == normalize(expected)


def test_loaded_rows_match_rules(spark, folder):
    expected = {"hired_employees": [], "departments": [], "jobs": []}
    for _, target, content in upload_rows(folder):
        status, _, _, rows = ref.check_file(content, target)
        if status == "loaded" and target in expected:
            expected[target].extend(rows)
    got = commands.csv_load_hired_employees(spark, folder).collect()
    assert normalize(got) == normalize(expected["hired_employees"])
    got = commands.csv_load_departments(spark, folder).collect()
    assert normalize(got) == normalize(expected["departments"])


# Made-up department files covering the CSV rules.
GOOD = 'id,department\r\n1,"a, b"\n2,b,extra\n3,"x ""y"" z"\n4,\n5,""\n6,"Night\nDesk"\n7, padded '
SHORT = "id,department\n1,a\n2\n"
BAD_ID = "1,first line is skipped\nzz,b\n"
NO_HEADER = "9,dropped\n10,kept\n"


def _files(spark, contents):
    rows = [(f"f{i}.csv", "departments", None, c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, CSV_UPLOADS_SCHEMA)


def test_department_rules(spark, tmp_path):
    catalog = HiringCatalog(spark, "bulk_rules", location=str(tmp_path / "wh"))
    summary = bulk.load_tables(catalog, _files(spark, [GOOD, SHORT, BAD_ID, NO_HEADER]),
                               ["departments"]).collect()
    assert [tuple(r) for r in summary] == [("departments", 2, 2, 8)]
    rows = sorted(tuple(r) for r in catalog.table("departments").collect())
    assert rows == [(1, "a, b"), (2, "b"), (3, 'x "y" z'), (4, None), (5, ""),
                    (6, "Night\nDesk"), (7, " padded "), (10, "kept")]


def test_failed_load_keeps_old_table(spark, tmp_path):
    catalog = HiringCatalog(spark, "bulk_keep", location=str(tmp_path / "wh"))
    bulk.load_tables(catalog, _files(spark, [GOOD]), ["departments"])
    before = sorted(tuple(r) for r in catalog.table("departments").collect())
    broken = _files(spark, [GOOD]).selectExpr("file_path", "target", "uploaded_at",
                                              "raise_error('disk gone') AS content")
    with pytest.raises(Exception):
        bulk.load_tables(catalog, broken, ["departments"])
    assert sorted(tuple(r) for r in catalog.table("departments").collect()) == before


def test_loading_twice_gives_same_table(spark, tmp_path):
    catalog = HiringCatalog(spark, "bulk_twice", location=str(tmp_path / "wh"))
    files = _files(spark, [GOOD, NO_HEADER])
    bulk.load_tables(catalog, files, ["departments"])
    once = sorted(tuple(r) for r in catalog.table("departments").collect())
    bulk.load_tables(catalog, files, ["departments"])
    assert sorted(tuple(r) for r in catalog.table("departments").collect()) == once


def test_replace_table_keeps_old_rows_on_failure(spark, tmp_path):
    from hirelake.catalog import replace_table
    spark.sql(f"CREATE DATABASE IF NOT EXISTS results_db LOCATION '{tmp_path / 'db'}'")
    replace_table(spark, "`results_db`.`counts`", spark.createDataFrame([(1, 2)], "a INT, b INT"))
    broken = spark.createDataFrame([(3, 4)], "a INT, b INT").selectExpr("raise_error('lost') AS a", "b")
    with pytest.raises(Exception):
        replace_table(spark, "`results_db`.`counts`", broken)
    assert [tuple(r) for r in spark.table("results_db.counts").collect()] == [(1, 2)]
    replace_table(spark, "`results_db`.`counts`", spark.createDataFrame([(5, 6)], "a INT, b INT"))
    assert [tuple(r) for r in spark.table("results_db.counts").collect()] == [(5, 6)]


def test_replacing_a_table_made_elsewhere_keeps_it_aside(spark, tmp_path):
    from hirelake.catalog import HiringCatalog
    spark.sql(f"CREATE DATABASE IF NOT EXISTS outside_db LOCATION '{tmp_path / 'db'}'")
    spark.sql("CREATE TABLE outside_db.departments (id BIGINT, department STRING) USING parquet")
    spark.sql("INSERT INTO outside_db.departments VALUES (1, 'kept')")
    catalog = HiringCatalog(spark, "outside_db")
    catalog.replace("departments", spark.createDataFrame([(2, "new")], "id BIGINT, department STRING"))
    assert [tuple(r) for r in catalog.table("departments").collect()] == [(2, "new")]
    retired = [t.name for t in spark.catalog.listTables("outside_db") if "retired" in t.name]
    assert len(retired) == 1
    assert [tuple(r) for r in spark.table(f"outside_db.{retired[0]}").collect()] == [(1, "kept")]
    catalog.replace("departments", spark.createDataFrame([(3, "newer")], "id BIGINT, department STRING"))
    assert len([t for t in spark.catalog.listTables("outside_db") if "retired" in t.name]) == 1


def _loaded_by_rules(folder):
    tables = {"hired_employees": [], "departments": [], "jobs": []}
    files = {name: [0, 0] for name in tables}
    for _, target, content in upload_rows(folder):
        status, _, _, rows = ref.check_file(content, target)
        if target not in tables:
            continue
        files[target][0 if status == "loaded" else 1] += 1
        if status == "loaded":
            tables[target].extend(rows)
    return tables, files


def test_load_all_summary_matches_rules(spark, folder):
    tables, files = _loaded_by_rules(folder)
    expected = [(name, files[name][0], files[name][1], len(rows)) for name, rows in tables.items()]
    assert normalize(commands.csv_load_all(spark, folder).collect()) == normalize(expected)


def test_report_from_csv_matches_rules(spark, folder):
    from hirelake.plans import reports
    from hirelake.tables import DEPARTMENTS, HIRED_EMPLOYEES, JOBS
    tables, _ = _loaded_by_rules(folder)
    expected = reports.hires_by_quarter(
        spark.createDataFrame(tables["hired_employees"], HIRED_EMPLOYEES.schema),
        spark.createDataFrame(tables["departments"], DEPARTMENTS.schema),
        spark.createDataFrame(tables["jobs"], JOBS.schema)).collect()
    got = commands.hires_by_quarter_from_csv(spark, folder).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in expected]
