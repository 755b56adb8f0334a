"""Reports and trends against check SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from comparing import assert_same_rows
from hirelake import commands
from hirelake.operators import quality
from hirelake.plans import reports, trends

CASES = [
    (commands.hires_by_quarter, reports.hires_by_quarter_sql("department_id")),
    (commands.hires_by_quarter_job_key, reports.hires_by_quarter_sql("job_id")),
    (commands.hires_by_quarter_long,
     reports.HIRES_BY_QUARTER_LONG_SQL.format(job_key="department_id")),
    (commands.hires_by_quarter_per_year, reports.HIRES_BY_QUARTER_PER_YEAR_SQL),
    (commands.departments_above_mean, reports.departments_above_mean_sql(2021)),
    (commands.departments_above_mean_same_year, reports.departments_above_mean_sql(2021, 2021)),
    (commands.departments_above_year_mean, reports.DEPARTMENTS_ABOVE_YEAR_MEAN_SQL),
    (commands.hires_by_department_year, trends.HIRES_BY_YEAR_SQL.format(key="department_id")),
    (commands.hires_by_job_year, trends.HIRES_BY_YEAR_SQL.format(key="job_id")),
    (commands.hires_by_department_month, trends.HIRES_BY_DEPARTMENT_MONTH_SQL),
    (commands.department_share_by_year, trends.DEPARTMENT_SHARE_BY_YEAR_SQL),
    (commands.top_jobs_per_department, trends.TOP_JOBS_PER_DEPARTMENT_SQL),
    (commands.department_rank_by_year, trends.DEPARTMENT_RANK_BY_YEAR_SQL),
    (commands.cumulative_hires_by_quarter, trends.CUMULATIVE_HIRES_BY_QUARTER_SQL),
    (commands.year_over_year_department_change, trends.YEAR_OVER_YEAR_DEPARTMENT_CHANGE_SQL),
    (commands.first_last_hire_by_department, trends.FIRST_LAST_HIRE_BY_DEPARTMENT_SQL),
    (commands.department_job_matrix, trends.DEPARTMENT_JOB_MATRIX_SQL),
    (commands.complete_hires, quality.COMPLETE_HIRES_SQL),
    (commands.incomplete_hires, quality.INCOMPLETE_HIRES_SQL),
    (commands.replayed_hire_rows, quality.REPLAYED_HIRE_ROWS_SQL),
    (commands.conflicting_hire_ids, quality.CONFLICTING_HIRE_IDS_SQL),
    (commands.conflicting_department_labels,
     quality.CONFLICTING_LABELS_SQL.format(label="department", table="departments")),
    (commands.conflicting_job_labels, quality.CONFLICTING_LABELS_SQL.format(label="job", table="jobs")),
    (commands.orphan_department_hires,
     quality.ORPHAN_KEYS_SQL.format(key="department_id", table="departments")),
    (commands.orphan_job_hires, quality.ORPHAN_KEYS_SQL.format(key="job_id", table="jobs")),
    (commands.departments_without_hires,
     quality.UNUSED_DIMENSION_ROWS_SQL.format(label="department", table="departments", key="department_id")),
    (commands.jobs_without_hires,
     quality.UNUSED_DIMENSION_ROWS_SQL.format(label="job", table="jobs", key="job_id")),
    (commands.null_profile, quality.NULL_PROFILE_SQL),
    (commands.table_row_counts, quality.TABLE_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_matches_check_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def test_report1_order(spark, sf_mid):
    rows = commands.hires_by_quarter(spark, sf_mid).collect()
    keys = [(r.department, r.job) for r in rows]
    assert keys == sorted(keys)


def test_report2_order(spark, sf_mid):
    counts = [r.hires_count for r in commands.departments_above_mean(spark, sf_mid).collect()]
    assert counts == sorted(counts, reverse=True)


def test_labels_stored_many_times_do_not_multiply_hires(spark):
    # Made-up tables, as they stand after each label was ingested 200 times.
    hires = spark.range(50).selectExpr("id", "'N' AS name", "TIMESTAMP '2021-02-01' AS datetime", "1L AS department_id", "1L AS job_id")
    copies = spark.range(400)
    departments = copies.selectExpr("1L AS id", "concat('D', id % 2) AS department")
    jobs = copies.selectExpr("1L AS id", "'J' AS job")
    for job_key in ("department_id", "job_id"):
        assert reports.labelled_hires(hires, departments, jobs, job_key).count() == 100
        coded, _, _ = reports._coded_facts(reports._dated_facts(hires, job_key), departments, jobs, job_key)
        assert coded.count() == 100
    assert [tuple(r) for r in reports.hires_by_quarter(hires, departments, jobs).collect()] == [
        ("D0", "J", 50, None, None, None), ("D1", "J", 50, None, None, None)]
