"""Runnable jobs: each takes a session and a folder of Parquet tables and returns a DataFrame.

The folder holds the hiring tables (``hired_employees``, ``departments``,
``jobs``) and, for ingest and bulk-load jobs, the received requests
(``hire_batches``) and uploaded CSV files (``csv_uploads``).  Jobs that write
(ingest, loads, snapshots, restores) create a fresh workspace under the
shared folder named by ``spark.checkpoint.dir`` and never touch the input
folder.

Each job is a thin composition of the library's operators and reports; the
docstring says what it returns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hirelake import maintenance
from hirelake.catalog import HiringCatalog, replace_table
from hirelake.operators import bulk, identity, quality, retention, run_history, salvage, snapshots
from hirelake.operators.ingest import read_quarantine, run_ingest, upsert_by_id
from hirelake.plans import (
    approx, forecast, ingest_reports, label_history, payload_profile, report_changes, reports, stored, trends)
from hirelake.sources import exports
from hirelake.session import configure
from hirelake.sources import csv_files
from hirelake.tables import HIRED_EMPLOYEES, HIRING_TABLES, read_table
from hirelake.workspace import Workspace


def _hires(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(configure(spark), folder, "hired_employees")


def _dims(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    configure(spark)
    return (read_table(spark, folder, "hired_employees"),
            read_table(spark, folder, "departments"),
            read_table(spark, folder, "jobs"))


# -- Report 1 and Report 2 --------------------------------------------------

def hires_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Report 1: distinct hire ids per department and job label by quarter, years pooled.

    The job label is matched on ``department_id``, the report's established definition.
    """
    return reports.hires_by_quarter(*_dims(spark, folder))


def hires_by_quarter_job_key(spark: SparkSession, folder: str) -> DataFrame:
    """Report 1 with the job label matched on ``job_id`` (the corrected reading)."""
    return reports.hires_by_quarter(*_dims(spark, folder), job_key="job_id")


def hires_by_quarter_long(spark: SparkSession, folder: str) -> DataFrame:
    """Report 1 unpivoted: ``(department, job, quarter, hires)``."""
    return reports.hires_by_quarter_long(*_dims(spark, folder))


def approx_hires_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Report 1 with HyperLogLog++ distinct counts, for very large hire tables."""
    return reports.hires_by_quarter(*_dims(spark, folder), approximate=True)


def departments_above_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Report 2: departments whose all-time hire rows exceed the 2021 per-department mean."""
    hires, departments, _ = _dims(spark, folder)
    return reports.departments_above_mean(hires, departments, baseline_year=2021)


def departments_above_mean_same_year(spark: SparkSession, folder: str) -> DataFrame:
    """Report 2 with both counts and mean taken over 2021 only."""
    hires, departments, _ = _dims(spark, folder)
    return reports.departments_above_mean(hires, departments, baseline_year=2021, count_year=2021)


def departments_above_year_mean(spark: SparkSession, folder: str) -> DataFrame:
    """For every year, departments hiring more than that year's per-department mean."""
    hires, departments, _ = _dims(spark, folder)
    return reports.departments_above_year_mean(hires, departments)


# -- trends -----------------------------------------------------------------

def hires_by_department_year(spark: SparkSession, folder: str) -> DataFrame:
    """Hire rows and distinct employees per department id and UTC year."""
    return trends.hires_by_year(_hires(spark, folder), "department_id")


def hires_by_job_year(spark: SparkSession, folder: str) -> DataFrame:
    """Hire rows and distinct employees per job id and UTC year."""
    return trends.hires_by_year(_hires(spark, folder), "job_id")


def hires_by_department_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly hire rows per department id."""
    return trends.hires_by_department_month(_hires(spark, folder))


def department_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each department's share of a year's hire rows."""
    return trends.department_share_by_year(_hires(spark, folder))


def top_jobs_per_department(spark: SparkSession, folder: str) -> DataFrame:
    """The three most hired job ids of each department, all time."""
    return trends.top_jobs_per_department(_hires(spark, folder), 3)


def department_rank_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Departments ranked by hire rows within each year."""
    return trends.department_rank_by_year(_hires(spark, folder))


def cumulative_hires_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Hire rows per department and quarter with a running total."""
    return trends.cumulative_hires_by_quarter(_hires(spark, folder))


def year_over_year_department_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each department's yearly hire rows against the previous year."""
    return trends.year_over_year_department_change(_hires(spark, folder))


def first_last_hire_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest hire time per department id."""
    return trends.first_last_hire_by_department(_hires(spark, folder))


def department_job_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Hire rows and distinct employees for every department and job id pair."""
    return trends.department_job_matrix(_hires(spark, folder))


# -- estimates ----------------------------------------------------------------

def approx_distinct_employees_by_department_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct employee ids per department and year (HyperLogLog++)."""
    return approx.distinct_employees_by_department_year(_hires(spark, folder))


def approx_hire_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile hire time per department."""
    return approx.hire_time_quantiles(_hires(spark, folder))


def approx_frequent_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Job ids holding at least about 2% of all hire rows, with their counts."""
    return approx.frequent_jobs(_hires(spark, folder))


def sample_hires(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible 1% Bernoulli sample of hire rows."""
    return approx.sample_rows(_hires(spark, folder), 0.01, seed=20210101)


# -- data checks --------------------------------------------------------------

def complete_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Hire rows with a value in every column."""
    return quality.complete_rows(_hires(spark, folder))


def incomplete_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Hire rows with at least one null column."""
    return quality.incomplete_rows(_hires(spark, folder))


def replayed_hire_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Hire rows stored more than once, with the number of copies."""
    return quality.replayed_rows(_hires(spark, folder))


def conflicting_hire_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Employee ids carrying more than one different record."""
    return quality.conflicting_ids(_hires(spark, folder))


def conflicting_department_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Department ids on several rows, and how many labels they carry."""
    return quality.conflicting_labels(read_table(configure(spark), folder, "departments"), "department")


def conflicting_job_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Job ids on several rows, and how many titles they carry."""
    return quality.conflicting_labels(read_table(configure(spark), folder, "jobs"), "job")


def orphan_department_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Department ids used by hires that the departments table lacks."""
    hires, departments, _ = _dims(spark, folder)
    return quality.orphan_keys(hires, "department_id", departments)


def orphan_job_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Job ids used by hires that the jobs table lacks."""
    hires, _, jobs = _dims(spark, folder)
    return quality.orphan_keys(hires, "job_id", jobs)


def departments_without_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Departments that no hire row points to."""
    hires, departments, _ = _dims(spark, folder)
    return quality.unused_dimension_rows(departments, "department", hires, "department_id")


def jobs_without_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs that no hire row points to by ``job_id``."""
    hires, _, jobs = _dims(spark, folder)
    return quality.unused_dimension_rows(jobs, "job", hires, "job_id")


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row and null counts for every column of the three hiring tables."""
    hires, departments, jobs = _dims(spark, folder)
    return quality.null_profile({"hired_employees": hires, "departments": departments, "jobs": jobs})


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the three hiring tables."""
    hires, departments, jobs = _dims(spark, folder)
    return quality.row_counts({"hired_employees": hires, "departments": departments, "jobs": jobs})


# -- ingest ---------------------------------------------------------------------

def _batches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(configure(spark), folder, "hire_batches")


def batch_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Each received batch classified by the shape checks alone."""
    return ingest_reports.batch_gate(_batches(spark, folder))


def batch_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per array element of every shape-valid batch."""
    return ingest_reports.batch_records(_batches(spark, folder))


def typed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Elements of shape-valid hire batches typed onto the hired_employees schema."""
    return ingest_reports.typed_records(_batches(spark, folder))


def batch_type_reject(spark: SparkSession, folder: str) -> DataFrame:
    """Shape-valid batches that ingest rejects whole because an element cannot be typed."""
    return ingest_reports.batch_type_reject(_batches(spark, folder))


def _ingested(spark: SparkSession, folder: str, with_current_rows: bool = False):
    """Ingest every batch into a fresh workspace.

    The target tables start empty unless ``with_current_rows`` copies the
    folder's tables in first; the appended rows are the same either way.
    """
    ws = Workspace.create(spark, "ingest")
    if with_current_rows:
        ws.seed_from(folder)
    result = run_ingest(ws.catalog, _batches(spark, folder), ws.quarantine_root)
    return ws, result


def ingest_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every received batch into a fresh workspace and return one receipt per batch."""
    _, result = _ingested(spark, folder)
    return result.receipts


def ingest_hired_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every batch; return the records that hired_employees, empty before, now holds."""
    ws, _ = _ingested(spark, folder)
    return ws.catalog.table("hired_employees")


def ingest_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every batch; return the records that departments, empty before, now holds."""
    ws, _ = _ingested(spark, folder)
    return ws.catalog.table("departments")


def ingest_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every batch; return the records that jobs, empty before, now holds."""
    ws, _ = _ingested(spark, folder)
    return ws.catalog.table("jobs")


def quarantine_hired_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every batch; return the hire records in the quarantine files, with batch and position."""
    ws, _ = _ingested(spark, folder)
    return read_quarantine(spark, ws.quarantine_root, HIRED_EMPLOYEES)


def hires_by_quarter_after_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every batch, then Report 1 over the tables as they now stand."""
    ws, _ = _ingested(spark, folder, with_current_rows=True)
    cat = ws.catalog
    return reports.hires_by_quarter(cat.table("hired_employees"), cat.table("departments"),
                                    cat.table("jobs"))


def quarantine_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Incomplete records of accepted batches per target and null field."""
    return ingest_reports.quarantine_reasons(ingest_reports.ingest_plan(_batches(spark, folder)))


def late_batch_records(spark: SparkSession, folder: str) -> DataFrame:
    """Hire records arriving more than 30 days after their hire time."""
    return ingest_reports.late_records(ingest_reports.ingest_plan(_batches(spark, folder)), 30)


def ingest_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Batches, rejections, inserted and quarantined records per arrival date and target."""
    return ingest_reports.daily_summary(ingest_reports.ingest_plan(_batches(spark, folder)), "day")


def resent_employee_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming employee ids that hired_employees already holds."""
    plan = ingest_reports.ingest_plan(_batches(spark, folder))
    return ingest_reports.resent_employee_ids(plan, _hires(spark, folder))


def replayed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads received more than once, under one batch id or several."""
    return ingest_reports.replayed_batches(_batches(spark, folder))


def upsert_hires_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Merge accepted hire records into hired_employees by id (latest arrival wins) and return the table."""
    ws = Workspace.create(spark, "upsert")
    plan = ingest_reports.ingest_plan(_batches(spark, folder))
    incoming = plan.records("hired_employees").where("complete")
    merged = upsert_by_id(_hires(spark, folder), incoming, HIRED_EMPLOYEES.columns,
                          ["received_at", "batch_id", "position"])
    ws.catalog.replace("hired_employees", merged)
    return ws.catalog.table("hired_employees")


def ingest_receipts_history(spark: SparkSession, folder: str) -> DataFrame:
    """Let every scheduled run ingest the batches it took; return the history of all receipts."""
    ws = Workspace.create(spark, "history")
    runs = read_table(configure(spark), folder, "ingest_runs")
    return run_history.record_runs(ws.catalog, runs, _batches(spark, folder), ws.quarantine_root, f"{ws.root}/pending")


def report_changes_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Which figures of Report 1 each scheduled ingest run changed, from what to what."""
    tables = dict(zip(("hired_employees", "departments", "jobs"), _dims(spark, folder)))
    return report_changes.report_changes(tables, _batches(spark, folder), read_table(spark, folder, "ingest_runs"))


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and value types that senders put into records of each table, and since when."""
    return payload_profile.payload_fields(_batches(spark, folder))


def salvage_rejected_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Recover the good records of rejected batches; what became of each of their elements."""
    ws = Workspace.create(spark, "salvage")
    return salvage.salvage(ws.catalog, _batches(spark, folder), ws.quarantine_root, f"{ws.root}/pending")


def dimension_label_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the periods in which each department and job id carried a label to a table and return it."""
    ws = Workspace.create(spark, "labels")
    table = ws.catalog.qualified("dimension_label_history")
    replace_table(spark, table, label_history.dimension_label_history(ingest_reports.ingest_plan(_batches(spark, folder))))
    return spark.table(table)


# -- bulk loads from CSV ------------------------------------------------------------

def _uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(configure(spark), folder, "csv_uploads")


def csv_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a load would take or reject each uploaded CSV file, and why."""
    return csv_files.file_verdicts(_uploads(spark, folder), HIRING_TABLES)


def _loaded(spark: SparkSession, folder: str, tables: list[str] | None = None):
    ws = Workspace.create(spark, "csvload")
    summary = bulk.load_tables(ws.catalog, _uploads(spark, folder), tables)
    return ws, summary


def csv_load_hired_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Replace hired_employees from its uploaded CSV files; return the loaded table."""
    ws, _ = _loaded(spark, folder, ["hired_employees"])
    return ws.catalog.table("hired_employees")


def csv_load_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Replace departments from its uploaded CSV files; return the loaded table."""
    ws, _ = _loaded(spark, folder, ["departments"])
    return ws.catalog.table("departments")


def csv_load_all(spark: SparkSession, folder: str) -> DataFrame:
    """Load all three tables from their CSV files; files loaded and rejected and rows per table."""
    _, summary = _loaded(spark, folder)
    return summary


def hires_by_quarter_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load all three tables from CSV, then Report 1 over what was loaded."""
    ws, _ = _loaded(spark, folder)
    cat = ws.catalog
    return reports.hires_by_quarter(cat.table("hired_employees"), cat.table("departments"),
                                    cat.table("jobs"))


# -- snapshots -------------------------------------------------------------------

def backup_table(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot hired_employees under today's UTC date and return the snapshot read back."""
    ws = Workspace.create(spark, "backup").attach_from(folder, ("hired_employees",))
    today = snapshots.utc_today()
    snapshots.backup_tables(ws.catalog, ws.backup_root, ["hired_employees"], today)
    return snapshots.read_snapshot(spark, ws.backup_root, "hired_employees", today)


def backup_all(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot every hiring table under one shared date; rows per snapshot."""
    ws = Workspace.create(spark, "backup").attach_from(folder)
    return snapshots.backup_tables(ws.catalog, ws.backup_root, None, snapshots.utc_today())


def snapshot_retention(spark: SparkSession, folder: str) -> DataFrame:
    """The dated snapshots in the listed backup store, and which of them have expired on 2025-01-01 after 365 days."""
    return retention.list_snapshots(read_table(configure(spark), folder, "snapshot_files"), dt.date(2025, 1, 1), 365)


def named_database_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """Load, back up, ingest into and restore a database by name; each table's rows after each command.

    Every command opens the database anew, as separate runs do.
    """
    ws = Workspace.create(spark, "maintenance")
    date, rows = snapshots.utc_today(), []

    def after(command: str, counts: DataFrame) -> None:
        rows.extend((command, *row) for row in counts.collect())

    def opened() -> HiringCatalog:
        return HiringCatalog(spark, ws.catalog.database)

    after("load", bulk.load_tables(opened(), _uploads(spark, folder)).select("table_name", "row_count"))
    after("backup", maintenance.backup(opened(), ws.backup_root, date=date).select("table_name", "snapshot_rows"))
    run_ingest(opened(), _batches(spark, folder), ws.quarantine_root)
    after("ingest", opened().row_counts())
    after("restore", maintenance.restore(opened(), ws.backup_root, date))
    return spark.createDataFrame(rows, "stage string, table_name string, row_count long")


# -- identities, stored reports, exports, forecasts ------------------------------

def distinct_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Write hired_employees without exact repeated rows to a table and return it."""
    ws = Workspace.create(spark, "distinct")
    ws.catalog.replace("hired_employees", quality.distinct_rows(_hires(spark, folder)))
    return ws.catalog.table("hired_employees")


def potential_duplicate_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct employee ids sharing a normalized name and the exact hire time."""
    return identity.potential_duplicates(_hires(spark, folder))


def employee_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Employee ids grouped into identities by shared normalized name and hire time, transitively."""
    return identity.connected_ids(_hires(spark, folder))


@contextmanager
def _views(spark: SparkSession, folder: str) -> Iterator[dict[str, str]]:
    """Temporary views of a folder's hiring tables, by table name; reports read from them need them no longer than this."""
    token, views = Workspace.token(), {}
    for name, df in zip(("hired_employees", "departments", "jobs"), _dims(spark, folder)):
        views[name] = f"{name}_{token}"
        df.createOrReplaceTempView(views[name])
    try:
        yield views
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


def stored_sql_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stored SQL file of Report 1 against the tables of ``folder``."""
    with _views(spark, folder) as views:
        return stored.run_report(spark, "hires_by_quarter", views)


def stored_reports_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Run both stored reports by name; their rows as JSON objects."""
    with _views(spark, folder) as views:
        return stored.report_json(spark, "hires_by_quarter", views).unionByName(
            stored.report_json(spark, "departments_above_mean", views, baseline_year=2021))


def report_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write Report 1 as JSON lines (null cells kept) to an output folder; return the lines."""
    ws = Workspace.create(spark, "export")
    out = f"{ws.root}/reports/hires_by_quarter"
    exports.write_json_lines(reports.hires_by_quarter(*_dims(spark, folder)), out)
    return spark.read.text(out).withColumnRenamed("value", "json")


def forecast_department_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Next four quarters of hires per department: linear trend plus quarterly seasonality."""
    return forecast.forecast_hires(_hires(spark, folder), horizon=4)


def ingest_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly ingest volume and rejections per target, scored against the target's normal."""
    return ingest_reports.volume_anomalies(ingest_reports.ingest_plan(_batches(spark, folder)))


def hires_by_quarter_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Report 1 per calendar year instead of pooling all years."""
    return reports.hires_by_quarter_per_year(*_dims(spark, folder))


def arrival_lag_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival month: hire records received, how many came over 30 days late, lag quantiles."""
    return ingest_reports.arrival_lag_by_month(ingest_reports.ingest_plan(_batches(spark, folder)), 30)
