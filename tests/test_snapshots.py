"""Avro snapshots: round trips, same-day replacement, restores and failures."""

from __future__ import annotations

import datetime as dt

import pytest

from hirelake.catalog import HiringCatalog
from hirelake.operators import snapshots
from hirelake.tables import HIRED_EMPLOYEES

D = dt.date(2021, 7, 27)
ROWS = [
    (1, "a", dt.datetime(2021, 1, 15, 0, 0, 0, 123456), 1, 2),
    (1, "a", dt.datetime(2021, 1, 15, 0, 0, 0, 123456), 1, 2),
    (None, None, None, None, None),
    (2, "", dt.datetime(1970, 1, 1), 0, 0),
]


def catalog(spark, tmp_path, name):
    cat = HiringCatalog(spark, name, location=str(tmp_path / "wh"))
    cat.seed({"hired_employees": spark.createDataFrame(ROWS, HIRED_EMPLOYEES.schema)})
    return cat


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_round_trip_keeps_everything(spark, tmp_path):
    cat = catalog(spark, tmp_path, "snap_round")
    root = str(tmp_path / "backups")
    out = snapshots.backup_tables(cat, root, ["hired_employees"], D).collect()
    assert [tuple(r) for r in out] == [("hired_employees", 4, D)]
    back = snapshots.read_snapshot(spark, root, "hired_employees", D)
    assert rows(back) == rows(cat.table("hired_employees"))
    assert (tmp_path / "backups" / "hired_employees" / "hired_employees_2021-07-27.avro").is_dir()


def test_second_backup_same_day_replaces(spark, tmp_path):
    cat = catalog(spark, tmp_path, "snap_twice")
    root = str(tmp_path / "backups")
    snapshots.backup_tables(cat, root, ["hired_employees"], D)
    cat.append("hired_employees", spark.createDataFrame([(9, "z", None, 1, 1)], HIRED_EMPLOYEES.schema))
    snapshots.backup_tables(cat, root, ["hired_employees"], D)
    back = snapshots.read_snapshot(spark, root, "hired_employees", D)
    assert len(back.collect()) == 5


def test_empty_table_round_trip(spark, tmp_path):
    cat = HiringCatalog(spark, "snap_empty", location=str(tmp_path / "wh"))
    cat.seed({"hired_employees": spark.createDataFrame([], HIRED_EMPLOYEES.schema)})
    root = str(tmp_path / "backups")
    snapshots.backup_tables(cat, root, ["hired_employees"], D)
    back = snapshots.read_snapshot(spark, root, "hired_employees", D)
    assert back.count() == 0 and back.columns == HIRED_EMPLOYEES.columns


def test_restore_undoes_later_changes(spark, tmp_path):
    cat = catalog(spark, tmp_path, "snap_restore")
    root = str(tmp_path / "backups")
    original = rows(cat.table("hired_employees"))
    snapshots.backup_tables(cat, root, ["hired_employees"], D)
    cat.append("hired_employees", spark.createDataFrame([(9, "z", None, 1, 1)], HIRED_EMPLOYEES.schema))
    snapshots.restore_tables(cat, root, D, ["hired_employees"])
    assert rows(cat.table("hired_employees")) == original
    assert cat.table("hired_employees").schema == HIRED_EMPLOYEES.schema


def test_restore_missing_date_fails_and_keeps_table(spark, tmp_path):
    cat = catalog(spark, tmp_path, "snap_missing")
    before = rows(cat.table("hired_employees"))
    with pytest.raises(FileNotFoundError):
        snapshots.restore_tables(cat, str(tmp_path / "backups"), D, ["hired_employees"])
    assert rows(cat.table("hired_employees")) == before


def test_copy_count_diff(spark):
    before = spark.createDataFrame(ROWS, HIRED_EMPLOYEES.schema)
    after = before.unionByName(spark.createDataFrame([ROWS[0], ROWS[2], (5, "n", None, 1, 1)],
                                                     HIRED_EMPLOYEES.schema))
    diff = {(r.id, r.name): (r.before_copies, r.after_copies)
            for r in snapshots.copy_count_diff(before, after).collect()}
    assert diff == {(1, "a"): (2, 3), (None, None): (1, 2), (5, "n"): (0, 1)}


def test_attached_table_is_backed_up_but_never_written(spark, tmp_path, sf_small):
    cat = HiringCatalog(spark, "snap_attached", location=str(tmp_path / "wh"))
    cat.attach("hired_employees", f"{sf_small}/hired_employees.parquet")
    out = snapshots.backup_tables(cat, str(tmp_path / "backups"), ["hired_employees"], D).collect()
    assert out[0].snapshot_rows == spark.read.parquet(f"{sf_small}/hired_employees.parquet").count()
    with pytest.raises(PermissionError):
        cat.append("hired_employees", cat.table("hired_employees").limit(1))


def test_scheduled_backup_entry_point(spark, tmp_path):
    cat = catalog(spark, tmp_path, "snap_sched")
    for name in ("departments", "jobs"):
        cat.create_empty(name)
    root = str(tmp_path / "backups")
    assert snapshots.backup_all(cat, root, D) == "Backup complete"
    for name in ("hired_employees", "departments", "jobs"):
        assert (tmp_path / "backups" / name / f"{name}_2021-07-27.avro").is_dir()
