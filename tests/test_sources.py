"""Readers for files landed in folders: request bodies and CSV uploads."""

from __future__ import annotations

import json

from hirelake.catalog import HiringCatalog
from hirelake.operators import bulk
from hirelake.operators.ingest import run_ingest
from hirelake.sources.batches import read_batches, read_request_files
from hirelake.sources.csv_files import read_landing_files
from hirelake.tables import HIRE_BATCHES_SCHEMA


def test_request_files_are_ingested(spark, tmp_path):
    landing = tmp_path / "requests"
    landing.mkdir()
    # Made-up request bodies, one file per request.
    (landing / "r1.json").write_text(json.dumps([{"id": 1, "job": "Clerk"}, {"id": 2, "job": None}]))
    (landing / "r2.json").write_text("[")
    batches = read_request_files(spark, str(landing), "jobs")
    catalog = HiringCatalog(spark, "landed_requests", location=str(tmp_path / "wh"))
    receipts = {r.batch_id.rsplit("/", 1)[-1]: r for r in
                run_ingest(catalog, batches, str(tmp_path / "log")).receipts.collect()}
    assert (receipts["r1.json"].status, receipts["r1.json"].inserted, receipts["r1.json"].invalid) == ("ok", 1, 1)
    assert receipts["r2.json"].status == "malformed"
    assert [tuple(r) for r in catalog.table("jobs").collect()] == [(1, "Clerk")]


def test_batches_parquet_reader_keeps_the_schema(spark, tmp_path, sf_small):
    df = read_batches(spark, f"{sf_small}/hire_batches.parquet")
    assert df.schema == HIRE_BATCHES_SCHEMA
    assert df.count() > 0


def test_landed_csv_files_are_loaded(spark, tmp_path):
    landing = tmp_path / "csv"
    landing.mkdir()
    (landing / "a.csv").write_text("id,department\n1,Ops\n2,\"Sales, North\"\n")
    (landing / "b.csv").write_text("id,department\nzz,broken\n")
    files = read_landing_files(spark, str(landing), "departments")
    catalog = HiringCatalog(spark, "landed_csv", location=str(tmp_path / "wh"))
    summary = [tuple(r) for r in bulk.load_tables(catalog, files, ["departments"]).collect()]
    assert summary == [("departments", 1, 1, 2)]
    assert sorted(tuple(r) for r in catalog.table("departments").collect()) == [
        (1, "Ops"), (2, "Sales, North")]
