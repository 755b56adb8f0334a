"""Readers and writers at the edges: Parquet tables, request bodies, CSV files, Avro snapshots."""
