"""hirelake: hiring-data ingest, bulk load, snapshots and reports on Apache Spark."""

__version__ = "0.1.0"
