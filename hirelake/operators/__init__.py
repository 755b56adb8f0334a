"""DataFrame-to-DataFrame operators: batch gating and typing, ingest, bulk load, snapshots, data checks."""
