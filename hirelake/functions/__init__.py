"""Column expressions shared by the hiring jobs (all built from Spark's own functions)."""
