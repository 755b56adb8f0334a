"""Row predicates used by ingest and the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_present(columns: list[str]) -> Column:
    """True when every named column is non-null.  0 and '' are values and pass."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def any_missing(columns: list[str]) -> Column:
    """The exact complement of :func:`all_present`: at least one column is null."""
    return ~all_present(columns)
