"""Writing report results out as JSON objects keyed by column name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_objects(df: DataFrame) -> Column:
    """One JSON object per row with every column as a key; NULL cells are written as null."""
    return F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines (one object per row, nulls kept) to a new folder."""
    df.select(json_objects(df).alias("value")).write.text(path)
