"""Calendar expressions over hire times, in UTC."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def quarter_of(ts: Column | str) -> Column:
    """Calendar quarter 1 to 4 of a timestamp (UTC session time zone)."""
    return F.quarter(ts).cast("int")


def year_of(ts: Column | str) -> Column:
    """Calendar year of a timestamp, as INT."""
    return F.year(ts).cast("int")


def quarter_label(quarter: Column | str) -> Column:
    """'Q1' to 'Q4' for quarters 1 to 4; anything else, NULL included, is 'Q0'."""
    q = F.col(quarter) if isinstance(quarter, str) else quarter
    return F.when(q.between(1, 4), F.concat(F.lit("Q"), q.cast("string"))).otherwise(F.lit("Q0"))


def in_year(ts: Column | str, year: int) -> Column:
    """True when ``ts`` falls in calendar ``year``.

    Written as a half-open range rather than ``year(ts) = year`` so that the
    bounds reach the Parquet scan as pushed filters and row groups outside the
    year are skipped.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    start = _dt.datetime(year, 1, 1)
    end = _dt.datetime(year + 1, 1, 1)
    return (col >= F.lit(start).cast("timestamp")) & (col < F.lit(end).cast("timestamp"))


def iso_timestamp(ts: Column | str) -> Column:
    """ISO-8601 text of a UTC instant, with microseconds only when non-zero.

    NULL stays NULL.  Example: ``2022-03-01T09:30:00+00:00``.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    whole = F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.unix_micros(col) % 1_000_000
    frac = F.when(micros != 0, F.concat(F.lit("."), F.date_format(col, "SSSSSS"))).otherwise(F.lit(""))
    return F.when(col.isNotNull(), F.concat(whole, frac, F.lit("+00:00")))
