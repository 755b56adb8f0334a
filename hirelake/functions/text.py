"""Name normalization for matching people across records."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfkc(names: pd.Series) -> pd.Series:
    """Unicode NFKC normal form (Spark has no built-in for it); NULL stays NULL."""
    return names.map(lambda s: unicodedata.normalize("NFKC", s) if isinstance(s, str) else None)


def _fold(col: Column) -> Column:
    trimmed = F.regexp_replace(F.lower(col), r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"(?U)\s+", " ")


def name_key(name: Column | str) -> Column:
    """Matching key of a name: NFKC, lower case, trimmed, inner white space collapsed to one space.

    Word order is kept.  Only the normal form runs in Python (Arrow batches);
    case folding and white space use Spark's own functions.
    """
    col = F.col(name) if isinstance(name, str) else name
    return _fold(nfkc(col))


def with_name_key(df: DataFrame, name: str = "name", out: str = "name_key") -> DataFrame:
    """``df`` with the :func:`name_key` of column ``name`` added as ``out``.

    NFKC leaves ASCII text unchanged, so only rows whose name holds a
    non-ASCII character are sent through the Python normal form; the rest
    stay in generated JVM code.
    """
    ascii_only = F.coalesce(F.col(name).rlike(r"^[\x00-\x7F]*$"), F.lit(True))
    plain = df.where(ascii_only).withColumn(out, _fold(F.col(name)))
    other = df.where(~ascii_only).withColumn(out, name_key(name))
    return plain.unionByName(other)
