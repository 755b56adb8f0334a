"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables up to this many rows are shipped to every executor; larger
# ones are joined with a shuffle instead.  At ~100 bytes a label row this keeps
# a broadcast well under the default 8 GB limit and usually under 100 MB.
BROADCAST_MAX_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap even when
    the answer is no.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def small_sides(*dfs: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> list[DataFrame]:
    """:func:`small_side` for several DataFrames, with all the counts in one Spark job."""
    counts = [df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n")
              for i, df in enumerate(dfs)]
    union = counts[0]
    for part in counts[1:]:
        union = union.unionByName(part)
    sizes = {row.i: row.n for row in union.collect()}
    return [F.broadcast(df) if sizes[i] <= max_rows else df for i, df in enumerate(dfs)]


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its row count is proven small, else unchanged.

    Unmarked, Spark (and adaptive execution at runtime) falls back to a
    shuffled join, which scales with the data.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


# Rows of one key that one task should receive at most in a salted join.
HOT_KEY_ROWS = 1_000_000


def hot_keys(counts: DataFrame, key: str, count: str, rows_per_task: int = HOT_KEY_ROWS) -> DataFrame:
    """``(key, _buckets)`` for keys with more than ``rows_per_task`` rows.

    There are at most (total rows / ``rows_per_task``) such keys, so the
    result is small; pass it through :func:`small_side` before joining.
    """
    return (counts.where(F.col(count) > rows_per_task)
            .select(key, F.ceil(F.col(count) / rows_per_task).cast("int").alias("_buckets")))


def salted_join(big: DataFrame, small: DataFrame, key: str, hot: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``big`` to ``small`` (one row per key) on ``key``, splitting hot keys.

    Rows of a hot key in ``big`` are spread over its ``_buckets`` by a hash of
    the whole row; the matching ``small`` row is copied once per bucket.
    Other keys keep one bucket, so the join is unchanged for them.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.col("_buckets"))
    b = (big.join(hot, key, "left")
         .withColumn("_salt", F.when(F.col("_buckets").isNotNull(), salt).otherwise(F.lit(0)))
         .drop("_buckets"))
    s = (small.join(hot, key, "left")
         .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_buckets"), F.lit(1)) - 1)))
         .drop("_buckets"))
    return b.join(s, [key, "_salt"], how).drop("_salt")
