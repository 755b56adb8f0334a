"""Connected components of a graph given as links, in few rounds.

Each round links every node's larger neighbours to its smallest one, then every
node's smaller neighbours to the smallest of them.  Chains shrink by half or
more each round, so the number of rounds grows with the logarithm of the
longest chain, and nothing is ever gathered per node: a hub's links stay rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.session import new_work_dir, stage


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(least.withColumnRenamed("low", "b")).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``links``; a component is named by its smallest node.

    Links have no direction; those with a null end or from a node to itself
    add nothing.  Runs until the links no longer change.
    """
    spark = links.sparkSession
    # greatest() and least() skip nulls, so a link with a null end has equal ends and goes.
    links = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .where("a > b").distinct())
    before = None
    while True:
        links = stage(_smaller_to_smallest(_larger_to_smallest(links)), new_work_dir(spark, "components"))
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).head()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
