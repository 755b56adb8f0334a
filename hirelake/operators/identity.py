"""Finding records that likely belong to the same person.

Two employee ids are linked when some row of each carries the same name key
(see :func:`hirelake.functions.text.name_key`) and the same hire time.
Identities are the connected components of these links.

Ids are never paired inside a group: each is linked to the group's smallest id,
and :func:`hirelake.operators.components.connected_components` joins the
groups in few rounds, however long a chain is.  Joins on a group or a component
split the ones with very many members over several tasks (salted by a hash of
the row), so one hot name and time, such as a placeholder name, cannot pin a
third of the rows on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import with_name_key
from hirelake.operators.components import connected_components
from hirelake.operators.joins import HOT_KEY_ROWS, hot_keys, salted_join, small_side
from hirelake.session import new_work_dir, stage


def keyed_hires(hires: DataFrame) -> DataFrame:
    """``(id, name_key, datetime)`` of rows with an id, a time and a non-empty name key."""
    present = hires.where(F.col("id").isNotNull() & F.col("name").isNotNull()
                          & F.col("datetime").isNotNull()).select("id", "name", "datetime")
    keyed = with_name_key(present).select("id", "name_key", "datetime")
    return keyed.where(F.length("name_key") > 0)


def potential_duplicates(hires: DataFrame) -> DataFrame:
    """``(name_key, datetime, ids)`` for keys shared by two or more distinct ids (ids ascending)."""
    keyed = keyed_hires(hires)
    # Most keys have one id; arrays are built for the others only.
    shared = (keyed.groupBy("name_key", "datetime").agg(F.min("id").alias("low"), F.max("id").alias("high"))
              .where("low < high").select("name_key", "datetime"))
    return (keyed.join(shared, ["name_key", "datetime"]).groupBy("name_key", "datetime")
            .agg(F.collect_set("id").alias("ids"))
            .select("name_key", "datetime", F.array_sort("ids").alias("ids")))


def connected_ids(hires: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``(id, cluster_id, cluster_size)`` for every distinct non-null id.

    ``cluster_id`` is the smallest id of the id's component; an unlinked id is
    its own cluster of size 1.  A group (or component) with more than
    ``hot_rows`` members is split over several tasks in every join on it.
    """
    work = new_work_dir(hires.sparkSession, "identity")
    nodes = hires.where(F.col("id").isNotNull()).select("id").distinct()
    members = stage(keyed_hires(hires).distinct()
                    .select("id", F.struct("name_key", "datetime").alias("grp")), f"{work}/members")
    # Each id is linked to the smallest one of its group, which connects the group.
    groups = members.groupBy("grp").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("least"))
    hot = small_side(stage(hot_keys(groups, "grp", "n", hot_rows), f"{work}/hot-groups"))
    links = salted_join(members, groups.where("n >= 2").select("grp", "least"), "grp", hot)
    labels = connected_components(links, "id", "least").toDF("id", "cluster_id")

    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    hot_clusters = small_side(hot_keys(sizes, "cluster_id", "cluster_size", hot_rows))
    linked = salted_join(labels, sizes, "cluster_id", hot_clusters).select("id", "cluster_id", "cluster_size")
    lone = (nodes.join(linked.select("id"), "id", "left_anti")
            .select("id", F.col("id").alias("cluster_id"), F.lit(1).cast("bigint").alias("cluster_size")))
    return linked.unionByName(lone)
