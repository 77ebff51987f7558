"""Merge candidate groups that contain mostly the same sets.

A cluster of near-duplicates has one large node in every tree, with many different leaders, plus
many small nodes. Verifying these groups separately would shuffle the cluster's texts once per
group. Instead, a group is relabeled with the ``home`` shared by at least half of its sets. A set's
``home`` is its minimum leader. Most of a cluster shares it, because a node's leader is the minimum
set id under that node.

Sets that share a leader in a tree still share one after merging, so no candidate pair is lost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, map_from_entries, mode, struct

from reachbook.operators.joins import lookup_join
from reachbook.workspace import materialize


def merge_overlapping(members: DataFrame) -> DataFrame:
    """Remap the ``leaders`` of each ``set_id`` so that a near-duplicate cluster shares one leader."""
    members = materialize(members, "neighbourhoods")
    memberships = members.selectExpr(
        "set_id",
        "array_min(leaders) AS home",
        "explode(array_distinct(leaders)) AS leader",
    )
    # Redirect votes for each `home` to the most frequent one in its own group, if that id is lower.
    home_modes = (
        memberships.groupBy("leader")
        .agg(mode("home", deterministic=True))
        .toDF("home", "main")
    )
    votes = lookup_join(
        memberships,
        materialize(home_modes.filter("main < home"), "homes"),
        ["home"],
        "left",
    )
    leader_mapping = materialize(
        _find_majority_leaders(votes.withColumn("home", coalesce("main", "home"))),
        "names",
    )
    mappings_by_set = (
        lookup_join(memberships, leader_mapping, ["leader"])
        .groupBy("set_id")
        .agg(map_from_entries(collect_list(struct("leader", "name"))).alias("names"))
    )
    return members.join(mappings_by_set, "set_id", "left").selectExpr(
        "set_id",
        "transform(leaders, old -> coalesce(try_element_at(names, old), old)) AS leaders",
    )


def _find_majority_leaders(memberships: DataFrame) -> DataFrame:
    """Map each ``leader`` to a new ``name`` if at least half its sets share a different ``home``."""
    return (
        memberships.groupBy("leader", "home")
        .count()
        .groupBy("leader")
        .agg(F.max(struct("count", "home")).alias("most"), F.sum("count").alias("sets"))
        .filter("2 * most.count >= sets AND most.home != leader")
        .selectExpr("leader", "most.home AS name")
    )
