"""Hitting probabilities: the probability that a random walk ever reaches a goal state.

Each iteration squares the transition matrix with a self-join, doubling the walk length it
represents. A cycle that takes thousands of steps to exit therefore needs about a dozen iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from reachbook.operators.joins import lookup_join
from reachbook.workspace import materialize

# Unfinished walks below this probability are negligible at double precision and are pruned.
MIN_PROBABILITY = 1e-16
# A state whose out-degree exceeds this is a hub. Transitions into it are deferred until its
# out-degree drops, to avoid a cross product of its predecessors and successors. This only affects
# evaluation order.
HUB_STEPS = 256


def compute_hitting_probabilities(transitions: DataFrame, goal: str) -> DataFrame:
    """Return each ``source`` state's probability (``chance``) of eventually reaching ``goal``.

    ``transitions`` has one row per ``source`` and ``target``, with its probability in ``share``.
    If a source's shares sum to less than 1, the remainder is the probability of terminating there.
    Termination must be reachable from every state, and the goal must not be a source.
    """
    walks = transitions = materialize(
        transitions.select("source", "target", "share"), "walks"
    )
    while (
        max_degree := _count_non_goal_transitions(walks, goal)
        .agg(F.max("count"))
        .first()[0]
    ):
        walks = materialize(
            _doubled(walks, goal, has_hubs=max_degree > HUB_STEPS), "walks"
        )
    all_sources = transitions.withColumn("share", lit(0.0)).unionByName(walks)
    return all_sources.groupBy("source").agg(F.sum("share").alias("chance"))


def _count_non_goal_transitions(walks: DataFrame, goal: str) -> DataFrame:
    return walks.filter(col("target") != goal).groupBy("source").count()


def _doubled(walks: DataFrame, goal: str, has_hubs: bool) -> DataFrame:
    annotated = walks
    reached_goal = col("target") == goal
    carry_over = reached_goal
    if has_hubs:
        hubs = _count_non_goal_transitions(walks, goal).filter(col("count") > HUB_STEPS)
        for side in ("source", "target"):
            annotated = lookup_join(
                annotated, hubs.toDF(side, f"{side}_ways"), [side], "left"
            )
        carry_over |= expr("source_ways IS NULL AND target_ways IS NOT NULL")
    extended = lookup_join(
        annotated.filter(~carry_over),
        walks.toDF("target", "next", "next_share"),
        ["target"],
    )
    return (
        annotated.filter(carry_over)
        .select(*walks.columns)
        .union(extended.selectExpr("source", "next", "share * next_share"))
        .groupBy("source", "target")
        .agg(F.sum("share").alias("share"))
        .filter(reached_goal | (col("share") >= MIN_PROBABILITY))
    )
