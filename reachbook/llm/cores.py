"""Resolve large clusters of near-duplicates in linear time instead of comparing all pairs.

Each set in a large candidate group is compared with a few anchor texts to test whether it belongs
to the group's *core*. Pairs within a core can skip verification. All other pairs are still
verified, so the choice of anchors affects only performance.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, count, lit, row_number

from reachbook.llm.shingles import count_shared_shingles, shingle_sets
from reachbook.llm.tiles import SimilarPairs, required_block_count, min_connected_ids
from reachbook.operators.joins import lookup_join
from reachbook.session import shuffle_partitions
from reachbook.workspace import materialize

# Up to this many blocks, comparing all pairs in a group is cheaper than rereading its texts.
CORE_BLOCKS = 4
ANCHORS = 7

# Maps (anchor shingle sets, block shingle sets, threshold) to the block's core membership mask.
CoreRule = Callable[[list[np.ndarray], list[np.ndarray], float], np.ndarray]


def all_similar(
    anchors: list[np.ndarray], sets: list[np.ndarray], threshold: float
) -> np.ndarray:
    """Return a mask of the sets close enough to the anchors' consensus to be pairwise similar.

    The consensus holds the shingles found in a majority of anchors. The intersection of two sets is
    at least the consensus minus their missing shingles, and their union is at most the consensus
    plus their extra shingles. Each set may use half of the slack allowed by the threshold.
    """
    shingles, counts = np.unique(np.concatenate(anchors), return_counts=True)
    consensus = shingles[2 * counts > len(anchors)]
    shared = np.array(
        [len(np.intersect1d(s, consensus, assume_unique=True)) for s in sets], int
    )
    missing = len(consensus) - shared
    extra = np.array(list(map(len, sets)), int) - shared
    return (len(consensus) - 2 * missing) / (len(consensus) + 2 * extra) >= threshold


def all_connected(
    anchors: list[np.ndarray], sets: list[np.ndarray], threshold: float
) -> np.ndarray:
    """Return a mask of the sets in the first anchor's connected component.

    This gives a larger core than ``all_similar``, but does not guarantee pairwise similarity.
    """
    all_sets = anchors + sets
    indices = np.arange(len(all_sets))
    sizes = np.array(list(map(len, all_sets)))
    shared = count_shared_shingles(all_sets, indices, indices)
    jaccard = shared / (sizes[:, None] + sizes - shared)
    left, right = np.nonzero(np.triu(jaccard >= threshold, 1))
    roots = min_connected_ids(indices, SimilarPairs(left, right, jaccard[left, right]))
    return roots[len(anchors) :] == 0


def mark_cores(
    members: DataFrame,
    texts: DataFrame,
    threshold: float,
    words_per_shingle: int,
    rule: CoreRule,
) -> DataFrame:
    """Add each candidate set's ``core``, or null if it does not belong to one."""

    def select_core_members(block: pa.Table) -> pa.Table:
        block = block.sort_by([("anchor", "descending"), ("set_id", "ascending")])
        sets = shingle_sets(block["text"].combine_chunks(), words_per_shingle)
        num_anchors = int(block["anchor"].to_numpy().sum())
        in_core = rule(sets[:num_anchors], sets[num_anchors:], threshold)
        return block.select(["set_id", "core"])[num_anchors:].filter(in_core)

    candidates = members.withColumn("core", array_min("leaders"))
    core_sizes = materialize(_find_large_candidate_cores(candidates), "core-sizes")
    if core_sizes.isEmpty():
        return without_cores(members)
    large_groups = lookup_join(candidates, core_sizes, ["core"]).join(
        texts, "text_hash"
    )
    large_groups = materialize(
        large_groups.select("core", "blocks", "set_id", "text"), "large-groups"
    )
    cores = (
        _blocks_with_anchors(large_groups)
        .repartition(shuffle_partitions(members.sparkSession), "core", "block")
        .groupBy("core", "block")
        .applyInArrow(select_core_members, "set_id long, core long")
    )
    return materialize(members.join(cores, "set_id", "left"), "cores")


def without_cores(members: DataFrame) -> DataFrame:
    """Set ``core`` to null so that every candidate pair is verified."""
    return members.withColumn("core", lit(None).cast("long"))


def summarize_cores(members: DataFrame) -> DataFrame:
    """Return ``root`` and ``links`` for each set that belongs to a core.

    ``root`` is the core's minimum set id, and ``links`` is the total row count of its other sets.
    """
    in_core = members.filter("core IS NOT NULL").select("core", "set_id", "copies")
    totals = in_core.groupBy("core").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("n")
    )
    return lookup_join(in_core, totals, ["core"]).selectExpr(
        "set_id", "root", "n - copies AS links"
    )


def _find_large_candidate_cores(candidates: DataFrame) -> DataFrame:
    """Return each large candidate ``core``, keyed by minimum leader, with its ``blocks`` count."""
    num_blocks = required_block_count(count("*"), F.sum("n_bytes")).alias("blocks")
    return (
        candidates.groupBy("core").agg(num_blocks).filter(col("blocks") > CORE_BLOCKS)
    )


def _blocks_with_anchors(candidates: DataFrame) -> DataFrame:
    """Hash-partition each core's candidates into blocks and replicate its anchors to every block."""
    rank = row_number().over(Window.partitionBy("core").orderBy("set_id"))
    # Spark applies the rank limit before the shuffle, so no task receives an entire group.
    anchors = candidates.withColumn("rank", rank).filter(col("rank") <= ANCHORS)
    cols = "core", "set_id", "text"
    return candidates.selectExpr(
        *cols, "pmod(xxhash64(set_id), blocks) block", "false anchor"
    ).union(
        anchors.selectExpr(
            *cols, "explode(sequence(0, blocks - 1)) block", "true anchor"
        )
    )
