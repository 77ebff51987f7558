"""Candidate generation with a MinHash LSH forest (Bawa, Condie and Ganesan, WWW 2005).

In each tree, a set has a *path* of eight labels, each one byte of a MinHash. Paths are packed into
integers, so sorting a tree's leaves puts them in trie order: leaves that share a prefix are
contiguous. Two sets with similarity ``s`` agree on a label with probability about ``s``.

Each leaf starts from its full path and shortens the prefix that others must match until pairs at
the threshold are found with the target recall. If that would reach an oversized node, as happens
when many documents quote the same passage, it stops once a slightly lower fallback recall is met.
Sets that end up under the same node are candidates. Nodes are never dropped or truncated.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, posexplode

from reachbook.errors import InputError
from reachbook.operators.joins import lookup_join
from reachbook.workspace import materialize

DEPTH = 8
_SHINGLES_PER_STEP = 512
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters.

    Recall is the probability of finding a pair exactly at the threshold, and is higher for more
    similar pairs. Nodes with more than ``crowd`` leaves fall back to ``crowded_recall``.
    """

    trees: int = 40
    target_recall: float = 0.99999
    crowded_recall: float = 0.9999
    crowd: int = 32
    seed: int = 0


def trie_paths(sets: list[np.ndarray], forest: LSHForest) -> np.ndarray:
    """Return a matrix of paths with one row per set of shingle hashes and one column per tree."""
    rng = np.random.default_rng(forest.seed)
    permutations = rng.integers(1 << 32, size=forest.trees * DEPTH, dtype=np.uint32) | 1
    signatures = np.full(
        (len(sets), len(permutations)), np.iinfo(np.uint32).max, np.uint32
    )
    for signature, shingles in zip(signatures, sets):
        keys = (shingles >> np.uint64(32)).astype(np.uint32) | 1
        for start in range(0, len(keys), _SHINGLES_PER_STEP):
            permuted = keys[start : start + _SHINGLES_PER_STEP, None] * permutations
            np.minimum(signature, permuted.min(axis=0), out=signature)
    return (signatures * _HASH_MULTIPLIER >> 24).astype(np.uint8).view(np.int64)


def recall_at(depth: int, similarity: float, num_trees: int) -> float:
    """Return the probability that two sets share a ``depth``-label prefix in at least one tree."""
    return 1 - (1 - similarity**depth) ** num_trees


def depth_for_recall(recall: float, threshold: float, num_trees: int) -> int:
    """Return the maximum prefix length that achieves ``recall`` for pairs at the threshold."""
    for depth in range(DEPTH, 0, -1):
        if recall_at(depth, threshold, num_trees) >= recall:
            return depth
    raise InputError(
        f"{num_trees} trees cannot reach a recall of {recall} at similarity {threshold}"
    )


def find_candidate_groups(
    sets: DataFrame, threshold: float, forest: LSHForest
) -> DataFrame:
    """Given ``set_id`` and ``paths``, return the sets that have a candidate and their ``leaders``.

    A node is identified by its leader, the minimum set id under it. Each set has one leader per
    tree, defaulting to its own id. Two sets are candidates if they share a leader in the same tree.
    """
    min_depth = depth_for_recall(forest.target_recall, threshold, forest.trees)
    max_depth = max(
        depth_for_recall(forest.crowded_recall, threshold, forest.trees), min_depth
    )
    leaves = materialize(_leaves_with_neighbours(sets, min_depth), "trie-leaves")
    prefixes = leaves.selectExpr(
        "*", f"explode(sequence(least(matched, {max_depth}), {min_depth}, -1)) AS depth"
    ).selectExpr("set_id", "tree", "depth", f"path >> 8 * ({DEPTH} - depth) AS prefix")
    node_keys = ["tree", "depth", "prefix"]
    nodes = (
        prefixes.groupBy(*node_keys)
        .agg(F.min("set_id").alias("leader"), count("*").alias("leaves"))
        .filter(f"leaves > 1 AND (leaves <= {forest.crowd} OR depth = {max_depth})")
    )
    # A node contains all of its descendants, so the shallowest eligible node has the minimum leader.
    leaders_sql = ", ".join(
        f"coalesce(min(leader) FILTER (WHERE tree = {tree}), set_id)"
        for tree in range(forest.trees)
    )
    return (
        lookup_join(prefixes, nodes, node_keys)
        .groupBy("set_id")
        .agg(expr(f"array({leaders_sql}) leaders"))
    )


def _leaves_with_neighbours(sets: DataFrame, min_depth: int) -> DataFrame:
    """Sort the tries and keep leaves whose longest ``matched`` prefix is at least ``min_depth``.

    A leaf's longest common prefix is always with an adjacent leaf. Range partitioning includes the
    set id so that a single node can be spread across tasks. The first and last leaves of each batch
    are conservatively treated as full matches.
    """

    def match_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch["path"].to_numpy()
            trees = batch["tree"].to_numpy()
            diff = (paths[1:] ^ paths[:-1]).view(np.uint64)
            prefix_lengths = sum(
                diff >> np.uint64(8 * label) == 0 for label in range(DEPTH)
            )
            prefix_lengths = np.concatenate(
                [[DEPTH], prefix_lengths * (trees[1:] == trees[:-1]), [DEPTH]]
            )
            matched = np.maximum(prefix_lengths[:-1], prefix_lengths[1:]).astype(
                np.int32
            )
            yield batch.append_column("matched", pa.array(matched)).filter(
                matched >= min_depth
            )

    leaves = sets.select("set_id", posexplode("paths").alias("tree", "path"))
    return (
        leaves.repartitionByRange("tree", "path", "set_id")
        .sortWithinPartitions("tree", "path")
        .mapInArrow(match_neighbours, "set_id long, tree int, path long, matched int")
    )
