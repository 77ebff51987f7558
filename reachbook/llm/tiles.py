"""Exact Jaccard verification of candidate sets in bounded-size tiles, without materializing pairs.

Trie nodes with the same leader are verified together, so a text with the same neighbours in forty
trees is shuffled only once. A group too large for one task is split into blocks, and each pair of
blocks forms a tile. A candidate pair is assigned to its leader in the first tree where both sets
share a node, so it is verified in exactly one tile.

Pairs within a core (see ``cores``) are already resolved. A group's main core therefore gets its own
*inner* blocks, which are compared only with the *outer* blocks holding the group's other sets,
unless the core is too small for this to reduce the shuffle.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from reachbook.llm.crowds import split_large_groups
from reachbook.llm.shingles import count_shared_shingles, shingle_sets
from reachbook.operators.joins import lookup_join, salted_lookup_join
from reachbook.session import shuffle_partitions
from reachbook.workspace import materialize

BLOCK_SETS = 512
BLOCK_BYTES = 2 << 20
# Each text is replicated once per outer block. Above this many, splitting the group is cheaper.
CROWD_BLOCKS = 16
_GROUP_KEYS = ("leader", "part")
_SET_COLUMNS = ("set_id", "doc_id", "copies", "n_shingles", "leaders", "core", "text")


class SimilarPairs(NamedTuple):
    """Similar pairs found in a tile, as row indices into that tile."""

    left: np.ndarray
    right: np.ndarray
    jaccard: np.ndarray


def assign_to_groups(
    members: DataFrame, texts: DataFrame, threshold: float, words_per_shingle: int
) -> DataFrame:
    """Replicate each set and its text to its (``leader``, ``part``) groups with pairs to verify."""
    assignments = members.withColumn("leader", explode(array_distinct("leaders")))
    assignments = assignments.withColumn("part", lit(0).cast("long"))
    groups = materialize(_block_counts_per_group(assignments), "candidate-groups")
    is_large = col("outer_blocks") > CROWD_BLOCKS
    small = lookup_join(assignments, groups.filter(~is_large), _GROUP_KEYS).join(
        texts, "text_hash"
    )
    if groups.filter(is_large).isEmpty():
        return small
    large = salted_lookup_join(
        assignments, groups.filter(is_large), _GROUP_KEYS, "semi", row_id=["set_id"]
    )
    large = split_large_groups(
        large.join(texts, "text_hash"), threshold, words_per_shingle
    )
    parts = salted_lookup_join(
        large, _block_counts_per_group(large), _GROUP_KEYS, row_id=["set_id"]
    )
    return small.unionByName(parts)


def verify_tiles(
    assignments: DataFrame,
    threshold: float,
    words_per_shingle: int,
    report: Callable[[pa.Table, SimilarPairs], pa.Table],
    schema: str,
) -> DataFrame:
    """Tile the grouped sets and their ``text``, then pass each tile's matches to ``report``."""

    def verify_tile(key: tuple, tile: pa.Table) -> pa.Table:
        leader, _, low, high = (value.as_py() for value in key)
        return report(
            tile,
            _find_similar_pairs(tile, leader, low, high, threshold, words_per_shingle),
        )

    tile_keys = *_GROUP_KEYS, "low_block", "high_block"
    in_main_core = col("core") == col("main_core")
    salt = xxhash64("set_id")
    n_outer = col("outer_blocks")
    n_inner = col("inner_blocks")
    block = when(in_main_core, n_outer + pmod(salt, n_inner)).otherwise(
        pmod(salt, n_outer)
    )
    n_paired_blocks = when(in_main_core, n_outer).otherwise(n_outer + n_inner)
    return (
        assignments.withColumn("block", block)
        .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
        .selectExpr(
            "*",
            "least(block, other) AS low_block",
            "greatest(block, other) AS high_block",
        )
        .select(*tile_keys, "block", *_SET_COLUMNS)
        # Near duplicates compress so well that Spark would otherwise coalesce their partitions.
        .repartition(shuffle_partitions(assignments.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(verify_tile, schema)
    )


def min_connected_ids(ids: np.ndarray, links: SimilarPairs) -> np.ndarray:
    """Return the minimum id in each row's connected component within a tile."""
    sorted_ids, rank = np.unique(ids, return_inverse=True)
    left = rank[links.left]
    right = rank[links.right]
    parent = np.arange(len(ids))
    while (unmerged := parent[left] != parent[right]).any():
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return sorted_ids[parent[rank]]


def required_block_count(n_sets: Column, n_bytes: Column) -> Column:
    """Return the number of blocks needed for ``n_sets`` sets totalling ``n_bytes`` of text."""
    return least(ceil(greatest(n_sets / BLOCK_SETS, n_bytes / BLOCK_BYTES)), n_sets)


def _block_counts_per_group(assignments: DataFrame) -> DataFrame:
    """Compute ``main_core``, ``inner_blocks`` and ``outer_blocks`` for each group.

    Groups with no pairs to verify are dropped.
    """
    n_sets, n_bytes = col("sets"), col("n_bytes")
    inner_sets = zeroifnull("main.sets")
    inner_bytes = zeroifnull("main.n_bytes")
    n_inner = required_block_count(inner_sets, inner_bytes)
    n_unsplit = required_block_count(n_sets, n_bytes)
    n_outer = required_block_count(n_sets - inner_sets, n_bytes - inner_bytes)
    reduces_shuffle = (
        n_sets * n_outer + (n_sets - inner_sets) * n_inner < n_sets * n_unsplit
    )
    return (
        assignments.groupBy(*_GROUP_KEYS, "core")
        .agg(count("*").alias("sets"), F.sum(n_bytes).alias("n_bytes"))
        .groupBy(*_GROUP_KEYS)
        .agg(
            expr(
                "max(struct(sets, n_bytes, core)) FILTER (WHERE core IS NOT NULL) AS main"
            ),
            F.sum(n_sets).alias("sets"),
            F.sum(n_bytes).alias("n_bytes"),
        )
        .filter(n_sets > greatest(inner_sets, lit(1)))
        .select(
            *_GROUP_KEYS,
            when(reduces_shuffle, col("main.core")).alias("main_core"),
            when(reduces_shuffle, n_inner).otherwise(0).alias("inner_blocks"),
            when(reduces_shuffle, n_outer).otherwise(n_unsplit).alias("outer_blocks"),
        )
    )


def _find_similar_pairs(
    tile: pa.Table,
    leader: int,
    low_block: int,
    high_block: int,
    threshold: float,
    n_words: int,
) -> SimilarPairs:
    block = tile["block"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    leaders = (
        tile["leaders"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    rows = np.flatnonzero(block == low_block)
    columns = np.flatnonzero(block == high_block)

    same_leader = leaders[rows, None] == leaders[None, columns]
    mask = same_leader.any(axis=2) & (
        leaders[rows[:, None], same_leader.argmax(axis=2)] == leader
    )
    if low_block == high_block:
        mask = np.triu(mask, 1)
    cores = tile["core"].fill_null(-1).to_numpy()
    mask &= (cores[rows, None] != cores[columns]) | (cores[columns] < 0)
    left_sizes = sizes[rows, None]
    right_sizes = sizes[columns]
    mask &= (
        np.minimum(left_sizes, right_sizes) / np.maximum(left_sizes, right_sizes)
        >= threshold
    )

    jaccard = np.zeros(mask.shape)
    if mask.any():
        overlap = count_shared_shingles(
            shingle_sets(tile["text"].combine_chunks(), n_words), rows, columns
        )
        jaccard = overlap / (left_sizes + right_sizes - overlap)
    row, column = np.nonzero(mask & (jaccard >= threshold))
    return SimilarPairs(rows[row], columns[column], jaccard[row, column])
