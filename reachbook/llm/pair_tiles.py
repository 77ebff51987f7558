"""Count id pairs using direct addressing.

Ids are frequency ranks, so pairs are skewed towards one corner of the pair matrix. The matrix is
split into square tiles, and a pair's *cell* is its flat index in tile-major order. Tiles with many
occurrences are counted in a dense array, without sorting or hashing. The rest are stored as sorted
coordinate (COO) lists.

Counts are then hash-partitioned by cell into buckets (the ``lane`` column). This spreads the hot
cells across all tasks, and the shuffle carries one row per batch of cells instead of one per cell.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from reachbook.llm.arrays import to_list_array, count_keys

ID_BITS = 18
TILE_BITS = 10
# Use a dense array for tiles with at least one occurrence per this many cells.
DENSE_THRESHOLD = 8
# Approximate number of pairs a task counts or merges per batch.
PAIRS_PER_STEP = 1 << 21

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def pairs_to_cells(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each pair as a cell index: its tile, then its row and column within the tile."""
    mask = (1 << TILE_BITS) - 1
    tiles = (left >> TILE_BITS) << (ID_BITS - TILE_BITS) | right >> TILE_BITS
    return (tiles << TILE_BITS | left & mask) << TILE_BITS | right & mask


def cells_to_pairs(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode cell indices into left and right ids."""
    mask = (1 << TILE_BITS) - 1
    tile_row, tile_col = np.divmod(cells >> 2 * TILE_BITS, 1 << (ID_BITS - TILE_BITS))
    return (
        tile_row << TILE_BITS | cells >> TILE_BITS & mask,
        tile_col << TILE_BITS | cells & mask,
    )


def count_cells(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct cells and their counts, grouped by tile."""
    tile_size = 1 << 2 * TILE_BITS
    tiles = cells >> 2 * TILE_BITS
    is_dense = np.bincount(tiles) * DENSE_THRESHOLD >= tile_size
    partial_counts = []
    for tile in np.flatnonzero(is_dense):
        counts = np.bincount(cells[tiles == tile] - tile * tile_size)
        nonzero = np.flatnonzero(counts)
        partial_counts.append((nonzero + tile * tile_size, counts[nonzero]))
    partial_counts.append(count_keys(cells[~is_dense[tiles]]))
    return tuple(map(np.concatenate, zip(*partial_counts)))


def choose_bucket_count(n_distinct: int, n_tasks: int) -> int:
    """Return enough buckets for about ``PAIRS_PER_STEP`` keys each, and at least one per task."""
    return max(n_tasks, n_distinct // PAIRS_PER_STEP)


def partition_by_key(
    keys: np.ndarray, buckets: range, **columns: pa.Array
) -> dict[str, pa.Array]:
    """Hash-partition entries by key into one row per bucket (``lane``), with a list per column."""
    bucket_idx = (keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(32)) % np.uint64(
        len(buckets)
    )
    order = np.argsort(
        bucket_idx.astype(np.min_scalar_type(len(buckets))), kind="stable"
    )
    non_empty, sizes = count_keys(bucket_idx.view(np.int64))
    offsets = np.append(0, np.cumsum(sizes))
    bucketed = {
        name: to_list_array(column.take(order), offsets)
        for name, column in columns.items()
    }
    return {"lane": pa.array(buckets.start + non_empty), **bucketed}


def merge_counts(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum partial counts by cell, keeping only the running result and one batch in memory."""
    buffer, n_pending = [], 0
    for chunk in partial_counts:
        buffer.append(chunk)
        if (n_pending := n_pending + len(chunk[0])) >= PAIRS_PER_STEP:
            buffer, n_pending = [_merged(buffer)], 0
    return _merged(buffer)


def _merged(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    cells, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(cells, kind="stable")
    group_starts = np.flatnonzero(np.diff(cells[order], prepend=-1))
    return cells[order[group_starts]], np.add.reduceat(
        counts[order], group_starts, dtype=np.int64
    )
