"""Uniform random shuffle into shards of exact sizes, using one exchange (Gustedt, SPAA 2003).

Under a uniformly random permutation, the row counts sent from each input partition to each output
range follow a multivariate hypergeometric distribution, so that matrix is sampled first. Each
partition then randomly assigns its rows to match those counts, the rows are exchanged, and each
output range is permuted again. Every ordering of the rows is equally likely.

An input partition, or *source*, is a block of rows from one Parquet file. A row's destination
depends only on its offset in that block, so it is deterministic across file splits and task
retries. Each shard is split into *cells* so that no task holds an entire shard. The full matrix is
never materialized either: each task derives the matrix rows for its own sources from the seed.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    row_number,
    struct,
    xxhash64,
)

from reachbook.errors import InputError
from reachbook.session import shuffle_partitions
from reachbook.workspace import materialize, write_table

SOURCE_ROWS = 1 << 20


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, stored: bool = False
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both numbered consecutively from 0.

    Shard row counts differ by at most one. Assignment ignores column values, so nulls, duplicates
    and long texts get no special treatment. Existing ``shard`` and ``slot`` columns are replaced;
    all other columns are preserved, including ``_metadata``.

    Set ``stored`` if ``df`` is a direct read of complete Parquet files; otherwise it is materialized
    first. The result is deterministic for the same seed, files and number of shuffle partitions.
    """
    if num_shards < 1:
        raise InputError("there must be at least one shard")
    df = df if stored else materialize(df, "unshuffled")
    metadata = df.metadataColumn("_metadata")
    row_offset = metadata["row_index"] % SOURCE_ROWS
    indexed_df = df.select(
        struct("*").dropFields("shard", "slot").alias("row"),
        struct(metadata["file_path"], metadata["row_index"] - row_offset).alias(
            "block"
        ),
        row_offset.alias("place"),
    )
    keys, source_sizes = _count_rows_per_block(indexed_df)
    cells_per_shard = -(-shuffle_partitions(df.sparkSession) // num_shards)
    cell_sizes = np.array(
        [
            _split_evenly(size, cells_per_shard)
            for size in _split_evenly(source_sizes.sum(), num_shards)
        ]
    )

    def compute_destinations(key: int) -> np.ndarray:
        return assign_source_to_cells(
            source_sizes, cell_sizes, np.flatnonzero(keys == key).item(), seed
        )

    @arrow_udf("cell long, first_slot long, draw long")
    def assign_cells(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        get_destinations = lru_cache(maxsize=1)(compute_destinations)
        for batch in batches:
            source_keys, offsets = (column.to_numpy() for column in batch)
            assignments = np.empty((3, len(offsets)), np.int64)
            for key in np.unique(source_keys):
                assignments[:, source_keys == key] = get_destinations(key)[
                    :, offsets[source_keys == key]
                ]
            yield pa.StructArray.from_arrays(
                list(assignments), ["cell", "first_slot", "draw"]
            )

    cell_window = Window.partitionBy("cell").orderBy("to.draw")
    return (
        indexed_df.select("row", assign_cells(xxhash64("block"), "place").alias("to"))
        .withColumn("cell", col("to.cell").cast("int"))
        .repartitionById(cell_sizes.size, "cell")
        .select(
            "row",
            expr(f"int(cell div {cells_per_shard})").alias("shard"),
            (col("to.first_slot") + row_number().over(cell_window) - 1).alias("slot"),
        )
        .select("row.*", "shard", "slot")
    )


def write_shards(sharded_df: DataFrame, folder: str) -> DataFrame:
    """Write a new table partitioned by shard and read it back. Files hold sorted ranges of slots."""
    return write_table(
        sharded_df.sortWithinPartitions("shard", "slot"), folder, ["shard"]
    )


def assign_source_to_cells(
    source_sizes: np.ndarray, cell_sizes: np.ndarray, source_index: int, seed: int
) -> np.ndarray:
    """Return the cell, the cell's first slot and a random sort key for each row in a source."""
    first_slots = (np.cumsum(cell_sizes, axis=1) - cell_sizes).ravel()
    counts = sample_matrix_row(source_sizes, cell_sizes.ravel(), source_index, seed)
    rng = np.random.default_rng([seed, source_index])
    cells = rng.permutation(np.repeat(np.arange(len(counts)), counts))
    return np.stack([cells, first_slots[cells], rng.integers(1 << 63, size=len(cells))])


def sample_matrix_row(
    row_sums: np.ndarray, column_sums: np.ndarray, source_index: int, seed: int
) -> np.ndarray:
    """Sample one row of the random matrix with the given ``row_sums`` and ``column_sums``.

    The range of sources is repeatedly bisected, and its column sums are split between the halves by
    a sample seeded with the range bounds. All sources therefore agree on the splits they share.
    """
    low, high = 0, len(row_sums)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        lower_sums = sample_without_replacement(
            column_sums, row_sums[low:middle].sum(), rng
        )
        if source_index < middle:
            high, column_sums = middle, lower_sums
        else:
            low = middle
            column_sums = column_sums - lower_sums
    return column_sums


def sample_without_replacement(
    population: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw an exact multivariate hypergeometric sample. NumPy's sampler is capped at a billion items.

    Bernoulli sampling gives a uniformly random subset of approximately the requested size. Any
    excess or shortfall is then corrected the same way until the size is exact.
    """
    sample = np.zeros_like(population)
    while shortfall := size - sample.sum():
        pool = population - sample if shortfall > 0 else sample
        sample = sample + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sample


def _count_rows_per_block(indexed_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return a key and row count for each block of each file, without reading any data columns."""
    blocks = indexed_df.groupBy("block").agg(
        count("*").alias("rows"), F.max("place").alias("last")
    )
    table = blocks.orderBy("block").select(xxhash64("block"), "rows", "last").toArrow()
    keys, row_counts, max_offsets = (column.to_numpy() for column in table.columns)
    if (row_counts != max_offsets + 1).any():
        raise InputError("the rows are not whole Parquet files; leave out `stored`")
    return keys, row_counts


def _split_evenly(total: int, num_parts: int) -> np.ndarray:
    return total // num_parts + (np.arange(num_parts) < total % num_parts)
