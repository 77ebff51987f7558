"""Cluster rows by a hash bucket of their key, so that key lookups can skip unrelated data.

Each file holds a sorted range of buckets, in small row groups and pages. Parquet's dictionary
filtering skips row groups that contain none of the requested buckets, however many are requested.
Pages are skipped by min/max range.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, pmod, xxhash64

BUCKETS = 1 << 16
ROW_GROUP_BYTES = 8 << 20
PAGE_ROWS = 500
# Codec for tables that are scanned in full.
COMPRESSION = "zstd"
# The columns that ``repartition_by_bucket`` partitions on.
PARTITION_KEYS = ("_bucket", "_salt")
# Caps the broadcast Bloom filter's size for any number of keys. Must be a multiple of BUCKETS.
MARK_WORDS = 1 << 20
# Caps the ranges in a scan predicate. Beyond it, the closest are merged and their gaps read too.
MAX_RANGES = 512
# Planning one range costs about as much as reading this many bytes.
_BYTES_PER_RANGE = 32 << 10
# Always true. Spark compiles a filter containing a lambda into small methods. Any other filter
# becomes a single method, which grows too large with hundreds of ranges.
_CODEGEN_BARRIER = "exists(array(_bucket), each -> true)"


def bucket(column: str) -> Column:
    """Return the hash bucket of a key, regardless of its data type."""
    return pmod(xxhash64(col(column).cast("string")), BUCKETS).cast("int")


def repartition_by_bucket(df: DataFrame, column: str, salt: Column) -> DataFrame:
    """Range-partition rows by bucket, using ``salt`` to split a hot key across partitions.

    A subsequent aggregation whose keys include ``PARTITION_KEYS`` needs no extra shuffle.
    """
    partition_columns = {"_bucket": bucket(column), "_salt": pmod(salt, BUCKETS)}
    return df.withColumns(partition_columns).repartitionByRange(*PARTITION_KEYS)


def write_bucketed(df: DataFrame, column: str, path: str) -> None:
    """Write the output of ``repartition_by_bucket`` as a new table, clustered by ``_bucket``."""
    options = {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.row.count.limit": PAGE_ROWS,
    }
    # Pruning granularity depends on table bytes, so stronger compression would scan more rows.
    df.sortWithinPartitions("_bucket", column).write.options(**options).parquet(path)


def build_bloom_filter(keys: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter over ``keys`` in which each word maps to a single bucket.

    Any key that passes the filter therefore falls in one of the ``bloom_filter_buckets``, so a scan
    pruned to those buckets misses none of its rows.
    """
    word_index, mask = _bloom_word_and_mask(column)
    return keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))


def bloom_filter_buckets(bloom_df: DataFrame) -> DataFrame:
    """Return the bucket of each word in a Bloom filter."""
    return bloom_df.select((col("_word") % BUCKETS).cast("int"))


def apply_bloom_filter(
    df: DataFrame, column: str, bloom_df: DataFrame, how: str = "semi"
) -> DataFrame:
    """Return the rows whose key passes the Bloom filter, or the rest if ``how`` is ``anti``."""
    word_index, mask = _bloom_word_and_mask(column)
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_df), might_contain, how)


def prune_to_buckets(df: DataFrame, buckets: np.ndarray, table_bytes: int) -> DataFrame:
    """Prune a scan to the sorted ``buckets`` where worthwhile. Rows with a null bucket are kept."""
    if not len(buckets):
        return df.limit(0)
    max_gaps = min(table_bytes // _BYTES_PER_RANGE, MAX_RANGES - 1)
    widest_gap_indices = np.sort(np.argsort(-np.diff(buckets))[:max_gaps])
    gaps = [(buckets[i], buckets[i + 1]) for i in widest_gap_indices]
    predicate = f"_bucket >= {buckets[0]} AND _bucket <= {buckets[-1]}"
    if 4 * sum(upper - lower - 1 for lower, upper in gaps) >= buckets[-1] - buckets[0]:
        predicate += f" AND {_outside_gaps_predicate(gaps)}"
        df = df.filter(_CODEGEN_BARRIER)
    if len(buckets) > min(table_bytes // ROW_GROUP_BYTES, BUCKETS // 2):
        return df.filter(f"_bucket IS NULL OR {predicate}")
    # Dictionaries do not track nulls, so matching nulls in the same scan would disable skipping.
    matched_df = df.filter(
        f"{predicate} AND _bucket IN ({', '.join(map(str, buckets))})"
    )
    return matched_df.union(df.filter("_bucket IS NULL"))


def _bloom_word_and_mask(column: str) -> tuple[Column, Column]:
    key_hash = f"xxhash64(string(`{column}`))"
    bits = (f"1L << int({key_hash} >> {shift} & 63)" for shift in (40, 46, 52))
    return expr(f"pmod({key_hash}, {MARK_WORDS})"), expr(" | ".join(bits))


def _outside_gaps_predicate(gaps: list[tuple[int, int]]) -> str:
    """Build a binary search tree of comparisons, so each row is tested against only a few gaps."""
    if not gaps:
        return "true"
    middle = len(gaps) // 2
    left = _outside_gaps_predicate(gaps[:middle])
    right = _outside_gaps_predicate(gaps[middle + 1 :])
    lower, upper = gaps[middle]
    return f"(_bucket <= {lower} AND {left} OR _bucket >= {upper} AND {right})"
