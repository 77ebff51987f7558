"""Bloom filtering of a large table by key, without shuffling it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from reachbook.operators.joins import lookup_join

# Bounds the broadcast filter, at two longs per word. Ten million keys give about 2% false positives.
FILTER_WORDS = 1 << 21


def sieve(df: DataFrame, keys_df: DataFrame, how: str = "semi") -> DataFrame:
    """Keep the rows that match ``keys_df`` on all its columns, plus possible false positives.

    Uses a Bloom filter with two bits per key. The result depends only on the key, so a key keeps
    all of its rows or none, and the same keys pass in every table. With ``how="anti"``, returns
    the remaining rows instead, which are guaranteed not to match any key.
    """
    types = dict(df.dtypes)
    key_cols_sql = ", ".join(
        f"CAST(`{column}` AS {types[column]})" for column in keys_df.columns
    )
    key_hash = f"xxhash64({key_cols_sql})"
    word_index = f"pmod({key_hash} >> 12, {FILTER_WORDS})"
    mask = f"(1L << int({key_hash} & 63) | 1L << int({key_hash} >> 6 & 63))"
    bloom_filter = keys_df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    might_contain = expr(f"{word_index} = _word AND (_bits & {mask}) = {mask}")
    return df.join(broadcast(bloom_filter), might_contain, how)


def exclude_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Run an exact anti join with ``keys_df``, shuffling only rows that pass the Bloom filter."""
    false_positives = lookup_join(sieve(df, keys_df), keys_df, keys_df.columns, "anti")
    return sieve(df, keys_df, "anti").unionByName(false_positives)


def split_unique_rows(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows guaranteed to be unique by ``keys`` and possible duplicates.

    Only hashes are shuffled, so this is worthwhile before grouping wide rows with few duplicate keys.
    """
    hashed = df.withColumn("_key_hash", xxhash64(*keys))
    duplicate_hashes = (
        hashed.groupBy("_key_hash").count().filter("count > 1").drop("count")
    )
    unique, possible_duplicates = (
        sieve(hashed, duplicate_hashes, how).drop("_key_hash")
        for how in ("anti", "semi")
    )
    return unique, possible_duplicates
