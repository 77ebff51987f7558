"""Deduplication to one row per key.

These use aggregations rather than ranking windows: partial aggregation keeps one row per key in each
task before the shuffle, so key skew does not matter. Null keys form their own group, and nulls sort
before all other values. The key columns come first in the result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, max_by, min_by, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return each key's row with the smallest ``order``, which must be unique within a key."""
    return _select_row_per_key(df, keys, order, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return each key's row with the largest ``order``, which must be unique within a key."""
    return _select_row_per_key(df, keys, order, max_by)


def mode_per_key(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each key's most frequent non-null value, breaking ties by the smallest value."""
    value_counts = df.filter(isnotnull(value_col)).groupBy(*keys, value_col).count()
    return first_per_key(value_counts, keys, [-col("count"), value_col]).drop("count")


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], agg_fn: Callable
) -> DataFrame:
    value_cols_sql = ", ".join(
        f"`{column}`" for column in df.columns if column not in keys
    )
    selected_row = agg_fn(expr(f"struct({value_cols_sql})"), struct(*order))
    return df.groupBy(*keys).agg(selected_row.alias("_row")).select(*keys, "_row.*")
