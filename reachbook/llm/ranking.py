"""Row numbering and top-k filtering without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2

from reachbook.operators.running import with_running_aggregates


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
    first: int = 0,
) -> DataFrame:
    """Add a row number per key, ordered by ``order_by`` and starting at ``first``. Handles key skew."""
    ranked_df = with_running_aggregates(
        df, keys, order_by, {rank_col: (F.sum, lit(1).cast("long"))}
    )
    return ranked_df.withColumn(rank_col, col(rank_col) + (first - 1))


def is_among_most_frequent(df: DataFrame, count_col: str, max_rows: int) -> Column:
    """Return a predicate for at most ``max_rows`` top rows by ``count_col``, using a histogram cutoff."""
    bucket = floor(16 * log2(count_col))
    histogram = sorted(df.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in histogram)
    cutoff = next(
        (
            bucket_id
            for (bucket_id, _), total in zip(histogram, running_totals)
            if total > max_rows
        ),
        -1,
    )
    return bucket > cutoff
