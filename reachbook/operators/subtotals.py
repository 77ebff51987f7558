"""Subtotal aggregation with a label for each grouping level."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from reachbook.operators.columns import union_by_name


def aggregate_with_subtotals(
    df: DataFrame, levels: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate a pre-aggregated DataFrame by each level's grouping keys, finest grain first.

    Unlike ``rollup``, this returns a grand total row even when the input is empty.
    """
    return union_by_name(
        [
            df.groupBy(*keys).agg(*aggregates).select(lit(level).alias("level"), "*")
            for level, keys in levels.items()
        ]
    )
