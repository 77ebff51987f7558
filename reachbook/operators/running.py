"""Skew-resistant running aggregates, adjacent-row lookups and as-of joins.

A plain window sorts all rows of a key in one task. Here, each key's rows are split into consecutive
blocks. Each block is windowed independently, seeded with the aggregate of the key's earlier blocks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_first,
    isnull,
    lit,
    shiftright,
    spark_partition_id,
    struct,
)

from reachbook.operators.columns import union_by_name, drop_null_rows
from reachbook.workspace import materialize

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
RunningAggregate = tuple[Callable[[str], Column], Column]

POSITION_BLOCK_BITS = 22


def position_block(position_col: str, bits: int = POSITION_BLOCK_BITS) -> Column:
    """Map unique integer positions to block ids, with at most ``2 ** bits`` rows per block."""
    return shiftright(position_col, bits)


def with_range_block(
    df: DataFrame, order: Sequence[Column | str], block_col: str
) -> DataFrame:
    """Range-partition by ``order`` into numbered blocks of similar size, for any distribution.

    Range boundaries are resampled on every evaluation, so the result is materialized.
    """
    partitioned = df.repartitionByRange(*order).withColumn(
        block_col, spark_partition_id()
    )
    return materialize(partitioned, "blocks")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, RunningAggregate],
    block: Column | None = None,
    include_current: bool = True,
) -> DataFrame:
    """Add a per-key running aggregate column for each entry in ``totals``.

    ``block`` must be non-decreasing along ``order``. If omitted, blocks are derived from the data
    at the cost of an extra shuffle. If ``include_current`` is false, only preceding rows count.
    """
    if block is None:
        rows = with_range_block(df, [*keys, *order], "_block")
    else:
        rows = df.withColumn("_block", block)
    rows = rows.withColumns({name: value for name, (_, value) in totals.items()})
    aggregates = {name: agg_fn(name) for name, (agg_fn, _) in totals.items()}

    block_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_totals = (
        rows.groupBy(*keys, "_block")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .withColumns(
            {name: expr.over(preceding_blocks) for name, expr in aggregates.items()}
        )
        .dropna(how="all", subset=list(totals))
    )

    # Seed each block with the preceding blocks' totals, as an extra row that sorts first.
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(asc_nulls_first("_own"), *order)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        union_by_name([rows.withColumn("_own", lit(True)), prefix_totals])
        .withColumns(
            {name: expr.over(running_window) for name, expr in aggregates.items()}
        )
        .filter("_own")
        .drop("_own", "_block")
    )


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    on: str,
    row_id: Sequence[str] = (),
    forward: bool = False,
    block: Column | None = None,
) -> DataFrame:
    """Left join each row to the latest event with the same keys at or before its ``on`` value.

    With ``forward``, match the earliest event at or after it; ``block`` must then be non-increasing
    in ``on``. Events must be unique by ``keys`` and ``on``. Null keys match each other, but a null
    ``on`` never matches. ``row_id`` breaks ties between rows with the same keys and ``on``, so that
    even a large number of duplicates can be split into blocks.
    """
    value_cols = [column for column in events.columns if column not in (*keys, on)]
    candidates = drop_null_rows(events, on).select(
        *keys, on, struct(on, *value_cols).alias("_offer")
    )
    timeline = with_running_aggregates(
        union_by_name([df, candidates]),
        keys,
        [
            desc_nulls_first(on) if forward else asc_nulls_first(on),
            isnull("_offer"),
            *row_id,
        ],
        {"_match": (F.min if forward else F.max, col("_offer"))},
        block,
    )
    return timeline.filter("_offer IS NULL").select(
        *df.columns, *(f"_match.{column}" for column in value_cols)
    )
