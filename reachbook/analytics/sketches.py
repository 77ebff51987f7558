"""Approximate aggregations using mergeable sketches, with one scan and a fixed-size shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from reachbook.functions.times import week_start
from reachbook.operators.columns import drop_null_rows
from reachbook.operators.subtotals import aggregate_with_subtotals
from reachbook.plans.contacts import filter_reached
from reachbook.sources.tables import Outreach, all_phones, union_calls_and_texts

DURATION_PERCENTILES = (25, 50, 75, 90, 99)

# 2^15 registers give a standard error of 0.6% in at most 32 KB.
AUDIENCE_PRECISION = 15
# Gives a rank error of about 0.15%.
QUANTILE_SKETCH_SIZE = 2_000
# Keeps the count error below 1/4,000 of the table's row count.
MAX_TRACKED_PHONES = 10_000
# Pre-merge per-partition sketches into this many buckets so no single task merges them all.
MERGE_BUCKETS = 256


def build_audience_sketches(calls: DataFrame, texts: DataFrame) -> DataFrame:
    """Build a storable HyperLogLog ``sketch`` of the phones contacted per campaign and week."""
    # Hash first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("phone_number"), AUDIENCE_PRECISION)
    return (
        drop_null_rows(union_calls_and_texts(calls, texts), "phone_number", "sent_on")
        .groupBy("tag1", week_start("sent_on").alias("week_start"))
        .agg(sketch.alias("sketch"))
    )


def approx_audience(sketch_df: DataFrame) -> DataFrame:
    """Estimate distinct phones from sketches: per campaign and week, per campaign and overall.

    Sketches from separate loads can be unioned, even if the loads overlap.
    """
    return aggregate_with_subtotals(
        sketch_df,
        {"week": ["tag1", "week_start"], "campaign": ["tag1"], "total": []},
        hll_sketch_estimate(hll_union_agg("sketch")).alias("phones"),
    )


def approx_duration_quantiles(calls: DataFrame) -> DataFrame:
    """Estimate duration percentiles of answered calls per campaign and language."""
    sketch = kll_sketch_agg_bigint("duration", QUANTILE_SKETCH_SIZE)
    ranks = lit([percentile / 100 for percentile in DURATION_PERCENTILES])
    return (
        filter_reached(calls)
        .filter("duration >= 0")
        .groupBy("tag1", "language")
        .agg(
            count("*").alias("calls"),
            lit(list(DURATION_PERCENTILES)).alias("percentile"),
            kll_sketch_get_quantile_bigint(sketch, ranks).alias("duration"),
        )
        .select(
            "tag1", "language", "calls", inline(arrays_zip("percentile", "duration"))
        )
        .select("tag1", "language", "percentile", "calls", "duration")
    )


def approx_heavy_phones(outreach: Outreach) -> DataFrame:
    """Find heavy-hitter phones in each input table, such as nulls, placeholders and test numbers.

    Phones with at least 0.2% of a table's rows are always returned; those below 0.1% never are.
    """
    merge_bucket = pmod(spark_partition_id(), lit(MERGE_BUCKETS))
    return (
        all_phones(outreach)
        .withColumn("lane", merge_bucket)
        .groupBy("table_name", "lane")
        .agg(
            count("*").alias("table_rows"),
            expr(
                f"approx_top_k_accumulate(phone_number, {MAX_TRACKED_PHONES}) AS sketch"
            ),
        )
        .groupBy("table_name")
        .agg(
            F.sum("table_rows").alias("table_rows"),
            expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_PHONES}) AS sketch"),
        )
        .selectExpr(
            "table_name",
            "inline(approx_top_k_estimate(sketch, 1000)) AS (phone_number, estimated_rows)",
            "table_rows",
        )
        .filter("estimated_rows * 750 >= table_rows")
    )
