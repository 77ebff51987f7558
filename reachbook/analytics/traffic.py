"""Volume, delivery rate and dispatch delay metrics for calls and texts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    hour,
    to_date,
    unix_date,
    weekday,
    when,
)

from reachbook.functions.outcomes import is_reached, listened_seconds
from reachbook.functions.times import seconds_between
from reachbook.operators.columns import drop_null_rows
from reachbook.operators.joins import lookup_join
from reachbook.operators.running import position_block, with_running_aggregates
from reachbook.schemas import DELIVERED, REACHED
from reachbook.sources.tables import union_calls_and_texts

DELAY_PERCENTILES = (50, 90, 99)


def daily_delivery_trend(calls: DataFrame, texts: DataFrame) -> DataFrame:
    """Compute daily volume and the rolling seven-day delivery rate per channel and campaign."""
    success_status = when(col("channel") == "voice", REACHED).otherwise(DELIVERED)
    daily_counts = (
        drop_null_rows(union_calls_and_texts(calls, texts), "sent_on")
        .groupBy("channel", "tag1", to_date("sent_on").alias("sent_date"))
        .agg(
            count("*").alias("attempts"),
            count_if(col("delivery_status") == success_status).alias("delivered"),
        )
    )
    # Window partitions stay small: one row per calendar day.
    date_window = Window.partitionBy("channel", "tag1").orderBy(unix_date("sent_date"))
    window_7d = date_window.rangeBetween(-6, 0)
    attempts = F.sum("attempts").over(window_7d)
    delivered = F.sum("delivered").over(window_7d)
    return daily_counts.withColumns(
        {"attempts_7d": attempts, "rate_7d": delivered / attempts}
    )


def reach_by_hour(calls: DataFrame) -> DataFrame:
    """Compute the reach rate and mean listening duration by weekday and hour."""
    iso_weekday = weekday("sent_on") + 1
    return (
        drop_null_rows(calls, "sent_on")
        .groupBy(iso_weekday.alias("weekday"), hour("sent_on").alias("hour_of_day"))
        .agg(
            count("*").alias("calls"),
            count_if(is_reached()).alias("reached_calls"),
            (count_if(is_reached()) / count("*")).alias("reach_rate"),
            avg(when(is_reached(), listened_seconds())).alias("mean_duration"),
        )
    )


def dispatch_delay_percentiles(calls: DataFrame, texts: DataFrame) -> DataFrame:
    """Compute exact percentiles of the request-to-send delay per channel and campaign.

    Uses a cumulative histogram so no single task has to hold all of a campaign's delays.
    """
    keys = ["channel", "tag1"]
    is_early = col("sent_on") < col("requested_on")
    delay = when(~is_early, seconds_between("requested_on", "sent_on")).alias("delay")
    histogram = (
        union_calls_and_texts(calls, texts)
        .groupBy(*keys, delay)
        .agg(
            count_if(is_early.isNull()).alias("untimed"),
            count_if(is_early).alias("early"),
            count_if(~is_early).alias("timed"),
        )
    )
    running_aggs = {"so_far": (F.sum, col("timed"))}
    cumulative = with_running_aggregates(
        histogram, keys, ["delay"], running_aggs, position_block("delay", bits=12)
    )
    totals = histogram.groupBy(*keys).agg(F.sum("timed").alias("all_timed"))
    return (
        lookup_join(cumulative, totals, keys)
        .groupBy(*keys)
        .agg(
            *(F.sum(column).alias(column) for column in ("untimed", "early", "timed")),
            *(
                expr(
                    f"min(delay) FILTER (WHERE so_far * 100 >= all_timed * {p}) AS p{p}_seconds"
                )
                for p in DELAY_PERCENTILES
            ),
            F.max("delay").alias("max_seconds"),
        )
    )
