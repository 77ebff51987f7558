"""Time-ordered analytics on each phone's calls and texts.

An attempt is a distinct ``sent_on`` value for a phone, so duplicate rows count once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    min_by,
    struct,
    to_date,
    when,
)

from reachbook.functions.outcomes import is_reached
from reachbook.functions.times import seconds_between, week_start
from reachbook.operators.columns import drop_null_rows
from reachbook.operators.joins import salted_lookup_join
from reachbook.operators.picks import first_per_key
from reachbook.operators.running import (
    asof_join,
    position_block,
    with_running_aggregates,
)
from reachbook.plans.contacts import filter_reached
from reachbook.sources.tables import union_calls_and_texts
from reachbook.workspace import materialize


def reach_by_attempt(calls: DataFrame) -> DataFrame:
    """Compute reach rates by attempt number, up to a phone's first answered call per campaign."""
    keys = ["phone_number", "tag1"]
    calls = _filter_with_phone_and_time(calls)
    first_reached = (
        filter_reached(calls).groupBy(*keys).agg(F.min("sent_on").alias("reached_on"))
    )
    attempt_histogram = materialize(
        salted_lookup_join(calls, first_reached, keys, "left")
        .filter("reached_on IS NULL OR sent_on <= reached_on")
        .groupBy(*keys, "reached_on")
        .agg(count_distinct("sent_on").alias("attempt_no"))
        .groupBy("attempt_no")
        .agg(count("*").alias("ended"), count("reached_on").alias("reached")),
        "series-endings",
    )
    max_attempts, num_series = (
        attempt_histogram.agg(F.max("attempt_no"), F.sum("ended")).fillna(0).first()
    )
    attempts = calls.sparkSession.range(1, max_attempts + 1).toDF("attempt_no")
    return with_running_aggregates(
        attempts.join(attempt_histogram, "attempt_no", "left").fillna(0),
        keys=[],
        order=["attempt_no"],
        totals={
            "all_ended": (F.sum, col("ended")),
            "all_reached": (F.sum, col("reached")),
        },
        block=position_block("attempt_no"),
    ).selectExpr(
        "attempt_no",
        f"{num_series} - all_ended + ended AS tried",
        "reached",
        "reached / tried AS reach_rate",
        f"all_reached / {num_series} AS cumulative_rate",
    )


def weekly_reach_cohorts(calls: DataFrame) -> DataFrame:
    """Count phones called and reached each week, in cohorts by the week first reached."""
    weeks = (
        _filter_with_phone_and_time(calls)
        .groupBy("phone_number", week_start("sent_on").alias("week"))
        .agg(bool_or(is_reached()).alias("reached"))
    )
    # Partitions of both windows stay small: one row per calendar week.
    cohort = F.min(when(col("reached"), col("week"))).over(
        Window.partitionBy("phone_number")
    )
    size = (
        F.max("called_phones")
        .over(Window.partitionBy("cohort_week"))
        .alias("cohort_size")
    )
    return (
        weeks.withColumn("cohort_week", cohort)
        .filter("week >= cohort_week")
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) div 7) AS week_offset")
        )
        .agg(
            count("*").alias("called_phones"),
            count_if("reached").alias("reached_phones"),
        )
        .select("cohort_week", "week_offset", size, "called_phones", "reached_phones")
    )


def unreachable_phones(calls: DataFrame, min_missed_attempts: int = 3) -> DataFrame:
    """Find phones whose last ``min_missed_attempts`` or more attempts all went unanswered."""
    calls = _filter_with_phone_and_time(calls)
    last_reached = (
        filter_reached(calls)
        .groupBy("phone_number")
        .agg(F.max("sent_on").alias("reached_on"))
    )
    return (
        salted_lookup_join(
            calls.filter(~is_reached()), last_reached, ["phone_number"], "left"
        )
        .filter("reached_on IS NULL OR sent_on > reached_on")
        .groupBy("phone_number")
        .agg(
            count_distinct("sent_on").alias("missed_attempts"),
            F.min("sent_on").alias("first_missed_on"),
            F.max("sent_on").alias("last_missed_on"),
            F.max("reached_on").alias("last_reached_on"),
        )
        .filter(col("missed_attempts") >= min_missed_attempts)
    )


def contact_frequency_peaks(
    calls: DataFrame, texts: DataFrame, hours: int = 168
) -> DataFrame:
    """Return each phone's peak contact count in a rolling window of ``hours``, and its end time.

    Each call or text increments a running count when sent and decrements it on leaving the window.
    This is linear in a phone's contacts, whereas a sliding window frame would be quadratic.
    """
    contacts = (
        _filter_with_phone_and_time(union_calls_and_texts(calls, texts))
        .groupBy("phone_number", "sent_on")
        .agg(expr("max(int(channel = 'voice')) + max(int(channel = 'sms')) AS touches"))
    )
    deltas = contacts.selectExpr(
        "phone_number",
        f"stack(2, sent_on, touches, sent_on + INTERVAL {hours:d} HOURS, -touches) AS (at, change)",
    )
    running_counts = with_running_aggregates(
        deltas,
        ["phone_number"],
        ["at", "change"],
        {"load": (F.sum, col("change"))},
        block=to_date("at"),
    )
    return (
        running_counts.filter("change > 0")
        .groupBy("phone_number")
        .agg(
            F.sum("change").alias("touches"),
            F.max("load").alias("peak_touches"),
            min_by("at", struct(-col("load"), "at")).alias("peak_end"),
        )
    )


def sms_preceding_call(calls: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each text to the latest preceding answered call to the same phone, if any."""
    answered_calls = filter_reached(_filter_with_phone_and_time(calls)).selectExpr(
        "phone_number",
        "sent_on",
        "row_no AS call_row_no",
        "sent_on AS call_sent_on",
        "response_value",
    )
    return asof_join(
        texts.select("row_no", "phone_number", "sent_on"),
        first_per_key(answered_calls, ["phone_number", "sent_on"], ["call_row_no"]),
        keys=["phone_number"],
        on="sent_on",
        row_id=["row_no"],
    ).withColumn("gap_seconds", seconds_between("call_sent_on", "sent_on"))


def _filter_with_phone_and_time(messages: DataFrame) -> DataFrame:
    return drop_null_rows(messages, "phone_number", "sent_on")
