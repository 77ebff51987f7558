"""Sessionize each phone number's calls and texts, with a maximum gap of 30 minutes.

``session_window`` would require a watermark and therefore drop late rows. Instead, each micro-batch
is merged with the stored sessions for its phone numbers, so a late row can still merge two sessions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from reachbook.functions.outcomes import is_reached
from reachbook.functions.times import time_bucket
from reachbook.operators.columns import drop_null_rows
from reachbook.sinks.store import Store, Table, ExactKeyFilter, compute_changes
from reachbook.sources.tables import union_calls_and_texts
from reachbook.streaming.sink import AVAILABLE_NOW_TRIGGER, Trigger, start_merge_stream

MAX_GAP_SECONDS = 30 * 60

SESSIONS = Table(
    "contact_sessions",
    "phone_number string, first_sent_on timestamp_ntz, last_sent_on timestamp_ntz, calls bigint, "
    "texts bigint, reached boolean",
    key=("phone_number", "first_sent_on"),
    bucket_by="phone_number",
)


def start_contact_sessions(
    calls: DataFrame,
    texts: DataFrame,
    store: Store,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain each phone number's sessions in ``SESSIONS``, including open sessions."""
    is_call = col("channel") == "voice"
    spans = drop_null_rows(
        union_calls_and_texts(calls, texts), "phone_number", "sent_on"
    ).select(
        "phone_number",
        col("sent_on").alias("first_sent_on"),
        col("sent_on").alias("last_sent_on"),
        is_call.cast("bigint").alias("calls"),
        (~is_call).cast("bigint").alias("texts"),
        (is_call & is_reached()).alias("reached"),
    )
    return start_merge_stream(spans, store, SESSIONS.name, _merge_batch, trigger)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge time spans (in the ``SESSIONS`` schema) that overlap or are within the maximum gap.

    Spans that start in the same 30-minute bucket always merge. Pre-aggregating them limits the
    window function's input to 48 rows per phone number per day, even for hot keys.
    """
    pre_aggregated = _aggregate_spans(
        spans, time_bucket("first_sent_on", MAX_GAP_SECONDS)
    )
    window = Window.partitionBy("phone_number").orderBy("first_sent_on")
    previous_max_end = F.max("last_sent_on").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("first_sent_on") > previous_max_end + expr(
        f"INTERVAL {MAX_GAP_SECONDS} SECONDS"
    )
    return _aggregate_spans(pre_aggregated, count_if(is_new_session).over(window))


def _aggregate_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    return (
        spans.withColumn("_group", group_key)
        .groupBy("phone_number", "_group")
        .agg(
            F.min("first_sent_on").alias("first_sent_on"),
            F.max("last_sent_on").alias("last_sent_on"),
            F.sum("calls").alias("calls"),
            F.sum("texts").alias("texts"),
            bool_or("reached").alias("reached"),
        )
        .drop("_group")
    )


def _merge_batch(store: Store, delivery_id: str, spans: DataFrame) -> None:
    with store.delivery(delivery_id) as tables:
        stored_sessions = tables.read(
            SESSIONS, ExactKeyFilter(spans.select("phone_number"))
        )
        tables.write(
            {
                SESSIONS: compute_changes(
                    stored_sessions, merge_spans(stored_sessions.unionByName(spans))
                )
            }
        )
