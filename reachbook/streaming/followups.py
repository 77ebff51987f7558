"""Left join answered calls to the texts that follow within an hour.

Spark's stream-stream outer join delays unmatched calls until the watermark passes, and drops later
texts. This job emits an unmatched call immediately and retracts it if a matching text arrives.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from reachbook.functions.times import time_bucket
from reachbook.operators.columns import union_by_name, drop_null_rows
from reachbook.operators.joins import salted_join
from reachbook.plans.contacts import filter_reached
from reachbook.sinks.store import Store, Table, ExactKeyFilter, build_tombstones
from reachbook.sources.tables import union_calls_and_texts
from reachbook.streaming.sink import AVAILABLE_NOW_TRIGGER, Trigger, start_merge_stream
from reachbook.workspace import materialize

FOLLOWUP_SECONDS = 60 * 60

_CALL_SCHEMA = "call_row_no bigint, call_sent_on timestamp_ntz"
_SMS_SCHEMA = "sms_row_no bigint, sms_sent_on timestamp_ntz, sms_status string"
FOLLOWUPS = Table(
    "call_followups",
    f"phone_number string, {_CALL_SCHEMA}, {_SMS_SCHEMA}",
    key=("call_row_no", "sms_row_no"),
)

# A follow-up falls in its call's hour bucket or the next, so each call is stored under both. Joining
# on the hour spreads a high-volume phone number across tasks and leaves its other hours untouched.
_JOIN_KEYS = ("phone_number", "hour")
_CALLS, _TEXTS = (
    Table(name, f"phone_number string, hour bigint, {schema}", bucket_by="phone_number")
    for name, schema in (
        ("followup_calls", _CALL_SCHEMA),
        ("followup_texts", _SMS_SCHEMA),
    )
)


def start_call_followups(
    calls: DataFrame,
    texts: DataFrame,
    store: Store,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain ``FOLLOWUPS`` with one row per call and follow-up text, and one per unmatched call."""
    messages = drop_null_rows(
        union_calls_and_texts(filter_reached(calls), texts), "phone_number", "sent_on"
    )
    messages = messages.select(
        "channel", "phone_number", "row_no", "sent_on", "delivery_status"
    )
    return start_merge_stream(messages, store, FOLLOWUPS.name, _merge_batch, trigger)


def _merge_batch(store: Store, delivery_id: str, messages: DataFrame) -> None:
    messages = messages.withColumn("hour", time_bucket("sent_on", FOLLOWUP_SECONDS))
    calls = messages.filter("channel = 'voice'").selectExpr(
        *_JOIN_KEYS, "row_no AS call_row_no", "sent_on AS call_sent_on"
    )
    exploded_calls = calls.withColumn("hour", expr("explode(array(hour, hour + 1))"))
    texts = messages.filter("channel = 'sms'").selectExpr(
        *_JOIN_KEYS,
        "row_no AS sms_row_no",
        "sent_on AS sms_sent_on",
        "delivery_status AS sms_status",
    )
    with store.delivery(delivery_id) as tables:
        stored_calls = tables.read(_CALLS, ExactKeyFilter(texts.select(*_JOIN_KEYS)))
        stored_texts = tables.read(
            _TEXTS, ExactKeyFilter(exploded_calls.select(*_JOIN_KEYS))
        )
        matched_pairs = union_by_name(
            [
                _pairs(stored_calls, texts).withColumn("call_was_known", lit(True)),
                _pairs(exploded_calls, stored_texts.unionByName(texts)),
            ]
        )
        matched_pairs = materialize(matched_pairs, "followups")
        unmatched_calls = calls.join(
            matched_pairs.select("call_row_no").distinct(), "call_row_no", "anti"
        )
        retraction_keys = (
            matched_pairs.filter("call_was_known").select("call_row_no").distinct()
        )
        tables.write(
            {
                FOLLOWUPS: union_by_name(
                    [matched_pairs, unmatched_calls, build_tombstones(retraction_keys)]
                ),
                _CALLS: exploded_calls,
                _TEXTS: texts,
            }
        )


def _pairs(exploded_calls: DataFrame, texts: DataFrame) -> DataFrame:
    window_end = f"call_sent_on + INTERVAL {FOLLOWUP_SECONDS} SECONDS"
    candidate_pairs = salted_join(exploded_calls, texts, _JOIN_KEYS)
    return candidate_pairs.filter(f"sms_sent_on BETWEEN call_sent_on AND {window_end}")
