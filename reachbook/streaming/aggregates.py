"""Tables maintained by Spark's built-in stateful streaming aggregation.

Rows are pre-aggregated in every task, state is one small row per key, and each micro-batch writes
only the keys it updated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from reachbook.functions.outcomes import listened_seconds
from reachbook.functions.times import hour_start
from reachbook.operators.columns import drop_null_rows
from reachbook.plans.contacts import ROSTER_KEY
from reachbook.plans.engagement import outcome_labels, aggregate_per_link
from reachbook.schemas import LINK, IMPORT_ORDER, build_schema_ddl
from reachbook.sinks.store import Store, Table
from reachbook.sources.tables import union_calls_and_texts
from reachbook.streaming.sink import AVAILABLE_NOW_TRIGGER, Trigger, start_table_stream

LINK_STATE = Table(
    "link_state",
    "phone_number string, url string, clicks bigint, first_amount decimal(18,2), "
    "last_row_no bigint, payment_success string, payment_failed string",
    key=LINK,
)
HOURLY_DELIVERY = Table(
    "hourly_delivery",
    "channel string, hour_start timestamp_ntz, delivery_status string, messages bigint, "
    "duration_seconds bigint",
    key=("channel", "hour_start", "delivery_status"),
)
ROSTER = Table(
    "roster",
    build_schema_ddl(*ROSTER_KEY, "name", "batch", *IMPORT_ORDER),
    archive=True,
)


def start_link_state(
    payments: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Upsert each link's clicks and outcome into ``LINK_STATE``, using ``row_no`` order, not arrival order."""
    links = aggregate_per_link(
        payments, "clicks", "first_amount", "last_row_no", "ends_paid", "ends_failed"
    )
    return start_table_stream(
        links.select("*", *outcome_labels()), store, LINK_STATE, trigger
    )


def start_hourly_delivery(
    calls: DataFrame,
    texts: DataFrame,
    store: Store,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Upsert call and text counts per hour and delivery status into ``HOURLY_DELIVERY``."""
    hourly_totals = (
        drop_null_rows(union_calls_and_texts(calls, texts), "sent_on")
        .groupBy(
            "channel", hour_start("sent_on").alias("hour_start"), "delivery_status"
        )
        .agg(
            count("*").alias("messages"),
            F.sum(zeroifnull(listened_seconds())).alias("duration_seconds"),
        )
    )
    return start_table_stream(hourly_totals, store, HOURLY_DELIVERY, trigger)


def start_import_dedup(
    imports: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Deduplicate imports by phone and ID, appending new pairs to ``ROSTER`` as files arrive in order.

    ``dropDuplicates`` would keep an arbitrary row from a pair's first micro-batch, not the earliest.
    Instead, pairs are aggregated and emitted only while they have been seen in a single micro-batch.
    """
    # In a stream this is the micro-batch timestamp, which Spark logs and reuses on retry.
    batch_time = current_timestamp()
    pairs = (
        imports.withColumn("batch_time", batch_time)
        .groupBy(*ROSTER_KEY)
        .agg(
            F.min(struct(*IMPORT_ORDER, "name", "batch")).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    new_pairs = pairs.filter("is_new").select(*ROSTER_KEY, "first.*")
    return start_table_stream(new_pairs, store, ROSTER, trigger)
