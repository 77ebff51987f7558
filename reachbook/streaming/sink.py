"""Apply each micro-batch of a stream to a store exactly once."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reachbook.sinks.store import Store, Table

# Arguments for DataStreamWriter.trigger, such as {"processingTime": "5 minutes"}.
Trigger = Mapping[str, str | bool]
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

MergeFunction = Callable[[Store, str, DataFrame], None]


def start_merge_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    merge_fn: MergeFunction,
    trigger: Trigger,
) -> StreamingQuery:
    """Start or resume a stream that passes each micro-batch to ``merge_fn`` with a delivery ID.

    The checkpoint is located inside the store so that both are retained or deleted together.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery_id = f"{name}-{batch_id}"
        if store.has_applied(delivery_id):
            # The query stopped between the store commit and the checkpoint commit. Spark's state
            # only advances if the batch is rerun, so execute it and discard the output.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            merge_fn(store, delivery_id, batch_df)

    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{store.root}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def start_table_stream(
    stream: DataFrame, store: Store, table: Table, trigger: Trigger
) -> StreamingQuery:
    """Start or resume a stream that writes new and updated rows to a single table."""

    def write_batch(store: Store, delivery_id: str, batch_df: DataFrame) -> None:
        with store.delivery(delivery_id) as tables:
            tables.write({table: batch_df})

    return start_merge_stream(stream, store, table.name, write_batch, trigger)
