"""Incrementally update the combined report from its four input streams."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from reachbook.incremental.report import REPORT, merge_into_report, select_report_inputs
from reachbook.operators.columns import union_by_name
from reachbook.sinks.buckets import COMPRESSION
from reachbook.sinks.store import Store
from reachbook.sources.tables import Outreach
from reachbook.streaming.sink import AVAILABLE_NOW_TRIGGER, Trigger, start_merge_stream
from reachbook.workspace import materialize


def start_combined_report(
    calls: DataFrame,
    texts: DataFrame,
    payments: DataFrame,
    imports: DataFrame,
    store: Store,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain ``REPORT``. The inputs are unioned into one stream so the table has a single writer."""
    inputs = select_report_inputs(Outreach(calls, texts, payments, imports))._asdict()

    def merge_batch(store: Store, delivery_id: str, batch_df: DataFrame) -> None:
        # Spark cannot prune a micro-batch's sources or columns, so every use would reread all four.
        # Partitioning by input would make Spark sort and spill the whole batch. Each file already
        # holds a single input, so scans skip the other files using Parquet statistics.
        batch_df = materialize(batch_df, "batch", compression=COMPRESSION)
        batch_inputs = {
            name: batch_df.filter(col("input") == name).select(*stream.columns)
            for name, stream in inputs.items()
        }
        merge_into_report(store, delivery_id, **batch_inputs)

    tagged_streams = [
        stream.withColumn("input", lit(name)) for name, stream in inputs.items()
    ]
    return start_merge_stream(
        union_by_name(tagged_streams), store, REPORT.name, merge_batch, trigger
    )
