"""Ingest export files as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reachbook.ingest.loading import load_raw
from reachbook.sinks.store import Store
from reachbook.streaming.sink import AVAILABLE_NOW_TRIGGER, Trigger, start_merge_stream


def start_export_intake(
    files: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append each valid file's rows to the table for its export type, and log why others were rejected.

    An invalid file never stops the stream. ``ingest.loading.intake_summary`` reports progress.
    """
    return start_merge_stream(files, store, "export_intake", load_raw, trigger)
