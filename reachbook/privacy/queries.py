"""Run the erasure job on the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reachbook.privacy import erasure
from reachbook.schemas import ERASURE_KEY, PLACEHOLDER_NUMBERS
from reachbook.sinks.store import Store
from reachbook.sources.tables import read_outreach
from reachbook.workspace import new_scratch_path


def erase_contacts(
    spark: SparkSession,
    data_dir: str,
    placeholders: Sequence[str] = PLACEHOLDER_NUMBERS,
) -> DataFrame:
    """Store the inputs and report, apply erasure requests made on calls, and return the log."""
    outreach = read_outreach(spark, data_dir)
    store = Store(spark, new_scratch_path(spark, "store"))
    erasure.store_outreach(store, "first", *outreach)
    requests = outreach.calls.filter(col("response_value") == ERASURE_KEY)
    erasure.erase_contacts(store, requests, placeholders)
    return store.read(erasure.ERASURE_LOG)
