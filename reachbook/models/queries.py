"""Entry points that run the models on the tables in a data directory.

Each saves its model and results to a new directory, ``output``, by default in the shared workspace.
"""

from pyspark.sql import DataFrame, SparkSession

from reachbook.models import propensity, reach, segments
from reachbook.sources.tables import read_table, read_tables
from reachbook.workspace import new_scratch_path

_CHANNEL_TABLES = ("voice_calls", "sms_messages", "payment_events")


def payment_propensity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each reached phone's payment probability from its call and SMS activity."""
    tables = read_tables(spark, data_dir, *_CHANNEL_TABLES)
    return propensity.payment_propensity(
        *tables, output or new_scratch_path(spark, "propensity")
    )


def call_reach_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each call's answer probability from its time, language, tags and call history."""
    calls = read_table(spark, data_dir, "voice_calls")
    return reach.call_reach_model(calls, output or new_scratch_path(spark, "reach"))


def contact_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster phones into five segments by contact volume and engagement."""
    tables = read_tables(spark, data_dir, *_CHANNEL_TABLES)
    return segments.contact_segments(
        *tables, output or new_scratch_path(spark, "segments")
    )
