"""Readers for the loaded outreach tables, each a Parquet file or folder at ``<table>.parquet``."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reachbook.concurrency import map_concurrently
from reachbook.operators.columns import union_by_name
from reachbook.schemas import TABLE_SCHEMAS

OUTREACH_TABLES = ("voice_calls", "sms_messages", "payment_events", "import_rows")


class Outreach(NamedTuple):
    """The four inputs of the combined report, in the order of ``OUTREACH_TABLES``."""

    calls: DataFrame
    texts: DataFrame
    payments: DataFrame
    imports: DataFrame


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its stored schema, so that missing columns can be detected."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return map_concurrently(
        spark, lambda table: read_table(spark, data_dir, table), tables
    )


def read_outreach(spark: SparkSession, data_dir: str) -> Outreach:
    """Read the calls, texts, payment events and import rows."""
    return Outreach(*read_tables(spark, data_dir, *OUTREACH_TABLES))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, **options: str
) -> DataFrame:
    """Stream the Parquet files that land in a table's folder."""
    # By default Spark would skip a file that is moved in a week after it was written.
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option("maxFileAge", "3650d")
    return reader.options(**options).parquet(f"{data_dir}/{table}.parquet")


def union_calls_and_texts(calls_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Union calls and texts, adding a ``channel`` column set to voice or sms."""
    return union_by_name(
        [
            calls_df.withColumn("channel", lit("voice")),
            texts_df.withColumn("channel", lit("sms")),
        ]
    )


def all_phones(outreach: Outreach) -> DataFrame:
    """Return the ``phone_number`` of every row in the four tables, with its ``table_name``."""
    return union_by_name(
        [
            df.select(lit(table).alias("table_name"), "phone_number")
            for table, df in zip(OUTREACH_TABLES, outreach)
        ]
    )
