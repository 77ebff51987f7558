"""Data quality checks for the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, lit, to_date

from reachbook.functions.times import seconds_between
from reachbook.operators.columns import union_by_name
from reachbook.operators.joins import lookup_join
from reachbook.operators.running import position_block, with_running_aggregates
from reachbook.sources.tables import OUTREACH_TABLES, Outreach, union_calls_and_texts


def repeated_and_late_rows(calls: DataFrame, texts: DataFrame) -> DataFrame:
    """Count duplicate and out-of-order rows per channel and day."""
    keys = ["channel", "sent_date"]
    messages = union_calls_and_texts(calls, texts).withColumn(
        "sent_date", to_date("sent_on")
    )
    duplicate_counts = (
        messages.groupBy(*(column for column in messages.columns if column != "row_no"))
        .count()
        .groupBy(*keys)
        .agg(expr("sum(count) AS listed_rows"), expr("sum(count - 1) AS repeated_rows"))
    )
    with_high_watermark = with_running_aggregates(
        messages.select(*keys, "row_no", "sent_on"),
        ["channel"],
        ["row_no"],
        {"latest_so_far": (F.max, col("sent_on"))},
        position_block("row_no"),
    )
    lateness = seconds_between("sent_on", "latest_so_far")
    late_stats = with_high_watermark.groupBy(*keys).agg(
        count_if(lateness > 0).alias("late_rows"),
        F.max(lateness).alias("max_late_seconds"),
    )
    return lookup_join(duplicate_counts, late_stats, keys)


def input_column_profile(outreach: Outreach) -> DataFrame:
    """Profile each input string column: missing values, padding, cardinality, length and mode."""
    counts = union_by_name(
        [
            _value_counts(df).withColumn("table_name", lit(table))
            for table, df in zip(OUTREACH_TABLES, outreach)
        ]
    )
    return counts.groupBy("table_name", "column_name").agg(
        expr("sum(count) AS total_rows"),
        expr("sum(if(value IS NULL, count, 0)) AS null_rows"),
        expr("sum(if(value = '', count, 0)) AS empty_rows"),
        expr("sum(if(value != trim(value), count, 0)) AS padded_rows"),
        expr("count(value) AS distinct_values"),
        expr("max(length(value)) AS max_length"),
        expr(
            "min_by(value, (-count, value)) FILTER (WHERE value IS NOT NULL) AS top_value"
        ),
        expr("max(if(value IS NULL, 0, count)) AS top_rows"),
    )


def _value_counts(df: DataFrame) -> DataFrame:
    """Count occurrences of each value in each string column, in a single table scan."""
    columns = [name for name, data_type in df.dtypes if data_type == "string"]
    counts = (
        df.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero-count null row per column so that empty tables still appear in the profile.
    zero_counts = df.sparkSession.range(1).select(
        explode(lit(columns)).alias("column_name"), lit(0).alias("count")
    )
    return union_by_name([counts, zero_counts])
