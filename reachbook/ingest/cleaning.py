"""Normalize the join keys and statuses that the report matches exactly, and diff the result."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    isnotnull,
    lit,
    nullif,
    struct,
    translate,
    trim,
    when,
)

from reachbook.concurrency import map_concurrently
from reachbook.functions.phones import numeric_key, phone_digits
from reachbook.plans.report import combined_report
from reachbook.schemas import REACHED, REPORT_COLUMNS
from reachbook.sources.tables import OUTREACH_TABLES, Outreach
from reachbook.workspace import write_table


def clean(outreach: Outreach) -> Outreach:
    """Normalize phone numbers, ids and statuses, preserving all input rows and columns.

    Phone numbers are reduced to their significant digits. Ids and payment statuses are trimmed and
    ASCII-lowercased, and numeric ids are stripped of a plus sign, leading zeros and a trailing
    ``.0``. Empty results become null. Call statuses that match ``Reached``, ignoring case and
    padding, are set to that value.
    """
    calls, texts, payments, imports = (
        df.withColumn("phone_number", phone_digits("phone_number")) for df in outreach
    )
    reached_status = when(
        _normalize_text("delivery_status") == REACHED.lower(), REACHED
    )
    calls = calls.withColumn(
        "delivery_status", coalesce(reached_status, "delivery_status")
    )
    return Outreach(
        calls.withColumn("msg_id", numeric_key(_normalize_text("msg_id"))),
        texts.withColumn("msg_id", numeric_key(_normalize_text("msg_id"))),
        payments.withColumn("status", _normalize_text("status")),
        imports.withColumn("id", numeric_key(_normalize_text("id"))),
    )


def store_cleaned(outreach: Outreach, output_dir: str) -> Outreach:
    """Write the cleaned inputs to a new data directory and return the written tables."""
    paths = [f"{output_dir}/{table}.parquet" for table in OUTREACH_TABLES]
    return Outreach(
        *map_concurrently(
            outreach.calls.sparkSession, write_table, clean(outreach), paths
        )
    )


def report_changes(old_inputs: Outreach, new_inputs: Outreach) -> DataFrame:
    """Return the report rows ``added``, ``removed`` or ``changed`` between two sets of inputs.

    ``changed_columns`` lists the columns that differ in a changed row. Removed rows show their old
    values.
    """
    reports = map_concurrently(
        old_inputs.calls.sparkSession, combined_report, (old_inputs, new_inputs)
    )
    join_keys = ["phone_number", "payment_amount"]
    old_df, new_df = (
        report.select(*join_keys, struct("*").alias(side))
        for report, side in zip(reports, ("old", "new"))
    )
    change_type = expr(
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' END"
    )
    changed_columns = (
        when(
            change_type.isNull() & expr(f"old.{column} IS DISTINCT FROM new.{column}"),
            column,
        )
        for column in REPORT_COLUMNS
    )
    return (
        old_df.join(new_df, join_keys, "full")
        .filter("old IS DISTINCT FROM new")
        .select(
            coalesce(change_type, lit("changed")).alias("change"),
            F.filter(array(*changed_columns), isnotnull).alias("changed_columns"),
            coalesce("new", "old").alias("shown"),
        )
        .select("change", "changed_columns", "shown.*")
    )


def _normalize_text(column: str) -> Column:
    lowercased = translate(trim(column), string.ascii_uppercase, string.ascii_lowercase)
    return nullif(lowercased, lit(""))
