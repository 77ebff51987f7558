"""Audit queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reachbook.audits import imports, inputs, payments, report
from reachbook.ingest.exports import read_valid_rows
from reachbook.sources.pieces import read_file_chunks
from reachbook.sources.tables import read_outreach, read_table, read_tables


def channel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether each phone is in the report, or which missing channel excludes it."""
    return report.channel_coverage(read_outreach(spark, data_dir))


def report_tie_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the join combinations per reported phone and show whether the tie-break mattered."""
    return report.report_tie_conflicts(read_outreach(spark, data_dir))


def sent_on_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag phones where sorting exported timestamps as strings selects the wrong latest call."""
    chunks = read_file_chunks(read_table(spark, data_dir, "export_files"))
    return report.sent_on_order_check(read_valid_rows(chunks, "voice"))


def erased_successes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paid links that the report shows as unpaid."""
    return payments.erased_successes(read_table(spark, data_dir, "payment_events"))


def amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile requested and paid amounts per paid link, showing possible duplicate payments."""
    return payments.amount_reconciliation(read_table(spark, data_dir, "payment_events"))


def import_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unimported SMS, unsent import rows, call ids and phone conflicts by message id."""
    tables = read_tables(spark, data_dir, "voice_calls", "sms_messages", "import_rows")
    return imports.import_reconciliation(*tables)


def import_file_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the new and duplicate roster rows in each import file."""
    return imports.import_file_contribution(read_table(spark, data_dir, "import_rows"))


def slipped_import_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find import rows whose phone column is shifted by one row, with the correct number."""
    return imports.shifted_import_rows(
        *read_tables(spark, data_dir, "sms_messages", "import_rows")
    )


def repeated_and_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicate and out-of-order export rows per channel and day."""
    tables = read_tables(spark, data_dir, "voice_calls", "sms_messages")
    return inputs.repeated_and_late_rows(*tables)


def input_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column for missing values, stray spaces, long values and key skew."""
    return inputs.input_column_profile(read_outreach(spark, data_dir))
