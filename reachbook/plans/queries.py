"""Queries that run the report and its individual steps on the tables in a data directory.

Queries that produce files write to ``output``, which defaults to a new shared scratch path.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reachbook.functions import outcomes
from reachbook.ingest.exports import unpack
from reachbook.operators import columns, joins
from reachbook.plans import contacts, delivery, engagement, report, runs
from reachbook.schemas import LINK, IMPORT_ORDER, TAGS
from reachbook.sinks import csv_files
from reachbook.sinks.store import Store
from reachbook.sources.pieces import read_file_chunks
from reachbook.sources.tables import (
    union_calls_and_texts,
    read_outreach,
    read_table,
    read_tables,
)
from reachbook.workspace import materialize, new_scratch_path


def combined_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the latest answered call, text status, clicks and outcome per phone and amount."""
    report_df = report.combined_report(read_outreach(spark, data_dir))
    return delivery.write_report(
        report_df, output or new_scratch_path(spark, "combined-report")
    )


def combined_report_single_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the report as a single sorted CSV file and return that file's rows."""
    path = output or f"{new_scratch_path(spark, 'combined-report')}/report.csv"
    report_df = report.combined_report(read_outreach(spark, data_dir))
    delivery.write_report(report_df, path, single_file=True)
    return delivery.read_report_file(spark, path)


def combined_report_by_campaign(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each campaign's report to its own directory."""
    output = output or new_scratch_path(spark, "campaigns")
    return delivery.write_campaign_reports(read_outreach(spark, data_dir), output)


def combined_report_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report with null-safe joins on phones and ids, as in a pandas merge."""
    return report.combined_report(
        read_outreach(spark, data_dir), report.Matching(null_keys=True)
    )


def combined_report_numeric_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report matching phones numerically, so a plus sign does not split a contact."""
    matching = report.Matching(numeric_phones=True)
    return report.combined_report(read_outreach(spark, data_dir), matching)


def combined_report_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a report for each run in the raw export files, plus a table of unused files."""
    output = output or new_scratch_path(spark, "runs")
    exports = unpack(read_file_chunks(read_table(spark, data_dir, "export_files")))
    csv_files.sink_csv(exports.unsound(), f"{output}/unused_files")
    return runs.write_run_reports(exports, f"{output}/reports")


def report_runs_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process all runs in two passes, resuming the second from the ledger. Return the ledger."""
    output = output or new_scratch_path(spark, "backlog")
    files = read_table(spark, data_dir, "export_files")
    reports_path = f"{output}/reports"
    half = max(1, files.select("run_id").distinct().count() // 2)
    runs.process_pending_runs(files, reports_path, Store(spark, output), max_runs=half)
    return runs.process_pending_runs(files, reports_path, Store(spark, output))


def payment_event_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reported phone's payment events to its call, text and name."""
    return report.payment_event_detail(read_outreach(spark, data_dir))


def project_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 18 report columns from the joined calls, texts and links."""
    joined = report.build_report_facts(
        report.prepare_inputs(read_outreach(spark, data_dir))
    )
    return report.project_report_columns(report.format_report(joined))


def rename_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report with columns renamed to their CSV headers."""
    return delivery.rename_report_columns(
        report.combined_report(read_outreach(spark, data_dir))
    )


def sort_by_sent_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report in output order, latest call first."""
    return delivery.sort_by_sent_on(
        report.combined_report(read_outreach(spark, data_dir))
    )


def filter_reached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answered calls."""
    return contacts.filter_reached(read_table(spark, data_dir, "voice_calls"))


def dedup_import_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the roster by keeping the first row per (phone, id) across all import files."""
    roster = contacts.dedup_import_summary(read_table(spark, data_dir, "import_rows"))
    return roster.select("phone_number", "id", "name", "batch", *IMPORT_ORDER)


def sink_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the roster as CSV and read it back."""
    output = output or new_scratch_path(spark, "roster-csv")
    roster = dedup_import_summary(spark, data_dir)
    csv_files.sink_csv(roster, output)
    reader = spark.read.options(header=True, escape='"', multiLine=True, lineSep="\n")
    return reader.csv(output, roster.schema)


def payment_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment event with its link's clicks and outcome, masking unclicked amounts."""
    return engagement.payment_engagement(_read_payments(spark, data_dir))


def link_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each payment link's first requested amount, clicks and final outcome."""
    return engagement.link_summary(_read_payments(spark, data_dir))


def flag_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the payment events that count as clicks."""
    click = outcomes.flag_click().alias("click")
    return _read_payments(spark, data_dir).select("row_no", "status", click)


def label_payment_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each payment event Success or #N/A based on its own status."""
    label = outcomes.label_payment_success(outcomes.is_success())
    return _read_payments(spark, data_dir).select("row_no", "status", label)


def label_payment_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each payment event Failed or #N/A based on its own status."""
    label = outcomes.label_payment_failed(outcomes.is_failure())
    return _read_payments(spark, data_dir).select("row_no", "status", label)


def count_clicks_per_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks on each payment link."""
    return engagement.aggregate_per_link(_read_payments(spark, data_dir), "clicks")


def mask_zero_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment link's click count in report format, with #N/A for zero."""
    links = count_clicks_per_link(spark, data_dir)
    return links.select(*LINK, outcomes.mask_zero_clicks(col("clicks")))


def last_outcome_per_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome labels of each payment link's last event."""
    links = engagement.aggregate_per_link(
        _read_payments(spark, data_dir), "ends_paid", "ends_failed"
    )
    return links.select(*LINK, *engagement.outcome_labels())


def first_amount_per_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first requested amount for each payment link."""
    return engagement.aggregate_per_link(
        _read_payments(spark, data_dir), "first_amount"
    )


def annotate_link_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment event with its link's click count and outcome labels."""
    return engagement.annotate_link_stats(_read_payments(spark, data_dir))


def mask_unclicked_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment event's amount, masked if its link has no clicks."""
    masked = engagement.mask_unclicked_amount(annotate_link_stats(spark, data_dir))
    return masked.select("row_no", *LINK, "clicks", "payment_amount")


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment events with missing payment amounts filled with #N/A."""
    return columns.fill_missing(_read_payments(spark, data_dir), ["payment_amount"])


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union calls and texts by column name."""
    return union_calls_and_texts(
        *read_tables(spark, data_dir, "voice_calls", "sms_messages")
    )


def join_with_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join calls to the roster on message id, as for texts, keeping all columns from both sides."""
    calls = read_table(spark, data_dir, "voice_calls")
    return joins.join_with_suffixes(
        calls, dedup_import_summary(spark, data_dir), "msg_id", "id"
    )


def _read_calls_and_texts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    common_cols = [
        "row_no",
        "msg_id",
        "language",
        "requested_on",
        "sent_on",
        "delivery_status",
        *TAGS,
    ]
    calls, texts = read_tables(spark, data_dir, "voice_calls", "sms_messages")
    return (
        calls.select("phone_number", *common_cols, "duration", "response_value"),
        texts.select("phone_number", *common_cols),
    )


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_events")
