"""Write reports as CSV, sorted by call time descending."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    concat_ws,
    explode,
    lit,
    regexp_replace,
    sha2,
    substring,
)

from reachbook.functions.cells import parse_time
from reachbook.plans.report import campaign_reports
from reachbook.schemas import REPORT_COLUMNS, REPORT_HEADINGS
from reachbook.session import shuffle_partitions
from reachbook.sinks.csv_files import sink_csv, sink_csv_folders
from reachbook.sources.paths import open_paths
from reachbook.sources.pieces import parse_named_rows
from reachbook.sources.tables import Outreach
from reachbook.workspace import materialize


def sort_by_sent_on(report: DataFrame, parse_times: bool = False) -> DataFrame:
    """Sort a report by call time descending, then by phone and amount, with nulls last."""
    return report.orderBy(*_delivery_order(parse_times))


def rename_report_columns(report: DataFrame) -> DataFrame:
    """Rename the report columns to their user-facing CSV headers."""
    return report.withColumnsRenamed(REPORT_HEADINGS)


def write_report(
    report: DataFrame, path: str, single_file: bool = False, parse_times: bool = False
) -> DataFrame:
    """Overwrite ``path`` with the report and return its rows.

    The report is materialized first, so a failed computation leaves the existing output intact.
    """
    report = materialize(report, "report")
    sink_csv(
        rename_report_columns(sort_by_sent_on(report, parse_times)), path, single_file
    )
    return report


def write_report_folders(report: DataFrame, path: str, partitions: DataFrame) -> None:
    """Overwrite one partition directory under ``path`` for each row of ``partitions``.

    ``partitions`` holds values of the ``report`` column to partition by.
    """
    sort_keys = [*partitions.columns, *_delivery_order()]
    # Write cost depends on file count rather than size, so small partitions must not be coalesced.
    num_tasks = shuffle_partitions(report.sparkSession)
    sorted_report = report.repartitionByRange(
        num_tasks, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sink_csv_folders(rename_report_columns(sorted_report), path, partitions)


def write_campaign_reports(
    outreach: Outreach, path: str, campaigns: Sequence[str] | None = None
) -> DataFrame:
    """Write each campaign's report to its own directory and return all written rows.

    Pass ``campaigns`` to rebuild only those campaigns and leave other directories unchanged.
    """
    if campaigns is None:
        names = (
            outreach.calls.select("tag1").union(outreach.texts.select("tag1")).dropna()
        )
    else:
        selected = lit(list(campaigns)).cast("array<string>")
        names = outreach.calls.sparkSession.range(1).select(
            explode(selected).alias("tag1")
        )
        outreach = outreach._replace(
            calls=outreach.calls.filter(col("tag1").isin(*campaigns))
        )
    report = materialize(campaign_reports(outreach), "campaign-reports")
    partition_col = campaign_folder_name("tag1").alias("campaign")
    write_report_folders(
        report.select("*", partition_col), path, names.distinct().select(partition_col)
    )
    return report


def campaign_folder_name(campaign_col: str) -> Column:
    """Build a filesystem-safe directory name, with a hash suffix to distinguish similar labels."""
    slug = substring(regexp_replace(campaign_col, r"[^\w-]", "_"), 1, 64)
    return concat_ws("-", slug, substring(sha2(campaign_col, 256), 1, 16))


def read_report_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a single-file report as strings, with each row's ``position``. Empty cells are null."""
    columns = {column: REPORT_HEADINGS.get(column, column) for column in REPORT_COLUMNS}
    rows = parse_named_rows(open_paths(spark, [path]), columns, missing=("",))
    return rows.select(col("line_no").alias("position"), *columns)


def _delivery_order(parse_times: bool = False) -> list[Column]:
    sent_on = parse_time(col("sent_on")) if parse_times else col("sent_on")
    return [
        sent_on.desc_nulls_last(),
        asc_nulls_last("phone_number"),
        col("payment_amount").try_cast("decimal(38,2)").asc_nulls_last(),
        asc("payment_amount"),
    ]
