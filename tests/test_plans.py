"""Check that physical plans are suitable for large and skewed inputs."""

import re

import pytest

from reachbook.catalog import QUERIES
from tests.support.metrics import rows_scanned


@pytest.fixture
def plan(spark, settings, odd_dir, capsys):
    """Return a function that gets a query's physical plan with auto-broadcast disabled."""

    def explain_query(name):
        with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            QUERIES[name](spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "name",
    [
        "project_report_columns",
        "combined_report_null_keys",
        "payment_engagement",
        "payment_event_detail",
        "dedup_import_summary",
        "channel_coverage",
        "erased_successes",
        "outreach_funnel",
        "unreachable_phones",
    ],
)
def test_plan_avoids_skew_prone_and_python_operators(plan, name):
    assert not re.search("Window|Python|Cartesian|NestedLoop|collect_list", plan(name))


def test_report_pushes_down_filters_and_prunes_columns(plan):
    report_plan = plan("project_report_columns")
    assert "EqualNullSafe(delivery_status,Reached)" in report_plan
    scans = [
        set(re.findall(r"(\w+):", scan))
        for scan in re.findall("ReadSchema: (.*)", report_plan)
    ]
    assert {"row_no", "phone_number", "msg_id", "delivery_status"} in scans
    assert not any(
        {"amount", "batch"} & scan or {"msg_id", "tag1"} <= scan for scan in scans
    )


@pytest.mark.parametrize(
    "name",
    ["repeated_and_late_rows", "contact_frequency_peaks", "failed_payment_recovery"],
)
def test_every_window_is_within_a_block_or_over_block_totals(plan, name):
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan(name))
    assert windows and all("_block" in window for window in windows)


def test_export_filter_is_pushed_down_and_files_are_decoded_once(plan):
    query_plan = plan("sent_on_order_check")
    assert "EqualTo(kind,voice)" in query_plan
    assert (
        query_plan.count("first_sheet_as_csv(") == 1
        and query_plan.count("(?s:.++)") == 1
    )


@pytest.mark.parametrize(
    ("name", "times"), [("combined_report", 1), ("payment_engagement", 2)]
)
def test_largest_table_has_no_redundant_scans(spark, settings, odd_dir, name, times):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with rows_scanned(spark, "payment_events") as scans:
            QUERIES[name](spark, odd_dir).write.format("noop").mode("overwrite").save()
    assert len(scans) == times
