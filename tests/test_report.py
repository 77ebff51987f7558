"""Test the combined report's business rules and CSV output."""

from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from reachbook.errors import InputError
from reachbook.operators.columns import fill_missing
from reachbook.plans import delivery, queries
from reachbook.plans.report import combined_report, project_report_columns
from reachbook.schemas import CALL_COLUMNS, TABLE_SCHEMAS
from reachbook.sources.tables import OUTREACH_TABLES, Outreach, read_outreach
from tests.support import by_hand
from tests.support.compare import (
    assert_rows_equal,
    collect_dicts,
    make_df,
    read_table_rows,
)
from tests.support.files import REPORT_HEADER, read_csv_folder_text, parse_csv_rows

PAYMENT_COLUMNS = ("clicked", "payment_success", "payment_failed", "payment_amount")


def make_single_contact_inputs(spark, *events):
    """Build inputs for one reported phone number from (url, status, payment amount) events."""
    base_row = {"row_no": 1, "phone_number": "1"}
    payments = [
        (n, "1", url, None, status, amount and Decimal(amount))
        for n, (url, status, amount) in enumerate(events)
    ]
    table_rows = (
        [base_row | {"delivery_status": "Reached"}],
        [base_row | {"msg_id": "m"}],
        payments,
        [{"file_no": 1, "line_no": 1, "id": "m", "name": "Ada"}],
    )
    return Outreach(
        *(
            make_df(spark, TABLE_SCHEMAS[t], r)
            for t, r in zip(OUTREACH_TABLES, table_rows)
        )
    )


def reference_report(data_dir, campaign=None):
    tables = [
        by_hand.sort_in_file_order(read_table_rows(data_dir, table))
        for table in OUTREACH_TABLES
    ]
    if campaign is not None:
        tables = [
            [row for row in rows if row.get("tag1", campaign) == campaign]
            for rows in tables
        ]
    return by_hand.report(*tables)


def report_to_csv_rows(report):
    return parse_csv_rows(REPORT_HEADER) + by_hand.to_csv_cells(report)


@pytest.mark.parametrize(
    ("events", "expected"),
    [
        pytest.param(
            [("u", "payment_successful", 5), ("u", "clicked", 5)],
            [("2", "#N/A", "#N/A", "5.00")],
            id="a later click erases the success",
        ),
        pytest.param(
            [("u", "payment_successful", 5), ("u", None, 5)],
            [("1", "#N/A", "#N/A", "5.00")],
            id="a last status of null counts",
        ),
        pytest.param(
            [("u", "payment_failed", 5), ("v", "clicked", None)],
            [("#N/A", "#N/A", "Failed", "#N/A")],
            id="unclicked and blank amounts share a row",
        ),
        pytest.param(
            [("u", "sent", 5), ("v", "payment_successful", 5), ("u", "clicked", 6)],
            [("1", "#N/A", "#N/A", "5.00"), ("1", "#N/A", "#N/A", "6.00")],
            id="the first link with an amount wins it",
        ),
    ],
)
def test_payment_columns(spark, events, expected):
    assert_rows_equal(
        combined_report(make_single_contact_inputs(spark, *events)).select(
            *PAYMENT_COLUMNS
        ),
        expected,
    )


def test_missing_payment_amount_column_yields_one_row_per_phone(spark):
    inputs = make_single_contact_inputs(spark, ("u", "clicked", 5), ("v", "clicked", 6))
    inputs = inputs._replace(payments=inputs.payments.drop("payment_amount", "amount"))
    assert_rows_equal(combined_report(inputs).select("payment_amount"), [["#N/A"]])


def test_name_column_falls_back_to_calls(spark):
    inputs = make_single_contact_inputs(spark, ("u", "clicked", 5))
    inputs = inputs._replace(calls=inputs.calls.selectExpr("*", "'Called' AS name"))
    assert_rows_equal(combined_report(inputs).select("name"), [["Ada"]])
    without_import_name = inputs._replace(imports=inputs.imports.drop("name"))
    assert_rows_equal(combined_report(without_import_name).select("name"), [["Called"]])


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("calls", "tag3"),
        ("texts", "msg_id"),
        ("payments", "status"),
        ("imports", "name"),
    ],
)
def test_input_error_names_missing_column(spark, table, column):
    inputs = make_single_contact_inputs(spark)
    with pytest.raises(InputError, match=column):
        combined_report(inputs._replace(**{table: getattr(inputs, table).drop(column)}))


def rows_strategy(**choices):
    column_strategies = {
        column: st.sampled_from(values) for column, values in choices.items()
    }
    return st.lists(st.fixed_dictionaries(column_strategies), min_size=3, max_size=10)


PHONES, IDS = ["1", "2", None], ["a", "b", None]


@hypothesis_settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.tuples(
        rows_strategy(
            phone_number=PHONES,
            delivery_status=["Reached", "Busy"],
            sent_on=[datetime(2024, 1, 1), datetime(2024, 1, 2), None],
            duration=range(9),
        ),
        rows_strategy(
            phone_number=PHONES, msg_id=IDS, delivery_status=["Sent", "Failed", None]
        ),
        rows_strategy(
            phone_number=PHONES,
            url=IDS,
            status=["clicked", "payment_successful", "payment_failed", None],
            payment_amount=[Decimal(1), Decimal(2), None],
        ),
        rows_strategy(phone_number=PHONES, id=IDS, name=["Ada", "Bo", None]),
    )
)
def test_report_matches_reference_on_generated_inputs(spark, tables):
    null_row = dict.fromkeys(CALL_COLUMNS)
    tables = [
        [
            null_row | row | {"row_no": n, "file_no": 1, "line_no": n}
            for n, row in enumerate(rows)
        ]
        for rows in tables
    ]
    dfs = (
        make_df(spark, TABLE_SCHEMAS[t], rows)
        for t, rows in zip(OUTREACH_TABLES, tables)
    )
    assert_rows_equal(combined_report(Outreach(*dfs)), by_hand.report(*tables))


def test_report_has_expected_sort_order_and_header(spark, odd_dir):
    rows = [
        tuple(row.values())
        for row in collect_dicts(queries.sort_by_sent_on(spark, odd_dir))
    ]
    assert rows == reference_report(odd_dir)
    assert [queries.rename_report_columns(spark, odd_dir).columns] == parse_csv_rows(
        REPORT_HEADER
    )


def test_csv_part_files_preserve_sort_order(spark, settings, odd_dir, tmp_path):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        queries.combined_report(spark, odd_dir, str(tmp_path))
    assert len(list(tmp_path.glob("*.csv"))) > 1
    assert parse_csv_rows(read_csv_folder_text(tmp_path)) == report_to_csv_rows(
        reference_report(odd_dir)
    )


def test_single_csv_file_round_trips(spark, settings, data_dir, tmp_path):
    path = tmp_path / "report.csv"
    expected = report_to_csv_rows(reference_report(data_dir))
    path.write_text("an older report")
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        reloaded_df = queries.combined_report_single_csv(spark, data_dir, str(path))
    assert parse_csv_rows(path.read_bytes().decode()) == expected
    assert_rows_equal(
        reloaded_df,
        [[n, *(c or None for c in row)] for n, row in enumerate(expected) if n],
    )


def test_campaign_partitions_can_be_overwritten_independently(spark, odd_dir, tmp_path):
    inputs = read_outreach(spark, odd_dir)
    delivery.write_campaign_reports(inputs, str(tmp_path))
    folder_names_df = (
        inputs.calls.select("tag1", delivery.campaign_folder_name("tag1"))
        .dropna()
        .distinct()
    )
    folders = {
        campaign: tmp_path / f"campaign={name}"
        for campaign, name in folder_names_df.collect()
    }
    assert len({str(folder).lower() for folder in folders.values()}) == len(folders) > 5
    for campaign, folder in folders.items():
        assert parse_csv_rows(read_csv_folder_text(folder)) == report_to_csv_rows(
            reference_report(odd_dir, campaign)
        )

    original_files = set(tmp_path.glob("*/*.csv"))
    without_payments = inputs._replace(payments=inputs.payments.limit(0))
    delivery.write_campaign_reports(
        without_payments, str(tmp_path), campaigns=["spring"]
    )
    assert {path.parent for path in original_files ^ set(tmp_path.glob("*/*.csv"))} == {
        folders["spring"]
    }
    assert read_csv_folder_text(folders["spring"]) == REPORT_HEADER
