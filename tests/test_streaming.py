"""Test streaming jobs with out-of-order input, a restart after each batch, and a batch replay."""

import os
from datetime import timedelta

import pytest

from reachbook.catalog import STREAMS
from reachbook.incremental.report import REPORT
from reachbook.ingest import loading
from reachbook.sinks.store import Store
from reachbook.sources.tables import OUTREACH_TABLES, stream_table
from reachbook.streaming import aggregates, followups, sessions
from tests.support import by_hand
from tests.support.compare import assert_rows_equal
from tests.support.metrics import steps_run
from tests.support.tables import (
    make_edge_case_tables,
    scattered,
    whole_files,
    write_rows,
)

TABLES = make_edge_case_tables(seed=3)
CALLS, TEXTS, PAYMENTS, IMPORTS = (
    by_hand.sort_in_file_order(TABLES[name]) for name in OUTREACH_TABLES
)
MESSAGES = [
    row | {"channel": channel}
    for channel, rows in (("voice", CALLS), ("sms", TEXTS))
    for row in rows
    if row["sent_on"] is not None
]
NUM_BATCHES = 3


@pytest.fixture
def streamed(spark, tmp_path):
    """Return a function that runs a job over all synthetic rows and returns its store."""

    def run_job(name):
        start_query, tables = STREAMS[name]
        store = Store(spark, str(tmp_path / "store"))
        landing_dir = tmp_path / "landing"
        for batch in range(NUM_BATCHES):
            for table in tables:
                split_batches = whole_files if name == "roster" else scattered
                rows = split_batches(TABLES[table], NUM_BATCHES)[batch]
                write_rows(
                    landing_dir / f"{table}.parquet" / f"{batch}.parquet", table, rows
                )
            streams = [stream_table(spark, str(landing_dir), table) for table in tables]
            start_query(*streams, store).awaitTermination()
            if batch == 1:
                # Simulate a crash after the batch is written but before its checkpoint commit.
                for commit_file in tmp_path.glob("store/checkpoints/*/commits/*1*"):
                    commit_file.unlink()
        return store

    return run_job


def test_combined_report(streamed):
    assert_rows_equal(
        streamed("report").read(REPORT), by_hand.report(CALLS, TEXTS, PAYMENTS, IMPORTS)
    )


def test_report_batch_excludes_unused_rows_and_columns(streamed, monkeypatch):
    call_statuses = []

    def fake_merge(store, delivery_id, calls, texts, payments, imports):
        assert "tag1" not in texts.columns and "amount" not in payments.columns
        call_statuses.extend(
            call.delivery_status for call in calls.select("delivery_status").collect()
        )

    monkeypatch.setattr("reachbook.streaming.report.merge_into_report", fake_merge)
    streamed("report")
    assert set(call_statuses) == {"Reached"}


def test_batch_is_staged_unsorted_and_each_input_scans_only_its_rows(
    spark, streamed, monkeypatch
):
    row_counts = []

    def fake_merge(store, delivery_id, **inputs):
        row_counts.extend(len(df.collect()) for df in inputs.values())

    monkeypatch.setattr("reachbook.streaming.report.merge_into_report", fake_merge)
    with steps_run(spark) as plan_nodes:
        streamed("report")
    assert "Sort" not in {node.name for node in plan_nodes}
    scans = [
        node
        for node in plan_nodes
        if "Scan" in node.name and "/batch-" in node.description
    ]
    assert (
        sum(scan.counts["number of output rows"] for scan in scans)
        == sum(row_counts)
        > 0
    )


def test_export_ingestion(streamed):
    store = streamed("exports")
    files = [by_hand.ExportFile(**row) for row in TABLES["export_files"]]
    assert_rows_equal(loading.intake_summary(store), by_hand.build_intake_rows(files))
    for kind, table in loading.RAW.items():
        stored_df, valid_rows = store.read(table), by_hand.get_valid_rows(files, kind)
        assert_rows_equal(
            stored_df,
            [[row[column] for column in stored_df.columns] for row in valid_rows],
        )
    rejected_df = (
        store.read(loading.RAW_LOG)
        .filter("problem IS NOT NULL")
        .select("file_id", "verdict")
    )
    invalid_files = [
        (file.file_id, file.verdict) for file in files if file.verdict != "sound"
    ]
    assert_rows_equal(rejected_df, invalid_files)


def test_link_state(streamed):
    expected = []
    for link, events in by_hand.group_rows(PAYMENTS, "phone_number", "url").items():
        clicks = sum(
            event["status"] in ("clicked", "payment_successful") for event in events
        )
        labels = {
            "payment_successful": ("Success", "#N/A"),
            "payment_failed": ("#N/A", "Failed"),
        }
        outcome = labels.get(events[-1]["status"], ("#N/A", "#N/A"))
        expected.append(
            (*link, clicks, events[0]["amount"], events[-1]["row_no"], *outcome)
        )
    assert_rows_equal(streamed("link_state").read(aggregates.LINK_STATE), expected)


def assert_first_listings(roster_df):
    import_groups = by_hand.group_rows(IMPORTS, "phone_number", "id").values()
    assert_rows_equal(
        roster_df,
        [[rows[0][column] for column in roster_df.columns] for rows in import_groups],
    )


def test_deduplicates_imports_by_phone_and_id(streamed):
    assert_first_listings(streamed("roster").read(aggregates.ROSTER))


def test_deduplicates_imports_across_batches_without_restart(spark, store, tmp_path):
    for batch, rows in enumerate(whole_files(IMPORTS, 4)):
        path = tmp_path / "import_rows.parquet" / f"{batch}.parquet"
        write_rows(path, "import_rows", rows)
        os.utime(path, (0, 1_700_000_000 + batch * 30 * 86_400))
    imports_df = stream_table(
        spark, str(tmp_path), "import_rows", maxFilesPerTrigger="1"
    )
    aggregates.start_import_dedup(imports_df, store).awaitTermination()
    assert store.has_applied("roster-3")
    assert_first_listings(store.read(aggregates.ROSTER))


def test_hourly_delivery(streamed):
    start_of_hour = {"minute": 0, "second": 0, "microsecond": 0}
    messages_with_hour = [
        row | {"hour": row["sent_on"].replace(**start_of_hour)} for row in MESSAGES
    ]
    expected = [
        (*key, len(rows), sum(max(row.get("duration") or 0, 0) for row in rows))
        for key, rows in by_hand.group_rows(
            messages_with_hour, "channel", "hour", "delivery_status"
        ).items()
    ]
    assert_rows_equal(
        streamed("hourly_delivery").read(aggregates.HOURLY_DELIVERY), expected
    )


def test_call_followups(streamed):
    expected = []
    for call in CALLS:
        phone, call_time = call["phone_number"], call["sent_on"]
        if call["delivery_status"] == "Reached" and None not in (phone, call_time):
            followup_texts = [
                (text["row_no"], text["sent_on"], text["delivery_status"])
                for text in MESSAGES
                if (text["channel"], text["phone_number"]) == ("sms", phone)
                and call_time <= text["sent_on"] <= call_time + timedelta(hours=1)
            ]
            expected += [
                (phone, call["row_no"], call_time, *text)
                for text in followup_texts or [[None] * 3]
            ]
    assert_rows_equal(streamed("call_followups").read(followups.FOLLOWUPS), expected)


def test_contact_sessions(streamed):
    session_groups = []
    sorted_messages = sorted(MESSAGES, key=lambda row: row["sent_on"])
    for rows in by_hand.group_rows(sorted_messages, "phone_number").values():
        for previous, row in zip([None, *rows], rows):
            if not previous or row["sent_on"] - previous["sent_on"] > timedelta(
                minutes=30
            ):
                session_groups.append([])
            session_groups[-1].append(row)
    expected = []
    for rows in session_groups:
        if (phone := rows[0]["phone_number"]) is not None:
            call_statuses = [
                row["delivery_status"] for row in rows if row["channel"] == "voice"
            ]
            time_range = rows[0]["sent_on"], rows[-1]["sent_on"]
            expected.append(
                (
                    phone,
                    *time_range,
                    len(call_statuses),
                    len(rows) - len(call_statuses),
                    "Reached" in call_statuses,
                )
            )
    assert_rows_equal(streamed("contact_sessions").read(sessions.SESSIONS), expected)
