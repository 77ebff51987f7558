"""Tests for erasing contacts from a store. All phone numbers and names are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reachbook.incremental.report import REPORT
from reachbook.privacy.erasure import (
    ERASURE_LOG,
    INPUTS,
    erase_contacts,
    store_outreach,
)
from reachbook.schemas import REPORT_COLUMNS
from reachbook.sinks.buckets import build_bloom_filter
from reachbook.sinks.store import Draft, Store
from reachbook.sources.tables import read_outreach
from reachbook.statements import load_sql_statement
from tests.support.compare import (
    assert_rows_equal,
    to_multiset,
    make_df,
    run_sql,
    read_table_rows,
)
from tests.support.metrics import steps_run
from tests.support.tables import write_tables


def make_erasure_tables():
    """Build input tables in which Ada requests erasure.

    Bo's first import row and Cy's only import row also have Ada's phone number.
    """
    calls = [
        ("+101", "C1", "9"),
        ("101", "C2", "1"),
        ("102", "C3", "9 "),
        ("103", None, None),
    ]
    calls += [("104", "C1", None), ("999000000000", "C4", "9"), ("none", "C5", "9")]
    sms_messages = [
        ("101", "S1"),
        ("102", "S2"),
        ("103", "S3"),
        ("104", "S4"),
        ("101.0", None),
    ]
    imports = [("101", "S1", "Ada"), ("0101", "S2", "Ada"), ("102", "S2", "Bo")]
    imports += [
        ("1-01", "S3", "Cy"),
        ("104", "S4", "Di"),
        ("105", "C1", "Ada"),
        (None, None, "Ed"),
    ]
    rows_by_table = {
        "voice_calls": [
            dict(
                phone_number=phone,
                msg_id=msg_id,
                response_value=response,
                delivery_status="Reached",
            )
            for phone, msg_id, response in calls
        ],
        "sms_messages": [
            dict(phone_number=phone, msg_id=msg_id) for phone, msg_id in sms_messages
        ],
        "payment_events": [
            dict(phone_number=phone, status="clicked") for phone, _ in sms_messages
        ],
        "import_rows": [
            dict(file_no=1, phone_number=phone, id=msg_id, name=name)
            for phone, msg_id, name in imports
        ],
    }
    return {
        table: [row | {"row_no": n, "line_no": n} for n, row in enumerate(rows)]
        for table, rows in rows_by_table.items()
    }


def read_rows_from_all_files(store, table, columns):
    paths = Path(store.root).glob(f"{table.name}/**/*.parquet")
    return to_multiset(
        row
        for path in paths
        for row in pq.read_table(path, columns=columns).to_pylist()
    )


def fail(*args):
    raise RuntimeError("made-up failure")


def test_interrupted_erasure_resumes_and_purges_erased_rows(
    spark, store, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path / "data", make_erasure_tables())
    outreach = read_outreach(spark, data_dir)
    erase_args = (
        store,
        outreach.calls.filter("response_value = '9'"),
        ["+999 000 000 000"],
    )
    store_outreach(store, "first", *outreach)
    for failure_point in ((Draft, "rewrite"), (Store, "purge")):
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="made-up"
        ):
            patch.setattr(*failure_point, fail)
            erase_contacts(*erase_args)
    assert erase_contacts(*erase_args) == []

    expected_log = run_sql(
        data_dir, load_sql_statement("reachbook.privacy", "erase_contacts")
    ).to_pylist()
    assert_rows_equal(store.read(ERASURE_LOG), expected_log)
    assert [entry["line_no"] for entry in expected_log if entry["reason"] == "id"] == [
        5
    ]
    erased_keys = {
        (entry["table_name"], entry["position"], entry["line_no"])
        for entry in expected_log
    }
    remaining = {
        table.name: [
            row
            for row in read_table_rows(data_dir, table.name)
            if (table.name, row.get("row_no", 1), row.get("line_no")) not in erased_keys
        ]
        for table in INPUTS
    }
    for table, rows in zip(INPUTS, remaining.values()):
        assert_rows_equal(store.read(table), rows)
        assert read_rows_from_all_files(store, table, list(rows[0])) == to_multiset(
            rows
        )

    remaining_dir = write_tables(tmp_path / "rest", remaining)
    expected_report = run_sql(
        remaining_dir, load_sql_statement("reachbook.plans", "combined_report")
    )
    assert sorted(expected_report["name"].to_pylist()) == ["Bo", "Di"]
    expected_report = expected_report.select(REPORT_COLUMNS).to_pylist()
    assert_rows_equal(store.read(REPORT), expected_report)
    assert read_rows_from_all_files(store, REPORT, list(REPORT_COLUMNS)) == to_multiset(
        expected_report
    )


def test_directories_from_earlier_runs_are_reported_not_deleted(spark, store, tmp_path):
    store_outreach(
        store,
        "1",
        *read_outreach(spark, write_tables(tmp_path / "data", make_erasure_tables())),
    )
    (first_imports_dir,) = Path(store.root).glob("import_rows/*")
    reopened_store = Store(spark, store.root)
    stale_dirs = erase_contacts(
        reopened_store, make_df(spark, "phone_number string", [["105"], [None]])
    )
    assert f"file:{first_imports_dir}" in stale_dirs and first_imports_dir.exists()
    assert {Path(directory).parent.name for directory in stale_dirs} == {
        "import_rows",
        "report",
    }
    assert_rows_equal(
        reopened_store.read(ERASURE_LOG), [("import_rows", 1, 5, "number")]
    )


def test_erased_phone_hashes_are_not_persisted(spark, store, tmp_path, monkeypatch):
    store_outreach(
        store,
        "1",
        *read_outreach(spark, write_tables(tmp_path / "data", make_erasure_tables())),
    )
    monkeypatch.setattr(
        "reachbook.workspace.shared_folder", lambda spark: f"{tmp_path}/work"
    )
    request = make_df(spark, "phone_number string", [["101"]])
    erase_contacts(store, request)
    bloom_filters = spark.read.parquet(*map(str, tmp_path.glob("work/*/sifted-keys-*")))
    assert bloom_filters.join(
        build_bloom_filter(request, "phone_number"), "_word"
    ).isEmpty()
    assert_rows_equal(store.read(REPORT).select("name"), [["Bo"], ["Di"]])


def test_retained_rows_are_stored_and_rewritten_without_a_shuffle(
    spark, settings, store
):
    table = INPUTS[0]
    calls = spark.range(10_000).selectExpr("id AS row_no", "string(id) AS phone_number")
    keys_to_delete = spark.range(0, 10_000, 1_000).toDF("row_no")
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with steps_run(spark, "Exchange") as shuffles, store.delivery(
            "1"
        ) as transaction:
            transaction.write({table: calls})
            transaction.expunge(table, keys_to_delete)
    assert (
        sum(shuffle.counts.get("shuffle records written", 0) for shuffle in shuffles)
        < 200
    )
    assert_rows_equal(
        store.read(table).select("row_no"), [[n] for n in range(10_000) if n % 1_000]
    )
