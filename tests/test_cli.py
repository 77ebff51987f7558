"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from reachbook.catalog import QUERIES
from reachbook.cli import main
from reachbook.session import DEFAULT_SETTINGS
from tests.support import by_hand, files
from tests.support.compare import read_table_rows
from tests.support.tables import write_rows


@pytest.fixture
def run(settings):
    def run_cli(*args):
        with settings(DEFAULT_SETTINGS):
            return main([str(arg) for arg in args])

    return run_cli


def test_report_writes_csv_and_rejects_missing_columns(run, tmp_path, capsys):
    contents = [
        files.VOICE_CSV,
        files.SMS_CSV,
        files.PAYMENT_CSV,
        files.FIRST_IMPORTS_CSV,
        files.LATER_IMPORTS_CSV,
    ]
    voice, sms, payment, *imports = paths = [
        tmp_path / f"{n}.csv" for n in range(len(contents))
    ]
    for path, content in zip(paths, contents):
        path.write_text(content)
    output = tmp_path / "report.csv"
    common_args = [
        "--payment",
        payment,
        "--imports",
        *imports,
        "--output",
        output,
        "--single-file",
    ]

    assert run("report", "--voice", voice, "--sms", sms, *common_args) == 0
    assert run("report", "--voice", sms, "--sms", sms, *common_args) == 1
    assert (
        "1.csv lacks the column(s) duration, response_value" in capsys.readouterr().err
    )
    assert output.read_text() == files.REPORT_CSV

    (tmp_path / "list.csv").write_text("\n".join(map(str, ["path", *imports])))
    import_list_args = [
        "--import-list",
        tmp_path / "list.csv",
        "--output",
        tmp_path / "parts",
    ]
    assert (
        run(
            "report",
            "--voice",
            voice,
            "--sms",
            sms,
            "--payment",
            payment,
            *import_list_args,
        )
        == 0
    )
    assert files.read_csv_folder_text(tmp_path / "parts") == files.REPORT_CSV


def test_queries_are_listed_and_exported(run, odd_dir, tmp_path, capsys):
    assert run("queries") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    assert run("query", "export_file_check", "--data", odd_dir, "--csv", tmp_path) == 0
    rows = files.parse_csv_rows(files.read_csv_folder_text(tmp_path))
    assert len(rows) == 1 + len(read_table_rows(odd_dir, "export_files"))


def test_campaigns_and_backlog_write_partitioned_output(run, odd_dir, tmp_path):
    common_args = ["--data", odd_dir, "--output", tmp_path]
    assert run("campaigns", *common_args, "--only", "spring") == 0
    assert run("backlog", *common_args, "--store", tmp_path / "ledger") == 0
    assert (
        len(list(tmp_path.glob("campaign=*"))) == 1
        and len(list(tmp_path.glob("run_id=*"))) == 3
    )


def test_merged_and_streamed_tables_can_be_exported(run, odd_dir, tmp_path):
    store_args = ["--store", tmp_path / "store"]
    events = read_table_rows(odd_dir, "payment_events")
    write_rows(
        tmp_path / "payment_events.parquet" / "1.parquet", "payment_events", events
    )
    assert (
        run(
            "merge",
            "sms_status",
            "--data",
            odd_dir,
            "--delivery",
            "monday",
            *store_args,
        )
        == 0
    )
    assert run("stream", "link_state", "--data", tmp_path, *store_args) == 0

    message_ids = {
        row["msg_id"] for row in read_table_rows(odd_dir, "sms_messages")
    } - {None}
    links = by_hand.group_rows(events, "phone_number", "url")
    for table, keys in {"sms_status": message_ids, "link_state": links}.items():
        assert run("table", table, *store_args, "--parquet", tmp_path / table) == 0
        assert pq.read_table(tmp_path / table).num_rows == len(keys)
    assert run("table", "report", *store_args, "--csv", tmp_path / "never made") == 1
    assert not (tmp_path / "never made").exists()


def test_erase_prints_directories_pending_deletion(run, odd_dir, tmp_path, capsys):
    (tmp_path / "requests.csv").write_text("phone_number\n+101\n")
    erase_args = [
        "erase",
        "--requests",
        tmp_path / "requests.csv",
        "--store",
        tmp_path / "store",
    ]
    assert run(*erase_args) == 1
    assert (
        run(
            "merge",
            "inputs",
            "--data",
            odd_dir,
            "--delivery",
            "monday",
            *erase_args[-2:],
        )
        == 0
    )
    assert run(*erase_args) == 0
    assert len(capsys.readouterr().out.splitlines()) == 5
