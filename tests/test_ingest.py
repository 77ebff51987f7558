"""Tests for validating and loading export files."""

from reachbook.audits.queries import sent_on_order_check
from reachbook.ingest import loading, queries
from reachbook.schemas import EXPORT_LAYOUTS, TABLE_SCHEMAS
from reachbook.sources.tables import read_table
from tests.support import by_hand
from tests.support.compare import assert_rows_equal, collect_dicts, make_df
from tests.support.files import PAYMENT_CSV

PARSERS = {
    "requested_on": by_hand.time,
    "sent_on": by_hand.time,
    "duration": by_hand.duration,
    "amount": by_hand.amount,
    "payment_amount": by_hand.amount,
}


def parse_typed_rows(rows, columns):
    for row in rows:
        parsed = {
            column: parse(row[column])
            for column, parse in PARSERS.items()
            if column in row
        }
        is_invalid = any(
            row[column] is not None and parsed[column] is None for column in parsed
        )
        yield [
            (row | parsed | {"quarantined": is_invalid}).get(column)
            for column in columns
        ]


def test_export_file_validation(spark, data_dir):
    expected = []
    for file in by_hand.export_files(data_dir):
        details = [None, None, None]
        if file.verdict in ("sound", "missing_columns"):
            layout = EXPORT_LAYOUTS[file.kind]
            header = set(file.table[0])
            missing = set(layout.needed) - header
            extra = header - set(layout.headers)
            details = [sorted(missing), sorted(extra), len(file.cells)]
        expected.append([file.file_id, file.format, file.verdict, *details])
    assert_rows_equal(queries.export_file_check(spark, data_dir), expected)


def test_message_exports_are_typed(spark, data_dir):
    loaded_df = queries.load_message_exports(spark, data_dir)
    rows = by_hand.get_valid_rows(by_hand.export_files(data_dir), "voice", "sms")
    assert_rows_equal(loaded_df, parse_typed_rows(rows, loaded_df.columns))


def test_payment_exports_are_typed(spark, data_dir):
    loaded_df = queries.load_payment_exports(spark, data_dir)
    rows = by_hand.get_valid_rows(by_hand.export_files(data_dir), "payment")
    assert_rows_equal(loaded_df, parse_typed_rows(rows, loaded_df.columns))


def test_rosters_union_all_readable_import_files(spark, data_dir, tmp_path):
    files = [file for file in by_hand.export_files(data_dir) if file.kind == "imports"]
    roster = queries.import_roster_from_files(spark, data_dir, str(tmp_path))
    rows = [row for file in files for row in file.rows]
    groups = by_hand.group_rows(rows, "run_id", "phone_number", "id").values()
    assert_rows_equal(
        roster, [[group[0][column] for column in roster.columns] for group in groups]
    )
    unusable_df = spark.read.parquet(str(tmp_path / "unusable_files")).select("file_id")
    assert_rows_equal(unusable_df, [[file.file_id] for file in files if not file.table])


def test_sent_on_check_compares_lexicographic_and_chronological_order(spark, data_dir):
    calls = by_hand.get_valid_rows(by_hand.export_files(data_dir), "voice")
    reached = [
        row
        for row in calls
        if row["delivery_status"] == "Reached" and row["phone_number"]
    ]
    expected = []
    for key, group in by_hand.group_rows(reached, "run_id", "phone_number").items():
        raw_values = [call["sent_on"] for call in group if call["sent_on"]]
        timestamps = list(filter(None, map(by_hand.time, raw_values)))
        max_text = max(raw_values, default=None)
        max_timestamp = max(timestamps, default=None)
        is_misordered = (
            max_timestamp is not None and by_hand.time(max_text) != max_timestamp
        )
        expected.append(
            [
                *key,
                len(group),
                max_text,
                max_timestamp,
                len(raw_values) - len(timestamps),
                is_misordered,
            ]
        )
    assert_rows_equal(sent_on_order_check(spark, data_dir), expected)


def test_reloading_files_is_idempotent(spark, odd_dir, store):
    files = read_table(spark, odd_dir, "export_files")
    loading.load_typed(store, "monday", files.filter("run_id <= 2"))
    loading.load_typed(store, "tuesday", files)
    loaded_df = loading.read_loaded_rows(store, list(loading.TYPED))
    rows = by_hand.get_valid_rows(by_hand.export_files(odd_dir), *loading.TYPED)
    assert_rows_equal(loaded_df, parse_typed_rows(rows, loaded_df.columns))


def test_quarantine_records_raw_cells_and_invalid_columns(spark, store):
    header = b"phone_number,URL,Amount,Status,Payment Amount\n"
    content = header + b'7,u,5,clicked,"1,250.00"\n8,u,5,sent,\n'
    files = make_df(
        spark, TABLE_SCHEMAS["export_files"], [(1, 1, "payment", "p.csv", content)]
    )
    loading.load_typed(store, "only", files)
    (row,) = collect_dicts(store.read(loading.QUARANTINE["payment"]))
    assert row["invalid_columns"] == ["Payment Amount"]
    assert dict(row["raw_cells"])["Payment Amount"] == "1,250.00"
    assert_rows_equal(
        store.read(loading.TYPED["payment"]).select("line_no", "phone_number"),
        [(2, "8")],
    )


def test_invalid_file_is_logged_and_can_be_resubmitted(spark, store):
    def load_payment_file(delivery_id, content):
        files = make_df(
            spark, TABLE_SCHEMAS["export_files"], [(1, 1, "payment", "p.csv", content)]
        )
        loading.load_typed(store, delivery_id, files, ["payment"])
        return store.read(loading.TYPED_LOG).select("verdict", "problem")

    expected_error = "lacks the column(s) Amount, Status"
    assert_rows_equal(
        load_payment_file("a", b"phone_number,URL\n"),
        [("missing_columns", expected_error)],
    )
    assert_rows_equal(load_payment_file("b", PAYMENT_CSV.encode()), [("sound", None)])
    assert store.read(loading.TYPED["payment"]).count() == 12


def test_large_file_in_single_row_is_not_copied_per_chunk(spark, store):
    row_count = 1_500_000
    files = spark.range(1, 2).selectExpr(
        "id AS file_id",
        "id AS run_id",
        "'imports' AS kind",
        "'big.csv' AS file_name",
        f"binary('phone_number,id\\n' || repeat('999000000000,S0123456789\\n', int(id) * {row_count})) "
        "AS content",
    )
    loading.load_raw(store, "only", files)
    line_stats = store.read(loading.RAW["imports"]).selectExpr(
        "count(DISTINCT line_no)", "max(line_no)"
    )
    assert_rows_equal(line_stats, [(row_count, row_count)])
