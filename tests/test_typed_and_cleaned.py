"""Test export schema inference and input cleaning. All data is synthetic."""

import math
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import col

from reachbook.errors import InputError
from reachbook.functions.cells import normalize_amount
from reachbook.ingest import queries
from reachbook.schemas import REPORT_COLUMNS
from reachbook.sources.tables import OUTREACH_TABLES, read_table
from reachbook.sources.typed import read_export
from tests.support import by_hand
from tests.support.compare import assert_rows_equal, make_df, read_table_rows
from tests.support.files import make_workbook


def reference_typed_column(cells, is_workbook):
    non_null_cells = [cell for cell in cells if cell is not None]

    def all_match(pattern):
        return all(re.fullmatch(pattern, cell, re.ASCII) for cell in non_null_cells)

    if cells and all_match(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"):
        if non_null_cells == cells and all_match(r" *[+-]?\d{1,18} *"):
            return "bigint", list(map(int, non_null_cells))
        if all(math.isfinite(float(cell)) for cell in non_null_cells):
            return "double", list(map(float, non_null_cells))
    if (
        cells
        and is_workbook
        and all(isinstance(cell, by_hand.DateCell) for cell in non_null_cells)
    ):
        return "timestamp_ntz", list(map(datetime.fromisoformat, non_null_cells))
    return "string", non_null_cells


def reference_cleaned_row(table, row):
    def normalize_text(value):
        return re.sub("[A-Z]", lambda match: match[0].lower(), (value or "").strip(" "))

    digits = re.sub(
        "[^0-9]", "", normalize_text(row["phone_number"]).removesuffix(".0")
    )
    row = row | {"phone_number": digits.lstrip("0") or None}
    for column in {"msg_id", "id", "status"} & set(row):
        numeric_match = column != "status" and re.fullmatch(
            r"\+?([0-9]+)(\.0)?", normalize_text(row[column])
        )
        row[column] = (
            str(int(numeric_match[1]))
            if numeric_match
            else normalize_text(row[column]) or None
        )
    if table == "voice_calls" and normalize_text(row["delivery_status"]) == "reached":
        row["delivery_status"] = "Reached"
    return row


def test_export_column_profiles_match_reference(spark, data_dir):
    expected = []
    for file in by_hand.export_files(data_dir):
        header = file.table[0] if file.verdict in ("sound", "missing_columns") else []
        for name in set(header) - {""}:
            cells = [row[header.index(name)] for row in file.cells]
            dtype, values = reference_typed_column(cells, file.format == "xlsx")
            bounds = [min(values, default=None), max(values, default=None)]
            null_bounds = [None, None]
            expected.append(
                [
                    file.file_id,
                    name,
                    header.index(name) + 1,
                    dtype,
                    len(values),
                    len(set(values)),
                    *(
                        map(float, bounds)
                        if values and dtype in ("bigint", "double")
                        else null_bounds
                    ),
                    *(bounds if dtype == "timestamp_ntz" else null_bounds),
                ]
            )
    assert_rows_equal(queries.infer_export_types(spark, data_dir), expected)


def test_read_export_infers_csv_schema(spark, tmp_path):
    path = tmp_path / "a.csv"
    path.write_text(
        "id,gap,forms,huge,endless,,id,format,none\n"
        " +01001 ,1,5.,9223372036854775808,1e999,x,x,007,NA\n"
        "-2,,.5e1,1,1,x,x,8\n"
    )
    df = read_export(spark, str(path), {"format": "string"}, order_column="line")
    assert df.dtypes == [
        ("line", "bigint"),
        ("id", "bigint"),
        ("gap", "double"),
        ("forms", "double"),
        ("huge", "double"),
        ("endless", "string"),
        ("format", "string"),
        ("none", "double"),
    ]
    assert_rows_equal(
        df,
        [
            (1, 1001, 1.0, 5.0, 2.0**63, "1e999", "007", None),
            (2, -2, None, 5.0, 1.0, "1", "8", None),
        ],
    )
    with pytest.raises(InputError, match="was not found"):
        read_export(spark, str(tmp_path / "lost.csv"))


def test_only_date_cells_are_inferred_as_timestamps(spark, tmp_path):
    def make_text_cell(value):
        return f'<c t="inlineStr"><is><t>{value}</t></is></c>'

    path = tmp_path / "a.xlsx"
    timestamp = datetime(2024, 1, 31, 9)
    rows = [
        make_text_cell("a") + make_text_cell("b"),
        '<c s="1"><v>45322.375</v></c>' + make_text_cell(timestamp),
    ]
    path.write_bytes(make_workbook(rows))
    assert_rows_equal(read_export(spark, str(path)), [(timestamp, str(timestamp))])


def test_amounts_of_any_length_are_rounded_to_two_decimals(spark):
    integer_parts = ["1" * 37, "9" * 36, "-" + "9" * 40, "00" + "12" * 30]
    cells = [
        integer + fraction
        for integer in integer_parts
        for fraction in ("", ".0", ".994", ".995", ".1951")
    ]
    amounts_df = make_df(spark, "cell string", zip(cells)).select(
        normalize_amount(col("cell"))
    )
    decimal_context = Context(prec=99, rounding=ROUND_HALF_UP)
    assert_rows_equal(
        amounts_df,
        [
            [str(decimal_context.quantize(Decimal(cell), Decimal("0.01")))]
            for cell in cells
        ],
    )


def test_clean_inputs_writes_cleaned_tables_and_returns_report_diff(
    spark, data_dir, tmp_path
):
    def file_order_key(row):
        return [row.get(column, 0) for column in ("row_no", "file_no", "line_no")]

    raw = {
        table: sorted(read_table_rows(data_dir, table), key=file_order_key)
        for table in OUTREACH_TABLES
    }
    cleaned = {
        table: [reference_cleaned_row(table, row) for row in raw[table]]
        for table in raw
    }
    old_report, new_report = (
        {(r[0], r[-1]): r for r in by_hand.report(*t.values())} for t in (raw, cleaned)
    )
    expected = [
        ("removed", [], *old_report[key])
        for key in old_report.keys() - new_report.keys()
    ]
    for key, row in new_report.items() - old_report.items():
        changed_columns = [
            name
            for name, a, b in zip(REPORT_COLUMNS, old_report.get(key, ()), row)
            if a != b
        ]
        expected.append(
            ("changed" if changed_columns else "added", changed_columns, *row)
        )

    assert_rows_equal(queries.clean_inputs(spark, data_dir, str(tmp_path)), expected)
    for table, rows in cleaned.items():
        assert_rows_equal(read_table(spark, str(tmp_path), table), rows)
        assert rows == [reference_cleaned_row(table, row) for row in rows]
