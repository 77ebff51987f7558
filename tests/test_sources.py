"""Test the CSV and workbook readers."""

import csv
import io
import random

import pytest
from reachbook.sources.pieces import parse_cell_rows, read_file_chunks
from reachbook.sources.workbook import first_sheet_to_csv
from tests.support.compare import assert_rows_equal, make_df
from tests.support.files import (
    FIRST_IMPORTS_CSV,
    LATER_IMPORTS_CSV,
    parse_csv_rows,
    make_workbook,
    csv_to_workbook,
)

FILE_LIST_SCHEMA = "position bigint, path string"
ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "97",
    "spark.sql.files.openCostInBytes": "0",
}


def open_texts_as_files(spark, *texts):
    rows = [(file_id, "f.csv", text.encode()) for file_id, text in enumerate(texts, 1)]
    return read_file_chunks(
        make_df(spark, "file_id bigint, file_name string, content binary", rows)
    )


def write_input_files(folder, contents):
    for name, content in contents.items():
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return [str(folder / name) for name in contents]


def generate_malformed_csv(rng, num_tokens, *extra_tokens):
    """Generate deliberately malformed CSV from tokens that exercise parser edge cases."""
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        ',"',
        '",',
        "\n",
        "\n",
        "\r\n",
        "\\",
        " ",
        "a",
        "é🙂",
        "NA",
    ]
    return "".join(rng.choices([*tokens, *extra_tokens], k=num_tokens))


def reference_lines(texts):
    """Yield expected rows using Python's CSV reader. A text with an unclosed quote yields none."""
    for file_id, text in enumerate(texts, 1):
        *rows, last_row = (row for row in parse_csv_rows(text + "\nend") if row)
        for line_no, row in enumerate(rows[1:] if last_row == ["end"] else [], 1):
            cells = [
                None if cell in ("", "NA") else cell
                for cell in row + [""] * len(rows[0])
            ]
            yield file_id, line_no, rows[0], cells[: len(rows[0])]


def select_parsed_lines(chunks):
    return parse_cell_rows(chunks).select("file_id", "line_no", "header", "cells")


def test_csv_parsing_matches_python_csv_reader(spark):
    rng = random.Random(1)
    texts = [generate_malformed_csv(rng, rng.randrange(40)) for _ in range(3_000)]
    assert_rows_equal(
        select_parsed_lines(open_texts_as_files(spark, *texts)), reference_lines(texts)
    )


def test_preserves_large_cells_and_bare_carriage_returns(spark):
    large_cell = 'x",\n' * 300_000
    text = 'a,b\n"' + large_cell.replace('"', '""') + '",c\rd\n'
    assert_rows_equal(
        select_parsed_lines(open_texts_as_files(spark, text)).select("cells"),
        [[[large_cell, "c\rd"]]],
    )


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ("<c><v>100.0</v></c>", "100"),
        ('<c s="3"><v>19.50</v></c>', "19.5"),
        ('<c s="4"><v>2.5</v></c>', "2.5"),
        ("<c><v>9.99123456789E11</v></c>", "999123456789"),
        ("<c><v>0.10000000000000001</v></c>", "0.1"),
        ("<c><v>-1E-7</v></c>", "-0.0000001"),
        ("<c><v>-0</v></c>", "0"),
        ('<c s="1"><v>45322.375</v></c>', "2024-01-31 09:00:00"),
        ('<c s="2"><v>45322.99999999</v></c>', "2024-02-01 00:00:00"),
        ('<c s="1"><v>59</v></c>', "1900-02-28 00:00:00"),
        ('<c s="1"><v>1e9</v></c>', ""),
        ('<c t="d"><v>2024-01-31T09:00:00.6</v></c>', "2024-01-31 09:00:01"),
        ('<c t="s" s="1"><v>0</v></c>', " two runs"),
        ('<c t="inlineStr"><is><t>a_x000D_\n"b",</t></is></c>', 'a\r\n"b",'),
        ('<c t="str"><f>A1</f><v>007</v></c>', "007"),
        ('<c t="b"><v>1</v></c>', "True"),
        ('<c t="e"><v>#DIV/0!</v></c>', ""),
        ('<c s="1"/>', ""),
    ],
)
def test_workbook_cells(cell, text):
    shared_strings = [
        "<si><r><t> two</t></r><r><t> runs</t></r><rPh><t>hint</t></rPh></si>"
    ]
    content = make_workbook([cell + '<c r="D1"><v>4</v></c>'], shared_strings)
    assert parse_csv_rows(first_sheet_to_csv(content)) == [[text, "", "", "4"]]


def test_workbook_with_1904_date_system_and_formatting_only_rows():
    content = make_workbook(
        ['<c s="1"><v>43860.375</v></c>', '<c s="1"/>', ""], counts_from_1904=True
    )
    assert parse_csv_rows(first_sheet_to_csv(content)) == [["2024-01-31 09:00:00"]]


def test_preserves_blank_rows_between_data_rows():
    rows = parse_csv_rows(
        first_sheet_to_csv(csv_to_workbook(",\na,b\n1,2\n,\n3,4\n,\n"))
    )
    assert rows == [["a", "b"], ["1", "2"], [""], ["3", "4"]]


def test_corrupted_workbook_does_not_raise():
    content = csv_to_workbook(FIRST_IMPORTS_CSV)
    rng = random.Random(3)
    for _ in range(3_000):
        # Deliberately corrupt the workbook by overwriting one byte.
        corrupted = bytearray(content)
        corrupted[rng.randrange(len(content))] = rng.randrange(256)
        assert first_sheet_to_csv(bytes(corrupted)) in (
            None,
            first_sheet_to_csv(content),
        )
