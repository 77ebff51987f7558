"""Tests for unioning listed files: hidden files, header conflicts and cross-file type inference."""

import os
from datetime import datetime

import pytest

from reachbook.filesystem import Location
from reachbook.sources.typed import read_typed_exports
from tests.support.compare import assert_rows_equal
from tests.support.files import make_workbook
from tests.test_sources import write_input_files


@pytest.fixture
def asked_singly(monkeypatch):
    """Record the locations checked individually with `Location.is_file` on the driver."""
    checked, is_file = [], Location.is_file
    monkeypatch.setattr(
        Location,
        "is_file",
        lambda location: checked.append(location) or is_file(location),
    )
    return checked


@pytest.mark.parametrize("whole_file_bytes", [0])
def test_schema_is_inferred_across_all_files(spark, tmp_path, whole_file_bytes):
    columns = ("when", "n", "mixed", "phone")
    header = "".join(f'<c t="inlineStr"><is><t>{name}</t></is></c>' for name in columns)
    date_cell = '<c s="1"><v>45322.375</v></c>'
    number_cell = "<c><v>3</v></c>"
    input_files = write_input_files(
        tmp_path,
        {
            "a.csv": "n,partly,mixed,,phone\n1,7,5,x,007\n2,8,6.50,x,NA\n",
            "b.xlsx": make_workbook([header, 2 * (date_cell + number_cell)]),
            "cut.csv": 'n\n"text',
            "bare.csv": "unused,n\n",
        },
    )
    df, unreadable_df = read_typed_exports(
        spark, input_files, {"phone": "string"}, whole_file_bytes
    )
    assert df.dtypes[2:] == [
        ("n", "bigint"),
        ("partly", "double"),
        ("mixed", "string"),
        ("phone", "string"),
        ("when", "timestamp_ntz"),
        ("unused", "double"),
    ]
    assert_rows_equal(
        df,
        [
            (1, 1, 1, 7.0, "5", "007", None, None),
            (1, 2, 2, 8.0, "6.50", None, None, None),
            (2, 1, 3, None, "2024-01-31 09:00:00", "3", datetime(2024, 1, 31, 9), None),
        ],
    )
    assert_rows_equal(unreadable_df.select("file_no"), [[3]])
