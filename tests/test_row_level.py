"""Test row selection after joins and detection of shifted import rows. All data is synthetic."""

import pytest

from reachbook.audits.imports import shifted_import_rows
from reachbook.schemas import TABLE_SCHEMAS
from tests.support.compare import assert_rows_equal, make_df


@pytest.mark.parametrize("direction", [1, -1])
def test_detects_entire_shifted_range_despite_unsent_ids(spark, direction):
    lines = range(1, 16)
    shifted_lines = range(3, 12)
    unsent_lines = (1, 6, 7, 14)
    sms_rows = [(n, f"1{n}", f"m{n}") for n in lines if n not in unsent_lines]
    import_rows = [
        (1, n, f"1{n + direction * (n in shifted_lines)}", f"m{n}") for n in lines
    ]
    actual_df = shifted_import_rows(
        make_df(spark, TABLE_SCHEMAS["sms_messages"], sms_rows),
        make_df(spark, TABLE_SCHEMAS["import_rows"], import_rows),
    )
    expected = [(n, None if n in unsent_lines else f"1{n}") for n in shifted_lines]
    assert_rows_equal(actual_df.select("line_no", "texted"), expected)
