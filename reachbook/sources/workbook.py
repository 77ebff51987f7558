"""Convert the first sheet of an XLSX workbook to CSV text on the executors.

Spark has no XLSX data source. A sheet holds at most 1,048,576 rows, so one workbook is a bounded
amount of work for one task. All downstream processing is shared with CSV files.
"""

import csv
import io
import math
import posixpath
import re
import sys
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache, reduce
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# This character is invalid in XML, so no workbook text cell can start with it.
DATE_MARKER = "\uffff"
_MAX_SHEET_ROWS = 1_048_576

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_CORRUPT_WORKBOOK_ERRORS = (
    BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    ArithmeticError,
)


def workbook_to_csv(content: Column, mark_dates: bool = False) -> Column:
    """Return the first sheet in tab order as CSV text, or null if the content is null or corrupt."""
    date_marker = DATE_MARKER if mark_dates else ""

    @arrow_udf("string")
    def first_sheet_as_csv(contents: pa.Array) -> pa.Array:
        return pa.array(
            [first_sheet_to_csv(content.as_py(), date_marker) for content in contents],
            pa.string(),
        )

    return first_sheet_as_csv(content)


def first_sheet_to_csv(content: bytes | None, date_marker: str = "") -> str | None:
    """Convert a workbook's first sheet to CSV text, prefixing date cells with ``date_marker``."""
    if content is None:
        return None
    buffer = io.StringIO()
    try:
        with ZipFile(io.BytesIO(content)) as archive:
            csv.writer(buffer).writerows(_Workbook(archive, date_marker).rows())
    except _CORRUPT_WORKBOOK_ERRORS:
        return None
    return buffer.getvalue()


class _Workbook:
    """Reader that decodes the first sheet using the workbook's shared strings, styles and date system."""

    def __init__(self, archive: ZipFile, date_marker: str):
        self.archive = archive
        self.date_mark = date_marker
        workbook_path = self._related_parts("")["officeDocument"]
        part_paths = self._related_parts(workbook_path)
        workbook = self._part(workbook_path)
        self.namespace = workbook.tag.removesuffix("workbook")
        first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        self.sheet_path = part_paths[
            {key.split("}")[-1]: v for key, v in first_sheet.items()}["id"]
        ]
        self.counts_from_1904 = any(
            properties.get("date1904") in ("1", "true")
            for properties in workbook.findall("{*}workbookPr")
        )
        self.strings = [
            self._string(item) for item in self._part(part_paths.get("sharedStrings"))
        ]
        self.date_styles = _find_date_styles(self._part(part_paths.get("styles")))

    def rows(self) -> Iterator[list[str | None]]:
        """Yield rows from the first non-empty row to the last. Missing cells are None."""
        row_tag = self.namespace + "row"
        cell_tag = self.namespace + "c"
        parse_column_number = cache(_parse_column_number)
        row_number, last_non_empty_row = 0, None
        with self.archive.open(self.sheet_path) as sheet:
            for _, row in ElementTree.iterparse(sheet):
                if row.tag != row_tag:
                    continue
                values, column, row_number = {}, 0, int(row.get("r", row_number + 1))
                if not 0 < row_number <= _MAX_SHEET_ROWS:
                    raise ValueError(f"{row_number} is not a row")
                for cell in row.iter(cell_tag):
                    column = (
                        parse_column_number(cell.get("r", "").rstrip("0123456789"))
                        or column + 1
                    )
                    if len(cell):
                        values[column] = self._value(cell)
                if values:
                    yield from [[None]] * (
                        row_number - (last_non_empty_row or row_number) - 1
                    )
                    last_non_empty_row = max(row_number, last_non_empty_row or 0)
                    yield [values.get(column) for column in range(1, max(values) + 1)]
                row.clear()

    def _part(self, path: str | None) -> Element:
        return (
            ElementTree.fromstring(self.archive.read(path))
            if path
            else Element("absent")
        )

    def _related_parts(self, path: str) -> dict[str, str]:
        """Return the paths of a part's related parts, keyed by both relationship ID and type."""
        folder, name = posixpath.split(path)
        part_paths = {}
        for relationship in self._part(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join(folder, relationship.attrib["Target"])
            )
            relationship_type = posixpath.basename(relationship.attrib["Type"])
            part_paths[relationship.attrib["Id"]] = part_paths[relationship_type] = (
                target.lstrip("/")
            )
        return part_paths

    def _string(self, item: Element) -> str:
        """Extract the text of a plain or rich text string, excluding phonetic hints."""
        runs = [item, *item.findall(self.namespace + "r")]
        text = "".join(run.findtext(self.namespace + "t", "") for run in runs)
        return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)

    def _value(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._string, cell.findall(self.namespace + "is")))
        raw_value = cell.findtext(self.namespace + "v")
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "s":
            return self.strings[int(raw_value)]
        if cell_type == "b":
            return "True" if raw_value == "1" else "False"
        if cell_type == "d":
            return self.date_mark + _format_timestamp(datetime.fromisoformat(raw_value))
        if cell_type != "n":
            return raw_value
        if cell.get("s", "0") in self.date_styles:
            text = _format_serial_date(float(raw_value), self.counts_from_1904)
            return text and self.date_mark + text
        return _format_number(raw_value)


def _find_date_styles(styles: Element) -> set[str]:
    """Return the indices of the cell styles that have a date or time format."""
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERALS.sub(
            "", custom_format.attrib["formatCode"]
        ).lower()
        is_date_format[int(custom_format.attrib["numFmtId"])] = any(
            letter in format_code for letter in "ymdhs"
        )
    return {
        str(index)
        for index, style in enumerate(styles.findall("{*}cellXfs/{*}xf"))
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }


def _parse_column_number(letters: str) -> int:
    """Convert column letters to a number: 1 for A, 27 for AA, and 0 if the reference is missing."""
    if not re.fullmatch("[A-Z]{0,3}", letters):
        raise ValueError(f"{letters} is not a column")
    return reduce(lambda acc, letter: acc * 26 + ord(letter) - ord("A") + 1, letters, 0)


def _format_number(raw_value: str) -> str:
    """Format a number as its shortest decimal string, with no exponent or trailing ``.0``."""
    if raw_value.isdigit():
        return raw_value.lstrip("0") or "0"
    return format(Decimal(repr(float(raw_value) or 0.0)).normalize(), "f")


def _format_serial_date(days: float, uses_1904_epoch: bool) -> str | None:
    if uses_1904_epoch:
        epoch = datetime(1904, 1, 1)
    else:
        # Excel's 1900 date system counts the nonexistent 29 February 1900 as day 60.
        epoch = datetime(1899, 12, 31) if 1 <= days < 60 else datetime(1899, 12, 30)
    try:
        return _format_timestamp(
            epoch + timedelta(seconds=math.floor(days * 86_400 + 0.5))
        )
    except OverflowError:
        return None


def _format_timestamp(timestamp: datetime) -> str:
    nearest_second = timestamp.replace(tzinfo=None) + timedelta(milliseconds=500)
    return nearest_second.isoformat(" ", "seconds")
