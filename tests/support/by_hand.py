"""In-memory, row-by-row reference implementations of the file jobs and the report."""

import csv
import html
import io
import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property
from zipfile import BadZipFile, ZipFile

import numpy as np

from reachbook.schemas import CALL_COLUMNS, EXPORT_LAYOUTS, MISSING_TOKENS
from tests.support.compare import read_table_rows


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return dict(groups)


class DateCell(str):
    """The text of a workbook cell that holds a date."""


@dataclass
class ExportFile:
    file_id: int
    run_id: int
    kind: str
    file_name: str
    content: bytes | None

    @cached_property
    def format(self):
        return next(
            (f for f in ("csv", "xlsx") if self.file_name.lower().endswith(f".{f}")),
            None,
        )

    @cached_property
    def table(self):
        """Return the header and data rows, or an empty list if the file is unreadable."""
        if not self.format or self.content is None:
            return []
        try:
            if self.format == "xlsx":
                return _parse_first_sheet(self.content)
            stream = io.StringIO(self.content.decode("utf-8-sig"), newline="")
            return [row for row in csv.reader(stream, strict=True) if row]
        except (UnicodeDecodeError, csv.Error, BadZipFile):
            return []

    @cached_property
    def cells(self):
        num_columns = len(self.table[0]) if self.table else 0
        padded_rows = [
            (row + [""] * num_columns)[:num_columns] for row in self.table[1:]
        ]
        return [
            [None if cell in MISSING_TOKENS else cell for cell in row]
            for row in padded_rows
        ]

    @cached_property
    def verdict(self):
        if not self.format or self.kind not in EXPORT_LAYOUTS:
            return "unsupported"
        if not self.table:
            return "not_found" if self.content is None else "unreadable"
        has_required_columns = set(EXPORT_LAYOUTS[self.kind].needed) <= set(
            self.table[0]
        )
        return "sound" if has_required_columns else "missing_columns"

    @cached_property
    def rows(self):
        return [
            {
                "run_id": self.run_id,
                "file_id": self.file_id,
                "line_no": line_no,
                "kind": self.kind,
            }
            | {
                column: (
                    cells[self.table[0].index(header)]
                    if header in self.table[0]
                    else None
                )
                for column, header in EXPORT_LAYOUTS[self.kind].columns.items()
            }
            for line_no, cells in enumerate(self.cells, 1)
        ]


def export_files(data_dir):
    files = [ExportFile(**row) for row in read_table_rows(data_dir, "export_files")]
    return sorted(files, key=lambda file: file.file_id)


def get_valid_rows(files, *kinds):
    valid_files = [
        file for file in files if file.verdict == "sound" and file.kind in kinds
    ]
    return [row for file in valid_files for row in file.rows]


def build_scanned_rows(files):
    return [
        (file.file_id, line_no, file.table[0], cells)
        for file in files
        for line_no, cells in enumerate(file.cells, 1)
    ]


def build_ledger_rows(files):
    rows = []
    for run_id in {file.run_id for file in files}:
        run_files = [file for file in files if file.run_id == run_id]
        checked_files = [
            file
            for file in run_files
            if (file.kind, file.verdict) != ("imports", "unsupported")
        ]
        invalid_ids = [
            file.file_id for file in checked_files if file.verdict != "sound"
        ]
        num_missing_kinds = 4 - len(
            {file.kind for file in run_files if file.verdict == "sound"}
        )
        succeeded = not invalid_ids and not num_missing_kinds
        rows.append(
            (
                run_id,
                "written" if succeeded else "failed",
                len(run_files),
                len(run_files) - len(checked_files),
                len(invalid_ids),
                min(invalid_ids, default=None),
                num_missing_kinds,
                sum(len(file.cells) for file in run_files) if succeeded else None,
            )
        )
    return rows


def build_intake_rows(files):
    rows = []
    for run_id, kind in {(file.run_id, file.kind) for file in files}:
        group = [file for file in files if (file.run_id, file.kind) == (run_id, kind)]
        num_accepted, valid_rows = sum(
            file.verdict == "sound" for file in group
        ), get_valid_rows(group, kind)
        phones = {row["phone_number"] for row in valid_rows} - {None}
        rows.append(
            (
                run_id,
                kind,
                num_accepted,
                len(group) - num_accepted,
                len(valid_rows),
                len(phones),
            )
        )
    return rows


def build_run_reports(files):
    """Return the report rows for each successful run, keyed by run ID."""
    reports = {}
    for run_id, outcome, *_ in build_ledger_rows(files):
        if outcome == "written":
            run_files = [file for file in files if file.run_id == run_id]
            reports[run_id] = report(
                *(get_valid_rows(run_files, kind) for kind in EXPORT_LAYOUTS)
            )
    return reports


def report(calls, sms_messages, payments, imports):
    """Build the report rows in final output order. Input rows must be in file order."""
    contacts_by_id = group_rows(imports, "id")
    events_by_link = group_rows(payments, "phone_number", "url")
    contacts_by_id.pop((None,), None)
    reached_calls = group_rows(
        [row for row in calls if row["delivery_status"] == "Reached"], "phone_number"
    )
    matched_sms = group_rows(
        [row for row in sms_messages if (row["msg_id"],) in contacts_by_id],
        "phone_number",
    )
    rows = {}
    for event in payments:
        phone = event["phone_number"]
        if (
            phone is None
            or (phone,) not in reached_calls
            or (phone,) not in matched_sms
        ):
            continue
        dated_calls = [
            call for call in reached_calls[phone,] if call["sent_on"] is not None
        ]
        latest_call = max(
            dated_calls,
            key=lambda call: call["sent_on"],
            default=reached_calls[phone,][0],
        )
        first_sms = matched_sms[phone,][0]
        statuses = [
            link_event["status"] for link_event in events_by_link[phone, event["url"]]
        ]
        clicks = statuses.count("clicked") + statuses.count("payment_successful")
        display_amount = "#N/A"
        if clicks and event["payment_amount"] is not None:
            parsed_amount = amount(str(event["payment_amount"]))
            display_amount = str(
                event["payment_amount"] if parsed_amount is None else parsed_amount
            )
        rows.setdefault(
            (phone, display_amount),
            (
                phone,
                contacts_by_id[first_sms["msg_id"],][0]["name"],
                *(latest_call[column] for column in CALL_COLUMNS),
                first_sms["delivery_status"],
                str(clicks or "#N/A"),
                "Success" if statuses[-1] == "payment_successful" else "#N/A",
                "Failed" if statuses[-1] == "payment_failed" else "#N/A",
                display_amount,
            ),
        )

    def get_phone_and_amount_key(row):
        numeric_match = re.fullmatch(r"[-+]?\d+\.?\d*", row[-1])
        return (
            row[0],
            not numeric_match,
            Decimal(row[-1] if numeric_match else 0),
            row[-1],
        )

    sorted_rows = sorted(rows.values(), key=get_phone_and_amount_key)
    return sorted(
        sorted_rows, key=lambda row: (row[4] is not None, row[4] or 0), reverse=True
    )


def to_csv_cells(rows):
    """Convert each row to a list of CSV cell strings."""

    def format_cell(value):
        if isinstance(value, datetime):
            return value.isoformat(" ", "seconds")
        return "" if value is None else str(value)

    return [[format_cell(value) for value in row] for row in rows]


def sort_in_file_order(rows):
    return sorted(
        rows,
        key=lambda row: (row.get("row_no"), row.get("file_no"), row.get("line_no")),
    )


def amount(cell):
    if cell and re.fullmatch(r"-?[0-9]{1,15}(\.[0-9]+)?", cell):
        return Decimal(cell).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0
    return None


def duration(cell):
    return int(cell) if cell and re.fullmatch(r"-?[0-9]{1,18}", cell) else None


def time(cell):
    for timestamp_format in ("%Y-%m-%d %H:%M:%S", "%d/%m/%Y %H:%M"):
        try:
            parsed = datetime.strptime(cell or "", timestamp_format)
        except ValueError:
            continue
        if parsed.strftime(timestamp_format) == cell:
            return parsed
    return None


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                    prev_costs[j] + (char_a != char_b),
                )
            )
    return costs[-1]


def _parse_first_sheet(content):
    """Parse the first worksheet using regexes that only target the test workbooks."""
    archive = ZipFile(io.BytesIO(content))

    def read_part(name):
        return archive.read(f"xl/{name}").decode()

    def extract_text(xml):
        return html.unescape(
            "".join(re.findall(r"<t(?: [^>]*)?>(.*?)</t>", xml, re.DOTALL))
        )

    sheet_rel_id = re.search(r'r:id="(\w+)"', read_part("workbook.xml"))[1]
    sheet_path = re.search(
        rf'Id="{sheet_rel_id}"[^>]*(worksheets/[^"]+)',
        read_part("_rels/workbook.xml.rels"),
    )[1]
    uses_1904_epoch = 'date1904="1"' in read_part("workbook.xml")
    epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
    shared_strings = [
        extract_text(item) for item in read_part("sharedStrings.xml").split("<si>")[1:]
    ]

    def parse_cell(attributes, xml):
        raw_value = re.sub("<.*?>", "", xml)
        if 't="' in attributes:
            return (
                shared_strings[int(raw_value)]
                if 't="s"' in attributes
                else extract_text(xml)
            )
        if re.search('s="[12]"', attributes):
            return DateCell(epoch + timedelta(seconds=round(float(raw_value) * 86_400)))
        return np.format_float_positional(float(raw_value), trim="-")

    rows = []
    for row_xml in read_part(sheet_path).split("<row")[1:]:
        matches = re.findall(r'<c r="([A-Z])\d+"(.*?)>(.*?)</c>', row_xml, re.DOTALL)
        cells = {ord(letter) - ord("A"): parse_cell(*cell) for letter, *cell in matches}
        rows.append([cells.get(column, "") for column in range(max(cells) + 1)])
    return rows
