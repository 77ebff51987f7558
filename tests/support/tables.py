"""Small tables of edge-case rows. All phone numbers, names and URLs are synthetic test data."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.files import make_edge_case_files

_TEXT = pa.string()
_NUMBER = pa.int64()
_TIME = pa.timestamp("us")
_MONEY = pa.decimal128(18, 2)
_MESSAGE_COLUMNS = {
    "row_no": _NUMBER,
    "phone_number": _TEXT,
    "msg_id": _TEXT,
    "language": _TEXT,
    "requested_on": _TIME,
    "sent_on": _TIME,
    "delivery_status": _TEXT,
}
_TAG_COLUMNS = {f"tag{number}": _TEXT for number in range(1, 6)}
TABLE_SCHEMAS = {
    "voice_calls": {
        **_MESSAGE_COLUMNS,
        "duration": _NUMBER,
        "response_value": _TEXT,
        **_TAG_COLUMNS,
    },
    "sms_messages": {**_MESSAGE_COLUMNS, **_TAG_COLUMNS},
    "payment_events": {
        "row_no": _NUMBER,
        "phone_number": _TEXT,
        "url": _TEXT,
        "amount": _MONEY,
        "status": _TEXT,
        "payment_amount": _MONEY,
    },
    "import_rows": {
        "file_no": _NUMBER,
        "line_no": _NUMBER,
        "phone_number": _TEXT,
        "id": _TEXT,
        "name": _TEXT,
        "batch": _TEXT,
    },
    "export_files": {
        "file_id": _NUMBER,
        "run_id": _NUMBER,
        "kind": _TEXT,
        "file_name": _TEXT,
        "content": pa.binary(),
    },
}

HOT_PHONE = "999000"
_PHONES = [
    None,
    "",
    " ",
    "unknown",
    "0",
    "000",
    "+101",
    "0101",
    "101.0",
    " 101 ",
    "1-01",
    "101\n",
    "١٠١",
    "101.0.0",
    "+0.0",
    *map(str, range(100, 135)),
]
_LABELS = [None, "", "spring", "Spring", "spring ", "a/b", "NA", "é", "～", "🙂"]
_NOTES = [
    None,
    "",
    " x ",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf\r",
    "back\\",
    "#N/A",
    "y" * 3000,
]
_AMOUNTS = [
    None,
    *map(Decimal, ["0", "-5", "9.50", "100", "100", "9999999999999999.99"]),
]
_VALUES_BY_COLUMN = {
    "language": [None, "en", "EN", "fr"],
    "delivery_status": [
        None,
        "reached",
        "Reached ",
        "Busy",
        "Delivered",
        "Reached",
        "Reached",
    ],
    "duration": [None, -1, 0, 7, 30, 31, 95, 86_400, 2**53 + 1],
    "response_value": [None, "", "1", "01", "1,2", "#"],
    "tag1": _LABELS + ["spring"] * 8,
    "tag2": _LABELS,
    "tag3": [None],
    "tag4": _LABELS[:4],
    "tag5": _NOTES,
    "url": [None, "", "u1", "U1", "u2"],
    "status": [
        None,
        "sent",
        "sent",
        "clicked",
        "Clicked",
        "payment_successful",
        "payment_failed",
        "expired",
    ],
    "amount": _AMOUNTS,
    "payment_amount": _AMOUNTS,
    "name": [
        *_NOTES,
        "Ada Lo",
        "ada lo",
        " Ada Lu",
        "Adah Lo",
        "Ad",
        "ΟΔΟΣ",
        "οδοσ",
        "İz",
        "🙂z",
    ],
    "batch": [None, "wave 1"],
}
# Base timestamps around daylight-saving transitions, a year boundary and the Unix epoch.
_BASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 11, 3, 0, 30),
    datetime(2024, 12, 29, 23, 30),
    datetime(1969, 12, 31, 23, 30),
]
_MINUTE_OFFSETS = [0, 0, 30, 60, 90, 120, 24 * 60, 6 * 24 * 60, 168 * 60, 168 * 60 + 30]


def make_edge_case_tables(seed, rows=400):
    """Generate tables with frequent nulls, ties, duplicates and near-duplicates.

    The data is skewed: one phone number accounts for about a third of the rows.
    """
    rng = random.Random(seed)

    def sample_value(column):
        if column == "phone_number":
            return HOT_PHONE if rng.random() < 1 / 3 else rng.choice(_PHONES)
        if column in ("msg_id", "id"):
            return rng.choice([None, "", "m1", *[f"m{rng.randrange(rows)}"] * 12])
        if column in ("requested_on", "sent_on"):
            jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1, 1_500_000]))
            timestamp = (
                rng.choice(_BASE_TIMESTAMPS)
                + timedelta(minutes=rng.choice(_MINUTE_OFFSETS))
                + jitter
            )
            return None if rng.random() < 0.15 else timestamp
        return rng.choice(_VALUES_BY_COLUMN[column])

    tables = {"export_files": make_edge_case_files()}
    for table in ("voice_calls", "sms_messages", "payment_events", "import_rows"):
        table_rows, row_no = [], -5_000_000
        for index in range(rows):
            row_no += rng.choice([1, 7, 200_000])
            row = {
                name: sample_value(name)
                for name in TABLE_SCHEMAS[table]
                if not name.endswith("_no")
            }
            if table_rows and rng.random() < 0.1:
                row = rng.choice(table_rows)
            position = {
                "row_no": row_no,
                "file_no": index // 40 * 400_000,
                "line_no": index % 40 * 3,
            }
            table_rows.append(
                {
                    name: position.get(name, row.get(name))
                    for name in TABLE_SCHEMAS[table]
                }
            )
        rng.shuffle(table_rows)
        tables[table] = table_rows
    return tables


def write_rows(path, table, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(TABLE_SCHEMAS[table])), path)


def write_tables(data_dir, tables):
    """Write one Parquet file per table to a data directory. Omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def scattered(rows, parts, seed=0):
    """Split rows randomly into batches to simulate out-of-order arrival."""
    rows = random.Random(seed).sample(rows, len(rows))
    return [rows[part::parts] for part in range(parts)]


def whole_files(rows, parts):
    """Split import rows into batches in file order, keeping each file's rows together."""
    file_numbers = sorted({row["file_no"] for row in rows})
    part_by_file = {
        file_no: index * parts // len(file_numbers)
        for index, file_no in enumerate(file_numbers)
    }
    return [
        [row for row in rows if part_by_file[row["file_no"]] == part]
        for part in range(parts)
    ]
