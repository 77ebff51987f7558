"""Constants and schemas for the outreach exports and the combined report."""

from dataclasses import dataclass

# Recognized status values. Comparisons are exact: case and whitespace matter.
REACHED = "Reached"
DELIVERED = "Delivered"
CLICKED = "clicked"
PAYMENT_SUCCESSFUL = "payment_successful"
PAYMENT_FAILED = "payment_failed"

# The key that recipients press during a call to request data erasure.
ERASURE_KEY = "9"
# The front desk's number, used in the exports for people with no phone number of their own.
PLACEHOLDER_NUMBERS = ("999000000000",)

# Report labels for a payment link's outcome, and for a payment value that does not apply.
SUCCESS_LABEL = "Success"
FAILED_LABEL = "Failed"
NOT_AVAILABLE = "#N/A"

# Cell values that are treated as null in an export file.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

TAGS = ("tag1", "tag2", "tag3", "tag4", "tag5")

# Composite key of a payment link, since one URL may be shared by many phone numbers.
LINK = ("phone_number", "url")

# Sort key for import rows: the file's position in the list, then the row's position in the file.
IMPORT_ORDER = ("file_no", "line_no")

CALL_COLUMNS = (
    "language",
    "requested_on",
    "sent_on",
    "delivery_status",
    "duration",
    "response_value",
    *TAGS,
)
REPORT_COLUMNS = (
    "phone_number",
    "name",
    *CALL_COLUMNS,
    "sms_status",
    "clicked",
    "payment_success",
    "payment_failed",
    "payment_amount",
)

# Report columns whose CSV header differs from the column name.
REPORT_HEADINGS = {
    "sms_status": "SMS Status",
    "clicked": "Clicked",
    "payment_amount": "Payment Amount",
}

_MESSAGE_COLUMNS = (
    "phone_number",
    "msg_id",
    "language",
    "requested_on",
    "sent_on",
    "delivery_status",
)

# Types of the non-string input columns. File order matters, so it is stored in dedicated columns.
_COLUMN_TYPES = {
    "run_id": "bigint",
    "file_id": "bigint",
    "file_no": "bigint",
    "line_no": "bigint",
    "row_no": "bigint",
    "requested_on": "timestamp_ntz",
    "sent_on": "timestamp_ntz",
    "duration": "bigint",
    "amount": "decimal(18,2)",
    "payment_amount": "decimal(18,2)",
    "content": "binary",
}


def build_schema_ddl(*columns: str, **explicit_types: str) -> str:
    """Build a DDL schema from ``columns`` with their default types, plus ``explicit_types``."""
    types = {
        column: _COLUMN_TYPES.get(column, "string") for column in columns
    } | explicit_types
    return ", ".join(f"{column} {data_type}" for column, data_type in types.items())


@dataclass(frozen=True)
class ExportLayout:
    """The required and optional headers of one kind of export file."""

    needed: tuple[str, ...]
    optional: tuple[str, ...] = ()

    @property
    def headers(self) -> tuple[str, ...]:
        return self.needed + self.optional

    @property
    def columns(self) -> dict[str, str]:
        """The header that each table column is read from: payment_amount from Payment Amount."""
        return {header.lower().replace(" ", "_"): header for header in self.headers}


EXPORT_LAYOUTS = {
    "voice": ExportLayout((*_MESSAGE_COLUMNS, "duration", "response_value", *TAGS)),
    "sms": ExportLayout((*_MESSAGE_COLUMNS, *TAGS)),
    "payment": ExportLayout(
        ("phone_number", "URL", "Amount", "Status"), ("Payment Amount",)
    ),
    "imports": ExportLayout(("phone_number", "id"), ("name", "batch")),
}

TABLE_SCHEMAS = {
    "voice_calls": build_schema_ddl("row_no", *EXPORT_LAYOUTS["voice"].columns),
    "sms_messages": build_schema_ddl("row_no", *EXPORT_LAYOUTS["sms"].columns),
    "payment_events": build_schema_ddl("row_no", *EXPORT_LAYOUTS["payment"].columns),
    "import_rows": build_schema_ddl(*IMPORT_ORDER, *EXPORT_LAYOUTS["imports"].columns),
    "export_files": build_schema_ddl(
        "file_id", "run_id", "kind", "file_name", "content"
    ),
}
