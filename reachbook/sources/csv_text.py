"""Parse CSV text into records and cells with Spark's built-in string functions.

Spark's CSV source applies one header to all files in a scan and aligns columns by position. Each
export has its own header, so exports are parsed here and aligned by column name afterwards.

Commas separate cells and LF or CRLF ends a record. A cell that begins with a quote may contain
commas, line breaks and doubled quotes. All other quotes, and all backslashes, are literal text.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
    zip_with,
)

# All quantifiers are possessive: matching is linear, and long cells cannot overflow the stack.
_IN_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_CELL = rf'(?:"{_IN_QUOTES}"|(?!")){_UNQUOTED_TEXT}'
_EMPTY_LINES = r"(?:\r?\n)*+(?!\z)"
_LINE_END = r"(?:\r?\n|\z)"
# Fast path: a line without quotes is a complete record, so its cells are not matched individually.
_RECORD = rf'(?>[^"\r\n]*+(?={_LINE_END})|{_CELL}(?:,{_CELL})*+)'
_NEXT_CELL = rf'\G(?:"({_IN_QUOTES})")?+([^,]*+),'


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte order mark (U+FEFF)."""
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def split_into_chunks(text: Column, records_per_chunk: int) -> Column:
    """Split text into its first record, followed by chunks of up to ``records_per_chunk`` records.

    If the text ends inside a quoted cell, the last element is the empty string.
    """
    line_pattern = f"(?:{_EMPTY_LINES}{_RECORD}{_LINE_END})"
    chunk_pattern = rf"\A{line_pattern}|{line_pattern}{{1,{records_per_chunk}}}+"
    return regexp_extract_all(
        text, lit(rf"\G(?:({chunk_pattern})|{_EMPTY_LINES}(?s:.++))"), 1
    )


def split_records(text: Column | str) -> Column:
    """Split text into records, skipping empty lines. All quoted cells must be closed."""
    return regexp_extract_all(text, lit(rf"\G{_EMPTY_LINES}({_RECORD}){_LINE_END}"), 1)


def split_cells(record: Column) -> Column:
    """Split a record into cells, unquoted but otherwise unchanged."""
    terminated_record = concat(record, lit(","))
    unquoted_cells = zip_with(
        regexp_extract_all(terminated_record, lit(_NEXT_CELL), 1),
        regexp_extract_all(terminated_record, lit(_NEXT_CELL), 2),
        lambda quoted, plain: concat(replace(quoted, lit('""'), lit('"')), plain),
    )
    return when(record.contains('"'), unquoted_cells).otherwise(split(record, ","))


def parse_header(text: Column | str) -> Column:
    """Parse text containing a single record into its cells."""
    return get(transform(split_records(text), split_cells), 0)


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Return whether a quoted cell is still open at the end of a line."""
    from_cell_start = concat(lit('"'), line) if starts_in_quotes else line
    has_unclosed_quote = ~from_cell_start.rlike(rf"\A{_RECORD}\z")
    return when(line.contains('"'), has_unclosed_quote).otherwise(starts_in_quotes)
