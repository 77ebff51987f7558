"""Parsers for the string cells of export files.

Each parser accepts only its exact format and returns null for anything else, so callers can
distinguish an invalid cell (present, but parsed to null) from a missing one.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_replace,
    right,
    rpad,
    rtrim,
    translate,
    when,
)

from reachbook.schemas import MISSING_TOKENS

_ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_DAY_FIRST_TIME = r"\A(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z"
_WHOLE_NUMBER = r"\A-?\d{1,18}\z"
_AMOUNT = r"\A-?\d{1,15}(\.\d+)?\z"
_PLAIN_NUMBER = r"\A-?\d+(\.\d+)?\z"


def null_if_missing(cell: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Return the cell, or null if it exactly matches a missing-value token."""
    return when(~cell.isin(*tokens), cell)


def parse_time(cell: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` or ``dd/MM/yyyy HH:mm`` value as ``timestamp_ntz``."""
    iso = regexp_replace(cell, _DAY_FIRST_TIME, "$3-$2-$1 $4:00")
    return when(iso.rlike(_ISO_TIME), iso.try_cast("timestamp_ntz"))


def parse_whole_number(cell: Column) -> Column:
    """Parse an integer of up to 18 digits, with an optional minus sign."""
    return when(cell.rlike(_WHOLE_NUMBER), cell.try_cast("bigint"))


def parse_amount(cell: Column) -> Column:
    """Parse a plain decimal number, rounding half away from zero to two decimal places."""
    return when(cell.rlike(_AMOUNT), cell.try_cast("decimal(18,2)"))


def normalize_amount(cell: Column) -> Column:
    """Format plain numbers to two decimals so 100 and 100.0 match; leave other text unchanged."""
    rounded = coalesce(
        cell.try_cast("decimal(38,2)").cast("string"), _round_decimal_string(cell)
    )
    return when(cell.rlike(_PLAIN_NUMBER), rounded).otherwise(cell)


def _round_decimal_string(number: Column) -> Column:
    """Round a numeric string too large for ``DecimalType`` to two places, half away from zero."""
    decimals = rpad(regexp_extract(number, r"\.(\d+)", 1), 3, "0")
    cents = concat(lit("0"), regexp_extract(number, r"\d+", 0), left(decimals, lit(2)))
    # Add one cent with carry: increment the last non-nine digit and zero the trailing nines.
    prefix = rtrim(cents, lit("9"))
    incremented = translate(right(prefix, lit(1)), "012345678", "123456789")
    rounded_up = rpad(overlay(prefix, incremented, length(prefix)), length(cents), "0")
    rounded = when(right(decimals, lit(1)) >= "5", rounded_up).otherwise(cents)
    sign = when(number.startswith("-"), "-").otherwise("")
    return concat(sign, regexp_replace(rounded, r"\A0*(\d+)(\d\d)\z", "$1.$2"))
