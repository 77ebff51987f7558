"""Normalization of phone numbers for matching."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    regexp_substr,
    trim,
)


def numeric_key(key: Column | str) -> Column:
    """Normalize a phone or id the way a spreadsheet coerces it to a number.

    ``+101``, ``0101`` and ``101.0`` all become ``101``. Non-numeric values, such as ``1-01``, are
    left unchanged.
    """
    return regexp_replace(key, r"\A *\+?0*(\d++)(?:\.0)? *\z", "$1")


def phone_digits(phone: Column | str) -> Column:
    """Extract a phone's significant digits, ignoring punctuation, or null if it has none."""
    digits = regexp_replace(trim(phone), r"\.0\z|\D", "")
    return regexp_substr(digits, lit(r"[1-9]\d*"))


def matches_any_phone(digits_col: str, phones: Sequence[str]) -> Column:
    """Return whether a ``phone_digits`` column matches any of ``phones``, ignoring formatting."""
    normalized_phones = [phone_digits(lit(phone)) for phone in phones]
    return coalesce(col(digits_col).isin(normalized_phones), lit(False))
