"""Arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone and
shift timestamps that fall in a daylight-saving gap. These functions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, hour, make_dt_interval, to_date, trunc


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds from one timestamp to a later one, rounded down."""
    return (col(end_col) - col(start_col)).cast("bigint")


def time_bucket(time_col: str, seconds: int) -> Column:
    """Return the index of the tumbling window of length ``seconds`` that contains a timestamp."""
    return expr(
        f"(`{time_col}` - TIMESTAMP_NTZ '0001-01-01') div INTERVAL {seconds} SECONDS"
    )


def hour_start(time_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return to_date(time_col).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(time_col)
    )


def week_start(time_col: str) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    return trunc(to_date(time_col), "week")
