"""Predicates and report labels for call and payment statuses."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from reachbook.schemas import (
    CLICKED,
    FAILED_LABEL,
    NOT_AVAILABLE,
    PAYMENT_FAILED,
    PAYMENT_SUCCESSFUL,
    REACHED,
    SUCCESS_LABEL,
)


def is_reached(status_col: str = "delivery_status") -> Column:
    """Return whether a call was answered. Never null."""
    return col(status_col).eqNullSafe(REACHED)


def is_success(status_col: str = "status") -> Column:
    """Return whether a payment event is a successful payment. Never null."""
    return col(status_col).eqNullSafe(PAYMENT_SUCCESSFUL)


def is_failure(status_col: str = "status") -> Column:
    """Return whether a payment event is a failed payment. Never null."""
    return col(status_col).eqNullSafe(PAYMENT_FAILED)


def flag_click(status_col: str = "status") -> Column:
    """Return 1 for a click, else 0. Successful payments count as clicks; failed ones do not."""
    return when(col(status_col).isin(CLICKED, PAYMENT_SUCCESSFUL), 1).otherwise(0)


def label_payment_success(succeeded: Column) -> Column:
    """Build the report's ``payment_success`` column."""
    return (
        when(succeeded, SUCCESS_LABEL).otherwise(NOT_AVAILABLE).alias("payment_success")
    )


def label_payment_failed(failed: Column) -> Column:
    """Build the report's ``payment_failed`` column."""
    return when(failed, FAILED_LABEL).otherwise(NOT_AVAILABLE).alias("payment_failed")


def mask_zero_clicks(clicks: Column) -> Column:
    """Build the report's ``clicked`` column: the count as a string, or #N/A for no clicks."""
    return (
        when(clicks > 0, clicks.cast("string"))
        .otherwise(NOT_AVAILABLE)
        .alias("clicked")
    )


def listened_seconds(duration_col: str = "duration") -> Column:
    """Return the call duration, or null where the provider logged a negative sentinel value."""
    return when(col(duration_col) >= 0, col(duration_col))
