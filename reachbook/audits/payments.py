"""Audits for payments that the report omits or that differ from the requested amount."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, max_by

from reachbook.functions.outcomes import is_success
from reachbook.operators.joins import salted_lookup_join
from reachbook.plans.engagement import EVENT_COLUMNS, aggregate_per_link
from reachbook.schemas import LINK


def erased_successes(payments: DataFrame) -> DataFrame:
    """Return paid links reported as unpaid because another event followed the last success."""
    paid_links = aggregate_per_link(
        payments.filter(is_success()), "successes", "last_row_no", "last_paid_amount"
    ).toDF(*LINK, "successes", "success_row_no", "payment_amount")
    non_success_events = payments.filter(~is_success()).select(*EVENT_COLUMNS)
    return (
        salted_lookup_join(non_success_events, paid_links, LINK)
        .filter("row_no > success_row_no")
        .groupBy(*paid_links.columns)
        .agg(
            count("*").alias("later_events"),
            max_by("status", "row_no").alias("last_status"),
        )
    )


def amount_reconciliation(payments: DataFrame) -> DataFrame:
    """Compare each paid link's first requested and last paid amounts, and count its payments."""
    link_totals = aggregate_per_link(
        payments, "successes", "first_amount", "last_paid_amount"
    )
    verdict = expr("""
        CASE WHEN difference = 0 THEN 'exact' WHEN difference < 0 THEN 'short'
             WHEN difference > 0 THEN 'over' ELSE 'unknown' END
    """)
    return (
        link_totals.toDF(*LINK, "successes", "asked", "paid")
        .filter("successes > 0")
        .withColumn("difference", (col("paid") - col("asked")).cast("decimal(38,2)"))
        .withColumn("verdict", verdict)
    )
