"""Payment link engagement: click counts and final outcomes.

A link is keyed by (phone_number, url), including nulls. Events have no timestamp, so they are
ordered by ``row_no``. Only the last event determines the outcome: a click after a payment resets it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    max_by,
    min_by,
    struct,
    when,
)

from reachbook.functions.outcomes import (
    flag_click,
    is_failure,
    is_success,
    label_payment_failed,
    label_payment_success,
    mask_zero_clicks,
)
from reachbook.operators.columns import ensure_column, require_columns
from reachbook.operators.joins import lookup_join, salted_lookup_join
from reachbook.schemas import LINK, NOT_AVAILABLE
from reachbook.workspace import materialize

EVENT_COLUMNS = ("row_no", *LINK, "status")

# ends_paid and ends_failed encode last_status as flags, which Spark can aggregate without sorting.
_MEASURES = {
    "events": lambda: count("*"),
    "clicks": lambda: F.sum(flag_click()),
    "successes": lambda: count_if(is_success()),
    "failures": lambda: count_if(is_failure()),
    "first_row_no": lambda: F.min("row_no"),
    "first_amount": lambda: min_by("amount", "row_no"),
    "last_row_no": lambda: F.max("row_no"),
    "last_status": lambda: max_by("status", "row_no"),
    "last_paid_amount": lambda: max_by(
        "payment_amount", when(is_success(), col("row_no"))
    ),
    "ends_paid": lambda: max_by(is_success(), "row_no"),
    "ends_failed": lambda: max_by(is_failure(), "row_no"),
}


def aggregate_per_link(payments: DataFrame, *measures: str) -> DataFrame:
    """Compute the named measures for each link. Also supports streaming DataFrames."""
    aggregates = (_MEASURES[measure]().alias(measure) for measure in measures)
    return payments.groupBy(*LINK).agg(*aggregates)


def outcome_labels() -> list[Column]:
    """Derive ``payment_success`` and ``payment_failed`` from ``ends_paid`` and ``ends_failed``."""
    return [
        label_payment_success(col("ends_paid")),
        label_payment_failed(col("ends_failed")),
    ]


def paid_phones(payments: DataFrame) -> DataFrame:
    """Return the distinct phones with a link whose last event is a successful payment."""
    links = aggregate_per_link(payments, "ends_paid").filter(
        "ends_paid AND phone_number IS NOT NULL"
    )
    return links.select("phone_number").distinct()


def link_summary(payments: DataFrame) -> DataFrame:
    """Summarize each link's event count, clicks, first requested amount and final outcome."""
    return aggregate_per_link(
        payments, "events", "clicks", "first_amount", "last_status"
    ).select(
        "*",
        label_payment_success(is_success("last_status")),
        label_payment_failed(is_failure("last_status")),
    )


def link_stats(payments: DataFrame) -> DataFrame:
    """Materialize each link's clicks and outcome, with its event ``count`` for salting joins."""
    require_columns(payments, EVENT_COLUMNS, "payment_events")
    links = aggregate_per_link(payments, "events", "clicks", "ends_paid", "ends_failed")
    return materialize(links.withColumnRenamed("events", "count"), "links")


def annotate_link_stats(
    payments: DataFrame, links: DataFrame | None = None
) -> DataFrame:
    """Join each link's ``clicks`` and outcome labels to its events.

    Pass ``links`` to reuse precomputed ``link_stats`` for these events.
    """
    links = link_stats(payments) if links is None else links
    annotated = salted_lookup_join(payments, links.drop("count"), LINK, sizes=links)
    return annotated.select(*payments.columns, "clicks", *outcome_labels())


def mask_unclicked_amount(annotated: DataFrame) -> DataFrame:
    """Cast ``payment_amount`` to string, using #N/A for links without ``clicks``."""
    amount = when(col("clicks") > 0, col("payment_amount").cast("string"))
    return with_payment_amount(annotated).withColumn(
        "payment_amount", amount.otherwise(NOT_AVAILABLE)
    )


def payment_engagement(
    payments: DataFrame, links: DataFrame | None = None
) -> DataFrame:
    """Return each event with its link's clicks and outcome, formatted as in the report."""
    payments = with_payment_amount(payments)
    return mask_unclicked_amount(annotate_link_stats(payments, links)).select(
        *payments.columns,
        mask_zero_clicks(col("clicks")),
        "payment_success",
        "payment_failed",
    )


def with_payment_amount(payments: DataFrame) -> DataFrame:
    """Add ``payment_amount`` if the provider omits it. ``amount`` is never used as a fallback."""
    return ensure_column(payments, "payment_amount", "decimal(18,2)")


def events_to_tallies(payments: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Convert each event to a tally: a partial aggregate of one link's events for the report."""
    return payments.select(
        *scope,
        *LINK,
        "payment_amount",
        expr("row_no AS first_row_no"),
        expr("row_no AS last_row_no"),
        flag_click().alias("clicks"),
        is_success().alias("ends_paid"),
        is_failure().alias("ends_failed"),
    )


def merge_tallies(
    tallies: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Merge tallies into one per key. The merge is associative, so it can run incrementally."""
    return tallies.groupBy(*keys).agg(
        expr("min(first_row_no) AS first_row_no"),
        expr("max(last_row_no) AS last_row_no"),
        expr("sum(clicks) AS clicks"),
        expr("max_by(ends_paid, last_row_no) AS ends_paid"),
        expr("max_by(ends_failed, last_row_no) AS ends_failed"),
        *measures,
    )


def materialize_tallies(payments: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Materialize one tally per link and amount, so downstream steps do not rescan the events."""
    keys = [*scope, *LINK, "payment_amount"]
    return materialize(
        merge_tallies(events_to_tallies(payments, scope), keys), "tallies"
    )


def with_link_totals(tallies: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Replace each tally's clicks and outcome with link-level totals, and mask unclicked amounts.

    A link with one tally already has its totals, so only links with multiple tallies are joined.
    """
    keys = [*scope, *LINK]
    totals = struct("clicks", "ends_paid", "ends_failed")
    multi_tally = merge_tallies(tallies, keys, count("*").alias("tallies")).filter(
        "tallies > 1"
    )
    joined = lookup_join(
        tallies, multi_tally.select(*keys, totals.alias("totals")), keys, "left"
    )
    joined = joined.withColumn("totals", coalesce("totals", totals))
    return mask_unclicked_tallies(
        joined.select(*keys, "payment_amount", "first_row_no", "totals.*")
    )


def mask_unclicked_tallies(tallies: DataFrame) -> DataFrame:
    """Set the amount to null for unclicked links. ``clicks`` must be the link-level total."""
    return tallies.withColumn(
        "payment_amount", expr("if(clicks > 0, payment_amount, NULL)")
    )


def first_link_per_amount(tallies: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the clicks and outcome of the first event's link, per phone and masked amount."""
    return first_per_amount(with_link_totals(tallies, scope), scope)


def first_per_amount(tallies: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the clicks and outcome of the first ``with_link_totals`` row per phone and amount."""
    return tallies.groupBy(*scope, "phone_number", "payment_amount").agg(
        expr("min_by(clicks, first_row_no) AS clicks"),
        expr("min_by(ends_paid, first_row_no) AS ends_paid"),
        expr("min_by(ends_failed, first_row_no) AS ends_failed"),
    )
