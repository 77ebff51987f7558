"""Payment link analytics: status transitions, failure recovery and shared URLs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, min_by, struct

from reachbook.functions.outcomes import is_failure, is_success
from reachbook.operators.columns import drop_null_rows
from reachbook.operators.joins import lookup_join
from reachbook.operators.running import (
    asof_join,
    position_block,
    with_running_aggregates,
)
from reachbook.operators.walks import compute_hitting_probabilities
from reachbook.plans.engagement import EVENT_COLUMNS, aggregate_per_link
from reachbook.schemas import LINK, PAYMENT_SUCCESSFUL
from reachbook.workspace import materialize


def failed_payment_recovery(payments: DataFrame) -> DataFrame:
    """For each link with a failed payment, check if the phone later paid on it or another link."""
    payments = drop_null_rows(payments, "phone_number")
    failed_links = aggregate_per_link(
        payments.filter(is_failure()), "failures", "first_row_no"
    )
    failed_links = failed_links.withColumnRenamed("first_row_no", "row_no")
    for name, join_keys in (("on_link", LINK), ("on_phone", ["phone_number"])):
        successes = payments.filter(is_success()).select(
            *join_keys, "row_no", struct("row_no", "payment_amount").alias(name)
        )
        failed_links = asof_join(
            failed_links,
            successes,
            join_keys,
            "row_no",
            forward=True,
            block=-position_block("row_no"),
        )
    return failed_links.selectExpr(
        *LINK,
        "failures",
        "row_no AS first_failure_row_no",
        """CASE WHEN on_link IS NOT NULL THEN 'same_link'
                WHEN on_phone IS NOT NULL THEN 'other_link' ELSE 'none' END AS recovery""",
        "coalesce(on_link, on_phone).row_no AS recovery_row_no",
        "coalesce(on_link, on_phone).payment_amount AS recovered_amount",
    )


def payment_status_transitions(payments: DataFrame) -> DataFrame:
    """Count transitions between link statuses. A link's last event transitions to null."""
    events = with_running_aggregates(
        _events_with_status(payments),
        LINK,
        [desc("row_no")],
        {"next": (F.min, struct("row_no", "status"))},
        block=-position_block("row_no"),
        include_current=False,
    )
    transitions = (
        events.groupBy(
            *LINK, expr("status AS from_status"), expr("next.status AS to_status")
        )
        .count()
        .groupBy("from_status", "to_status")
        .agg(F.sum("count").alias("moves"), count("*").alias("links"))
    )
    transitions = materialize(transitions, "status-moves")
    outgoing_totals = transitions.groupBy("from_status").agg(
        F.sum("moves").alias("leaving")
    )
    return lookup_join(transitions, outgoing_totals, ["from_status"]).selectExpr(
        *transitions.columns, "moves / leaving AS share"
    )


def payment_success_probability(payments: DataFrame) -> DataFrame:
    """Compute the next-step and eventual payment probabilities for each link status.

    Transitions up to each link's first successful payment are modeled as a Markov chain.
    """
    events = with_running_aggregates(
        _events_with_status(payments),
        LINK,
        ["row_no"],
        {
            "previous": (F.max, struct("row_no", "status")),
            "was_paid": (F.max, is_success()),
        },
        block=position_block("row_no"),
        include_current=False,
    )
    transitions = materialize(
        events.filter("was_paid IS NOT TRUE")
        .groupBy(expr("previous.status AS source"), expr("status AS target"))
        .count(),
        "status-arrivals",
    )
    # Each transition into an unpaid status is followed by exactly one transition or an exit.
    is_paid = is_success("target")
    statuses = (
        transitions.filter(~is_paid)
        .groupBy(expr("target AS source"))
        .agg(F.sum("count").alias("moves"))
    )
    edges = lookup_join(transitions, statuses, ["source"]).withColumn(
        "share", expr("count / moves")
    )
    return (
        statuses.join(edges.filter(is_paid).select("source", "share"), "source", "left")
        .join(
            compute_hitting_probabilities(edges, PAYMENT_SUCCESSFUL), "source", "left"
        )
        .fillna(0.0, ["share", "chance"])
        .selectExpr(
            "source AS status",
            "moves",
            "share AS next_chance",
            "least(greatest(chance, share), 1D) AS success_chance",
        )
    )


def shared_urls(payments: DataFrame) -> DataFrame:
    """Find URLs used by multiple phones. The report counts each phone's clicks separately."""
    most_clicks_first = struct(-col("clicks"), "phone_number")
    return (
        aggregate_per_link(drop_null_rows(payments, *LINK), "clicks", "ends_paid")
        .groupBy("url")
        .agg(
            count("*").alias("phones"),
            F.sum("clicks").alias("clicks"),
            count_if("ends_paid").alias("paid_phones"),
            min_by("phone_number", most_clicks_first).alias("top_phone"),
            F.max("clicks").alias("top_phone_clicks"),
        )
        .filter("phones > 1")
    )


def _events_with_status(payments: DataFrame) -> DataFrame:
    return drop_null_rows(payments, "status").select(*EVENT_COLUMNS)
