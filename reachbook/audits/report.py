"""Audits that explain the report's values and which phones it excludes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from reachbook.functions.cells import parse_time
from reachbook.functions.outcomes import is_reached
from reachbook.operators.columns import union_by_name, drop_null_rows
from reachbook.operators.joins import lookup_join, salted_lookup_join
from reachbook.plans.contacts import dedup_import_summary, filter_reached
from reachbook.plans.engagement import with_link_totals, materialize_tallies
from reachbook.plans.report import prepare_inputs
from reachbook.sources.tables import Outreach
from reachbook.workspace import materialize

# Counts a phone needs to be reported, in check order, mapped to the verdict when the count is zero.
_DROP_REASONS = {
    "calls": "no_call",
    "reached_calls": "not_reached",
    "sms_rows": "no_sms",
    "imported_sms_rows": "sms_not_imported",
    "payment_rows": "no_payment",
}


def channel_coverage(outreach: Outreach) -> DataFrame:
    """Label each phone as reported, or with the first reason it is dropped from the report."""
    import_ids = (
        outreach.imports.selectExpr("id AS msg_id", "true AS listed")
        .dropna()
        .distinct()
    )
    sms = salted_lookup_join(outreach.texts, import_ids, ["msg_id"], "left")
    channel_flags = union_by_name(
        [
            outreach.calls.select(
                "phone_number",
                lit(True).alias("calls"),
                is_reached().alias("reached_calls"),
            ),
            sms.selectExpr(
                "phone_number", "true AS sms_rows", "listed AS imported_sms_rows"
            ),
            outreach.payments.selectExpr("phone_number", "true AS payment_rows"),
        ]
    )
    drop_reasons = (
        when(col(name) == 0, verdict) for name, verdict in _DROP_REASONS.items()
    )
    return (
        drop_null_rows(channel_flags, "phone_number")
        .groupBy("phone_number")
        .agg(*(count_if(name).alias(name) for name in _DROP_REASONS))
        .withColumn("verdict", coalesce(*drop_reasons, lit("reported")))
    )


def report_tie_conflicts(outreach: Outreach) -> DataFrame:
    """Count the join combinations and conflicting values for each reported phone.

    Where a count is above 1 (``shared_amounts``: above 0), a different tie-break could have changed
    the reported values. The combinations are counted without being materialized.
    """
    calls, sms, payments, imports = prepare_inputs(outreach)
    reached_counts = (
        filter_reached(calls)
        .groupBy("phone_number", "sent_on")
        .count()
        .groupBy("phone_number")
        .agg(
            F.sum("count").alias("calls"),
            max_by("count", struct("sent_on")).alias("tied_calls"),
        )
    )
    event_counts = payments.groupBy("phone_number").agg(count("*").alias("events"))
    shared_amounts = (
        with_link_totals(materialize_tallies(payments))
        .groupBy("phone_number", "payment_amount")
        .agg(count_distinct(struct("url")).alias("urls"))
        .groupBy("phone_number")
        .agg(expr("count_if(urls > 1) AS shared_amounts"))
    )
    return (
        reached_counts.join(_count_sms_candidates(sms, imports), "phone_number")
        .join(event_counts, "phone_number")
        .join(shared_amounts, "phone_number")
        .selectExpr(
            "phone_number",
            "CAST(calls AS decimal(38,0)) * pairs * events AS combinations",
            "tied_calls",
            "sms_statuses",
            "names",
            "shared_amounts",
        )
    )


def sent_on_order_check(raw_calls: DataFrame) -> DataFrame:
    """Check, per run and phone, whether sorting ``sent_on`` as a string selects the wrong call."""
    return (
        drop_null_rows(filter_reached(raw_calls), "phone_number")
        .withColumn("time", parse_time(col("sent_on")))
        .groupBy("run_id", "phone_number")
        .agg(
            count("*").alias("calls"),
            F.max("sent_on").alias("text_latest"),
            F.max("time").alias("time_latest"),
            (count("sent_on") - count("time")).alias("invalid_times"),
            (~max_by("time", "sent_on").eqNullSafe(F.max("time"))).alias("misordered"),
        )
    )


def _count_sms_candidates(sms: DataFrame, imports: DataFrame) -> DataFrame:
    """Count each phone's (SMS, roster row) pairs and their distinct statuses and names.

    An id shared by many phones and many names would cause a join explosion. To avoid it, each
    phone's id with the most names contributes only a count, and only its other ids are expanded.
    """
    roster = drop_null_rows(dedup_import_summary(imports), "id")
    names = materialize(
        roster.groupBy(expr("id AS msg_id"), "name").count(), "roster-names"
    )
    id_counts = names.groupBy("msg_id").agg(
        F.sum("count").alias("listed"), count("*").alias("names")
    )
    sms = sms.select("row_no", "phone_number", "msg_id", "delivery_status")
    matched_sms = materialize(
        salted_lookup_join(sms, id_counts, ["msg_id"]), "listed-texts"
    )
    phone_stats = matched_sms.groupBy("phone_number").agg(
        F.sum("listed").alias("pairs"),
        count_distinct(struct("delivery_status")).alias("sms_statuses"),
        max_by("msg_id", struct("names", "msg_id")).alias("widest_id"),
        F.max("names").alias("widest_names"),
    )
    phone_stats = materialize(phone_stats, "texted-phones")
    other_ids = materialize(
        salted_lookup_join(matched_sms, phone_stats, ["phone_number"])
        .filter("msg_id != widest_id")
        .select("phone_number", "msg_id", "widest_id")
        .distinct(),
        "other-ids",
    )
    other_names = salted_lookup_join(
        other_ids, names, ["msg_id"], row_id=["phone_number"]
    ).selectExpr("phone_number", "widest_id AS msg_id", "name")
    extra_name_counts = (
        lookup_join(other_names, names, ["msg_id", "name"], "anti")
        .groupBy("phone_number")
        .agg(count_distinct(struct("name")).alias("further_names"))
    )
    return phone_stats.join(extra_name_counts, "phone_number", "left").withColumn(
        "names", col("widest_names") + zeroifnull("further_names")
    )
