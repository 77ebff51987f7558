"""Campaign performance metrics. Campaigns are identified by ``tag1``.

Each input is aggregated to one row per phone before joining across channels.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullifzero,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from reachbook.functions.outcomes import is_reached
from reachbook.operators.columns import union_by_name, drop_null_rows
from reachbook.operators.joins import lookup_join, salted_join, salted_lookup_join
from reachbook.operators.picks import first_per_key
from reachbook.operators.running import with_running_aggregates
from reachbook.operators.subtotals import aggregate_with_subtotals
from reachbook.plans.contacts import (
    call_recency_order,
    imported_texts,
    latest_reached_calls,
)
from reachbook.plans.engagement import paid_phones, aggregate_per_link
from reachbook.plans.report import prepare_inputs, build_report_facts
from reachbook.schemas import IMPORT_ORDER, TAGS
from reachbook.sources.tables import Outreach, union_calls_and_texts
from reachbook.workspace import materialize

# Maximum size of a phone's collected campaign array. Does not affect results.
CAMPAIGNS_PER_SET = 256
FUNNEL_STAGES = ("called", "reached", "texted", "clicked", "paid")
LINK_CLASSES = ("paid", "failed", "clicked", "unopened", "no_link")


def report_summary(outreach: Outreach) -> DataFrame:
    """Aggregate report totals by call language and SMS status."""
    inputs = prepare_inputs(outreach, call_columns=["language"])
    return (
        build_report_facts(inputs)
        .groupBy("language", "sms_status")
        .agg(
            count("*").alias("report_rows"),
            count_distinct("phone_number").alias("phones"),
            count_if(col("clicks") > 0).alias("clicked_rows"),
            count_if("ends_paid").alias("success_rows"),
            count_if("ends_failed").alias("failed_rows"),
            _total(when(col("ends_paid"), col("payment_amount"))).alias(
                "success_amount"
            ),
        )
    )


def outreach_funnel(outreach: Outreach) -> DataFrame:
    """Count phones at each funnel stage, by the campaign and language of their latest call.

    A stage counts only phones that also passed all earlier stages.
    """
    recency = struct(*call_recency_order())
    called = (
        drop_null_rows(outreach.calls, "phone_number")
        .groupBy("phone_number")
        .agg(
            max_by("tag1", recency).alias("tag1"),
            max_by("language", recency).alias("language"),
            lit(True).alias("called"),
            bool_or(is_reached()).alias("reached"),
        )
    )
    texted = (
        imported_texts(outreach.texts, outreach.imports)
        .select("phone_number")
        .distinct()
    )
    conditions = [
        " AND ".join(FUNNEL_STAGES[: i + 1]) for i in range(len(FUNNEL_STAGES))
    ]
    stage_counts = (
        called.join(texted.withColumn("texted", lit(True)), "phone_number", "left")
        .join(_link_outcomes_by_phone(outreach.payments), "phone_number", "left")
        .groupBy("tag1", "language")
        .agg(
            *(
                count_if(expr(cond)).alias(stage)
                for stage, cond in zip(FUNNEL_STAGES, conditions)
            )
        )
    )
    return aggregate_with_subtotals(
        stage_counts,
        {"language": ["tag1", "language"], "campaign": ["tag1"], "total": []},
        *(zeroifnull(F.sum(stage)).alias(stage) for stage in FUNNEL_STAGES),
    )


def tag_performance(calls: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute call, reach and payment metrics for each value of the five call tags."""
    reached_phone = when(is_reached(), col("phone_number")).alias("phone_number")
    call_counts = calls.groupBy(reached_phone, *TAGS).agg(
        count("*").alias("calls"), count_if(is_reached()).alias("reached_calls")
    )
    call_counts = materialize(call_counts, "tagged-calls")
    payers = paid_phones(payments).withColumn("paid", lit(True))
    # Unanswered calls have a null phone here, so they bypass the join to avoid null-key skew.
    reached = drop_null_rows(call_counts, "phone_number")
    reached = salted_lookup_join(reached, payers, ["phone_number"], "left", row_id=TAGS)
    sum_exprs = [F.sum(column).alias(column) for column in ("calls", "reached_calls")]
    return (
        union_by_name([reached, call_counts.filter("phone_number IS NULL")])
        .unpivot(
            ["phone_number", "paid", "calls", "reached_calls"],
            TAGS,
            "tag_name",
            "tag_value",
        )
        .filter("tag_value IS NOT NULL")
        .groupBy("tag_name", "tag_value", "phone_number", "paid")
        .agg(*sum_exprs)
        .groupBy("tag_name", "tag_value")
        .agg(
            *sum_exprs,
            count("phone_number").alias("reached_phones"),
            count("paid").alias("paid_phones"),
        )
        .withColumn("paid_rate", try_divide("paid_phones", "reached_phones"))
    )


def keypress_outcomes(calls: DataFrame, payments: DataFrame) -> DataFrame:
    """Count phones by the keypresses on their latest answered call and their best link outcome."""
    link_class = expr("""
        CASE WHEN paid THEN 'paid' WHEN failed THEN 'failed' WHEN clicked THEN 'clicked'
             WHEN NOT clicked THEN 'unopened' ELSE 'no_link' END
    """)
    return (
        latest_reached_calls(calls, "response_value")
        .join(_link_outcomes_by_phone(payments), "phone_number", "left")
        .groupBy("response_value")
        .agg(
            count("*").alias("phones"),
            *(count_if(link_class == name).alias(name) for name in LINK_CLASSES),
        )
    )


def compare_call_scripts(calls: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare the payment rate of each call script (``tag4``) with its campaign's other scripts.

    Each phone is attributed to the script of its latest answered call. ``z_score`` comes from a
    pooled two-proportion z-test; an absolute value above about 2 is statistically significant.
    """
    script_counts = materialize(
        drop_null_rows(latest_reached_calls(calls, "tag1", "tag4"), "tag1", "tag4")
        .join(
            paid_phones(payments).withColumn("paid", lit(True)), "phone_number", "left"
        )
        .groupBy("tag1", "tag4")
        .agg(count("*").alias("phones"), count("paid").alias("paid_phones")),
        "scripts",
    )
    campaign_totals = script_counts.groupBy("tag1").agg(
        F.sum("phones").alias("all_phones"), F.sum("paid_phones").alias("all_paid")
    )
    phones = col("phones")
    paid = col("paid_phones")
    other_phones = nullifzero(col("all_phones") - phones)
    rate = paid / phones
    others_rate = (col("all_paid") - paid) / other_phones
    pooled_rate = col("all_paid") / col("all_phones")
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / phones + 1 / other_phones)
    )
    return lookup_join(script_counts, campaign_totals, ["tag1"]).select(
        *script_counts.columns,
        rate.alias("paid_rate"),
        others_rate.alias("others_paid_rate"),
        try_divide(rate - others_rate, standard_error).alias("z_score"),
    )


def campaign_overlap(calls: DataFrame, texts: DataFrame) -> DataFrame:
    """Compute the exact audience overlap for each pair of campaigns that share a phone.

    Phones are first grouped by campaign set, so pairs are generated once per distinct set rather
    than once per phone, and every generated pair appears in the result. Hot keys (phones in very
    many campaigns, such as test numbers) use a salted self-join to spread the work across tasks.
    """
    memberships = drop_null_rows(
        union_calls_and_texts(calls, texts), "phone_number", "tag1"
    )
    memberships = materialize(
        memberships.select("phone_number", "tag1").distinct(), "memberships"
    )
    hot_keys = (
        memberships.groupBy("phone_number")
        .count()
        .filter(col("count") > CAMPAIGNS_PER_SET)
    )
    hot_keys = materialize(hot_keys, "busy-phones")
    regular_rows, hot_rows = (
        salted_lookup_join(
            memberships,
            hot_keys,
            ["phone_number"],
            how,
            row_id=["tag1"],
            sizes=hot_keys,
        )
        for how in ("anti", "semi")
    )
    overlap = (
        union_by_name(
            [_pairs_from_sets(regular_rows), _pairs_from_join(hot_rows, hot_keys)]
        )
        .groupBy("campaign_a", "campaign_b")
        .agg(F.sum("count").alias("shared_phones"))
    )
    audiences = memberships.groupBy("tag1").count()
    for side in "ab":
        sizes = audiences.toDF(f"campaign_{side}", f"phones_{side}")
        overlap = lookup_join(overlap, sizes, [f"campaign_{side}"])
    return overlap.selectExpr(
        "campaign_a",
        "campaign_b",
        "phones_a",
        "phones_b",
        "shared_phones",
        "shared_phones / (phones_a + phones_b - shared_phones) AS jaccard",
    )


def collections_by_campaign(calls: DataFrame, payments: DataFrame) -> DataFrame:
    """Sum payments on links whose final status is paid, by the last campaign to reach the payer."""
    payers = (
        aggregate_per_link(payments, "ends_paid", "last_paid_amount")
        .filter("ends_paid")
        .groupBy("phone_number")
        .agg(
            count("*").alias("paid_links"),
            count_if(isnull("last_paid_amount")).alias("unknown_amounts"),
            _total(col("last_paid_amount")).alias("collected"),
        )
    )
    return (
        payers.join(latest_reached_calls(calls, "tag1"), "phone_number", "left")
        .groupBy(isnotnull("row_no").alias("attributed"), "tag1")
        .agg(
            F.sum("paid_links").alias("paid_links"),
            count("phone_number").alias("payers"),
            F.sum("unknown_amounts").alias("unknown_amounts"),
            F.sum("collected").alias("collected"),
        )
    )


def unpaid_followup_list(
    calls: DataFrame, payments: DataFrame, imports: DataFrame
) -> DataFrame:
    """Rank reached phones with clicked but unpaid links by outstanding amount, per campaign."""
    unpaid_totals = (
        aggregate_per_link(payments, "clicks", "successes", "first_amount")
        .filter("clicks > 0 AND successes = 0")
        .groupBy("phone_number")
        .agg(
            count("*").alias("open_links"),
            F.sum("clicks").alias("clicks"),
            _total(col("first_amount")).alias("open_amount"),
        )
    )
    named_imports = drop_null_rows(imports, "name").select(
        "phone_number", "name", *IMPORT_ORDER
    )
    names = first_per_key(named_imports, ["phone_number"], IMPORT_ORDER)
    followups = (
        unpaid_totals.join(
            latest_reached_calls(calls, "tag1", "language"), "phone_number"
        )
        .join(names, "phone_number", "left")
        .select(
            "phone_number",
            "tag1",
            "language",
            "name",
            "open_links",
            "clicks",
            "open_amount",
        )
    )
    order = [desc("open_amount"), "phone_number"]
    return with_running_aggregates(
        followups, ["tag1"], order, {"priority": (F.sum, lit(1))}
    )


def _link_outcomes_by_phone(payments: DataFrame) -> DataFrame:
    """Flag per phone whether any link was ``clicked`` or ended as ``paid`` or ``failed``."""
    return (
        aggregate_per_link(payments, "clicks", "ends_paid", "ends_failed")
        .groupBy("phone_number")
        .agg(
            bool_or(col("clicks") > 0).alias("clicked"),
            bool_or("ends_paid").alias("paid"),
            bool_or("ends_failed").alias("failed"),
        )
    )


def _total(amount: Column) -> Column:
    """Sum monetary amounts as exact decimals, treating nulls as 0."""
    return F.sum(zeroifnull(amount).cast("decimal(38,2)"))


def _pairs_from_sets(memberships: DataFrame) -> DataFrame:
    """Explode each distinct campaign set into pairs, with the set's phone ``count``."""
    return (
        memberships.groupBy("phone_number")
        .agg(sort_array(collect_list("tag1")).alias("campaigns"))
        .filter("size(campaigns) > 1")
        .groupBy("campaigns")
        .count()
        .selectExpr("*", "posexplode(campaigns) AS (at, campaign_a)")
        .selectExpr(
            "*", "explode(slice(campaigns, at + 2, size(campaigns))) AS campaign_b"
        )
        .select("campaign_a", "campaign_b", "count")
    )


def _pairs_from_join(memberships: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Generate each phone's campaign pairs using a salted self-join with bounded bucket sizes."""
    left, right = (
        memberships.withColumnRenamed("tag1", f"campaign_{side}") for side in "ab"
    )
    return (
        salted_join(left, right, ["phone_number"], sizes=(key_counts, key_counts))
        .filter("campaign_a < campaign_b")
        .selectExpr("campaign_a", "campaign_b", "1L AS count")
    )
