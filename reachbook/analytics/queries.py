"""Entry points that run the campaign analytics on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reachbook.analytics import campaigns, payments, sketches, timelines, traffic
from reachbook.sources.tables import read_outreach, read_table, read_tables
from reachbook.workspace import new_scratch_path, write_table

_CALLS_AND_TEXTS = ("voice_calls", "sms_messages")
_CALLS_AND_PAYMENTS = ("voice_calls", "payment_events")


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize report rows, phones, clicks, payments and failures by language and SMS status."""
    return campaigns.report_summary(read_outreach(spark, data_dir))


def outreach_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count phones per funnel stage (called, reached, texted, clicked, paid), with subtotals."""
    return campaigns.outreach_funnel(read_outreach(spark, data_dir))


def tag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reach and payment metrics for each value of the five call tags."""
    return campaigns.tag_performance(
        *read_tables(spark, data_dir, *_CALLS_AND_PAYMENTS)
    )


def keypress_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate keypresses on each phone's latest answered call against link outcomes."""
    return campaigns.keypress_outcomes(
        *read_tables(spark, data_dir, *_CALLS_AND_PAYMENTS)
    )


def script_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the payment rate of each call script with its campaign's other scripts."""
    return campaigns.compare_call_scripts(
        *read_tables(spark, data_dir, *_CALLS_AND_PAYMENTS)
    )


def campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audience overlap between campaigns."""
    return campaigns.campaign_overlap(*read_tables(spark, data_dir, *_CALLS_AND_TEXTS))


def collections_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute collected amounts to the campaign that last reached each payer."""
    return campaigns.collections_by_campaign(
        *read_tables(spark, data_dir, *_CALLS_AND_PAYMENTS)
    )


def unpaid_followup_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each campaign's ranked follow-up list of phones with clicked but unpaid links."""
    tables = read_tables(spark, data_dir, *_CALLS_AND_PAYMENTS, "import_rows")
    return campaigns.unpaid_followup_list(*tables)


def daily_delivery_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume and the rolling seven-day delivery rate per channel and campaign."""
    return traffic.daily_delivery_trend(
        *read_tables(spark, data_dir, *_CALLS_AND_TEXTS)
    )


def reach_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reach rate and mean listening duration by weekday and hour."""
    return traffic.reach_by_hour(read_table(spark, data_dir, "voice_calls"))


def dispatch_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the request-to-send delay for calls and texts."""
    return traffic.dispatch_delay_percentiles(
        *read_tables(spark, data_dir, *_CALLS_AND_TEXTS)
    )


def reach_by_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incremental and cumulative reach by call attempt number."""
    return timelines.reach_by_attempt(read_table(spark, data_dir, "voice_calls"))


def weekly_reach_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of phones first reached in the same week."""
    return timelines.weekly_reach_cohorts(read_table(spark, data_dir, "voice_calls"))


def unreachable_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phones whose last three or more call attempts went unanswered."""
    return timelines.unreachable_phones(read_table(spark, data_dir, "voice_calls"))


def contact_frequency_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the seven-day window with the most calls and texts for each phone."""
    return timelines.contact_frequency_peaks(
        *read_tables(spark, data_dir, *_CALLS_AND_TEXTS)
    )


def sms_preceding_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each text to the latest preceding answered call."""
    return timelines.sms_preceding_call(
        *read_tables(spark, data_dir, *_CALLS_AND_TEXTS)
    )


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether failed payments were later recovered, on the same link or another."""
    return payments.failed_payment_recovery(
        read_table(spark, data_dir, "payment_events")
    )


def payment_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the status transitions and final statuses of payment links."""
    return payments.payment_status_transitions(
        read_table(spark, data_dir, "payment_events")
    )


def payment_success_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a link in a given status is eventually paid."""
    return payments.payment_success_probability(
        read_table(spark, data_dir, "payment_events")
    )


def shared_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment URLs used by multiple phones."""
    return payments.shared_urls(read_table(spark, data_dir, "payment_events"))


def approx_audience(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write audience sketches and estimate distinct phones per campaign and week, with totals."""
    sketch_df = sketches.build_audience_sketches(
        *read_tables(spark, data_dir, *_CALLS_AND_TEXTS)
    )
    return sketches.approx_audience(
        write_table(sketch_df, output or new_scratch_path(spark, "audience"))
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate listening duration percentiles per campaign and language."""
    return sketches.approx_duration_quantiles(
        read_table(spark, data_dir, "voice_calls")
    )


def approx_heavy_hitter_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter phones in each input table, such as placeholder and test numbers."""
    return sketches.approx_heavy_phones(read_outreach(spark, data_dir))
