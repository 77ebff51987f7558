"""The combined report: one row per phone and payment amount.

For each phone that answered a call, was sent an imported text and has payment-link events, it shows
the latest answered call, the first imported text, and the first link with each amount.

Logically, this selects the top-ranked row from the cross product of a phone's calls, texts and
events, which grows cubically with its activity. The three selections are independent, so each input
is deduplicated separately before the join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reachbook.functions.cells import parse_time
from reachbook.functions.outcomes import mask_zero_clicks
from reachbook.functions.phones import numeric_key
from reachbook.operators.columns import (
    ensure_column,
    fill_missing,
    require_columns,
    drop_null_rows,
)
from reachbook.operators.joins import lookup_join, salted_lookup_join
from reachbook.operators.picks import last_per_key
from reachbook.plans.contacts import (
    call_recency_order,
    filter_reached,
    first_texts,
    imported_texts,
)
from reachbook.plans.engagement import (
    EVENT_COLUMNS,
    first_link_per_amount,
    outcome_labels,
    materialize_tallies,
    with_payment_amount,
)
from reachbook.schemas import CALL_COLUMNS, IMPORT_ORDER, REPORT_COLUMNS
from reachbook.sources.tables import Outreach


@dataclass(frozen=True)
class Matching:
    """Options for matching the inputs. By default, join keys compare exactly and nulls never match.

    ``null_keys``: use null-safe equality for phone numbers and ids.
    ``numeric_phones``: compare numeric phone numbers by value, so ``+101`` matches ``0101``.
    ``parse_times``: sort a string ``sent_on`` chronologically instead of lexicographically.
    ``numeric_ids``: compare numeric message ids by value, so ``1001.0`` matches ``1001``.
    """

    null_keys: bool = False
    numeric_phones: bool = False
    parse_times: bool = False
    numeric_ids: bool = False


EXACT_MATCH = Matching()
TEXT_COLUMNS = ("row_no", "phone_number", "msg_id", "delivery_status")


def combined_report(
    outreach: Outreach, matching: Matching = EXACT_MATCH, scope: Sequence[str] = ()
) -> DataFrame:
    """Build the 18-column report, separately for each group of ``scope`` columns if given."""
    inputs = prepare_inputs(outreach, matching, call_columns=[*scope, *CALL_COLUMNS])
    return project_report_columns(
        format_report(build_report_facts(inputs, matching, scope)), scope
    )


def campaign_reports(outreach: Outreach, matching: Matching = EXACT_MATCH) -> DataFrame:
    """Build a report per campaign (``tag1``) from its calls and texts and all links and imports."""
    inputs = prepare_inputs(outreach, matching)
    inputs = inputs._replace(calls=drop_null_rows(inputs.calls, "tag1"))
    return project_report_columns(
        format_report(build_report_facts(inputs, matching, split_by=["tag1"]))
    )


def payment_event_detail(outreach: Outreach) -> DataFrame:
    """Join each reported phone's payment events to its call, text and name."""
    calls, texts, payments, imports = prepare_inputs(
        outreach, call_columns=["tag1", "response_value"]
    )
    contacts = reached_contacts(calls, texts, imports).selectExpr(
        "phone_number",
        "row_no AS call_row_no",
        "sent_on",
        "tag1",
        "response_value",
        "sms_row_no",
        "sms_status",
        "name",
    )
    events = payments.select(*EVENT_COLUMNS, "payment_amount")
    return salted_lookup_join(events, contacts, ["phone_number"])


def prepare_inputs(
    outreach: Outreach,
    matching: Matching = EXACT_MATCH,
    call_columns: Sequence[str] = CALL_COLUMNS,
) -> Outreach:
    """Validate the inputs and normalize their join keys.

    Deduplicating calls processes whole rows, so they are pruned to the required columns and
    ``call_columns``. Names come from the import rows, or from the calls if only the calls have a
    ``name`` column. Raises ``InputError`` if a required column is missing.
    """
    calls, texts, payments, imports = outreach
    required = ["row_no", "phone_number", "sent_on", "delivery_status", *call_columns]
    if "name" in calls.columns and "name" not in imports.columns:
        required.append("name")
        imports = ensure_column(imports, "name", "string")
    required = list(dict.fromkeys(required))
    require_columns(calls, required, "voice_calls")
    require_columns(texts, TEXT_COLUMNS, "sms_messages")
    require_columns(payments, EVENT_COLUMNS, "payment_events")
    require_columns(imports, [*IMPORT_ORDER, "id", "name"], "import_rows")

    if matching.numeric_ids:
        texts = texts.withColumn("msg_id", numeric_key("msg_id"))
        imports = imports.withColumn("id", numeric_key("id"))
    phone_dfs = [
        calls.select(*required),
        texts.drop("name"),
        with_payment_amount(payments),
    ]
    if matching.numeric_phones:
        phone_dfs = [
            df.withColumn("phone_number", numeric_key("phone_number"))
            for df in phone_dfs
        ]
    if not matching.null_keys:
        phone_dfs = [drop_null_rows(df, "phone_number") for df in phone_dfs]
    return Outreach(*phone_dfs, imports)


def build_report_facts(
    inputs: Outreach,
    matching: Matching = EXACT_MATCH,
    scope: Sequence[str] = (),
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Build the unformatted report rows, with ``clicks``, ``ends_paid`` and ``ends_failed``.

    ``inputs`` must come from ``prepare_inputs``. ``split_by`` works like ``scope``, for columns
    present only in calls and texts.
    """
    calls, texts, payments, imports = inputs
    amounts = first_link_per_amount(materialize_tallies(payments, scope), scope)
    contacts = reached_contacts(calls, texts, imports, matching, scope, split_by)
    return lookup_join(amounts, contacts, [*scope, "phone_number"])


def reached_contacts(
    calls: DataFrame,
    texts: DataFrame,
    imports: DataFrame,
    matching: Matching = EXACT_MATCH,
    scope: Sequence[str] = (),
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Inner join each phone's latest answered call to its first imported text."""
    keys = [*scope, *split_by, "phone_number"]
    sent_on = parse_time(col("sent_on")) if matching.parse_times else "sent_on"
    calls = last_per_key(filter_reached(calls), keys, call_recency_order(sent_on))
    texts = first_texts(imported_texts(texts, imports, scope, matching.null_keys), keys)
    if "name" in calls.columns:
        texts = texts.drop("name")
    return (
        lookup_join(calls, texts, keys)
        if matching.null_keys
        else calls.join(texts, keys)
    )


def format_report(facts: DataFrame) -> DataFrame:
    """Format clicks, outcome and amount as report display values."""
    labelled = facts.select("*", mask_zero_clicks(col("clicks")), *outcome_labels())
    return fill_missing(labelled, ["payment_amount"])


def project_report_columns(
    df: DataFrame, leading_columns: Sequence[str] = ()
) -> DataFrame:
    """Select ``leading_columns`` followed by the report columns in output order."""
    columns = [*leading_columns, *REPORT_COLUMNS]
    return require_columns(df, columns, "the report").select(*columns)
