"""Incrementally maintain the combined report as batches of the four inputs arrive in any order.

Raw rows are not stored. Each batch appends its pre-aggregates: the candidate rows that could
appear in the report. Re-aggregating them is equivalent to aggregating all raw rows, so the report
is recomputed from them, for the phone numbers the batch affects plus a few false positives.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from reachbook.operators.columns import union_by_name, drop_null_rows
from reachbook.operators.joins import lookup_join
from reachbook.operators.picks import first_per_key, last_per_key
from reachbook.operators.sieve import split_unique_rows
from reachbook.plans.contacts import (
    call_recency_order,
    filter_reached,
    first_import_per_id,
)
from reachbook.plans.engagement import (
    EVENT_COLUMNS,
    events_to_tallies,
    first_per_amount,
    mask_unclicked_tallies,
    merge_tallies,
    with_link_totals,
)
from reachbook.plans.report import (
    TEXT_COLUMNS,
    prepare_inputs,
    project_report_columns,
    reached_contacts,
    format_report,
)
from reachbook.schemas import (
    CALL_COLUMNS,
    LINK,
    IMPORT_ORDER,
    REPORT_COLUMNS,
    build_schema_ddl,
)
from reachbook.sinks.buckets import PARTITION_KEYS, repartition_by_bucket
from reachbook.sinks.store import Draft, BloomKeyFilter, Store, Table, compute_changes
from reachbook.sources.tables import Outreach

REPORT = Table(
    "report",
    build_schema_ddl(*REPORT_COLUMNS, payment_amount="string"),
    key=("phone_number", "payment_amount"),
    bucket_by="phone_number",
)

_CALLS = Table(
    "report_calls",
    build_schema_ddl("row_no", "phone_number", *CALL_COLUMNS),
    bucket_by="phone_number",
)
_TEXTS = Table(
    "report_texts", build_schema_ddl(*TEXT_COLUMNS), bucket_by="phone_number"
)
_TEXTS_BY_ID = Table(
    "report_texts_by_id", build_schema_ddl("msg_id", "phone_number"), bucket_by="msg_id"
)
_PAYMENT_AGGREGATES = Table(
    "report_tallies",
    build_schema_ddl(
        *LINK,
        "payment_amount",
        first_row_no="bigint",
        last_row_no="bigint",
        clicks="bigint",
        ends_paid="boolean",
        ends_failed="boolean",
    ),
    bucket_by="phone_number",
)
_LISTINGS = Table(
    "report_listings", build_schema_ddl("id", "name", *IMPORT_ORDER), bucket_by="id"
)


def merge_into_report(
    store: Store,
    batch_id: str,
    calls: DataFrame,
    texts: DataFrame,
    payments: DataFrame,
    imports: DataFrame,
) -> None:
    """Merge a batch into ``REPORT``, inserting, updating and deleting the affected rows.

    Batches must not overlap, but replaying a batch with the same id is a no-op.
    """
    if store.has_applied(batch_id):
        return
    batch = select_report_inputs(Outreach(calls, texts, payments, imports))
    with store.delivery(batch_id) as txn:
        if _TEXTS.name in txn.folders and _TEXTS_BY_ID.name not in txn.folders:
            # Backfill the texts-by-id table first for stores that predate it.
            txn.write({_TEXTS_BY_ID: txn.read(_TEXTS)})
        affected_filter = BloomKeyFilter(_get_affected_phones(txn, batch))
        txn.write(_preaggregate_batch(batch))
        # A phone number with no answered calls has no report rows, before or after the merge.
        reached_filter = BloomKeyFilter(
            txn.read(_CALLS, affected_filter).select("phone_number")
        )
        old_df = txn.read(REPORT, reached_filter)
        new_df = _build_report_for_phones(txn, reached_filter)
        txn.write({REPORT: compute_changes(old_df, new_df, REPORT.bucket_by)})


def select_report_inputs(inputs: Outreach) -> Outreach:
    """Select the rows and columns that the report needs from batch or streaming inputs."""
    calls, texts, payments, imports = prepare_inputs(
        inputs._replace(calls=inputs.calls.drop("name"))
    )
    return Outreach(
        filter_reached(calls),
        drop_null_rows(texts, "msg_id").select(*TEXT_COLUMNS),
        payments.select(*EVENT_COLUMNS, "payment_amount"),
        drop_null_rows(imports, "id").select("id", "name", *IMPORT_ORDER),
    )


def _preaggregate_batch(batch: Outreach) -> dict[Table, DataFrame]:
    """Pre-aggregate a batch into the rows to append to each state table.

    Calls, texts and imports shrink little, so their deduplication reuses the bucketing shuffle.
    One candidate row is kept per key and input partition, so a hot key cannot skew a single task.
    """
    partition_id = spark_partition_id()
    calls, texts = (
        repartition_by_bucket(df, "phone_number", partition_id)
        for df in (batch.calls, batch.texts)
    )
    return {
        _CALLS: last_per_key(
            calls, [*PARTITION_KEYS, "phone_number"], call_recency_order()
        ),
        _TEXTS: first_per_key(
            texts, [*PARTITION_KEYS, "phone_number", "msg_id"], ["row_no"]
        ),
        _TEXTS_BY_ID: batch.texts,
        _PAYMENT_AGGREGATES: merge_tallies(
            events_to_tallies(batch.payments), [*LINK, "payment_amount"]
        ),
        _LISTINGS: first_import_per_id(
            repartition_by_bucket(batch.imports, "id", partition_id), PARTITION_KEYS
        ),
    }


def _get_affected_phones(txn: Draft, batch: Outreach) -> DataFrame:
    """Return the phone numbers in a batch, plus those of stored texts matching its import ids."""
    id_filter = BloomKeyFilter(batch.imports.selectExpr("id AS msg_id"))
    dfs = (batch.calls, batch.texts, batch.payments, txn.read(_TEXTS_BY_ID, id_filter))
    return union_by_name([df.select("phone_number") for df in dfs])


def _build_report_for_phones(txn: Draft, phone_filter: BloomKeyFilter) -> DataFrame:
    calls, texts, payment_aggs = (
        txn.read(table, phone_filter) for table in (_CALLS, _TEXTS, _PAYMENT_AGGREGATES)
    )
    imports = txn.read(_LISTINGS, BloomKeyFilter(texts.selectExpr("msg_id AS id")))
    contacts = reached_contacts(calls, texts, imports)
    # A link with a single aggregate row already has its totals, so it can skip the shuffle by link.
    unique_aggs, remaining_aggs = split_unique_rows(payment_aggs, LINK)
    link_totals = union_by_name(
        [mask_unclicked_tallies(unique_aggs), with_link_totals(remaining_aggs)]
    )
    facts = lookup_join(first_per_amount(link_totals), contacts, ["phone_number"])
    return project_report_columns(format_report(facts))
