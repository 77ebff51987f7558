"""Maintain one row per SMS message, with its first and latest delivery status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, max_by, min_by

from reachbook.operators.columns import drop_null_rows
from reachbook.schemas import TABLE_SCHEMAS, build_schema_ddl
from reachbook.sinks.store import Store, Table, ExactKeyFilter

_LISTING = build_schema_ddl(
    "msg_id", "row_no", "phone_number", "sent_on", "delivery_status"
)
MESSAGES = Table(
    "sms_status", f"{_LISTING}, first_status string, listings bigint", key=("msg_id",)
)
WITHOUT_ID = Table("sms_without_id", TABLE_SCHEMAS["sms_messages"], key=("row_no",))
_LISTINGS = Table("sms_listings", _LISTING, bucket_by="msg_id")


def merge_sms_statuses(store: Store, batch_id: str, texts: DataFrame) -> None:
    """Upsert a batch of messages into ``MESSAGES``.

    Rows are ordered by ``row_no`` and each is counted once, so batches may overlap and arrive out
    of order. Rows without a message id are quarantined in ``WITHOUT_ID``.
    """
    if store.has_applied(batch_id):
        return
    with store.delivery(batch_id) as txn:
        valid_texts = drop_null_rows(texts, "msg_id")
        history = txn.read(_LISTINGS, ExactKeyFilter(valid_texts.select("msg_id")))
        latest_columns = ("phone_number", "sent_on", "delivery_status")
        messages = (
            history.unionByName(valid_texts.select(*history.columns))
            .groupBy("msg_id")
            .agg(
                F.max("row_no").alias("row_no"),
                *(max_by(column, "row_no").alias(column) for column in latest_columns),
                min_by("delivery_status", "row_no").alias("first_status"),
                count_distinct("row_no").alias("listings"),
            )
        )
        txn.write(
            {
                MESSAGES: messages,
                _LISTINGS: valid_texts,
                WITHOUT_ID: texts.filter("msg_id IS NULL"),
            }
        )
