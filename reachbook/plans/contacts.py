"""Select the call, text message and imported name for each reached phone number.

``scope`` lists columns shared by all inputs, such as ``run_id``. Each transformation is applied
independently within each group of those columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from reachbook.functions.outcomes import is_reached
from reachbook.operators.columns import require_columns, drop_null_rows
from reachbook.operators.joins import salted_lookup_join
from reachbook.operators.picks import first_per_key, last_per_key
from reachbook.schemas import IMPORT_ORDER

ROSTER_KEY = ("phone_number", "id")


def filter_reached(calls: DataFrame) -> DataFrame:
    """Return the answered calls."""
    return calls.filter(is_reached())


def call_recency_order(sent_on: Column | str = "sent_on") -> list[Column | str]:
    """Return sort keys that put the latest call last.

    Null timestamps sort first. On a tie, the lowest ``row_no`` counts as the latest.
    """
    return [sent_on, -col("row_no")]


def latest_reached_calls(calls: DataFrame, *columns: str) -> DataFrame:
    """Return each phone's latest answered call, with ``row_no``, ``sent_on`` and ``columns``."""
    reached = drop_null_rows(filter_reached(calls), "phone_number")
    reached = reached.select("phone_number", "row_no", "sent_on", *columns)
    return last_per_key(reached, ["phone_number"], call_recency_order())


def dedup_import_summary(imports: DataFrame) -> DataFrame:
    """Build the roster by keeping the first full row per (phone, id), including null keys."""
    require_columns(imports, [*ROSTER_KEY, *IMPORT_ORDER], "import_rows")
    return first_per_key(imports, ROSTER_KEY, IMPORT_ORDER).select(*imports.columns)


def first_import_per_id(imports: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the first import row for each message id, regardless of phone number.

    This is also the id's first row in the roster, so there is no need to build the roster.
    """
    import_rows = imports.select(*scope, "id", "name", *IMPORT_ORDER)
    return first_per_key(import_rows, [*scope, "id"], IMPORT_ORDER)


def imported_texts(
    texts: DataFrame,
    imports: DataFrame,
    scope: Sequence[str] = (),
    match_null_ids: bool = False,
) -> DataFrame:
    """Return texts whose id is in an import summary, with the ``name`` from its first row there."""
    if not match_null_ids:
        texts = drop_null_rows(texts, "msg_id")
    names = first_import_per_id(imports, scope).select(
        *scope, col("id").alias("msg_id"), "name"
    )
    return salted_lookup_join(texts, names, [*scope, "msg_id"])


def first_texts(texts: DataFrame, keys: Sequence[str] = ("phone_number",)) -> DataFrame:
    """Return each phone's first imported text as ``sms_row_no``, ``sms_status`` and ``name``."""
    renamed = texts.selectExpr(
        *keys, "row_no AS sms_row_no", "delivery_status AS sms_status", "name"
    )
    return first_per_key(renamed, keys, ["sms_row_no"])
