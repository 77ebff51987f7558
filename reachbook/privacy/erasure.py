"""Store the four inputs and their report, and erase contacts from them on request.

An erasure is a single transaction. It first resolves the positions of the rows to delete, which
also serve as its audit log, then rewrites only the directories containing them. Report recomputation
is limited almost entirely to phones whose texts lost an import row. The job's intermediate tables
hold no requested phone numbers, names or message ids, nor their hashes: the phone number space is
small enough to reverse hashes by brute force.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reachbook.errors import InputError
from reachbook.functions.phones import matches_any_phone, phone_digits
from reachbook.incremental.report import REPORT
from reachbook.operators.columns import require_columns, union_by_name, drop_null_rows
from reachbook.operators.joins import lookup_join, salted_lookup_join
from reachbook.operators.sieve import sieve, exclude_keys
from reachbook.plans.report import combined_report
from reachbook.schemas import IMPORT_ORDER, TABLE_SCHEMAS
from reachbook.sinks.store import Draft, BloomKeyFilter, Store, Table, compute_changes
from reachbook.sources.tables import OUTREACH_TABLES, Outreach
from reachbook.workspace import materialize

# Bucketing by phone would not reduce scans, as an erasure must match every format of a number.
INPUTS = [Table(name, TABLE_SCHEMAS[name]) for name in OUTREACH_TABLES]
ERASURE_LOG = Table(
    "erasure_log",
    "table_name string, position bigint, line_no bigint, reason string",
    archive=True,
)

_CALLS, _TEXTS, _PAYMENTS, _IMPORTS = INPUTS


def store_outreach(store: Store, delivery_id: str, *inputs: DataFrame) -> None:
    """Append calls, texts, payment events and import rows to ``INPUTS``, and refresh ``REPORT``."""
    if store.has_applied(delivery_id):
        return
    with store.delivery(delivery_id) as txn:
        txn.write(dict(zip(INPUTS, inputs, strict=True)))
        report = combined_report(Outreach(*map(txn.read, INPUTS)))
        txn.write({REPORT: compute_changes(txn.read(REPORT), report, REPORT.bucket_by)})


def erase_contacts(
    store: Store, requests: DataFrame, placeholders: Sequence[str] = ()
) -> list[str]:
    """Erase each requested ``phone_number`` in any format, logging positions to ``ERASURE_LOG``.

    Deletes cascade to import rows with the id of an erased call or text, but no further.
    ``placeholders`` and phones without digits are never erased. Requests are idempotent, and
    retrying one completes an interrupted erasure.

    Returns the superseded directories that ``Store.purge`` could not remove. They may still contain
    erased rows, so the erasure is complete only once the store's owner has deleted them.
    """
    if not store.holds(_CALLS):
        raise InputError(f"{store.root} does not hold the input tables")
    require_columns(requests, ["phone_number"], "the requests")
    numbers = requests.select(phone_digits("phone_number").alias("number")).distinct()
    numbers = drop_null_rows(numbers, "number").filter(
        ~matches_any_phone("number", placeholders)
    )
    with store.delivery(f"erasure-{uuid4().hex}") as txn:
        erasure_log = materialize(_find_rows_to_erase(txn, numbers), "erasure-log")
        if not erasure_log.isEmpty():
            _erase(txn, erasure_log, numbers)
    return store.purge()


def _find_rows_to_erase(txn: Draft, numbers: DataFrame) -> DataFrame:
    phone_matches = {
        table: _filter_by_keys(
            _with_phone_digits(txn.read(table)), numbers, _order_columns(table)
        )
        for table in INPUTS
    }
    messages = union_by_name([phone_matches[_CALLS], phone_matches[_TEXTS]])
    ids = drop_null_rows(messages, "msg_id").selectExpr("msg_id AS id").distinct()
    id_matches = _filter_by_keys(txn.read(_IMPORTS), ids, IMPORT_ORDER)
    entries = [
        _build_log_entries(table, df, "number") for table, df in phone_matches.items()
    ]
    # If a row matches for both reasons, max() picks "number" over "id".
    return (
        union_by_name([*entries, _build_log_entries(_IMPORTS, id_matches, "id")])
        .groupBy("table_name", "position", "line_no")
        .agg(F.max("reason").alias("reason"))
    )


def _erase(txn: Draft, erasure_log: DataFrame, numbers: DataFrame) -> None:
    def get_positions(table: Table) -> DataFrame:
        entries = erasure_log.filter(col("table_name") == table.name)
        order_cols = _order_columns(table)
        return entries.select(*("position", "line_no")[: len(order_cols)]).toDF(
            *order_cols
        )

    erased_imports = lookup_join(
        txn.read(_IMPORTS), get_positions(_IMPORTS), IMPORT_ORDER, "semi"
    )
    erased_imports = (
        drop_null_rows(erased_imports, "id").selectExpr("id AS msg_id").distinct()
    )
    for table in INPUTS:
        txn.expunge(table, get_positions(table))

    phone_filter = BloomKeyFilter(
        _filter_by_keys(txn.read(_TEXTS), erased_imports, ["row_no"]).select(
            "phone_number"
        )
    )
    calls, texts, payments = (
        txn.read(table, phone_filter) for table in (_CALLS, _TEXTS, _PAYMENTS)
    )
    imports = sieve(txn.read(_IMPORTS), texts.selectExpr("msg_id AS id"))
    recomputed = combined_report(Outreach(calls, texts, payments, imports))
    unaffected = exclude_keys(
        _with_phone_digits(phone_filter.narrow(txn.read(REPORT), "anti")), numbers
    )
    txn.rewrite(REPORT, unaffected.drop("number").unionByName(recomputed))
    txn.write({ERASURE_LOG: erasure_log})


def _with_phone_digits(df: DataFrame) -> DataFrame:
    return df.withColumn("number", phone_digits("phone_number"))


def _filter_by_keys(df: DataFrame, keys: DataFrame, row_id: Sequence[str]) -> DataFrame:
    """Semi-join ``df`` to ``keys``, filtering out most non-matching rows before the join."""
    return salted_lookup_join(sieve(df, keys), keys, keys.columns, "semi", row_id)


def _build_log_entries(table: Table, df: DataFrame, reason: str) -> DataFrame:
    position_col, *other_cols = _order_columns(table)
    labels = lit(table.name).alias("table_name"), lit(reason).alias("reason")
    return df.select(*labels, col(position_col).alias("position"), *other_cols)


def _order_columns(table: Table) -> tuple[str, ...]:
    return IMPORT_ORDER if table == _IMPORTS else ("row_no",)
