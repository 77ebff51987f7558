"""Load export files into persisted tables, ingesting each file only once.

Every file is logged with its validation status. Valid files are never read again; invalid files
are retried whenever they are resubmitted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    when,
)

from reachbook.functions.cells import parse_amount, parse_time, parse_whole_number
from reachbook.ingest.exports import FILE_FIELDS, ROW_COLUMNS, Exports, unpack
from reachbook.operators.columns import union_by_name
from reachbook.schemas import EXPORT_LAYOUTS, build_schema_ddl
from reachbook.sinks.store import Store, Table
from reachbook.sources.pieces import read_file_chunks

_PARSERS = {
    "requested_on": parse_time,
    "sent_on": parse_time,
    "duration": parse_whole_number,
    "amount": parse_amount,
    "payment_amount": parse_amount,
}

TYPED_LOG = Table("typed_files", FILE_FIELDS, key=("file_id",))
TYPED = {
    kind: Table(
        kind,
        build_schema_ddl(*ROW_COLUMNS, *EXPORT_LAYOUTS[kind].columns),
        archive=True,
    )
    for kind in ("voice", "sms", "payment")
}
QUARANTINE = {
    kind: Table(
        f"{kind}_quarantine",
        f"{table.schema}, invalid_columns array<string>, raw_cells map<string,string>",
        archive=True,
    )
    for kind, table in TYPED.items()
}

RAW_LOG = Table("raw_files", FILE_FIELDS, key=("file_id",))
RAW = {
    kind: Table(
        f"{kind}_raw",
        build_schema_ddl(*ROW_COLUMNS, **dict.fromkeys(layout.columns, "string")),
        archive=True,
    )
    for kind, layout in EXPORT_LAYOUTS.items()
}


def load_typed(
    store: Store, batch_id: str, files: DataFrame, kinds: Sequence[str] = tuple(TYPED)
) -> None:
    """Append rows from new files of the given kinds to one typed table per kind.

    Rows with an invalid timestamp, duration or amount go to that kind's quarantine table instead,
    along with their raw values and the headers of the invalid columns.
    """
    if store.has_applied(batch_id):
        return
    with store.delivery(batch_id) as txn:
        exports = _unpack_new(
            files.filter(col("kind").isin(*kinds)), txn.read(TYPED_LOG)
        )
        changes = {TYPED_LOG: exports.files}
        for kind in kinds:
            parsed_df = parse_rows(exports.rows(kind), kind)
            changes[TYPED[kind]] = parsed_df.filter("size(invalid_columns) = 0")
            changes[QUARANTINE[kind]] = parsed_df.filter("size(invalid_columns) > 0")
        txn.write(changes)


def load_raw(store: Store, batch_id: str, files: DataFrame) -> None:
    """Append rows from new files, as strings, to one raw table per kind."""
    if store.has_applied(batch_id):
        return
    with store.delivery(batch_id) as txn:
        exports = _unpack_new(files, txn.read(RAW_LOG))
        rows_by_table = {table: exports.rows(kind) for kind, table in RAW.items()}
        txn.write({RAW_LOG: exports.files, **rows_by_table})


def parse_rows(df: DataFrame, kind: str) -> DataFrame:
    """Parse strings into typed columns, nulling invalid values and recording their headers."""
    columns = EXPORT_LAYOUTS[kind].columns
    parsed_columns = {
        name: _PARSERS[name](col(name)) for name in columns if name in _PARSERS
    }
    invalid_headers = (
        when(isnotnull(name) & value.isNull(), columns[name])
        for name, value in parsed_columns.items()
    )
    return df.withColumns(
        {
            "invalid_columns": array_compact(array(*invalid_headers)),
            "raw_cells": map_from_arrays(lit(list(columns.values())), array(*columns)),
            **parsed_columns,
        }
    )


def read_loaded_rows(store: Store, kinds: Sequence[str]) -> DataFrame:
    """Return all typed rows of the given kinds, with their ``kind`` and a ``quarantined`` flag."""
    columns = dict.fromkeys(
        column for kind in kinds for column in EXPORT_LAYOUTS[kind].columns
    )
    loaded_df = union_by_name(
        [
            store.read(tables[kind]).withColumns(
                {"kind": lit(kind), "quarantined": lit(is_quarantined)}
            )
            for kind in kinds
            for tables, is_quarantined in ((TYPED, False), (QUARANTINE, True))
        ]
    )
    return loaded_df.select(*ROW_COLUMNS, "kind", *columns, "quarantined")


def intake_summary(store: Store) -> DataFrame:
    """Count accepted and rejected files, raw rows and distinct phone numbers per run and kind."""
    file_counts = (
        store.read(RAW_LOG)
        .groupBy("run_id", "kind")
        .agg(
            expr("count_if(verdict = 'sound') AS accepted_files"),
            expr("count_if(verdict != 'sound') AS rejected_files"),
        )
    )
    raw_df = union_by_name(
        [
            store.read(table).select("run_id", lit(kind).alias("kind"), "phone_number")
            for kind, table in RAW.items()
        ]
    )
    row_counts = raw_df.groupBy("run_id", "kind").agg(
        count("*").alias("data_rows"), count_distinct("phone_number").alias("phones")
    )
    return file_counts.join(row_counts, ["run_id", "kind"], "left").fillna(
        0, ["data_rows", "phones"]
    )


def _unpack_new(files: DataFrame, file_log: DataFrame) -> Exports:
    loaded_ids = file_log.filter("verdict = 'sound'").select("file_id")
    return unpack(read_file_chunks(files.join(loaded_ids, "file_id", "anti")))
