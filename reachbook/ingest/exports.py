"""Validate export files against the expected layout for their kind and parse their rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    sort_array,
    split,
    when,
)

from reachbook.operators.picks import first_per_key
from reachbook.schemas import EXPORT_LAYOUTS, ExportLayout, build_schema_ddl
from reachbook.sources.pieces import file_metadata, parse_named_rows, read_error_message
from reachbook.workspace import materialize

FILE_COLUMNS = (
    "run_id",
    "file_id",
    "kind",
    "file_name",
    "verdict",
    "problem",
    "data_rows",
)
FILE_FIELDS = build_schema_ddl(*FILE_COLUMNS, data_rows="bigint")
ROW_COLUMNS = ("run_id", "file_id", "line_no")

_READABLE_VERDICTS = ("sound", "missing_columns")
_ALL_COLUMNS = {
    column: header
    for layout in EXPORT_LAYOUTS.values()
    for column, header in layout.columns.items()
}


@dataclass(frozen=True)
class Exports:
    """Export files parsed once and materialized for downstream steps."""

    stored: DataFrame

    @property
    def files(self) -> DataFrame:
        """One row per file, with its validation status."""
        return self.stored.filter("section = 'files'").select(*FILE_COLUMNS)

    def unsound(self) -> DataFrame:
        """Return the files that failed validation, with the reason in ``problem``."""
        return self.files.filter("verdict != 'sound'")

    def kinds_with_names(self) -> set[str]:
        """Return the export kinds that have at least one valid file with a ``name`` column."""
        files_with_names = self.stored.filter(
            "section = 'files' AND verdict = 'sound' AND has_name"
        )
        return {
            row.kind for row in files_with_names.select("kind").distinct().collect()
        }

    def rows(self, kind: str, *extra_columns: str) -> DataFrame:
        """Return one kind's data rows as strings, plus any ``extra_columns`` from other kinds."""
        kind_df = self.stored.filter(col("section") == kind)
        return kind_df.select(
            *ROW_COLUMNS, *EXPORT_LAYOUTS[kind].columns, *extra_columns
        )


def with_verdict(chunks: DataFrame) -> DataFrame:
    """Validate each chunk's file against the layout for its ``kind``.

    ``verdict`` is the first matching status of ``unsupported``, ``not_found``, ``unreadable``,
    ``missing_columns`` and ``sound`` (valid). ``problem`` is the corresponding error message,
    worded to follow the file name.
    """
    header = col("header")
    missing_columns = col("missing_columns")
    is_unknown_kind = ~col("kind").isin(*EXPORT_LAYOUTS)
    has_missing_columns = array_size(missing_columns) > 0
    required_headers = _headers_for_kind(lambda layout: layout.needed)
    known_headers = _headers_for_kind(lambda layout: layout.headers)
    return chunks.withColumns(
        {
            "missing_columns": sort_array(array_except(required_headers, header)),
            "extra_columns": sort_array(array_except(header, known_headers)),
            "data_rows": when(~is_unknown_kind, col("data_rows")),
        }
    ).withColumns(
        {
            "verdict": (
                when(is_unknown_kind | isnull("format"), "unsupported")
                .when(~col("found"), "not_found")
                .when(header.isNull(), "unreadable")
                .when(has_missing_columns, "missing_columns")
                .otherwise("sound")
            ),
            "problem": (
                when(is_unknown_kind, concat(lit("is of the unknown kind "), "kind"))
                .when(
                    has_missing_columns,
                    concat(
                        lit("lacks the column(s) "), array_join(missing_columns, ", ")
                    ),
                )
                .otherwise(read_error_message())
            ),
        }
    )


def is_readable() -> Column:
    """Return whether a file's ``verdict`` marks its rows as readable, regardless of its headers."""
    return col("verdict").isin(*_READABLE_VERDICTS)


def check_files(chunks: DataFrame) -> DataFrame:
    """Return each file's validation status, missing and extra columns, and row count."""
    return with_verdict(file_metadata(chunks)).select(
        "file_id", "format", "verdict", "missing_columns", "extra_columns", "data_rows"
    )


def read_valid_rows(chunks: DataFrame, kind: str) -> DataFrame:
    """Return the data rows of one kind's valid files as strings, for single-pass jobs."""
    valid_chunks = with_verdict(chunks.filter(col("kind") == kind)).filter(
        "verdict = 'sound'"
    )
    columns = EXPORT_LAYOUTS[kind].columns
    return parse_named_rows(valid_chunks, columns).select(*ROW_COLUMNS, *columns)


def unpack(chunks: DataFrame, accept: Sequence[str] = ("sound",)) -> Exports:
    """Materialize every file's validation status and the rows of files with an accepted status."""
    validated = with_verdict(chunks).filter(
        expr("first_line = 0") | col("verdict").isin(*accept)
    )
    validated = validated.withColumn("has_name", array_contains("header", "name"))
    is_metadata_row = isnull("line_no")
    metadata_columns = [column for column in FILE_COLUMNS if column not in ROW_COLUMNS]
    parsed_df = parse_named_rows(validated, _ALL_COLUMNS, with_files=True).select(
        *ROW_COLUMNS,
        *_ALL_COLUMNS,
        *(
            when(is_metadata_row, col(column)).alias(column)
            for column in metadata_columns
        ),
        when(is_metadata_row, col("has_name")).alias("has_name"),
        when(is_metadata_row, "files").otherwise(col("kind")).alias("section"),
    )
    return Exports(materialize(parsed_df, "exports", partition_by=["section"]))


def import_rosters(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the roster for each run and the unreadable import files.

    Files are unioned by column name, with missing columns filled with nulls. The roster is
    deduplicated on phone number and id, keeping the entire first row.
    """
    exports = unpack(chunks.filter("kind = 'imports'"), accept=_READABLE_VERDICTS)
    order_columns = ["file_id", "line_no"]
    roster = first_per_key(
        exports.rows("imports"), ["run_id", "phone_number", "id"], order_columns
    )
    return (
        roster.select("run_id", *EXPORT_LAYOUTS["imports"].columns, *order_columns),
        exports.files.filter(~is_readable()),
    )


def _headers_for_kind(get_headers: Callable[[ExportLayout], Sequence[str]]) -> Column:
    """Return the selected headers from the layout for a row's ``kind``, or null if unknown."""
    return coalesce(
        *(
            when(col("kind") == kind, split(lit(",".join(get_headers(layout))), ","))
            for kind, layout in EXPORT_LAYOUTS.items()
        )
    )
