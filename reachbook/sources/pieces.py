"""Split export files into chunks, the intermediate format shared by all file readers.

A chunk holds consecutive records from one file, together with that file's header. Chunks are small
and independent, so many tasks can parse one large file in parallel. Columns:

* the caller's file identifier columns, including ``file_id`` and ``file_name``;
* ``format``: csv, xlsx or null, based only on the file extension;
* ``found``: whether the file had any content to read;
* ``header`` and ``data_rows``: the file's first row and data row count, null if it is unreadable;
* ``text`` and ``first_line``: the chunk's text and the number of its first data row. Every file,
  readable or not, has a chunk with ``first_line`` 0, which contains no data rows.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    expr,
    format_string,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    transform,
    try_element_at,
    try_validate_utf8,
    when,
)

from reachbook.functions.cells import null_if_missing
from reachbook.schemas import MISSING_TOKENS
from reachbook.sources.csv_text import (
    parse_header,
    split_cells,
    split_into_chunks,
    split_records,
    strip_byte_order_mark,
)
from reachbook.sources.workbook import workbook_to_csv

RECORDS_PER_CHUNK = 2_000


def file_format(file_name: str) -> Column:
    """Return csv or xlsx from the case-insensitive file extension, or null for any other."""
    name = col(file_name)
    return when(name.rlike(r"(?i)\.csv\z"), "csv").when(
        name.rlike(r"(?i)\.xlsx\z"), "xlsx"
    )


def read_file_chunks(
    files_df: DataFrame,
    mark_dates: bool = False,
    repartition_files: bool = True,
    repartition_chunks: bool = True,
) -> DataFrame:
    """Split files, given as rows of ``file_id``, ``file_name`` and binary ``content``, into chunks.

    With ``mark_dates``, workbook date cells are prefixed with ``DATE_MARKER``. Decoding costs far
    more than shuffling the bytes, so ``repartition_files`` distributes files evenly first; disable
    it if a file scan has already done so. Without ``repartition_chunks``, a file's chunks stay in
    the task that decoded it.
    """
    id_columns = [column for column in files_df.columns if column != "content"]
    content = col("content")
    chunk_texts = col("texts")
    csv_text = when(col("format") == "csv", try_validate_utf8(content.cast("string")))
    workbook_text = workbook_to_csv(when(col("format") == "xlsx", content), mark_dates)
    split_text = split_into_chunks(
        strip_byte_order_mark(col("text")), RECORDS_PER_CHUNK
    )
    decoded_df = (
        (files_df.repartition("file_id") if repartition_files else files_df)
        .withColumns({"format": file_format("file_name"), "found": isnotnull(content)})
        .withColumn("text", coalesce(csv_text, workbook_text))
        # The generator blocks predicate pushdown, so later filters cannot decode a file twice.
        .select(
            *id_columns, "format", "found", explode(array(split_text)).alias("texts")
        )
    )
    last_chunk = try_element_at(chunk_texts, lit(-1))
    is_readable = last_chunk != ""
    full_chunk_count = array_size(chunk_texts).cast("bigint") - 2
    data_row_count = full_chunk_count * RECORDS_PER_CHUNK + array_size(
        split_records(last_chunk)
    )
    chunks_df = (
        decoded_df.withColumns(
            {
                "header": when(is_readable, get(chunk_texts, 0)),
                "data_rows": when(is_readable, greatest(data_row_count, lit(0))),
            }
        )
        .select(
            "*",
            posexplode_outer(when(is_readable, chunk_texts)).alias("piece_no", "text"),
        )
        .drop("texts")
    )
    first_line = expr(f"greatest((piece_no - 1L) * {RECORDS_PER_CHUNK} + 1, 0)")
    return (
        (
            chunks_df.repartition("file_id", "piece_no")
            if repartition_chunks
            else chunks_df
        )
        .withColumns({"first_line": first_line, "header": parse_header("header")})
        .drop("piece_no")
    )


def file_metadata(chunks_df: DataFrame) -> DataFrame:
    """Return one metadata row per file, including unreadable files."""
    return chunks_df.filter("first_line = 0").drop("first_line", "text")


def read_error_message() -> Column:
    """Return the read error for a chunk's file, worded to follow its name, or null if readable."""
    return (
        when(isnull("format"), "is neither a .csv nor an .xlsx file")
        .when(~col("found"), "was not found")
        .when(isnull("header"), format_string("is not a readable .%s file", "format"))
    )


def unreadable_files(chunks_df: DataFrame) -> DataFrame:
    """Return one row per unreadable file, with the error message in ``problem``."""
    return (
        file_metadata(chunks_df)
        .withColumn("problem", read_error_message())
        .filter("problem IS NOT NULL")
    )


def parse_cell_rows(
    chunks_df: DataFrame, missing: tuple[str, ...] = MISSING_TOKENS
) -> DataFrame:
    """Parse data rows into ``line_no`` and ``cells``, padded or truncated to the header length."""
    return _explode_records(chunks_df.filter("first_line > 0"), missing).withColumn(
        "cells",
        expr(
            "concat(slice(cells, 1, size(header)), "
            "array_repeat(string(NULL), size(header) - size(cells)))"
        ),
    )


def parse_named_rows(
    chunks_df: DataFrame,
    columns: Mapping[str, str],
    missing: tuple[str, ...] = MISSING_TOKENS,
    with_files: bool = False,
) -> DataFrame:
    """Parse data rows into ``line_no`` and a string column for each ``{column: header}`` entry.

    A duplicate header resolves to its first occurrence, and a missing header yields nulls.
    ``with_files`` adds one row per file, with a null ``line_no``.
    """
    if not with_files:
        chunks_df = chunks_df.filter("first_line > 0")
    indexed_df = chunks_df.withColumn(
        "_places",
        transform(
            lit(list(columns.values())),
            lambda header: array_position("header", header).cast("int") - 1,
        ),
    )
    cells = {
        column: expr(f"get(cells, _places[{i}])") for i, column in enumerate(columns)
    }
    return (
        _explode_records(indexed_df, missing)
        .withColumns(cells)
        .drop("cells", "_places", "header")
    )


def _explode_records(chunks_df: DataFrame, missing: tuple[str, ...]) -> DataFrame:
    def parse_cells(record: Column) -> Column:
        return transform(
            split_cells(record), lambda cell: null_if_missing(cell, missing)
        )

    records = when(col("first_line") > 0, split_records("text"))
    return (
        chunks_df.select(
            "*", posexplode_outer(transform(records, parse_cells)).alias("_at", "cells")
        )
        .withColumn("line_no", expr("first_line + _at"))
        .drop("first_line", "text", "_at")
    )
