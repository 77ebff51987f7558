"""Read any export into named columns, inferring each column's type from all of its cells.

A column gets the first type that applies:

* ``string``, if the file has no data rows;
* ``bigint``, if there are no nulls and every cell is an integer within range;
* ``double``, if every non-null cell is a finite decimal number;
* ``timestamp_ntz``, if every non-null cell is a workbook date cell;
* ``string`` otherwise.

Numbers may have leading or trailing spaces. Columns without a header are dropped, and the first
column is used when headers are duplicated. Pieces must have been opened with ``mark_dates``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    get,
    isnotnull,
    lit,
    ltrim,
    posexplode,
    transform,
    when,
)

from reachbook.errors import InputError
from reachbook.sources.listing import Paths
from reachbook.sources.paths import (
    MAX_COLUMNS,
    WHOLE_FILE_BYTES,
    FolderScan,
    all_headers,
    distinct_names,
    open_paths,
    stack_pieces,
)
from reachbook.sources.pieces import parse_cell_rows, file_metadata, unreadable_files
from reachbook.sources.workbook import DATE_MARKER

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_COLUMN_KEYS = ["file_id", "column_no"]
_INFERRED_TYPE_SQL = """
    CASE WHEN data_rows = 0 THEN 'string'
         WHEN whole_cells = data_rows THEN 'bigint'
         WHEN number_cells = present_cells THEN 'double'
         WHEN time_cells = present_cells THEN 'timestamp_ntz'
         ELSE 'string' END
"""


def read_export(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    order_column: str | None = None,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read one CSV file, or a workbook's first sheet, into named and typed columns.

    A Spark type in ``types`` overrides the inferred type for that header. ``order_column`` names an
    added column that numbers the data rows. An unreadable file raises ``InputError``. A CSV file
    larger than ``whole_file_bytes`` is split across tasks. Headers that collide with each other
    or with ``order_column`` are renamed by ``distinct_names``.
    """
    pieces = open_paths(spark, [path], whole_file_bytes, mark_dates=True, reused=True)
    if unreadable := unreadable_files(pieces).first():
        raise InputError(f"{unreadable.file_name} {unreadable.problem}")
    # Skip scanning the cells when every header has a declared type.
    declared_headers = lit(["", *(types or ())])
    cells = _explode_non_null_cells(
        pieces.filter(array_size(array_except("header", declared_headers)) > 0)
    )
    columns = (
        _infer_column_types(pieces, cells).orderBy("column_no").take(MAX_COLUMNS + 1)
    )
    if len(columns) > MAX_COLUMNS:
        raise InputError(f"{path} has more than {MAX_COLUMNS} columns")
    inferred_types = {column.column_name: column.data_type for column in columns}
    if missing_columns := sorted(set(types or ()) - set(inferred_types)):
        raise InputError(f"{path} lacks the column(s) {', '.join(missing_columns)}")
    extra_columns = [order_column] if order_column else []
    names = distinct_names(inferred_types, extra_columns)
    resolved_types = {**inferred_types, **(types or {})}
    typed_columns = (
        _strip_date_marker(get("cells", column.column_no - 1))
        .cast(data_type)
        .alias(name)
        for column, name, data_type in zip(columns, names, resolved_types.values())
    )
    return parse_cell_rows(pieces).select(
        *map(col("line_no").alias, extra_columns), *typed_columns
    )


def read_typed_exports(
    spark: SparkSession,
    paths: Paths,
    types: Mapping[str, str] | None = None,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> FolderScan:
    """Read files like ``paths.stack_readable``, inferring the type of any column not in ``types``.

    Types are inferred across all files. A column missing from one file is null for that file's rows,
    so integers in the others become ``double``. Declare long keys as ``string`` to avoid losing digits.
    """
    pieces = open_paths(spark, paths, whole_file_bytes, mark_dates=True, reused=True)
    pieces = pieces.withColumn("header", transform("header", _strip_date_marker))
    headers, resolved_types = list(filter(None, all_headers(pieces))), dict(types or {})
    if set(headers) - set(resolved_types):
        resolved_types = _infer_common_types(pieces) | resolved_types
    return stack_pieces(
        pieces,
        {header: resolved_types[header] for header in headers},
        _strip_date_marker,
    )


def profile_columns(pieces: DataFrame) -> DataFrame:
    """Return the type, non-null and distinct counts, and min/max of each column in each readable file."""
    value_counts = (
        _explode_non_null_cells(pieces)
        .groupBy(*_COLUMN_KEYS, "text", "is_date")
        .count()
    )
    # Different strings can parse to the same number, so count distinct values per candidate type.
    distinct_exprs = [
        f"count(DISTINCT {column}) AS {column}s"
        for column in ("text", "whole", "number")
    ]
    min_max_exprs = [
        f"{agg}({column}) AS {agg}_{column}"
        for column in ("number", "time")
        for agg in ("min", "max")
    ]
    is_numeric = "data_type IN ('bigint', 'double')"
    is_timestamp = "data_type = 'timestamp_ntz'"
    return _infer_column_types(
        pieces, value_counts, *map(F.expr, distinct_exprs + min_max_exprs)
    ).selectExpr(
        "file_id",
        "column_name",
        "column_no",
        "data_type",
        "present_cells",
        "zeroifnull(decode(data_type, 'bigint', wholes, 'double', numbers, texts)) distinct_values",
        *(
            f"if({is_numeric}, {bound}, NULL) AS {bound}"
            for bound in ("min_number", "max_number")
        ),
        *(
            f"if({is_timestamp}, {bound}, NULL) AS {bound}"
            for bound in ("min_time", "max_time")
        ),
    )


def _infer_common_types(pieces: DataFrame) -> dict[str, str]:
    """Infer each header's type across all files. Cells are pre-aggregated, so only counts are shuffled."""
    (data_rows,) = file_metadata(pieces).agg(F.sum("data_rows")).first()
    column_stats = _infer_column_types(pieces, _explode_non_null_cells(pieces))
    sum_exprs = (
        F.sum(name).alias(name)
        for name in column_stats.columns
        if name.endswith("_cells")
    )
    totals = (
        column_stats.groupBy("column_name")
        .agg(*sum_exprs)
        .withColumn("data_rows", lit(data_rows))
    )
    return dict(totals.select("column_name", F.expr(_INFERRED_TYPE_SQL)).collect())


def _explode_non_null_cells(pieces: DataFrame) -> DataFrame:
    """Return one row per non-null cell, with a ``count`` of 1."""
    cells = parse_cell_rows(pieces).select(
        "file_id", "format", posexplode("cells").alias("at", "cell")
    )
    text = _strip_date_marker(col("cell"))
    return cells.filter("cell IS NOT NULL").select(
        "file_id",
        F.expr("at + 1 AS column_no"),
        text.alias("text"),
        (text != col("cell")).alias("is_date"),
        lit(1).alias("count"),
    )


def _infer_column_types(
    pieces: DataFrame, cells: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    text = col("text")
    number = when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double") + 0.0)
    cells = cells.withColumns(
        {
            "present": text,
            "whole": when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint")),
            "number": when(F.abs(number) < float("inf"), number),
            "time": when(col("is_date"), text.try_cast("timestamp_ntz")),
        }
    )
    count_exprs = {
        f"{column}_cells": F.sum(when(isnotnull(column), col("count")))
        for column in ("present", "whole", "number", "time")
    }
    aggregates = [expr.alias(name) for name, expr in count_exprs.items()]
    column_stats = cells.groupBy(*_COLUMN_KEYS).agg(*aggregates, *extra_aggregates)
    exploded_headers = posexplode(transform("header", _strip_date_marker)).alias(
        "at", "column_name"
    )
    return (
        file_metadata(pieces)
        .select("file_id", "data_rows", exploded_headers)
        .filter("column_name != ''")
        .groupBy("file_id", "data_rows", "column_name")
        .agg(F.expr("min(at) + 1 AS column_no"))
        .join(column_stats, _COLUMN_KEYS, "left")
        .fillna(0, list(count_exprs))
        .withColumn("data_type", F.expr(_INFERRED_TYPE_SQL))
    )


def _strip_date_marker(cell: Column) -> Column:
    return when(col("format") == "xlsx", ltrim(cell, lit(DATE_MARKER))).otherwise(cell)
