"""Resolve an ordered list of file paths, which may be an arbitrarily large table.

The paths stay in Spark. They are reduced to a few glob patterns, roughly one per folder, which
Spark expands as in any other scan. The list is then joined to the files found. Files are therefore
not looked up individually, and a missing file is simply an unmatched row in the join.
"""

import os
import re
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_distinct,
    isnotnull,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    sha2,
    substring_index,
    when,
)

from reachbook.concurrency import map_concurrently
from reachbook.errors import InputError
from reachbook.filesystem import Location, escape_glob_path
from reachbook.operators.columns import require_columns
from reachbook.sources.hidden import copy_into_view, is_hidden
from reachbook.sources.pieces import file_format
from reachbook.workspace import materialize

# Beyond this many folders, globs start at an ancestor folder and use wildcards for the subfolders.
MAX_PATTERNS = 1_000

Paths = Sequence[str] | DataFrame

_EXTENSION_GLOB = ".{[cC][sS][vV],[xX][lL][sS][xX]}"


class FileListing(NamedTuple):
    """Each listed file's ``file_id``, original ``file_name``, and ``path`` as reported by a scan.

    ``patterns`` match every listed file that exists, and possibly others. A file in an unsupported
    format has a null path.
    """

    files: DataFrame
    patterns: list[str]


def resolve_paths(spark: SparkSession, paths: Paths) -> FileListing:
    """Resolve a sequence of paths, numbered from 1, or a DataFrame of ``position`` and ``path``."""
    paths_df = (
        _validate_paths(paths)
        if isinstance(paths, DataFrame)
        else _enumerate_paths(spark, paths)
    )
    supported_path = when(isnotnull(file_format("file_name")), col("file_name"))
    paths_df = _with_visible_copies(paths_df.withColumn("path", supported_path))
    paths_df, groups = _group_by_folder(paths_df)
    folders = {group.folder: Location(spark, group.folder or ".") for group in groups}
    patterns = map_concurrently(
        spark, lambda group: _build_glob(folders[group.folder], group), groups
    )
    full_paths = {
        raw_path: folder.full_path().rstrip("/") for raw_path, folder in folders.items()
    }
    files_df = paths_df.join(
        _mapping_to_df(spark, full_paths, "folder", "full"), "folder", "left"
    )
    files_df = files_df.selectExpr(
        "file_id", "file_name", "full || '/' || below AS path"
    )
    # Materialize so Spark knows the list's size and broadcasts it instead of shuffling file content.
    return FileListing(
        materialize(files_df, "located-files"), sorted(set(patterns) - {None})
    )


def _enumerate_paths(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    if not paths:
        raise InputError("no files are listed")
    return spark.createDataFrame(
        pa.table(
            {
                "file_id": range(1, len(paths) + 1),
                "file_name": pa.array(paths, pa.string()),
            }
        )
    )


def _validate_paths(paths_df: DataFrame) -> DataFrame:
    require_columns(paths_df, ["position", "path"], "the list of files")
    files_df = paths_df.selectExpr(
        "bigint(position) AS file_id", "coalesce(path, '') AS file_name"
    )
    files_df = materialize(files_df, "file-list")
    file_count, position_count = files_df.agg(
        F.count("*"), count_distinct("file_id")
    ).first()
    if not file_count:
        raise InputError("no files are listed")
    if position_count < file_count:
        raise InputError("each listed file needs a position of its own")
    return files_df


def _with_visible_copies(paths_df: DataFrame) -> DataFrame:
    path = col("path")
    hidden_df = paths_df.filter(is_hidden(path))
    if hidden_df.isEmpty():
        return paths_df
    copy_name = concat_ws(".", sha2(path, 256), substring_index(path, ".", -1))
    copy_path = concat(lit(f"{copy_into_view(hidden_df, copy_name)}/"), copy_name)
    return paths_df.withColumn("path", when(is_hidden(path), copy_path).otherwise(path))


def _group_by_folder(paths_df: DataFrame) -> tuple[DataFrame, list[Row]]:
    """Split paths into ``folder`` and the suffix ``below``, moving up until few folders remain."""
    for levels in count():
        suffix = _path_suffix(levels)
        folder = left("path", length("path") - length(suffix))
        split_df = paths_df.withColumns({"folder": folder, "below": suffix})
        depth = regexp_count("below", lit("/")).alias("depth")
        groups = split_df.filter("path IS NOT NULL").groupBy("folder", depth)
        groups = groups.agg(F.min("below").alias("first"), F.max("below").alias("last"))
        if len(group_rows := groups.take(MAX_PATTERNS + 1)) <= MAX_PATTERNS:
            return split_df, group_rows
        if groups.filter(col("depth") == levels).isEmpty():
            return split_df, groups.collect()


def _path_suffix(max_depth: int) -> Column:
    """Extract the file name and up to ``max_depth`` parents, never a scheme, host or ``..``."""
    folder_pattern = r"(?!\.\.?/)[^/:]+/"
    return regexp_extract(
        "path", rf"(?<=\A|/)(?<!://)(?:{folder_pattern}){{0,{max_depth}}}[^/]*\z", 0
    )


def _build_glob(folder: Location, group: Row) -> str | None:
    """Build a glob for a group of file names, as selective as their common prefix allows."""
    if group.first == group.last:
        return folder.scan_path(escape_glob_path(group.first))
    prefix = re.match("[^./]*", os.path.commonprefix([group.first, group.last]))[0]
    return folder.scan_path(
        f"{escape_glob_path(prefix)}*{'/*' * group.depth}{_EXTENSION_GLOB}"
    )


def _mapping_to_df(
    spark: SparkSession, mapping: dict[str, str], *columns: str
) -> DataFrame:
    arrays = [
        pa.array(list(strings), pa.string()) for strings in (mapping, mapping.values())
    ]
    return spark.createDataFrame(pa.table(arrays, list(columns)))
