"""Helpers for column validation, null handling and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from reachbook.errors import InputError
from reachbook.schemas import NOT_AVAILABLE


def require_columns(
    df: DataFrame, columns: Iterable[str], input_name: str
) -> DataFrame:
    """Return ``df``, or raise ``InputError`` naming the input and its missing columns."""
    present = set(df.columns)
    if missing := [column for column in columns if column not in present]:
        raise InputError(f"{input_name} lacks the column(s) {', '.join(missing)}")
    return df


def ensure_column(df: DataFrame, column: str, data_type: str) -> DataFrame:
    """Add an optional column as nulls if ``df`` does not have it."""
    return (
        df if column in df.columns else df.withColumn(column, lit(None).cast(data_type))
    )


def fill_missing(
    df: DataFrame, columns: Iterable[str], fill_value: str = NOT_AVAILABLE
) -> DataFrame:
    """Cast columns to string and fill their nulls. ``fillna`` would skip numeric columns."""
    return df.withColumns(
        {
            column: coalesce(col(column).cast("string"), lit(fill_value))
            for column in columns
        }
    )


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    if not dfs:
        raise InputError("there is nothing to stack")
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
