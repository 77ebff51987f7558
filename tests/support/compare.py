"""Helpers for comparing results as multisets of rows, ignoring row order."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reachbook.workspace import materialize


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    rows = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, arrow_schema), schema)


def collect_dicts(df):
    return df.toArrow().to_pylist()


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def to_multiset(rows):
    """Return a Counter of row tuples, with floats rounded to nine significant digits."""

    def normalize_value(value):
        if isinstance(value, float):
            return float(f"{value:.9g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        tuple(map(normalize_value, row.values() if isinstance(row, dict) else row))
        for row in rows
    )


def assert_rows_equal(df, expected):
    actual = to_multiset(collect_dicts(df))
    expected = to_multiset(expected)
    unexpected = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(df, data_dir, sql):
    expected = run_sql(data_dir, sql)
    actual_types = {field.name: field.type for field in to_arrow_schema(df.schema)}
    assert actual_types == {field.name: field.type for field in expected.schema}
    expected = expected.select(df.columns)
    if expected.num_rows < 50_000:
        assert_rows_equal(df, expected.to_pylist())
    else:
        _assert_large_table_equal(df, expected)


def _assert_large_table_equal(df, expected):
    """Assert exact row equality in DuckDB for results too large to compare in Python."""
    parquet_paths = [
        uri.removeprefix("file://") for uri in materialize(df, "result").inputFiles()
    ]
    with duckdb.connect() as connection:
        connection.read_parquet(parquet_paths).create_view("actual")
        connection.register("expected", expected)
        assert connection.sql("SELECT count(*) FROM actual").fetchall() == [
            (expected.num_rows,)
        ]
        assert not connection.sql(
            "FROM expected EXCEPT ALL FROM actual LIMIT 3"
        ).fetchall()
