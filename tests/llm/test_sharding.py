"""Tests that sharding produces exact shard sizes, preserves all rows and shuffles uniformly."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from reachbook.errors import InputError
from reachbook.llm import queries, sharding
from reachbook.llm.sharding import (
    assign_source_to_cells,
    sample_without_replacement,
    sample_matrix_row,
    shuffle_into_shards,
    write_shards,
)
from reachbook.workspace import materialize
from tests.llm.corpus import get_executed_plan
from tests.support.compare import assert_rows_equal, collect_dicts


def places(num_rows, num_shards):
    return [(i % num_shards, i // num_shards) for i in range(num_rows)]


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    population = np.array([3, 0, 2, 1])
    observed = Counter(
        tuple(sample_without_replacement(population, 2, rng)) for _ in range(6_000)
    )
    weights = {
        (2, 0, 0, 0): 3,
        (1, 0, 1, 0): 6,
        (1, 0, 0, 1): 3,
        (0, 0, 2, 0): 1,
        (0, 0, 1, 1): 2,
    }
    assert observed == pytest.approx(
        {sample: 400 * n for sample, n in weights.items()}, rel=0.12
    )


def test_separately_sampled_matrix_rows_have_exact_marginals_above_one_billion():
    row_sums = np.array([7 * 10**10, 0, 5, 10**9, 3])
    col_sums = np.array([10**9 + 8, 0, 7 * 10**10])
    matrix = np.array(
        [
            sample_matrix_row(row_sums, col_sums, source, seed=4)
            for source in range(len(row_sums))
        ]
    )
    assert matrix.min() >= 0
    assert (matrix.sum(axis=1) == row_sums).all() and (
        matrix.sum(axis=0) == col_sums
    ).all()


def test_all_permutations_of_a_small_table_are_equally_likely():
    source_sizes = np.array([2, 1, 1])
    cell_sizes = np.array([[2, 0], [1, 1]])
    permutations = Counter()
    for seed in range(4_800):
        cells, _, sort_keys = np.hstack(
            [
                assign_source_to_cells(source_sizes, cell_sizes, i, seed)
                for i in range(3)
            ]
        )
        permutations[tuple(np.lexsort([sort_keys, cells]))] += 1
    # A uniform shuffle stays below this chi-square critical value in 99.9% of trials.
    assert (
        len(permutations) == 24
        and sum((n - 200) ** 2 / 200 for n in permutations.values()) < 49.7
    )


def test_user_column_named_metadata_is_preserved(spark):
    df = spark.range(9).selectExpr("id", "'mine' AS _metadata")
    assert_rows_equal(
        shuffle_into_shards(df, 2).drop("shard", "slot"), collect_dicts(df)
    )


def test_edge_case_rows_preserve_all_columns(docs, rows):
    sharded_df = shuffle_into_shards(
        docs.selectExpr("*", "'old' AS shard", "'old' AS slot"), 5
    )
    assert_rows_equal(sharded_df.drop("shard", "slot"), collect_dicts(docs))
    assert_rows_equal(sharded_df.select("shard", "slot"), places(len(rows), 5))


def test_skewed_partitions_are_shuffled_uniformly_in_one_exchange(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(sharding, "SOURCE_ROWS", 700)
    skewed_df = materialize(
        spark.range(0, 20_000, 1, 10).filter("id < 8000 OR id % 10 = 0"), "rows"
    )
    sharded_df = shuffle_into_shards(skewed_df, 3, stored=True)
    assert get_executed_plan(sharded_df).count("Exchange") == 1
    assert_rows_equal(sharded_df.select("shard", "slot"), places(9_200, 3))

    order = np.argsort(
        [row["id"] for row in collect_dicts(sharded_df.orderBy("shard", "slot"))]
    )
    assert abs(np.corrcoef(order, np.arange(len(order)))[0, 1]) < 0.04
    assert np.mean(np.diff(order) > 0) == pytest.approx(0.5, abs=0.02)
    expected = collect_dicts(sharded_df)
    with settings({"spark.sql.files.minPartitionNum": "1"}):
        assert_rows_equal(shuffle_into_shards(skewed_df, 3, stored=True), expected)
    assert (
        shuffle_into_shards(skewed_df, 3, seed=1, stored=True)
        .intersect(sharded_df)
        .count()
        < 10
    )


def test_downstream_filter_does_not_change_shard_assignment(spark):
    sharded_df = shuffle_into_shards(spark.range(0, 100, 1, 3), 4).drop("slot")
    expected = [
        row for row in collect_dicts(sharded_df) if row["id"] > 50 and row["shard"] == 2
    ]
    assert_rows_equal(sharded_df.filter("id > 50 AND shard = 2"), expected)


def test_stored_mode_rejects_filtered_input(spark):
    with pytest.raises(InputError, match="not whole Parquet files"):
        shuffle_into_shards(
            materialize(spark.range(99), "rows").filter("id > 0"), 2, stored=True
        )


def test_output_files_contain_consecutive_slots_in_order(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(0, 500, 1, 6), 2), str(tmp_path / "out")
    )
    files = list(tmp_path.glob("out/shard=*/*.parquet"))
    assert len(files) > 2
    for file in files:
        assert set(np.diff(pq.ParquetFile(file).read()["slot"].to_numpy())) == {1}


def test_shuffled_shards_on_sample_data(spark, sample_dir, sample_texts):
    sharded_df = queries.shuffled_shards(spark, sample_dir)
    assert_rows_equal(sharded_df.select("shard", "slot"), places(len(sample_texts), 24))
    assert_rows_equal(
        sharded_df.drop("shard", "slot"),
        [
            (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
            for doc_id, text in sample_texts.items()
        ],
    )
