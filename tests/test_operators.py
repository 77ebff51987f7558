"""Test the general-purpose operators against naive reference implementations."""

import itertools
import random
import string

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, struct

from reachbook.errors import InputError
from reachbook.operators import joins, walks
from reachbook.operators.components import connected_components
from reachbook.operators.near_pairs import find_near_pairs
from reachbook.operators.running import (
    asof_join,
    position_block,
    with_running_aggregates,
)
from reachbook.operators.sieve import sieve, split_unique_rows
from tests.support.by_hand import edit_distance
from tests.support.compare import assert_rows_equal, collect_dicts, make_df
from tests.support.metrics import steps_run

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(autouse=True)
def shuffled_joins_and_many_partitions(settings):
    with settings(CLUSTER_LIKE_CONF):
        yield


def make_keyed_df(spark, num_rows, seed):
    rng = random.Random(seed)
    keys = ["hot", "hot", "a", "b", "", None]
    values = [None, *range(-9, 30)]
    rows = [
        (row_no, rng.choice(keys), rng.choice(values))
        for row_no in rng.sample(range(-500, 500), num_rows)
    ]
    return make_df(spark, "row_no bigint, key string, value bigint", rows)


def largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(spark, how):
    df = make_keyed_df(spark, 300, seed=1)
    lookup_df = make_df(
        spark, "key string, label int", [("hot", 1), ("hot", 2), (None, 3), ("c", 4)]
    )
    expected_df = df.join(
        lookup_df.toDF("other", "label"), expr("key <=> other"), how
    ).drop("other")
    assert_rows_equal(
        joins.salted_lookup_join(df, lookup_df, ["key"], how, rows_per_slice=7),
        collect_dicts(expected_df),
    )


def test_salted_join_matches_plain_join_for_hot_and_cold_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 5)
    left = make_keyed_df(spark, 90, seed=1)
    right = make_keyed_df(spark, 60, seed=2).toDF("n", "key", "v")
    salted_df = joins.salted_join(left, right, ["key"], rows_per_slice=5)
    assert_rows_equal(salted_df, collect_dicts(joins.lookup_join(left, right, ["key"])))


def test_salting_distributes_hot_key_across_partitions(spark):
    df = spark.range(100_000).selectExpr("id AS row_no", "'hot' AS key")
    lookup_df = make_df(spark, "key string, label int", [("hot", 1)])
    assert (
        largest_partition_fraction(
            joins.salted_lookup_join(df, lookup_df, ["key"], rows_per_slice=500)
        )
        < 0.25
    )
    assert largest_partition_fraction(joins.salted_join(lookup_df, df, ["key"])) < 0.25


def test_salted_join_distributes_large_output_from_small_inputs(spark, settings):
    left = spark.range(0, 1_000, 1, 1).selectExpr(
        "id AS a", "string(id div 1000) AS key"
    )
    with settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1g",
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
        }
    ):
        pairs_df = joins.salted_join(
            left, left.toDF("b", "key"), ["key"], rows_per_slice=50
        )
        assert largest_partition_fraction(pairs_df) < 0.25


@pytest.mark.parametrize("unrelated", [0, 300_000])
def test_salt_cell_size_stays_bounded_as_unrelated_rows_are_added(
    spark, monkeypatch, unrelated
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 5)
    join_sides, original_by_cell = [], joins._by_cell
    monkeypatch.setattr(
        joins,
        "_by_cell",
        lambda df, keys: join_sides.append(df) or original_by_cell(df, keys),
    )
    input_df = spark.range(-2_000, unrelated).selectExpr(
        "id", "greatest(id, -1) AS key"
    )
    joins.salted_join(
        input_df, input_df.toDF("other", "key"), ["key"], rows_per_slice=100
    )
    cell_counts = (
        side.filter("key = -1").groupBy("_down", "_across").count()
        for side in join_sides
    )
    max_left_rows, max_right_rows = (
        side.agg(F.max("count")).first()[0] for side in cell_counts
    )
    assert max_left_rows * max_right_rows < 2 * 100**2


@pytest.mark.parametrize(("down", "across"), [(500, 500), (100, 2_500), (2_500, 100)])
def test_hot_key_shuffle_scales_with_input_rows_not_output_pairs(spark, down, across):
    def count_shuffled_rows(m, n):
        left = spark.range(m).selectExpr("id AS a", "'hot' AS key")
        right = spark.range(n).selectExpr("id AS b", "'hot' AS key")
        pairs_df = joins.salted_join(left, right, ["key"], rows_per_slice=10)
        with steps_run(spark, "Exchange") as shuffles:
            totals = pairs_df.selectExpr("count(*)", "sum(a * b)").first()
        assert totals == (m * n, sum(range(m)) * sum(range(n)))
        assert largest_partition_fraction(pairs_df) < 0.25
        return sum(shuffle.counts["shuffle records written"] for shuffle in shuffles)

    assert count_shuffled_rows(4 * down, 4 * across) < 4.5 * count_shuffled_rows(
        down, across
    )


def test_shrunken_salt_grid_emits_each_pair_once(spark):
    left = make_keyed_df(spark, 200, seed=1)
    right = make_keyed_df(spark, 150, seed=2).toDF("n", "key", "v").drop("n")
    salted_df = joins.salted_join(left, right, ["key"], rows_per_slice=1)
    assert_rows_equal(salted_df, collect_dicts(joins.lookup_join(left, right, ["key"])))


def test_salt_grid_shrinking_is_limited_by_task_capacity(spark):
    hot_keys_df = make_df(
        spark,
        "_key_hash bigint, _down bigint, _across bigint",
        [(1, 3, 5), (2, 40, 1_000), (3, 1, 40_000), (4, 100_000, 300_000)],
    )
    expected = [(1, 3, 5), (2, 4, 100), (3, 1, 4_000), (4, 1_000, 3_000)]
    assert_rows_equal(joins._shrink_salt_grids(hot_keys_df, cells=400), expected)


def test_aqe_splits_skewed_lookup_join_against_aggregate(spark, settings):
    df = spark.range(0, 200_000, 1, 16).selectExpr(
        "id", "string(if(id % 3 = 0, 0, id)) AS key"
    )
    joined_df = joins.lookup_join(df, df.groupBy("key").count(), ["key"])
    totals_df = joined_df.groupBy("key").agg(
        F.sum(col("id") * col("count")).alias("total")
    )
    result_df = totals_df.agg(F.max("total"))
    with settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    ):
        result_df.collect()
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("words", "most_others"), [(1, 5_000), (64, 1_000), (1 << 20, 0)]
)
def test_bloom_filter_has_no_false_negatives_and_keeps_key_groups_intact(
    spark, monkeypatch, words, most_others
):
    monkeypatch.setattr("reachbook.operators.sieve.FILTER_WORDS", words)
    df = spark.range(10_000).selectExpr("nullif(id div 2, 0) AS key")
    keys_df = spark.range(500).selectExpr("nullif(int(id), 0) AS key")
    matched_counts = dict(sieve(df, keys_df).groupBy("key").count().collect())
    assert set(matched_counts) >= {None, *range(1, 500)} and set(
        matched_counts.values()
    ) == {2}
    assert len(matched_counts) <= 500 + most_others
    assert sieve(df, keys_df, "anti").count() == 10_000 - 2 * len(matched_counts)


@pytest.mark.parametrize(("words", "least_lone"), [(1, 0), (1 << 20, 1_000)])
def test_duplicate_keys_are_never_classified_as_unique(
    spark, monkeypatch, words, least_lone
):
    monkeypatch.setattr("reachbook.operators.sieve.FILTER_WORDS", words)
    unique_rows = [("a", number) for number in range(1_000)]
    duplicate_rows = [
        (None, None),
        ("b", None),
        *(("b", number) for number in range(20)),
    ] * 2
    df = make_df(spark, "letter string, number int", unique_rows + duplicate_rows)
    unique_df, remaining_df = split_unique_rows(df, df.columns)
    assert_rows_equal(unique_df.union(remaining_df), unique_rows + duplicate_rows)
    assert (
        set(unique_df.collect()) <= set(unique_rows) and unique_df.count() >= least_lone
    )


def test_join_with_suffixes_renames_shared_columns_and_validates_keys(spark):
    left = make_df(spark, "k string, shared int, only int", [("a", 1, 2), (None, 3, 4)])
    right = make_df(spark, "k string, shared int", [("a", 5), (None, 6)])
    joined_df = joins.join_with_suffixes(left, right, "k")
    assert collect_dicts(joined_df) == [
        {"k": "a", "shared_x": 1, "only": 2, "shared_y": 5}
    ]
    assert joins.join_with_suffixes(left, right, "k", match_null_keys=True).count() == 2
    with pytest.raises(InputError, match="cannot join"):
        joins.join_with_suffixes(left, right, "k", "shared")


@pytest.mark.parametrize("include_current", [True, False])
@pytest.mark.parametrize("block_bits", [None, 0, 5])
def test_running_aggregates_match_plain_window(spark, block_bits, include_current):
    df = make_keyed_df(spark, 400, seed=3)
    aggregates = {
        "total": (F.sum, col("value")),
        "latest": (F.max, struct("row_no", "value")),
    }
    block = None if block_bits is None else position_block("row_no", block_bits)
    window = Window.partitionBy("key").orderBy("row_no")
    window = window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    expected_df = df.withColumns(
        {name: f(value).over(window) for name, (f, value) in aggregates.items()}
    )
    actual_df = with_running_aggregates(
        df, ["key"], ["row_no"], aggregates, block, include_current
    )
    columns = ["row_no", "total", "latest.value"]
    assert_rows_equal(
        actual_df.select(*columns), collect_dicts(expected_df.select(*columns))
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_finds_the_nearest_event(spark, forward):
    df = make_keyed_df(spark, 300, seed=4)
    events_df = (
        make_keyed_df(spark, 40, seed=5)
        .selectExpr("key", "value", "value AS found")
        .distinct()
    )
    non_null_events = [
        event for event in collect_dicts(events_df) if event["value"] is not None
    ]

    def find_nearest(key, as_of):
        candidates = [
            event["value"]
            for event in non_null_events
            if event["key"] == key and as_of is not None
        ]
        if forward:
            return min((value for value in candidates if value >= as_of), default=None)
        return max((value for value in candidates if value <= as_of), default=None)

    expected = [
        [*row.values(), find_nearest(row["key"], row["value"])]
        for row in collect_dicts(df)
    ]
    assert_rows_equal(
        asof_join(df, events_df, ["key"], "value", ["row_no"], forward), expected
    )


@pytest.mark.parametrize("remainder_edges", [0, 40, 10_000])
def test_connected_components_of_chain_star_and_ring_graphs(spark, remainder_edges):
    nodes = [f"n{number}" for number in random.Random(6).sample(range(1_000), 300)]
    chain = nodes[:200]
    star = nodes[200:290]
    ring = nodes[290:]
    edges = [
        *itertools.pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        *itertools.pairwise(ring + ring),
        ("alone", "alone"),
    ]
    actual_df = connected_components(
        make_df(spark, "a string, b string", edges), remainder_edges
    )
    expected = [
        (node, min(component), len(component))
        for component in (chain, star, ring)
        for node in component
    ]
    assert_rows_equal(actual_df, expected)


def test_find_near_pairs_matches_brute_force(spark):
    rng, alphabet = random.Random(7), "ab🙂"

    def apply_random_edits(text):
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    groups = {}
    for length in (1, 4, 9, *range(46, 52), 80):
        text = "".join(rng.choices(alphabet, k=length))
        groups[f"crowded {length}"] = {apply_random_edits(text) for _ in range(70)}
        groups[f"handful {length}"] = {apply_random_edits(text) for _ in range(6)}
    rows = [(group, text) for group, texts in groups.items() for text in texts]
    expected = [
        (group, a, b, distance)
        for group, texts in groups.items()
        for a, b in itertools.combinations(sorted(texts), 2)
        if (distance := edit_distance(a, b)) <= 2
    ]
    actual_df = find_near_pairs(
        make_df(spark, "team string, text string", rows), "team", "text"
    )
    assert_rows_equal(actual_df, expected)


def test_find_near_pairs_scales_to_long_texts_with_common_prefix_and_suffix(spark):
    rng = random.Random(8)
    infixes = [
        "".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(20_000)
    ]
    near_pairs = [(infix, infix[:3] + "~" + infix[3:-1]) for infix in infixes[:50]]

    def add_affixes(infix):
        return f"the long and very common start {infix} and a common ending"

    rows = [
        ("one", add_affixes(infix))
        for infix in {*infixes, *itertools.chain(*near_pairs)}
    ]
    actual_df = find_near_pairs(
        make_df(spark, "team string, text string", rows), "team", "text"
    )
    assert_rows_equal(
        actual_df,
        [
            ("one", add_affixes(a), add_affixes(b), edit_distance(a, b))
            for a, b in near_pairs
        ],
    )


def test_long_cyclic_walk_converges_in_twelve_iterations(spark, monkeypatch):
    iterations, original_doubled = [], walks._doubled
    monkeypatch.setattr(
        walks,
        "_doubled",
        lambda *args, **kwargs: iterations.append(1)
        or original_doubled(*args, **kwargs),
    )
    transitions_df = make_df(
        spark,
        "source string, target string, share double",
        [
            ("a", "b", 0.99),
            ("b", "a", 0.99),
            ("b", "goal", 0.01),
        ],
    )
    probability_from_b = 0.01 / (1 - 0.99**2)
    probabilities = dict(
        walks.compute_hitting_probabilities(transitions_df, "goal").collect()
    )
    assert probabilities == pytest.approx(
        {"a": 0.99 * probability_from_b, "b": probability_from_b}, rel=1e-12
    )
    assert len(iterations) == 12


@pytest.mark.parametrize("hub_steps", [2, 100])
def test_hitting_probabilities_with_cycles_and_dead_ends(spark, monkeypatch, hub_steps):
    monkeypatch.setattr(walks, "HUB_STEPS", hub_steps)
    transitions_df = make_df(
        spark,
        "source string, target string, share double",
        [
            ("a", "a", 0.5),
            ("a", "b", 0.25),
            ("a", "dead", 0.125),
            ("b", "goal", 0.5),
            ("b", "a", 0.002),
            ("dead", "dead", 0.999),
        ],
    )
    probabilities = dict(
        walks.compute_hitting_probabilities(transitions_df, "goal").collect()
    )
    assert probabilities == {
        "a": pytest.approx(0.25 / 0.999),
        "b": pytest.approx(0.5 / 0.999),
        "dead": 0,
    }
