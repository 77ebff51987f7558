"""Tests for SimHash connected components against a brute-force fingerprint comparison."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from reachbook.llm import pigeonhole, queries, simhash
from reachbook.llm.pigeonhole import allocate_thresholds, group_bits, parts_for
from reachbook.llm.simhash import (
    fingerprints,
    fit_partitioning,
    hamming_edges,
    simhash_components,
)
from reachbook.llm.stars import contract_to_stars
from tests.llm.corpus import make_documents, generate_words
from tests.support.compare import assert_rows_equal, collect_dicts, make_df


def fingerprint_by_hand(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_reachable_indices(values, max_distance=4):
    """For each value, return the indices in its connected component by Hamming distance."""
    values = np.array([value % 2**64 for value in values], np.uint64)
    adjacency, labels = np.bitwise_count(
        values[:, None] ^ values
    ) <= max_distance, np.arange(len(values))
    while (
        labels
        != (
            new_labels := np.where(adjacency, labels, len(values)).min(1, initial=2**62)
        )
    ).any():
        labels = new_labels
    return [np.flatnonzero(labels == label) for label in labels]


def reference_components(rows):
    values = [fingerprint_by_hand(text) for _, text in rows]
    for (doc_id, _), value, indices in zip(
        rows, values, find_reachable_indices(values)
    ):
        ids = (rows[index][0] for index in indices)
        yield doc_id, f"{value:016x}", min(
            (i for i in ids if i is not None), default=None
        )


def generate_clustered_fingerprints():
    """Generate a large cluster varying in 22 bits, chains with 3-6 bit steps and singletons."""
    rng = np.random.default_rng(1)

    def sample_bit_mask(bits, count):
        return np.bitwise_or.reduce(1 << rng.choice(bits, count, replace=False))

    values = rng.integers(-(2**63), 2**63, 200).tolist()
    values += [
        values[0] ^ sample_bit_mask(range(0, 64, 3), rng.integers(1, 12))
        for _ in range(700)
    ]
    for value in values[1:100]:
        values += [
            value := value ^ sample_bit_mask(64, rng.integers(3, 7)) for _ in range(6)
        ]
    return sorted({0, -1, -(2**63), *map(int, values)})


def make_fingerprint_df(spark, values):
    return make_df(spark, "fingerprint long", zip(values))


def test_fingerprints_match_reference_on_short_and_edge_case_texts():
    texts = [
        "",
        "\t",
        "A",
        "a b",
        "a b c",
        "a\vb\fc\r\nd",
        "a b c d e",
        "",
        "É é  x y z z z z z",
    ]
    actual = fingerprints(pa.array(texts), 4).view(np.uint64)
    assert actual.tolist() == list(map(fingerprint_by_hand, texts))


@pytest.mark.parametrize(("parts", "distance"), [(5, 4), (3, 4), (2, 5), (1, 1)])
def test_components_are_exact_for_any_bit_partition_count(
    spark, monkeypatch, parts, distance
):
    monkeypatch.setattr(simhash, "parts_for", lambda *args: parts)
    monkeypatch.setattr(simhash, "TILE_SIDE", 16)
    monkeypatch.setattr(pigeonhole, "PROBE_COST", 1)
    values = generate_clustered_fingerprints()
    roots = [values[indices[0]] for indices in find_reachable_indices(values, distance)]
    stars_df = contract_to_stars(
        hamming_edges(make_fingerprint_df(spark, values), distance)
    )
    assert_rows_equal(
        stars_df, [edge for edge in zip(values, roots) if edge[0] != edge[1]]
    )


def test_allocate_thresholds_picks_lowest_cost_valid_allocation():
    costs = np.random.default_rng(2).random((50, 4, 6)).cumsum(axis=2)
    allocations = [
        alloc for alloc in itertools.product(range(6), repeat=4) if sum(alloc) == 5
    ]
    expected = [
        min(allocations, key=lambda alloc: row[range(4), alloc].sum()) for row in costs
    ]
    assert (allocate_thresholds(costs) + 1 == expected).all()


def test_skewed_fingerprints_skip_the_partition_of_shared_bits(spark):
    rng = np.random.default_rng(3)
    shared_bits = np.arange(0, 64, 5)
    values = rng.integers(-(2**63), 2**63, 15_000)
    values[:5_000] |= np.bitwise_or.reduce(1 << shared_bits)
    partitioning = fit_partitioning(make_fingerprint_df(spark, values.tolist()), 4)
    assert sorted(partitioning.parts[0]) == shared_bits.tolist()
    skewed, uniform = partitioning.thresholds(values[[0, -1]])
    assert skewed[0] == -1 and sorted(skewed) == [-1, 0, 0, 0, 1] and not uniform.any()
    distances = np.bitwise_count(
        ((values ^ values[0]) & partitioning.masks[1]).view(np.uint64)
    )
    exact_counts = [(distances <= threshold).sum() for threshold in range(5)]
    assert partitioning.candidates(values[:1])[0, 1] == pytest.approx(exact_counts)


def test_bit_partitions_widen_with_corpus_size_and_cover_all_bits():
    assert [parts_for(10**power, 4) for power in (0, 5, 9, 12)] == [5, 5, 3, 2]
    assert sorted(np.concatenate(group_bits(np.zeros((64, 64)), 3))) == list(range(64))


def test_edge_case_components_match_reference(docs, rows):
    hex_expr = "lpad(lower(hex(fingerprint)), 16, '0')"
    components_df = simhash_components(docs).selectExpr(
        "doc_id", hex_expr, "component_id"
    )
    assert_rows_equal(components_df, reference_components(rows))


def test_sample_data_components_match_reference(spark, sample_dir, sample_texts):
    expected = reference_components(list(sample_texts.items()))
    assert_rows_equal(queries.simhash_duplicates(spark, sample_dir), expected)


def get_component_representatives(rows):
    groups = find_reachable_indices([fingerprint_by_hand(row["text"]) for row in rows])
    components = (
        [rows[index] for index in indices] for indices in set(map(tuple, groups))
    )
    return [
        min(members, key=lambda row: (row["doc_id"] is None, row["doc_id"]))
        for members in components
    ]


def test_deduplicating_edge_case_rows_keeps_one_full_row_per_component(docs):
    deduplicated_df = simhash.drop_simhash_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df, get_component_representatives(collect_dicts(docs))
    )


def test_drops_near_duplicates_and_keeps_unrelated_texts_with_same_id(spark):
    first, second = (" ".join(generate_words(seed, 3_000)) for seed in range(2))
    rows = [
        (None, first),
        (9, f"{first} more"),
        (4, f"also {first}"),
        (4, second),
        (5, second),
    ]
    deduplicated_df = simhash.drop_simhash_duplicates(make_documents(spark, rows))
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), rows[2:4])
