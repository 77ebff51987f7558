"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
import pytest

from reachbook.errors import InputError
from reachbook.llm import cores, jaccard_join, queries, shingles, tiles
from reachbook.llm.crowds import split_large_groups
from reachbook.llm.forest import (
    DEPTH,
    LSHForest,
    depth_for_recall,
    find_candidate_groups,
    recall_at,
    trie_paths,
)
from reachbook.llm.jaccard_join import JaccardJoin
from reachbook.llm.stars import contract_to_stars
from tests.llm.corpus import make_documents, make_numbered_documents, generate_words
from tests.support.by_hand import group_rows
from tests.support.compare import assert_rows_equal, collect_dicts, make_df
from tests.support.metrics import steps_run


def shingle_set(text):
    words = (text or "").lower().split()
    return frozenset(
        hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))
    )


def compute_similar_pairs(texts):
    """Map each pair of keys to its texts' Jaccard similarity, omitting pairs below 0.8."""
    sets = {key: shingle_set(text) for key, text in sorted(texts.items())}
    return {
        (a, b): similarity
        for (a, left), (b, right) in itertools.combinations(sets.items(), 2)
        if 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right))
        and not left.isdisjoint(right)
        and (similarity := len(left & right) / len(left | right)) >= 0.8
    }


def reference_clusters(texts):
    edges = compute_similar_pairs(texts)
    labels = {key: key for key in texts}
    while unmerged := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged:
            labels[a] = labels[b] = min(labels[a], labels[b])
    endpoints = list(itertools.chain(*edges))
    return [(key, labels[key], endpoints.count(key)) for key in texts]


def generate_similar_texts():
    """Generate near-duplicates, a chain, duplicates, a pair at the threshold and shared passages."""
    rng = random.Random(1)
    base = generate_words(1, 100)
    chain = generate_words(2, 400)
    boundary = generate_words(3, 104)
    near_duplicates = [
        [word if rng.random() > 0.012 else f"{word}{n}" for word in base]
        for n in range(150)
    ]
    word_lists = [
        *near_duplicates,
        *(chain[start : start + 100] for start in range(0, 300, 8)),
        boundary,
        boundary[:84],
        boundary[21:],
        [word.upper() for word in boundary],
        boundary,
        *(base[:60] + generate_words(100 + n, 25) for n in range(40)),
    ]
    texts = [" ".join(words) for words in word_lists]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_pairs_and_clusters_are_exact_when_groups_are_tiled(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_SETS", 30)
    texts = generate_similar_texts()
    expected = reference_clusters(texts)
    first_id_by_set = {shingle_set(text): key for key, text in reversed(texts.items())}
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        join = JaccardJoin(make_numbered_documents(spark, texts.values()))
        assert_rows_equal(
            join.classes(),
            [(*row, first_id_by_set[shingle_set(texts[row[0]])]) for row in expected],
        )
        expected_pairs = compute_similar_pairs(
            {key: texts[key] for key in first_id_by_set.values()}
        )
        assert 0.8 in expected_pairs.values()
        assert_rows_equal(
            join.deduplicated().select("doc_id"), {(row[1],) for row in expected}
        )
        monkeypatch.setattr(tiles, "CROWD_BLOCKS", 2)
        assert_rows_equal(
            join.pairs(),
            [(*pair, similarity) for pair, similarity in expected_pairs.items()],
        )


def test_tight_near_duplicate_cluster_skips_tile_verification(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_SETS", 20)
    assignment_counts = []

    def spy_verify_tiles(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return tiles.verify_tiles(assignments_df, *args)

    monkeypatch.setattr(jaccard_join, "verify_tiles", spy_verify_tiles)
    base = generate_words("family", 300)
    near_duplicates = [
        " ".join([*base[:n], f"edit{n}", *base[n + 1 :]]) for n in range(300)
    ]
    join = JaccardJoin(
        make_numbered_documents(spark, [*near_duplicates, near_duplicates[5]])
    )
    assert_rows_equal(join.classes().drop("copy_of"), [(n, 0, 300) for n in range(301)])
    assert_rows_equal(join.deduplicated().select("doc_id"), [(0,)])
    assert assignment_counts == [0, 0]


@pytest.mark.parametrize("changed", [2, 3])
def test_loose_cluster_shuffles_no_more_records_than_plain_tiling(
    spark, monkeypatch, changed
):
    monkeypatch.setattr(tiles, "BLOCK_SETS", 100)
    rng = random.Random(6)
    base = generate_words("loose", 150)
    texts = {}
    for n in range(600):
        edit_positions = rng.sample(range(150), changed)
        texts[n] = " ".join(
            f"{word}{n}" if i in edit_positions else word for i, word in enumerate(base)
        )
    join = JaccardJoin(make_numbered_documents(spark, texts.values()))
    expected = reference_clusters(texts)
    with steps_run(spark, "Exchange") as steps:
        assert_rows_equal(join.classes().drop("copy_of"), expected)
        assert_rows_equal(
            join.deduplicated().select("doc_id"), {(row[1],) for row in expected}
        )
    shuffle_counts = [
        s.counts["shuffle records written"]
        for s in steps
        if "low_block" in s.description
    ]
    assert shuffle_counts and max(shuffle_counts) <= 600 * 6


def test_clusters_are_exact_when_a_large_group_has_a_core(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_SETS", 20)
    monkeypatch.setattr(tiles, "CROWD_BLOCKS", 2)
    texts = generate_similar_texts()
    clusters_df = JaccardJoin(make_numbered_documents(spark, texts.values())).classes()
    assert_rows_equal(clusters_df.drop("copy_of"), reference_clusters(texts))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_all_core_pairs_meet_similarity_threshold(threshold):
    rng = np.random.default_rng(5)
    sets = [
        np.union1d(rng.permutation(100)[removed:], 1_000 * n + np.arange(added)).astype(
            np.uint64
        )
        for n, (removed, added) in enumerate(
            itertools.product(range(0, 30, 2), repeat=2), 1
        )
    ]
    core = list(
        map(set, itertools.compress(sets, cores.all_similar(sets[:7], sets, threshold)))
    )
    assert 1 < len(core) < len(sets)
    assert (
        min(len(a & b) / len(a | b) for a, b in itertools.combinations(core, 2))
        >= threshold
    )


def test_connected_core_includes_only_sets_reachable_from_first_anchor():
    first_anchor, distant_anchor, *sets = (
        np.arange(n, n + 100, dtype=np.uint64) for n in (0, 500, 20, 10, 505, 60)
    )
    assert cores.all_connected([first_anchor, distant_anchor], sets, 0.8).tolist() == [
        True,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("rule", [cores.all_similar, cores.all_connected])
def test_anchor_only_block_returns_empty_mask(rule):
    assert not len(rule([np.arange(9, dtype=np.uint64)], [], 0.8))


def test_large_group_sharing_only_a_passage_is_split(spark):
    texts = [generate_words("passage", 60) + generate_words(n, 44) for n in range(200)]
    texts.append(texts[0][:84])
    rows = [(n, 0, " ".join(words)) for n, words in enumerate(texts)]
    split_df = split_large_groups(
        make_df(spark, "n int, leader bigint, text string", rows), 0.8, 5
    )
    subgroups = group_rows(collect_dicts(split_df), "part").values()
    assert [{row["n"] for row in group} for group in subgroups if len(group) > 1] == [
        {0, 200}
    ]


def test_sample_data_clusters_match_reference(spark, sample_dir, sample_texts):
    assert_rows_equal(
        queries.near_duplicate_classes(spark, sample_dir),
        reference_clusters(sample_texts),
    )


def test_edge_case_rows_are_clustered_with_their_duplicates(docs, rows):
    def get_expected_row(doc_id, text):
        ids = [i for i, other in rows if (other or "").split() == (text or "").split()]
        min_id = min((i for i in ids if i is not None), default=None)
        return doc_id, min_id, len(ids) - 1, min_id

    join = JaccardJoin(docs)
    assert_rows_equal(join.classes(), [get_expected_row(*row) for row in rows])
    rows_by_key = {(row["doc_id"], row["text"]): row for row in collect_dicts(docs)}
    representatives = [
        row
        for key, row in rows_by_key.items()
        if get_expected_row(*key)[1] == row["doc_id"]
    ]
    assert_rows_equal(join.deduplicated(), representatives)


def test_custom_threshold_and_shingle_size(spark):
    docs = make_documents(spark, [(1, "a b c d"), (None, "d c b e"), (3, "a x y z")])
    assert_rows_equal(
        JaccardJoin(docs, threshold=0.6, words_per_shingle=1).pairs(), [(1, None, 0.6)]
    )


def test_prefix_collision_rate_matches_recall_model():
    rng = np.random.default_rng(2)
    forest = LSHForest()
    depth = 7
    hashes = rng.integers(1 << 64, size=(2_000, 100), dtype=np.uint64)
    left = trie_paths(hashes[:, :90], forest)
    right = trie_paths(hashes[:, 10:], forest)
    matches = (left ^ right) >> 8 * (DEPTH - depth) == 0
    assert matches.mean() == pytest.approx(0.8**depth, rel=0.03)
    assert matches[:, :5].any(axis=1).mean() == pytest.approx(
        recall_at(depth, 0.8, 5), rel=0.04
    )


def test_higher_recall_shortens_prefix():
    assert [depth_for_recall(recall, 0.8, 40) for recall in (0.9, 0.9999, 0.99999)] == [
        8,
        7,
        6,
    ]
    with pytest.raises(InputError, match="cannot reach"):
        depth_for_recall(0.99, 0.1, 2)


def test_oversized_trie_nodes_use_longer_prefixes(spark):
    paths = [0x0100, 0x0101, 0x0200, 0x0201, 0x0300, 0x07_0100, 0x07_0200, 0x09_0100]
    sets_df = make_df(
        spark, "set_id bigint, paths array<bigint>", enumerate(zip(paths))
    )
    forest = LSHForest(trees=1, target_recall=0.26, crowded_recall=0.2, crowd=4)
    expected = [(0, [0]), (1, [0]), (2, [2]), (3, [2]), (5, [5]), (6, [5])]
    assert_rows_equal(find_candidate_groups(sets_df, 0.8, forest), expected)


def test_shared_shingle_counts_accumulate_across_chunks(monkeypatch):
    monkeypatch.setattr(shingles, "_MATRIX_CELLS", 40)
    rng = np.random.default_rng(3)
    sets = [
        rng.choice(60, size, replace=False).astype(np.uint64)
        for size in (1, 30, 40, 50, 9)
    ]
    counts = shingles.count_shared_shingles(sets, np.arange(2), np.arange(2, 5))
    assert counts.tolist() == [
        [len(set(a) & set(b)) for b in sets[2:]] for a in sets[:2]
    ]


def test_chain_and_hub_graphs_contract_to_stars(spark):
    nodes = random.Random(4).sample(range(1_000), 120)
    chain, hub = nodes[:70], sorted(nodes[70:])
    edges = [*itertools.pairwise(chain), *((leaf, hub[-1]) for leaf in hub[:-1])]
    stars_df = contract_to_stars(
        make_df(spark, "root bigint, node bigint", map(sorted, edges))
    )
    assert_rows_equal(
        stars_df,
        [
            (n, min(component))
            for component in (chain, hub)
            for n in component
            if n != min(component)
        ],
    )
