"""Tests for manifests and inclusion proofs against full in-memory Merkle trees."""

import itertools
import random
from collections import Counter
from hashlib import sha256

import pytest

from reachbook.errors import InputError
from reachbook.llm import queries
from reachbook.llm.manifest import (
    FIELDS,
    Manifest,
    compute_root_from_proof,
    write_manifest,
)
from reachbook.llm.octopus import expand_proofs, missing_nodes
from reachbook.sources.tables import read_table
from tests.llm.corpus import make_documents
from tests.support.compare import (
    assert_rows_equal,
    collect_dicts,
    make_df,
    read_table_rows,
)


def hash_texts(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf_by_hand(row):
    values = (row[field] for field in FIELDS)
    return hash_texts(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def reference_merkle_levels(nodes):
    if len(nodes) <= 1:
        return [nodes]
    parents = [
        hash_texts(*nodes[start : start + 16]) for start in range(0, len(nodes), 16)
    ]
    return [nodes, *reference_merkle_levels(parents)]


def reference_proof_steps(levels, position):
    for level in levels[:-1]:
        start = position - position % 16
        yield "".join(level[start:position]), "".join(level[position + 1 : start + 16])
        position //= 16


def reference_audit(rows, tamper=lambda row: row):
    def sort_key(row):
        keys = ((row[key] is not None, row[key]) for key in ("source", "doc_id"))
        return *keys, leaf_by_hand(row)

    by_source = itertools.groupby(sorted(rows, key=sort_key), lambda row: row["source"])
    groups = [list(group) for _, group in by_source]
    subtrees = [
        reference_merkle_levels(list(map(leaf_by_hand, group))) for group in groups
    ]
    top_tree = reference_merkle_levels([tree[-1][0] for tree in subtrees])
    for source_index, (group, tree) in enumerate(zip(groups, subtrees)):
        for position, row in enumerate(group):
            steps = [
                *reference_proof_steps(tree, position),
                *reference_proof_steps(top_tree, source_index),
            ]
            node = leaf_by_hand(tamper(row))
            root = top_tree[-1][0]
            for left_siblings, right_siblings in steps:
                node = hash_texts(left_siblings, node, right_siblings)
            proof_hash = hash_texts(*itertools.chain(*steps))
            yield row["doc_id"], tree[0][position], tree[-1][
                0
            ], root, proof_hash, node, node == root


def run_manifest_audit(docs, copy_df, data_dir):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    return queries.manifest_audit(docs.sparkSession, str(data_dir), copy_df)


@pytest.mark.parametrize("width", [1, 2, 16, 17, 256, 257, 700])
def test_missing_nodes_are_necessary_and_sufficient(width):
    rng = random.Random(width)
    levels = reference_merkle_levels([hash_texts(str(n)) for n in range(width)])
    for size in {1, min(3, width), width // 2 + 1, width}:
        known_leaves = {
            position: levels[0][position] for position in rng.sample(range(width), size)
        }
        fetched = {
            (level, i): levels[level][i]
            for level, i in missing_nodes(known_leaves, width)
        }
        proofs = {
            position: tuple(reference_proof_steps(levels, position))
            for position in known_leaves
        }
        assert expand_proofs(known_leaves, width, fetched) == (levels[-1][0], proofs)
        for node in fetched:
            with pytest.raises(KeyError):
                expand_proofs(
                    known_leaves,
                    width,
                    {key: fetched[key] for key in fetched if key != node},
                )


def test_contiguous_leaves_need_only_boundary_nodes():
    assert len(list(missing_nodes(range(1_003, 9_003), 16**5))) <= 2 * 15 * 5


def test_tampered_rows_fail_verification_across_source_sizes(spark, tmp_path):
    sizes = {None: 17, "": 1, "hot": 1_000, "é": 256, "～": 257, "🙂": 16}
    sizes |= {f"small {n}": n % 3 + 1 for n in range(27)}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    random.Random(1).shuffle(sources)
    docs = make_documents(
        spark, [(n - 50, f"Text {n}", source) for n, source in enumerate(sources)]
    )

    def tamper(row):
        # Deliberately corrupt the text of every seventh document.
        return row | {"text": row["text"].lower()} if row["doc_id"] % 7 == 0 else row

    tampered_df = spark.createDataFrame(
        list(map(tamper, collect_dicts(docs))), docs.schema
    )
    assert_rows_equal(
        run_manifest_audit(docs, tampered_df, tmp_path),
        reference_audit(collect_dicts(docs), tamper),
    )


def test_edge_case_rows_each_have_a_leaf_and_a_proof(docs, tmp_path):
    assert_rows_equal(
        run_manifest_audit(docs, docs, tmp_path), reference_audit(collect_dicts(docs))
    )


def test_single_leaf_is_the_root_and_added_rows_fail_verification(spark, tmp_path):
    docs = make_documents(spark, [(1, "only")])
    manifest = write_manifest(docs, str(tmp_path / "manifest"))
    assert manifest.root == leaf_by_hand(collect_dicts(docs)[0])
    verification_df = manifest.verify(
        make_documents(spark, [(1, "only"), (1, "only"), (2, "added")])
    )
    expected = [(1, [], True), (1, None, False), (2, None, False)]
    assert_rows_equal(verification_df.select("doc_id", "proof", "verified"), expected)
    with pytest.raises(InputError, match="lacks the column"):
        write_manifest(docs.drop("lang"), str(tmp_path / "other"))


def test_stored_manifest_proves_non_contiguous_rows(spark, sample_dir, tmp_path):
    write_manifest(
        read_table(spark, sample_dir, "documents"), str(tmp_path / "manifest")
    )
    manifest = Manifest(spark, str(tmp_path / "manifest"))
    proofs_df = manifest.prove(manifest.leaves.filter("doc_id % 37 = 0"))
    reference_rows = reference_audit(read_table_rows(sample_dir, "documents"))
    expected = [row[:4] for row in reference_rows if row[0] % 37 == 0]
    assert_rows_equal(
        proofs_df.select("doc_id", "leaf", "subroot", compute_root_from_proof("leaf")),
        expected,
    )


def test_only_changed_and_missing_rows_are_reported_for_duplicate_ids(spark, tmp_path):
    unchanged = [(7, f"text {n}") for n in range(12)] + [(None, "copy")] * 40
    original_df = make_documents(
        spark, [*unchanged, (7, "a"), (7, "b"), (None, "copy"), (8, "lost")]
    )
    manifest = write_manifest(original_df, str(tmp_path / "manifest"))
    # Deliberately corrupt the copy: change two texts and drop the last two rows.
    tampered_df = make_documents(spark, [*unchanged, (7, "A"), (7, "B")])
    *present_leaves, duplicate_leaf, missing_leaf = map(
        leaf_by_hand, collect_dicts(original_df)
    )
    expected = [(leaf, i < len(unchanged)) for i, leaf in enumerate(present_leaves)]
    assert_rows_equal(manifest.verify(tampered_df).select("leaf", "verified"), expected)
    assert_rows_equal(
        manifest.missing(tampered_df),
        [(None, None, duplicate_leaf), (8, None, missing_leaf)],
    )


def reference_changes(current, previous):
    added, removed = (
        Counter(row[:2] for row in (Counter(left) - Counter(right)).elements())
        for left, right in ((current, previous), (previous, current))
    )
    change_types = {
        (True, False): "added",
        (False, True): "removed",
        (True, True): "changed",
    }
    return [
        (*key, added[key], removed[key], change_types[key in added, key in removed])
        for key in added | removed
    ]


def test_changes_between_manifests_match_row_level_diff(spark, tmp_path):
    fields = ("doc_id", "source", "text")

    def make_manifest(name, rows):
        docs = make_df(spark, "doc_id long, source string, text string", rows)
        return write_manifest(docs, str(tmp_path / name), fields)

    unchanged = [
        (1, "still", "a"),
        (2, "still", "b"),
        (3, None, ""),
        (None, "web", "copy"),
    ]
    previous = [
        *unchanged,
        (4, None, None),
        (5, "gone", "moved"),
        *[(None, "web", "copy")] * 2,
    ]
    current = [
        *unchanged,
        (4, None, ""),
        (5, "web", "moved"),
        (6, "a new one", "c"),
        (7, "b", "d"),
    ]
    first = make_manifest("1", previous)
    second = make_manifest("2", current)
    empty = make_manifest("3", [])
    assert_rows_equal(second.changes_since(first), reference_changes(current, previous))
    assert_rows_equal(empty.changes_since(first), reference_changes([], previous))
    assert_rows_equal(second.changes_since(second), [])
