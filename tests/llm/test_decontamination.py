"""Tests for benchmark decontamination against a dynamic programming reference implementation."""

import itertools
import random
import re

import numpy as np
import pytest

from reachbook.llm import decontamination, item_index, queries
from reachbook.llm.arrays import offsets_from
from reachbook.llm.decontamination import drop_contaminated, find_leaks
from reachbook.llm.edit_distance import (
    Spans,
    infix_distance,
    infix_distances,
    pack_symbols,
    levenshtein_distance,
    within_one_edit,
)
from reachbook.llm.item_index import ItemIndex
from tests.llm.corpus import (
    LONG_TEXT,
    make_numbered_documents,
    get_executed_plan,
    generate_words,
)
from tests.support.by_hand import edit_distance
from tests.support.compare import (
    assert_rows_equal,
    collect_dicts,
    make_df,
    read_table_rows,
)
from tests.support.metrics import steps_run

ITEM_SCHEMA = "item_id bigint, text string"
INSTRUCTION = (
    "read the following question with care and then answer it with the best of options"
)


def distance_by_hand(pattern, text):
    chars = np.array(list(text))
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for pattern_char in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[:-1] + (chars != pattern_char), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - positions) + positions
    return int(row.min())


def reference_matches(items, text, error_rate=0.1, distance=distance_by_hand):
    distances = {
        index: distance(f" {item} ", f" {text} ") for index, item in enumerate(items)
    }
    return {
        n: d for n, d in distances.items() if d <= error_rate * len(items[n]) + 1e-9
    }


def apply_random_edits(text, num_edits, rng):
    """Corrupt the text with up to `num_edits` random insertions, deletions or substitutions."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "a", "é"]) + text[pos + rng.randrange(2) :]
    return text


def collect_leaks(df):
    return {
        row["doc_id"]: [tuple(leak.values()) for leak in row["leaks"]]
        for row in collect_dicts(df)
    }


def test_bit_vector_edit_distance_matches_reference():
    rng = random.Random(1)
    for size in (1, 2, 7, 63, 64, 65, 150) * 8:
        pattern, text = (
            "".join(rng.choices("ab🙂", k=k)) for k in (size, rng.randrange(120))
        )
        assert infix_distance(pattern, text) == distance_by_hand(pattern, text)
        assert levenshtein_distance(pattern, text) == edit_distance(pattern, text)


@pytest.mark.parametrize("alphabet", [(1, 2, 3), (1, 65, 4_097)])
def test_batched_infix_distances_match_scalar_version(alphabet):
    rng = np.random.default_rng(1)
    sizes = np.repeat([1, 20, 63, 64, 65, 128, 129, 200], 70)
    patterns, texts = (
        Spans(
            rng.choice(alphabet, offsets[-1]).astype(np.uint16),
            offsets[:-1],
            offsets[1:],
        )
        for offsets in map(offsets_from, (sizes, rng.integers(0, 250, len(sizes))))
    )
    expected = [
        infix_distance(patterns.one(i), texts.one(i)) for i in range(len(sizes))
    ]
    assert infix_distances(patterns, texts).tolist() == expected


def test_within_one_edit_on_packed_symbols_matches_levenshtein():
    words = [
        word for size in range(1, 6) for word in itertools.product((1, 2), repeat=size)
    ]
    cases = list(itertools.product(words, itertools.product((1, 2), repeat=6)))
    patterns, texts = (
        np.array([pack_symbols(np.array(s))[8] for s in seqs]) for seqs in zip(*cases)
    )
    expected = [
        min(levenshtein_distance(p, text[:end]) for end in range(7)) <= 1
        for p, text in cases
    ]
    lengths = np.array([len(pattern) for pattern, _ in cases])
    assert within_one_edit(patterns, texts, lengths).tolist() == expected


@pytest.mark.parametrize("error_rate", [0, 0.01, 0.1, 0.25])
def test_index_finds_all_matches_within_error_rate(error_rate):
    rng = random.Random(2)

    def random_text(size):
        return "".join(rng.choices("abiéá ", k=size))

    items = [random_text(size) for size in (3, 12, 40, 64, 65, 130, 210)]
    texts = [
        random_text(rng.choice([0, 20]))
        + apply_random_edits(item, round(len(item) * edit_rate), rng)
        + random_text(n % 3)
        for item in items
        for n, edit_rate in enumerate(
            [0, error_rate, 1.3 * error_rate, 1.7 * error_rate + 0.02] * 4
        )
    ]
    expected = [reference_matches(items, text, error_rate) for text in texts]
    assert ItemIndex(items, error_rate).search(texts) == expected


@pytest.mark.parametrize("own_words", [2, 8, 16, 70])
def test_index_finds_all_matches_when_items_share_text(own_words):
    rng = random.Random(3)
    unique_texts = [" ".join(generate_words(n, own_words)) for n in range(40)]
    templates = [
        f"{INSTRUCTION} {{}}",
        f"{{}} {INSTRUCTION}",
        f"question {{}} {INSTRUCTION} ok",
    ]
    items = [
        templates[n % 3].format(unique_text)
        for n, unique_text in enumerate(unique_texts)
    ]

    def corrupt_item(n):
        """Return item `n` with substitutions spread evenly over its non-shared text."""
        chars = list(unique_texts[n])
        num_edits = len(items[n]) // 10 + n % 2
        for pos in np.linspace(0, len(chars) - 1, num_edits, dtype=int):
            chars[pos] = "é"
        return templates[n % 3].format("".join(chars))

    texts = [INSTRUCTION, *map(corrupt_item, range(12))]
    texts += [
        "so " + apply_random_edits(item, len(item) // 9, rng) for item in items[:12]
    ]
    expected = [
        reference_matches(items, text, distance=infix_distance) for text in texts
    ]
    assert ItemIndex(items, 0.1).search(texts) == expected and any(expected)


def test_shared_instruction_does_not_trigger_a_comparison_per_item(monkeypatch):
    items = [f"{INSTRUCTION} {' '.join(generate_words(n, 20))}" for n in range(4_000)]
    texts = [
        items[0],
        *(
            " ".join([INSTRUCTION, *generate_words(f"text {n}", 300)])
            for n in range(99)
        ),
    ]
    comparison_counts = []

    def spy_infix_distances(patterns, windows):
        comparison_counts.append(len(patterns.starts))
        return infix_distances(patterns, windows)

    monkeypatch.setattr(item_index, "infix_distances", spy_infix_distances)
    assert ItemIndex(items, 0.1).search(texts) == [{0: 0}] + [{}] * 99
    assert sum(comparison_counts) < 20 * len(texts)


@pytest.mark.parametrize("block_chars", [300, 1_000_000])
def test_find_leaks_tolerates_case_punctuation_and_edits(
    spark, monkeypatch, block_chars
):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    first = generate_words(1, 30)
    second = generate_words(2, 30)
    items = enumerate(
        [" ".join(first), " ".join(second), " ".join(first), None, "?!"], 1
    )
    docs = make_numbered_documents(
        spark,
        [
            "Intro: " + ",\n".join(first).upper(),
            " ".join([*second[:10], "new", *second[10:], *first]),
            " ".join(first[:15]),
            " ".join(first[15:]),
        ],
    )
    leaks_df = find_leaks(docs.coalesce(1), make_df(spark, ITEM_SCHEMA, items))
    assert collect_leaks(leaks_df) == {0: [(1, 0)], 1: [(1, 0), (2, 4)], 2: [], 3: []}


def test_short_items_match_whole_lines_and_never_partial_words(spark):
    items_df = make_df(
        spark, ITEM_SCHEMA, [(1, "No."), (2, "A"), (3, "The capital is Paris.")]
    )
    docs = make_numbered_documents(
        spark,
        [
            "another note",
            "no, it is a line",
            "Well?\r\n  NO!\r\nand\nno",
            "x\nthe capitol is paris\n",
            "they say the capital is Paris",
            "the capital\nis Paris",
        ],
    )
    line_matches = {0: [], 1: [], 2: [(1, 0)], 3: [(3, 1)], 4: [], 5: []}
    assert collect_leaks(find_leaks(docs, items_df)) == line_matches
    word_matches = line_matches | {1: [(1, 0), (2, 0)], 4: [(3, 0)], 5: [(3, 0)]}
    assert collect_leaks(find_leaks(docs, items_df, short_item_chars=0)) == word_matches


def test_multi_block_benchmark_materializes_only_matches(spark, docs, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 100)
    items_df = make_df(
        spark, ITEM_SCHEMA, [(None, LONG_TEXT[-200:]), (2, "the same row twice")]
    )
    clean_rows = [
        row
        for row in collect_dicts(docs)
        if row["text"] not in (LONG_TEXT, "the same row twice")
    ]
    with steps_run(spark) as steps:
        assert_rows_equal(drop_contaminated(docs, items_df), clean_rows)
    writes = [step for step in steps if "InsertInto" in step.name]
    assert len(writes) == 3 and all(
        w.description.endswith("[text_hash, leak]") for w in writes
    )


def test_edge_case_rows_are_fully_scanned_without_a_shuffle(spark, docs):
    items_df = make_df(
        spark, ITEM_SCHEMA, [(None, LONG_TEXT[-200:]), (2, "the same row twice")]
    )
    clean_df = drop_contaminated(docs, items_df)
    leaked_texts = (LONG_TEXT, "the same row twice")
    assert_rows_equal(
        clean_df,
        [row for row in collect_dicts(docs) if row["text"] not in leaked_texts],
    )
    assert "Exchange" not in get_executed_plan(clean_df)
    assert_rows_equal(drop_contaminated(docs, items_df.limit(0)), collect_dicts(docs))


def test_benchmark_leaks_on_sample_data(spark, sample_dir, sample_texts):
    items = [row["text"] for row in read_table_rows(sample_dir, "benchmark")]
    assert_rows_equal(
        queries.benchmark_leaks(spark, sample_dir).select("doc_id", "contaminated"),
        [(i, any(item in text for item in items)) for i, text in sample_texts.items()],
    )


def test_detection_of_injected_leaks_with_edits_matches_reference(
    spark, sample_dir, sample_texts, tmp_path
):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    rng = random.Random(4)
    items = [row["text"] for row in read_table_rows(sample_dir, "benchmark")][:12]
    base_texts = [text for text in sample_texts.values() if len(text) < 500]
    texts = [
        base + apply_random_edits(item, round(len(item) * edit_rate), rng) + base[:40]
        for base, item, edit_rate in zip(
            base_texts, items * 5, np.repeat([0, 0.05, 0.11, 0.13, 0.2], 12)
        )
    ]
    make_numbered_documents(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_df(spark, ITEM_SCHEMA, enumerate(items)).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    expected = [
        reference_matches(list(map(normalize, items)), normalize(text))
        for text in texts
    ]
    assert 24 < sum(map(bool, expected)) < 48
    assert_rows_equal(
        queries.benchmark_leaks(spark, str(tmp_path)),
        [
            (
                n,
                bool(leaks),
                len(leaks),
                ",".join(map(str, leaks)),
                min(leaks.values(), default=None),
            )
            for n, leaks in enumerate(expected)
        ],
    )
