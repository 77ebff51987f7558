"""Test collocation mining against a brute-force, in-memory reference implementation."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from reachbook.llm import collocations, pair_tiles, phrase_counts, queries
from reachbook.llm.collocations import mine_collocations
from reachbook.llm.phrase_counts import PhraseCounts
from tests.support.compare import (
    assert_rows_equal,
    collect_dicts,
    make_df,
    read_table_rows,
)


def reference_collocations(rows, min_count=30, max_words=4):
    counts_by_lang = defaultdict(Counter)
    for row in rows:
        lang = "und" if row.get("lang") is None else row["lang"]
        for segment in re.split(
            "[.,;:!?\n-\r]", (row["text"] or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for ngram_size in range(1, max_words + 1):
                counts_by_lang[lang].update(
                    zip(*(words[offset:] for offset in range(ngram_size)))
                )
    for lang, counts in counts_by_lang.items():
        candidates = {
            phrase: count
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_count
        }
        subsumed_phrases = {
            phrase[start:end]
            for phrase, count in candidates.items()
            for end in range(len(phrase) + 1)
            for start in range(end)
            if end - start < len(phrase)
            and 100 * count >= 80 * counts[phrase[start:end]]
        }
        scored_phrases = []
        for phrase in candidates.keys() - subsumed_phrases:
            split_counts = [
                (counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))
            ]
            weakest_split = min(
                split_counts, key=lambda split: 2_000_000 * counts[phrase] // sum(split)
            )
            score = 2_000_000 * counts[phrase] // sum(weakest_split)
            scored_phrases.append(
                (-score, -counts[phrase], " ".join(phrase).encode(), weakest_split)
            )
        total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        for rank, (score, negated_count, phrase, weakest_split) in enumerate(
            sorted(scored_phrases), 1
        ):
            yield lang, rank, phrase.decode(), -negated_count, *weakest_split, total_words, -score


def generate_random_corpus():
    rng = random.Random(1)
    words = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "c d",
        "🙂",
        "w" * 60,
        "new york city",
        "la la la la la",
    ]
    words += [f"rare\0{n}" for n in range(30)]
    separators = [" "] * 20 + ["\t", "  ", ". ", ",", "\n", "\v", "?"]
    for _ in range(400):
        sampled_words = rng.choices(words, [9] * 10 + [1] * 30, k=rng.randrange(40))
        text = "".join(word + rng.choice(separators) for word in sampled_words).rstrip(
            " "
        )
        yield {"text": text, "lang": rng.choice(["en", "en", "und", None, "", "a b"])}


@pytest.mark.parametrize(
    ("ranked", "filter_words"), [(1 << 18, 1 << 21), (40, 8), (0, 1)]
)
def test_broadcast_size_limits_do_not_affect_results(
    spark, monkeypatch, ranked, filter_words
):
    monkeypatch.setattr(phrase_counts, "RANKED_PHRASES", ranked)
    monkeypatch.setattr(phrase_counts, "FILTER_WORDS", filter_words)
    monkeypatch.setattr(pair_tiles, "TILE_BITS", 6)
    for module in (phrase_counts, pair_tiles):
        monkeypatch.setattr(module, "PAIRS_PER_STEP", 200)
    rows = list(generate_random_corpus())
    actual = mine_collocations(
        make_df(spark, "text string, lang string", rows), min_count=3
    )
    assert_rows_equal(actual, reference_collocations(rows, min_count=3))


def test_dense_and_sparse_tiles_match_reference_counts():
    left, right = np.random.default_rng(2).zipf(1.3, (2, 400_000)) % (
        1 << pair_tiles.ID_BITS
    )
    cells, counts = pair_tiles.count_cells(pair_tiles.pairs_to_cells(left, right))
    assert len(set(cells)) == len(cells)
    assert dict(zip(zip(*pair_tiles.cells_to_pairs(cells)), counts)) == Counter(
        zip(left, right)
    )


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    large_count = 2**62
    counts = [
        ("en", "a", large_count + 1),
        ("en", "b", large_count),
        ("en", "a b", large_count),
    ]
    phrases = make_df(spark, "lang string, phrase string, n long", counts)
    stub_counts = PhraseCounts(
        phrases, make_df(spark, "lang string, n long", [("en", 7)])
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *args: stub_counts)
    assert_rows_equal(
        mine_collocations(phrases),
        [("en", 1, "a b", large_count, large_count + 1, large_count, 7, 999_999)],
    )


def test_handles_edge_case_rows_without_lang_column(docs):
    docs = docs.drop("lang")
    assert_rows_equal(
        mine_collocations(docs, 2, 5), reference_collocations(collect_dicts(docs), 2, 5)
    )


def test_top_collocations_match_reference_on_sample_data(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(queries, "PHRASES_PER_LANGUAGE", 100)
    expected = reference_collocations(read_table_rows(sample_dir, "documents"))
    assert_rows_equal(
        queries.top_collocations(spark, sample_dir),
        [row for row in expected if row[1] <= 100],
    )
