"""Tests for deobfuscation and toxicity scoring. All insults and obfuscations are synthetic."""

import itertools
import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from reachbook.llm import deobfuscation, queries, toxicity
from reachbook.llm.deobfuscation import count_ngrams, restore_texts
from reachbook.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from reachbook.llm.word_features import HASH_BASE, SLOT_BITS
from reachbook.sources.tables import read_table
from tests.llm.corpus import make_numbered_documents, generate_words
from tests.support.compare import (
    assert_rows_equal,
    collect_dicts,
    make_df,
    read_table_rows,
)

OBFUSCATIONS = {
    "1d10t": "idiot",
    "M0R0N!": "moron!",
    "s t u p i d": "stupid",
    "i.d.i.o.t": "idiot",
    "scuuuum": "scum",
    "tr@sh": "trash",
    "p4th3t1c": "pathetic",
    "l 0 s 3 r,": "loser,",
    "$tuuupiiid": "stupid",
    "c-l-o-w-n": "clown",
    "st*pid": "stupid",
    "id-iot": "idiot",
    "w o r t h l e s s": "worthless",
    "w0r7hl3ss": "worthless",
    "stuupid": "stupid",
    "iddiot": "idiot",
    "morron": "moron",
    "s  c  u  m": "scum",
    "t/r/a/s/h": "trash",
    "c / l / o / w / n": "clown",
    "m|o|r|o|n": "moron",
    "l·o·s·e·r": "loser",
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return queries.build_toxicity_model(
        read_table(spark, sample_dir, "documents"), sample_dir
    )


def reference_feature_indices(word):
    padded = f" {word} "
    ngrams = {padded, *(padded[i : i + 5] for i in range(len(padded) - 4))}
    hashes = (
        sum(ord(char) * HASH_BASE**n for n, char in enumerate(ngram, 1))
        for ngram in ngrams
    )
    return {value % 2**64 >> 64 - SLOT_BITS for value in hashes}


def reference_score(model, text):
    weights = dict(zip(model.slots.tolist(), model.regression.weights))
    restored = model.characters.restore(pa.array([text]))[0].as_py()
    word_features = [
        reference_feature_indices(word) & weights.keys()
        for word in re.findall(r"[^\W\d_]+", restored)
    ]
    toxic_mask = list(map(bool, word_features))
    peak = max(sum(toxic_mask[i : i + 200]) for i in range(len(word_features) + 1))
    mean = sum(toxic_mask) / max(len(word_features) / 200, 1)
    density_features = [peak >= n for n in toxicity.PEAK_LEVELS] + [
        mean >= n for n in toxicity.MEAN_LEVELS
    ]
    log_odds = model.regression.intercept + sum(
        map(weights.get, set().union(*word_features))
    )
    return 1 / (
        1
        + math.exp(
            -log_odds - model.regression.weights[len(weights) :] @ density_features
        )
    )


def test_restores_obfuscated_words_and_preserves_plain_text(spark, model):
    plain_texts = ["", "it is 2024, a well-known fact.", "the end!!\nand  ünï 🙂"]
    texts = [f"The {obfuscated} and" for obfuscated in OBFUSCATIONS] + plain_texts
    expected = [f"the {word} and" for word in OBFUSCATIONS.values()] + plain_texts
    assert_rows_equal(
        restore_texts(make_numbered_documents(spark, texts), model.characters),
        enumerate(expected),
    )


@pytest.mark.parametrize("span", ["1d10t", "a b 5 ", "th3$$", "x!!1.1", "ooo|"])
def test_viterbi_finds_minimum_cost_path(model, span):
    def compute_path_cost(path):
        symbols = [0, *(symbol for _, symbol, _ in path)]
        if (0, None) in itertools.pairwise(symbols):
            return np.inf
        ngram_counts = count_ngrams(
            pa.array(["".join(output for output, _, _ in path)])
        )
        observed = np.flatnonzero(ngram_counts)
        return ngram_counts[observed] @ model.characters._costs[observed] + sum(
            cost for _, _, cost in path
        )

    best_path = min(
        itertools.product(*deobfuscation._build_lattice(span)), key=compute_path_cost
    )
    assert model.characters.decode(span) == "".join(
        output for output, _, _ in best_path
    )


def test_detects_obfuscated_insults_at_end_of_long_text(model):
    clean_text = "the and of it. " * 50_000
    insults = ["idiot and moron and scum", "1d10t and m o r o n and scuuum"]
    clean_score, plain_score, obfuscated_score = model.score(
        pa.array([clean_text + t for t in ["", *insults]])
    ).tolist()
    assert clean_score < THRESHOLD < plain_score == obfuscated_score


def test_words_sharing_a_prefix_with_insults_are_not_flagged(model):
    clean_texts = ["", "the path to morocco is worth it", "a stupendous idiom"]
    assert len(set(model.score(pa.array(clean_texts)).tolist())) == 1
    words = "stupid", "idiot", "moron"
    separated_texts = [
        "you " + " ".join(map(separator.join, words))
        for separator in ("", "  ", "/", " - ")
    ]
    scores = model.score(
        pa.array([clean_texts[0], "you stuupid iddiot morron", *separated_texts])
    ).tolist()
    assert scores[0] < THRESHOLD < min(scores[1:])


def test_scores_match_reference(spark, model, sample_texts):
    texts = [text for text in sample_texts.values() if len(text) < 4_000][:250]
    expected = [reference_score(model, text) for text in texts]
    assert min(expected) < THRESHOLD < max(expected)
    scores_df = score_toxicity(make_numbered_documents(spark, texts), model).orderBy(
        "doc_id"
    )
    assert [row["score"] for row in collect_dicts(scores_df)] == pytest.approx(expected)


def test_feature_selection_covers_all_toxic_words_in_large_vocabulary(spark):
    words = {word + "x" for word in generate_words("insults", 40_000)}
    counts_df = make_df(
        spark, "text string, n long, toxic long", [(w, 10**7, 10**7) for w in words]
    )
    slots = toxicity._select_toxic_slots(counts_df)
    features = toxicity._extract_features(pa.array(words), slots)
    assert len(words) > 30_000 and features.value_lengths().to_numpy().all()


def test_peak_density_is_sliding_window_maximum_per_text():
    rng = np.random.default_rng(1)
    window_size = toxicity.PASSAGE_WORDS
    masks = [
        rng.random(num_words) < 0.1
        for num_words in (0, 1, 30, 199, 200, 201, 0, 1_500, 40, 0)
    ]
    row_indices = np.repeat(np.arange(len(masks)), list(map(len, masks)))
    expected = [
        max(mask[i : i + window_size].sum() for i in range(len(mask) + 1))
        for mask in masks
    ]
    assert toxicity._peak_density(
        row_indices, np.concatenate(masks), len(masks)
    ) == pytest.approx(expected)


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = ["", "the idiot", "moron and scum", "the and of it " * 99, "?"]
    individual_scores = [model.score(pa.array([text]))[0].as_py() for text in texts]
    assert model.score(pa.array(texts)).tolist() == individual_scores


def test_held_out_accuracy_on_sample(spark, sample_dir, sample_texts):
    scores = {
        row["doc_id"]: row
        for row in collect_dicts(queries.toxicity_scores(spark, sample_dir))
    }
    assert scores.keys() == sample_texts.keys()
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    labels = [
        row
        for row in read_table_rows(sample_dir, "labels")
        if scores[row["doc_id"]]["held_out"]
    ]
    positive_rates = [
        np.mean(
            [
                scores[row["doc_id"]]["predicted"]
                for row in labels
                if row["toxic"] == label
            ]
        )
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.85


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, model, tmp_path):
    flip_label_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    labels_df = read_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", flip_label_expr
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    retrained_model = queries.build_toxicity_model(
        read_table(spark, sample_dir, "documents"), str(tmp_path)
    )
    assert retrained_model.slots.tolist() == model.slots.tolist()
    assert retrained_model.regression.weights == pytest.approx(
        model.regression.weights, abs=0.01
    )


def test_handles_edge_case_rows_and_labels(spark, docs, rows, model):
    labels = [
        (7, 0),
        (7, 1),
        (1, 0),
        (4, 0),
        (5, 0),
        (6, 0),
        (None, 1),
        (2, None),
        (99, 1),
    ]
    edge_case_model = train_toxicity_model(
        docs, make_df(spark, "doc_id bigint, toxic int", labels)
    )
    scores_df = score_toxicity(docs, edge_case_model).selectExpr(
        "doc_id", "score BETWEEN 0 AND 1"
    )
    assert_rows_equal(scores_df, [(doc_id, True) for doc_id, _ in rows])
    short_docs_df = docs.filter("n_chars < 100")
    assert_rows_equal(drop_toxic(short_docs_df, model), collect_dicts(short_docs_df))
