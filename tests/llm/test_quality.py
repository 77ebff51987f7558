"""Tests for quality rules against SQL, a pure-Python reference and the sample data labels."""

import random
import re
from collections import Counter

from reachbook.llm import queries
from reachbook.llm.quality import Rule, evaluate_quality, compute_text_metrics
from reachbook.statements import load_sql_statement
from tests.llm.corpus import make_numbered_documents, get_executed_plan, generate_words
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_dicts,
    read_table_rows,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_quality_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    word_chars = sum(map(len, words))
    return (
        doc_id,
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_random_texts(spark):
    rng = random.Random(1)
    fragments = ["a "] * 30 + [
        "b ",
        "🙂#\n",
        "a\n",
        "\n",
        "\r\n",
        "\x0b",
        "\u00a0",
        "<a>\t",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1_000)]
    metrics_df = compute_text_metrics(make_numbered_documents(spark, texts)).select(
        *BASE_COLUMNS
    )
    assert_rows_equal(
        metrics_df, [reference_quality_metrics(i, text) for i, text in enumerate(texts)]
    )


def test_edge_case_rows_get_metrics_and_are_rejected(docs, rows):
    assert_rows_equal(
        evaluate_quality(docs).select(*BASE_COLUMNS, "kept"),
        [(*reference_quality_metrics(*r), False) for r in rows],
    )


def test_each_rule_rejects_only_its_target_defect(spark):
    words = [token for word in generate_words(1, 30) for token in (word, "the")]
    # Deliberately corrupted variants of one synthetic text, keyed by the rule each should fail.
    texts = {
        None: " ".join(words),
        "too_short": " ".join(words[:19]),
        "repeated_passages": " ".join(words + words[:20]),
        "word_length": " ".join(words) + " " + "z" * 900,
        "symbols": " ".join(words) + " ###$$$%%%",
        "shouting": " ".join(words).upper(),
        "few_stop_words": " ".join(word + "q" for word in words),
        "repeated_lines": " ".join(words) + "\nmenu" * 5,
    }
    quality_df = evaluate_quality(
        make_numbered_documents(spark, texts.values())
    ).select("doc_id", "failed_rules", "kept")
    assert_rows_equal(
        quality_df,
        [(i, [rule] if rule else [], not rule) for i, rule in enumerate(texts)],
    )


def test_custom_rules_have_inclusive_bounds(spark):
    docs = make_numbered_documents(spark, ["", "a b #", "a #", "a b c d"])
    rules = [
        Rule("long", "n_words", most=3),
        Rule("hash", "n_symbols", "n_words", most=1 / 3),
    ]
    failed_rules_df = evaluate_quality(docs, rules).select("doc_id", "failed_rules")
    assert_rows_equal(failed_rules_df, [(0, []), (1, []), (2, ["hash"]), (3, ["long"])])
    assert evaluate_quality(docs, rules=[]).filter("kept").count() == 4


def test_sample_data_results_match_sql_and_labels(spark, sample_dir):
    quality_df = queries.quality_verdicts(spark, sample_dir)
    assert_matches_sql(
        quality_df, sample_dir, load_sql_statement("reachbook.llm", "quality_verdicts")
    )
    predictions = {
        row["doc_id"]: row["kept"]
        for row in collect_dicts(quality_df.filter("NOT base_failed"))
    }
    labels = [
        row
        for row in read_table_rows(sample_dir, "labels")
        if row["doc_id"] in predictions
    ]
    assert sum(
        predictions[row["doc_id"]] == row["quality"] for row in labels
    ) > 0.98 * len(labels)


def test_filtered_plan_tokenizes_once_without_udfs_or_shuffles(spark, sample_dir):
    plan = get_executed_plan(queries.quality_verdicts(spark, sample_dir).filter("kept"))
    assert not re.search("Exchange|Python|Arrow|UDF", plan)
    assert plan.count("Generate") == 1 and plan.count(r"\x0D]+") == 1
