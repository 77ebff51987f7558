"""Tests for URL rules and the URL classifier. All URLs are synthetic."""

import math
import random
import re
from urllib.parse import urlsplit

import numpy as np
import pytest
import xxhash

from reachbook.llm import queries
from reachbook.llm.logistic import LinearModel
from reachbook.llm.url_filter import (
    FEATURE_SLOTS,
    UrlRule,
    classify_urls,
    train_url_model,
)
from reachbook.llm.url_labels import generate_seed_labels
from reachbook.workspace import materialize
from tests.llm.corpus import get_executed_plan, generate_words
from tests.support.compare import (
    assert_rows_equal,
    collect_dicts,
    make_df,
    read_table_rows,
)

LABELLED_URL_SCHEMA = "url string, blocked boolean"
ALLOW_ALL_MODEL = LinearModel(np.zeros(FEATURE_SLOTS), -1.0)
RULES = [
    UrlRule("block", "test"),
    UrlRule("allow", "good.test", "/en/"),
    UrlRule("allow", "a.test"),
    UrlRule("block", "test", "/x/"),
]


def make_pages(spark, urls):
    return make_df(
        spark, "page_id bigint, url string, host int, verdict int", enumerate(urls)
    )


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    for name in generate_words(seed, count):
        blocked = rng.random() < 0.3
        topic_in_host = rng.random() < 0.6
        topic = rng.choice(
            ["casino", "pills", "xxx"] if blocked else ["news", "wiki", "garden"]
        )
        host, path = (
            (name + topic, name) if topic_in_host else (name, f"{topic}-{name}")
        )
        yield f"https://{host}.example/{path}/{rng.randrange(999)}", blocked


@pytest.fixture(scope="module")
def starter_model(spark):
    return train_url_model(generate_seed_labels(spark))


def reference_score(model, **url_parts):
    feature_indices = set()
    for part, text in url_parts.items():
        padded, seed = f"^{re.sub('[0-9]', '0', text.lower())}$", xxhash.xxh64(
            part.encode(), 42
        )
        ngrams = (
            padded[i : i + n] for n in (3, 4, 5) for i in range(len(padded) - n + 1)
        )
        hashes = (
            xxhash.xxh64_intdigest(ngram.encode(), seed.intdigest()) for ngram in ngrams
        )
        feature_indices |= {value % FEATURE_SLOTS for value in hashes}
    return 1 / (
        1 + math.exp(-model.intercept - model.weights[list(feature_indices)].sum())
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/" + "p" * 100_000
    cases = {
        "http://X.Good.TEST/en/a?b#c": (
            "x.good.test",
            "/en/a",
            "good.test/en/",
            "allow",
        ),
        "http://good.test/EN/": ("good.test", "/EN/", "test/", "block"),
        "http://nogood.test/en/": ("nogood.test", "/en/", "test/", "block"),
        "http://a.test/x/": ("a.test", "/x/", "a.test/", "allow"),
        "http://test": ("test", "", None, "allow"),
        "http://contest/": ("contest", "/", None, "allow"),
        "http://test:80/": ("test:80", "/", None, "allow"),
        "a?b://É.test#/x://y/": ("É.test", "", None, "allow"),
        "x://test/a\nb://c": ("test", "/a\nb://c", "test/", "block"),
        f"://test{long_path}": ("test", long_path, "test/", "block"),
        "test/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    duplicated_df = make_pages(spark, cases).union(make_pages(spark, cases))
    classified_df = classify_urls(duplicated_df, ALLOW_ALL_MODEL, RULES).drop("score")
    assert_rows_equal(
        classified_df, [(i, *row) for i, row in enumerate(cases.values())] * 2
    )
    assert_rows_equal(classify_urls(make_pages(spark, []), ALLOW_ALL_MODEL), [])


def test_classifies_unseen_hosts_using_only_builtin_functions(spark):
    examples = [*generate_labelled_urls(1, 900), (None, True), ("http://a/", None)]
    model = train_url_model(
        make_df(spark, LABELLED_URL_SCHEMA, examples), max_examples=500
    )
    urls, blocked = zip(*generate_labelled_urls(2, 300))
    predictions = collect_dicts(classify_urls(make_pages(spark, urls), model))
    assert (
        sum(
            (row["verdict"] == "block") == blocked[row["page_id"]]
            for row in predictions
        )
        >= 295
    )
    computed_df = spark.range(1).selectExpr("id AS page_id", "string(id) AS url")
    plan = get_executed_plan(classify_urls(computed_df, model, RULES))
    assert not re.search("Exchange|Join|Python|Arrow|UDF|from_json", plan)


@pytest.mark.parametrize("examples", [[], [("http://a/", False)]])
def test_allows_all_urls_when_trained_without_blocked_examples(spark, examples):
    model = train_url_model(make_df(spark, LABELLED_URL_SCHEMA, examples))
    classified_df = classify_urls(make_pages(spark, ["http://b/", None]), model)
    assert_rows_equal(classified_df.select("verdict"), [["allow"]] * 2)


def test_sample_verdicts_match_reference(spark, sample_dir, starter_model):
    rules = {"example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    rules["net/"] = "block"
    predictions = {
        row["page_id"]: row
        for row in collect_dicts(queries.url_verdicts(spark, sample_dir))
    }
    for page in read_table_rows(sample_dir, "pages"):
        url = urlsplit(page["url"])
        rule = next(
            (rule for rule in rules if f".{rule}" in url.netloc + url.path), None
        )
        score = reference_score(starter_model, host=url.netloc, path=url.path)
        verdict = rules.get(rule, "block" if score >= 0.5 else "allow")
        expected = [
            url.netloc,
            url.path,
            rule,
            verdict,
            pytest.approx(score, abs=0.001),
        ]
        assert list(predictions.pop(page["page_id"]).values())[1:] == expected
    assert not predictions


def test_blocks_page_based_on_path_alone(spark, starter_model):
    verdicts = {
        "/": "allow",
        "/en/garden/roses.html": "allow",
        "/en/best-casino-bonus.html": "block",
        "/order/cheap-viagra-pills": "block",
        "/xxx/porn": "block",
    }
    urls = [f"https://unseen.example{path}" for path in verdicts]
    classified_df = classify_urls(make_pages(spark, urls), starter_model)
    assert_rows_equal(classified_df.select("path", "verdict"), verdicts.items())


def test_model_trained_on_seed_labels_generalizes_to_held_out_hosts(spark):
    labels_df = generate_seed_labels(spark)
    held_out_condition = "crc32(parse_url(url, 'HOST')) % 4 = 0"
    model = train_url_model(labels_df.filter(f"NOT {held_out_condition}"))
    held_out_df = labels_df.filter(held_out_condition).selectExpr(
        "blocked AS page_id", "url"
    )
    predictions = collect_dicts(classify_urls(materialize(held_out_df, "pages"), model))
    assert (
        np.mean([(row["verdict"] == "block") == row["page_id"] for row in predictions])
        > 0.9
    )
