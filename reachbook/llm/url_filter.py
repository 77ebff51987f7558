"""Allow or block pages by URL, applying explicit rules first and falling back to a classifier.

The classifier is a logistic regression on hashed character n-grams of the host and path. It has a
fixed size, so it is inlined into the projection along with the rules. Classification needs no
shuffle and uses only built-in functions.
"""

import json
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    from_json,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    when,
    xxhash64,
)

from reachbook.llm.logistic import LinearModel, bounded_sample, fit_logistic

GRAM_SIZES = (3, 4, 5)
FEATURE_SLOTS = 1 << 15
MAX_EXAMPLES = 20_000
REG_STRENGTH = 1.0


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a path prefix on a lowercase host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def split_url(url: Column | str = "url") -> tuple[Column, Column]:
    """Extract ``host`` and ``path`` from a URL. Both are empty if it is null or has no ``://``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lowercased.
    The path runs from there to ``?``, ``#`` or the end.
    """
    host, path = (
        coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return host.alias("host"), path.alias("path")


def train_url_model(
    labelled_urls: DataFrame, max_examples: int = MAX_EXAMPLES
) -> LinearModel:
    """Train the classifier on ``url`` and boolean ``blocked``, ignoring rows where either is null.

    Distinct rows are sampled by hash down to ``max_examples``. With no blocked URLs in the training
    data, the model blocks nothing.
    """
    rows = labelled_urls.select("url", "blocked").dropna().distinct()
    sample = bounded_sample(rows, max_examples)
    examples = sample.select(col("blocked").alias("label"), *split_url())
    return fit_logistic(
        examples.withColumn("features", _extract_features()),
        FEATURE_SLOTS,
        REG_STRENGTH,
    )


def classify_urls(
    pages: DataFrame,
    model: LinearModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and model ``score`` per row.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches, a
    score at or above ``threshold`` blocks the page. A null or malformed ``url`` is treated as an
    empty host and path, and URLs are never truncated. Duplicate rows are preserved, other columns
    are ignored, and empty input yields empty output.
    """
    host, path = col("host"), col("path")
    rule_matches = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            array(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    weights = from_json(
        lit(json.dumps(model.weights.round(5).tolist())), "array<double>"
    )
    intercept = lit(model.intercept)
    log_odds = aggregate(
        _extract_features(), intercept, lambda acc, slot: acc + weights[slot]
    )
    scored = pages.select("page_id", *split_url()).withColumns(
        {
            "fit": coalesce(*rule_matches, lit(None).cast("array<string>")),
            "score": 1 / (1 + exp(-log_odds)),
        }
    )
    prediction = when(col("score") >= threshold, "block").otherwise("allow")
    rule = col("fit")[0]
    verdict = coalesce(col("fit")[1], prediction)
    return scored.select(
        "page_id", host, path, rule.alias("rule"), verdict.alias("verdict"), "score"
    )


def _extract_features() -> Column:
    """Hash the n-grams of ``host`` and ``path``, with boundary markers, to distinct feature slots.

    All digits are normalized to 0, since a page's number carries no signal.
    """

    def hash_ngrams(column: str, n: int) -> Column:
        padded = concat(lit("^"), regexp_replace(lower(column), "[0-9]", "0"), lit("$"))
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))."))
        hashes = transform(ngrams, lambda ngram: xxhash64(lit(column), ngram))
        return transform(hashes, lambda value: pmod(value, FEATURE_SLOTS).cast("int"))

    slot_arrays = (
        hash_ngrams(column, n) for column in ("host", "path") for n in GRAM_SIZES
    )
    return array_distinct(concat(*slot_arrays))
