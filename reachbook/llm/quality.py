"""Threshold-based quality rules, compiled into a single projection of built-in Spark functions.

A *word* is a run of characters other than ASCII whitespace. No shuffles or Python UDFs are used.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from reachbook.llm.batches import select_id_and_text

WINDOW_WORDS = 8
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SYMBOL = "[#*$%&|<>]"

# The most common function words in English, French, German and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be by are this from have "
    "de la le les et des en un une du que est pour dans qui sur au avec "
    "der die und den von zu das mit sich auf für ist im nicht ein eine "
    "el y los del se las por con una para"
).split()


class Rule(NamedTuple):
    """A document passes if ``measure``, divided by ``per`` if given, is within the bounds.

    Bounds are inclusive. A zero denominator also passes, e.g. symbols per word with no words.
    """

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


BASE_RULES = (
    Rule("too_short", "n_words", least=20),
    Rule("repeated_passages", "n_repeat_words", "n_words", most=0.3),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", least=2.5, most=12),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("shouting", "n_capitals", "word_chars", most=0.3),
    Rule("few_stop_words", "n_stop_words", "n_words", least=0.02),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``compute_text_metrics`` with each row's ``failed_rules`` names and a ``kept`` flag.

    All metrics are 0 for null or empty text, so it fails only the minimum length rule.
    """
    rule_results = array(*(when(breaks(rule), rule.name) for rule in rules)).cast(
        "array<string>"
    )
    failed_rules = array_compact(rule_results)
    return compute_text_metrics(docs, stop_words).withColumns(
        {"failed_rules": failed_rules, "kept": size(failed_rules) == 0}
    )


def breaks(rule: Rule) -> Column:
    """Return a non-null predicate that is true when a row's metrics violate ``rule``."""
    value = try_divide(rule.measure, rule.per) if rule.per else col(rule.measure)
    return coalesce((value < lit(rule.least)) | (value > lit(rule.most)), lit(False))


def compute_text_metrics(
    docs: DataFrame, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Return ``doc_id`` and the counts that rules can reference.

    - ``n_words``: words. ``word_chars``: code points in those words.
    - ``n_symbols``: characters in ``#*$%&|<>``. ``n_capitals``: uppercase letters.
    - ``n_stop_words``: words whose lowercase form is in ``stop_words``.
    - ``n_lines``: non-blank lines. ``n_dup_lines``: non-blank lines that duplicate an earlier one.
    - ``n_repeat_words``: words covered by a repeated 8-gram, including its first occurrence.
    """
    text = col("text")

    def build_metrics(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(*stop_words))
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    tokenized = struct(
        regexp_extract_all(text, lit(f"{_WORD_CHARACTER}+"), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER)).alias(
            "lines"
        ),
    )
    # Unlike selecting each field, ``inline`` evaluates the struct only once, even under a filter.
    return select_id_and_text(docs).select(
        "doc_id", inline(array(_let(tokenized, build_metrics)))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows. Only windows with matching hashes are compared by text."""

    def window_at(start: Column) -> Column:
        return F.slice(words, start, WINDOW_WORDS)

    def count_from_hashes(hashes: Column) -> Column:
        candidate_starts = _duplicate_window_starts(
            transform(hashes, lambda key, i: _window_struct(key, i + 1))
        )
        candidates = transform(
            candidate_starts,
            lambda pos: _window_struct(concat_ws(" ", window_at(pos)), pos),
        )
        starts = sort_array(_duplicate_window_starts(candidates))
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(_let(starts, _count_covered_words))

    window_starts = sequence(lit(1), size(words) - WINDOW_WORDS + 1)
    hashes = transform(window_starts, lambda start: xxhash64(window_at(start)))
    return when(size(words) > WINDOW_WORDS, _let(hashes, count_from_hashes)).otherwise(
        0
    )


def _window_struct(key: Column, start: Column) -> Column:
    return struct(key.alias("key"), start.alias("start"))


def _duplicate_window_starts(windows: Column) -> Column:
    """Return the start positions of windows with duplicate keys. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_key = get(sorted_windows, i - 1)["key"]
            next_key = get(sorted_windows, i + 1)["key"]
            return (window["key"] == prev_key) | (window["key"] == next_key)

        return F.filter(sorted_windows, is_duplicate)["start"]

    return _let(sort_array(windows), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by windows at the sorted ``starts``, counting overlaps only once."""
    window_size = lit(WINDOW_WORDS)
    increments = transform(
        starts, lambda start, i: F.least(get(starts, i + 1) - start, window_size)
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _let(value: Column, body) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise does so per use in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]
