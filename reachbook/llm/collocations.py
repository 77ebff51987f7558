"""Collocation mining: find strongly associated phrases such as names, idioms and boilerplate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, struct

from reachbook.errors import InputError
from reachbook.llm.phrase_counts import count_phrases
from reachbook.llm.ranking import with_rank
from reachbook.operators.joins import salted_lookup_join
from reachbook.workspace import materialize

# The score of a phrase whose parts never occur without each other.
MAX_SCORE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    subsumption_percent: int = 80,
) -> DataFrame:
    """Return phrases of two to ``max_words`` words with a 1-based ``rank`` per ``lang``.

    ``a`` is the phrase count (at least ``min_count``), ``n`` is the language's total word count,
    and ``l`` and ``r`` are the counts of the left and right parts of a split. ``score`` is the Dice
    coefficient 2a / (l + r) in millionths, rounded down, at the first lowest-scoring split. A phrase
    is dropped if a longer one accounts for at least ``subsumption_percent`` of its occurrences.
    Ties are broken by ``a``, then lexicographically.

    Text is tokenized on spaces and tabs, and A-Z is lowercased. Phrases never cross a line break or
    any of ``.,;:!?``. Overlapping occurrences and duplicate rows all count, and texts are not
    truncated. Null and empty texts have no words, a missing ``lang`` defaults to ``und``, and other
    columns are ignored.
    """
    if min_count < 1 or max_words < 2:
        raise InputError("a phrase has at least two words and occurs at least once")
    phrases, word_totals = count_phrases(docs, min_count, max_words)
    parts = materialize(_count_split_parts(phrases), "phrase-parts")
    # Every phrase between a subsumed phrase and the one subsuming it is at least as frequent as the
    # latter, so checking prefixes and suffixes is sufficient.
    subsumed = parts.filter(
        f"100BD * a >= {subsumption_percent}BD * n AND contains(part, ' ')"
    )
    subsumed = subsumed.selectExpr("lang", "part AS phrase").distinct()
    scored = materialize(
        _score_weakest_splits(parts).join(subsumed, ["lang", "phrase"], "anti"),
        "scores",
    )
    ranked = with_rank(
        scored, ["lang"], [desc("score"), desc("a"), "phrase"], "rank", first=1
    )
    lang_counts = scored.groupBy("lang").count()
    return salted_lookup_join(
        ranked, word_totals, ["lang"], row_id=["rank"], sizes=lang_counts
    ).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _count_split_parts(phrases: DataFrame) -> DataFrame:
    """Split each phrase at every ``cut`` and return each ``side``'s ``part`` and count ``n``."""
    parts = (
        phrases.filter("contains(phrase, ' ')")
        .selectExpr("lang", "phrase", "n AS a", "size(split(phrase, ' ')) AS length")
        .selectExpr("*", "explode(sequence(1, length - 1)) AS cut")
        .selectExpr(
            "lang",
            "phrase",
            "a",
            "cut",
            "stack(2, 'l', substring_index(phrase, ' ', cut), "
            "'r', substring_index(phrase, ' ', cut - length)) AS (side, part)",
        )
    )
    part_counts = phrases.withColumnRenamed("phrase", "part")
    return salted_lookup_join(parts, part_counts, ["lang", "part"], row_id=["phrase"])


def _score_weakest_splits(parts: DataFrame) -> DataFrame:
    """Return each phrase's lowest-scoring split, using decimals to avoid 64-bit overflow."""
    side_counts = (
        expr(f"max(n) FILTER (WHERE side = '{side}') AS {side}") for side in "lr"
    )
    return (
        parts.groupBy("lang", "phrase", "a", "cut")
        .agg(*side_counts)
        .withColumn("score", expr(f"{2 * MAX_SCORE}BD * a div (1BD * l + r)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(struct("score", "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    )
