"""Find all text pairs in a group at edit distance 1 or 2, without an all-pairs comparison.

Two such texts become equal when up to two characters are deleted from each (Bocek, Hunt and
Stiller, "Fast Similarity Search in Large Dictionaries", 2007), so only texts that share a *deletion
signature* are compared. Few deletions need to be tried. The first edit is at the end of the common
prefix, which is a branch point in the trie of the group's texts, and the last is at a branch point
in the trie of the reversed texts. Shared substrings have no branch points, so they add no cost.

In small groups, direct comparison is cheaper than generating signatures, so all texts share one.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    levenshtein,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from reachbook.operators.joins import salted_join, salted_lookup_join
from reachbook.session import shuffle_partitions
from reachbook.workspace import materialize

SMALL_GROUP_SIZE = 16


def find_near_pairs(texts: DataFrame, group_col: str, text_col: str) -> DataFrame:
    """Return the pairs within each group at a Levenshtein ``distance`` of 1 or 2, in code points.

    ``texts`` must have one row per group and text, both non-null. Each column except ``group_col``
    is returned twice, with suffix ``_a`` for the text that sorts first and ``_b`` for the other.
    """
    texts = materialize(texts, "texts")
    group_sizes = (
        texts.groupBy(group_col).agg(count("*").alias("_texts")).filter("_texts > 1")
    )
    with_sizes = salted_lookup_join(
        texts, group_sizes, [group_col], row_id=[text_col], rows_per_slice=1_000
    )
    with_sizes = materialize(
        with_sizes.withColumn("_id", monotonically_increasing_id()), "grouped-texts"
    )
    is_small_group = col("_texts") <= SMALL_GROUP_SIZE
    signatures = with_sizes.filter(is_small_group).select(
        *texts.columns, lit(0).cast("long").alias("_signature")
    )
    large_groups = (
        _deletion_signatures(with_sizes.filter(~is_small_group), group_col, text_col)
        .select(*signatures.columns)
        .distinct()
    )
    signatures = signatures.union(materialize(large_groups, "signatures"))

    value_cols = [column for column in texts.columns if column != group_col]
    left, right = (
        signatures.select(
            group_col,
            "_signature",
            *(col(name).alias(name + suffix) for name in value_cols),
        )
        for suffix in ("_a", "_b")
    )
    text_a = col(f"{text_col}_a")
    text_b = col(f"{text_col}_b")
    return (
        salted_join(left, right, [group_col, "_signature"])
        .filter(text_a < text_b)
        .withColumn("distance", levenshtein(text_a, text_b, threshold=2))
        .filter("distance > 0")
        .drop("_signature")
        .distinct()
    )


def _deletion_signatures(texts: DataFrame, group_col: str, text_col: str) -> DataFrame:
    """Hash variants of each text with up to two characters deleted.

    The first deletion is at a prefix branch point. The second is at the next character or at a
    suffix branch point. Either may be skipped.
    """
    past_end = f"length(`{text_col}`) + 1"
    variant = f"overlay(overlay(`{text_col}`, '', _last, 1), '', _first, 1)"
    return (
        texts.join(_branch_positions(texts, group_col, text_col), "_id")
        .repartition(shuffle_partitions(texts.sparkSession), "_id")
        .withColumn("_first", explode(expr(f"array_append(_forks, {past_end})")))
        .withColumn(
            "_last", explode(expr(f"_back_forks || array(_first + 1, {past_end})"))
        )
        .withColumn("_signature", xxhash64(expr(variant)))
    )


def _branch_positions(texts: DataFrame, group_col: str, text_col: str) -> DataFrame:
    """Find the positions where each text diverges from another with the same prefix or suffix."""
    trie_edges = (
        texts.repartition(shuffle_partitions(texts.sparkSession), "_id")
        .selectExpr(
            "*",
            f"posexplode(array(`{text_col}`, reverse(`{text_col}`))) AS (_back, _read)",
        )
        .withColumn("_at", explode(expr("sequence(1, length(_read) + 1)")))
        .selectExpr(
            "_id",
            "_back",
            "if(_back = 1, length(_read) + 1 - _at, _at) AS place",
            f"xxhash64(`{group_col}`, _back, left(_read, _at - 1)) AS node",
            "if(_at > length(_read), -1, ascii(substr(_read, _at, 1))) AS next",
        )
    )
    trie_nodes = trie_edges.groupBy("node").agg(
        expr("count(*) AS count"), expr("min(next) < max(next) AS fork")
    )
    branch_nodes = materialize(trie_nodes.filter("fork"), "forks")
    return (
        salted_lookup_join(
            trie_edges,
            branch_nodes,
            ["node"],
            "semi",
            row_id=["_id"],
            sizes=branch_nodes,
        )
        .groupBy("_id")
        .agg(
            expr("collect_list(place) FILTER (WHERE _back = 0) AS _forks"),
            expr(
                "collect_list(place) FILTER (WHERE _back = 1 AND place > 0) AS _back_forks"
            ),
        )
    )
