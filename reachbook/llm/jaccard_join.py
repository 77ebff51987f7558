"""Self-join documents on the Jaccard similarity of their word n-grams.

1. In one pass, reduce each text to a fingerprint of its shingle set and its LSH forest paths.
2. Deduplicate identical shingle sets, so exact duplicates add no cost to later steps.
3. Generate candidates (``forest``) and reread only their texts.
4. Merge overlapping groups (``families``) and prove their closest members similar (``cores``).
5. Verify the remaining candidates exactly (``tiles``), splitting very large groups (``crowds``).
6. Compute the connected components of the similar pairs (``stars``).

There are no false positives, and the false negative rate is bounded by ``LSHForest``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    min_by,
    monotonically_increasing_id,
    struct,
)

from reachbook.llm.arrays import to_list_array
from reachbook.llm.batches import (
    select_id_and_text,
    map_texts,
    text_hash,
    sanitize_text,
)
from reachbook.llm.cores import (
    CoreRule,
    all_connected,
    all_similar,
    summarize_cores,
    mark_cores,
    without_cores,
)
from reachbook.llm.families import merge_overlapping
from reachbook.llm.forest import LSHForest, find_candidate_groups, trie_paths
from reachbook.llm.shingles import shingle_sets
from reachbook.llm.stars import contract_to_stars
from reachbook.llm.survivors import dedup_order, deduplicate_by_text_hash
from reachbook.llm.tiles import (
    SimilarPairs,
    assign_to_groups,
    min_connected_ids,
    verify_tiles,
)
from reachbook.operators.joins import lookup_join, salted_lookup_join
from reachbook.operators.sieve import sieve
from reachbook.workspace import materialize


class JaccardJoin:
    """Find documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are lowercased and split on whitespace. A text with fewer words than a shingle is similar
    only to texts with the same words, so null and empty texts form one cluster. Each row is a
    separate document, even if ids are duplicated. A cluster is identified by its smallest
    ``doc_id``, which is null only if all its ids are null.

    The constructor generates candidates. Each method then verifies them.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        words_per_shingle: int = 5,
        forest: LSHForest = LSHForest(),
    ):
        self._docs = docs
        self._threshold = threshold
        self._words = words_per_shingle
        self._sketches = materialize(
            _sketch_documents(docs, words_per_shingle, forest), "sketches"
        )
        self._sets = materialize(_deduplicate_sets(self._sketches), "shingle-sets")
        members = merge_overlapping(
            find_candidate_groups(self._sets, threshold, forest)
        )
        members = members.join(self._sets, "set_id")
        self._members = materialize(members.drop("paths", "set_hash"), "candidates")
        texts = docs.select(text_hash(), sanitize_text().alias("text"))
        self._texts = sieve(texts, self._members.select("text_hash")).dropDuplicates(
            ["text_hash"]
        )

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``jaccard`` for each similar pair of distinct sets.

        A shingle set is identified by its smallest ``doc_id``, which is ``copy_of`` in ``classes``.
        """
        id_type = dict(self._docs.dtypes)["doc_id"]
        schema = f"left_id {id_type}, right_id {id_type}, jaccard double"
        return self._verify(without_cores(self._members), _list_pairs, schema)

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``n_links`` and ``copy_of`` for each row.

        ``class_id`` identifies the row's cluster, a connected component of the similarity graph.
        ``n_links`` counts the other rows directly similar to it, including exact duplicates.
        """
        sets = self._classified_sets(all_similar).selectExpr(
            "set_hash", "first.doc_id AS class_id", "n_links", "doc_id AS copy_of"
        )
        docs = self._sketches.select("doc_id", "set_hash", "row")
        return salted_lookup_join(docs, sets, ["set_hash"], row_id=["row"]).drop(
            "set_hash", "row"
        )

    def deduplicated(self) -> DataFrame:
        """Return the full row with the smallest id per cluster, breaking ties by smallest hash."""
        sets = (
            self._classified_sets(all_connected)
            .filter("n_links > 0")
            .select("set_hash", "first")
        )
        duplicate_texts = materialize(
            lookup_join(
                self._sketches.select("set_hash", "text_hash").distinct(),
                sets,
                ["set_hash"],
            ).selectExpr("text_hash", "text_hash != first.text_hash AS loses"),
            "contested-texts",
        )
        return deduplicate_by_text_hash(self._docs, duplicate_texts)

    def _verify(self, members: DataFrame, report, schema: str) -> DataFrame:
        assignments = assign_to_groups(
            members, self._texts, self._threshold, self._words
        )
        return verify_tiles(assignments, self._threshold, self._words, report, schema)

    def _classified_sets(self, rule: CoreRule) -> DataFrame:
        """Return each set with its documents' ``n_links`` and its cluster's ``first`` document.

        All members of a core count as linked, so nonzero counts are exact only for ``all_similar``.
        """
        members = mark_cores(
            self._members, self._texts, self._threshold, self._words, rule
        )
        verified = self._verify(
            members, _summarize_links, "set_id long, root long, links long"
        )
        link_counts = materialize(verified.union(summarize_cores(members)), "links")
        edges = link_counts.filter("root < set_id").withColumnRenamed("set_id", "node")
        roots = contract_to_stars(edges).selectExpr(
            "node AS set_id", "root", "0L AS links"
        )
        linked = (
            link_counts.unionByName(roots)
            .groupBy("set_id")
            .agg(F.min("root").alias("root"), F.sum("links").alias("links"))
            .join(self._sets.select("set_id", dedup_order().alias("own")), "set_id")
        )
        canonical = linked.groupBy("root").agg(F.min("own").alias("first"))
        return self._sets.join(
            lookup_join(linked, canonical, ["root"]), "set_id", "left"
        ).select(
            "set_hash",
            "doc_id",
            coalesce("first", dedup_order()).alias("first"),
            expr("coalesce(links, 0) + copies - 1 AS n_links"),
        )


def _sketch_documents(
    docs: DataFrame, words_per_shingle: int, forest: LSHForest
) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> list:
        sets = shingle_sets(texts, words_per_shingle)
        paths = to_list_array(
            trie_paths(sets, forest).ravel(), forest.trees * np.arange(len(sets) + 1)
        )
        fingerprints = list(map(xxhash.xxh3_128_digest, sets))
        return [fingerprints, list(map(len, sets)), pc.binary_length(texts), paths]

    hashed = select_id_and_text(docs).select("*", text_hash())
    schema = "set_hash binary, n_shingles long, n_bytes int, paths array<long>"
    return map_texts(hashed, sketch_batch, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return the first document per shingle set, with a ``copies`` count and a new ``set_id``."""
    document = struct("doc_id", "text_hash", "n_shingles", "n_bytes", "paths")
    return (
        sketches.groupBy("set_hash")
        .agg(count("*").alias("copies"), min_by(document, dedup_order()).alias("first"))
        .select(
            monotonically_increasing_id().alias("set_id"),
            "set_hash",
            "copies",
            "first.*",
        )
    )


def _summarize_links(tile: pa.Table, links: SimilarPairs) -> pa.Table:
    """Return the similar-document count and one spanning edge for each linked set in a tile."""
    ids = tile["set_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    src = np.append(links.left, links.right)
    dst = np.append(links.right, links.left)
    counts = np.bincount(src, copies[dst], len(tile)).astype(np.int64)
    summary = pa.table(
        {"set_id": ids, "root": min_connected_ids(ids, links), "links": counts}
    )
    return summary.filter(counts > 0)


def _list_pairs(tile: pa.Table, links: SimilarPairs) -> pa.Table:
    doc_ids = tile["doc_id"].take(links.left), tile["doc_id"].take(links.right)
    return pa.table(
        {
            "left_id": pc.min_element_wise(*doc_ids),
            "right_id": pc.max_element_wise(*doc_ids, skip_nulls=False),
            "jaccard": links.jaccard,
        }
    )
