"""Merkle manifest: one root digest for a corpus, and a short inclusion proof for each document.

Each source has a tree of its documents, ordered by id. Its root is the source's *subroot*, and the
subroots, ordered by source, are the leaves of a top tree. A node is the hex-encoded SHA-256 of up
to sixteen children. The root of a single-leaf tree is the leaf itself.

Texts are read once and never shuffled, and one aggregation builds each level of all trees. Proofs
are generated for batches of adjacent leaves (see ``octopus``): each batch lists the nodes it cannot
derive, a single join fetches them, and the proofs are expanded in the task that uses them.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reachbook.llm.octopus import (
    ARITY,
    expand_proofs,
    missing_nodes,
    parent_level_width,
)
from reachbook.llm.ranking import with_rank
from reachbook.operators.columns import require_columns, union_by_name, drop_null_rows
from reachbook.operators.joins import lookup_join, salted_lookup_join
from reachbook.operators.running import with_running_aggregates
from reachbook.session import shuffle_partitions
from reachbook.workspace import materialize, write_table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# A proof takes about 1 KB per level, so this caps a batch's output at tens of megabytes.
BATCH_LEAVES = 2_048

_TOP_TREE = -1
_NODE = ("tree", "level", "position")
_LOCATION_COLUMNS = ("tree", "width", "position", "place")
_PROOF = (
    "subroot string, root string, proof array<struct<before: string, after: string>>"
)


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row's fields, encoding each as ``<byte length>:<value>``, or ``-`` if null."""
    values = (col(field).cast("string") for field in fields)
    prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(value, lit("-")) for value in prefixed)), 256)


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Recompute the root from a leaf. It matches the manifest only with that leaf's own proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def write_manifest(
    docs: DataFrame, folder: str, fields: Sequence[str] = FIELDS
) -> "Manifest":
    """Write the manifest of documents with ``doc_id``, ``source`` and ``fields`` to a new folder.

    Every row becomes a leaf, including duplicates, and texts are hashed in full. Null and empty
    values hash differently. Null sources and ids sort first, and rows sharing an id are ordered by
    digest. Other columns are ignored. An empty manifest has no root.
    """
    require_columns(docs, ["doc_id", "source", *fields], "documents")
    hashed = docs.select("doc_id", "source", leaf_digest(fields).alias("leaf"))
    digests = _materialize_with_row_ids(hashed, "leaf-digests")
    trees = materialize(_summarize_source_trees(digests), "trees")
    ranked = with_rank(digests, ["source"], ["doc_id", "leaf", "row"], "position")
    indexed = salted_lookup_join(
        ranked, trees, ["source"], row_id=["position"], sizes=trees
    ).selectExpr(
        *hashed.columns,
        "tree",
        "count AS width",
        "position",
        "leaves_before + position AS place",
    )
    leaves = write_table(indexed, f"{folder}/leaves")

    n_trees, max_width = trees.agg(count("*"), F.max("count")).first()
    source_levels = _build_levels(_as_nodes(leaves), max_width or 0)
    subroots = (
        union_by_name(source_levels)
        .where("width = 1")
        .selectExpr(
            f"{_TOP_TREE}L AS tree",
            "0 AS level",
            "tree AS position",
            f"{n_trees}L AS width",
            "digest",
        )
    )
    write_table(
        union_by_name([*source_levels[1:], *_build_levels(subroots, n_trees)]),
        f"{folder}/nodes",
    )
    return Manifest(docs.sparkSession, folder, fields)


class Manifest:
    """A stored manifest. ``leaves`` holds each row's ``doc_id``, ``source`` and ``leaf``."""

    def __init__(
        self, spark: SparkSession, folder: str, fields: Sequence[str] = FIELDS
    ):
        self.leaves = spark.read.parquet(f"{folder}/leaves")
        self._nodes = spark.read.parquet(f"{folder}/nodes")
        self._top = self._nodes.where(col("tree") == _TOP_TREE)
        self._fields = fields

    @cached_property
    def root(self) -> str | None:
        """The Merkle root of the corpus."""
        return self._top.where("width = 1").agg(F.max("digest")).first()[0]

    def prove(self, selected_leaves: DataFrame) -> DataFrame:
        """Add ``subroot``, ``root`` and ``proof`` columns to any subset of ``leaves``.

        A proof has one step per level, with the siblings ``before`` and ``after`` the path.
        """
        spark = selected_leaves.sparkSession
        n_trees = self._top.where("level = 0").count()
        n_partitions = shuffle_partitions(spark)
        batch_size = min(
            BATCH_LEAVES, self.leaves.count() // (4 * n_partitions) + ARITY
        )
        # Proofs are far larger than leaves, so Spark must not coalesce partitions by input size.
        batches = selected_leaves.withColumn("batch", expr(f"place div {batch_size}"))
        batches = batches.repartition(n_partitions, "batch")
        required = materialize(_find_required_nodes(batches, n_trees), "wanted-nodes")
        nodes = self._nodes.unionByName(_as_nodes(self.leaves)).drop("width")
        siblings = salted_lookup_join(
            required, nodes, _NODE, row_id=["batch"]
        ).repartition(n_partitions, "batch")
        return _with_proofs(batches, siblings, n_trees)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row of a full or partial copy of the corpus against the leaf for its id.

        Return the columns of ``prove``, plus ``folded_root`` (the root recomputed from the row's
        current content) and ``verified``. An unmatched row gets nulls and fails. Among rows sharing
        an id, unchanged rows are matched to their leaves first, so only changed rows fail.
        """
        paired = self._paired(docs).drop("row")
        proofs = self.prove(paired.where("leaf IS NOT NULL"))
        return (
            union_by_name([proofs, paired.where("leaf IS NULL").select("doc_id")])
            .withColumn("folded_root", compute_root_from_proof("presented"))
            .withColumn(
                "verified", coalesce(col("folded_root") == self.root, lit(False))
            )
            .drop("presented")
        )

    def missing(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``source`` and ``leaf`` for each manifest row missing from ``docs``.

        A copy is complete and unchanged if nothing is missing and all its rows pass ``verify``.
        """
        matched = drop_null_rows(self._paired(docs), "place")
        return self.leaves.join(matched, "place", "anti").select(
            "doc_id", "source", "leaf"
        )

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Diff against a previous manifest of the same fields, by ``doc_id`` and ``source``.

        ``added_rows`` and ``removed_rows`` count the leaves found only in this manifest or only in
        the previous one, including duplicates. ``change`` is ``added``, ``removed``, or ``changed``
        if both apply. A moved document is removed from one source and added to another, and nulls
        compare equal. No text is read, and sources with an unchanged subroot are skipped.
        """
        new = self._leaves_unlike(previous)
        old = previous._leaves_unlike(self)
        change_expr = (
            "if(removed_rows = 0, 'added', if(added_rows = 0, 'removed', 'changed'))"
        )
        return (
            union_by_name(
                [new.withColumn("sign", lit(1)), old.withColumn("sign", lit(-1))]
            )
            .groupBy("doc_id", "source", "leaf")
            .agg(F.sum("sign").alias("surplus"))
            .where("surplus != 0")
            .groupBy("doc_id", "source")
            .agg(
                expr("sum(greatest(surplus, 0)) AS added_rows"),
                expr("sum(greatest(-surplus, 0)) AS removed_rows"),
            )
            .withColumn("change", expr(change_expr))
        )

    def _leaves_unlike(self, other: "Manifest") -> DataFrame:
        """Return the leaves of sources whose subroot is missing or different in ``other``."""
        trees = lookup_join(
            self._subroots(), other._subroots(), ["source", "digest"], "anti"
        )
        trees = materialize(trees.select("tree", "count"), "differing-trees")
        return salted_lookup_join(
            self.leaves, trees, ["tree"], "semi", ["position"], sizes=trees
        )

    def _subroots(self) -> DataFrame:
        """Return each ``source`` with its ``tree`` id, leaf ``count`` and subroot ``digest``."""
        trees = self.leaves.where("position = 0").selectExpr(
            "source", "tree", "width AS count"
        )
        digests = self._top.where("level = 0").selectExpr("position AS tree", "digest")
        return lookup_join(trees, digests, ["tree"])

    def _paired(self, docs: DataFrame) -> DataFrame:
        """Return each row's digest as ``presented``, left-joined one-to-one to the leaves."""
        actual = docs.select("doc_id", leaf_digest(self._fields).alias("presented"))
        actual = _materialize_with_row_ids(actual, "presented")
        if not _has_duplicate_ids(actual, self.leaves):
            return materialize(
                lookup_join(actual, self.leaves, ["doc_id"], "left"), "paired-leaves"
            )
        expected = self.leaves.withColumn("presented", col("leaf"))
        by_digest = _match_rows_to_leaves(actual, expected, ["doc_id", "presented"])
        unchanged = drop_null_rows(by_digest, "place")
        changed = by_digest.where("place IS NULL").select(*actual.columns)
        unmatched_leaves = self.leaves.join(unchanged, "place", "anti")
        return unchanged.unionByName(
            _match_rows_to_leaves(changed, unmatched_leaves, ["doc_id"])
        )


def _materialize_with_row_ids(df: DataFrame, label: str) -> DataFrame:
    """Materialize with a unique ``row`` id, so heavily duplicated rows can be split into blocks."""
    return materialize(df.withColumn("row", monotonically_increasing_id()), label)


def _has_duplicate_ids(*dfs: DataFrame) -> bool:
    ids = [df.select("doc_id", lit(i).alias("side")) for i, df in enumerate(dfs)]
    return (
        union_by_name(ids).groupBy("doc_id", "side").count().where("count > 1").count()
        > 0
    )


def _match_rows_to_leaves(
    actual: DataFrame, leaves: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Match rows to leaves one-to-one per join key, in digest order. Extra rows get nulls."""
    actual = with_rank(actual, keys, ["presented", "row"], "nth")
    leaves = with_rank(leaves, keys, ["leaf", "place"], "nth")
    paired = lookup_join(actual, leaves, [*keys, "nth"], "left").drop("nth")
    return materialize(paired, "paired-leaves")


def _summarize_source_trees(digests: DataFrame) -> DataFrame:
    """Return each source's leaf ``count``, ``tree`` id and global offset (``leaves_before``)."""
    aggs = {
        "tree": (F.sum, lit(1).cast("long")),
        "leaves_before": (F.sum, col("count")),
    }
    running_totals = with_running_aggregates(
        digests.groupBy("source").count(), [], ["source"], aggs, None, False
    )
    return running_totals.fillna(0, list(aggs))


def _as_nodes(leaves: DataFrame) -> DataFrame:
    return leaves.selectExpr(
        "tree", "0 AS level", "position", "width", "leaf AS digest"
    )


def _build_levels(nodes: DataFrame, max_width: int) -> list[DataFrame]:
    """Return ``nodes`` and all levels above it. ``width`` is a tree's node count at that level."""
    if max_width <= 1:
        return [nodes]
    children = sort_array(collect_list(struct("position", "digest")))["digest"]
    parents = (
        nodes.where("width > 1")
        .groupBy(
            "tree",
            expr("level + 1 AS level"),
            expr(f"position div {ARITY} AS position"),
            expr(f"(width - 1) div {ARITY} + 1 AS width"),
        )
        .agg(sha2(array_join(children, ""), 256).alias("digest"))
    )
    return [
        nodes,
        *_build_levels(
            materialize(parents, "tree-level"), parent_level_width(max_width)
        ),
    ]


def _find_required_nodes(batches: DataFrame, n_trees: int) -> DataFrame:
    """Return the nodes each batch cannot derive, in both its source trees and the top tree."""

    def find_batch_nodes(key: tuple, leaves: pa.Table) -> pa.Table:
        known = defaultdict(set)
        for tree, width, position in _iter_rows(leaves, "tree", "width", "position"):
            known[tree, width].add(position)
            known[_TOP_TREE, n_trees].add(tree)
        nodes = [
            (key[0].as_py(), tree, *node)
            for (tree, width), positions in known.items()
            for node in missing_nodes(positions, width)
        ]
        return pa.Table.from_struct_array(pa.array(nodes, node_type))

    schema = StructType.fromDDL("batch long, tree long, level int, position long")
    node_type = pa.struct(to_arrow_schema(schema))
    return (
        batches.select("batch", *_LOCATION_COLUMNS)
        .groupBy("batch")
        .applyInArrow(find_batch_nodes, schema)
    )


def _with_proofs(batches: DataFrame, siblings: DataFrame, n_trees: int) -> DataFrame:
    def build_proofs(leaves: pa.Table, nodes: pa.Table) -> pa.Table:
        sibling_digests = defaultdict(dict)
        known = defaultdict(dict)
        subroots = {}
        source_proofs = {}
        for tree, level, position, digest in _iter_rows(nodes, *_NODE, "digest"):
            sibling_digests[tree][level, position] = digest
        for tree, width, position, leaf in _iter_rows(
            leaves, "tree", "width", "position", "leaf"
        ):
            known[tree, width][position] = leaf
        for (tree, width), digests in known.items():
            subroots[tree], source_proofs[tree] = expand_proofs(
                digests, width, sibling_digests[tree]
            )
        root, top_proofs = expand_proofs(subroots, n_trees, sibling_digests[_TOP_TREE])
        proofs = [
            (subroots[tree], root, source_proofs[tree][position] + top_proofs[tree])
            for tree, position in _iter_rows(leaves, "tree", "position")
        ]
        columns = (
            *leaves.select(leaf_schema.names).columns,
            *pa.array(proofs, proof_type).flatten(),
        )
        return pa.table(columns, schema.names)

    leaf_schema = batches.drop("batch", *_LOCATION_COLUMNS).schema
    proof_schema = StructType.fromDDL(_PROOF)
    schema = StructType([*leaf_schema, *proof_schema])
    proof_type = pa.struct(to_arrow_schema(proof_schema))
    return (
        batches.groupBy("batch")
        .cogroup(siblings.groupBy("batch"))
        .applyInArrow(build_proofs, schema)
    )


def _iter_rows(table: pa.Table, *columns: str) -> zip:
    return zip(*(table[column].to_pylist() for column in columns))
