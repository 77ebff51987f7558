"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its minimum-hash neighbour and drops the resulting self-loops.
The graph shrinks by a constant factor per iteration regardless of its shape, so long chains take
O(log n) iterations and the total cost is dominated by the first few.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from reachbook.operators.joins import salted_lookup_join
from reachbook.workspace import materialize

# Once the graph is this small, finish on the driver to avoid a dozen tiny iterations.
MAX_UNION_FIND_EDGES = 50_000


def build_star_edges(members: DataFrame, node_col: str, group_col: str) -> DataFrame:
    """Build edges ``a``, ``b`` that connect each group's nodes as a star rather than all pairs."""
    members = members.select(node_col, group_col).distinct()
    hubs = (
        members.groupBy(group_col)
        .agg(F.min(node_col).alias("a"), F.max(node_col).alias("_greatest"))
        .filter("a < _greatest")
    )
    edges = salted_lookup_join(members, hubs, [group_col], row_id=[node_col])
    return edges.select("a", col(node_col).alias("b"))


def connected_components(
    edges: DataFrame, max_driver_edges: int = MAX_UNION_FIND_EDGES
) -> DataFrame:
    """Label each non-isolated ``node`` with its component's smallest node and ``size``."""
    contractions = []
    edges = _normalize_edges(edges)
    while not contractions or edges.count() > max_driver_edges:
        contractions.append(
            materialize(_min_hash_labels(edges, seed=len(contractions)), "merged-nodes")
        )
        edges = materialize(_relabel(edges, "a", contractions[-1]), "half-merged-edges")
        edges = _normalize_edges(_relabel(edges, "b", contractions[-1]))

    labels = _label_with_union_find(edges)
    for contraction in reversed(contractions):
        labels = materialize(_relabel(contraction, "label", labels), "component-labels")
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return salted_lookup_join(labels, components, ["label"], row_id=["node"]).drop(
        "label"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(ordered.distinct(), "edges")


def _min_hash_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the minimum-hash node among itself and its neighbours."""
    endpoints = (
        struct(xxhash64(lit(seed), column), col(column).alias("label"))
        for column in "ab"
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("best")
        )
        .groupBy("node")
        .agg(F.min("best")["label"].alias("label"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    labelled = salted_lookup_join(
        df, labels.toDF(column, "_new"), [column], "left", row_id=df.columns
    )
    return labelled.withColumn(column, coalesce("_new", column)).drop("_new")


def _label_with_union_find(edges: DataFrame) -> DataFrame:
    """Label components with union-find on the driver. The caller must check the graph's size."""
    table = edges.toArrow()
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in zip(table["a"].to_pylist(), table["b"].to_pylist()):
        parent[find_root(a)] = find_root(b)
    columns = {"node": list(parent), "label": [find_root(node) for node in parent]}
    schema = pa.schema([(name, table["a"].type) for name in columns])
    return edges.sparkSession.createDataFrame(pa.table(columns, schema))
