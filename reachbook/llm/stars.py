"""Connected components using the large-star/small-star algorithm (Kiveris et al., SoCC 2014).

Each step is an aggregation and a join, so a node's neighbours never have to fit in one task and
edges are never collected to the driver. The edge count never increases.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from reachbook.operators.joins import lookup_join
from reachbook.workspace import materialize


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract edges (``root`` < ``node``) until each node points to its component's minimum."""
    edges = materialize(edges.select("node", "root").distinct(), "stars")
    while not _is_star_forest(edges):
        edges = materialize(_small_star_step(_large_star_step(edges)), "stars")
    return edges


def spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to its component's minimum, using local union-find."""
    ids, endpoints = np.unique(np.append(left, right), return_inverse=True)
    (left, right), parent = endpoints.reshape(2, -1), np.arange(len(ids))
    while (unmerged := parent[left] != parent[right]).any():
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return ids[ids[parent] < ids], ids[parent][ids[parent] < ids]


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (vertex, points)"
    )
    vertices = endpoints.groupBy("vertex").agg(
        expr("any(points) AND count(*) > 1 AS tangled")
    )
    return not vertices.filter("tangled").count()


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    joined = lookup_join(edges, min_neighbours, ["root"], "left")
    return joined.selectExpr("node", "coalesce(smallest, root) AS root")


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    joined = lookup_join(edges, min_neighbours, ["node"])
    return joined.selectExpr(
        "if(root = smallest, node, root) node", "smallest root"
    ).distinct()
