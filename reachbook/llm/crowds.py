"""Split very large candidate groups into components without separating any similar pair.

Documents that quote the same passage land under one trie node even though few of them are similar,
and tiled verification would compare every pair. Prefix filtering avoids this: with shingles ordered
by frequency within the group, two similar sets must share one of their rarest shingles (Chaudhuri,
Ganti and Kaushik, ICDE 2006), while the quoted passage's shingles are the most frequent. Sets are
connected through their rarest shingles in linear time, and only sets in the same connected
component need to be compared.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    monotonically_increasing_id,
    row_number,
)

from reachbook.llm.batches import map_texts
from reachbook.llm.shingles import shingle_sets
from reachbook.llm.stars import contract_to_stars
from reachbook.operators.joins import salted_lookup_join
from reachbook.workspace import materialize


def split_large_groups(
    members: DataFrame, threshold: float, words_per_shingle: int
) -> DataFrame:
    """Add a ``part`` column that is equal for rows with the same ``leader`` and similar ``text``."""

    def hash_shingles(texts: pa.Array) -> list:
        return [
            [hashes.view(np.int64) for hashes in shingle_sets(texts, words_per_shingle)]
        ]

    members = materialize(
        members.withColumn("node", monotonically_increasing_id()), "crowds"
    )
    shingles = map_texts(
        members.select("node", "leader", "text"), hash_shingles, "shingles array<long>"
    )
    shingles = shingles.selectExpr(
        "node", "leader", "size(shingles) AS size", "explode(shingles) AS hash"
    )
    shingles = shingles.selectExpr("node", "size", "xxhash64(leader, hash) AS shingle")
    shared = materialize(
        shingles.groupBy("shingle").count().filter("count > 1"), "shared-shingles"
    )

    # Similar sets share at least a `threshold` fraction of their shingles, so at least one shared
    # shingle has rank / size >= threshold in both sets.
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    rarest = materialize(
        salted_lookup_join(shingles, shared, ["shingle"], row_id=["node"], sizes=shared)
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") / col("size") >= threshold)
        .select("node", "shingle"),
        "rarest-shingles",
    )
    roots = rarest.groupBy("shingle").agg(F.min("node").alias("root"))
    edges = salted_lookup_join(rarest, roots, ["shingle"], row_id=["node"]).filter(
        "root < node"
    )
    components = members.join(contract_to_stars(edges), "node", "left")
    return components.withColumn("part", coalesce("root", "node")).drop("node", "root")
