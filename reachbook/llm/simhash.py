"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, STOC 2002).

1. Hash each text to a 64-bit fingerprint in one pass. The text itself is never stored or shuffled.
2. Deduplicate the fingerprints, so exact duplicates add no cost to later steps.
3. Index each fingerprint by its signature in every bit group, and probe the buckets within each
   group's threshold (``pigeonhole``). Bit groups and estimates are computed from all fingerprints.
4. Verify probes against their bucket, splitting large buckets into tiles. Each tile emits only
   enough edges to preserve connectivity, and these are merged into components (``stars``).

The search is exact: there are no false negatives or false positives.
"""

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from reachbook.errors import InputError
from reachbook.llm.arrays import offsets_from, find_runs, count_keys, to_utf8_buffer
from reachbook.llm.batches import select_id_and_text, map_texts, text_hash
from reachbook.llm.characters import translate
from reachbook.llm.pigeonhole import (
    BITS,
    Partitioning,
    unpack_bits,
    group_bits,
    histogram_slots,
    parts_for,
)
from reachbook.llm.stars import contract_to_stars, spanning_edges
from reachbook.llm.survivors import dedup_order, deduplicate_by_text_hash
from reachbook.operators.joins import lookup_join, salted_lookup_join
from reachbook.session import shuffle_partitions
from reachbook.workspace import materialize

WHITE_SPACE = b" \t\n\v\f\r"
SEED = 42
# Each tile compares roughly this many probes against the same number of indexed fingerprints.
TILE_SIDE = 1_024

_BUCKET_KEYS = ("part", "signature")


def simhash_components(
    docs: DataFrame, max_distance: int = 4, words_per_shingle: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for each row.

    Two fingerprints share an edge if their Hamming distance is at most ``max_distance``. Each
    connected component is labelled with its smallest ``doc_id``, or null if all its ids are null.

    Texts are never truncated. Null and empty texts have fingerprint 0, which is matched like any
    other. Duplicate rows are preserved, and other columns are ignored.
    """
    if not 0 <= max_distance < BITS or words_per_shingle < 1:
        raise InputError(
            f"the distance must be from 0 to {BITS - 1}, and a shingle needs a word"
        )
    size = words_per_shingle
    hashed = map_texts(
        select_id_and_text(docs), lambda t: [fingerprints(t, size)], "fingerprint long"
    )
    rows = materialize(
        hashed.withColumn("row", monotonically_increasing_id()), "fingerprints"
    )
    aggs = F.min("doc_id").alias("first"), count("*").alias("count")
    distinct = materialize(
        rows.groupBy("fingerprint").agg(*aggs), "distinct-fingerprints"
    )

    stars = contract_to_stars(
        hamming_edges(distinct.select("fingerprint"), max_distance)
    )
    members = (
        stars.union(stars.select("root", "root").distinct())
        .withColumnRenamed("node", "fingerprint")
        .join(distinct, "fingerprint")
    )
    root_labels = members.groupBy("root").agg(F.min("first").alias("name"))
    member_labels = lookup_join(members, root_labels, ["root"]).select(
        "fingerprint", "name"
    )
    components = distinct.join(member_labels, "fingerprint", "left").select(
        "fingerprint", coalesce("name", "first").alias("component_id")
    )
    labelled = salted_lookup_join(
        rows, components, ["fingerprint"], row_id=["row"], sizes=distinct
    )
    return labelled.drop("row")


def drop_simhash_duplicates(
    docs: DataFrame, max_distance: int = 4, words_per_shingle: int = 4
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, preserving all columns.

    Null ids sort last, and ties are broken by row hash. Duplicate rows collapse to one, as do all
    texts with no words. Texts are never truncated, and empty input yields empty output.
    """
    keyed = docs.select("doc_id", "text", text_hash()).select(
        dedup_order().alias("doc_id"), "text"
    )
    members = simhash_components(keyed, max_distance, words_per_shingle).selectExpr(
        "doc_id.text_hash", "doc_id.text_hash != component_id.text_hash AS loses"
    )
    duplicate_hashes = (
        members.groupBy("text_hash", "loses").count().filter("loses OR count > 1")
    )
    return deduplicate_by_text_hash(
        docs, materialize(duplicate_hashes, "contested-texts")
    )


def fingerprints(texts: pa.Array, words_per_shingle: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in over half its shingle hashes, with repeats."""
    hashes, counts = _shingle_hashes(texts, words_per_shingle)
    bin_offsets = np.repeat(256 * np.arange(len(texts)), counts)
    byte_to_bits = unpack_bits(np.arange(256))[:, :8].astype(np.int64)
    votes = np.hstack(
        [
            np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
            @ byte_to_bits
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
    )
    return np.packbits(2 * votes > counts[:, None], bitorder="little").view("<i8")


def hamming_edges(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return enough edges (``root`` < ``node``) to connect fingerprints within ``max_distance``."""
    entries = _bucket_entries(
        fingerprints_df, fit_partitioning(fingerprints_df, max_distance)
    )
    block_counts = (
        ceil(count_if(col("asks") == is_probe) / TILE_SIDE).alias(axis)
        for axis, is_probe in (("down", True), ("across", False))
    )
    hot_keys = entries.groupBy(*_BUCKET_KEYS).agg(
        count("*").alias("count"), *block_counts
    )
    hot_keys = materialize(hot_keys.filter("down > 1 OR across > 1"), "large-buckets")

    def block_expr(axis: str, is_own_axis: str) -> str:
        """Build SQL to hash an entry to a block on its own axis, or replicate it on the other."""
        n_blocks = f"greatest({axis}, 1)"
        hashed_block = f"array(pmod(xxhash64(fingerprint), {n_blocks}))"
        return (
            f"explode(if({is_own_axis}, {hashed_block}, sequence(0, {n_blocks} - 1)))"
        )

    tile_keys = *_BUCKET_KEYS, "down", "across"
    tiles = (
        salted_lookup_join(
            entries, hot_keys, _BUCKET_KEYS, "left", ["fingerprint"], sizes=hot_keys
        )
        .withColumn("down", expr(block_expr("down", "asks")))
        .withColumn("across", expr(block_expr("across", "NOT asks")))
        .select(*tile_keys, "fingerprint", "asks")
        # Tile cost is quadratic in its size, so stop Spark from coalescing partitions by byte size.
        .repartition(shuffle_partitions(fingerprints_df.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            expr("collect_list(fingerprint) FILTER (WHERE asks) AS asking"),
            expr("collect_list(fingerprint) FILTER (WHERE NOT asks) AS filed"),
        )
        .filter("array_min(filed) < array_max(asking)")
    )

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                _tile_edges(
                    probes.values.to_numpy(), indexed.values.to_numpy(), max_distance
                )
                for probes, indexed in zip(*batch.columns)
            ]
            nodes, roots = spanning_edges(*map(np.concatenate, zip(*edges)))
            yield pa.record_batch({"node": nodes, "root": roots})

    return tiles.select("asking", "filed").mapInArrow(
        verify_tiles, "node long, root long"
    )


def fit_partitioning(df: DataFrame, max_distance: int) -> Partitioning:
    """Group bits by pairwise agreement across all fingerprints and build a histogram per group."""

    def sum_bit_agreement(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        signs = 2.0 * unpack_bits(values) - 1
        return np.arange(BITS**2), (signs.T @ signs).ravel().astype(np.int64)

    def build_histograms(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return count_keys(np.concatenate(histogram_slots(values, bit_groups)))

    agreement = np.bincount(
        *_sum_batch_counts(df, sum_bit_agreement), BITS**2
    ).reshape(BITS, BITS)
    bit_groups = group_bits(agreement, parts_for(agreement[0, 0], max_distance))
    return Partitioning(
        bit_groups, *_sum_batch_counts(df, build_histograms), max_distance
    )


def _sum_batch_counts(
    df: DataFrame, count_fn: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``count_fn`` to each batch of fingerprints and sum the resulting counts by slot."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(count_fn(batch["fingerprint"].to_numpy())), ["slot", "n"]
            )

    sums = (
        df.mapInArrow(count_batches, "slot long, n long")
        .groupBy("slot")
        .sum("n")
        .toArrow()
    )
    return sums[0].to_numpy(), sums[1].to_numpy()


def _bucket_entries(df: DataFrame, partitioning: Partitioning) -> DataFrame:
    """Expand each fingerprint into per-bucket index and probe entries; ``asks`` flags probes."""

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, signatures, queries in partitioning.probes(
                batch["fingerprint"].to_numpy()
            ):
                columns = [queries, np.full(len(queries), part, np.int32), signatures]
                yield pa.record_batch(columns, ["fingerprint", *_BUCKET_KEYS])

    signatures = array(
        *(col("fingerprint").bitwiseAND(mask) for mask in partitioning.masks)
    )
    indexed = df.select("fingerprint", posexplode(signatures), lit(False))
    probes = df.mapInArrow(
        generate_probes, "fingerprint long, part int, signature long"
    )
    return probes.withColumn("asks", lit(True)).union(indexed)


def _tile_edges(
    probes: np.ndarray, indexed: np.ndarray, distance: int
) -> tuple[np.ndarray, ...]:
    """Return a tile's edges. Both endpoints find each match, so only the larger one emits it."""
    rows, cols = np.nonzero(
        np.bitwise_count((probes[:, None] ^ indexed).view("u8")) <= distance
    )
    nodes, roots = probes[rows], indexed[cols]
    nodes, roots = nodes[roots < nodes], roots[roots < nodes]
    return spanning_edges(nodes, roots) if len(nodes) > len(probes) else (nodes, roots)


def _shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every shingle and the shingle count per text.

    A text with at least one word but fewer than ``size`` forms a single shingle.
    """
    data, offsets = to_utf8_buffer(pc.ascii_lower(texts))
    in_word = translate(data, ~np.isin(range(256), list(WHITE_SPACE))).view(bool)
    starts, ends = find_runs(in_word, offsets)
    normalized = np.insert(data[in_word], np.cumsum(ends - starts), ord(" ")).tobytes()
    byte_pos = offsets_from(ends - starts + 1)
    first_words = np.searchsorted(starts, offsets)

    n_words = np.diff(first_words)
    counts = np.maximum(n_words - size + 1, n_words > 0)
    start_idx = np.arange(counts.sum()) + np.repeat(
        (first_words - offsets_from(counts))[:-1], counts
    )
    stop_idx = start_idx + np.repeat(np.minimum(n_words, size), counts)
    spans = map(
        slice, memoryview(byte_pos[start_idx]), memoryview(byte_pos[stop_idx] - 1)
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(normalized.__getitem__, spans), repeat(SEED)
    )
    return np.fromiter(hashes, "<u8", len(start_idx)), counts
