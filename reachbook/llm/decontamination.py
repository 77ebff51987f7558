"""Detect benchmark contamination in documents using approximate string matching.

Texts are normalized by lowercasing and collapsing each run of non-alphanumeric characters to one
space. Matching uses substring filtering and Myers' edit distance algorithm (see ``item_index``).

A compact benchmark index is shipped to the tasks that scan the corpus, so the corpus is neither
shuffled nor materialized. A benchmark too large for one index is split into blocks, with one scan
per block. Those scans materialize only their hits, and only rows that may match are joined to them.
"""

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    explode,
    length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from reachbook.errors import InputError
from reachbook.llm.arrays import to_python_list, parent_indices
from reachbook.llm.batches import iter_slices, apply_text_udf, text_hash, sanitize_text
from reachbook.llm.characters import LETTER, NUMBER, extract_lowercase_words
from reachbook.llm.item_index import ItemIndex
from reachbook.operators.columns import union_by_name
from reachbook.operators.joins import lookup_join
from reachbook.operators.sieve import sieve
from reachbook.workspace import materialize

ERROR_RATE = 0.1
# Shorter items, such as "No.", occur in ordinary text by chance, so they must match a whole line.
SHORT_ITEM_CHARS = 25
# Approximate number of benchmark characters matched per scan. This caps the index at 80 MB.
BLOCK_CHARS = 16_000_000

_LEAKS = "array<struct<item_id: long, distance: int>>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    short_item_chars: int = SHORT_ITEM_CHARS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``leaks``: each matched ``item_id`` and minimum ``distance``.

    An item matches if its Levenshtein distance to some substring of the text is at most
    ``error_rate`` times the item's length. Starting or ending mid-word counts as one edit. Items
    shorter than ``short_item_chars`` must match a whole line within the same tolerance.

    Texts are never truncated. Items with no letters or digits never match, nor do null or empty
    texts. Items with identical text are deduplicated, keeping the minimum id.
    """
    annotated = _with_leaks(
        docs.select("doc_id", "text"), benchmark, error_rate, short_item_chars
    )
    return annotated.select("row.doc_id", sort_array("leaks").alias("leaks"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    short_item_chars: int = SHORT_ITEM_CHARS,
) -> DataFrame:
    """Return the rows for which ``find_leaks`` finds no match, preserving all columns."""
    annotated = _with_leaks(docs, benchmark, error_rate, short_item_chars)
    return annotated.filter(size("leaks") == 0).select("row.*")


def normalize(texts: pa.Array) -> list[str]:
    """Normalize texts to lowercase alphanumeric words separated by single spaces."""
    batches = (
        extract_lowercase_words(texts[rows], made_of=(LETTER, NUMBER))
        for rows in iter_slices(texts)
    )
    return [
        text for words in batches for text in to_python_list(pc.binary_join(words, " "))
    ]


class BenchmarkMatcher:
    """Benchmark index that matches long items as substrings and short items as whole lines."""

    def __init__(self, items: pa.Table, error_rate: float, short_item_chars: int):
        ids = items["item_id"].to_pylist()
        texts = normalize(items["text"].combine_chunks())
        lengths = np.array(list(map(len, texts)))
        is_short = (lengths > 0) & (lengths < short_item_chars)
        self._longest_line = 2 * short_item_chars
        (self._short_ids, self._short), (self._long_ids, self._long) = (
            (
                list(compress(ids, mask)),
                ItemIndex(list(compress(texts, mask)), error_rate, full_match),
            )
            for mask, full_match in (
                (is_short, True),
                ((lengths > 0) & ~is_short, False),
            )
        )

    def leaks(self, texts: pa.Array) -> pa.ListArray:
        """Return the id and minimum edit distance of every item matched in each text."""
        leaks = [
            [
                (self._long_ids[item_idx], distance)
                for item_idx, distance in matches.items()
            ]
            for matches in self._long.search(normalize(texts))
        ]
        for (row, item_idx), distance in self._as_lines(texts).items():
            leaks[row].append((self._short_ids[item_idx], distance))
        return pa.array(
            leaks, pa.list_(pa.struct({"item_id": pa.int64(), "distance": pa.int32()}))
        )

    def _as_lines(self, texts: pa.Array) -> dict[tuple[int, int], int]:
        """Match short items against lines and return the minimum distance per (row, item index)."""
        min_distances = {}
        if len(self._short):
            line_lists = pc.split_pattern(texts, "\n")
            lines = normalize(line_lists.flatten())
            is_candidate = [0 < len(line) < self._longest_line for line in lines]
            rows = compress(parent_indices(line_lists).tolist(), is_candidate)
            for row, matches in zip(
                rows, self._short.search(list(compress(lines, is_candidate)))
            ):
                for item_idx, distance in matches.items():
                    min_distances[row, item_idx] = min(
                        distance, min_distances.get((row, item_idx), distance)
                    )
        return min_distances


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, error_rate: float, short_item_chars: int
) -> DataFrame:
    """Return each input row as a ``row`` struct alongside its ``leaks``."""
    if not 0 <= error_rate < 1:
        raise InputError("the error rate must be at least 0 and less than 1")
    items = benchmark.groupBy(sanitize_text().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    num_blocks = -(-(items.agg(F.sum(length("text"))).first()[0] or 1) // BLOCK_CHARS)

    def iter_leak_columns() -> Iterator[Column]:
        for block in range(num_blocks):
            block_items = items.filter(
                pmod(xxhash64("text"), num_blocks) == block
            ).toArrow()
            yield apply_text_udf(
                BenchmarkMatcher(block_items, error_rate, short_item_chars).leaks,
                _LEAKS,
            )

    row_struct = struct("*").alias("row")
    empty_leaks = array().cast(_LEAKS)
    if num_blocks == 1:
        return docs.select(row_struct, next(iter_leak_columns()).alias("leaks"))
    hits = union_by_name(
        [
            materialize(
                docs.select(text_hash(), explode(leak_col).alias("leak")).distinct(),
                "leaks",
            )
            for leak_col in iter_leak_columns()
        ]
    )
    leaks = hits.groupBy("text_hash").agg(collect_list("leak").alias("leaks"))
    rows = docs.select(row_struct, text_hash())
    hit_keys = hits.select("text_hash")
    candidates = lookup_join(sieve(rows, hit_keys), leaks, ["text_hash"], "left")
    annotated = union_by_name([candidates, sieve(rows, hit_keys, "anti")])
    return annotated.select("row", coalesce("leaks", empty_leaks).alias("leaks"))
