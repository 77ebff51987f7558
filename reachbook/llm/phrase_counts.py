"""Exact per-language counts of all frequent phrases in a corpus, one phrase length at a time.

Frequent words are ranked, and each text is encoded as a sequence of ranks. Adjacent ranks are
counted as pairs (see ``pair_tiles``). The frequent pairs are then ranked, producing a new sequence
with an id at each position where one starts. Two adjacent entries in that sequence overlap to form
a trigram, and so on. An n-gram is therefore counted only if its (n-1)-gram prefix and suffix are
both frequent (Apriori pruning).

For each length, tasks receive the ids of the most frequent phrases and a Bloom filter of the
remaining frequent ones. Both are bounded in size. If a prefix or suffix has no id but passes the
filter, the phrase is counted as a string instead, so the size limits never affect the result. Texts
are not shuffled.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reachbook.llm.arrays import (
    offsets_from,
    to_python_list,
    find_runs,
    strings,
    to_utf8_buffer,
)
from reachbook.llm.batches import sliced, use_small_batches, sanitize_text
from reachbook.llm.characters import translate
from reachbook.llm.pair_tiles import (
    ID_BITS,
    PAIRS_PER_STEP,
    pairs_to_cells,
    count_cells,
    partition_by_key,
    choose_bucket_count,
    cells_to_pairs,
    merge_counts,
)
from reachbook.llm.ranking import is_among_most_frequent
from reachbook.operators.columns import ensure_column, union_by_name
from reachbook.session import shuffle_partitions
from reachbook.workspace import materialize

# Word delimiters. Those in STOPS also terminate a phrase.
BLANKS = b" \t"
STOPS = b".,;:!?\n\v\f\r"
UNKNOWN_LANGUAGE = "und"

# Together these cap the data sent to a task at about 30 MB per phrase length.
RANKED_PHRASES = 1 << ID_BITS
RANKED_WORD_BYTES = 48
FILTER_WORDS = 1 << 21

_ODD_MIXER = np.uint64(0x9E3779B97F4A7C15)
_BUCKET_SCHEMA = "lane long, cells array<long>, langs array<string>, phrases array<string>, n array<int>"


class PhraseCounts(NamedTuple):
    """Frequent ``phrases`` (``lang``, ``phrase``, ``n``) and total ``words`` per language."""

    phrases: DataFrame
    words: DataFrame


class Level(NamedTuple):
    """Lookup structures sent to tasks for the frequent phrases of one length.

    ``ranked`` holds the keys of the most frequent phrases in rank order. A key is either a word and
    its language, or the cell of a phrase's prefix and suffix. ``others`` is a Bloom filter of the rest.
    """

    ranked: pd.Index
    others: np.ndarray


def count_phrases(docs: DataFrame, min_count: int, max_words: int) -> PhraseCounts:
    """Count words and phrases of up to ``max_words`` that occur at least ``min_count`` times."""
    use_small_batches(docs.sparkSession)
    lang = make_valid_utf8(coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)))
    docs = ensure_column(docs, "lang", "string")
    texts = docs.select(lang.alias("lang"), sanitize_text().alias("text"))
    vocabulary = materialize(_count_words(texts), "words")
    frequent_dfs = [vocabulary.where(col("n") >= min_count)]
    levels = []
    while len(frequent_dfs) < max_words and (
        occurrences := frequent_dfs[-1].agg(F.sum("n")).first()[0]
    ):
        level, ranked_phrases = _rank(frequent_dfs[-1], length=len(frequent_dfs))
        levels.append(level)
        next_df = _count_longer_phrases(
            texts, tuple(levels), ranked_phrases, occurrences, min_count
        )
        frequent_dfs.append(materialize(next_df, "phrases"))
    return PhraseCounts(
        union_by_name(frequent_dfs).select("lang", "phrase", "n"),
        vocabulary.groupBy("lang").agg(F.sum("n").alias("n")),
    )


class _Words:
    """A batch's words, flattened and dictionary-encoded as ``codes`` into ``spellings`` and ``langs``.

    ``continues`` flags, for every word except the last, whether a phrase can extend to the next word.
    """

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = to_utf8_buffer(pc.ascii_lower(batch["text"]))
        is_word_byte = translate(data, ~np.isin(range(256), list(BLANKS + STOPS))).view(
            bool
        )
        stop_positions = np.flatnonzero(
            translate(data, np.isin(range(256), list(STOPS))).view(bool)
        )
        starts, ends = find_runs(is_word_byte, offsets)
        is_segment_start = np.zeros(len(starts) + 1, bool)
        is_segment_start[
            np.searchsorted(starts, np.append(offsets, stop_positions))
        ] = True
        self.continues = ~is_segment_start[1:-1]

        words = strings(
            data[is_word_byte], offsets_from(ends - starts)
        ).dictionary_encode()
        langs = batch["lang"].dictionary_encode()
        lang_ids = np.repeat(
            langs.indices.to_numpy(), np.diff(np.searchsorted(starts, offsets))
        )
        self.codes, packed_keys = pd.factorize(
            lang_ids.astype(np.int64) << 32 | words.indices.to_numpy()
        )
        self.langs = langs.dictionary.take(packed_keys >> 32)
        self.spellings = words.dictionary.take(packed_keys & 0xFFFFFFFF)

    def hashes(self, keys: list[str]) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams starting at each word, for n = 1, 2, and so on."""
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, map(str.encode, keys)), np.uint64
        )
        hashes = hashes[self.codes]
        while True:
            yield hashes
            hashes = (hashes[:-1] ^ hashes[:-1] >> np.uint64(29)) * _ODD_MIXER + hashes[
                1:
            ]

    def longer_phrases(self, levels: Sequence[Level]) -> tuple[np.ndarray, pa.Table]:
        """Return the next level's candidate phrases: as cells where possible, otherwise as strings."""
        keys = _word_keys(self.spellings, self.langs)
        ids = levels[0].ranked.get_indexer(keys)[self.codes]
        is_candidate = None
        hashes_by_length = self.hashes(keys)
        for level, hashes in zip(levels, hashes_by_length):
            if is_candidate is not None:
                ids = np.full(len(hashes), -1)
                ids[has_cell] = level.ranked.get_indexer(cells)
            words, bits = _filter_bits(hashes, len(level.others))
            maybe_frequent = (ids >= 0) | (level.others[words] & bits == bits)
            can_extend = (
                self.continues
                if is_candidate is None
                else is_candidate[:-1] & is_candidate[1:]
            )
            is_candidate = can_extend & maybe_frequent[:-1] & maybe_frequent[1:]
            has_cell = is_candidate & (ids[:-1] >= 0) & (ids[1:] >= 0)
            cells = pairs_to_cells(ids[:-1][has_cell], ids[1:][has_cell])
        positions = np.flatnonzero(is_candidate & ~has_cell)
        words = (
            self.spellings.take(self.codes[positions + offset])
            for offset in range(len(levels) + 1)
        )
        return cells, pa.table(
            {
                "hash": next(hashes_by_length)[positions],
                "langs": self.langs.take(self.codes[positions]),
                "phrases": pc.binary_join_element_wise(*words, " "),
                "n": np.ones(len(positions), np.int32),
            }
        )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in map(_Words, sliced(batches)):
            counts = np.bincount(words.codes)
            yield pa.record_batch(
                {"lang": words.langs, "phrase": words.spellings, "n": counts}
            )

    partial_counts = texts.mapInArrow(
        count_partition, "lang string, phrase string, n long"
    )
    return partial_counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _rank(frequent_df: DataFrame, length: int) -> tuple[Level, pa.Table]:
    """Return the ``Level`` for the frequent phrases of one length, and a table of its ranked phrases."""
    if length == 1:
        eligible = octet_length("phrase") + octet_length("lang") <= RANKED_WORD_BYTES
    else:
        eligible = isnotnull("cell")
    top_df = frequent_df.where(
        eligible
        & is_among_most_frequent(frequent_df.where(eligible), "n", RANKED_PHRASES)
    )
    ranked = top_df.toArrow().sort_by([("n", "descending")])
    if length == 1:
        keys = pd.Index(_word_keys(ranked["phrase"], ranked["lang"]), dtype=object)
    else:
        keys = pd.Index(ranked["cell"].to_numpy())
    bloom_filter = _build_bloom_filter(
        frequent_df.join(top_df, ["lang", "phrase"], "anti"), length
    )
    return Level(keys, bloom_filter), ranked.select(["lang", "phrase"])


def _build_bloom_filter(phrases: DataFrame, length: int) -> np.ndarray:
    def compute_filter_bits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for words in map(_Words, sliced(batches)):
            hashes_by_length = words.hashes(_word_keys(words.spellings, words.langs))
            hashes = [next(hashes_by_length) for _ in range(length)][-1]
            indices, bits = _filter_bits(hashes[::length], size)
            yield pa.record_batch({"word": indices, "bits": bits.view(np.int64)})

    texts = materialize(
        phrases.selectExpr("lang", "phrase AS text"), "unranked-phrases"
    )
    size = min(1 << (texts.count() // 4).bit_length(), FILTER_WORDS)
    bits_df = (
        texts.mapInArrow(compute_filter_bits, "word long, bits long")
        .groupBy("word")
        .agg(bit_or("bits"))
    )
    indices, bits = (column.to_numpy() for column in bits_df.toArrow().columns)
    bloom_filter = np.zeros(size, np.uint64)
    bloom_filter[indices] = bits.view(np.uint64)
    return bloom_filter


def _count_longer_phrases(
    texts: DataFrame,
    levels: Sequence[Level],
    ranked_phrases: pa.Table,
    max_candidates: int,
    min_count: int,
) -> DataFrame:
    """Count the frequent phrases of the next length. ``cell`` is set if prefix and suffix have ids."""
    num_partitions = shuffle_partitions(texts.sparkSession)
    cell_buckets = range(
        choose_bucket_count(min(max_candidates, 1 << 2 * ID_BITS), num_partitions)
    )
    string_buckets = range(-choose_bucket_count(max_candidates, num_partitions), 0)
    schema = to_arrow_schema(StructType.fromDDL(_BUCKET_SCHEMA))

    def aggregate_into_buckets(
        buffer: list[tuple[np.ndarray, pa.Table]],
    ) -> Iterator[pa.RecordBatch]:
        cells, counts = count_cells(np.concatenate([cells for cells, _ in buffer]))
        string_counts = _sum_counts(
            pa.concat_tables(string_counts for _, string_counts in buffer)
        )
        columns = {
            name: string_counts[name].combine_chunks()
            for name in ("langs", "phrases", "n")
        }
        for bucketed in (
            partition_by_key(
                cells, cell_buckets, cells=pa.array(cells), n=pa.array(counts)
            ),
            partition_by_key(
                string_counts["hash"].to_numpy(), string_buckets, **columns
            ),
        ):
            null_columns = {
                field.name: pa.nulls(len(bucketed["lane"]), field.type)
                for field in schema
            }
            yield pa.record_batch(
                list((null_columns | bucketed).values()), schema=schema
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for words in map(_Words, sliced(batches)):
            buffer.append(words.longer_phrases(levels))
            if (
                sum(len(cells) + len(string_counts) for cells, string_counts in buffer)
                >= PAIRS_PER_STEP
            ):
                yield from aggregate_into_buckets(buffer)
                buffer = []
        if buffer:
            yield from aggregate_into_buckets(buffer)

    def merge_bucket(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if key[0].as_py() in cell_buckets:
            yield from _frequent_cells(batches, ranked_phrases, min_count).to_batches()
        else:
            yield from _frequent_spellings(batches, min_count).to_batches()

    buckets = (
        texts.mapInArrow(count_partition, _BUCKET_SCHEMA)
        .repartition(num_partitions, "lane")
        .groupBy("lane")
    )
    return buckets.applyInArrow(
        merge_bucket, "lang string, phrase string, n long, cell long"
    )


def _frequent_cells(
    lane: Iterator[pa.RecordBatch], ranked_phrases: pa.Table, min_count: int
) -> pa.Table:
    cells, counts = merge_counts(
        (batch["cells"].flatten().to_numpy(), batch["n"].flatten().to_numpy())
        for batch in lane
    )
    cells = cells[counts >= min_count]
    counts = counts[counts >= min_count]
    prefixes, suffixes = map(ranked_phrases.take, cells_to_pairs(cells))
    last_words = pc.replace_substring_regex(suffixes["phrase"], ".* ", "")
    phrases = pc.binary_join_element_wise(prefixes["phrase"], last_words, " ")
    return pa.table(
        {"lang": prefixes["lang"], "phrase": phrases, "n": counts, "cell": cells}
    )


def _frequent_spellings(lane: Iterator[pa.RecordBatch], min_count: int) -> pa.Table:
    entries = pa.Table.from_batches(lane).select(["langs", "phrases", "n"])
    totals = _sum_counts(
        pa.table(list(map(pc.list_flatten, entries.columns)), ["lang", "phrase", "n"])
    )
    frequent = totals.filter(pc.greater_equal(totals["n"], min_count))
    return frequent.append_column("cell", pa.nulls(len(frequent), pa.int64()))


def _sum_counts(counts: pa.Table) -> pa.Table:
    """Sum ``n``, grouping by all other columns."""
    groups = counts.group_by(counts.drop_columns("n").column_names, use_threads=False)
    return groups.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})


def _word_keys(words: pa.Array, langs: pa.Array) -> list[str]:
    return to_python_list(pc.binary_join_element_wise(words, langs, " "))


def _filter_bits(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's Bloom filter word index and two-bit mask. ``size`` must be a power of two."""
    one, low_mask = np.uint64(1), np.uint64(63)
    bits = one << (hashes & low_mask) | one << (hashes >> np.uint64(6) & low_mask)
    return (hashes >> np.uint64(32)).view(np.int64) & (size - 1), bits
