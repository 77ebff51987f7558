"""Queries that run the corpus operators on a data directory. Each takes ``(spark, data_dir)``.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url). Vocabulary files are read from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
import zlib
from functools import reduce
from itertools import pairwise
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    arrow_udf,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from reachbook.errors import InputError
from reachbook.llm.arrays import list_offsets
from reachbook.llm.batches import sanitize_text
from reachbook.llm.bpe import encode_documents, load_tokenizer
from reachbook.llm.collocations import mine_collocations
from reachbook.llm.decontamination import find_leaks
from reachbook.llm.jaccard_join import JaccardJoin
from reachbook.llm.manifest import write_manifest
from reachbook.llm.quality import BASE_RULES, breaks, evaluate_quality
from reachbook.llm.sharding import shuffle_into_shards, write_shards
from reachbook.llm.simhash import simhash_components
from reachbook.llm.token_counts import count_tokens
from reachbook.llm.token_files import read_token_files, write_token_files
from reachbook.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from reachbook.llm.url_filter import UrlRule, classify_urls, train_url_model
from reachbook.llm.url_labels import generate_seed_labels
from reachbook.llm.word_encoder import WordEncoder
from reachbook.sources.tables import read_table
from reachbook.workspace import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_ID = 1
TOKEN_LIMIT = 512
SHARDS = 24
ROW_OVERHEAD_BYTES = 8
PHRASES_PER_LANGUAGE = 2_000
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    tokenizer = load_tokenizer(vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    return encode_documents(
        _read_documents(spark, data_dir), tokenizer, decode=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and failed quality rules."""
    quality_df = evaluate_quality(_read_documents(spark, data_dir))
    base_failed = reduce(or_, map(breaks, BASE_RULES))
    return quality_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        *("kept", "n_capitals", "n_stop_words", "n_lines"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    clusters = JaccardJoin(_read_documents(spark, data_dir)).classes()
    return clusters.select("doc_id", "class_id", "n_links")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to equal-sized shards in random order and summarize each written row."""
    sharded_df = shuffle_into_shards(
        _read_documents(spark, data_dir), SHARDS, stored=True
    )
    return write_shards(sharded_df, new_scratch_path(spark, "shards")).select(
        "doc_id",
        (octet_length(sanitize_text()).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(sanitize_text().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token ids to binary files, then read them back and summarize each document."""
    encoder = WordEncoder(vocabulary_path(WORD_VOCABULARY, tokenizer_dir))
    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(_read_documents(spark, data_dir), output_dir, encoder, END_ID)
    return read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        size("token_ids").cast("long").alias("n_tokens"),
        _ids_crc32("token_ids").alias("ids_crc32"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labels: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on labelled URLs."""
    model = train_url_model(generate_seed_labels(spark) if labels is None else labels)
    return classify_urls(read_table(spark, data_dir, "pages"), model, URL_RULES)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the matched items and minimum distance."""
    leaks = find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return leaks.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        array_min("leaks.distance").alias("least_distance"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    tokenizer = load_tokenizer(vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    counts = count_tokens(_read_documents(spark, data_dir), tokenizer)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a quarter of the labels for evaluation."""
    docs = _read_documents(spark, data_dir)
    return score_toxicity(docs, build_toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def manifest_audit(spark: SparkSession, data_dir: str, copy: DataFrame) -> DataFrame:
    """Write the documents' manifest and verify each row of ``copy`` using its Merkle proof."""
    manifest = write_manifest(
        _read_documents(spark, data_dir), new_scratch_path(spark, "manifest")
    )
    siblings = transform("proof", lambda step: concat(step["before"], step["after"]))
    return manifest.verify(copy).select(
        *("doc_id", "leaf", "subroot", "root"),
        sha2(array_join(siblings, ""), 256).alias("proof_sha256"),
        *("folded_root", "verified"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked collocations for each language."""
    phrases = mine_collocations(_read_documents(spark, data_dir))
    return phrases.filter(col("rank") <= PHRASES_PER_LANGUAGE)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate component."""
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return simhash_components(_read_documents(spark, data_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


def build_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` with the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity_model(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _ids_crc32(column: str) -> Column:
    """Compute the CRC-32 of an array of ids encoded as little-endian unsigned 32-bit integers."""

    @arrow_udf("long")
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().to_numpy().astype("<u4")
        spans = pairwise(list_offsets(id_lists).tolist())
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in spans], pa.int64()
        )

    return compute_checksums(column)
