"""Deduplicate full rows without shuffling texts that have no duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, xxhash64

from reachbook.llm.batches import text_hash
from reachbook.operators.picks import first_per_key
from reachbook.operators.sieve import sieve


def dedup_order() -> Column:
    """Return the deduplication sort key: ascending ``doc_id`` (nulls last), then ``text_hash``."""
    return struct(isnull("doc_id").alias("nameless"), "doc_id", "text_hash")


def deduplicate_by_text_hash(docs: DataFrame, duplicate_hashes: DataFrame) -> DataFrame:
    """Keep the first row per ``text_hash`` in ``duplicate_hashes``, or none if ``loses`` is set."""
    rows = docs.select(text_hash(), struct("*").alias("row"))
    keys = duplicate_hashes.select("text_hash")
    sort_keys = isnull("row.doc_id"), "row.doc_id", xxhash64(col("row").cast("string"))
    first_rows = first_per_key(sieve(rows, keys), ["text_hash"], sort_keys)
    deduplicated = first_rows.join(
        duplicate_hashes.filter("loses"), "text_hash", "anti"
    )
    return sieve(rows, keys, "anti").unionByName(deduplicated).select("row.*")
