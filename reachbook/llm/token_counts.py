"""Exact token counts without computing token ids.

A document's token count is the sum of frequency times piece count over its distinct pre-tokens.
Pieces are therefore counted once per distinct pre-token in the corpus, and the resulting vocabulary
is joined to the per-document frequencies.

The join has two paths. The most frequent pre-tokens, which would be hot keys and account for most
of the rows, are joined map-side in the tasks that read the texts. Only the rest are shuffled, with
salting for any that are still skewed, such as a long separator line.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reachbook.llm.arrays import parent_indices, count_keys
from reachbook.llm.batches import select_id_and_text, sliced
from reachbook.llm.bpe import ByteTokenizer
from reachbook.llm.ranking import is_among_most_frequent
from reachbook.operators.columns import union_by_name
from reachbook.operators.joins import LOOKUP_ROWS_PER_SLICE, salted_lookup_join
from reachbook.workspace import materialize

# Together, these limits cap the lookup table sent to each task at 10 MB.
COMMON_PRE_TOKENS = 250_000
COMMON_PRE_TOKEN_BYTES = 32


def count_tokens(
    docs: DataFrame,
    tokenizer: ByteTokenizer,
    common_pre_tokens: int = COMMON_PRE_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row; counts are 0 for null or empty text.

    ``common_pre_tokens`` shifts work between the map-side and shuffle joins, not the results.
    """
    docs = select_id_and_text(docs)
    vocabulary = materialize(piece_counts(docs, tokenizer), "pre-tokens")
    is_short = octet_length("pre_token") <= COMMON_PRE_TOKEN_BYTES
    is_common = is_short & is_among_most_frequent(
        vocabulary.where(is_short), "occurrences", common_pre_tokens
    )
    common_vocab = vocabulary.where(is_common).select("pre_token", "pieces").toArrow()
    partials = materialize(
        _partial_token_counts(docs, tokenizer, common_vocab), "pre-token-frequencies"
    )
    rare_vocab = vocabulary.where(~is_common).withColumnRenamed("occurrences", "count")
    hot_keys = rare_vocab.where(col("count") > LOOKUP_ROWS_PER_SLICE)
    rare_counts = salted_lookup_join(
        partials.where("pre_token IS NOT NULL"),
        rare_vocab,
        ["pre_token"],
        row_id=["row"],
        sizes=hot_keys,
    ).selectExpr("row", "frequency * pieces AS n_tokens")
    common_counts = partials.where("pre_token IS NULL").select(
        "row", "doc_id", "n_bytes", "n_tokens"
    )
    return (
        union_by_name([common_counts, rare_counts])
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_bytes").alias("n_bytes"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        .drop("row")
    )


def piece_counts(docs: DataFrame, tokenizer: ByteTokenizer) -> DataFrame:
    """Count ``occurrences`` and ``pieces`` for each distinct ``pre_token`` in the corpus."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            counts = tokenizer.pre_tokenize(batch["text"]).flatten().value_counts()
            yield pa.record_batch(counts.flatten(), ["pre_token", "n"])

    @arrow_udf("int")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(tokenizer.count_pieces(pre_tokens), pa.int32())

    return (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(count_occurrences, "pre_token string, n long")
        .groupBy("pre_token")
        .agg(F.sum("n").alias("occurrences"))
        .withColumn("pieces", count_pieces("pre_token"))
    )


def _partial_token_counts(
    docs: DataFrame, tokenizer: ByteTokenizer, lookup: pa.Table
) -> DataFrame:
    """Emit each document's subtotal for common pre-tokens, plus a row per distinct rare pre-token.

    ``row`` is a surrogate key for the document, since ``doc_id`` may be null or duplicated.
    """
    schema = StructType.fromDDL(
        f"row long, doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_tokens long, "
        "pre_token string, frequency long"
    )
    arrow_schema = to_arrow_schema(schema)
    lookup_keys = lookup["pre_token"].combine_chunks()
    lookup_pieces = np.append(lookup["pieces"].to_numpy(), np.int32(0))

    def build_batch(**columns) -> pa.RecordBatch:
        size = len(columns["row"])
        arrays = [
            columns.get(field.name, pa.nulls(size, field.type))
            for field in arrow_schema
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    def join_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_offset = TaskContext.get().partitionId() << 33
        for batch in sliced(batches):
            pre_tokens = tokenizer.pre_tokenize(batch["text"])
            encoded = pre_tokens.flatten().dictionary_encode()
            pairs, freq = count_keys(
                parent_indices(pre_tokens) << 32 | encoded.indices.to_numpy()
            )
            row, code = pairs >> 32, pairs & 0xFFFFFFFF
            lookup_idx = (
                pc.index_in(encoded.dictionary, lookup_keys).fill_null(-1).to_numpy()
            )
            pieces = lookup_pieces[lookup_idx][code]
            yield build_batch(
                row=row_offset + np.arange(len(batch)),
                doc_id=batch["doc_id"],
                n_bytes=pc.binary_length(batch["text"]),
                n_tokens=np.bincount(row, freq * pieces, len(batch)).astype(np.int64),
            )
            is_rare = pieces == 0
            yield build_batch(
                row=row_offset + row[is_rare],
                pre_token=encoded.dictionary.take(code[is_rare]),
                frequency=freq[is_rare],
            )
            row_offset += len(batch)

    return docs.mapInArrow(join_common, schema)
