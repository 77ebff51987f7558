"""Apply vectorized functions to a DataFrame's text column in batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use tens of bytes per byte of text, so this limit bounds worker memory.
SLICE_BYTES = 2 << 20
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: Column | str = "text") -> Column:
    """Return a text column as the operators expect it: valid UTF-8 and non-null."""
    return make_valid_utf8(coalesce(column, lit("")))


def text_hash() -> Column:
    """Return a 16-byte hash (truncated SHA-256) of a row's full text."""
    return substring(unhex(sha2(sanitize_text(), 256)), 1, 16).alias("text_hash")


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``SLICE_BYTES`` unless a size is already configured.

    Spark defaults to 64 MB, and each task holds several copies of a batch outside the JVM heap.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, SLICE_BYTES)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Prepare operator input, selecting only ``doc_id`` and ``text`` to avoid name collisions."""
    use_small_batches(docs.sparkSession)
    return docs.select("doc_id", sanitize_text().alias("text"))


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of ``texts``, each at most ``SLICE_BYTES`` plus its last text."""
    sizes = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def sliced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches by applying ``iter_slices`` to their ``text`` column."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in iter_slices(batch["text"]))


def map_texts(
    docs: DataFrame, func: Callable[[pa.Array], Sequence], columns: str
) -> DataFrame:
    """Replace ``text`` with the arrays ``func`` computes from it, declared in ``columns`` DDL."""
    passthrough_schema = docs.drop("text").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(columns)])
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            arrays = [*batch.drop_columns("text").columns, *func(batch["text"])]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return docs.mapInArrow(map_batches, schema)


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF. All other columns stay in the JVM."""
    use_small_batches(SparkSession.active())

    @arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts)]
        )

    return apply(sanitize_text())
