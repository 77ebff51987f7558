"""Read and write token ids as flat binary files that a training job can memory-map.

A dataset is a folder with a Parquet ``manifest`` and, under ``parts``, three files for each part:

- ``<name>.ids``: concatenated token ids, as little-endian unsigned integers ``id_bytes`` wide.
- ``<name>.bounds``: Elias-Fano encoded document start offsets, plus the final end offset. For
  1,000-token documents this takes 12 bits per offset instead of 64.
- ``<name>.docs``: each document's ``doc_id``, as Parquet.

Each task attempt writes to a unique file name, and Spark commits only one attempt's manifest row.
A lost executor can therefore leave orphaned files, but never a partial dataset. The folder must be
accessible through ``pyarrow.fs`` from every executor: a shared mount, HDFS, S3 or GCS.
"""

from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from reachbook.errors import InputError
from reachbook.filesystem import Location, escape_glob_path
from reachbook.llm.arrays import to_list_array, offsets_from, list_offsets
from reachbook.llm.batches import select_id_and_text, sliced
from reachbook.llm.elias_fano import EliasFano, encode_ascending
from reachbook.llm.word_encoder import WordEncoder
from reachbook.operators.running import position_block, with_running_aggregates
from reachbook.session import shuffle_partitions

_MANIFEST_SCHEMA = (
    "part long, name string, id_bytes int, n_documents long, n_tokens long"
)
_DOCUMENTS_PER_READ = 512


def write_token_files(
    docs: DataFrame, folder: str, encoder: WordEncoder, end_id: int
) -> None:
    """Write each row's token ids, followed by ``end_id``, to a new dataset sorted by ``doc_id``.

    A null or empty text is written as just ``end_id``. Null ``doc_id`` values sort first, and ties
    are broken by text hash. One part is written per shuffle partition.
    """
    if Location(docs.sparkSession, f"{folder}/manifest").is_folder():
        raise InputError(f"{folder} already holds token files")
    parts_folder = _parts_folder(docs.sparkSession, folder)
    id_bytes = 2 if max(encoder.greatest_id, end_id) < 1 << 16 else 4

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        name = f"{partition_id:06d}-{uuid4().hex}"
        fs, path = _resolve_filesystem(parts_folder)
        fs.create_dir(path)
        doc_ids, doc_lengths = [], []
        with fs.open_output_stream(f"{path}/{name}.ids") as output:
            for batch in sliced(chain([first_batch], batches)):
                encoded = encoder.encode(batch["text"])
                offsets = list_offsets(encoded)
                ids = encoded.flatten().to_numpy().astype(f"<u{id_bytes}")
                output.write(np.insert(ids, offsets[1:], end_id).tobytes())
                doc_ids += batch["doc_id"].to_pylist()
                doc_lengths += (np.diff(offsets) + 1).tolist()
        with fs.open_output_stream(f"{path}/{name}.bounds") as output:
            output.write(encode_ascending(offsets_from(doc_lengths)))
        pq.write_table(
            pa.table({"doc_id": pa.array(doc_ids, pa.int64())}),
            f"{path}/{name}.docs",
            filesystem=fs,
            use_dictionary=False,
            column_encoding="DELTA_BINARY_PACKED",
        )
        yield pa.record_batch(
            {
                "part": [partition_id],
                "name": [name],
                "id_bytes": pa.array([id_bytes], pa.int32()),
                "n_documents": [len(doc_lengths)],
                "n_tokens": [sum(doc_lengths)],
            }
        )

    order = "doc_id", xxhash64("text")
    sorted_docs = (
        select_id_and_text(docs).repartitionByRange(*order).sortWithinPartitions(*order)
    )
    sorted_docs.mapInArrow(write_part, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``token_ids`` and global token offset (``start``)."""
    parts_folder = _parts_folder(spark, folder)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            part = TokenPart(parts_folder, entry["name"], entry["id_bytes"])
            for batch_start in range(0, len(part.doc_ids), _DOCUMENTS_PER_READ):
                doc_ids = part.doc_ids[batch_start : batch_start + _DOCUMENTS_PER_READ]
                starts, ids = part.read(batch_start, batch_start + len(doc_ids))
                starts += entry["end"] - entry["n_tokens"]
                yield pa.record_batch(
                    {"doc_id": doc_ids, "start": starts, "token_ids": ids}
                )

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        escape_glob_path(f"{folder}/manifest")
    )
    aggs = {"end": (F.sum, col("n_tokens"))}
    return (
        with_running_aggregates(
            manifest, [], ["part"], aggs, position_block("part", bits=16)
        )
        .repartition(shuffle_partitions(spark))
        .mapInArrow(read_parts, "doc_id long, start long, token_ids array<int>")
    )


class TokenPart:
    """Random-access reader for one part's documents, addressed by index into ``doc_ids``."""

    def __init__(self, parts_folder: str, name: str, id_bytes: int):
        self._system, folder = _resolve_filesystem(parts_folder)
        self._path = f"{folder}/{name}"
        self._id_bytes = id_bytes
        with self._system.open_input_file(f"{self._path}.bounds") as file:
            self._bounds = EliasFano(file.read())
        with self._system.open_input_file(f"{self._path}.docs") as file:
            self.doc_ids = (
                pq.ParquetFile(file).read(use_threads=False)["doc_id"].combine_chunks()
            )

    def read(self, start: int, stop: int) -> tuple[np.ndarray, pa.ListArray]:
        """Return the part-relative offsets and token ids of the documents in ``[start, stop)``."""
        offsets = self._bounds.select(start, stop + 1)
        start_byte, end_byte = (self._id_bytes * offsets[[0, -1]]).tolist()
        with self._system.open_input_file(f"{self._path}.ids") as file:
            raw = file.read_at(end_byte - start_byte, start_byte)
        if len(raw) < end_byte - start_byte:
            raise OSError(f"{self._path}.ids is cut off")
        ids = np.frombuffer(raw, f"<u{self._id_bytes}").astype(np.int32)
        return offsets[:-1], to_list_array(ids, offsets - offsets[0])


def _parts_folder(spark: SparkSession, folder: str) -> str:
    return Location(spark, f"{folder}/parts").full_path()


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Convert a Hadoop path to a PyArrow filesystem and path.

    Hadoop uses the ``s3a`` scheme for S3 and does not URI-escape local paths.
    """
    if folder.startswith(("file:", "/")):
        return LocalFileSystem(), folder.removeprefix("file:")
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
