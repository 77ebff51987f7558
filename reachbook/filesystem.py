"""File operations missing from the DataFrame API, built on Spark's Hadoop file systems."""

import itertools
import json
import os
import re
import shutil
from collections.abc import Sequence
from contextlib import closing
from uuid import uuid4

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    expr,
    from_json,
    lit,
    regexp_replace,
    replace,
    url_decode,
)

_COPY_BUFFER_BYTES = 1 << 20
# Caps the Bloom filter over a scan's file paths at 512 KiB.
_FILE_FILTER_WORDS = 1 << 16


def escape_glob_path(path: str) -> str:
    """Escape a path so Spark readers do not treat a name like ``report [2].csv`` as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def uri_to_path(uri_col: str) -> Column:
    """Convert a URI column to the decoded ``path`` format that ``binaryFile`` scans report."""
    normalized_uri = regexp_replace(uri_col, r"\A(\w+):///", "$1:/")
    return url_decode(replace(normalized_uri, lit("+"), lit("%2B"))).alias("path")


def list_input_files(scan: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of a scan, including empty files that Spark skips.

    Reuses Spark's existing file listing and converts it to a DataFrame entirely in the JVM.
    """
    spark = scan.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(scan._jdf.inputFiles()).toVector()
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    dataset = spark._jsparkSession.createDataset(uris, string_encoder)
    return DataFrame(dataset.toDF(), spark).select(uri_to_path("value"))


def build_file_bloom_filter(uris: DataFrame, num_files: int) -> Column:
    """Build a Bloom filter predicate matching the ``num_files`` files in the ``uri`` column.

    A few false positives are possible. The predicate depends only on the file path, so Spark
    applies it before opening any file.
    """
    size = min(num_files + 1, _FILE_FILTER_WORDS)

    def hash_to_index_and_mask(uri_col: str) -> tuple[Column, Column]:
        bits = (
            f"1L << int(xxhash64({uri_col}) >> {shift} & 63)" for shift in (0, 6, 12)
        )
        return expr(f"int(pmod(xxhash64({uri_col}) >> 18, {size}))"), expr(
            " | ".join(bits)
        )

    word_index, mask = hash_to_index_and_mask("uri")
    masks = dict(uris.groupBy(word_index).agg(bit_or(mask)).collect())
    bitset = from_json(
        lit(json.dumps([masks.get(i, 0) for i in range(size)])), "array<long>"
    )
    word_index, mask = hash_to_index_and_mask("_metadata.file_path")
    return bitset[word_index].bitwiseAND(mask) == mask


class Location:
    """A file or directory on a mounted disk, in HDFS or in an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = self._hadoop("fs.Path")(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    def full_path(self) -> str:
        """Return the absolute path with its scheme, as Spark scans report it."""
        return self._path.toString()

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the sorted full paths of the directory's entries, or ``[]`` if it is missing."""
        return (
            self._paths_of(self._system.listStatus(self._path))
            if self.is_folder()
            else []
        )

    def hidden_children(self) -> list[str]:
        """Return the full paths of directory entries whose names start with ``_`` or ``.``."""
        try:
            return self._paths_of(self._glob("[_.]*"))
        except IllegalArgumentException:
            return [
                path for path in self.children() if path.rpartition("/")[2][0] in "_."
            ]

    def scan_path(self, pattern: str) -> str | None:
        """Return the path to scan for a glob in this directory, or None if nothing matches."""
        directory = escape_glob_path(self.full_path()).rstrip("/")
        try:
            return f"{directory}/{pattern}" if self._glob(pattern) else None
        except IllegalArgumentException:
            return f"{directory}/" if self.is_folder() else None

    def last_child(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or None."""
        statuses = self._glob(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish(self, text: str = "", copies: Sequence["Location"] = ()) -> None:
        """Write ``text`` to this file, followed by the contents of each file in ``copies``.

        Writes to a temporary file and renames it, so readers never see a partial write.
        """
        temp_path = self._new_draft()
        with closing(self._system.create(temp_path)) as output:
            output.write(text.encode())
            for source in copies:
                with closing(source._system.open(source._path)) as stream:
                    self._hadoop("io.IOUtils").copyBytes(
                        stream, output, _COPY_BUFFER_BYTES
                    )
        self._take_over(temp_path)

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories the caller created."""
        if not self._system.delete(self._path, True) and self._system.exists(
            self._path
        ):
            raise OSError(f"{self.full_path()} could not be removed")

    def assemble(self, part_paths: Sequence[str]) -> None:
        """Concatenate part files from one directory into this file. The parts may be consumed.

        HDFS concatenates blocks without copying data, and on a mounted disk the executors copy the
        parts in parallel. Only object stores or a target on another file system need a serial copy.
        """
        parts = [Location(self._spark, path) for path in part_paths]
        merged = Location(self._spark, f"{part_paths[0]}.joined")
        fs = merged._system
        self._system.mkdirs(self._path.getParent())
        is_same_fs = fs.getUri().equals(self._system.getUri())
        if is_same_fs and fs.hasPathCapability(
            merged._path, "fs.capability.paths.concat"
        ):
            non_empty = [
                part._path for part in parts if fs.getFileStatus(part._path).getLen()
            ]
            fs.createNewFile(merged._path)
            fs.concat(merged._path, self._array("fs.Path", non_empty))
            self._take_over(merged._path)
        elif is_same_fs and fs.getScheme() == "file":
            target, *sources = (
                file._path.toUri().getPath() for file in (merged, *parts)
            )
            _concat_files_on_executors(self._spark, sources, target)
            # A rename across disks is a non-atomic copy, so stage it under a temporary name.
            temp_path = self._new_draft()
            fs.rename(merged._path, temp_path)
            self._take_over(temp_path)
        else:
            self.publish(copies=parts)

    def _glob(self, pattern: str):
        """Glob the directory. Raises ``IllegalArgumentException`` if any entry name has a colon."""
        glob = self._hadoop("fs.Path")(
            f"{escape_glob_path(self.full_path())}/{pattern}"
        )
        return self._system.globStatus(glob) or []

    def _paths_of(self, statuses) -> list[str]:
        """Return the sorted paths, joining them in the JVM to avoid a 1 ms Py4J call per path."""
        if not statuses:
            return []
        jvm = self._spark._jvm
        paths = self._hadoop("fs.FileUtil").stat2Paths(statuses)
        objects = self._spark.sparkContext._gateway.new_array(jvm.Object, len(paths))
        jvm.System.arraycopy(paths, 0, objects, 0, len(paths))
        joined = self._hadoop("util.StringUtils").join(
            "\0", jvm.java.util.Arrays.asList(objects)
        )
        return sorted(joined.split("\0"))

    def _new_draft(self):
        return self._hadoop("fs.Path")(self._path.getParent(), f".draft-{uuid4().hex}")

    def _take_over(self, temp_path) -> None:
        if not self._system.rename(temp_path, self._path):
            # HDFS and object stores need an explicit OVERWRITE to rename onto an existing file.
            overwrite = self._hadoop("fs.Options$Rename").OVERWRITE
            context = self._hadoop("fs.FileContext").getFileContext(
                self._system.getUri(), self._system.getConf()
            )
            context.rename(
                temp_path, self._path, self._array("fs.Options$Rename", [overwrite])
            )

    def _hadoop(self, class_name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.{class_name}")

    def _array(self, class_name: str, values: Sequence):
        array = self._spark.sparkContext._gateway.new_array(
            self._hadoop(class_name), len(values)
        )
        array[:] = values
        return array


def _concat_files_on_executors(
    spark: SparkSession, paths: Sequence[str], output_path: str
) -> None:
    """Copy each file to its offset in a new file, one task per file. Retries are idempotent."""
    offsets = itertools.accumulate(map(os.path.getsize, paths), initial=0)
    open(output_path, "xb").close()

    def copy_part(path_and_offset: tuple[str, int]) -> None:
        path, offset = path_and_offset
        with open(path, "rb") as source, open(output_path, "r+b") as target:
            target.seek(offset)
            shutil.copyfileobj(source, target, _COPY_BUFFER_BYTES)

    spark.sparkContext.parallelize(list(zip(paths, offsets)), len(paths)).foreach(
        copy_part
    )
