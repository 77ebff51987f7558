"""Parquet tables that are updated atomically, with one commit per delivery.

A delivery writes only its changes, to a new folder per table, and then publishes a small commit
file listing the active folders. Nothing is modified in place. A failure before the commit therefore
leaves the previous version readable, a restart simply reruns the delivery, and a committed delivery
is never applied twice. A store supports only one writer at a time.

Rows are clustered by a hash bucket of one column (see ``buckets``), and a delivery reads only the
buckets of the keys it affects.
"""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote
from uuid import uuid4

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, count, expr, lit, xxhash64
from pyspark.sql.types import StructType

from reachbook.concurrency import map_concurrently
from reachbook.filesystem import Location, escape_glob_path
from reachbook.operators.joins import lookup_join
from reachbook.operators.picks import last_per_key
from reachbook.operators.sieve import sieve, exclude_keys
from reachbook.sinks.buckets import (
    COMPRESSION,
    bucket,
    repartition_by_bucket,
    prune_to_buckets,
    apply_bloom_filter,
    bloom_filter_buckets,
    build_bloom_filter,
    write_bucketed,
)
from reachbook.workspace import materialize

_NOT_DELETED = "_deleted IS NOT TRUE"


@dataclass(frozen=True)
class Table:
    """A stored table. Writes upsert on ``key``, or append if the table has no key.

    ``bucket_by`` is the column, if any, that deliveries use to look up rows. An ``archive`` table
    is append-only and never read by deliveries, so it is never compacted.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    archive: bool = False
    bucket_by: str | None = None


class ExactKeyFilter:
    """Restricts a read to an exact set of keys, whose first column is the table's ``bucket_by``.

    The keys are computed lazily and only once, on the first read of a non-empty table.
    """

    def __init__(self, keys: DataFrame):
        self._given = keys

    @cached_property
    def keys(self) -> DataFrame:
        """The distinct keys, materialized so they are broadcast only if their true size is small."""
        return materialize(self._given.distinct(), "touched-keys")

    @cached_property
    def buckets(self) -> np.ndarray:
        """The keys' buckets, in ascending order."""
        return _collect_sorted_buckets(self.keys.select(bucket(self.keys.columns[0])))

    def narrow(self, df: DataFrame) -> DataFrame:
        """Return the rows that match one of the keys."""
        return lookup_join(df, self.keys, self.keys.columns, "semi")


class BloomKeyFilter:
    """Like ``ExactKeyFilter``, for single-column keys where false positives are acceptable.

    In exchange, stored rows are never shuffled, regardless of the number of keys. Either all of a
    key's rows are read or none are, and the same keys are read from every table.
    """

    def __init__(self, keys: DataFrame):
        self._given, (self._column,) = keys, keys.columns

    @cached_property
    def _marks(self) -> DataFrame:
        return materialize(build_bloom_filter(self._given, self._column), "sifted-keys")

    @cached_property
    def buckets(self) -> np.ndarray:
        """The keys' buckets, in ascending order."""
        return _collect_sorted_buckets(bloom_filter_buckets(self._marks))

    def narrow(self, df: DataFrame, how: str = "semi") -> DataFrame:
        """Return the rows that pass the Bloom filter, or the rest if ``how`` is ``anti``."""
        return apply_bloom_filter(df, self._column, self._marks, how)


def build_tombstones(keys: DataFrame) -> DataFrame:
    """Return tombstones that delete the rows with these keys."""
    return keys.withColumn("_deleted", lit(True))


def compute_changes(
    old_df: DataFrame, new_df: DataFrame, bucket_by: str | None = None
) -> DataFrame:
    """Return the changes that turn the stored ``old_df`` into ``new_df``, omitting unchanged rows.

    If the table's ``bucket_by`` is given, a single shuffle serves both the diff and the bucketing.
    """
    combined_df = new_df.withColumn("_deleted", lit(False)).unionByName(
        build_tombstones(old_df)
    )
    if bucket_by:
        combined_df = repartition_by_bucket(
            combined_df, bucket_by, xxhash64(*new_df.columns)
        )
    return (
        combined_df.groupBy(*combined_df.drop("_deleted").columns)
        .agg(count("*").alias("_sides"), bool_or("_deleted").alias("_deleted"))
        .filter("_sides = 1")
        .drop("_sides")
    )


class Store:
    """The versioned tables under ``root``.

    Once a table exceeds ``max_folders``, its newest folders are compacted into one to keep reads
    fast. An older folder is included only when the newer ones total at least half its size, so
    small deliveries never rewrite a large history.
    """

    def __init__(self, spark: SparkSession, root: str, max_folders: int = 16):
        self.spark = spark
        self.root = root
        self.max_folders = max_folders
        self._log = Location(spark, f"{root}/commits")
        self._written: set[str] = set()

    def has_applied(self, delivery_id: str) -> bool:
        """Return whether a delivery with this ID has been committed."""
        return self._log.last_child(f"*@{_file_name(delivery_id)}") is not None

    def holds(self, table: Table) -> bool:
        """Return whether any committed delivery has written to the table."""
        return table.name in self._draft().folders

    def read(self, table: Table) -> DataFrame:
        """Read a table as of the latest commit. A table that was never written to is empty."""
        return self._draft().read(table)

    @contextmanager
    def delivery(self, delivery_id: str) -> Iterator["Draft"]:
        """Run a ``with`` block as a transaction. If the block fails, no table is changed."""
        if self.has_applied(delivery_id):
            raise RuntimeError(
                f"delivery {delivery_id} has been applied to {self.root} before"
            )
        draft = self._draft()
        yield draft
        if self._draft().version != draft.version:
            raise RuntimeError(
                f"another writer changed {self.root} during delivery {delivery_id}"
            )
        commit_path = (
            f"{self.root}/commits/{draft.version:010d}@{_file_name(delivery_id)}"
        )
        Location(self.spark, commit_path).publish(json.dumps(draft.folders, indent=1))

    def purge(self) -> list[str]:
        """Delete the table folders written by this instance that are no longer active.

        Returns the paths of superseded folders from other writers, for the store's owner to delete.
        Must not run while a delivery is in progress. Readers of older versions will fail.
        """
        folders_by_table = self._draft().folders
        active_folders = {
            folder for folders in folders_by_table.values() for folder in folders
        }
        for folder in self._written - active_folders:
            Location(self.spark, f"{self.root}/{folder}").remove()
        self._written &= active_folders
        return [
            path
            for table in folders_by_table
            for path in Location(self.spark, f"{self.root}/{table}").children()
            if f"{table}/{path.rpartition('/')[2]}" not in active_folders
        ]

    def _draft(self) -> "Draft":
        if not (latest_commit := self._log.last_child("*.json")):
            return Draft(self, version=1, folders={})
        folders = json.loads(
            Location(self.spark, f"{self.root}/commits/{latest_commit}").read_text()
        )
        return Draft(self, int(latest_commit.partition("@")[0]) + 1, folders)


@dataclass
class Draft:
    """The next, uncommitted version of a store's tables, visible only to its writer."""

    store: Store
    version: int
    folders: dict[str, list[str]]

    def read(
        self, table: Table, key_filter: ExactKeyFilter | BloomKeyFilter | None = None
    ) -> DataFrame:
        """Read a table, optionally restricted to the rows that pass ``key_filter``.

        For a keyed table, the columns of ``key_filter`` must be part of the key.
        """
        df = self._latest(table, self.folders.get(table.name, []), key_filter)
        return df.filter(_NOT_DELETED).drop("_version", "_deleted")

    def write(self, changes: Mapping[Table, DataFrame]) -> None:
        """Write changes to several tables concurrently. A draft may write a keyed table only once.

        Changes already partitioned on the table's ``bucket_by`` with ``repartition_by_bucket`` are
        not shuffled again.
        """
        map_concurrently(self.store.spark, self._extend, changes, changes.values())

    def rewrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table with ``df``, superseding all of its earlier folders."""
        self.folders[table.name] = [self._new_folder(table, df)]

    def expunge(self, table: Table, deletes_df: DataFrame) -> None:
        """Delete rows matching ``deletes_df`` from an unkeyed table by rewriting their folders."""
        folders = self.folders.get(table.name, [])
        for i, folder in enumerate(folders):
            df = self._scan(table, [folder], None)
            if not lookup_join(
                sieve(df, deletes_df), deletes_df, deletes_df.columns, "semi"
            ).isEmpty():
                folders[i] = self._new_folder(table, exclude_keys(df, deletes_df))

    def _latest(
        self,
        table: Table,
        folders: list[str],
        key_filter: ExactKeyFilter | BloomKeyFilter | None = None,
    ) -> DataFrame:
        """Merge ``folders`` into the latest version of each row, including tombstones."""
        if not table.key or len(folders) < 2:
            return self._scan(table, folders, key_filter)
        # The first folder holds most rows. Only the later changes need to be deduplicated by key.
        base_df = self._scan(table, folders[:1], key_filter)
        changes_df = self._scan(table, folders[1:], key_filter)
        latest_df = last_per_key(
            changes_df, table.key, ["_version", expr(_NOT_DELETED)]
        )
        return lookup_join(base_df, changes_df, table.key, "anti").unionByName(
            latest_df
        )

    def _extend(self, table: Table, df: DataFrame) -> None:
        folders = self.folders.setdefault(table.name, [])
        folders.append(self._new_folder(table, df))
        if len(folders) > self.store.max_folders and not table.archive:
            sizes = list(map(self._size, folders))
            start = len(folders) - 2
            while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
                start -= 1
            compacted_df = (
                self._latest(table, folders[start:]) if start else self.read(table)
            )
            folders[start:] = [self._new_folder(table, compacted_df)]

    def _new_folder(self, table: Table, df: DataFrame) -> str:
        folder = f"{table.name}/{self.version:010d}-{uuid4().hex}"
        output_df = df.withColumn("_version", lit(self.version))
        output_df = output_df.to(StructType.fromDDL(_stored_schema(table)))
        self.store._written.add(folder)
        if table.bucket_by:
            if "_bucket" not in df.columns:
                output_df = repartition_by_bucket(
                    output_df, table.bucket_by, xxhash64(*output_df.columns)
                ).drop("_salt")
            write_bucketed(output_df, table.bucket_by, self._path(folder))
        else:
            output_df.write.parquet(self._path(folder), compression=COMPRESSION)
        return folder

    def _scan(
        self,
        table: Table,
        folders: list[str],
        key_filter: ExactKeyFilter | BloomKeyFilter | None,
    ) -> DataFrame:
        spark = self.store.spark
        schema = _stored_schema(table)
        if folders:
            paths = [escape_glob_path(self._path(folder)) for folder in folders]
            df = spark.read.schema(schema).parquet(*paths)
        else:
            df = spark.sql(
                f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) WHERE false"
            )
        if folders and key_filter is not None:
            if table.bucket_by:
                df = prune_to_buckets(
                    df, key_filter.buckets, sum(map(self._size, folders))
                )
            df = key_filter.narrow(df)
        return df.drop("_bucket")

    def _size(self, folder: str) -> int:
        return Location(self.store.spark, self._path(folder)).size()

    def _path(self, folder: str) -> str:
        return f"{self.store.root}/{folder}"


def _collect_sorted_buckets(buckets_df: DataFrame) -> np.ndarray:
    return np.sort(buckets_df.distinct().toArrow()[0].to_numpy())


def _stored_schema(table: Table) -> str:
    return f"{table.schema}, _version bigint, _deleted boolean, _bucket int"


def _file_name(delivery_id: str) -> str:
    return quote(delivery_id, safe="") + ".json"
