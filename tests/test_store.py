"""Test the table store and the shared workspace folder."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from reachbook.sinks import buckets
from reachbook.sinks.store import (
    BloomKeyFilter,
    Store,
    Table,
    ExactKeyFilter,
    build_tombstones,
    compute_changes,
)
from reachbook.workspace import materialize, shared_folder
from tests.support.compare import assert_rows_equal, make_df
from tests.support.metrics import rows_scanned, steps_run

KEYED_TABLE = Table("keyed", "key string, value int", key=("key",))
LOG_TABLE = Table("log", "key string, value int")
HISTORY_TABLE = Table("history", KEYED_TABLE.schema, bucket_by="key")


def rows(spark, *pairs):
    return make_df(spark, KEYED_TABLE.schema, pairs)


def write_delivery(store, delivery_id, changes):
    with store.delivery(delivery_id) as txn:
        txn.write(changes)


def count_scanned_rows(spark, store, keys, copies):
    requested_rows = [(str(key), 1) for key in keys]
    with store.delivery(f"{keys}") as txn, rows_scanned(spark, "/history/") as scans:
        key_filter = ExactKeyFilter(rows(spark, *requested_rows).select("key"))
        assert_rows_equal(txn.read(HISTORY_TABLE, key_filter), requested_rows * copies)
    return sum(scans)


@pytest.mark.parametrize("max_folders", [2, 16])
def test_rows_are_inserted_updated_and_deleted(spark, tmp_path, max_folders):
    store = Store(spark, str(tmp_path / "a [b]"), max_folders)
    assert_rows_equal(store.read(KEYED_TABLE), [])
    log_df = rows(spark, ("a", 1))
    write_delivery(
        store,
        "1",
        {KEYED_TABLE: rows(spark, ("a", 1), ("b", 1), (None, 1)), LOG_TABLE: log_df},
    )
    write_delivery(
        store, "2", {KEYED_TABLE: rows(spark, (None, 2), ("c", 2)), LOG_TABLE: log_df}
    )
    write_delivery(
        store,
        "3",
        {
            KEYED_TABLE: build_tombstones(
                rows(spark, ("a", 0), ("c", 0), ("z", 0)).select("key")
            )
        },
    )
    write_delivery(store, "4", {KEYED_TABLE: rows(spark, ("c", None))})
    assert_rows_equal(store.read(KEYED_TABLE), [("b", 1), (None, 2), ("c", None)])
    assert_rows_equal(store.read(LOG_TABLE), [("a", 1), ("a", 1)])


def test_key_filter_scans_small_fraction_of_large_history(spark, store):
    history_df = spark.range(4_000_000).selectExpr(
        "string(id div 2) AS key", "1 AS value"
    )
    write_delivery(store, "1", {HISTORY_TABLE: history_df})
    for num_keys, max_fraction in {1: 0.001, 300: 0.05, 600: 0.1, 30_000: 1}.items():
        assert (
            0
            < count_scanned_rows(spark, store, range(7, 50 * num_keys, 50), copies=2)
            <= max_fraction * 4_000_000
        )


def test_row_groups_are_skipped_even_with_one_range_per_scan(spark, store, monkeypatch):
    monkeypatch.setattr(buckets, "ROW_GROUP_BYTES", 2_000)
    monkeypatch.setattr(buckets, "MAX_RANGES", 1)
    history_df = spark.range(1_000_000).selectExpr(
        "string(id div 100) AS key", "1 AS value"
    )
    write_delivery(store, "1", {HISTORY_TABLE: history_df})
    assert (
        0
        < count_scanned_rows(spark, store, range(0, 10_000, 100), copies=100)
        <= 100_000
    )


def test_small_deliveries_do_not_rewrite_a_large_history(spark, tmp_path):
    store = Store(spark, str(tmp_path), max_folders=2)
    write_delivery(
        store,
        "1",
        {
            KEYED_TABLE: spark.range(20_000).selectExpr(
                "string(id) AS key", "0 AS value"
            )
        },
    )
    original_files = set(store.read(KEYED_TABLE).inputFiles())
    write_delivery(
        store,
        "2",
        {KEYED_TABLE: build_tombstones(rows(spark, ("1", 0), ("2", 0)).select("key"))},
    )
    write_delivery(store, "3", {KEYED_TABLE: rows(spark, ("2", 3), ("3", 3))})
    write_delivery(store, "4", {KEYED_TABLE: rows(spark, ("3", 4))})
    assert original_files < set(store.read(KEYED_TABLE).inputFiles())
    assert_rows_equal(
        store.read(KEYED_TABLE).filter("int(key) < 4"), [("0", 0), ("2", 3), ("3", 4)]
    )


def test_compute_changes_omits_unchanged_rows(spark, store):
    old_rows = [("same", 1), ("changed", 1), ("gone", 1)]
    new_rows = [("same", 1), ("changed", 2), ("new", 1)]
    write_delivery(store, "1", {KEYED_TABLE: rows(spark, *old_rows)})
    changes_df = compute_changes(store.read(KEYED_TABLE), rows(spark, *new_rows))
    assert changes_df.filter("key = 'same'").isEmpty()
    write_delivery(store, "2", {KEYED_TABLE: changes_df})
    assert_rows_equal(store.read(KEYED_TABLE), new_rows)


def test_replacing_many_keys_shuffles_their_rows_only_once(spark, settings, store):
    history_df = spark.range(1_000).selectExpr("string(id) AS key", "1 AS value")
    write_delivery(store, "1", {HISTORY_TABLE: history_df})
    new_df = history_df.selectExpr("key", "2 AS value")
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}), store.delivery(
        "2"
    ) as txn:
        old_df = txn.read(HISTORY_TABLE, BloomKeyFilter(new_df.select("key")))
        with steps_run(spark, "Exchange") as shuffles:
            txn.write({HISTORY_TABLE: compute_changes(old_df, new_df, "key")})
    assert [shuffle.counts["shuffle records written"] for shuffle in shuffles] == [
        2_000
    ]


def test_bloom_filter_reads_same_keys_from_bucketed_and_unbucketed_tables(
    spark, store, monkeypatch
):
    monkeypatch.setattr(buckets, "BUCKETS", 4)
    monkeypatch.setattr(buckets, "MARK_WORDS", 8)
    df = spark.range(2_000).selectExpr("string(id div 2) AS key", "int(id) AS value")
    write_delivery(store, "1", {HISTORY_TABLE: df, LOG_TABLE: df})
    requested_df = df.filter("value < 400").filter(buckets.bucket("key") == 1)
    with store.delivery("2") as txn:
        key_filter = BloomKeyFilter(requested_df.select("key"))
        bucketed, unbucketed = (
            set(txn.read(table, key_filter).collect())
            for table in (HISTORY_TABLE, LOG_TABLE)
        )
    assert set(requested_df.collect()) < bucketed == unbucketed


def test_failed_delivery_leaves_tables_unchanged(spark, store):
    write_delivery(store, "day/1*", {KEYED_TABLE: rows(spark, ("a", 1))})
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('made-up failure')) AS key"
    )
    with pytest.raises(PySparkException):
        write_delivery(
            store, "day/2", {KEYED_TABLE: rows(spark, ("a", 2)), LOG_TABLE: failing_df}
        )
    assert_rows_equal(store.read(KEYED_TABLE), [("a", 1)])
    assert [
        store.has_applied(delivery_id) for delivery_id in ("day/1*", "1*", "day/2")
    ] == [True, False, False]


def test_rejects_duplicate_delivery_id(spark, store):
    write_delivery(store, "1", {LOG_TABLE: rows(spark, ("a", 1))})
    with pytest.raises(RuntimeError, match="has been applied"):
        write_delivery(store, "1", {LOG_TABLE: rows(spark, ("a", 1))})
    assert_rows_equal(store.read(LOG_TABLE), [("a", 1)])


def test_detects_concurrent_writer(spark, store):
    with pytest.raises(RuntimeError, match="another writer"), store.delivery("slow"):
        write_delivery(store, "fast", {KEYED_TABLE: rows(spark, ("a", 1))})
    assert not store.has_applied("slow")


def test_materialize_writes_to_shared_folder(spark):
    (path,) = materialize(spark.range(1, numPartitions=1), "one").inputFiles()
    assert shared_folder(spark).removeprefix("file:") in path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    # Stub a cluster session with no checkpoint directory configured.
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
