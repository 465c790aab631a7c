"""Tests for scratch storage and the table store."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from corate import TableStore
from corate.scale.scratch import (
    RollingCheckpoint,
    materialize,
    scratch_path,
    scratch_scope,
    get_shared_folder,
)
from corate.sources import layers
from corate.sources.store import Table
from tests.building import make_df
from tests.comparing import assert_rows_equal

TOTALS = Table.of_sums("totals", "key")
LOG = Table("log")


def make_amounts_df(spark, *rows):
    return make_df(spark, rows, "key string, amount bigint").coalesce(1)


def test_scratch_path_is_under_shared_folder(spark):
    assert scratch_path(spark, "any").startswith(get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_deletes_only_its_own_tables(spark, tmp_path):
    df = make_amounts_df(spark, ("a", 1))
    unscoped_df = materialize(df)
    with scratch_scope(spark):
        scoped_df = materialize(df)
        explicit_path_df = materialize(df, f"{tmp_path}/named")
    tables = unscoped_df, explicit_path_df, scoped_df
    files = [Path(table.inputFiles()[0].removeprefix("file://")) for table in tables]
    assert [file.exists() for file in files] == [True, True, False]


def test_rolling_checkpoint_keeps_only_latest_state(spark):
    checkpoint = RollingCheckpoint(spark)
    first = checkpoint.store(make_amounts_df(spark, ("a", 1)))
    second = checkpoint.store(first.union(first))
    assert not Path(first.inputFiles()[0].removeprefix("file://")).exists()
    assert_rows_equal(second, [("a", 1)] * 2)


def test_read_and_replace_by_key_use_bucket_pruning(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layers, "BUCKET_BYTES", 1500)
    store = TableStore(spark, str(tmp_path))
    totals = {str(n): n for n in range(4000)}
    with store.change("load"):
        store.merge(TOTALS, make_amounts_df(spark, *totals.items()))
        store.merge(TOTALS, make_amounts_df(spark, *((str(n), 1) for n in range(1000))))
    totals |= {str(n): n + 1 for n in range(1000)}
    folders_before = set(store.folders(TOTALS))
    keys = make_df(spark, [("7",), ("8",)], "key string")
    matched_df = store.read(TOTALS, among=keys)
    assert_rows_equal(matched_df, [("7", 8), ("8", 9)])
    assert (
        sum(str(tmp_path) in file for file in matched_df.inputFiles())
        <= 4
        < len(folders_before) / 8
    )

    with store.change("correct"):
        store.replace(TOTALS, make_amounts_df(spark, ("7", -1)), among=keys)
    del totals["8"]
    assert_rows_equal(
        TableStore(spark, str(tmp_path)).read(TOTALS), (totals | {"7": -1}).items()
    )
    assert len(folders_before - set(store.folders(TOTALS))) <= 4
    assert_rows_equal(store.previous().read(TOTALS, among=keys), [("7", 8), ("8", 9)])
    assert_rows_equal(store.read(TOTALS, among=keys.limit(0)), [])


def test_purge_preserves_files_written_by_other_runs(spark, tmp_path):
    other_store = TableStore(spark, str(tmp_path))
    with other_store.change("first"):
        other_store.replace(LOG, make_amounts_df(spark, ("foreign", 1)))
    store = TableStore(spark, str(tmp_path))
    for key in ("obsolete", "current"):
        with store.change(key):
            store.replace(LOG, make_amounts_df(spark, (key, 1)))
    assert store.purge(LOG) == other_store.folders(LOG)
    on_disk = spark.read.parquet(f"{tmp_path}/log", recursiveFileLookup=True)
    assert_rows_equal(on_disk, [("foreign", 1), ("current", 1)])


def test_merged_batches_are_aggregated_and_compacted(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for batch_id in range(17):
        with store.change("batches", batch_id):
            store.merge(
                TOTALS,
                make_amounts_df(spark, ("all", 1), (f"odd={batch_id % 2}", batch_id)),
            )
    reopened = TableStore(spark, str(tmp_path))
    assert_rows_equal(
        reopened.read(TOTALS), [("all", 17), ("odd=0", 72), ("odd=1", 64)]
    )
    assert len(reopened.folders(TOTALS)) == 2
    assert reopened.has_applied("batches", 16) and not reopened.has_applied(
        "batches", 17
    )


def test_transaction_is_visible_only_after_commit(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.change("first"):
        store.merge(TOTALS, make_amounts_df(spark, ("a", 1)))
    with pytest.raises(InterruptedError), store.change("second"):
        store.merge(TOTALS, make_amounts_df(spark, ("a", 10)))
        store.merge(LOG, make_amounts_df(spark, ("a", 10)))
        assert_rows_equal(TableStore(spark, str(tmp_path)).read(TOTALS), [("a", 1)])
        raise InterruptedError
    for reader in (store, TableStore(spark, str(tmp_path))):
        assert_rows_equal(reader.read(TOTALS), [("a", 1)])
        assert not reader.has_applied("second") and not reader.folders(LOG)


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.change("first"):
        store.replace(LOG, make_amounts_df(spark, ("old", 1)))
    snapshot_df = store.read(LOG)
    with store.change("second"):
        store.replace(LOG, make_amounts_df(spark, ("new", 2)))
    assert_rows_equal(snapshot_df, [("old", 1)])


def test_stale_writer_fails_on_commit_conflict(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    stale_writer = TableStore(spark, str(tmp_path))
    with first_writer.change("fast"):
        first_writer.replace(LOG, make_amounts_df(spark, ("fast", 1)))
    with pytest.raises(FileExistsError), stale_writer.change("slow"):
        stale_writer.replace(LOG, make_amounts_df(spark, ("slow", 1)))
    assert_rows_equal(TableStore(spark, str(tmp_path)).read(LOG), [("fast", 1)])


def test_write_outside_transaction_is_rejected(spark, tmp_path):
    with pytest.raises(RuntimeError):
        TableStore(spark, str(tmp_path)).replace(LOG, make_amounts_df(spark, ("a", 1)))


def test_batch_with_mismatched_schema_is_rejected(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(ValueError, match="columns"), store.change("mixed"):
        store.merge(LOG, make_amounts_df(spark, ("a", 1)))
        store.merge(LOG, make_amounts_df(spark, ("a", 1)).drop("amount"))
