"""Tests for atomic table publishing and scratch storage of intermediate results."""

import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest

from freightmart.sources.manifests import ConcurrentWriteError
from freightmart.sources.scratch import (
    materialize_and_clean_up,
    materialize,
    new_scratch_path,
    write_scratch,
)
from freightmart.sources.store import TableStore
from freightmart.sources.tables import open_tables, open_working_copy
from tests.support import collect_sorted_rows, write_source


def test_readers_see_changes_only_after_publish(spark, store):
    store.append("a", spark.range(2))
    store.publish()
    reader = store.reopen()

    store.replace("a", store["a"].selectExpr("id + 10 AS id"))
    store.append("b", spark.range(1))
    assert store.reopen().names() == ["a"]
    assert collect_sorted_rows(store.reopen()["a"]) == [(0,), (1,)]

    store.publish()
    assert collect_sorted_rows(store.reopen()["a"]) == [(10,), (11,)]
    assert collect_sorted_rows(store.reopen()["b"]) == [(0,)]
    assert collect_sorted_rows(reader["a"]) == [(0,), (1,)]


def test_concurrent_publish_raises_for_second_writer(spark, store):
    second_writer = store.reopen()
    store.append("a", spark.range(1))
    store.publish()
    second_writer.append("a", spark.range(5))
    with pytest.raises(ConcurrentWriteError):
        second_writer.publish()
    assert store.reopen()["a"].count() == 1


def test_failed_publishing_block_rolls_back_changes(spark, store):
    with pytest.raises(OSError), store.publishing():
        store.append("a", spark.range(1))
        raise OSError("disk full")
    with store.publishing():
        store.append("b", spark.range(1))
    assert store.reopen().names() == ["b"]


def test_reopen_finds_latest_version(store):
    for version in range(1, 20):
        store.publish()
        assert store.reopen().version == version


def test_draft_is_isolated_and_invalidated_by_later_publish(spark, store):
    store.append("a", spark.range(3))
    store.save_draft("night/run")
    resumed_store = store.reopen()
    assert "a" not in resumed_store
    assert resumed_store.resume_draft("night/run") and resumed_store["a"].count() == 3

    store.reopen().publish()
    assert not store.reopen().resume_draft("night/run")


def test_copied_store_reads_from_new_root(spark, store, tmp_path):
    store.append("a", spark.range(3))
    store.publish()
    copied_store = TableStore(
        spark, str(shutil.copytree(tmp_path / "store", tmp_path / "a copy"))
    )
    assert copied_store["a"].count() == 3
    assert all(path.startswith(copied_store.root) for path in copied_store.paths("a"))


def test_from_id_prunes_older_directories(spark, store):
    for start_id in (0, 10, 20):
        store.append("a", spark.range(start_id, start_id + 10, numPartitions=1), "id")
    recent_df = store.from_id("a", 19)
    assert len(recent_df.inputFiles()) == 2
    assert collect_sorted_rows(recent_df) == [(n,) for n in range(19, 30)]
    assert store.last_id("a") == 29


def test_last_id_scans_data_written_without_id_stats(spark, store):
    store.append("a", spark.range(3), "id")
    store.append("a", spark.range(8))
    assert store.last_id("a") == 7


def test_append_rejects_schema_mismatch(spark, store):
    store.create("a", "id string")
    with pytest.raises(TypeError, match="id:string"):
        store.append("a", spark.range(1))


def test_working_copy_does_not_modify_source(spark, tmp_path):
    source = write_source(spark, tmp_path / "source", routes=[{}, {"route_id": 7}])
    before = {path: path.read_bytes() for path in Path(source.root).iterdir()}
    working_copy = open_working_copy(source, str(tmp_path / "copy"))
    assert working_copy.last_id("routes") == 7
    working_copy.replace("routes", working_copy["routes"].filter("route_id = 1"))
    working_copy.publish()

    assert {path: path.read_bytes() for path in Path(source.root).iterdir()} == before
    assert open_tables(spark, working_copy.root)["routes"].count() == 1
    assert open_working_copy(source, working_copy.root).last_id("routes") == 7


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_materialize_and_clean_up_deletes_only_its_own_intermediates(spark):
    existing_scratch = write_scratch(spark.range(3))
    intermediates = []

    def compute():
        intermediates.append(
            write_scratch(materialize_and_clean_up(existing_scratch.read))
        )
        return intermediates[0].read()

    assert (
        collect_sorted_rows(materialize_and_clean_up(compute))
        == collect_sorted_rows(existing_scratch.read())
        == [(0,), (1,), (2,)]
    )
    assert not Path(intermediates[0].path.removeprefix("file:")).exists()


def test_nested_publishing_block_rolls_back_with_outer_block(spark, store):
    with pytest.raises(OSError), store.publishing():
        with store.publishing():
            store.append("a", spark.range(1))
        raise OSError("disk full")
    assert store.reopen().version == 0 and "a" not in store


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "rows")
