"""Tests that intermediate results are staged in shared storage, never on a cluster node's local disk."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from larder.sources import filesystem
from larder.workspace import (
    stage_temporarily,
    cache_temporarily,
    new_work_folder,
    shared_folder,
    run_concurrently,
    stage_as_parquet,
    stage_and_clean_shuffles,
)


def make_fake_cluster_session(conf):
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_each_run_gets_unique_work_folder_under_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path = new_work_folder(session, "load")
    second_path = new_work_folder(session, "load")
    assert first_path.startswith("hdfs:///shared/load-") and first_path != second_path


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_cluster_session({}))


def test_only_outermost_cache_context_unpersists(spark):
    df = spark.range(7)
    with cache_temporarily(df):
        with cache_temporarily(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_temporary_staging_deletes_only_its_own_files(spark):
    staged_df = stage_as_parquet(spark.range(7), "lasting")
    with stage_temporarily(staged_df) as temp_df:
        temp_files = temp_df.inputFiles()
        assert temp_df.count() == 7
    assert temp_files and not any(filesystem.exists(spark, file) for file in temp_files)
    assert staged_df.count() == 7


def test_stage_and_clean_shuffles_leaves_no_new_shuffle_files(spark):
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            file
            for root in disk_block_manager.localDirsString()
            for file in Path(root).rglob("shuffle_*")
        }

    files_before = list_shuffle_files()
    staged_df = stage_and_clean_shuffles(
        spark.range(100).repartition(3, "id"), "numbers"
    )
    assert list_shuffle_files() <= files_before
    assert sorted(row.id for row in staged_df.collect()) == list(range(100))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
