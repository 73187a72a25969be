"""Test that scratch tables persist while needed and that cleanup deletes nothing else."""

import time
from pathlib import Path
from urllib.parse import urlparse

import pytest

from segue.plans.checkpoints import (
    StagedTable,
    checkpoint,
    release,
    scratch_scope,
    stage,
    stage_result,
)


def get_table_folder(table: StagedTable) -> Path:
    return Path(urlparse(table.frame.inputFiles()[0]).path).parent


def test_staged_result_outlives_intermediate_tables(spark):
    intermediate_dirs = []

    def build_result():
        intermediate = stage(spark.range(10))
        intermediate_dirs.append(get_table_folder(intermediate))
        return intermediate.frame.filter("id < 3")

    with scratch_scope():
        result = stage_result(build_result)
        result_dir = get_table_folder(result)
        assert result.rows == result.frame.count() == 3
        assert not intermediate_dirs[0].exists()
    assert not result_dir.exists()


def test_failed_scope_deletes_only_its_own_tables(spark):
    outer_table = stage(spark.range(2))
    with pytest.raises(RuntimeError), scratch_scope():
        scoped_dir = get_table_folder(stage(outer_table.frame))
        raise RuntimeError("stopped by the test")
    assert not scoped_dir.exists()
    assert stage(outer_table.frame).frame.count() == 2


def test_release_ignores_non_scratch_folders(spark, tmp_path):
    release(spark, str(tmp_path))
    assert tmp_path.exists()


def test_checkpoint_cleans_up_upstream_shuffle_files(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    existing_files = list_shuffle_files()
    grouped = spark.range(1000).selectExpr("id % 10 key").groupBy("key")
    checkpointed = checkpoint(grouped.count())
    deadline = time.monotonic() + 5
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - existing_files
    assert sorted(checkpointed.collect()) == [(key, 100) for key in range(10)]
