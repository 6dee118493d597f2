"""Tests for merged tables and intermediate data storage."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from sparklane.session import run_concurrently
from sparklane.storage.workspace import scratch_scope, get_shared_folder, stage


def make_unit_totals(spark, *range_args):
    return spark.range(*range_args).selectExpr("id AS key", "1L AS total")


def get_parquet_file_sizes(folder):
    return {file: file.stat().st_size for file in folder.rglob("*.parquet")}


def get_first_input_file(df):
    return Path(df.inputFiles()[0].removeprefix("file:"))


def test_scratch_scope_deletes_only_its_own_staged_files(spark):
    unscoped_file = get_first_input_file(stage(spark.range(1)))
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: get_first_input_file(stage(spark.range(1)))
        )
        assert scoped_file.exists() and scoped_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
