"""Test storage locations for intermediate results and concurrent execution of Spark actions."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from coursecast.session import (
    checkpoint_table,
    run_concurrently,
    session_settings,
    get_checkpoint_dir,
    work_folder,
)
from coursecast.sources.folders import scratch_tables


def make_mock_session(master: str, settings: dict[str, str]) -> Mock:
    return Mock(
        conf=settings, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_work_folder_uses_configured_checkpoint_dir():
    spark = make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert work_folder(spark, "job").startswith("hdfs:///shared/coursecast/job-")
    assert work_folder(spark, "job") != work_folder(spark, "job")
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session("yarn", {}))


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert get_checkpoint_dir(make_mock_session("local[2]", {})).startswith(
        str(tmp_path)
    )


def test_scratch_tables_delete_only_their_own_files(spark):
    checkpointed_df = checkpoint_table(spark.range(3))
    with scratch_tables(spark, "outer") as store_outer:
        outer_df = store_outer(checkpointed_df)
        with scratch_tables(spark, "inner") as store_inner:
            inner_df = store_inner(outer_df)
            inner_files = [Path(urlparse(file).path) for file in inner_df.inputFiles()]
            assert inner_df.count() == 3
        assert inner_files and not any(file.exists() for file in inner_files)
        assert outer_df.count() == 3
    assert checkpointed_df.count() == 3


def test_session_settings_are_restored_after_error(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.coursecast.unused": "1"}
    with pytest.raises(ZeroDivisionError), session_settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise ZeroDivisionError
    assert [spark.conf.get(name, None) for name in overrides] == ["8", None]


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
