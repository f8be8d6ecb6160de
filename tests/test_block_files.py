"""Test how tasks read blocks that are too large to cache, using synthetic data."""

from __future__ import annotations

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest

from coursecast.learning import blocks as blocks_module
from coursecast.learning.blocks import cached_blocks
from coursecast.learning.model import Input, Model, Output
from coursecast.learning.training import TrainingState, run_epochs
from coursecast.plans.recipes import FIVE_TARGET_REGRESSOR
from coursecast.sources import folders

SIZES = {"train": 2400, "validation": 600}
MULTI_ROUND = replace(FIVE_TARGET_REGRESSOR, workers=3, steps_per_round=4, epochs=2)
FULL_BATCH = replace(MULTI_ROUND, batch_size=None)
parametrize_batch_modes = pytest.mark.parametrize(
    "recipe", [MULTI_ROUND, FULL_BATCH], ids=["mini-batch", "full"]
)


@pytest.fixture
def model(recipe):
    return Model(
        "toy",
        (Input("x", None, 0.0, 0.0, 0.7),),
        recipe.new_network(1, 1),
        (Output("y"),),
    )


@pytest.fixture
def blocks(spark, recipe, model, tmp_path, monkeypatch):
    monkeypatch.setattr(blocks_module, "_CACHED_BYTES_PER_CORE", 0)
    monkeypatch.setattr(blocks_module, "SLICE_BYTES", 1000)
    monkeypatch.setitem(blocks_module._WRITE_OPTIONS, "parquet.block.size", "2000")
    monkeypatch.setattr(folders, "work_folder", lambda *_: f"{tmp_path}/50% of a+b")
    df = spark.range(3000).selectExpr(
        "id AS row_id", "if(id < 2400, 'train', 'validation') AS split", "sin(id) x"
    )
    with cached_blocks(df, SIZES, model, recipe, ["row_id"]) as stored_blocks:
        yield stored_blocks


@parametrize_batch_modes
def test_tasks_receive_only_paths_and_read_each_row_once(blocks, monkeypatch):
    df_class, input_columns = type(blocks.table), []
    map_in_arrow = df_class.mapInArrow
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda df, *args: input_columns.append(df.columns) or map_in_arrow(df, *args),
    )

    def count_row_reads(block):
        return {"uses": np.bincount(block.targets[:, 0].astype(int), minlength=3000)}

    totals = blocks.total(dict.fromkeys(SIZES, count_row_reads))
    assert input_columns == [["file_path"]]
    assert totals["train"]["uses"].tolist() == [1] * 2400 + [0] * 600
    assert totals["validation"]["uses"].tolist() == [0] * 2400 + [1] * 600


@parametrize_batch_modes
def test_direct_and_spark_reads_give_identical_training_results(blocks, recipe, model):
    *_, direct_state = run_epochs(blocks, recipe, TrainingState.start(model))
    *_, spark_state = run_epochs(
        replace(blocks, tasks_open_files=False), recipe, TrainingState.start(model)
    )
    assert direct_state.history == spark_state.history
    np.testing.assert_array_equal(
        direct_state.model.network.values, spark_state.model.network.values
    )


@pytest.mark.parametrize(
    "file",
    ["hdfs:///shared/0.parquet", "s3a://bucket/0.parquet", "file://host/0.parquet"],
)
def test_remote_uris_are_not_treated_as_local_paths(file):
    assert not blocks_module._has_local_paths(Mock(inputFiles=lambda: [file]))
