"""Tests for distributed training invariants and persistence, using small synthetic datasets."""

from __future__ import annotations

import subprocess
import sys
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from coursecast.learning import blocks as blocks_module
from coursecast.learning import runs, store
from coursecast.learning.blocks import ROWS_PER_BLOCK, block_count, cached_blocks
from coursecast.learning.model import Input, Model, Output
from coursecast.learning.objectives import SquaredError
from coursecast.learning.runs import fit, load_checkpoint, train
from coursecast.learning.scoring import apply_models
from coursecast.learning.training import TrainingState, run_epochs
from coursecast.plans.recipes import COMPLETION_CLASSIFIER
from coursecast.sources.tables import read_table
from tests.support import rows

SIZES = {"train": 2400, "validation": 600}
MINI_BATCH = replace(
    COMPLETION_CLASSIFIER,
    hidden=(8, 4),
    dropout=(0.2, 0.0),
    epochs=5,
    learning_rate=0.05,
    rate_cut=replace(COMPLETION_CLASSIFIER.rate_cut, patience=1, absolute_gain=0.05),
)
FULL_BATCH = replace(MINI_BATCH, batch_size=None, batch_norm=False, precision="float64")
MULTI_ROUND = replace(MINI_BATCH, workers=3, steps_per_round=10, epochs=3)
parametrize_training_modes = pytest.mark.parametrize(
    "recipe", [MINI_BATCH, MULTI_ROUND, FULL_BATCH], ids=["one round", "three", "full"]
)


@pytest.fixture
def table(spark):
    return spark.range(3000).selectExpr(
        "id AS row_id",
        "if(id < 2400, 'train', 'validation') AS split",
        "if(id % 40 = 0, double('nan'), sin(id)) AS x",
        "array('b', 'a', 'unseen', NULL)[int(id % 4)] AS word",
        "int(sin(id) + cos(id * id) / 2 > 0.3) AS label",
    )


def new_model(recipe):
    inputs = (Input("x", None, 0.0, 0.0, 0.7), Input("word", ["a", "b"], 0.0, 0.0, 1.0))
    return Model("toy", inputs, recipe.new_network(2, 1), (Output("logit"),))


def make_cached_blocks(df, recipe):
    return cached_blocks(df, SIZES, new_model(recipe), recipe, ["label"])


def run(df, recipe) -> TrainingState:
    with make_cached_blocks(df, recipe) as blocks:
        *_, final_state = run_epochs(
            blocks, recipe, TrainingState.start(new_model(recipe))
        )
    return final_state


@parametrize_training_modes
@pytest.mark.parametrize("count", [1, 700, 70_000, 10**6, 10**12])
def test_block_size_and_count_are_bounded(count, recipe):
    assert count / block_count(count, recipe) <= ROWS_PER_BLOCK
    assert block_count(count, recipe) <= max(count, recipe.workers)


def make_numbered_rows(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id AS row_id", "'train' AS split", "sin(id) AS x", "'a' AS word"
    )


def test_blocks_are_stored_in_small_slices_and_reassembled(spark):
    recipe = replace(FULL_BATCH, workers=1)
    num_rows = 3 * ROWS_PER_BLOCK

    def summarize_block(block):
        ids = block.targets[:, 0]
        is_aligned_and_sorted = np.isclose(block.inputs[:, 0], np.sin(ids) / 0.7) & (
            np.diff(ids, prepend=-1) > 0
        )
        return {"blocks": 1, "rows_in_place": is_aligned_and_sorted.sum()}

    with cached_blocks(
        make_numbered_rows(spark, num_rows),
        {"train": num_rows},
        new_model(recipe),
        recipe,
        ["row_id"],
    ) as blocks:
        assert (
            blocks.table.selectExpr(
                "max(length(concat(inputs, targets, weights)))"
            ).first()[0]
            <= 256 << 10
        )
        assert blocks.total({"train": summarize_block}) == {
            "train": {"blocks": 3, "rows_in_place": num_rows}
        }


def test_arrow_batch_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(blocks_module, "_CACHED_BYTES_PER_CORE", 0)
    recipe = replace(MINI_BATCH, workers=1, steps_per_round=10_000)
    num_rows = 200_000

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    with cached_blocks(
        make_numbered_rows(spark, num_rows),
        {"train": num_rows},
        new_model(recipe),
        recipe,
        ["row_id"],
    ) as blocks:
        assert (
            max(rows(blocks.table.mapInArrow(get_batch_sizes, "size bigint")))[0]
            < 1 << 20
        )


def test_single_round_slices_are_written_without_sorting(table, monkeypatch):
    written_dfs = []
    original_write = type(table).write
    monkeypatch.setattr(
        type(table),
        "write",
        property(lambda df: written_dfs.append(df) or original_write.fget(df)),
    )
    with make_cached_blocks(table, FULL_BATCH):
        (slices_df,) = written_dfs
    plan_after_packing, _ = (
        slices_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("FlatMapGroupsInArrow")
    )
    assert "Sort" not in plan_after_packing


def test_step_count_scales_linearly_with_row_count(spark):
    recipe = replace(MULTI_ROUND, epochs=1, workers=2, batch_size=8)
    steps_by_row_count = {}
    # A round holds at most 160 rows, so these counts cover both sides of a round boundary.
    for num_rows in (16, 160, 161, 480, 481, 1600):
        df = spark.range(num_rows).selectExpr(
            "id AS row_id", "'train' AS split", "sin(id) AS x", "'a' AS word"
        )
        with cached_blocks(
            df, {"train": num_rows}, new_model(recipe), recipe, ["row_id % 2"]
        ) as blocks:
            *_, final_state = run_epochs(
                blocks, recipe, TrainingState.start(new_model(recipe))
            )
        steps_by_row_count[num_rows] = final_state.steps
    assert all(
        num_rows / 16 <= steps <= 1.15 * num_rows / 16 + 1
        for num_rows, steps in steps_by_row_count.items()
    )


def test_large_input_bounds_collected_models_without_dropping_steps(spark, monkeypatch):
    recipe = replace(MULTI_ROUND, epochs=1, batch_size=8)
    num_rows = 9600
    train_df = make_numbered_rows(spark, num_rows)
    collected = []
    original_to_arrow = type(train_df).toArrow
    monkeypatch.setattr(
        type(train_df),
        "toArrow",
        lambda df: collected.append(original_to_arrow(df)) or collected[-1],
    )
    with cached_blocks(
        train_df, {"train": num_rows}, new_model(recipe), recipe, ["row_id % 2"]
    ) as blocks:
        *_, final_state = run_epochs(
            blocks, recipe, TrainingState.start(new_model(recipe))
        )
    assert [len(partials) for partials in collected] == [1, 1, 1]
    assert (
        sum(
            cloudpickle.loads(partials["sums"][0].as_py())["train"]["rows"]
            for partials in collected
        )
        == num_rows
    )
    assert final_state.steps >= num_rows / (recipe.workers * recipe.batch_size)


def test_rounds_use_each_row_once_per_epoch(table, monkeypatch):
    requested_rounds = []
    original_total = blocks_module.Blocks.total
    with cached_blocks(
        table, SIZES, new_model(MULTI_ROUND), MULTI_ROUND, ["row_id"]
    ) as blocks:
        aggregators = {
            "train": lambda block: {
                "uses": np.bincount(block.targets[:, 0].astype(int), minlength=2400)
            }
        }
        usage_counts = [
            blocks.total(aggregators, round_index)["train"]["uses"]
            for round_index in range(blocks.rounds)
        ]
    assert len(usage_counts) == 3 and (sum(usage_counts) == 1).all()
    monkeypatch.setattr(
        blocks_module.Blocks,
        "total",
        lambda *args: requested_rounds.extend(args[2:]) or original_total(*args),
    )
    run(table, MULTI_ROUND)
    assert np.sort(np.reshape(requested_rounds, (3, 3))).tolist() == [[0, 1, 2]] * 3


def test_multi_round_train_and_validation_splits_use_separate_files(table):
    with make_cached_blocks(table, MULTI_ROUND) as blocks:
        splits_per_file_df = blocks.table.groupBy("_metadata.file_path").agg(
            F.countDistinct("split").alias("splits")
        )
        assert set(rows(splits_per_file_df.select("splits"))) == {(1,)}


def test_scans_are_reused_across_epochs(table, monkeypatch):
    conditions, original_where = [], type(table).where
    with make_cached_blocks(table, MULTI_ROUND) as blocks:
        monkeypatch.setattr(
            type(table),
            "where",
            lambda df, condition: conditions.append(condition)
            or original_where(df, condition),
        )
        list(
            run_epochs(blocks, MULTI_ROUND, TrainingState.start(new_model(MULTI_ROUND)))
        )
    assert len(conditions) == len(set(conditions)) == blocks.rounds + 1


@parametrize_training_modes
def test_training_is_independent_of_row_order_and_partitioning(table, recipe):
    baseline = run(table, recipe)
    reordered = run(table.repartition(3).sortWithinPartitions(F.desc("row_id")), recipe)
    np.testing.assert_array_equal(
        baseline.model.network.values, reordered.model.network.values
    )
    assert baseline.history[-1]["loss"] < baseline.history[0]["loss"]


def test_dead_units_do_not_produce_subnormal_values(spark):
    recipe = replace(
        MINI_BATCH, workers=1, batch_size=2, steps_per_round=4000, epochs=1
    )
    num_rows = 8000
    model = new_model(recipe)
    model.network.layers()[0]["bias"][:4] = -1000
    with cached_blocks(
        make_numbered_rows(spark, num_rows),
        {"train": num_rows},
        model,
        recipe,
        ["row_id % 2"],
    ) as blocks:
        *_, final_state = run_epochs(blocks, recipe, TrainingState.start(model))
    magnitudes = np.abs([final_state.model.network.values, *final_state.moments])
    assert magnitudes[magnitudes > 0].min() >= np.finfo(np.float32).smallest_normal


def test_validation_labels_do_not_affect_weights(table):
    recipe = replace(MINI_BATCH, rate_cut=None, epochs=2)
    flipped_df = table.withColumn(
        "label", F.expr("if(split = 'train', label, 1 - label)")
    )
    np.testing.assert_array_equal(
        run(table, recipe).model.network.values,
        run(flipped_df, recipe).model.network.values,
    )


def test_tree_aggregation_over_many_blocks_matches_single_block(table, monkeypatch):
    recipe = replace(FULL_BATCH, dropout=(0.0, 0.0), epochs=2)
    monkeypatch.setattr(blocks_module, "block_count", lambda *_: 1)
    baseline = run(table, recipe)
    monkeypatch.setattr(blocks_module, "block_count", lambda *_: 300)
    monkeypatch.setattr(blocks_module, "FAN_IN", 2)
    np.testing.assert_allclose(
        run(table, recipe).model.network.values,
        baseline.model.network.values,
        atol=1e-9,
    )


def test_pipelined_training_uses_reported_learning_rates(table):
    pipelined = run(table, MINI_BATCH)
    assert len({record["learning_rate"] for record in pipelined.history}) > 1
    sequential = TrainingState.start(new_model(MINI_BATCH))
    with make_cached_blocks(table, MINI_BATCH) as blocks:
        for epoch in range(1, MINI_BATCH.epochs + 1):
            (sequential,) = run_epochs(
                blocks, replace(MINI_BATCH, epochs=epoch), sequential
            )
    assert sequential.history == pipelined.history


def test_cache_eviction_does_not_affect_training(table):
    with make_cached_blocks(table, MINI_BATCH) as blocks:
        epochs = run_epochs(
            blocks, MINI_BATCH, TrainingState.start(new_model(MINI_BATCH))
        )
        next(epochs)
        blocks.table.unpersist(blocking=True)
        *_, final_state = epochs
    assert final_state.history == run(table, MINI_BATCH).history


@parametrize_training_modes
def test_resumed_run_matches_uninterrupted_run(spark, table, tmp_path, recipe):
    with make_cached_blocks(table, recipe) as blocks:
        train(
            blocks,
            recipe,
            TrainingState.start(new_model(recipe)),
            str(tmp_path),
            stop_after=2,
        )
    checkpoint = load_checkpoint(spark, f"{tmp_path}/checkpoints")
    assert len(checkpoint.history) == 2
    with make_cached_blocks(table, recipe) as blocks:
        resumed = train(blocks, recipe, checkpoint, str(tmp_path))
    uninterrupted = run(table, recipe)
    assert resumed.history == uninterrupted.history
    np.testing.assert_array_equal(
        resumed.best.network.values, uninterrupted.best.network.values
    )


def test_resumed_run_on_uncached_blocks_matches_uninterrupted_run(
    spark, table, tmp_path, monkeypatch
):
    uninterrupted = run(table, FULL_BATCH)
    monkeypatch.setattr(blocks_module, "SLICE_BYTES", 1000)
    monkeypatch.setattr(blocks_module, "_CACHED_BYTES_PER_CORE", 0)
    with make_cached_blocks(table, FULL_BATCH) as blocks:
        assert not blocks.table.is_cached
        train(
            blocks,
            FULL_BATCH,
            TrainingState.start(new_model(FULL_BATCH)),
            str(tmp_path),
            stop_after=2,
        )
        resumed = train(
            blocks,
            FULL_BATCH,
            load_checkpoint(spark, f"{tmp_path}/checkpoints"),
            str(tmp_path),
        )
    np.testing.assert_allclose(
        resumed.model.network.values,
        uninterrupted.model.network.values,
        rtol=0,
        atol=1e-12,
    )


def test_fit_resumes_from_latest_checkpoint_after_crash(table, tmp_path, monkeypatch):
    epochs_run = []

    def crash_once(*args):
        for state in run_epochs(*args):
            epochs_run.append(len(state.history))
            yield state
            if epochs_run == [1, 2, 3]:
                raise InterruptedError

    monkeypatch.setattr(runs, "run_epochs", crash_once)
    monkeypatch.setattr(runs, "CHECKPOINT_SECONDS", 0)
    with make_cached_blocks(table, MINI_BATCH) as blocks:
        with pytest.raises(InterruptedError):
            fit(blocks, MINI_BATCH, new_model(MINI_BATCH), str(tmp_path))
        trained = fit(blocks, MINI_BATCH, new_model(MINI_BATCH), str(tmp_path))
    assert epochs_run == [1, 2, 3, 4, 5]
    np.testing.assert_array_equal(
        trained.model.network.values, run(table, MINI_BATCH).best.network.values
    )


def test_mid_epoch_checkpoint_preserves_training_state(spark, table, tmp_path):
    with make_cached_blocks(table, MULTI_ROUND) as blocks:
        round_states = list(
            run_epochs(blocks, MULTI_ROUND, TrainingState.start(new_model(MULTI_ROUND)))
        )
        runs.save_checkpoint(spark, round_states[4], str(tmp_path))
        resumed_states = list(
            run_epochs(blocks, MULTI_ROUND, load_checkpoint(spark, str(tmp_path)))
        )
    assert (round_states[4].rounds_done, len(round_states), len(resumed_states)) == (
        2,
        9,
        4,
    )
    assert resumed_states[-1].history == round_states[-1].history


def test_fit_rejects_directory_from_different_run(table, tmp_path):
    model = new_model(MINI_BATCH)
    other_recipe = replace(MINI_BATCH, hidden=(5, 5))
    with make_cached_blocks(table, MINI_BATCH) as blocks:
        initial_state = runs.resume_or_start(blocks, MINI_BATCH, model, str(tmp_path))
        train(blocks, MINI_BATCH, initial_state, str(tmp_path), stop_after=1)
        # The existing run is incomplete on the first iteration and complete on the second.
        for _ in range(2):
            with pytest.raises(ValueError, match="another run"):
                fit(blocks, other_recipe, new_model(other_recipe), str(tmp_path))
            with pytest.raises(ValueError, match="another run"):
                fit(
                    replace(blocks, sizes={"train": 7}),
                    MINI_BATCH,
                    model,
                    str(tmp_path),
                )
            assert (
                fit(blocks, MINI_BATCH, model, str(tmp_path)).history.count()
                == MINI_BATCH.epochs
            )


def test_empty_training_set_is_rejected(table):
    empty_blocks = cached_blocks(
        table, {}, new_model(MINI_BATCH), MINI_BATCH, ["label"]
    )
    with pytest.raises(ValueError, match="no rows"), empty_blocks:
        pass


@pytest.mark.filterwarnings("ignore:invalid value")
def test_diverged_model_is_not_saved(table, tmp_path):
    recipe = replace(
        FULL_BATCH,
        objective=SquaredError(),
        precision="float32",
        epochs=1,
        early_stop=None,
    )
    with cached_blocks(table, SIZES, new_model(recipe), recipe, ["1e300D"]) as blocks:
        with pytest.raises(FloatingPointError, match="diverged"):
            fit(blocks, recipe, new_model(recipe), str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_pickled_model_loads_without_importing_package(tmp_path):
    script = "import pickle, sys; pickle.load(sys.stdin.buffer).network.layers(); assert 'coursecast' not in sys.modules"
    pickled_model = cloudpickle.dumps(new_model(MINI_BATCH))
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_model, cwd=tmp_path, check=True
    )


def test_identical_inputs_get_identical_predictions_in_any_batch(spark, small_dir):
    models = store.saved_models(spark, small_dir, "completion", "five_outcomes")
    single_row_df = read_table(spark, small_dir, "enrollments").filter("row_id = 1")
    duplicated_df = single_row_df.selectExpr("*", "explode(sequence(1, 777))")
    assert set(rows(apply_models(duplicated_df, models, []))) == set(
        rows(apply_models(single_row_df, models, []))
    )


def test_scoring_errors_name_missing_model_or_column(spark, small_dir):
    with pytest.raises(KeyError, match="unheard_of"):
        store.saved_models(spark, small_dir, "unheard_of")
    models = store.saved_models(spark, small_dir, "completion")
    with pytest.raises(ValueError, match="city"):
        apply_models(
            read_table(spark, small_dir, "new_enrollments").drop("city"), models, []
        )


def test_parameter_store_round_trips_models_and_upserts_by_name(
    spark, small_dir, tmp_path
):
    models_df = read_table(spark, small_dir, "saved_models")
    replacement_df = models_df.filter("model_name = 'two_logit'").withColumn(
        "model_name", F.lit("four_outcomes")
    )
    store.save_to_parameter_store(models_df, str(tmp_path))
    store.save_to_parameter_store(replacement_df, str(tmp_path))
    restored_df = store.assemble_models(
        *store.read_parameter_store(spark, str(tmp_path))
    )
    assert sorted(rows(restored_df)) == sorted(
        rows(models_df.filter("model_name != 'four_outcomes'").union(replacement_df))
    )
