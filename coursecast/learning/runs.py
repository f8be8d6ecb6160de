"""Training runs and their artifacts: checkpoints, best weights, the final model and the history."""

from __future__ import annotations

import hashlib
import json
import logging
import math
import time
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from coursecast.learning.blocks import Blocks
from coursecast.learning.model import Model
from coursecast.learning.recipe import History, TrainingConfig
from coursecast.learning.store import select_models, read_model_table, write_model_table
from coursecast.learning.training import TrainingState, run_epochs
from coursecast.sources.folders import (
    current,
    exists,
    publish,
    published,
    read_file,
    write_file,
    write_once,
)
from coursecast.sources.reports import store_parquet
from coursecast.sources.tables import create_small_table

log = logging.getLogger(__name__)

CHECKPOINT_SECONDS = 300
_CHECKPOINT_PARTS = ("current", "best", "first_moment", "second_moment")


@dataclass(frozen=True)
class TrainingResult:
    """The artifacts of a completed run, loaded from its folder."""

    model: Model
    model_table: DataFrame
    history: DataFrame


def save_checkpoint(
    spark: SparkSession, progress: TrainingState, checkpoints: str
) -> None:
    """Publish the state needed to resume a run. Adam's moments have the network's shape and are stored as models."""
    model = progress.model
    moments = (
        model._replace(network=model.network.holding(moment))
        for moment in progress.moments
    )
    parts = (
        part._replace(name=name)
        for name, part in zip(_CHECKPOINT_PARTS, (model, progress.best, *moments))
    )
    metadata = {
        "name": model.name,
        "steps": progress.steps,
        "history": progress.history,
        "request": progress.request,
        "rounds_done": progress.rounds_done,
        "tally": {
            name: np.asarray(value).tolist() for name, value in progress.tally.items()
        },
    }
    with publish(spark, checkpoints) as folder:
        write_model_table(spark, f"{folder}/state.parquet", *parts)
        write_file(spark, f"{folder}/progress.json", json.dumps(metadata).encode())


def load_checkpoint(spark: SparkSession, checkpoints: str) -> TrainingState:
    """Load the training state from the latest complete checkpoint."""
    folder = current(spark, checkpoints)
    metadata = json.loads(read_file(spark, f"{folder}/progress.json"))
    parts = select_models(
        read_model_table(spark, f"{folder}/state.parquet"), *_CHECKPOINT_PARTS
    )
    model, best_model, *moments = (
        part._replace(name=metadata["name"]) for part in parts
    )
    stacked_moments = np.stack([moment.network.values for moment in moments])
    sums = {name: np.asarray(value) for name, value in metadata["tally"].items()}
    history = tuple(metadata["history"])
    signature = metadata["request"]
    return TrainingState(
        model,
        stacked_moments,
        metadata["steps"],
        history,
        best_model,
        signature,
        metadata["rounds_done"],
        sums,
    )


def _build_run_signature(
    sizes: Mapping[str, int], recipe: TrainingConfig, model: Model
) -> str:
    """Build a run signature from the training config, the split sizes, and a hash of the initial model and its inputs.

    Values are rounded because the last digits of a mean depend on Spark's summation order.
    """
    feature_stats = [
        value
        for feature in model.inputs
        for value in (feature.fill, feature.mean, feature.scale)
    ]
    values = np.concatenate([model.network.values, feature_stats]).astype(np.float32)
    names = [(feature.name, feature.vocabulary) for feature in model.inputs], [
        output.name for output in model.outputs
    ]
    return f"{recipe} on {dict(sizes)} from {hashlib.sha256(values.tobytes() + str(names).encode()).hexdigest()}"


def _validate_run_signature(stored_signature: str, request: str, folder: str) -> None:
    if stored_signature != request:
        raise ValueError(
            f"{folder} holds another run.\nIt was begun with {stored_signature}\nand not with {request}"
        )


def resume_or_start(
    blocks: Blocks, recipe: TrainingConfig, model: Model, folder: str
) -> TrainingState:
    """Load the latest checkpoint in ``folder``, or initialize a new run from ``model`` if there is none.

    Raises ``ValueError`` if the checkpoint has a different training config, initial model or row counts.
    """
    spark = blocks.table.sparkSession
    signature = _build_run_signature(blocks.sizes, recipe, model)
    if not any(published(spark, f"{folder}/checkpoints")):
        return TrainingState.start(model, signature)
    progress = load_checkpoint(spark, f"{folder}/checkpoints")
    _validate_run_signature(progress.request, signature, folder)
    return progress


def _publish_best_model(
    spark: SparkSession, model: Model, epoch: int, folder: str
) -> None:
    with publish(spark, f"{folder}/best_model") as version_dir:
        write_model_table(spark, f"{version_dir}/epoch-{epoch}.parquet", model)


def train(
    blocks: Blocks,
    recipe: TrainingConfig,
    start: TrainingState,
    folder: str,
    stop_after: int | None = None,
) -> TrainingState:
    """Train for the remaining epochs, or through epoch ``stop_after``.

    With early stopping, each new best model is published to ``best_model`` while the next epoch runs.
    A checkpoint is saved to ``checkpoints`` after any round that ends at least ``CHECKPOINT_SECONDS`` after the previous
    checkpoint, and on reaching ``stop_after``.
    """
    spark = blocks.table.sparkSession
    progress = start
    futures = []
    next_checkpoint_at = time.monotonic() + CHECKPOINT_SECONDS
    with ThreadPoolExecutor(1) as pool:
        for progress in run_epochs(blocks, recipe, start):
            epoch, is_epoch_end = len(progress.history), progress.rounds_done == 0
            if is_epoch_end:
                log.info(
                    "%s, epoch %d: loss %.4f",
                    progress.model.name,
                    epoch,
                    progress.history[-1]["loss"],
                )
            if is_epoch_end and recipe.early_stop and progress.best is progress.model:
                futures.append(
                    pool.submit(
                        _publish_best_model, spark, progress.best, epoch, folder
                    )
                )
            should_stop = is_epoch_end and epoch == stop_after
            if should_stop or time.monotonic() >= next_checkpoint_at:
                save_checkpoint(spark, progress, f"{folder}/checkpoints")
                next_checkpoint_at = time.monotonic() + CHECKPOINT_SECONDS
            if should_stop:
                break
    for future in futures:
        future.result()
    return progress


def build_history_table(
    spark: SparkSession, recipe: TrainingConfig, history: History
) -> DataFrame:
    """Return one row of metrics per epoch. ``is_best`` marks the epoch whose weights were kept."""
    metric_names = list(history[0])
    best_epoch = recipe.best_epoch(history)
    rows = [
        (
            epoch,
            *(
                None if math.isnan(metrics[name]) else metrics[name]
                for name in metric_names
            ),
            epoch == best_epoch,
        )
        for epoch, metrics in enumerate(history, start=1)
    ]
    return create_small_table(
        spark,
        rows,
        {"epoch": "int", **dict.fromkeys(metric_names, "double"), "is_best": "boolean"},
    )


def finish(
    spark: SparkSession, recipe: TrainingConfig, progress: TrainingState, folder: str
) -> TrainingResult:
    """Write the best epoch's weights to ``final_model`` and the per-epoch metrics to ``history``."""
    if not np.isfinite(progress.best.network.values).all():
        raise FloatingPointError(
            f"Training {progress.best.name!r} diverged. Check for extreme targets or rates."
        )

    def write_model(path: str) -> None:
        write_model_table(spark, f"{path}/model.parquet", progress.best)
        write_file(spark, f"{path}/_REQUEST", progress.request.encode())

    store_parquet(
        build_history_table(spark, recipe, progress.history),
        f"{folder}/history",
        once=True,
    )
    write_once(spark, f"{folder}/final_model", write_model)
    return _load_finished_run(spark, progress.best.name, folder)


def _load_finished_run(spark: SparkSession, name: str, folder: str) -> TrainingResult:
    models_df = read_model_table(spark, f"{folder}/final_model")
    return TrainingResult(
        *select_models(models_df, name),
        models_df,
        spark.read.parquet(f"{folder}/history"),
    )


def fit(
    blocks: Blocks, recipe: TrainingConfig, model: Model, folder: str
) -> TrainingResult:
    """Train a model from its current weights with a new optimizer, and save the run to ``folder``.

    If the folder already contains the same run, it is resumed from its latest checkpoint or, if complete, loaded
    without retraining. Raises ``ValueError`` if the folder contains a different run.
    """
    spark = blocks.table.sparkSession
    if exists(spark, f"{folder}/final_model"):
        stored_signature = read_file(spark, f"{folder}/final_model/_REQUEST").decode()
        _validate_run_signature(
            stored_signature, _build_run_signature(blocks.sizes, recipe, model), folder
        )
        return _load_finished_run(spark, model.name, folder)
    return finish(
        spark,
        recipe,
        train(blocks, recipe, resume_or_start(blocks, recipe, model, folder), folder),
        folder,
    )
