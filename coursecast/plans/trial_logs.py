"""Reports on the per-epoch logs of past training trials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursecast.operators.trials import (
    replay_early_stopping,
    replay_lr_reductions,
    summarize_trials,
)
from coursecast.plans.recipes import COMPLETION_CLASSIFIER, OUTCOME_REGRESSOR
from coursecast.sources.tables import read_table

STOPPING_RULES = {
    "regression": OUTCOME_REGRESSOR.early_stop,
    "classification": COMPLETION_CLASSIFIER.early_stop,
}


def training_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial's epoch count, minimum validation loss, maximum validation AUC and final training loss."""
    return summarize_trials(read_table(spark, data_dir, "epoch_logs"))


def early_stopping_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial's stop epoch and best checkpoint epoch under the main networks' early stopping rules."""
    return replay_early_stopping(
        read_table(spark, data_dir, "epoch_logs"), STOPPING_RULES
    )


def rate_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epochs where the main networks' schedule would halve the learning rate on a val_loss plateau."""
    logs = read_table(spark, data_dir, "epoch_logs")
    return replay_lr_reductions(
        logs, OUTCOME_REGRESSOR.rate_cut, OUTCOME_REGRESSOR.learning_rate
    )
