"""Analysis of per-epoch training trial logs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursecast.functions.missing import finite_or_null
from coursecast.functions.sql import literal, to_aliased_columns, struct_of
from coursecast.learning.recipe import EarlyStopping, ReduceLROnPlateau

TRIAL_KEYS = ("trial_id", "task")


def _deduplicate_epoch_logs(logs: DataFrame, metrics: Mapping[str, str]) -> DataFrame:
    """Keep the latest log entry per trial and epoch, replacing non-finite metrics with null.

    Partial aggregation combines duplicates before the shuffle, and downstream a trial has at most one row per epoch.
    """
    agg_exprs = {
        name: f"max_by({finite_or_null(expr)}, log_id)"
        for name, expr in metrics.items()
    }
    return logs.groupBy(*TRIAL_KEYS, "epoch").agg(*to_aliased_columns(agg_exprs))


def _argmin_epoch(metric: str) -> str:
    return f"min(if({metric} IS NULL, NULL, struct({metric} AS value, epoch))).epoch"


def summarize_trials(logs: DataFrame) -> DataFrame:
    """Return each trial's epoch count, best validation loss and AUC with their epochs, and final training loss."""
    agg_exprs = {
        "epochs_logged": "count(*)",
        "last_epoch": "max(epoch)",
        "min_val_loss": "min(val_loss)",
        "min_val_loss_epoch": _argmin_epoch("val_loss"),
        "max_val_auc": "max(val_auc)",
        "max_val_auc_epoch": _argmin_epoch("-val_auc"),
        "final_loss": "max_by(loss, epoch)",
    }
    epoch_logs = _deduplicate_epoch_logs(
        logs, {name: name for name in ("loss", "val_loss", "val_auc")}
    )
    return epoch_logs.groupBy(*TRIAL_KEYS).agg(*to_aliased_columns(agg_exprs))


def replay_early_stopping(
    logs: DataFrame, rules: Mapping[str, EarlyStopping]
) -> DataFrame:
    """Return each trial's stop epoch and best epoch up to that point. Tasks without a stopping rule are excluded."""

    def select_by_task(values: list[object]) -> str:
        return f"CASE task {' '.join(f'WHEN {literal(task)} THEN {value}' for task, value in zip(rules, values))} END"

    monitored_metric = select_by_task([rule.watch for rule in rules.values()])
    sign = select_by_task(
        [-1 if rule.higher_is_better else 1 for rule in rules.values()]
    )
    patience = select_by_task([rule.patience for rule in rules.values()])

    epoch_logs = _deduplicate_epoch_logs(
        logs.filter(F.col("task").isin(*rules)), {"value": monitored_metric}
    )
    trial_window = Window.partitionBy(*TRIAL_KEYS).orderBy("epoch")
    preceding_window = trial_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = trial_window.rowsBetween(Window.unboundedPreceding, 0)
    replayed_df = (
        epoch_logs.withColumn("cost", F.expr(f"{sign} * value"))
        .withColumns(
            {
                "entry": F.row_number().over(trial_window),
                "record": F.min("cost").over(preceding_window),
            }
        )
        .withColumn(
            "improves", F.expr("cost IS NOT NULL AND (record IS NULL OR cost < record)")
        )
        .withColumn(
            "improved_at", F.expr("max(if(improves, entry, 0))").over(cumulative_window)
        )
        .withColumn("stops", F.expr(f"entry - improved_at >= {patience}"))
        .withColumn("stopped", F.max("stops").over(preceding_window))
    )
    agg_exprs = {
        "stop_epoch": "max(epoch)",
        "stopped_early": "max(stops)",
        "best_epoch": "max(if(improves, epoch, NULL))",
        "best_value": "max_by(value, if(improves, epoch, NULL))",
    }
    return (
        replayed_df.filter("stopped IS NOT TRUE")
        .groupBy(*TRIAL_KEYS)
        .agg(*to_aliased_columns(agg_exprs))
    )


def replay_lr_reductions(
    logs: DataFrame, scheduler: ReduceLROnPlateau, initial_lr: float
) -> DataFrame:
    """Return one row per learning rate reduction in each trial, with the best metric value up to that point.

    Whether an epoch counts as an improvement depends on earlier improvements, so epochs are processed sequentially.
    """
    best_column = f"best_{scheduler.watch}"
    reduction_schema = f"STRUCT<epoch: INT, cut_number: INT, learning_rate: DOUBLE, {best_column}: DOUBLE>"
    empty_reductions = f"CAST(array() AS ARRAY<{reduction_schema}>)"
    initial_state = {
        "best": "double(NULL)",
        "stalled": "0",
        "rate": literal(initial_lr),
        "cuts": empty_reductions,
    }
    current_state = {name: f"state.{name}" for name in initial_state}
    threshold = f"state.best * {literal(1 - scheduler.relative_gain)} - {literal(scheduler.absolute_gain)}"
    reduced_lr = f"greatest(state.rate * {literal(scheduler.factor)}, {literal(scheduler.lowest_rate)})"
    reduction = {
        "epoch": "entry.epoch",
        "cut_number": "size(state.cuts) + 1",
        "learning_rate": reduced_lr,
        best_column: "state.best",
    }
    update_expr = f"""CASE WHEN entry.value < coalesce({threshold}, double('inf'))
            THEN {struct_of(current_state | {"best": "entry.value", "stalled": "0"})}
        WHEN state.stalled + 1 = {scheduler.patience} AND {reduced_lr} < state.rate
            THEN {struct_of(current_state | {"stalled": "0", "rate": reduced_lr, "cuts": f"state.cuts || array({struct_of(reduction)})"})}
        ELSE {struct_of(current_state | {"stalled": "state.stalled + 1"})} END"""
    logs_by_trial = _deduplicate_epoch_logs(logs, {"value": scheduler.watch}).groupBy(
        *TRIAL_KEYS
    )
    history_df = logs_by_trial.agg(
        F.expr("sort_array(collect_list(struct(epoch, value))) AS entries")
    )
    return history_df.selectExpr(
        *TRIAL_KEYS,
        f"inline(aggregate(entries, {struct_of(initial_state)}, (state, entry) -> {update_expr}).cuts)",
    )
