"""DuckDB SQL equivalents of the ``trial_logs`` reports."""

_LATEST_EPOCH_LOGS = "(SELECT DISTINCT ON (trial_id, task, epoch) * FROM epoch_logs ORDER BY log_id DESC)"

TRIAL_SUMMARIES = f"""
SELECT trial_id, task, count(*) AS epochs_logged, max(epoch) AS last_epoch,
    min(val_loss) FILTER (isfinite(val_loss)) AS min_val_loss,
    first(epoch ORDER BY val_loss, epoch) FILTER (isfinite(val_loss)) AS min_val_loss_epoch,
    max(val_auc) FILTER (isfinite(val_auc)) AS max_val_auc,
    first(epoch ORDER BY val_auc DESC, epoch) FILTER (isfinite(val_auc)) AS max_val_auc_epoch,
    first(if(isfinite(loss), loss, NULL) ORDER BY epoch DESC) AS final_loss
FROM {_LATEST_EPOCH_LOGS} GROUP BY trial_id, task
"""

EARLY_STOPPING_EPOCHS = f"""
WITH watched AS (
    SELECT trial_id, task, epoch, if(task = 'regression', val_loss, val_auc) AS value,
        if(isfinite(value), if(task = 'regression', value, -value), NULL) AS cost,
        if(task = 'regression', 20, 30) AS patience
    FROM {_LATEST_EPOCH_LOGS} WHERE task IN ('regression', 'classification')),
judged AS (
    SELECT *, coalesce(cost < coalesce(min(cost) OVER (PARTITION BY trial_id, task ORDER BY epoch
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'inf'::DOUBLE), false) AS improves FROM watched),
streaks AS (SELECT *, sum(improves::INT) OVER (PARTITION BY trial_id, task ORDER BY epoch) AS streak FROM judged),
waiting AS (
    SELECT *, sum((NOT improves)::INT) OVER (PARTITION BY trial_id, task, streak ORDER BY epoch) AS waited
    FROM streaks),
stops AS (
    SELECT trial_id, task, coalesce(min(epoch) FILTER (waited = patience), max(epoch)) AS stop_epoch,
        bool_or(waited = patience) AS stopped_early FROM waiting GROUP BY ALL)
SELECT trial_id, task, stop_epoch, stopped_early, max(epoch) FILTER (improves) AS best_epoch,
    arg_max(value, epoch) FILTER (improves) AS best_value
FROM stops JOIN judged USING (trial_id, task) WHERE epoch <= stop_epoch GROUP BY ALL
"""

LR_REDUCTIONS = f"""
WITH RECURSIVE entries AS (
    SELECT trial_id, task, epoch, if(isfinite(val_loss), val_loss, NULL) AS value,
        row_number() OVER (PARTITION BY trial_id, task ORDER BY epoch) AS place FROM {_LATEST_EPOCH_LOGS}),
replay(trial_id, task, place, epoch, best, waited) AS (
    SELECT trial_id, task, place, epoch, value, (value IS NULL)::INT FROM entries WHERE place = 1
    UNION ALL
    SELECT e.trial_id, e.task, e.place, e.epoch, if(value < coalesce(best - 1e-4, 'inf'::DOUBLE), value, best),
        if(value < coalesce(best - 1e-4, 'inf'::DOUBLE), 0, waited + 1)
    FROM replay AS r JOIN entries AS e ON (e.trial_id, e.task, e.place) = (r.trial_id, r.task, r.place + 1)),
cuts AS (
    SELECT *, (row_number() OVER (PARTITION BY trial_id, task ORDER BY epoch))::INT AS cut_number
    FROM replay WHERE waited > 0 AND waited % 10 = 0)
SELECT trial_id, task, epoch, cut_number, greatest(1e-3 / 2 ** cut_number, 1e-7) AS learning_rate, best AS best_val_loss
FROM cuts WHERE 1e-3 / 2 ** (cut_number - 1) > 1e-7
"""
