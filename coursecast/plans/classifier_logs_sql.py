"""DuckDB reference queries for ``classifier_logs``."""

from coursecast.plans.shared_sql import (
    AUC_FROM_RANKS,
    BINARY_METRICS,
    CONFUSION_COUNTS,
    mid_rank,
)

WITH_PROBABILITY = """(SELECT *, (probability > 0.5)::INT AS predicted FROM completion_scores
    WHERE label IN (0, 1) AND probability BETWEEN 0 AND 1)"""
_WITH_LOGITS = """(SELECT *, (logit_1 > logit_0)::INT AS predicted FROM completion_scores
    WHERE label IN (0, 1) AND isfinite(logit_0) AND isfinite(logit_1))"""

THRESHOLD_METRICS = f"""
SELECT run_id, row_count, {BINARY_METRICS}
FROM (SELECT run_id, count(*) AS row_count, {CONFUSION_COUNTS} FROM {WITH_PROBABILITY} GROUP BY run_id)
"""

CONFUSION_MATRIX = f"""
WITH scored AS (FROM {WITH_PROBABILITY} UNION ALL FROM {_WITH_LOGITS} ANTI JOIN {WITH_PROBABILITY} USING (score_id))
SELECT run_id, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted, unnest([tn, fp, fn, tp]) AS row_count
FROM (SELECT run_id, {CONFUSION_COUNTS} FROM scored GROUP BY run_id)
"""

CLASSIFICATION_REPORT = f"""
WITH counts AS (
    SELECT run_id, class, count(*) FILTER (label = class) AS support, count(*) FILTER (predicted = class) AS chosen,
        count(*) FILTER (label = class AND predicted = class) AS hits, avg((label = predicted)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS class FROM {_WITH_LOGITS}) GROUP BY ALL),
classes AS (
    SELECT *, if(hits = 0, 0, hits / chosen) AS p, if(hits = 0, 0, hits / support) AS r,
        if(hits = 0, 0, 2 * p * r / (p + r)) AS f FROM counts)
SELECT run_id, ['failure', 'success'][class + 1] AS entry, p AS "precision", r AS recall, f AS f1_score, support,
    accuracy FROM classes
UNION ALL SELECT run_id, 'macro_avg', avg(p), avg(r), avg(f), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY run_id
UNION ALL SELECT run_id, 'weighted_avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
    sum(f * support) / sum(support), sum(support)::BIGINT, max(accuracy) FROM classes GROUP BY run_id
"""

PROBABILITY_LOSSES = f"""
WITH weighted AS (
    SELECT run_id, least(greatest(probability, 1e-7), 9999999e-7) AS p, -ln(if(label = 1, p, 1 - p)) AS loss,
        count(*) OVER run / (count(DISTINCT label) OVER run * count(*) OVER (PARTITION BY run_id, label)) AS weight
    FROM {WITH_PROBABILITY} WINDOW run AS (PARTITION BY run_id))
SELECT run_id, count(*) AS row_count, avg(loss) AS log_loss, avg(weight * loss) AS weighted_log_loss
FROM weighted GROUP BY run_id
"""

LOGIT_LOSSES = f"""
SELECT run_id, count(*) AS row_count,
    avg(top - if(label = 1, logit_1, logit_0) + ln(exp(logit_0 - top) + exp(logit_1 - top))) AS log_loss,
    100 * avg((label = predicted)::INT) AS accuracy_pct
FROM (SELECT *, greatest(logit_0, logit_1) AS top FROM {_WITH_LOGITS}) GROUP BY run_id
"""

EXACT_AUC = f"""
SELECT run_id, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives, {AUC_FROM_RANKS}
FROM (SELECT *, {mid_rank("run_id")} FROM {WITH_PROBABILITY}) GROUP BY run_id
"""

ROC_POINTS = f"""
WITH steps AS (
    SELECT run_id, probability AS threshold, sum(1 - label) AS negatives, sum(label) AS positives
    FROM {WITH_PROBABILITY} GROUP BY ALL),
points AS (
    SELECT run_id, sum(negatives) OVER falling AS fp, sum(positives) OVER falling AS tp, threshold FROM steps
    WINDOW falling AS (PARTITION BY run_id ORDER BY threshold DESC)
    QUALIFY row_number() OVER falling = 1 OR lead(negatives) OVER falling IS DISTINCT FROM negatives
        OR lead(positives) OVER falling IS DISTINCT FROM positives
    UNION ALL SELECT DISTINCT run_id, 0, 0, NULL FROM steps),
totals AS (SELECT run_id, max(fp) AS negatives, max(tp) AS positives FROM points GROUP BY run_id)
SELECT run_id, fp::BIGINT AS false_positives, tp::BIGINT AS true_positives, threshold,
    fp / negatives AS fpr, tp / positives AS tpr
FROM points JOIN totals USING (run_id) WHERE negatives > 0 AND positives > 0
"""

THRESHOLD_AUC = f"""
WITH tried AS (
    SELECT *, CASE i WHEN 0 THEN -1e-7 WHEN 199 THEN 1 + 1e-7 ELSE i / 199 END AS threshold
    FROM (SELECT run_id, label, probability, unnest(range(200)) AS i FROM {WITH_PROBABILITY})),
points AS (
    SELECT run_id, i, count(*) AS row_count, avg((probability > threshold)::INT) FILTER (label = 0) AS fpr,
        avg((probability > threshold)::INT) FILTER (label = 1) AS tpr FROM tried GROUP BY ALL)
SELECT a.run_id, a.row_count, sum((a.fpr - b.fpr) * (a.tpr + b.tpr) / 2) AS binned_auc
FROM points a JOIN points b ON a.run_id = b.run_id AND b.i = a.i + 1 GROUP BY ALL
"""

METRICS_BY_COURSE = f"""
WITH ranked AS (
    SELECT run_id, course_id, label, predicted, {mid_rank("run_id, course_id")}
    FROM {WITH_PROBABILITY} JOIN enrollments USING (row_id) WHERE course_id IS NOT NULL)
SELECT run_id, course_id, row_count, {BINARY_METRICS}, auc_roc FROM (
    SELECT run_id, course_id, count(*) AS row_count, {CONFUSION_COUNTS}, {AUC_FROM_RANKS}
    FROM ranked GROUP BY run_id, course_id)
"""

PRECISION_RECALL_POINTS = f"""
WITH points AS (
    SELECT DISTINCT run_id, count(*) FILTER (label = 0) OVER above AS false_positives,
        count(*) FILTER (label = 1) OVER above AS true_positives, probability AS threshold,
        avg(label) OVER above AS "precision", sum(label) OVER above / sum(label) OVER (PARTITION BY run_id) AS recall
    FROM {WITH_PROBABILITY} WINDOW above AS (PARTITION BY run_id ORDER BY probability DESC)
    QUALIFY max(label) OVER (PARTITION BY run_id) = 1),
rises AS (SELECT *, recall - lag(recall, 1, 0) OVER (PARTITION BY run_id ORDER BY threshold DESC) AS rise FROM points)
SELECT * EXCLUDE rise, sum("precision" * rise) OVER (PARTITION BY run_id) AS average_precision FROM rises
"""
