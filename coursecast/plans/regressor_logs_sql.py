"""DuckDB reference queries for ``regressor_logs``."""

from coursecast.plans.shared_sql import ERROR_METRICS

_VALID_SCORES = """(SELECT *, actual - predicted AS residual FROM outcome_scores
    WHERE isfinite(actual) AND isfinite(predicted))"""

ERRORS = f"SELECT run_id, target, {ERROR_METRICS} FROM {_VALID_SCORES} GROUP BY run_id, target"

MEAN_ERRORS = f"""
SELECT run_id, count(*) AS target_count, avg(r2) AS mean_r2, avg(mae) AS mean_mae, avg(rmse) AS mean_rmse
FROM ({ERRORS}) GROUP BY run_id
"""

ERRORS_BY_CATEGORY = f"""
SELECT run_id, target, category, {ERROR_METRICS}
FROM {_VALID_SCORES} JOIN enrollments USING (row_id) WHERE category IS NOT NULL GROUP BY run_id, target, category
"""

RESIDUALS = f"""
SELECT prediction_id, run_id, target, actual, predicted, residual,
    min(actual) OVER pairs AS actual_min, max(actual) OVER pairs AS actual_max
FROM {_VALID_SCORES} WINDOW pairs AS (PARTITION BY run_id, target)
"""

HISTOGRAM = f"""
WITH spread AS (
    SELECT run_id, target, count(*) AS n, min(residual) AS low, max(residual) AS high,
        quantile_cont(residual, 0.75) - quantile_cont(residual, 0.25) AS iqr
    FROM {_VALID_SCORES} GROUP BY ALL),
sized AS (
    SELECT *, if(low = high, 1, ceil(greatest(log2(n) + 1,
        if(iqr = 0, 2 * sqrt(n), least(2 * sqrt(n), (high - low) * n ** (1 / 3) / (2 * iqr))))))::INT AS k
    FROM spread),
bins AS (
    SELECT run_id, target, bin::INT AS bin, bin = k - 1 AS is_last,
        if(low = high, low - 0.5, low + bin * ((high - low) / k)) AS lower_edge,
        CASE WHEN low = high THEN high + 0.5 WHEN is_last THEN high
            ELSE low + (bin + 1) * ((high - low) / k) END AS upper_edge
    FROM (SELECT *, unnest(range(k)) AS bin FROM sized))
SELECT run_id, target, bin, lower_edge, upper_edge,
    count(*) FILTER (residual >= lower_edge AND (residual < upper_edge OR is_last)) AS row_count
FROM bins JOIN {_VALID_SCORES} USING (run_id, target) GROUP BY ALL
"""

DENSITY = f"""
WITH spread AS (
    SELECT run_id, target, low, max(residual) AS high, stddev_samp(residual - low) * count(*) ** -0.2 AS h
    FROM (SELECT *, min(residual) OVER (PARTITION BY run_id, target) AS low FROM {_VALID_SCORES})
    GROUP BY ALL HAVING low < high),
grid AS (SELECT *, low + point * ((high - low) / 199) AS x FROM (SELECT *, unnest(range(200)) AS point FROM spread)),
heights AS (
    SELECT run_id, target, point, x, avg(exp(-(((x - residual) / h) ** 2) / 2)) / (h * sqrt(2 * pi())) AS height
    FROM grid JOIN {_VALID_SCORES} USING (run_id, target) GROUP BY run_id, target, point, x, h)
SELECT run_id, target, point::INT AS point, x, if(height < 1e-100, 0, height) AS density FROM heights
"""
