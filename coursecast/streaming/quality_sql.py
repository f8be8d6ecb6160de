"""DuckDB SQL equivalents of the final ``quality`` results, computed over the full logs."""

from coursecast.plans import regressor_logs_sql
from coursecast.plans.classifier_logs_sql import WITH_PROBABILITY
from coursecast.plans.shared_sql import BINARY_METRICS, CONFUSION_COUNTS

DAILY_METRICS = f"""
SELECT *, {BINARY_METRICS} FROM (
    SELECT run_id, make_timestamp(epoch_us(scored_at))::DATE AS score_day, {CONFUSION_COUNTS}
    FROM {WITH_PROBABILITY} GROUP BY ALL)
"""

ERRORS = regressor_logs_sql.ERRORS
