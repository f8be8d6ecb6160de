"""DuckDB SQL equivalents of the final ``snapshots`` results, computed over the full feed."""

from coursecast.plans.scoring_sql import (
    PREDICTED_COLUMN,
    completion_probabilities,
    model_outputs,
)
from coursecast.plans.shared_sql import (
    FINITE,
    MEAN_AND_SCALE,
    SNAPSHOTS,
    format_each,
    unpivot,
)
from coursecast.schema import FIVE_TARGETS, MEASURES, OUTCOMES

DAILY_COURSE_COUNTS = """
SELECT make_timestamp(epoch_us(updated_at))::DATE AS update_day, category, course_name,
    count(DISTINCT update_id) AS snapshot_count
FROM new_enrollments WHERE category IS NOT NULL AND course_name IS NOT NULL GROUP BY ALL
"""

SCALER_STATISTICS = f"""
SELECT column_name, count(value) AS present_count, count(*) - count(value) AS missing_count, {MEAN_AND_SCALE}
FROM ({unpivot(SNAPSHOTS, "update_id", MEASURES + OUTCOMES, FINITE)}) GROUP BY column_name
"""

COMPLETION_SCORES = f"""
SELECT update_id, updated_at, student_id, course_id, probability, (probability > 0.5)::INT AS predicted
FROM {SNAPSHOTS} JOIN ({completion_probabilities(SNAPSHOTS, "update_id")}) USING (update_id)
"""

LATEST_OUTCOMES = f"""
WITH latest AS (
    SELECT DISTINCT ON (student_id, course_id) * FROM new_enrollments
    WHERE student_id IS NOT NULL AND course_id IS NOT NULL ORDER BY updated_at DESC, update_id DESC)
SELECT student_id, course_id, update_id, updated_at, {format_each(PREDICTED_COLUMN, FIVE_TARGETS)}
FROM latest JOIN ({model_outputs("five_outcomes", "latest", "update_id")}) USING (update_id) GROUP BY ALL
"""
