"""DuckDB reference queries for ``cleaning``."""

from coursecast.plans.shared_sql import (
    ENGAGEMENT,
    ENROLLED_ON,
    FINITE,
    LABEL,
    SNAPSHOTS,
    date_features,
    format_each,
)
from coursecast.schema import CATEGORIES, IDENTIFIERS, MEASURES, OUTCOMES

FINITE_NUMBERS = f"""SELECT row_id, {format_each(f"{FINITE} AS {{0}}", MEASURES + OUTCOMES)} FROM enrollments"""

MEDIAN_FILLED = f"""
SELECT row_id, {format_each(f"coalesce({FINITE}, (SELECT median({FINITE}) FROM enrollments)) AS {{0}}", MEASURES + OUTCOMES)}
FROM enrollments
"""

_MODE = "SELECT {0} FROM enrollments WHERE {0} IS NOT NULL GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1"

MODE_FILLED = f"""
SELECT row_id, {format_each(f"coalesce({{0}}, ({_MODE})) AS {{0}}", (*IDENTIFIERS, *CATEGORIES, "completed"))} FROM enrollments
"""

REPAIRED_LABELS = f"""
WITH records AS (
    SELECT 'enrollments' AS source, row_id AS record_id, completed AS given, quiz_score_avg FROM enrollments
    UNION ALL SELECT 'new_enrollments', update_id, completed, quiz_score_avg FROM {SNAPSHOTS}),
label_values AS (SELECT source, count(DISTINCT given) AS label_values FROM records GROUP BY source)
SELECT source, record_id,
    if(label_values < 2 AND quiz_score_avg > 70 AND NOT isnan(quiz_score_avg), 'Completed', given) AS completed,
    completed IS DISTINCT FROM given AS changed
FROM records JOIN label_values USING (source)
"""

CLASS_BALANCE = f"""
SELECT label, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
    sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM (SELECT {LABEL} AS label FROM enrollments) WHERE label IS NOT NULL GROUP BY label
"""

WEIGHTED_LABELS = f"""
SELECT row_id, label, weight
FROM (SELECT row_id, {LABEL} AS label FROM enrollments) LEFT JOIN ({CLASS_BALANCE}) USING (label)
"""

DATE_FEATURES = f"""
SELECT row_id, enrolled_on, enrollment_date IS NOT NULL AND enrolled_on IS NULL AS date_invalid,
    {date_features("max(enrolled_on) OVER ()")}
FROM (SELECT *, {ENROLLED_ON} AS enrolled_on FROM enrollments)
"""

ENGAGEMENT_FEATURES = f"SELECT row_id, {ENGAGEMENT} FROM enrollments"
