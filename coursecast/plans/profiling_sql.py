"""DuckDB reference queries for ``profiling``."""

from coursecast.functions.dates import DATE_FEATURES
from coursecast.functions.engagement import ENGAGEMENT_FEATURES
from coursecast.plans.shared_sql import (
    ENGAGEMENT,
    ENROLLED_ON,
    FINITE,
    LABEL,
    date_features,
    format_each,
    unpivot,
)
from coursecast.schema import (
    CATEGORIES,
    DECIMAL_MEASURES,
    IDENTIFIERS,
    MEASURES,
    OUTCOMES,
    SOURCE_TYPES,
)

_RULES = (
    "invalid_date",
    "unknown_label",
    "non_finite",
    *(f"{outcome}_range" for outcome in OUTCOMES),
)

RULE_VIOLATIONS = f"""
WITH judged AS (
    SELECT row_id,
        enrollment_date IS NOT NULL AND {ENROLLED_ON} IS NULL AS invalid_date,
        completed IS NOT NULL AND {LABEL} IS NULL AS unknown_label,
        {format_each("isnan({0}) OR isinf({0})", DECIMAL_MEASURES + OUTCOMES, " OR ")} AS non_finite,
        {format_each("isfinite({0}) AND {0} NOT BETWEEN 0 AND 100 AS {0}_range", OUTCOMES[:3])},
        isfinite(satisfaction_rating) AND satisfaction_rating NOT BETWEEN 1 AND 5 AS satisfaction_rating_range
    FROM enrollments)
SELECT column_name AS rule, count(*) FILTER (value) AS violations, 100 * violations / count(*) AS violation_pct,
    min(row_id) FILTER (value) AS first_row_id
FROM ({unpivot("judged", "row_id", _RULES)}) GROUP BY column_name
"""

_COUNTS_PER_COLUMN = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, '{dtype}' AS data_type, count(value) AS non_null_count,
        count(*) - count(value) AS null_count, count(DISTINCT value) AS unique_values
    FROM (SELECT {f"if(isnan({column}), NULL, {column})" if dtype == "double" else column} AS value FROM enrollments)"""
    for column, dtype in SOURCE_TYPES.items()
)

COLUMN_PROFILE = f"""
SELECT column_name, data_type, non_null_count, null_count,
    round_even(null_count / (null_count + non_null_count) * 100 * 100, 0) / 100 AS null_pct, unique_values
FROM ({_COUNTS_PER_COLUMN})
"""

SHAPE_AND_MISSING_COUNTS = f"""
WITH engineered AS (
    SELECT *, {date_features("max(enrolled_on) OVER ()")}, {ENGAGEMENT}
    FROM (SELECT *, {ENROLLED_ON} AS enrolled_on FROM enrollments)),
gaps AS (
    SELECT 'loaded' AS stage, null_count AS gaps FROM ({_COUNTS_PER_COLUMN})
    UNION ALL
    SELECT 'engineered', unnest([
        {format_each("count(*) - count({0})", (*IDENTIFIERS, *CATEGORIES, "completed", *DATE_FEATURES, *ENGAGEMENT_FEATURES))},
        {format_each(f"count(*) - count({FINITE})", MEASURES + OUTCOMES)}]) FROM engineered)
SELECT stage, (SELECT count(*) FROM enrollments) AS row_count, count(*)::INT AS column_count,
    sum(gaps)::BIGINT AS missing_cells, (count(*) FILTER (gaps > 0))::INT AS columns_with_gaps
FROM gaps GROUP BY stage
"""

RANKED_VALUES = f"""
SELECT column_name, value, count(*) AS frequency,
    rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC) AS frequency_rank,
    (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS column_total
FROM ({unpivot("enrollments", "row_id", ["course_name", "category"])})
WHERE value IS NOT NULL GROUP BY column_name, value
"""

COURSE_COUNTS = """
SELECT category, course_name, count(*) AS enrollment_count, (sum(count(*)) OVER ())::BIGINT AS grand_total
FROM enrollments WHERE category IS NOT NULL AND course_name IS NOT NULL GROUP BY category, course_name
"""

ENCODING_STRATEGIES = f"""
SELECT column_name, count(DISTINCT value) AS distinct_values,
    if(distinct_values > 10, 'label_code', 'one_hot') AS route,
    if(distinct_values > 10, 1, greatest(distinct_values - 1, 0))::INT AS output_columns
FROM ({unpivot("enrollments", "row_id", CATEGORIES)}) GROUP BY column_name
"""
