"""DuckDB reference queries for ``preparation``."""

from coursecast.functions.dates import DATE_FEATURES
from coursecast.functions.engagement import ENGAGEMENT_FEATURES
from coursecast.plans.shared_sql import (
    ENGAGEMENT,
    ENROLLED_ON,
    FINITE,
    LABEL,
    MEAN_AND_SCALE,
    SNAPSHOTS,
    date_features,
    format_each,
    unpivot,
    vocabularies,
)
from coursecast.schema import CATEGORIES, MEASURES, OUTCOMES

_FITTED_CTES = f"""
WITH dated AS (
    SELECT *, {ENROLLED_ON} AS enrolled_on FROM (
        SELECT 'enrollments' AS source, row_id AS record_id, * EXCLUDE (row_id)
        FROM enrollments WHERE completed IS NULL OR {LABEL} IS NOT NULL
        UNION ALL SELECT 'new_enrollments', update_id, * EXCLUDE (update_id, updated_at) FROM {SNAPSHOTS})
    WHERE enrollment_date IS NULL OR enrolled_on IS NOT NULL),
anchor AS (SELECT max(enrolled_on) AS day FROM dated WHERE source = 'enrollments'),
records AS (SELECT *, {date_features("(SELECT day FROM anchor)")}, {ENGAGEMENT} FROM dated),
numbers AS ({unpivot("records", "source, record_id", MEASURES + DATE_FEATURES + ENGAGEMENT_FEATURES, FINITE)}),
texts AS ({unpivot("records", "source, record_id", CATEGORIES)}),
medians AS (SELECT place, column_name, median(value) AS fill FROM numbers WHERE source = 'enrollments' GROUP BY ALL),
vocabulary AS ({vocabularies("(FROM texts WHERE source = 'enrollments')")}),
modes AS (SELECT column_name, first(value ORDER BY frequency DESC, value) AS fill FROM vocabulary GROUP BY ALL),
catalog AS (
    SELECT (row_number() OVER (ORDER BY section, place, indicated) - 1)::INT AS slot, * FROM (
        SELECT DISTINCT 1 AS section, place, NULL::TEXT AS indicated, column_name AS feature, 'code' AS kind,
            column_name FROM vocabulary WHERE size > 10
        UNION ALL SELECT 2, place, NULL, column_name, if(place <= {len(MEASURES)}, 'measure', 'derived'), column_name
        FROM medians
        UNION ALL SELECT 3, place, value, column_name || '_' || value, 'indicator', column_name
        FROM vocabulary WHERE size <= 10 AND code > 0)),
filled_texts AS (
    SELECT source, record_id, column_name, coalesce(value, fill) AS value FROM texts JOIN modes USING (column_name)),
features AS (
    SELECT source, record_id, slot, coalesce(value, fill) AS value
    FROM numbers JOIN medians USING (column_name) JOIN catalog USING (column_name)
    UNION ALL SELECT source, record_id, slot, if(kind = 'code', coalesce(code, -1), (value = indicated)::INT)
    FROM filled_texts JOIN catalog USING (column_name) LEFT JOIN vocabulary USING (column_name, value)),
scaler AS (SELECT slot, {MEAN_AND_SCALE} FROM features WHERE source = 'enrollments' GROUP BY slot),
cells AS (SELECT *, (value - mean) / scale AS scaled FROM features JOIN scaler USING (slot))
"""

FEATURE_CATALOG = f"""{_FITTED_CTES}
SELECT slot, feature, kind, if(kind = 'derived', NULL, column_name) AS source_column FROM catalog
"""

FITTED_PARAMS = f"""{_FITTED_CTES}
SELECT 'anchor' AS kind, 'enrollment_date' AS name, day::TEXT AS text_value, NULL::DOUBLE AS number
FROM anchor WHERE day IS NOT NULL
UNION ALL SELECT 'median', column_name, '', fill FROM medians WHERE fill IS NOT NULL
UNION ALL SELECT 'mode', column_name, fill, NULL FROM modes
UNION ALL SELECT 'vocabulary', column_name, value, code FROM vocabulary
UNION ALL SELECT 'mean', feature, '', mean FROM scaler JOIN catalog USING (slot) WHERE mean IS NOT NULL
UNION ALL SELECT 'scale', feature, '', scale FROM scaler JOIN catalog USING (slot) WHERE mean IS NOT NULL
"""

PREPARED_SNAPSHOTS = f"""{_FITTED_CTES}
SELECT record_id AS update_id, list(value ORDER BY slot) AS features, list(scaled ORDER BY slot) AS scaled
FROM cells WHERE source = 'new_enrollments' GROUP BY record_id
"""

# Training data without the split assignment or the scaling, which depends on the split.
UNSCALED_TRAINING_ROWS = f"""{_FITTED_CTES},
history AS (FROM records WHERE source = 'enrollments'),
vectors AS (
    SELECT record_id, list(value ORDER BY slot) AS features FROM cells WHERE source = 'enrollments' GROUP BY ALL)
SELECT record_id AS row_id, features,
    {format_each(f"coalesce({FINITE}, (SELECT median({FINITE}) FROM history)) AS {{0}}", OUTCOMES)},
    coalesce({LABEL}, (SELECT (avg({LABEL}) >= 0.5)::INT FROM history)) AS label
FROM history JOIN vectors USING (record_id)
"""

SCALED_CELL_MOMENTS = f"""{_FITTED_CTES}
SELECT source, count(scaled) AS cells, round(avg(scaled), 6) + 0 AS cell_mean,
    round(stddev_pop(scaled), 6) AS cell_deviation
FROM (VALUES ('enrollments'), ('new_enrollments')) sources (source) LEFT JOIN cells USING (source) GROUP BY source
"""
