"""DuckDB reference queries for ``encoding``."""

from coursecast.plans.shared_sql import (
    FINITE,
    MEAN_AND_SCALE,
    SNAPSHOTS,
    format_each,
    unpivot,
    vocabularies,
)
from coursecast.schema import CATEGORIES, FIVE_TARGETS, MEASURES, SOURCE_TYPES

_VOCABULARIES = f"""
WITH history AS ({unpivot("enrollments", "row_id", CATEGORIES)}),
vocabulary AS ({vocabularies("history")}),
indicator AS (SELECT place, code, value AS indicated FROM vocabulary WHERE size <= 10 AND code > 0)"""

_ONE_HOT_VECTOR = """coalesce(list((value IS NOT DISTINCT FROM indicated)::INT ORDER BY place, code)
    FILTER (code IS NOT NULL), []) AS indicators"""

ONE_HOT_ENCODED = f"""{_VOCABULARIES}
SELECT row_id, {_ONE_HOT_VECTOR},
    coalesce(list(column_name || '_' || value ORDER BY place) FILTER (value = indicated), []) AS active
FROM history LEFT JOIN indicator USING (place) GROUP BY row_id
"""

ENCODED_SNAPSHOTS = f"""{_VOCABULARIES},
incoming AS ({unpivot(SNAPSHOTS, "update_id", CATEGORIES)}),
coded AS (
    SELECT update_id, coalesce(list(coalesce(code, -1) ORDER BY place)
        FILTER (place IN (SELECT place FROM vocabulary WHERE size > 10)), []) AS codes
    FROM incoming LEFT JOIN vocabulary USING (place, value) GROUP BY update_id),
indicated AS (SELECT update_id, {_ONE_HOT_VECTOR} FROM incoming LEFT JOIN indicator USING (place) GROUP BY update_id)
SELECT update_id, codes, indicators FROM coded JOIN indicated USING (update_id)
"""

_STRING_COLUMNS = [
    column for column, dtype in SOURCE_TYPES.items() if dtype == "string"
]

LABEL_ENCODED = f"""
SELECT row_id, {format_each("dense_rank() OVER (ORDER BY coalesce({0}, 'nan')) - 1 AS {0}", _STRING_COLUMNS)} FROM enrollments
"""

SCALED_MEASURES = f"""
WITH cells AS (
    {unpivot("enrollments", "'enrollments' AS source, row_id AS record_id", MEASURES, FINITE)}
    UNION ALL {unpivot(SNAPSHOTS, "'new_enrollments', update_id", MEASURES, FINITE)}),
scaler AS (SELECT column_name, {MEAN_AND_SCALE} FROM cells WHERE source = 'enrollments' GROUP BY column_name)
SELECT source, record_id, {format_each("any_value((value - mean) / scale) FILTER (column_name = '{0}') AS {0}", MEASURES)}
FROM cells JOIN scaler USING (column_name) GROUP BY source, record_id
"""

SCALED_AND_RESTORED_TARGETS = f"""
WITH cells AS ({unpivot("enrollments", "row_id", FIVE_TARGETS, FINITE)}),
scaler AS (SELECT column_name, {MEAN_AND_SCALE} FROM cells GROUP BY column_name)
SELECT row_id, column_name AS target, (value - mean) / scale AS scaled, round(value, 6) AS restored
FROM cells JOIN scaler USING (column_name) WHERE value IS NOT NULL
"""
