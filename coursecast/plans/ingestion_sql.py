"""DuckDB reference queries for ``ingestion``."""

from coursecast.functions.csv_fields import MISSING_TOKENS
from coursecast.plans.shared_sql import format_each
from coursecast.schema import SOURCE_TYPES

_FIELD = '("([^"]|"")*"|[^,"]*)'

VALIDATED_LINES = rf"""
WITH source_columns AS (
    SELECT unnest(range(1, 41)) AS ordinal, unnest([{format_each("'{0}'", SOURCE_TYPES)}]) AS column_name,
        unnest([{format_each("'{0}'", SOURCE_TYPES.values())}]) AS declared),
lines AS (
    SELECT *, line_no = 1 OR line = '' AS is_skipped,
        regexp_full_match(line, '{_FIELD}(,{_FIELD}){{0,39}}') AS is_well_formed FROM export_lines),
records AS (
    SELECT line_id, regexp_extract_all(',' || line, ',{_FIELD}', 1) AS fields
    FROM lines WHERE is_well_formed AND NOT is_skipped),
fields AS (SELECT line_id, unnest(range(1, 41)) AS ordinal, unnest(fields) AS field FROM records),
texts AS (SELECT *, if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) AS text FROM fields),
cells AS (
    SELECT line_id, ordinal, column_name, declared, if(text IN ({format_each("'{0}'", MISSING_TOKENS)}), NULL, text) AS value,
        if(regexp_full_match(value, '[+-]?\d+'), try_cast(value AS BIGINT), NULL) AS as_bigint,
        if(regexp_full_match(value, '[+-]?(inf|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)'),
            try_cast(ltrim(value, '+') AS DOUBLE), NULL) AS as_double
    FROM texts JOIN source_columns USING (ordinal)),
bad_numbers AS (
    SELECT line_id, arg_min(column_name, ordinal) AS bad_column FROM cells
    WHERE value IS NOT NULL AND (declared = 'bigint' AND as_bigint IS NULL OR declared = 'double' AND as_double IS NULL)
    GROUP BY line_id),
judged AS (
    SELECT *, CASE WHEN is_skipped THEN 'skipped' WHEN NOT is_well_formed THEN 'malformed'
        WHEN bad_column IS NOT NULL THEN 'bad_number' ELSE 'accepted' END AS verdict
    FROM lines LEFT JOIN bad_numbers USING (line_id)),
inferred AS (
    SELECT column_name, ordinal::INT AS ordinal, count(value) AS present,
        count(value) - count(as_double) AS non_numeric,
        CASE WHEN present = 0 THEN 'double' WHEN present = count(as_bigint) THEN 'bigint'
            WHEN non_numeric = 0 THEN 'double' ELSE 'string' END AS data_type,
        CASE data_type WHEN 'bigint' THEN count(DISTINCT as_bigint) WHEN 'double' THEN count(DISTINCT as_double)
            ELSE count(DISTINCT value) END AS distinct_values
    FROM source_columns LEFT JOIN cells USING (ordinal, column_name) GROUP BY column_name, ordinal)
"""

_VALUE_COLUMN_BY_TYPE = {
    "string": "value",
    "bigint": "as_bigint",
    "double": "as_double",
}
_COLUMNS = ", ".join(
    f"any_value({_VALUE_COLUMN_BY_TYPE[t]}) FILTER (column_name = '{c}') AS {c}"
    for c, t in SOURCE_TYPES.items()
)

ACCEPTED_RECORDS = f"""{VALIDATED_LINES}
SELECT line_id, {_COLUMNS} FROM cells JOIN judged USING (line_id) WHERE verdict = 'accepted' GROUP BY line_id
"""

REJECTED_LINES = f"""{VALIDATED_LINES}
SELECT line_id, file_name, line_no, line, verdict AS reason, bad_column
FROM judged WHERE verdict IN ('malformed', 'bad_number')
"""

INFERRED_TYPES = f"""{VALIDATED_LINES}
SELECT column_name, ordinal, data_type, non_numeric, count(*) OVER (PARTITION BY data_type) AS columns_of_type
FROM inferred
"""

EXPLORATION_REPORT = f"""{VALIDATED_LINES},
courses AS (
    SELECT category.value AS category, course.value AS course_name, count(*) AS amount
    FROM cells category JOIN cells course USING (line_id)
    WHERE category.column_name = 'category' AND course.column_name = 'course_name'
        AND category.value IS NOT NULL AND course.value IS NOT NULL
    GROUP BY ALL)
SELECT 'present' AS section, column_name AS subject, data_type AS detail, present AS amount FROM inferred
UNION ALL SELECT 'missing', column_name, data_type, (SELECT count(*) FROM records) - present FROM inferred
UNION ALL SELECT 'distinct', column_name, data_type, distinct_values FROM inferred
UNION ALL SELECT 'type', data_type, '', count(*) FROM inferred GROUP BY data_type
UNION ALL SELECT 'value', column_name, value, count(*) FROM cells
    WHERE column_name IN ('course_name', 'category') AND value IS NOT NULL GROUP BY column_name, value
UNION ALL SELECT 'course', category, course_name, amount FROM courses
UNION ALL SELECT 'total', '', '', coalesce(sum(amount), 0)::BIGINT FROM courses
"""
