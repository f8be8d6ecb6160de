"""DuckDB reference query for the inputs of ``five_target_study``."""

from coursecast.plans.cleaning_sql import MEDIAN_FILLED
from coursecast.plans.encoding_sql import LABEL_ENCODED
from coursecast.plans.shared_sql import format_each
from coursecast.schema import CATEGORIES, FIVE_TARGETS, MEASURES

_INPUTS = [
    column
    for column in CATEGORIES + MEASURES
    if column not in ("course_id", "course_name", *FIVE_TARGETS)
]

INPUT_AND_TARGET_VECTORS = f"""
SELECT row_id, [{format_each("{0}::DOUBLE", _INPUTS)}] AS features, [{format_each("{0}", FIVE_TARGETS)}] AS targets
FROM ({MEDIAN_FILLED}) JOIN ({LABEL_ENCODED}) USING (row_id)
"""
