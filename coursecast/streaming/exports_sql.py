"""DuckDB SQL equivalent of the final ``exports`` result, computed over the full table."""

from coursecast.plans.ingestion_sql import VALIDATED_LINES
from coursecast.plans.shared_sql import format_each

LINES_PER_FILE = f"""{VALIDATED_LINES}
SELECT file_name, count(*) AS line_count,
    {format_each("count(*) FILTER (verdict = '{0}') AS {0}", ["skipped", "malformed", "bad_number", "accepted"])}
FROM judged GROUP BY file_name
"""
