"""DuckDB SQL fragments shared by the ``*_sql`` modules.

They implement each rule independently and share only column names with the Spark code, so a bug in either
implementation shows up as a mismatch.
"""

from __future__ import annotations

from collections.abc import Iterable


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results with the separator."""
    return separator.join(template.format(name) for name in names)


def unpivot(
    table: str, key: str, columns: Iterable[str], value_template: str = "{0}"
) -> str:
    """Build a long-format query returning the key, 1-based column position ``place``, ``column_name`` and ``value``."""
    columns = list(columns)
    return f"""SELECT {key}, unnest(range(1, {len(columns) + 1})) AS place,
        unnest([{format_each("'{0}'", columns)}]) AS column_name, unnest([{format_each(value_template, columns)}]) AS value FROM {table}"""


FINITE = "CASE WHEN isfinite({0}::DOUBLE) THEN {0}::DOUBLE END"
LABEL = "CASE completed WHEN 'Completed' THEN 1 WHEN 'Not Completed' THEN 0 END"
ENROLLED_ON = r"""CASE WHEN regexp_full_match(enrollment_date, '\d\d?-\d\d?-\d{4}')
    AND enrollment_date NOT LIKE '%0000' THEN try_strptime(enrollment_date, '%d-%m-%Y')::DATE END"""
SNAPSHOTS = "(SELECT DISTINCT ON (update_id) * FROM new_enrollments)"
MEAN_AND_SCALE = "avg(value) AS mean, CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS scale"


def _finite_or_null(formula: str, *columns: str) -> str:
    expr = formula.format(*(f"{column}::DOUBLE" for column in columns))
    return f"CASE WHEN {format_each('isfinite({0}::DOUBLE)', columns, ' AND ')} AND isfinite({expr}) THEN {expr} END"


_SAFE_DIVIDE = "{0} / if({1} = 0, 1, {1})"
ENGAGEMENT = f"""
    {_finite_or_null("{0} / nullif({0} + {1}, 0) * 100", "assignments_submitted", "assignments_missed")}
        AS assignment_completion_rate,
    {_finite_or_null("{0} * {1} * {2} / 100", "login_frequency", "average_session_duration_min", "video_completion_rate")}
        AS activity_score,
    {_finite_or_null("{0} * {1}", "quiz_attempts", "quiz_score_avg")} AS quiz_engagement,
    {_finite_or_null(_SAFE_DIVIDE, "time_spent_hours", "login_frequency")} AS hours_per_session,
    {_finite_or_null(_SAFE_DIVIDE, "time_spent_hours", "course_duration_days")} AS usage_intensity,
    {_finite_or_null("{0} * {1}", "discussion_participation", "peer_interaction_score")} AS social_engagement,
    {_finite_or_null(_SAFE_DIVIDE, "reminder_emails_clicked", "notifications_checked")} AS notification_response_rate"""


def date_features(reference_date: str) -> str:
    return f"""month(enrolled_on)::INT AS enrollment_month, (isodow(enrolled_on) - 1)::INT AS enrollment_day_of_week,
        quarter(enrolled_on)::INT AS enrollment_quarter, ({reference_date} - enrolled_on)::INT AS days_since_enrollment"""


def vocabularies(unpivoted_table: str) -> str:
    """Build a query over ``unpivot`` output returning each value's ``code``, ``frequency`` and vocabulary ``size``."""
    return f"""SELECT place, column_name, value, count(*) AS frequency,
        row_number() OVER (PARTITION BY place ORDER BY value) - 1 AS code, count(*) OVER (PARTITION BY place) AS size
    FROM {unpivoted_table} WHERE value IS NOT NULL GROUP BY place, column_name, value"""


CONFUSION_COUNTS = """
    count(*) FILTER (label = 0 AND predicted = 0) AS tn, count(*) FILTER (label = 0 AND predicted = 1) AS fp,
    count(*) FILTER (label = 1 AND predicted = 0) AS fn, count(*) FILTER (label = 1 AND predicted = 1) AS tp"""
BINARY_METRICS = """
    coalesce((tn + tp) / nullif(tn + fp + fn + tp, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score"""


def mid_rank(partition_keys: str) -> str:
    return f"""rank() OVER (PARTITION BY {partition_keys} ORDER BY probability)
        + (count(*) OVER (PARTITION BY {partition_keys}, probability) - 1) / 2 AS mid_rank"""


# ROC AUC computed from the Mann-Whitney U statistic.
AUC_FROM_RANKS = """(sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2)
    / nullif(sum(label) * sum(1 - label), 0) AS auc_roc"""

ERROR_METRICS = """count(*) AS row_count, avg((actual - predicted) ** 2) AS mse, sqrt(mse) AS rmse,
    avg(abs(actual - predicted)) AS mae,
    CASE WHEN count(DISTINCT actual) = 1 THEN bool_and(actual = predicted)::DOUBLE
        ELSE 1 - mse / var_pop(actual) END AS r2"""
