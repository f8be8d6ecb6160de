"""Engagement, resource and interaction features for enrollments."""

from __future__ import annotations

from coursecast.functions.missing import finite_or_null


def _product(*factors: str) -> str:
    return " * ".join(f"double({factor})" for factor in factors)


def _percentage(part: str, remainder: str) -> str:
    return f"try_divide(double({part}), {finite_or_null(f'double({part}) + {remainder}')}) * 100"


def _safe_ratio(numerator: str, denominator: str) -> str:
    """Divide, replacing a zero denominator with 1 so that inactive students still get a value."""
    return f"double({numerator}) / if({denominator} = 0, 1D, {finite_or_null(f'double({denominator})')})"


# Null and non-finite factors propagate to the result, so only denominators and results need to be checked.
_FORMULAS = {
    "assignment_completion_rate": _percentage(
        "assignments_submitted", "assignments_missed"
    ),
    "activity_score": _product(
        "login_frequency", "average_session_duration_min", "video_completion_rate"
    )
    + " / 100",
    "quiz_engagement": _product("quiz_attempts", "quiz_score_avg"),
    "hours_per_session": _safe_ratio("time_spent_hours", "login_frequency"),
    "usage_intensity": _safe_ratio("time_spent_hours", "course_duration_days"),
    "social_engagement": _product("discussion_participation", "peer_interaction_score"),
    "notification_response_rate": _safe_ratio(
        "reminder_emails_clicked", "notifications_checked"
    ),
}
ENGAGEMENT_FORMULAS = {
    name: finite_or_null(formula) for name, formula in _FORMULAS.items()
}
ENGAGEMENT_FEATURES = tuple(_FORMULAS)
ENGAGEMENT_INPUTS = (
    "assignments_submitted",
    "assignments_missed",
    "login_frequency",
    "average_session_duration_min",
    "video_completion_rate",
    "quiz_attempts",
    "quiz_score_avg",
    "time_spent_hours",
    "course_duration_days",
    "discussion_participation",
    "peer_interaction_score",
    "reminder_emails_clicked",
    "notifications_checked",
)
