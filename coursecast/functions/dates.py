"""Enrollment date parsing and date feature extraction."""

from __future__ import annotations

from coursecast.functions.sql import literal

# Day, month and year with 1-2, 1-2 and 4 digits. Year 0000 is rejected because it isn't a valid calendar year.
DAY_MONTH_YEAR_PATTERN = r"\A[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}\z"

ENROLLMENT_AGE_COLUMN = "days_since_enrollment"
DATE_FEATURES = (
    "enrollment_month",
    "enrollment_day_of_week",
    "enrollment_quarter",
    ENROLLMENT_AGE_COLUMN,
)


def parse_date(text: str) -> str:
    """Parse a day-month-year string strictly, returning null for invalid input regardless of session settings."""
    day = f"substring_index({text}, '-', 1)"
    month = f"substring_index(substring_index({text}, '-', 2), '-', -1)"
    year_month_day = f"concat_ws('-', substring({text}, -4), {month}, {day})"
    return f"if({text} RLIKE {literal(DAY_MONTH_YEAR_PATTERN)}, try_cast({year_month_day} AS DATE), NULL)"


def is_invalid_date(text: str) -> str:
    """Check whether a string is non-null but cannot be parsed as a date."""
    return f"({text} IS NOT NULL AND {parse_date(text)} IS NULL)"


def date_features(date: str, reference_date: str) -> dict[str, str]:
    """Return expressions for month, weekday (Monday is 0), quarter and days before ``reference_date``."""
    expressions = (
        f"month({date})",
        f"weekday({date})",
        f"quarter({date})",
        f"datediff({reference_date}, {date})",
    )
    return dict(zip(DATE_FEATURES, expressions))


def to_utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"
