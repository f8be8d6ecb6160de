"""Names, types and roles of the columns in an enrollment record."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql.types import NumericType, StringType, StructType

ROW_KEY = "row_id"
SNAPSHOT_KEY = "update_id"
DATE = "enrollment_date"
COMPLETION = "completed"

IDENTIFIERS = ("student_id", "name")
CATEGORIES = (
    "gender",
    "education_level",
    "employment_status",
    "city",
    "device_type",
    "internet_connection_quality",
    "course_id",
    "course_name",
    "category",
    "course_level",
    "payment_mode",
    "fee_paid",
    "discount_used",
)
INTEGER_MEASURES = (
    "course_duration_days",
    "login_frequency",
    "average_session_duration_min",
    "discussion_participation",
    "notifications_checked",
    "assignments_submitted",
    "assignments_missed",
    "quiz_attempts",
    "reminder_emails_clicked",
    "age",
    "idle_days",
    "videos_rewatched",
    "help_requests",
)
DECIMAL_MEASURES = (
    "video_completion_rate",
    "time_spent_hours",
    "peer_interaction_score",
    "tutor_rating",
    "amount_paid",
    "mobile_share",
)
MEASURES = INTEGER_MEASURES + DECIMAL_MEASURES

# Target columns and their valid (min, max) ranges.
OUTCOME_RANGES = {
    "project_grade": (0, 100),
    "quiz_score_avg": (0, 100),
    "progress_percentage": (0, 100),
    "satisfaction_rating": (1, 5),
}
OUTCOMES = tuple(OUTCOME_RANGES)
FIVE_TARGETS = (*OUTCOMES, "assignments_submitted")

# Export columns and their SQL types, in file order.
SOURCE_TYPES = {
    **dict.fromkeys((*IDENTIFIERS, *CATEGORIES, DATE), "string"),
    **dict.fromkeys(INTEGER_MEASURES, "bigint"),
    **dict.fromkeys(DECIMAL_MEASURES + OUTCOMES, "double"),
    COMPLETION: "string",
}
SOURCE_COLUMNS = tuple(SOURCE_TYPES)

# Columns added during ingestion and preprocessing.
METADATA_COLUMNS = frozenset(
    ("line_id", "file_name", "line_no", "line", "reason", "bad_column", "status")
    + (ROW_KEY, "enrolled_on", "label", "split")
)


def text_columns(schema: StructType, without: Collection[str] = ()) -> tuple[str, ...]:
    """Return the names of the string columns, in schema order."""
    return tuple(
        f.name
        for f in schema
        if isinstance(f.dataType, StringType) and f.name not in without
    )


def numeric_columns(
    schema: StructType, without: Collection[str] = ()
) -> tuple[str, ...]:
    """Return the names of the numeric columns, in schema order."""
    return tuple(
        f.name
        for f in schema
        if isinstance(f.dataType, NumericType) and f.name not in without
    )


@dataclass(frozen=True)
class ColumnRoles:
    """A table's feature columns, split into categorical and numeric."""

    categories: tuple[str, ...]
    measures: tuple[str, ...]

    @classmethod
    def of(cls, schema: StructType, exclude: Collection[str] = ()) -> ColumnRoles:
        """Infer roles from a schema, skipping keys, identifiers, date and targets. Extra columns become features."""
        reserved = {
            ROW_KEY,
            SNAPSHOT_KEY,
            *IDENTIFIERS,
            DATE,
            *OUTCOMES,
            COMPLETION,
            *exclude,
        }
        return cls(text_columns(schema, reserved), numeric_columns(schema, reserved))
