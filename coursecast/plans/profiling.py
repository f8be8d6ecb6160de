"""Profiling and data quality reports on historical enrollments, for review before model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursecast.functions.dates import DATE_FEATURES, is_invalid_date, parse_date
from coursecast.functions.engagement import ENGAGEMENT_FEATURES
from coursecast.functions.labels import is_unknown_label
from coursecast.functions.missing import (
    to_finite_doubles,
    is_finite,
    normalize_nans_and_zeros,
)
from coursecast.operators import profile
from coursecast.operators.derive import with_engagement_features
from coursecast.operators.encode import choose_encoding_by_cardinality
from coursecast.schema import (
    CATEGORIES,
    COMPLETION,
    DATE,
    DECIMAL_MEASURES,
    MEASURES,
    OUTCOME_RANGES,
    OUTCOMES,
    ROW_KEY,
    SOURCE_COLUMNS,
    text_columns,
)
from coursecast.sources.tables import read_table

# Maps each rule name to the SQL predicate that flags a violation. Nulls never count as violations.
VALIDATION_RULES = {
    "invalid_date": is_invalid_date(DATE),
    "unknown_label": is_unknown_label(COMPLETION),
    "non_finite": " OR ".join(
        f"NOT {is_finite(column)}" for column in DECIMAL_MEASURES + OUTCOMES
    ),
    **{
        f"{column}_range": f"{is_finite(column)} AND ({column} < {min_value} OR {column} > {max_value})"
        for column, (min_value, max_value) in OUTCOME_RANGES.items()
    },
}


def enrollment_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per rule: invalid dates, unknown labels, non-finite numbers and out-of-range outcomes."""
    return profile.count_violations(
        read_table(spark, data_dir, "enrollments"), VALIDATION_RULES, ROW_KEY
    )


def table_shape_and_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shape and missing counts as loaded and after feature engineering, which treats infinities as missing."""
    df = with_engagement_features(read_table(spark, data_dir, "enrollments"))
    engineered_exprs = [
        *text_columns(df.schema, without=[DATE]),
        # Every date feature is null exactly when the parsed date is null.
        *[parse_date(DATE)] * len(DATE_FEATURES),
        *to_finite_doubles(df, MEASURES + OUTCOMES).values(),
        *ENGAGEMENT_FEATURES,
    ]
    loaded_exprs = normalize_nans_and_zeros(df, SOURCE_COLUMNS).values()
    return profile.count_missing(
        df, {"loaded": loaded_exprs, "engineered": engineered_exprs}
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source column's type, non-null and null counts, null percentage and exact distinct count."""
    return profile.profile_columns(
        read_table(spark, data_dir, "enrollments"), SOURCE_COLUMNS
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source column's distinct count, for tables where shuffling identifiers is too expensive."""
    return profile.estimate_cardinalities(
        read_table(spark, data_dir, "enrollments"), SOURCE_COLUMNS
    )


def approx_median_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians for imputing measures, outcomes and engagement features in a single scan."""
    df = with_engagement_features(read_table(spark, data_dir, "enrollments"))
    return profile.estimate_medians(
        df, to_finite_doubles(df, MEASURES + OUTCOMES + ENGAGEMENT_FEATURES)
    )


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for course name and category, ranked by descending frequency, with column totals."""
    return profile.rank_values(
        read_table(spark, data_dir, "enrollments"), ["course_name", "category"]
    )


def course_counts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrollments by category and course, and include the grand total."""
    enrollments = read_table(spark, data_dir, "enrollments")
    return profile.count_by_group(
        enrollments, ["category", "course_name"], "enrollment_count"
    )


def cardinality_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose one-hot or label encoding for each categorical column.

    Uses exact distinct counts because an estimate could change the choice.
    """
    return choose_encoding_by_cardinality(
        profile.profile_columns(read_table(spark, data_dir, "enrollments"), CATEGORIES)
    )
