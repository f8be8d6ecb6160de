"""Individual preprocessing steps for historical enrollments: imputation, labeling and feature engineering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursecast.functions.dates import DATE_FEATURES
from coursecast.functions.engagement import ENGAGEMENT_FEATURES
from coursecast.functions.sql import with_columns
from coursecast.operators import derive, impute, labels
from coursecast.schema import (
    COMPLETION,
    DATE,
    MEASURES,
    OUTCOMES,
    ROW_KEY,
    SNAPSHOT_KEY,
    text_columns,
)
from coursecast.session import run_concurrently
from coursecast.sources.tables import read_snapshots, read_table


def non_finite_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN and infinite measures and outcomes with null, for tools that do their own imputation."""
    columns = MEASURES + OUTCOMES
    return impute.nullify_non_finite(
        read_table(spark, data_dir, "enrollments").select(ROW_KEY, *columns), columns
    )


def impute_numeric_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null, NaN and infinite measures and outcomes with each column's exact median."""
    columns = MEASURES + OUTCOMES
    numeric_df = read_table(spark, data_dir, "enrollments").select(ROW_KEY, *columns)
    return impute.fill_missing(
        numeric_df, columns, impute.fit_medians(numeric_df, columns)
    )


def impute_text_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls with the column's mode in every string column except the date."""
    enrollments = read_table(spark, data_dir, "enrollments")
    columns = text_columns(enrollments.schema, without=[DATE])
    text_df = enrollments.select(ROW_KEY, *columns)
    return impute.fill_missing(text_df, columns, impute.fit_modes(text_df, columns))


def repair_degenerate_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical and incoming labels, repairing any single-class source from its quiz scores."""

    def repair_if_single_class(table: str, df: DataFrame, key: str) -> DataFrame:
        df = with_columns(df, {"given": COMPLETION})
        if labels.is_single_class(read_table(spark, data_dir, table)):
            df = labels.repair_label(df)
        return df.selectExpr(
            f"'{table}' AS source",
            f"{key} AS record_id",
            COMPLETION,
            f"given IS DISTINCT FROM {COMPLETION} AS changed",
        )

    history, incoming = run_concurrently(
        spark,
        lambda: repair_if_single_class(
            "enrollments", read_table(spark, data_dir, "enrollments"), ROW_KEY
        ),
        lambda: repair_if_single_class(
            "new_enrollments", read_snapshots(spark, data_dir), SNAPSHOT_KEY
        ),
    )
    return history.union(incoming)


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the completion label and the balanced class weights."""
    return labels.class_balance(
        labels.with_label(read_table(spark, data_dir, "enrollments"))
    )


def weighted_completion_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enrollment's numeric label and its balanced class weight for training."""
    labels_df = labels.with_label(read_table(spark, data_dir, "enrollments")).select(
        ROW_KEY, "label"
    )
    return labels.with_class_weight(labels_df)


def enrollment_date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each enrollment date and derive month, weekday, quarter and days before the latest enrollment."""
    enrollments = read_table(spark, data_dir, "enrollments").select(ROW_KEY, DATE)
    return derive.with_date_features(
        enrollments, derive.latest_date(enrollments)
    ).selectExpr(
        ROW_KEY,
        "enrolled_on",
        f"{DATE} IS NOT NULL AND enrolled_on IS NULL AS date_invalid",
        *DATE_FEATURES,
    )


def engagement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each enrollment's seven engagement features from its values before imputation."""
    features_df = derive.with_engagement_features(
        read_table(spark, data_dir, "enrollments")
    )
    return features_df.select(ROW_KEY, *ENGAGEMENT_FEATURES)
