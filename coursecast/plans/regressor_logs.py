"""Evaluation reports on logged predictions from earlier regressor runs. Rows with non-finite values are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursecast.operators import regression, residuals
from coursecast.operators.joins import salted_join
from coursecast.schema import ROW_KEY
from coursecast.sources.tables import read_table

RUN_TARGET_KEYS = ("run_id", "target")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE, MAE and R-squared per run and target."""
    return regression.error_metrics(
        read_table(spark, data_dir, "outcome_scores"), RUN_TARGET_KEYS
    )


def regression_metrics_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average R-squared, MAE and RMSE across targets for each run."""
    return regression.mean_over_targets(regression_metrics(spark, data_dir), ["run_id"])


def regression_metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics per run, target and course category."""
    scores = read_table(spark, data_dir, "outcome_scores").filter(
        f"{ROW_KEY} IS NOT NULL"
    )
    valid_scores = regression.with_residual(scores).select(
        *RUN_TARGET_KEYS, ROW_KEY, "actual", "predicted"
    )
    categories = (
        read_table(spark, data_dir, "enrollments")
        .filter("category IS NOT NULL")
        .select(ROW_KEY, "category")
    )
    return regression.error_metrics(
        salted_join(valid_scores, categories, [ROW_KEY]), [*RUN_TARGET_KEYS, "category"]
    )


def prediction_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction with its residual and its target's range of actual values, for scatter plots."""
    scores = read_table(spark, data_dir, "outcome_scores").drop(ROW_KEY, "scored_at")
    return residuals.with_actual_range(scores, RUN_TARGET_KEYS)


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-width residual histogram per run and target, choosing the bin count from the data."""
    return residuals.histogram(
        read_table(spark, data_dir, "outcome_scores"), RUN_TARGET_KEYS
    )


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the exact Gaussian kernel density estimate (KDE) of residuals at 200 points per run and target."""
    return residuals.density(
        read_table(spark, data_dir, "outcome_scores", spread=True), RUN_TARGET_KEYS
    )


def approx_residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the residual KDE to plotting accuracy, for logs too large to evaluate one kernel per residual."""
    return residuals.pooled_density(
        read_table(spark, data_dir, "outcome_scores"), RUN_TARGET_KEYS
    )
