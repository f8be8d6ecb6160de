"""Streaming model quality metrics computed from the score logs.

These use the same aggregations as the batch reports. State is only a few sums per group, so no watermark is needed
to bound it and late data is never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursecast.functions.dates import to_utc_date
from coursecast.functions.sql import with_columns
from coursecast.operators import classification, regression
from coursecast.session import work_folder
from coursecast.sources.tables import stream_table
from coursecast.streaming.sinks import StreamedTable, UpsertedTable


def daily_classifier_quality(scores: DataFrame, output: str) -> StreamedTable:
    """Compute confusion counts, accuracy, precision, recall and F1 per run and UTC day."""
    keys = ("run_id", "score_day")
    dated_df = with_columns(
        classification.predict_from_probability(scores),
        {"score_day": to_utc_date("scored_at")},
    )
    metrics = classification.with_metrics(
        classification.confusion_counts(dated_df, keys)
    )
    return UpsertedTable(metrics.drop("row_count"), output, keys)


def regressor_errors(pairs: DataFrame, output: str) -> StreamedTable:
    """Compute MSE, RMSE, MAE and R-squared per run and target."""
    keys = ("run_id", "target")
    return UpsertedTable(regression.error_metrics(pairs, keys), output, keys)


def stream_daily_binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the classifier log and return daily metrics per run."""
    scores = stream_table(spark, data_dir, "completion_scores")
    return daily_classifier_quality(
        scores, work_folder(spark, "daily-quality")
    ).catch_up()


def stream_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the regressor log and return error metrics per run and target."""
    pairs = stream_table(spark, data_dir, "outcome_scores")
    return regressor_errors(pairs, work_folder(spark, "regressor-errors")).catch_up()
