"""Evaluation reports on logged classifier scores. Rows without a label or a valid score are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursecast.operators import classification, roc
from coursecast.operators.joins import salted_join
from coursecast.schema import ROW_KEY
from coursecast.sources.tables import read_table

RUN_KEYS = ("run_id",)


def _read_probability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification.predict_from_probability(
        read_table(spark, data_dir, "completion_scores")
    )


def _read_logit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification.predict_from_logits(
        read_table(spark, data_dir, "completion_scores")
    )


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy, precision, recall and F1 at a probability threshold of 0.5."""
    counts = classification.confusion_counts(
        _read_probability_scores(spark, data_dir), RUN_KEYS
    )
    return classification.with_metrics(counts).select(
        *RUN_KEYS, "row_count", *classification.METRICS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's rows by actual and predicted class, whether it logged probabilities or logits."""
    predictions = classification.predict_from_scores(
        read_table(spark, data_dir, "completion_scores")
    )
    return classification.unpivot_confusion_counts(
        classification.confusion_counts(predictions, RUN_KEYS), RUN_KEYS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support for each two-logit run, with macro and weighted averages."""
    return classification.class_report(
        classification.confusion_counts(_read_logit_scores(spark, data_dir), RUN_KEYS),
        RUN_KEYS,
    )


def binary_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's binary cross-entropy, both unweighted and with balanced class weights."""
    return classification.probability_losses(
        _read_probability_scores(spark, data_dir), RUN_KEYS
    )


def softmax_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-entropy and accuracy for each two-logit run."""
    return classification.logit_losses(
        _read_logit_scores(spark, data_dir), RUN_KEYS
    ).drop("correct")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact area under the ROC curve."""
    return roc.exact_auc(_read_probability_scores(spark, data_dir), RUN_KEYS).select(
        *RUN_KEYS, "positives", "negatives", "auc_roc"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC curve, dropping redundant intermediate points."""
    return roc.exact_curve(_read_probability_scores(spark, data_dir), RUN_KEYS)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact precision and recall at every threshold, and its average precision."""
    return roc.precision_recall_curve(
        _read_probability_scores(spark, data_dir), RUN_KEYS
    )


def binned_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's AUC with 200 fixed thresholds. Early stopping monitors this cheaper metric."""
    return roc.threshold_auc(_read_probability_scores(spark, data_dir), RUN_KEYS)


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's ROC curve with 101 points for plotting, using a single scan and no sort."""
    return roc.sketched_curve(_read_probability_scores(spark, data_dir), RUN_KEYS)


def completion_metrics_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and exact AUC per run and course."""
    scores = (
        _read_probability_scores(spark, data_dir)
        .select(*RUN_KEYS, ROW_KEY, "label", "probability")
        .dropna()
    )
    courses = (
        read_table(spark, data_dir, "enrollments")
        .filter("course_id IS NOT NULL")
        .select(ROW_KEY, "course_id")
    )
    keys = (*RUN_KEYS, "course_id")
    metrics = classification.with_metrics(
        roc.exact_auc(salted_join(scores, courses, [ROW_KEY]), keys)
    )
    return metrics.select(*keys, "row_count", *classification.METRICS, "auc_roc")
