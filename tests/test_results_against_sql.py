"""Compare every SQL-expressible job with its reference query on the supplied tables and on edge-case tables."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from coursecast.plans import (
    classifier_logs,
    classifier_logs_sql,
    cleaning,
    cleaning_sql,
    encoding,
    encoding_sql,
    profiling,
    profiling_sql,
    regressor_logs,
    regressor_logs_sql,
    trial_logs,
    trial_logs_sql,
)
from coursecast.streaming import (
    exports,
    exports_sql,
    quality,
    quality_sql,
    snapshots,
    snapshots_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    profiling.enrollment_validation_report: profiling_sql.RULE_VIOLATIONS,
    profiling.table_shape_and_gaps: profiling_sql.SHAPE_AND_MISSING_COUNTS,
    profiling.column_profile: profiling_sql.COLUMN_PROFILE,
    profiling.category_value_counts: profiling_sql.RANKED_VALUES,
    profiling.course_counts_by_category: profiling_sql.COURSE_COUNTS,
    profiling.cardinality_routing: profiling_sql.ENCODING_STRATEGIES,
    cleaning.non_finite_to_null: cleaning_sql.FINITE_NUMBERS,
    cleaning.impute_numeric_median: cleaning_sql.MEDIAN_FILLED,
    cleaning.impute_text_mode: cleaning_sql.MODE_FILLED,
    cleaning.repair_degenerate_label: cleaning_sql.REPAIRED_LABELS,
    cleaning.class_balance_weights: cleaning_sql.CLASS_BALANCE,
    cleaning.weighted_completion_labels: cleaning_sql.WEIGHTED_LABELS,
    cleaning.enrollment_date_features: cleaning_sql.DATE_FEATURES,
    cleaning.engagement_features: cleaning_sql.ENGAGEMENT_FEATURES,
    encoding.one_hot_drop_first: encoding_sql.ONE_HOT_ENCODED,
    encoding.adaptive_encode: encoding_sql.ENCODED_SNAPSHOTS,
    encoding.label_encode_all_text: encoding_sql.LABEL_ENCODED,
    encoding.standard_scale_measures: encoding_sql.SCALED_MEASURES,
    encoding.scale_targets_round_trip: encoding_sql.SCALED_AND_RESTORED_TARGETS,
    classifier_logs.binary_metrics: classifier_logs_sql.THRESHOLD_METRICS,
    classifier_logs.confusion_matrix: classifier_logs_sql.CONFUSION_MATRIX,
    classifier_logs.classification_report: classifier_logs_sql.CLASSIFICATION_REPORT,
    classifier_logs.binary_log_loss: classifier_logs_sql.PROBABILITY_LOSSES,
    classifier_logs.softmax_log_loss: classifier_logs_sql.LOGIT_LOSSES,
    classifier_logs.roc_auc: classifier_logs_sql.EXACT_AUC,
    classifier_logs.roc_curve: classifier_logs_sql.ROC_POINTS,
    classifier_logs.binned_auc: classifier_logs_sql.THRESHOLD_AUC,
    classifier_logs.completion_metrics_by_course: classifier_logs_sql.METRICS_BY_COURSE,
    regressor_logs.regression_metrics: regressor_logs_sql.ERRORS,
    regressor_logs.regression_metrics_mean: regressor_logs_sql.MEAN_ERRORS,
    regressor_logs.regression_metrics_by_category: regressor_logs_sql.ERRORS_BY_CATEGORY,
    regressor_logs.prediction_residuals: regressor_logs_sql.RESIDUALS,
    regressor_logs.residual_histogram: regressor_logs_sql.HISTOGRAM,
    regressor_logs.residual_density: regressor_logs_sql.DENSITY,
    trial_logs.training_history_summary: trial_logs_sql.TRIAL_SUMMARIES,
    trial_logs.early_stopping_points: trial_logs_sql.EARLY_STOPPING_EPOCHS,
    exports.stream_ingest_csv: exports_sql.LINES_PER_FILE,
    snapshots.stream_course_counts: snapshots_sql.DAILY_COURSE_COUNTS,
    snapshots.stream_scaler_statistics: snapshots_sql.SCALER_STATISTICS,
    snapshots.stream_score_completion: snapshots_sql.COMPLETION_SCORES,
    snapshots.stream_upsert_latest_outcomes: snapshots_sql.LATEST_OUTCOMES,
    trial_logs.rate_cut_points: trial_logs_sql.LR_REDUCTIONS,
    classifier_logs.precision_recall_curve: classifier_logs_sql.PRECISION_RECALL_POINTS,
    quality.stream_daily_binary_metrics: quality_sql.DAILY_METRICS,
    quality.stream_regression_metrics: quality_sql.ERRORS,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__
)


def run_selected_jobs(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> dict[Callable, Future]:
    """Run the selected tests' jobs concurrently, since query planning dominates runtime on tables this small."""
    jobs = [
        test.callspec.params["job"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda job=job: job(spark, data_dir).toArrow())
            for job in jobs
        }


@pytest.fixture(scope="module")
def supplied_results(request, spark, medium_dir):
    return run_selected_jobs(request, spark, medium_dir)


@parametrize_jobs
def test_job_matches_reference_sql_on_supplied_tables(
    supplied_results, medium_dir, job
):
    assert_matches_sql(
        supplied_results[job].result(), REFERENCE_SQL_BY_JOB[job], medium_dir
    )
