"""Streaming tables built from the snapshot feed of active enrollments."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from coursecast.functions.batches import deduplicate_by_key
from coursecast.functions.dates import to_utc_date
from coursecast.functions.sql import to_aliased_columns
from coursecast.learning.model import Model
from coursecast.learning.scoring import (
    apply_models,
    classify_by_probability,
    predictions,
)
from coursecast.learning.store import saved_models
from coursecast.operators.scale import column_statistics
from coursecast.schema import MEASURES, OUTCOMES, SNAPSHOT_KEY
from coursecast.session import work_folder
from coursecast.sources.tables import stream_table
from coursecast.streaming.sinks import AppendedTable, StreamedTable, UpsertedTable

_ENROLLMENT_KEYS = ("student_id", "course_id")


def _deduplicate_stream(feed: DataFrame) -> DataFrame:
    """Deduplicate snapshots. Duplicates can arrive arbitrarily late, so there is no watermark and state never expires.

    Spark shuffles all rows with the same ID to one task. Deduplicating within each Arrow batch first prevents a
    burst of redeliveries from causing skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield deduplicate_by_key(batch, SNAPSHOT_KEY)

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates(
        [SNAPSHOT_KEY]
    )


def daily_course_counts(feed: DataFrame, output: str) -> StreamedTable:
    """Count snapshots per UTC day, category and course. Late snapshots count toward their event date."""
    keys = ("update_day", "category", "course_name")
    dated_df = feed.filter(
        "category IS NOT NULL AND course_name IS NOT NULL"
    ).selectExpr(
        SNAPSHOT_KEY,
        f"{to_utc_date('updated_at')} AS update_day",
        "category",
        "course_name",
    )
    return UpsertedTable(
        _deduplicate_stream(dated_df)
        .groupBy(*keys)
        .agg(*to_aliased_columns({"snapshot_count": "count(*)"})),
        output,
        keys,
    )


def scaler_statistics(feed: DataFrame, output: str) -> StreamedTable:
    """Compute the running missing-value count, mean and scale of each measure and outcome."""
    columns = MEASURES + OUTCOMES
    statistics = column_statistics(
        _deduplicate_stream(feed.select(SNAPSHOT_KEY, *columns)), columns
    )
    return UpsertedTable(statistics, output, ["column_name"])


def completion_scores(feed: DataFrame, model: Model, output: str) -> StreamedTable:
    """Predict one completion probability per snapshot.

    Duplicate snapshots get the same score, so deduplication runs after scoring, when rows have a few columns rather
    than all the model's features. Scoring itself deduplicates within each Arrow batch.
    """
    scored_df = classify_by_probability(
        feed,
        model,
        (SNAPSHOT_KEY, "updated_at", *_ENROLLMENT_KEYS),
        once_per=SNAPSHOT_KEY,
    )
    return AppendedTable(scored_df.dropDuplicates([SNAPSHOT_KEY]), output)


def latest_outcomes(feed: DataFrame, model: Model, output: str) -> StreamedTable:
    """Predict outcomes from the latest snapshot for each student and course.

    The upsert sink resolves the latest snapshot, so the streaming query is stateless.
    """
    keep_cols = (*_ENROLLMENT_KEYS, SNAPSHOT_KEY, "updated_at")
    valid_df = feed.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in _ENROLLMENT_KEYS)
    )
    input_df = valid_df.select(*dict.fromkeys([*keep_cols, *model.input_columns()]))

    def score(df: DataFrame) -> DataFrame:
        return apply_models(df, [model], keep_cols).select(
            *keep_cols, *to_aliased_columns(predictions(model, prefix="predicted_"))
        )

    return UpsertedTable(
        input_df,
        output,
        _ENROLLMENT_KEYS,
        order=("updated_at", SNAPSHOT_KEY),
        finish=score,
    )


def stream_course_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return daily snapshot counts per category and course."""
    feed = stream_table(spark, data_dir, "new_enrollments")
    return daily_course_counts(feed, work_folder(spark, "course-counts")).catch_up()


def stream_scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return running statistics for its numeric columns."""
    feed = stream_table(spark, data_dir, "new_enrollments")
    return scaler_statistics(feed, work_folder(spark, "scaler-statistics")).catch_up()


def stream_score_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the streaming feed with the saved completion model, producing exactly one score per snapshot."""
    feed, (model,) = stream_table(spark, data_dir, "new_enrollments"), saved_models(
        spark, data_dir, "completion"
    )
    return completion_scores(
        feed, model, work_folder(spark, "completion-scores")
    ).catch_up()


def stream_upsert_latest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the streaming feed with the saved five-target model and upsert predictions per student and course."""
    feed, (model,) = stream_table(spark, data_dir, "new_enrollments"), saved_models(
        spark, data_dir, "five_outcomes"
    )
    return latest_outcomes(
        feed, model, work_folder(spark, "latest-outcomes")
    ).catch_up()
