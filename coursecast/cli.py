"""Command-line interface: ``coursecast JOB INPUT OUTPUT``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from coursecast.learning.recipe import TrainingConfig
from coursecast.learning.store import saved_models
from coursecast.plans import (
    five_target_study,
    ingestion,
    main_run,
    pass_fail_study,
    preparation,
    recipes,
)
from coursecast.session import build_session
from coursecast.sources.folders import current
from coursecast.sources.tables import read_with_inferred_schema, stream_table
from coursecast.streaming import exports, quality, snapshots

log = logging.getLogger("coursecast")

_EXPORT_JOBS = {
    "explore": "report the types, gaps, values and courses of CSV exports",
    "ingest": "load CSV exports into a typed table and a quarantine",
    "prepare": "store train, validation and test sets with their fitted state",
    "train": "prepare, train both main networks and report their test quality",
    "pass-fail": "run the pass-or-fail study",
    "five-targets": "run the five-target study",
}
# Maps each training job to the function that scores new snapshots with its saved artifacts.
_SCORING_JOBS = {
    "train": main_run.score_with_run,
    "pass-fail": pass_fail_study.score_with_study,
    "five-targets": five_target_study.score_with_study,
}
# Maps each streaming job to its query builder, source table and required saved models.
_STREAMING_JOBS = {
    "exports": (exports.loaded_lines, "export_lines", ()),
    "course-counts": (snapshots.daily_course_counts, "new_enrollments", ()),
    "scaler-statistics": (snapshots.scaler_statistics, "new_enrollments", ()),
    "completion": (snapshots.completion_scores, "new_enrollments", ("completion",)),
    "latest-outcomes": (
        snapshots.latest_outcomes,
        "new_enrollments",
        ("five_outcomes",),
    ),
    "classifier-quality": (quality.daily_classifier_quality, "completion_scores", ()),
    "regressor-errors": (quality.regressor_errors, "outcome_scores", ()),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="coursecast", description="Predict course completion and outcomes."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, help_text in _EXPORT_JOBS.items():
        job = subparsers.add_parser(name, help=help_text)
        job.add_argument(
            "input",
            help="a CSV file, a folder or pattern of them, or a .parquet table of their lines",
        )
        job.add_argument("output", help="the folder in which to publish the results")
        job.add_argument(
            "--infer-columns",
            action="store_true",
            help="take names from the header, types from values",
        )
        job.add_argument(
            "--multi-line",
            action="store_true",
            help="allow line breaks inside quoted fields",
        )
        if name not in ("explore", "ingest"):
            job.add_argument(
                "--exclude",
                nargs="+",
                default=[],
                metavar="FEATURE",
                help="inputs to do without",
            )
        if name in _SCORING_JOBS:
            job.add_argument(
                "--workers",
                type=int,
                default=TrainingConfig.workers,
                help="tasks that train side by side",
            )

    score = subparsers.add_parser(
        "score", help="predict for new snapshots with what a training job stored"
    )
    score.add_argument("input", help="a Parquet table of snapshots")
    score.add_argument("output", help="the folder in which to publish the predictions")
    score.add_argument(
        "--run", required=True, help="the output folder of the training job"
    )
    score.add_argument(
        "--trained-by",
        choices=_SCORING_JOBS,
        default="train",
        help="which job that was",
    )

    stream = subparsers.add_parser("stream", help="bring a streamed table up to date")
    stream.add_argument("name", choices=_STREAMING_JOBS)
    stream.add_argument(
        "input", help="the data folder in whose tables new files arrive"
    )
    stream.add_argument("output", help="the folder of the table and its checkpoint")
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, and look for input this often",
    )
    return parser


def _run_batch(spark: SparkSession, options: argparse.Namespace) -> None:
    source, output = options.input, options.output

    def get_csv_options() -> dict[str, bool]:
        return {
            "infer_columns": options.infer_columns,
            "multi_line": options.multi_line,
        }

    def ingest_enrollments() -> DataFrame:
        return ingestion.run_ingestion(
            spark, source, f"{output}/ingested", **get_csv_options()
        ).enrollments

    def with_workers(recipe: TrainingConfig) -> TrainingConfig:
        return replace(recipe, workers=options.workers)

    match options.job:
        case "explore":
            ingestion.run_exploration(spark, source, output, **get_csv_options())
        case "ingest":
            ingestion.run_ingestion(spark, source, output, **get_csv_options())
        case "prepare":
            preparation.run_preparation(ingest_enrollments(), output, options.exclude)
        case "train":
            configs = {
                "regressor": with_workers(recipes.OUTCOME_REGRESSOR),
                "classifier": with_workers(recipes.COMPLETION_CLASSIFIER),
            }
            report_df = main_run.run_training(
                spark,
                source,
                output,
                exclude=options.exclude,
                **configs,
                **get_csv_options(),
            )
            report_df.show(vertical=True)
        case "pass-fail":
            enrollments_df = ingest_enrollments().drop(*options.exclude)
            pass_fail_study.run_pass_fail_study(
                enrollments_df, output, with_workers(recipes.PASS_FAIL_CLASSIFIER)
            )
        case "five-targets":
            enrollments_df = ingest_enrollments().drop(*options.exclude)
            five_target_study.run_five_target_study(
                enrollments_df, output, with_workers(recipes.FIVE_TARGET_REGRESSOR)
            )
        case "score":
            _SCORING_JOBS[options.trained_by](
                read_with_inferred_schema(spark, source), options.run, output
            )
    log.info("Published %s", current(spark, output))


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    build_query, table, model_names = _STREAMING_JOBS[options.name]
    models = saved_models(spark, options.input, *model_names) if model_names else ()
    build_query(
        stream_table(spark, options.input, table), *models, options.output
    ).start(options.every).awaitTermination()


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    run_job = _run_stream if options.job == "stream" else _run_batch
    try:
        run_job(SparkSession.getActiveSession() or build_session(), options)
    except FileNotFoundError as exc:
        log.error("%s", exc)
        return 1
    return 0
