"""Train, validation and test splits and batch assignment for historical enrollments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursecast.functions.sql import to_aliased_columns
from coursecast.operators.labels import filter_labelled
from coursecast.operators.split import Split, assign_batches
from coursecast.plans.recipes import FIVE_TARGET_REGRESSOR
from coursecast.schema import ROW_KEY
from coursecast.sources.tables import read_table


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled(read_table(spark, data_dir, "enrollments")).select(
        ROW_KEY, "label"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled enrollments to an exact 70/15/15 split, stratified by label."""
    labels = _read_labels(spark, data_dir)
    return Split.stratified(labels).assign(labels)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign enrollments to an exact 80/20 holdout split."""
    keys = read_table(spark, data_dir, "enrollments").select(ROW_KEY)
    return Split.holdout(keys).assign(keys)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stratified split's row count, share and class balance from the assigned rows."""
    labels = _read_labels(spark, data_dir)
    split = Split.stratified(labels)
    agg_exprs = {
        "row_count": "count(*)",
        "share_pct": f"100D * count(*) / {sum(split.sizes.values())}",
        "completed_rows": "count_if(label = 1)",
        "completed_pct": "100D * count_if(label = 1) / count(*)",
    }
    return split.assign(labels).groupBy("split").agg(*to_aliased_columns(agg_exprs))


def epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign enrollments to batches of 32 for two shuffled training epochs and for evaluation."""
    return assign_batches(
        read_table(spark, data_dir, "enrollments"),
        FIVE_TARGET_REGRESSOR.batch_size,
        epochs=2,
    )
