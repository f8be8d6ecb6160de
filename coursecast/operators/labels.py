"""Class label encoding, repair of single-class labels, and balanced class weights."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coursecast.functions.labels import CLASSES, COMPLETED, encode_label
from coursecast.functions.sql import (
    literal,
    literal_array,
    explode_rows_expr,
    with_columns,
)
from coursecast.schema import COMPLETION

# In a single-class dataset, a quiz average above this threshold is used as a proxy for completion.
PASSING_QUIZ_SCORE = 70


def with_label(enrollments: DataFrame) -> DataFrame:
    """Add ``label``: 1 for completed, 0 for not completed, null for anything else."""
    return with_columns(enrollments, {"label": encode_label(COMPLETION)})


def filter_labelled(enrollments: DataFrame) -> DataFrame:
    """Add ``label`` and keep only the enrollments with a known completion status."""
    return with_label(enrollments).filter("label IS NOT NULL")


def is_single_class(enrollments: DataFrame) -> bool:
    """Return whether the label has fewer than two distinct values, which is too few to train a classifier."""
    return enrollments.selectExpr(f"min({COMPLETION}) <=> max({COMPLETION})").collect()[
        0
    ][0]


def repair_label(enrollments: DataFrame) -> DataFrame:
    """Mark enrollments with a passing quiz average as completed, to give a single-class dataset a second class."""
    passed = f"quiz_score_avg > {PASSING_QUIZ_SCORE} AND NOT isnan(quiz_score_avg)"
    return with_columns(
        enrollments, {COMPLETION: f"if({passed}, {literal(COMPLETED)}, {COMPLETION})"}
    )


def class_balance(df: DataFrame) -> DataFrame:
    """Compute the row count, percentage and balanced weight of each class present in ``label``."""
    counts = df.selectExpr(
        *[f"count_if(label = {label}) AS rows_{label}" for label in CLASSES]
    )
    total_rows = " + ".join(f"rows_{label}" for label in CLASSES)
    num_classes = " + ".join(f"int(rows_{label} > 0)" for label in CLASSES)
    balance_expr = explode_rows_expr(
        {
            "label": str(label),
            "row_count": f"rows_{label}",
            "share_pct": f"try_divide(100D * rows_{label}, {total_rows})",
            "weight": f"try_divide({total_rows}, ({num_classes}) * rows_{label})",
        }
        for label in CLASSES
    )
    return counts.selectExpr(balance_expr).filter("row_count > 0")


def class_weights(balance_df: DataFrame) -> tuple[float, ...]:
    """Return the weights from a ``class_balance`` table, indexed by class label. Missing classes default to 1."""
    weights = dict(balance_df.select("label", "weight").collect())
    return tuple(weights.get(label, 1.0) for label in CLASSES)


def with_class_weight(df: DataFrame) -> DataFrame:
    """Add each row's balanced class ``weight``, or null if ``label`` is null."""
    return with_columns(
        df, {"weight": f"get({literal_array(class_weights(class_balance(df)))}, label)"}
    )
