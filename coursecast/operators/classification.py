"""Binary classification metrics, computed per group of scored rows.

Input rows have a ``label`` of 0 or 1 and, depending on the function, ``predicted``, ``probability`` or two logits. Each
metric needs a single aggregation of counts and sums, so large groups are partially aggregated before the shuffle.
Without grouping keys, the aggregation returns a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coursecast.functions.labels import CLASSES
from coursecast.functions.missing import is_finite
from coursecast.functions.scores import (
    binary_cross_entropy,
    is_probability,
    class_from_logits,
    softmax_cross_entropy,
    class_from_probability,
)
from coursecast.functions.sql import (
    literal,
    to_aliased_columns,
    explode_rows_expr,
    with_columns,
)

# Maps each confusion matrix cell to its (actual, predicted) classes.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
CLASS_NAMES = ("failure", "success")

_ROW_COUNT = "(tn + fp + fn + tp)"
_HAS_LABEL = "label IN (0, 1)"
_HAS_PROBABILITY = is_probability("probability")
_HAS_LOGITS = f"{is_finite('logit_0')} AND {is_finite('logit_1')}"


def _ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _class_metrics(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "precision": _ratio_or_zero(tp, f"{tp} + {fp}"),
        "recall": _ratio_or_zero(tp, f"{tp} + {fn}"),
        "f1_score": _ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


METRICS = {
    "accuracy": _ratio_or_zero("tn + tp", _ROW_COUNT),
    **_class_metrics("tp", "fp", "fn"),
}


def predict_from_probability(scores: DataFrame) -> DataFrame:
    """Keep labelled rows with a valid ``probability`` and add the ``predicted`` class."""
    valid_scores = scores.filter(f"{_HAS_LABEL} AND {_HAS_PROBABILITY}")
    return with_columns(
        valid_scores, {"predicted": class_from_probability("probability")}
    )


def predict_from_logits(scores: DataFrame) -> DataFrame:
    """Keep labelled rows with finite ``logit_0`` and ``logit_1`` and add the ``predicted`` class."""
    valid_scores = scores.filter(f"{_HAS_LABEL} AND {_HAS_LOGITS}")
    return with_columns(
        valid_scores, {"predicted": class_from_logits("logit_0", "logit_1")}
    )


def predict_from_scores(scores: DataFrame) -> DataFrame:
    """Keep labelled rows with a valid probability or logits and add ``predicted``, preferring the probability."""
    valid_scores = scores.filter(
        f"{_HAS_LABEL} AND ({_HAS_PROBABILITY} OR {_HAS_LOGITS})"
    )
    predicted = f"if({_HAS_PROBABILITY}, {class_from_probability('probability')}, {class_from_logits('logit_0', 'logit_1')})"
    return with_columns(valid_scores, {"predicted": predicted})


def confusion_counts(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` from ``label`` and ``predicted``. Supports streaming DataFrames."""
    cells = {
        cell: f"count_if(label = {a} AND predicted = {p})"
        for cell, (a, p) in CONFUSION_CELLS.items()
    }
    return predictions.groupBy(*keys).agg(*to_aliased_columns(cells))


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add ``row_count``, accuracy, and the precision, recall and F1 of class 1. Division by zero yields 0."""
    return with_columns(counts, {"row_count": _ROW_COUNT, **METRICS})


def unpivot_confusion_counts(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot confusion counts into four rows of ``actual``, ``predicted`` and ``row_count``, including zero counts."""
    cells = (
        {"actual": str(a), "predicted": str(p), "row_count": cell}
        for cell, (a, p) in CONFUSION_CELLS.items()
    )
    return counts.selectExpr(*keys, explode_rows_expr(cells))


def class_report(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute per-class metrics and support, plus their macro and weighted averages, from confusion counts."""
    failure = _class_metrics("tn", "fn", "fp")
    success = _class_metrics("tp", "fp", "fn")
    macro_avg = {name: f"({failure[name]} + {success[name]}) / 2" for name in success}
    weighted_avg = {
        name: _ratio_or_zero(
            f"{failure[name]} * (tn + fp) + {success[name]} * (fn + tp)", _ROW_COUNT
        )
        for name in success
    }
    entries = zip(
        (*CLASS_NAMES, "macro_avg", "weighted_avg"),
        (failure, success, macro_avg, weighted_avg),
        ("tn + fp", "fn + tp", _ROW_COUNT, _ROW_COUNT),
    )
    rows = (
        {"entry": literal(entry), **metrics, "support": support}
        for entry, metrics, support in entries
    )
    return counts.selectExpr(
        *keys, explode_rows_expr(rows), f"{METRICS['accuracy']} AS accuracy"
    )


def probability_losses(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the mean binary cross-entropy of ``probability``, both unweighted and with balanced class weights.

    Balancing gives each class the same total weight, so the weighted loss is the mean of the per-class mean losses.
    """
    losses = with_columns(
        scores, {"loss": binary_cross_entropy("label", "probability")}
    )
    class_means = [f"avg(loss) FILTER (WHERE label = {label})" for label in CLASSES]
    aggregates = {
        "row_count": "count(*)",
        "log_loss": "avg(loss)",
        "weighted_log_loss": f"coalesce(({' + '.join(class_means)}) / {len(class_means)}, avg(loss))",
    }
    return losses.groupBy(*keys).agg(*to_aliased_columns(aggregates))


def logit_losses(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the mean softmax cross-entropy of two logits, plus the count and percentage of correct predictions."""
    aggregates = {
        "row_count": "count(*)",
        "log_loss": f"avg({softmax_cross_entropy('label', 'logit_0', 'logit_1')})",
        "correct": "count_if(predicted = label)",
        "accuracy_pct": "try_divide(100D * count_if(predicted = label), count(*))",
    }
    return predictions.groupBy(*keys).agg(*to_aliased_columns(aggregates))
