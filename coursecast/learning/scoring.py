"""Model inference on batch or streaming DataFrames, without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from coursecast.functions.batches import deduplicate_by_key
from coursecast.functions.missing import to_finite_doubles
from coursecast.functions.scores import (
    class_from_logits,
    sigmoid,
    class_from_probability,
)
from coursecast.functions.sql import literal, quoted, explode_rows_expr, with_columns
from coursecast.learning.model import Model, Output
from coursecast.learning.network import forward
from coursecast.sources.tables import require_columns


def apply_models(
    df: DataFrame,
    models: Sequence[Model],
    keep_cols: Sequence[str],
    vector_col: str | None = None,
    once_per: str | None = None,
) -> DataFrame:
    """Score all models in one pass, returning ``keep_cols`` and the raw outputs. Read the outputs with ``predictions``.

    Features are read from columns by name, or from the array column ``vector_col``. Only the required columns are sent
    to Python, as Arrow batches. Models are serialized with the task; their size depends on their layers, not the data.
    If set, ``once_per`` must be in ``keep_cols`` and deduplicates each batch before scoring, keeping the first row per key.
    """
    for model in models:
        require_columns(df, model.input_columns(vector_col), f"Model {model.name!r}")
    required_cols = dict.fromkeys(
        [
            *keep_cols,
            *(column for model in models for column in model.input_columns(vector_col)),
        ]
    )
    input_df = df.selectExpr(*map(quoted, required_cols))
    output_fields = [
        StructField(_output_column_name(model, output), DoubleType())
        for model in models
        for output in model.outputs
    ]
    schema = StructType(
        [*(input_df.schema[column] for column in keep_cols), *output_fields]
    )
    names = schema.names

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in filter(len, batches):
            batch = (
                deduplicate_by_key(input_batch, once_per) if once_per else input_batch
            )
            outputs = [
                forward(model.network.layers(), model.input_matrix(batch, vector_col))
                for model in models
            ]
            yield pa.record_batch(
                [*(batch[column] for column in keep_cols), *np.hstack(outputs).T],
                names=names,
            )

    return input_df.mapInArrow(score_batches, schema)


def _output_column_name(model: Model, output: Output) -> str:
    return f"{model.name}:{output.name}"


def raw_output(model: Model, output: Output) -> str:
    """Return the quoted name of a raw output column in the result of ``apply_models``."""
    return quoted(_output_column_name(model, output))


def predictions(model: Model, prefix: str = "") -> dict[str, str]:
    """Return SQL expressions that rescale a model's ``apply_models`` outputs to their original units."""
    return {
        prefix
        + output.name: f"({raw_output(model, output)} * {literal(output.scale)} + {literal(output.mean)})"
        for output in model.outputs
    }


def probability(model: Model) -> str:
    """Return a SQL expression for the probability of class 1, from a model's one or two ``apply_models`` logits."""
    logits = predictions(model)
    return sigmoid(
        logits["logit"]
        if "logit" in logits
        else f"{logits['logit_1']} - {logits['logit_0']}"
    )


def classify_by_probability(
    df: DataFrame,
    model: Model,
    keep_cols: Sequence[str],
    vector_col: str | None = None,
    once_per: str | None = None,
) -> DataFrame:
    """Return a classifier's ``probability`` and ``predicted`` class for each row."""
    scored_df = apply_models(df, [model], keep_cols, vector_col, once_per).selectExpr(
        *keep_cols, f"{probability(model)} AS probability"
    )
    return with_columns(scored_df, {"predicted": class_from_probability("probability")})


def classify_by_logits(
    df: DataFrame,
    models: Sequence[Model],
    keep_cols: Sequence[str],
    vector_col: str | None = None,
) -> DataFrame:
    """Return ``model_name``, ``logit_0``, ``logit_1`` and the ``predicted`` class for each row and two-logit model."""
    logits_expr = explode_rows_expr(
        {"model_name": literal(model.name), **predictions(model)} for model in models
    )
    scored_df = apply_models(df, models, keep_cols, vector_col).selectExpr(
        *keep_cols, logits_expr
    )
    return with_columns(
        scored_df, {"predicted": class_from_logits("logit_0", "logit_1")}
    )


def predicted_and_actual(
    df: DataFrame,
    models: Sequence[Model],
    keep_cols: Sequence[str],
    vector_col: str | None = None,
) -> DataFrame:
    """Return ``model_name``, ``target``, ``predicted`` and ``actual`` (if finite) for each row, regressor and output.

    The actual value comes from the input column with the same name as the output.
    """
    actual_exprs = to_finite_doubles(
        df, [output.name for model in models for output in model.outputs]
    )
    row_exprs = (
        {
            "model_name": literal(model.name),
            "target": literal(target),
            "actual": actual_exprs[target],
            "predicted": expr,
        }
        for model in models
        for target, expr in predictions(model).items()
    )
    return apply_models(df, models, [*keep_cols, *actual_exprs], vector_col).selectExpr(
        *keep_cols, explode_rows_expr(row_exprs)
    )
