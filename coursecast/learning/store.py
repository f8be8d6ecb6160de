"""Save and load models as tables.

A *model table* has one row per model and uses the ``saved_models`` schema. A *parameter table* has one row per scalar
parameter, for inspection with plain SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coursecast.functions.sql import literal, to_aliased_columns, explode_rows_expr
from coursecast.learning.model import Input, Model, Output
from coursecast.learning.network import PARAMETERS, Network
from coursecast.session import run_concurrently
from coursecast.sources.folders import current, publish, published, write_file
from coursecast.sources.tables import SCHEMAS, read_table

_PARAMETER_SCHEMA = (
    "model_name string, layer int, param string, i int, j int, value double"
)


def select_models(models_df: DataFrame, *names: str) -> list[Model]:
    """Return the named models from a model table, in the requested order."""
    models_pdf = (
        models_df.where(f"model_name IN ({', '.join(map(literal, names))})")
        .toArrow()
        .to_pandas()
    )
    models_by_name = {
        name: _deserialize_model(name, *fields)
        for name, *fields in models_pdf.itertuples(index=False)
    }
    if missing_names := [name for name in names if name not in models_by_name]:
        raise KeyError(f"No such model: {', '.join(missing_names)}")
    return [models_by_name[name] for name in names]


def _deserialize_model(
    name: str, inputs: Sequence[dict], layers: Sequence[dict], outputs: Sequence[dict]
) -> Model:
    def to_optional_list(vocabulary: np.ndarray | None) -> list[str] | None:
        return None if vocabulary is None else list(vocabulary)

    layer_params = [
        {p: np.array(list(layer[p])) for p in PARAMETERS if layer[p] is not None}
        for layer in layers
    ]
    return Model(
        name,
        tuple(
            Input(**{**feature, "vocabulary": to_optional_list(feature["vocabulary"])})
            for feature in inputs
        ),
        Network.of(layer_params),
        tuple(Output(**output) for output in outputs),
    )


def saved_models(spark: SparkSession, data_dir: str, *names: str) -> list[Model]:
    return select_models(read_table(spark, data_dir, "saved_models"), *names)


def read_model_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["saved_models"]).parquet(path)


def write_model_table(spark: SparkSession, path: str, *models: Model) -> None:
    """Write models as one Parquet file. No Spark job is started, so this is cheap enough to do every epoch."""
    rows = [
        {
            "model_name": model.name,
            "inputs": [feature._asdict() for feature in model.inputs],
            "layers": [
                {name: array.tolist() for name, array in layer.items()}
                for layer in model.network.layers()
            ],
            "outputs": [output._asdict() for output in model.outputs],
        }
        for model in models
    ]
    table = pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS["saved_models"]))
    )
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer, use_dictionary=False)
    write_file(spark, path, buffer.getvalue().to_pybytes())


def to_parameter_table(models_df: DataFrame) -> DataFrame:
    """Explode a model table into one row per ``layer`` (1-based), ``param``, unit ``i`` and input ``j`` (0 for vectors)."""
    matrix_exprs = {
        name: f"transform(held.{name}, value -> array(value))" for name in PARAMETERS
    }
    matrix_exprs["weights"] = "held.weights"
    return (
        models_df.selectExpr("model_name", "posexplode(layers) AS (layer, held)")
        .selectExpr(
            "model_name",
            "layer",
            explode_rows_expr(
                {"param": literal(p), "units": expr} for p, expr in matrix_exprs.items()
            ),
        )
        .selectExpr("model_name", "layer", "param", "posexplode(units) AS (i, unit)")
        .selectExpr(
            "model_name",
            "layer + 1 AS layer",
            "param",
            "i",
            "posexplode(unit) AS (j, value)",
        )
    )


def _collect_ordered(value_col: str, order_col: str) -> str:
    return f"transform(sort_array(collect_list(struct({order_col}, {value_col} AS item))), entry -> entry.item)"


def assemble_models(params_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Rebuild a model table from a parameter table and each model's ``inputs`` and ``outputs``."""
    units_df = params_df.groupBy("model_name", "layer", "param", "i").agg(
        *to_aliased_columns({"unit": _collect_ordered("value", "j")})
    )
    matrices_df = units_df.groupBy("model_name", "layer", "param").agg(
        *to_aliased_columns({"units": _collect_ordered("unit", "i")})
    )
    pivot_exprs = {
        name: f"first(if(param = '{name}', units, NULL), true)" for name in PARAMETERS
    }
    fields = {
        name: expr if name == "weights" else f"flatten({expr})"
        for name, expr in pivot_exprs.items()
    }
    layers_df = matrices_df.groupBy("model_name", "layer").agg(
        F.struct(*to_aliased_columns(fields)).alias("held")
    )
    networks_df = layers_df.groupBy("model_name").agg(
        *to_aliased_columns({"layers": _collect_ordered("held", "layer")})
    )
    return networks_df.join(metadata_df, "model_name").select(
        "model_name", "inputs", "layers", "outputs"
    )


def read_parameter_store(
    spark: SparkSession, store_path: str
) -> tuple[DataFrame, DataFrame]:
    """Read the parameters and input/output metadata of all models in a store."""
    folder = current(spark, store_path)
    metadata_df = read_model_table(spark, f"{folder}/coding").drop("layers")
    return (
        spark.read.schema(_PARAMETER_SCHEMA).parquet(f"{folder}/parameters"),
        metadata_df,
    )


def save_to_parameter_store(models_df: DataFrame, store_path: str) -> None:
    """Upsert a model table into a store by model name, keeping all other stored models."""
    spark = models_df.sparkSession
    params_df, metadata_df = to_parameter_table(models_df), models_df.drop("layers")
    if next(published(spark, store_path), None):
        names_df = models_df.select("model_name")
        retained_params_df, retained_metadata_df = (
            df.join(names_df, "model_name", "anti")
            for df in read_parameter_store(spark, store_path)
        )
        params_df, metadata_df = params_df.unionByName(
            retained_params_df
        ), metadata_df.unionByName(retained_metadata_df)
    with publish(spark, store_path) as folder:
        run_concurrently(
            spark,
            lambda: params_df.write.parquet(f"{folder}/parameters"),
            lambda: metadata_df.write.parquet(f"{folder}/coding"),
        )


def most_influential_inputs(models_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each model's ``top_n`` features by mean absolute first-layer weight, breaking ties by ascending name."""
    weights_df = models_df.selectExpr(
        "model_name", "inputs.name AS names", "explode(layers[0].weights) AS unit"
    ).selectExpr("model_name", "inline(arrays_zip(names, unit)) AS (feature, weight)")
    importance_df = weights_df.groupBy("model_name", "feature").agg(
        F.expr("avg(abs(weight)) AS importance")
    )
    rank = F.row_number().over(
        Window.partitionBy("model_name").orderBy(F.desc("importance"), "feature")
    )
    ranked_df = importance_df.select(
        "model_name", rank.alias("importance_rank"), "feature", "importance"
    )
    return ranked_df.where(f"importance_rank <= {top_n}")
