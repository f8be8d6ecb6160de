"""Individual preprocessing steps that produce model inputs: categorical encoding and standard scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursecast.functions.missing import to_finite_doubles
from coursecast.functions.sql import array_expr, literal, explode_rows_expr
from coursecast.operators.encode import Vocabularies, fill_nulls_with_placeholder
from coursecast.operators.scale import Scaler
from coursecast.schema import (
    CATEGORIES,
    FIVE_TARGETS,
    MEASURES,
    ROW_KEY,
    SNAPSHOT_KEY,
    text_columns,
)
from coursecast.session import work_folder
from coursecast.sources.reports import store_parquet
from coursecast.sources.tables import read_snapshots, read_table


def one_hot_drop_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode low-cardinality categorical columns and list each enrollment's active indicators."""
    enrollments = read_table(spark, data_dir, "enrollments")
    vocabularies = Vocabularies.fit(enrollments, CATEGORIES)
    names_expr = array_expr(
        f"if({ind.is_set}, {literal(ind.name)}, '')" for ind in vocabularies.indicators
    )
    return enrollments.selectExpr(
        ROW_KEY,
        f"{vocabularies.indicator_vector()} AS indicators",
        f"array_remove(CAST({names_expr} AS ARRAY<STRING>), '') AS active",
    )


def adaptive_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode incoming snapshots as label codes and one-hot vectors, fitting vocabularies on historical data only."""
    vocabularies = Vocabularies.fit(
        read_table(spark, data_dir, "enrollments"), CATEGORIES
    )
    snapshots = read_snapshots(spark, data_dir).select(SNAPSHOT_KEY, *CATEGORIES)
    return vocabularies.encode(snapshots, vocabularies.coded_columns).selectExpr(
        SNAPSHOT_KEY,
        f"CAST({array_expr(vocabularies.coded_columns)} AS ARRAY<BIGINT>) AS codes",
        f"{vocabularies.indicator_vector()} AS indicators",
    )


def label_encode_all_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode every string column, including identifiers, as an index into its sorted vocabulary."""
    enrollments = read_table(spark, data_dir, "enrollments")
    columns = text_columns(enrollments.schema)
    text_df = fill_nulls_with_placeholder(
        enrollments.select(ROW_KEY, *columns), columns
    )
    return Vocabularies.fit(text_df, columns).encode(text_df, fitted_rows=True)


def standard_scale_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize historical and incoming measures with a scaler fitted on historical data only."""
    history = read_table(spark, data_dir, "enrollments").selectExpr(
        "'enrollments' AS source", f"{ROW_KEY} AS record_id", *MEASURES
    )
    incoming = read_snapshots(spark, data_dir).selectExpr(
        "'new_enrollments'", SNAPSHOT_KEY, *MEASURES
    )
    return Scaler.fit(history, MEASURES).scale(history.union(incoming))


def scale_targets_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each finite target value, then inverse-transform it with the saved and reloaded scaler."""
    enrollments = read_table(spark, data_dir, "enrollments")
    scaler = Scaler.fit(enrollments, FIVE_TARGETS)
    reloaded_scaler = Scaler.from_table(
        store_parquet(scaler.to_table(spark), work_folder(spark, "target-scaler"))
    )
    target_exprs = to_finite_doubles(enrollments, FIVE_TARGETS)
    round_trip_exprs = (
        {
            "target": literal(scaling.name),
            "scaled": scaling.scaled(target_exprs[scaling.name]),
            "restored": reloaded_scaling.restored(
                scaling.scaled(target_exprs[scaling.name])
            ),
        }
        for scaling, reloaded_scaling in zip(scaler.scalings, reloaded_scaler.scalings)
    )
    targets_df = enrollments.selectExpr(
        ROW_KEY, explode_rows_expr(round_trip_exprs)
    ).filter("scaled IS NOT NULL")
    return targets_df.selectExpr(
        ROW_KEY, "target", "scaled", "round(restored, 6) AS restored"
    )
