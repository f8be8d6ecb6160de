"""Test the imputation, encoding and scaling operators, and the preparation jobs that chain them."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest

from coursecast.operators import labels
from coursecast.operators.encode import Vocabularies
from coursecast.operators.impute import (
    fill_missing,
    fit_medians,
    fit_modes,
    nullify_non_finite,
)
from coursecast.operators.profile import profile_columns
from coursecast.operators.scale import Scaler
from coursecast.plans import preparation_sql
from coursecast.schema import CATEGORIES, MEASURES, ColumnRoles
from coursecast.sources.tables import read_table
from tests.support import assert_matches_sql, assert_stratified, column, rows


def values(spark, data_type, *entries):
    return spark.createDataFrame([(entry,) for entry in entries], f"c {data_type}")


def test_non_finite_numbers_become_null(spark):
    df = values(spark, "double", math.inf, -math.inf, math.nan, 1.0)
    assert column(nullify_non_finite(df, ["c"]), "c") == [None, None, None, 1.0]


def test_median_of_even_count_averages_middle_values(spark):
    df = values(spark, "bigint", 1, 2, 3, 10, None)
    assert column(fill_missing(df, ["c"], fit_medians(df, ["c"])), "c") == [
        1,
        2,
        3,
        10,
        2.5,
    ]


def test_mode_breaks_ties_by_smallest_value(spark):
    assert fit_modes(
        values(spark, "string", "b", "b", "a", "a", "C", None, None, None), ["c"]
    ) == {"c": "a"}


def test_null_percentage_rounds_half_to_even(spark):
    assert column(
        profile_columns(values(spark, "double", math.nan, *[0.0] * 31), ["c"]),
        "null_pct",
    ) == [3.12]


def test_profiles_empty_table(spark):
    assert rows(profile_columns(values(spark, "date"), ["c"])) == [
        ("c", "date", 0, 0, None, 0)
    ]


def test_balanced_class_weights(spark):
    weighted_df = labels.with_class_weight(
        values(spark, "int", 0, 0, 0, 1, None).toDF("label")
    )
    assert column(weighted_df, "weight") == [2 / 3, 2 / 3, 2 / 3, 2, None]


def test_one_hot_encoding_drops_first_category(spark):
    df = values(spark, "string", "b", "a", "C", None)
    vocabularies = Vocabularies.fit(df, ["c"])
    assert [indicator.name for indicator in vocabularies.indicators] == ["c_a", "c_b"]
    assert column(df, vocabularies.indicator_vector()) == [
        [0, 1],
        [1, 0],
        [0, 0],
        [0, 0],
    ]
    assert column(vocabularies.encode(df), "c") == [2, 1, 0, -1]


@pytest.mark.parametrize(("size", "is_listed"), [(300, True), (20_000, False)])
def test_label_encoding_follows_code_point_order_after_round_trip(
    spark, tmp_path, size, is_listed
):
    words = [
        f"{prefix}{n}"
        for n in range(size // 4)
        for prefix in ("a", '"\\', "～", "\U00020bb7")
    ]
    fitted = Vocabularies.fit(values(spark, "string", *words), ["c"])
    fitted.to_table(spark).write.parquet(str(tmp_path / "stored"))
    reloaded = Vocabularies.from_table(
        spark.read.parquet(str(tmp_path / "stored")), ["c"]
    )
    assert (reloaded.columns["c"].values is not None) == is_listed

    input_df = values(spark, "string", *words, "unseen", None).selectExpr(
        "c AS word", "c"
    )
    expected = {word: code for code, word in enumerate(sorted(words))} | {
        "unseen": -1,
        None: -1,
    }
    assert dict(rows(reloaded.encode(input_df))) == expected


def test_encodes_long_values_without_truncation(spark):
    df = values(spark, "string", "x" * 70_000 + "b", "x" * 70_000 + "a", "y")
    assert column(Vocabularies.fit(df, ["c"]).encode(df), "c") == [1, 0, 2]


def test_scaling_uses_population_stddev_and_is_invertible(spark):
    train_df = values(spark, "double", 1.0, 2.0, 3.0, math.inf)
    scaler = Scaler.fit(train_df, ["c"])
    assert column(scaler.scale(train_df), "c") == pytest.approx(
        [-1.224745, 0, 1.224745, None]
    )
    assert column(scaler.restore(scaler.scale(train_df)), "c") == pytest.approx(
        [1, 2, 3, None]
    )


def test_constant_column_uses_unit_scale(spark):
    scaler = Scaler.fit(values(spark, "bigint", 5, 5, 5), ["c"])
    assert column(scaler.scale(values(spark, "bigint", 7)), "c") == [2]


def test_infers_column_roles_from_source_schema(spark, small_dir):
    assert ColumnRoles.of(
        read_table(spark, small_dir, "new_enrollments").schema
    ) == ColumnRoles(CATEGORIES, MEASURES)


def assert_prepared_correctly(df, data_dir):
    assert_matches_sql(
        df.drop("split", "scaled"), preparation_sql.UNSCALED_TRAINING_ROWS, data_dir
    )
    pdf = df.toPandas()
    assert_stratified(pdf)
    features, scaled = (
        np.array(list(pdf[name]), dtype=float) for name in ("features", "scaled")
    )
    train = features[pdf.split == "train"]
    stddev = np.where(train.min(axis=0) == train.max(axis=0), 1, train.std(axis=0))
    np.testing.assert_allclose(
        scaled, (features - train.mean(axis=0)) / stddev, atol=1e-9
    )
