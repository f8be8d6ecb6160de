"""Test end-to-end runs from CSV files and the CLI. Runs use only a few epochs; model quality is tested elsewhere."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from coursecast import cli
from coursecast.learning import runs
from coursecast.plans.recipes import (
    COMPLETION_CLASSIFIER,
    FIVE_TARGET_REGRESSOR,
    OUTCOME_REGRESSOR,
    WARM_UP,
)
from coursecast.sources.folders import current
from coursecast.sources.tables import read_table
from tests.support import column, rows


def with_few_epochs(recipe):
    return replace(recipe, epochs=3)


@pytest.fixture(scope="module")
def foreign_csv(small_dir, tmp_path_factory) -> str:
    """Write a CSV export with a nonstandard schema: title-case names, reordered columns and one column missing."""
    path = tmp_path_factory.mktemp("exports") / "courses.csv"
    enrollments = pd.read_parquet(f"{small_dir}/enrollments.parquet").drop(
        columns=["row_id", "idle_days"]
    )
    enrollments[sorted(enrollments.columns)].rename(columns=str.title).to_csv(
        path, index=False
    )
    return str(path)


def test_cli_explore_profiles_csv_file(spark, foreign_csv, tmp_path):
    assert cli.main(["explore", foreign_csv, str(tmp_path), "--infer-columns"]) == 0
    report = (
        pd.read_parquet(f"{current(spark, str(tmp_path))}/report")
        .set_index(["section", "subject"])
        .amount
    )
    source_pdf = pd.read_csv(foreign_csv).rename(columns=str.lower)
    assert report["missing"].to_dict() == source_pdf.isna().sum().to_dict()
    assert report["distinct"].to_dict() == source_pdf.nunique().to_dict()


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "job", ["explore", "ingest", "prepare", "train", "pass-fail", "five-targets"]
)
def test_cli_reports_missing_input(job, tmp_path, caplog):
    assert cli.main([job, str(tmp_path / "absent.csv"), str(tmp_path / "output")]) == 1
    assert "absent.csv" in caplog.text
    assert not any(tmp_path.iterdir())
