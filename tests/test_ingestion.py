"""Test CSV ingestion and output publishing. All input lines, including the malformed ones, are synthetic."""

from __future__ import annotations

import csv
import io
import random

import pytest
from coursecast.sources.folders import current, publish, write_file
from coursecast.sources.tables import SCHEMAS
from tests.support import column, rows


def make_export_lines(spark, *lines):
    return spark.createDataFrame(
        [(n, "f.csv", n, line) for n, line in enumerate(lines, 1)],
        SCHEMAS["export_lines"],
    )


DECLARED_TYPES = {
    "id": "string",
    "name": "string",
    "grade": "double",
    "progress": "double",
}


def test_interrupted_run_does_not_replace_published_output(spark, tmp_path):
    output_dir = str(tmp_path)
    (tmp_path / "notes.txt").write_text("not ours")
    with pytest.raises(FileNotFoundError):
        current(spark, output_dir)
    with publish(spark, output_dir) as first_dir:
        write_file(spark, f"{first_dir}/result", b"1")
    with pytest.raises(InterruptedError), publish(spark, output_dir) as interrupted_dir:
        write_file(spark, f"{interrupted_dir}/result", b"2")
        raise InterruptedError
    assert current(spark, output_dir) == first_dir
    with publish(spark, output_dir) as third_dir:
        write_file(spark, f"{third_dir}/result", b"3")
    assert current(spark, output_dir) == third_dir
    assert (tmp_path / "notes.txt").read_text() == "not ours"


def test_uncommitted_directory_is_reused_only_for_same_request(spark, tmp_path):
    def interrupt_publish(request):
        with pytest.raises(InterruptedError), publish(
            spark, str(tmp_path), request
        ) as staging_dir:
            raise InterruptedError
        return staging_dir

    first_dir = interrupt_publish("one")
    retry_dir = interrupt_publish("one")
    other_dir = interrupt_publish("other")
    with publish(spark, str(tmp_path), "other") as committed_dir:
        assert first_dir == retry_dir != other_dir == committed_dir
    assert interrupt_publish("other") != committed_dir
