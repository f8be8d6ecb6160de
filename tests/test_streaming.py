"""Streaming queries must produce complete results after a mid-batch failure and restart."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from coursecast.functions.batches import deduplicate_by_key
from coursecast.learning.store import saved_models
from coursecast.session import session_settings
from coursecast.sources.tables import stream_table, table_path
from coursecast.streaming import quality, snapshots
from coursecast.streaming.sinks import UpsertedTable
from tests.support import physical_plan, rows


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def run_stream_with_restart(
    spark, data_dir: str, table_name: str, work_dir: Path, build_job
):
    source_table = pq.read_table(table_path(data_dir, table_name))
    input_dir = Path(table_path(str(work_dir), table_name))
    output_dir = work_dir / "output"
    input_dir.mkdir()

    def run_stream():
        return build_job(
            stream_table(spark, str(work_dir), table_name, bytes_per_batch=1),
            output=str(output_dir),
        ).catch_up()

    assert run_stream().isEmpty()
    pq.write_table(source_table[: len(source_table) // 2], input_dir / "first.parquet")
    run_stream()
    # Simulate a crash between writing a batch and committing it, so the batch is replayed on restart.
    for commit_file in ("0", ".0.crc"):
        (output_dir / "checkpoint" / "commits" / commit_file).unlink()
    pq.write_table(source_table[len(source_table) // 2 :], input_dir / "second.parquet")
    return run_stream()


def test_deduplicates_batch_without_losing_precision_on_large_ids():
    batch = pa.record_batch(
        {"id": [2**60, None, 2**60 + 1, 2**60, None], "place": range(5)}
    )
    assert deduplicate_by_key(batch, "id")["place"].to_pylist() == [0, 1, 2]
    assert len(deduplicate_by_key(batch[:0], "id")) == 0


def test_scoring_uses_single_map_in_arrow_before_shuffle(spark, small_dir, tmp_path):
    (model,) = saved_models(spark, small_dir, "completion")
    enrollments_df = spark.read.parquet(table_path(small_dir, "new_enrollments"))
    plan = physical_plan(
        snapshots.completion_scores(enrollments_df, model, str(tmp_path)).rows
    )
    assert re.findall(r"^\(\d+\) (MapInArrow|Exchange)", plan, re.MULTILINE) == [
        "MapInArrow",
        "Exchange",
    ]


def test_upsert_periodically_compacts_changes_into_snapshots(spark, tmp_path):
    def make_batch(*records):
        return spark.createDataFrame(records, "key string, version int")

    table = UpsertedTable(
        make_batch(), str(tmp_path), ["key"], order=["version"], merge_every=2
    )
    for batch_id, records in enumerate(
        [[("a", 5), ("b", 1)], [("b", 2)], [("a", 4), ("c", 1)], [("b", 3)]]
    ):
        table.upsert(make_batch(*records), batch_id)
    assert sorted(rows(table.read())) == [("a", 5), ("b", 3), ("c", 1)]
    dir_names = [path.name for path in sorted(tmp_path.glob("table/*/*/"))]
    assert dir_names == ["snapshot", "changes", "snapshot", "changes"]


def test_upsert_deduplicates_small_batches_first_without_rewriting_large_snapshot(
    spark, tmp_path
):
    def make_batch(num_keys: int, version: int):
        return spark.range(2 * num_keys).selectExpr(
            "id DIV 2 AS key", f"{version} - id % 2 AS version", "md5(string(id))"
        )

    def assert_no_stale_versions(latest_df):
        return latest_df.filter("assert_true(version % 10 = 0) IS NULL")

    table = UpsertedTable(
        make_batch(0, 0),
        str(tmp_path),
        ["key"],
        ["version"],
        merge_every=3,
        finish=assert_no_stale_versions,
    )
    for batch_id, num_keys in enumerate([20_000, 7, 6, 5, 4, 3, 2, 1]):
        table.upsert(make_batch(num_keys, 10 * batch_id), batch_id)
    assert len(list(tmp_path.glob("table/*/snapshot"))) == 1
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    assert dict(rows(table.read().select("key", "version"))) == {
        key: 10 * max(7 - key, 0) for key in range(20_000)
    }
