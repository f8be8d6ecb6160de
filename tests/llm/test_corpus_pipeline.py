"""End-to-end pipeline tests on a synthetic corpus seeded with documents for each stage to remove."""

from __future__ import annotations

import random
import shutil

import pytest

import corpus_pipeline
from coursecast.sources.folders import current, published
from tests.llm.support import random_words, table, with_clashing_columns, words

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
JUNK = set(range(60, 80))
COPY = 80
REFLOWED = 81
LEAK = 82
WITH_FOOTER = 83


def wrap_words(tokens: list[str], words_per_line: int = 40) -> str:
    return "\n".join(
        " ".join(tokens[i : i + words_per_line])
        for i in range(0, len(tokens), words_per_line)
    )


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    rng = random.Random(10)
    item = random_words(rng, 30)
    texts = [
        wrap_words(random_words(rng, rng.randrange(160, 400)), rng.randrange(25, 70))
        for _ in range(60)
    ]
    texts[1] = wrap_words(random_words(rng, 240))
    texts += ["$$$ ".join(random_words(rng, rng.randrange(100, 300))) for _ in JUNK]
    texts += [
        texts[0],
        wrap_words(words(texts[1])[:-1], 60),
        wrap_words(random_words(rng, 100) + item + random_words(rng, 100)),
    ]
    texts += [wrap_words(random_words(rng, 200)) + "\n" + texts[2].split("\n")[0]]
    tables = {
        "documents": (
            [
                (n, text, "en", f"source{n % 4}", len(text))
                for n, text in enumerate(texts)
            ],
            DOCUMENTS_SCHEMA,
        ),
        "labels": (
            [(n, int(n not in JUNK)) for n in range(75)],
            "doc_id bigint, quality int",
        ),
        "benchmark": ([(1, " ".join(item))], "item_id bigint, text string"),
    }
    for name, (data, schema) in tables.items():
        table(spark, data, schema).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def stop(*_):
    raise InterruptedError


def test_stages_remove_expected_docs_and_resume_skips_completed_stages(
    spark, planted_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [*corpus_pipeline.STAGES[:2], ("near_dedup", stop)],
        )
        corpus_pipeline.run(spark, planted_dir, str(tmp_path))
    assert not any(published(spark, str(tmp_path)))
    completed_stages = [(name, stop) for name, _ in corpus_pipeline.STAGES[:2]]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", completed_stages + corpus_pipeline.STAGES[2:]
    )
    mix = corpus_pipeline.run(spark, planted_dir, str(tmp_path)).collect()
    assert len(list(published(spark, str(tmp_path)))) == 1

    remaining_ids = set(range(WITH_FOOTER + 1))
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [JUNK, {COPY}, {REFLOWED}, {LEAK}]
    ):
        stage_output = spark.read.parquet(f"{current(spark, str(tmp_path))}/{name}")
        assert stage_output.dtypes == table(spark, [], DOCUMENTS_SCHEMA).dtypes
        remaining_ids -= removed_ids
        docs_by_id = {row.doc_id: row for row in stage_output.collect()}
        assert docs_by_id.keys() == remaining_ids
        assert all(row.n_chars == len(row.text) for row in docs_by_id.values())
    assert len(words(docs_by_id[WITH_FOOTER].text)) == 200
    assert all(chunk.text in docs_by_id[chunk.doc_id].text for chunk in mix)
    total_words = sum(len(words(row.text)) for row in docs_by_id.values())
    assert sum(chunk.words for chunk in mix if chunk.source == "source2") == round(
        total_words * 3 / 7
    )


@pytest.mark.parametrize("changed", corpus_pipeline.INPUT_TABLES)
def test_input_change_invalidates_stage_checkpoints(
    spark, planted_dir, tmp_path, monkeypatch, changed
):
    input_dir = str(shutil.copytree(planted_dir, tmp_path / "tables"))
    output_dir = str(tmp_path / "output")
    path = f"{input_dir}/{changed}.parquet"
    copy_stage = ("copy", lambda *_: spark.read.parquet(path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [copy_stage, ("last", stop)])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, input_dir, output_dir)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [copy_stage, ("last", lambda _, docs, __: docs)]
    )
    original = spark.read.parquet(f"{planted_dir}/{changed}.parquet")
    # The first change follows an interrupted run, and the second follows a completed run.
    for n_copies in (2, 3):
        original.write.parquet(path, mode="append")
        assert (
            corpus_pipeline.run(spark, input_dir, output_dir).count()
            == n_copies * original.count()
        )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, planted_dir, name, stage):
    long_text = " ".join(f"w{i}" for i in range(50_000))
    input_rows = [
        (None,) * 5,
        (1001, None, None, None, None),
        (1002, "", "", "", 0),
        (1003, long_text, "en", None, 1),
    ]
    input_rows += [(1004, "Said twice.", "en", "a", 11)] * 2
    result = stage(
        spark,
        with_clashing_columns(
            table(spark, input_rows, DOCUMENTS_SCHEMA), "predicted", "n_lines"
        ),
        planted_dir,
    )
    if name == "source_mixing":
        assert {row.doc_id for row in result.collect()} == {1003, 1004}
    else:
        assert sorted(map(tuple, result.collect()), key=str) == sorted(
            input_rows, key=str
        )
    assert stage(spark, table(spark, [], DOCUMENTS_SCHEMA), planted_dir).isEmpty()
