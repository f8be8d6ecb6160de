"""Tests for the quadratic discriminant (QDA) classifier, checked against the textbook formula and held-out labels."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from coursecast.llm import jobs
from coursecast.llm.quality_classifier import QualityModel, document_statistics
from tests.llm.support import documents, random_words, table, with_clashing_columns
from tests.support import column, rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_overlapping_classes() -> tuple[list[str], np.ndarray]:
    """Generate labelled texts in two overlapping classes, where junk tends to have more symbols and fewer distinct words."""
    rng = random.Random(7)
    labels = np.arange(120) % 3 > 0
    texts = [
        random_words(rng, rng.randrange(20, 90), 40 + 10 * is_good)
        + ["#"] * rng.randrange(6 - is_good)
        for is_good in labels
    ]
    return list(map(" ".join, texts)), labels.astype(int)


def test_scores_match_regularized_qda_formula(spark):
    texts, labels = make_overlapping_classes()
    features = document_statistics(pa.array(texts))
    class_means = np.array([features[labels == label].mean(axis=0) for label in (0, 1)])
    within_class_cov = np.cov((features - class_means[labels]).T, bias=True)

    def log_joint(class_features: np.ndarray) -> np.ndarray:
        pooled = 0.7 * np.cov(class_features.T, bias=True) + 0.3 * within_class_cov
        covariance = 0.8 * pooled + np.diag(0.2 * np.diag(pooled) + 1e-4)
        centered = features - class_features.mean(axis=0)
        squared_distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        return (
            np.log(len(class_features) + 1)
            - (np.linalg.slogdet(covariance)[1] + squared_distances) / 2
        )

    expected = 1 / (
        1 + np.exp(log_joint(features[labels == 0]) - log_joint(features[labels == 1]))
    )
    assert np.mean((expected > 0.05) & (expected < 0.95)) > 0.5
    docs = documents(spark, enumerate(texts))
    ignored_labels = [(0, labels[0]), (None, 1), (1, None), (2, 7), (999, 0)]
    model = QualityModel.fit(
        docs,
        table(spark, [*enumerate(labels), *ignored_labels], LABELS_SCHEMA),
        pooling=0.3,
        shrinkage=0.2,
    )
    scored = model.score(docs).toPandas().sort_values("doc_id")
    assert scored.score.to_numpy() == pytest.approx(expected, abs=1e-8)
    assert scored.predicted.tolist() == (expected >= 0.3).tolist()


def test_per_class_recall_on_held_out_documents(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    held_out = (
        jobs.classify_quality(spark, medium_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    texts, labels = make_overlapping_classes()
    original = table(spark, enumerate(labels), LABELS_SCHEMA)
    flipped = original.withColumn(
        "quality", original.quality.bitwiseXOR(jobs.is_held_out().cast("int"))
    )
    means = []
    for name, variant in {"given": original, "flipped": flipped}.items():
        variant.write.parquet(str(tmp_path / name / "labels.parquet"))
        means.append(
            jobs.fit_quality_model(
                documents(spark, enumerate(texts)), str(tmp_path / name)
            ).junk.mean
        )
    assert means[0] == pytest.approx(means[1], abs=1e-12)


def test_label_sampling_applies_only_above_limit_and_is_order_independent(spark):
    docs = documents(spark, [(n, "some text") for n in range(1000)])
    labels = [(n, 1) for n in range(1000)]

    def count_examples(label_rows: list[tuple[int, int]], max_labels: int) -> int:
        """Return the training example count. With a single class, the prior odds equal that count plus one."""
        model = QualityModel.fit(
            docs, table(spark, label_rows, LABELS_SCHEMA), max_labels=max_labels
        )
        return round(np.exp(model.prior_log_odds)) - 1

    assert count_examples(labels, 1000) == 1000
    assert (
        160 < count_examples(labels, 200) == count_examples(2 * labels[::-1], 200) < 240
    )


def test_handles_edge_case_rows_and_column_collisions(spark):
    input_rows = [
        (1, None),
        (2, ""),
        (3, "$$$ " * 300_000),
        (4, "A word."),
        (4, "A word."),
        (None, "A word."),
    ]
    docs = with_clashing_columns(documents(spark, input_rows), "quality", "x", "Score")
    scored = QualityModel.fit(
        docs, table(spark, [(1, 0), (3, 0), (4, 1)], LABELS_SCHEMA)
    ).score(docs)
    assert scored.columns[-4:] == ["quality", "x", "score", "predicted"]
    actual = scored.collect()
    scores = {row.text: row.score for row in actual}
    assert len(actual) == len(input_rows)
    assert 0 <= scores[None] == scores[""] < 0.3 < scores["A word."] <= 1


@pytest.mark.parametrize(("labels", "prior"), [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, prior):
    docs = documents(spark, [(1, "one"), (2, "$$$")])
    model = QualityModel.fit(docs, table(spark, labels, LABELS_SCHEMA))
    assert column(model.score(docs), "score") == pytest.approx([prior, prior])


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert (
        rows(QualityModel.fit(docs, table(spark, [(1, 1)], LABELS_SCHEMA)).score(docs))
        == []
    )
