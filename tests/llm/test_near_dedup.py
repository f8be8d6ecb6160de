"""Tests that DartMinHash estimates weighted Jaccard similarity and duplicate clusters match an all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from coursecast.llm.components import connected_components
from coursecast.llm.dart_minhash import WeightedSets
from coursecast.llm.near_dedup import NearDedupConfig, weighted_jaccard
from coursecast.llm.shared_weight import shared_weights
from coursecast.sources.folders import scratch_tables
from tests.llm.support import (
    documents,
    apply_random_edits,
    random_words,
    shingles,
    jaccard_similarity,
    smallest_connected,
    table,
    with_clashing_columns,
)
from tests.support import rows


@pytest.mark.parametrize("scale", [0.01, 1, 5000])
@pytest.mark.parametrize("size", [1, 7, 3000])
def test_signature_collision_rate_approximates_weighted_jaccard(size, scale):
    rng = np.random.default_rng(size)
    elements = rng.integers(2**64, size=size, dtype=np.uint64)
    weights = scale * rng.uniform(0.1, 3, (2, size))
    sig_a, sig_b = WeightedSets(
        np.tile(elements, 2), weights.ravel(), np.arange(3) * size
    ).signatures(4096)
    assert np.isfinite(sig_a).all()
    assert np.mean(sig_a == sig_b) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_signatures_are_independent_of_batching():
    texts = ["one two three four five six", "so so " * 500, None, "two words"]
    batched = WeightedSets.of_shingles(pa.array(texts), 5).signatures(64)
    unbatched = [
        WeightedSets.of_shingles(pa.array([text], pa.string()), 5).signatures(64)[0]
        for text in texts
    ]
    assert np.array_equal(batched, unbatched)


def test_pairwise_weighted_jaccard_is_exact():
    rng = random.Random(1)
    base = random_words(rng, 9000, vocabulary=5)
    texts = [
        " ".join(apply_random_edits(rng, base, n_edits)) for n_edits in (0, 40, 400)
    ] + ["A b", "a B", "b a", "x " * 9, "x " * 30]
    expected = [
        [jaccard_similarity(shingles(left), shingles(right)) for right in texts]
        for left in texts
    ]
    assert np.array_equal(
        weighted_jaccard(WeightedSets.of_shingles(pa.array(texts), 5)), expected
    )


def test_connected_components_on_path_and_star_graphs(spark):
    rng = random.Random(2)
    path_nodes = [*range(100), *rng.sample(range(100, 160), 60)]
    edges = [
        *pairwise(path_nodes),
        *((900, leaf) for leaf in range(500, 1300)),
        (7000, 7000),
    ]
    expected = smallest_connected({node for edge in edges for node in edge}, edges)
    with scratch_tables(spark, "test") as store:
        actual = rows(
            connected_components(table(spark, edges, "a bigint, b bigint"), store)
        )
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def make_near_duplicate_corpus() -> list[tuple[int, str]]:
    """Build groups with similarities above and below 0.8, an edit chain, texts sharing a passage and unrelated texts."""
    rng = random.Random(4)
    texts = [random_words(rng, 60) for _ in range(30)]
    for size in (2, 3, 5, 20, 120):
        base = random_words(rng, 100)
        texts += [
            apply_random_edits(rng, base, rng.choice([0, 1, 1, 2, 2, 3, 3, 4]))
            for _ in range(size)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    passage = random_words(rng, 80)
    texts += [passage + random_words(rng, rng.randrange(5, 30)) for _ in range(60)]
    return list(zip(rng.sample(range(-100, 1000), len(texts)), map(" ".join, texts)))


def assert_matches_brute_force(spark, config: NearDedupConfig) -> None:
    corpus = make_near_duplicate_corpus()
    doc_shingles = {doc_id: shingles(text) for doc_id, text in corpus}
    edges = [
        (a, b)
        for a, b in combinations(doc_shingles, 2)
        if jaccard_similarity(doc_shingles[a], doc_shingles[b]) >= 0.8
    ]
    expected = [
        (doc_id, root, doc_id != root)
        for doc_id, root in smallest_connected(doc_shingles, edges).items()
    ]
    assert 80 < sum(is_duplicate for *_, is_duplicate in expected) < 200
    assert sorted(
        rows(config.classify(documents(spark, corpus)).drop("text"))
    ) == sorted(expected)


def test_clusters_match_brute_force(spark):
    assert_matches_brute_force(spark, NearDedupConfig())


@pytest.mark.usefixtures("as_if_large")
def test_clusters_spanning_multiple_blocks_match_brute_force(spark):
    assert_matches_brute_force(spark, NearDedupConfig(block_documents=4))


def test_shared_weights_are_exact_across_batches(spark):
    corpus = [
        (doc_id, doc_id % 3, text)
        for doc_id, text in [
            *make_near_duplicate_corpus(),
            (2000, "so " * 30),
            (2001, "so " * 9),
        ]
    ]
    other_shingles = {
        root: {
            s
            for _, doc_root, text in corpus
            if doc_root != root
            for s in shingles(text)
        }
        for root in range(3)
    }
    expected = [
        (
            doc_id,
            shingles(text).total(),
            sum(
                weight
                for s, weight in shingles(text).items()
                if s in other_shingles[root]
            ),
        )
        for doc_id, root, text in corpus
    ]
    docs = table(spark, corpus, "doc_id bigint, root bigint, text string").repartition(
        7
    )
    blank_docs = table(
        spark, [(2000, 2, " ")], "doc_id bigint, root bigint, text string"
    )
    with scratch_tables(spark, "test") as store:
        assert sorted(
            rows(shared_weights(docs.union(blank_docs), 5, 0, store))
        ) == sorted(expected)


def test_shared_boilerplate_does_not_trigger_cross_block_comparisons(
    spark, monkeypatch
):
    rng = random.Random(6)
    assignment_counts = []
    original_compare = NearDedupConfig._compare
    boilerplate = random_words(rng, 100)
    corpus = [
        (doc_id, " ".join(boilerplate + [f"own{doc_id}x{i}" for i in range(15)]))
        for doc_id in range(400)
    ]

    def compare_spy(config, texts, assignments, store):
        assignment_counts.append(assignments.count())
        return original_compare(config, texts, assignments, store)

    monkeypatch.setattr(NearDedupConfig, "_compare", compare_spy)
    assert (
        NearDedupConfig(block_documents=16)
        .classify(documents(spark, corpus))
        .filter("is_duplicate")
        .isEmpty()
    )
    assert sum(assignment_counts) <= 2 * len(corpus)


def test_handles_edge_case_rows_and_column_collisions(spark):
    rng = random.Random(5)
    base_words = random_words(rng, 150_000)
    suffix_words = random_words(rng, 75_000)
    cases = [
        ((1, None), 1),
        ((2, None), 2),
        ((3, ""), 3),
        ((4, " \n"), 4),
        ((None, "Two words"), None),
        ((6, "Two words"), 5),
        ((5, "two\nWORDS"), 5),
        ((5, "two\nWORDS"), 5),
        ((6, "a second text"), 5),
        ((7, "a second text"), 5),
        ((8, " ".join(base_words)), 8),
        ((9, " ".join(apply_random_edits(rng, base_words, 100))), 8),
        ((10, " ".join(base_words[:75_000] + suffix_words)), 10),
    ]
    docs = documents(spark, [doc for doc, _ in cases])
    result = NearDedupConfig().classify(with_clashing_columns(docs, "root", "class_id"))
    expected = [(doc_id, "given", root, doc_id != root) for (doc_id, _), root in cases]
    actual = rows(result.select("doc_id", "root", "class_id", "is_duplicate"))
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_handles_empty_input(spark):
    assert NearDedupConfig().classify(documents(spark, [])).isEmpty()
