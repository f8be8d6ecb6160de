"""Tests that mixing targets and schedules match reference implementations and mixed text matches its documents."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from coursecast.llm.jobs import mix_by_rotating_weights
from coursecast.llm.mixing import SizedCorpus
from tests.llm.support import random_words, table, with_clashing_columns, words
from tests.support import physical_plan, rows

DOCUMENTS = "doc_id bigint, source string, text string"
WEIGHTS = "source string, weight double"


def make_skewed_corpus() -> list[tuple[int, str | None, str]]:
    """Build a corpus with one dominant source and several small sources that reach their caps in turn."""
    rng = random.Random(9)
    sources = (
        ["hot"] * 150 + ["B"] * 20 + ["a"] * 2 + ["é"] * 9 + [""] * 5 + [None] * 19
    )
    return [
        (doc_id, source, " \n".join(random_words(rng, rng.randrange(60))))
        for doc_id, source in enumerate(sources)
    ]


def reference_capped_allocation(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            w for s, w in weights.items() if s not in capped
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s, w in weights.items()
            if s not in capped and scale * w > 3 * sizes[s]
        }
        if not newly_capped:
            return {
                source: scale * weight for source, weight in weights.items()
            } | capped
        capped |= newly_capped


@pytest.mark.usefixtures("as_if_large")
def test_sources_reach_capped_targets_regardless_of_partitioning(spark):
    docs = make_skewed_corpus()
    sizes = Counter()
    sampled_words = Counter()
    for _, source, text in docs:
        sizes[source] += len(words(text))
    targets = reference_capped_allocation(
        sizes, {"": 1, "B": 2, "a": 3, "hot": 1, "é": 2, None: 3}
    )
    assert 2 < sum(targets[source] == 3 * size for source, size in sizes.items()) < 6
    result = mix_by_rotating_weights(table(spark, docs, DOCUMENTS)).taken()
    assert "Python" not in physical_plan(result)
    actual = sorted(result.collect())
    assert [(row.doc_id, row.size) for row in actual] == [
        (doc_id, len(words(text))) for doc_id, _, text in docs
    ]
    for row in actual:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        full_epochs = int(row.target / row.source_size)
        assert full_epochs * row.size <= row.taken <= min(full_epochs + 1, 3) * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)
    assert (
        sorted(
            mix_by_rotating_weights(table(spark, docs[::-1], DOCUMENTS, 5))
            .taken()
            .collect()
        )
        == actual
    )


def test_slots_follow_van_der_corput_order_with_fixed_size_text_blocks(spark):
    corpus = make_skewed_corpus()
    docs = table(spark, corpus, DOCUMENTS)
    weights = table(spark, [("B", 3.0), ("hot", 5.0), (None, 2.0)], WEIGHTS)
    chunks = sorted(
        SizedCorpus.of(docs)
        .mix(weights, total_words=2500, block_words=25)
        .texts(docs)
        .collect()
    )
    slots = defaultdict(list)
    epoch_texts = defaultdict(str)
    for chunk in chunks:
        slots[chunk.slot].append(chunk)
        assert chunk.first_word == len(words(epoch_texts[chunk.doc_id, chunk.epoch]))
        epoch_texts[chunk.doc_id, chunk.epoch] += chunk.text

    block_sources = [None] * 20 + ["B"] * 30 + ["hot"] * 50
    bit_reversed = [int(f"{index:07b}"[::-1], 2) for index in range(128)]
    assert list(slots) == list(range(100))
    assert [{chunk.source for chunk in block} for block in slots.values()] == [
        {block_sources[i]} for i in bit_reversed if i < 100
    ]
    for block in slots.values():
        assert list(
            accumulate((len(words(chunk.text)) for chunk in block), initial=0)
        ) == [c.offset for c in block] + [25]
    assert all(
        corpus[doc_id][2].startswith(text) for (doc_id, _), text in epoch_texts.items()
    )
    assert (
        sum(corpus[doc_id][2] != text for (doc_id, _), text in epoch_texts.items()) <= 3
    )
    first_order, second_order = (
        [d for d, epoch in epoch_texts if corpus[d][1] == "B" and epoch == i]
        for i in (0, 1)
    )
    assert (
        first_order != sorted(first_order)
        and second_order
        and second_order != first_order[: len(second_order)]
    )


def test_handles_edge_case_rows_weights_and_column_collisions(spark):
    input_rows = [
        (1, "a", None),
        (2, "a", " "),
        (None, "a", "x y"),
        (3, "a", "x"),
        (3, "a", "x"),
        (3, "b", "w " * 200_000),
    ]
    input_rows += [(4, "empty", ""), (5, "unweighted", "x"), (6, "nan", "x")]
    weights = [
        ("a", 1.0),
        ("a", None),
        ("b", 0.5),
        ("b", 1.0),
        ("empty", 9.0),
        ("nan", float("nan")),
        ("absent", 1.0),
    ]
    docs = with_clashing_columns(
        table(spark, input_rows, DOCUMENTS), "size", "weight", "slot"
    )
    mix = SizedCorpus.of(docs).mix(
        table(spark, weights, WEIGHTS), total_words=10**9, max_epochs=2
    )
    actual = rows(mix.taken().select("doc_id", "size", "taken"))
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (None, 2, 4),
        (3, 1, 2),
        (3, 200_000, 400_000),
        (4, 0, 0),
        (5, 1, 0),
        (6, 1, 0),
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert sum(len(words(chunk.text)) for chunk in mix.texts(docs).collect()) == 400_006


def test_handles_empty_input(spark):
    docs = table(spark, [], DOCUMENTS)
    mix = mix_by_rotating_weights(docs)
    assert mix.taken().isEmpty() and mix.texts(docs).isEmpty()
