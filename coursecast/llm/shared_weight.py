"""How much of a document's shingle weight occurs in any other class, which bounds its overlap with all of those.

A shingle that several classes hold within one batch is settled there, so boilerplate never piles up in one task. The
rest meet in shards of their hashes. They travel as lists, since a row for each would be larger than its content.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursecast.llm.dart_minhash import WeightedSets
from coursecast.llm.words import text_slices
from coursecast.session import shuffle_partitions
from coursecast.sources.folders import Store

_SHINGLES_PER_SHARD = 1 << 20
_LISTS = ("shingles", "roots", "holders", "weights")
_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "total", "shared", "shard"), pa.int64())
    | dict.fromkeys(_LISTS, pa.list_(pa.int64()))
)
_TYPES = ", ".join(
    f"{name} {'array<bigint>' if name in _LISTS else 'bigint'}"
    for name in _SCHEMA.names
)


def shared_weights(
    texts: DataFrame, shingle_words: int, most_shingles: float, store: Store
) -> DataFrame:
    """Per ``doc_id``, the ``total`` weight of its ``text``, and the part that is ``shared`` with any other ``root``.

    An id with several texts gets the least total and the sum of the shared parts, which bound each of them.
    """
    shards = max(
        shuffle_partitions(texts.sparkSession),
        math.ceil(most_shingles / _SHINGLES_PER_SHARD),
    )

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            whole[rows] for whole in batches for rows in text_slices(whole["text"])
        ):
            yield from _settle_and_deal(
                batch, WeightedSets.of_shingles(batch["text"], shingle_words), shards
            )

    dealt = store(texts.select("doc_id", "root", "text").mapInArrow(deal, _TYPES))
    unsettled = (
        dealt.filter("shard IS NOT NULL").select("shard", *_LISTS).groupBy("shard")
    )
    across = unsettled.applyInArrow(_settle_shard, "doc_id bigint, shared bigint")
    within = dealt.filter("total > 0").select("doc_id", "total", "shared")
    parts = within.unionByName(across, allowMissingColumns=True)
    return store(
        parts.groupBy("doc_id").agg(
            F.min("total").alias("total"), F.sum("shared").alias("shared")
        )
    )


def _ends(shingles: np.ndarray, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, the positions of those with its shingle that have the lowest and the highest root."""
    order = np.lexsort((roots, shingles))
    _, group, sizes = np.unique(shingles, return_inverse=True, return_counts=True)
    stops = np.cumsum(sizes)
    return order[stops - sizes][group], order[stops - 1][group]


def _settle_and_deal(
    batch: pa.RecordBatch, sets: WeightedSets, shards: int
) -> Iterator[pa.RecordBatch]:
    """A row per text with the weight that it shares within the batch, and a row per shard with the other shingles."""
    owners = sets.owners
    shingles = sets.elements.view(np.int64)
    weights = sets.weights
    holders, roots = (batch[column].to_numpy()[owners] for column in ("doc_id", "root"))
    lowest, highest = _ends(shingles, roots)
    is_shared = roots[lowest] != roots[highest]
    shared = np.bincount(owners, weights * is_shared, len(sets))
    yield _padded(
        doc_id=batch["doc_id"],
        total=sets.total_weights.astype(np.int64),
        shared=shared.astype(np.int64),
    )

    # Two holders of a settled shingle go on without weight, to show other batches that it is shared.
    is_sent = ~is_shared
    is_sent[lowest] = is_sent[highest] = True
    sent = np.flatnonzero(is_sent)
    sent = sent[np.argsort(shingles[sent] % shards)]
    numbers, starts = np.unique(shingles[sent] % shards, return_index=True)
    offsets = np.append(starts, len(sent))
    columns = zip(_LISTS, (shingles, roots, holders, weights * ~is_shared))
    yield _padded(
        shard=numbers,
        **{
            name: pa.ListArray.from_arrays(offsets, values[sent])
            for name, values in columns
        },
    )


def _padded(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    rows = len(next(iter(columns.values())))
    return pa.record_batch(
        {f.name: columns.get(f.name, pa.nulls(rows, f.type)) for f in _SCHEMA},
        schema=_SCHEMA,
    )


def _settle_shard(shard: pa.Table) -> pa.Table:
    shingles, roots, holders, weights = (
        pc.list_flatten(shard[name]).to_numpy() for name in _LISTS
    )
    lowest, highest = _ends(shingles, roots)
    counted = (roots[lowest] != roots[highest]) & (weights > 0)
    ids, places = np.unique(holders[counted], return_inverse=True)
    return pa.table(
        {
            "doc_id": ids,
            "shared": np.bincount(places, weights[counted]).astype(np.int64),
        }
    )
