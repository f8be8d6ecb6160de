"""Cluster near-duplicate documents using DartMinHash LSH, with exact verification of every edge.

1. Exact duplicates are mapped to the document with the smallest id.
2. Documents that match on a signature band share an LSH *bucket*. Overlapping buckets form a *candidate group*.
3. Exact similarities are computed within *tiles* of bounded size. A tile emits at most one edge per document.

Most candidate groups fit in one tile. A larger group is first split into overlapping tiles, which merges the bulk of its
near duplicates into one cluster in linear time. Only the *outliers* (``is_stray``) outside a bucket's largest cluster are
then compared with the rest of that bucket, block by block. Before that, an upper bound on overlap prunes, also in linear
time, documents that share boilerplate but have too much unique text to reach the threshold. No connection between
candidates is lost, and candidate pairs are never materialized.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursecast.llm.arrays import enumerate_lists, mix, hash_combine, sum_lists
from coursecast.llm.components import connected_components
from coursecast.llm.dart_minhash import WeightedSets
from coursecast.llm.shared_weight import shared_weights
from coursecast.llm.tables import fetch_documents, to_struct, enrich_with_lookup
from coursecast.llm.words import text_slices, sanitize_utf8
from coursecast.operators.joins import Lookup, no_hot_keys
from coursecast.session import get_shuffle_partitions, shuffle_cleanup
from coursecast.sources.folders import Store, scratch_tables

_DIGEST_COLUMNS = ["digest", "second_digest"]
_SIGNATURE_SCHEMA = "doc_id bigint, digest bigint, second_digest bigint, load double, buckets array<bigint>"
# When sizing blocks, a document with more shingles than this counts as multiple documents.
_SHINGLES_PER_LOAD_UNIT = 2_000
_COLUMN_BATCH_SIZE = 4_096
_SIZES_PER_DOUBLING = 16
_ROUNDING_TOLERANCE = 1e-3


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and LSH settings for near-duplicate detection.

    Attributes:
        threshold: Minimum weighted Jaccard similarity for two documents to match.
        shingle_words: Lowercased words per shingle. Shingles are weighted by occurrence count.
        bands: Number of LSH bands. A pair with similarity s is missed with probability ``(1 - s ** band_rows) ** bands``:
            by default 6 in 100,000 at 0.8, and 3 in 100 billion at 0.9.
        block_documents: Documents per block; a tile holds one or two blocks.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    block_documents: int = 128

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add ``class_id``, the smallest ``doc_id`` in each connected component, and flag the rest as ``is_duplicate``.

        Existing columns with those names are overwritten; all others are preserved. Texts are never truncated. A text
        that is null or has no words forms a singleton cluster. Rows with a null id are excluded from matching and get
        a null ``class_id``. Rows that share an id are treated as one document, which can match on any of its texts.
        Empty input returns an empty DataFrame.
        """
        result = to_struct(
            class_id=F.coalesce("root", "doc_id"),
            is_duplicate=F.col("root").isNotNull(),
        )
        return enrich_with_lookup(
            docs,
            self._duplicates(docs),
            {"doc_id": F.col("doc_id").cast("long")},
            result,
        )

    def _duplicates(self, docs: DataFrame) -> Lookup:
        spark = docs.sparkSession
        texts = (
            docs.select(F.col("doc_id").cast("long"), "text")
            .dropna()
            .select("doc_id", sanitize_utf8())
        )
        with shuffle_cleanup(spark), scratch_tables(spark, "near-dedup") as store:
            signatures = _with_canonical_id(
                store(texts.mapInArrow(self._sign, _SIGNATURE_SCHEMA)), store
            )
            bucket_members = store(
                _find_candidate_buckets(signatures.filter("doc_id = original"), store)
            )
            edges = self._verified_links(texts, bucket_members, store).union(
                signatures.select("doc_id", "original")
            )
            return Lookup.of(connected_components(edges, store))

    def _sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_hashes = self.bands * self.band_rows
        for batch in (
            input_batch[rows]
            for input_batch in batches
            for rows in text_slices(input_batch["text"], 8 * num_hashes)
        ):
            shingle_sets = WeightedSets.of_shingles(batch["text"], self.shingle_words)
            positional_hashes = hash_combine(
                shingle_sets.signatures(num_hashes).view(np.uint64),
                np.arange(num_hashes),
            )
            buckets = (
                positional_hashes.reshape(-1, self.band_rows).sum(axis=1).view(np.int64)
            )
            weighted_hashes = hash_combine(shingle_sets.elements, shingle_sets.weights)
            signature_columns = {
                "doc_id": batch["doc_id"],
                "digest": sum_lists(weighted_hashes, shingle_sets.offsets).view(
                    np.int64
                ),
                "second_digest": sum_lists(
                    mix(weighted_hashes), shingle_sets.offsets
                ).view(np.int64),
                "load": np.maximum(
                    shingle_sets.total_weights / _SHINGLES_PER_LOAD_UNIT, 1
                ),
                "buckets": pa.ListArray.from_arrays(
                    np.arange(len(shingle_sets) + 1) * self.bands, buckets
                ),
            }
            yield pa.record_batch(signature_columns).filter(
                shingle_sets.total_weights > 0
            )

    def _verified_links(
        self, texts: DataFrame, bucket_members: DataFrame, store: Store
    ) -> DataFrame:
        """Return edges that connect, possibly transitively, all documents that share a bucket and meet the threshold."""
        candidates = bucket_members.groupBy("doc_id").agg(F.max("load").alias("load"))
        components = connected_components(
            bucket_members.select("doc_id", "leader"), store
        )
        doc_groups = candidates.join(components, "doc_id", "left").withColumn(
            "home", F.coalesce("root", "doc_id")
        )
        sized_groups = self._with_blocks(store(doc_groups), store)
        # Hash-partition multi-block groups twice, with different seeds, so the clusters found in their blocks overlap.
        tile_ids = F.expr(
            f"explode(array_distinct(array({_block_id(0)}, if(blocks > 1, {_block_id(1)}, {_block_id(0)}))))"
        )
        edges = self._compare(
            texts, sized_groups.select("doc_id", tile_ids.alias("tile")), store
        )

        large_group_docs = Lookup.of_stored(
            store(sized_groups.filter("blocks > 1").select("doc_id"))
        )
        if large_group_docs.is_empty:
            return edges
        clusters = connected_components(
            large_group_docs.join(edges, ["doc_id"], "left_semi", no_hot_keys), store
        )
        unresolved = _find_unresolved_buckets(
            large_group_docs.join(bucket_members, ["doc_id"], "left_semi", no_hot_keys),
            clusters,
            store,
        )
        if not unresolved.isEmpty():
            unresolved = self._within_reach(texts, unresolved, store)
        if unresolved.isEmpty():
            return edges
        return edges.union(
            self._compare(texts, self._seats_with_strays(unresolved, store), store)
        )

    def _within_reach(
        self, texts: DataFrame, unresolved: DataFrame, store: Store
    ) -> DataFrame:
        """Keep the members of each bucket that could meet the threshold with a member of another cluster.

        Texts with total weights a and b require an overlap of ``(a + b) * threshold / (1 + threshold)``. A text's overlap
        is bounded by the weight it shares with all other clusters combined. ``need`` is its part of the required overlap
        and ``room`` is its remaining slack, so each text's ``need`` must not exceed the other's ``room``. Each bucket is
        aggregated to the minimum ``need`` and maximum ``room`` per size bin, regardless of its member count.
        """
        documents = store(
            unresolved.groupBy("doc_id", "root").agg(F.max("load").alias("load"))
        )
        max_shingles = (
            _SHINGLES_PER_LOAD_UNIT * documents.agg(F.sum("load")).collect()[0][0]
        )
        candidate_texts = fetch_documents(texts, Lookup.of_stored(documents))
        required_overlap = F.col("total") * (self.threshold / (1 + self.threshold))
        bounds = shared_weights(
            candidate_texts, self.shingle_words, max_shingles, store
        ).select(
            "doc_id",
            F.floor(F.log2("total") * _SIZES_PER_DOUBLING).alias("size"),
            required_overlap.alias("need"),
            (F.col("shared") - required_overlap + _ROUNDING_TOLERANCE).alias("room"),
        )
        members_with_bounds = store(
            unresolved.join(bounds.filter("room >= 0"), "doc_id")
        )
        bin_stats = to_struct(
            need=F.min("need"),
            room=F.max("room"),
            low=F.min("root"),
            high=F.max("root"),
        )
        stats_by_size = members_with_bounds.groupBy("bucket", "is_stray", "size").agg(
            bin_stats.alias("offer")
        )
        bucket_stats = stats_by_size.groupBy("bucket").agg(
            F.expr("collect_list(struct(is_stray, offer.*)) AS offers")
        )
        has_candidate = """exists(offers, other -> (is_stray OR other.is_stray)
            AND (other.low != root OR other.high != root) AND other.need <= room AND need <= other.room)"""
        members_with_stats = Lookup.of_stored(store(bucket_stats)).join(
            members_with_bounds, ["bucket"]
        )
        return store(
            members_with_stats.filter(has_candidate).select(unresolved.columns)
        )

    def _with_blocks(self, doc_groups: DataFrame, store: Store) -> DataFrame:
        """Add the number of ``blocks`` needed for each document group (keyed by ``home``)."""
        block_counts = doc_groups.groupBy("home").agg(
            F.ceil(F.sum("load") / self.block_documents).alias("blocks")
        )
        return (
            Lookup.of_stored(store(block_counts.filter("blocks > 1")))
            .join(doc_groups, ["home"], "left")
            .fillna({"blocks": 1})
        )

    def _seats_with_strays(self, unresolved: DataFrame, store: Store) -> DataFrame:
        """Assign documents to two-block tiles so that each outlier is compared with every other member of its bucket.

        A document is paired only with blocks that contain one of its candidates. Documents adjacent to the same large
        cluster tend to share buckets, so they are co-located in the same blocks.
        """
        group_key = F.xxhash64(F.max("main"), F.max("is_stray")).alias("home")
        doc_groups = store(
            unresolved.groupBy("doc_id").agg(group_key, F.max("load").alias("load"))
        )
        block_assignments = self._with_blocks(doc_groups, store).selectExpr(
            "doc_id", f"{_block_id(0)} AS block"
        )
        members_with_blocks = store(unresolved.join(block_assignments, "doc_id"))
        bucket_blocks = members_with_blocks.groupBy(
            "bucket", F.col("block").alias("partner")
        ).agg(F.max("is_stray").alias("has_stray"))
        # Outliers join to every block in their bucket; other members join only to blocks that contain an outlier.
        outlier_flag_expr = (
            "explode(if(has_stray, array(true, false), array(true))) AS is_stray"
        )
        target_blocks = bucket_blocks.selectExpr("bucket", "partner", outlier_flag_expr)
        doc_block_pairs = Lookup.of_stored(store(target_blocks)).join(
            members_with_blocks, ["bucket", "is_stray"]
        )
        tile_expr = _tile_id("least(block, partner)", "greatest(block, partner)")
        return doc_block_pairs.selectExpr("doc_id", f"{tile_expr} AS tile").distinct()

    def _compare(
        self, texts: DataFrame, tile_assignments: DataFrame, store: Store
    ) -> DataFrame:
        """Shuffle texts to their tiles and emit an edge from each document to the smallest id in its per-tile cluster."""

        def find_edges(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id")
            shingle_sets = WeightedSets.of_shingles(
                tile["text"].combine_chunks(), self.shingle_words
            )
            roots = _find_component_roots(
                weighted_jaccard(shingle_sets) >= self.threshold
            )
            return pa.table(
                {"doc_id": tile["doc_id"], "first": tile["doc_id"].take(roots)}
            )

        tile_texts = fetch_documents(texts, Lookup.of_stored(store(tile_assignments)))
        num_partitions = get_shuffle_partitions(texts.sparkSession)
        partitioned = tile_texts.withColumn(
            "task", F.pmod("tile", F.lit(num_partitions)).cast("int")
        ).repartitionById(num_partitions, "task")
        tiles = partitioned.distinct().groupBy("task", "tile")
        return store(
            tiles.applyInArrow(find_edges, "doc_id bigint, first bigint").filter(
                "doc_id > first"
            )
        )


def _block_id(seed: int) -> str:
    """Build the SQL for a block id. A group's blocks get consecutive ids so that they land in different partitions."""
    return f"xxhash64(home) DIV 2 + {seed} * blocks + pmod(xxhash64(doc_id, {seed}), blocks)"


def _tile_id(left_block: str, right_block: str) -> str:
    """Build the SQL for a tile id. Consecutive right blocks get consecutive ids; the left stride is a large prime."""
    return f"pmod({left_block}, {1 << 30}) * 2654435761 + {right_block}"


def _with_canonical_id(signatures: DataFrame, store: Store) -> DataFrame:
    """Add ``original``, the smallest ``doc_id`` among documents with identical shingles."""
    id_ranges = signatures.groupBy(_DIGEST_COLUMNS).agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    duplicate_digests = Lookup.of_stored(
        store(id_ranges.filter("original < last").drop("last"))
    )
    return duplicate_digests.join(signatures, _DIGEST_COLUMNS, "left").withColumn(
        "original", F.coalesce("original", "doc_id")
    )


def _find_candidate_buckets(signatures: DataFrame, store: Store) -> DataFrame:
    """Return the members of buckets with multiple documents, with each bucket's smallest id as ``leader``."""
    bucket_members = signatures.select(
        "doc_id", "load", F.explode("buckets").alias("bucket")
    )
    id_ranges = bucket_members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    return Lookup.of_stored(store(id_ranges.filter("leader < last").drop("last"))).join(
        bucket_members, ["bucket"]
    )


def _find_unresolved_buckets(
    bucket_members: DataFrame, clusters: DataFrame, store: Store
) -> DataFrame:
    """Return the members of buckets that still span multiple clusters. ``is_stray`` flags those outside the largest."""
    labeled_members = bucket_members.join(clusters, "doc_id", "left").withColumn(
        "root", F.coalesce("root", "doc_id")
    )
    cluster_sizes = Lookup.of_stored(store(clusters.groupBy("root").count()))
    members_with_sizes = store(
        cluster_sizes.join(labeled_members, ["root"], "left").fillna({"count": 0})
    )
    bucket_stats = members_with_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "root")).alias("main"),
        (F.min("root") < F.max("root")).alias("is_contested"),
    )
    unresolved = Lookup.of_stored(
        store(bucket_stats.filter("is_contested").drop("is_contested"))
    ).join(members_with_sizes, ["bucket"])
    return store(
        unresolved.selectExpr(
            "bucket", "doc_id", "load", "root", "main", "root != main.root AS is_stray"
        )
    )


def weighted_jaccard(sets: WeightedSets) -> np.ndarray:
    """Compute exact pairwise weighted Jaccard similarity for a small batch of integer-weighted sets. Empty sets score 0."""
    # Expand an element of weight w into w binary features, so the overlap of two sets is their shared feature count.
    element_indices, occurrence_indices = enumerate_lists(sets.weights)
    _, feature_ids, doc_freqs = np.unique(
        hash_combine(sets.elements[element_indices], occurrence_indices),
        return_inverse=True,
        return_counts=True,
    )
    shared_indices = np.flatnonzero(doc_freqs[feature_ids] > 1)
    rows = sets.owners[element_indices[shared_indices]]
    columns = np.cumsum(doc_freqs > 1)[feature_ids[shared_indices]] - 1
    num_columns = int(np.count_nonzero(doc_freqs > 1))
    overlaps = np.zeros((len(sets), len(sets)))
    for start in range(0, num_columns, _COLUMN_BATCH_SIZE):
        batch_indices = np.flatnonzero(
            (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        )
        incidence_matrix = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, num_columns - start)), np.float32
        )
        incidence_matrix[rows[batch_indices], columns[batch_indices] - start] = 1
        overlaps += incidence_matrix @ incidence_matrix.T
    totals = sets.total_weights
    np.fill_diagonal(overlaps, totals)
    return overlaps / np.maximum(totals[:, None] + totals - overlaps, 1)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given a small symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    while True:
        new_roots = np.minimum(
            roots, np.where(adjacency, roots, len(adjacency)).min(axis=1)
        )
        if np.array_equal(new_roots, roots):
            return roots
        roots = new_roots[new_roots]
