"""Generate candidate edges between documents with similar signatures using recursive bucketing.

Spark splits each bucket until it fits in a single task, which then continues splitting it in memory.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    run_offsets,
    find_component_roots,
)
from dealcast.llm.batches import from_matrix, to_lists, to_matrix, rebatch_by_group
from dealcast.llm.components import EDGE_SCHEMA, build_star_edges
from dealcast.llm.minhash import SIGNATURE_TYPE
from dealcast.llm.tiles import TILE_KEYS, assign_tiles
from dealcast.operators.joins import lookup_join
from dealcast.sources.scratch import Store

# Approximate number of unsettled bucket members per task. A task also takes as many settled members.
BLOCK_MEMBERS = 4096


class BucketingStrategy(Protocol):
    """A locality-sensitive hashing scheme: similar signatures are likely to share a bucket."""

    # Maximum number of bucketing levels, and the bucket size up to which brute-force comparison is used.
    max_depth: int
    leaf_size: int

    def roots(self, signatures: np.ndarray) -> np.ndarray:
        """Return the initial buckets as one row of 64-bit keys per signature."""

    def children(
        self, buckets: np.ndarray, signatures: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split oversized buckets, returning the flattened child bucket keys and each member's offset into them."""


def find_candidate_edges(
    signatures_df: DataFrame,
    bucketing: BucketingStrategy,
    agreements: int,
    store: Store,
) -> DataFrame:
    """Return edges connecting all members of a bucket whose signatures match in at least ``agreements`` positions.

    Each oversized bucket samples a pivot. Members similar to the pivot are linked to it directly and marked as
    settled, meaning they need no further comparison with each other. Only unsettled members count towards the size
    limit, so a large cluster of near-duplicates, which splitting would never separate, is resolved in one step.
    """
    sketches_df = signatures_df.mapInArrow(
        partial(_assign_initial_buckets, bucketing),
        "doc_id long, sketch binary, buckets array<long>",
    )
    sketches_df = store(sketches_df)
    assignments_df = sketches_df.withColumn("settled", F.lit(False))
    leaf_dfs, pivot_edge_dfs = [], []
    for depth in range(1, bucketing.max_depth + 1):
        members_df = assignments_df.select(
            F.explode("buckets").alias("group"), "doc_id", "settled"
        )
        buckets_df = members_df.groupBy("group").agg(
            F.count("*").alias("size"),
            F.count_if(~F.col("settled")).alias("unsettled"),
            F.min_by("doc_id", F.xxhash64("doc_id", "group")).alias("pivot"),
        )
        buckets_df = store(
            buckets_df.filter((F.col("size") > 1) & (F.col("unsettled") > 0))
        )
        members_df = store(
            lookup_join(members_df, buckets_df, "group", "inner", "size")
        ).withColumn("depth", F.lit(depth))
        is_oversized = F.col("unsettled") > BLOCK_MEMBERS
        if depth == bucketing.max_depth or buckets_df.filter(is_oversized).isEmpty():
            leaf_dfs.append(members_df)
            break
        leaf_dfs.append(members_df.filter(~is_oversized))
        pivots_df = buckets_df.filter(is_oversized).join(
            sketches_df.select("doc_id", "sketch").toDF("pivot", "pivot_sketch"),
            "pivot",
        )
        oversized_df = lookup_join(
            members_df.filter(is_oversized).select("doc_id", "group"),
            store(pivots_df),
            "group",
            "inner",
            "size",
        )
        oversized_df = oversized_df.join(
            sketches_df.select("doc_id", "sketch"), "doc_id"
        )
        split_fn = partial(_split_buckets, bucketing, agreements)
        assignments_df = store(
            oversized_df.mapInArrow(
                split_fn,
                "doc_id long, pivot long, settled boolean, buckets array<long>",
            )
        )
        settled_df = assignments_df.filter(
            F.col("settled") & (F.col("doc_id") != F.col("pivot"))
        )
        pivot_edge_dfs.append(
            settled_df.select(F.greatest("doc_id", "pivot"), F.least("doc_id", "pivot"))
        )
    leaf_edges_df = _find_leaf_edges(
        reduce(DataFrame.union, leaf_dfs), sketches_df, bucketing, agreements
    )
    return reduce(DataFrame.union, pivot_edge_dfs, leaf_edges_df)


def _assign_initial_buckets(
    bucketing: BucketingStrategy, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each document's initial buckets and its sketch (the low byte of each MinHash value).

    Equal values have equal low bytes, so comparing and splitting on sketches misses no pair that signatures would find.
    """
    for batch in batches:
        signatures = to_matrix(batch["signature"], SIGNATURE_TYPE)
        root_keys = bucketing.roots(signatures)
        buckets = to_lists(
            root_keys.ravel().view(np.int64),
            np.arange(len(root_keys) + 1) * root_keys.shape[1],
        )
        sketches = from_matrix(signatures.astype(np.uint8))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "sketch": sketches, "buckets": buckets}
        )


def _split_buckets(
    bucketing: BucketingStrategy, agreements: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sketches = to_matrix(batch["sketch"], "u1")
        matches_pivot = (sketches == to_matrix(batch["pivot_sketch"], "u1")).sum(
            axis=1
        ) >= agreements
        child_keys, offsets = bucketing.children(
            batch["group"].to_numpy().view(np.uint64), sketches
        )
        id_columns = {"doc_id": batch["doc_id"], "pivot": batch["pivot"]}
        yield pa.record_batch(
            id_columns
            | {
                "settled": matches_pivot,
                "buckets": to_lists(child_keys.view(np.int64), offsets),
            }
        )


def _find_leaf_edges(
    leaves_df: DataFrame,
    sketches_df: DataFrame,
    bucketing: BucketingStrategy,
    agreements: int,
) -> DataFrame:
    """Process leaf buckets within tasks, emitting a spanning forest of the matches instead of all matching pairs."""
    block_counts = {
        "unsettled_blocks": F.ceil(F.col("unsettled") / BLOCK_MEMBERS),
        "settled_blocks": F.ceil((F.col("size") - F.col("unsettled")) / BLOCK_MEMBERS),
    }
    tiles_df = assign_tiles(
        leaves_df.withColumns(block_counts).join(sketches_df, "doc_id"),
        "depth",
        "sketch",
    )
    return tiles_df.mapInArrow(
        partial(_process_leaf_buckets, bucketing, agreements), EDGE_SCHEMA
    )


class _TileLinker:
    """Compares the sketches in a batch of tiles and tracks the resulting connected components."""

    def __init__(self, tiles: pa.RecordBatch, agreements: int):
        self.sketches = to_matrix(tiles["sketch"], "u1")
        self.agreements = agreements
        self.ids, self.nodes = np.unique(
            tiles["doc_id"].to_numpy(), return_inverse=True
        )
        self.roots = np.arange(len(self.ids))

    def root(self, rows: np.ndarray) -> np.ndarray:
        return self.roots[self.nodes[rows]]

    def compare(self, left: np.ndarray, right: np.ndarray) -> None:
        unconnected = np.flatnonzero(self.root(left) != self.root(right))
        match_counts = (
            self.sketches[left[unconnected]] == self.sketches[right[unconnected]]
        ).sum(axis=1, dtype=np.uint16)
        if len(matches := unconnected[match_counts >= self.agreements]):
            self.roots = find_component_roots(
                len(self.ids), self.root(left[matches]), self.root(right[matches])
            )[self.roots]

    def brute_force(self, rows: np.ndarray, buckets: np.ndarray) -> None:
        """Compare all pairs of rows within each bucket by increasing row distance, vectorized across buckets."""
        offsets = run_offsets(buckets)
        positions = np.arange(len(rows))
        bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
        for distance in range(1, np.diff(offsets).max(initial=0)):
            positions = positions[positions + distance < bucket_ends[positions]]
            self.compare(rows[positions], rows[positions + distance])


def _process_leaf_buckets(
    bucketing: BucketingStrategy, agreements: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run the remaining bucket splits and comparisons in memory, and yield the resulting edges."""
    for tiles in rebatch_by_group(batches, *TILE_KEYS):
        linker = _TileLinker(tiles, agreements)
        rows = np.arange(len(tiles))
        depths = tiles["depth"].to_numpy()
        group, low, high = (tiles[key].to_numpy().view(np.uint64) for key in TILE_KEYS)
        buckets = group + mix64(low * GOLDEN_RATIO_64 + high)
        while len(rows):
            order = np.lexsort((linker.nodes[rows], buckets))
            rows, buckets = rows[order], buckets[order]
            offsets = run_offsets(buckets)
            sizes = np.diff(offsets)
            pivots = np.repeat(rows[offsets[:-1]], sizes)
            linker.compare(rows, pivots)
            is_unresolved = np.repeat(
                np.logical_or.reduceat(
                    linker.root(rows) != linker.root(pivots), offsets[:-1]
                ),
                sizes,
            )
            is_leaf = (np.repeat(sizes, sizes) <= bucketing.leaf_size) | (
                depths[rows] >= bucketing.max_depth
            )
            linker.brute_force(
                rows[is_unresolved & is_leaf], buckets[is_unresolved & is_leaf]
            )

            rows = rows[is_unresolved & ~is_leaf]
            depths = depths + 1
            buckets, offsets = bucketing.children(
                buckets[is_unresolved & ~is_leaf], linker.sketches[rows]
            )
            rows = np.repeat(rows, np.diff(offsets))
        yield build_star_edges(linker.ids, linker.ids[linker.roots])
