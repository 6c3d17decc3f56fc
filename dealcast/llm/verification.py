"""Exact verification of links within clusters of near-duplicate candidates.

Small clusters use all-pairs comparison. Large clusters first get a centre: the shingles found in most members.
Core members, those close enough to the centre, are provably linked to each other and only need to be counted, so a
large group of near duplicates takes linear time. Only non-core members are compared with the whole cluster, in tiles.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.llm.arrays import (
    offsets_to_row_indices,
    run_offsets,
    find_component_roots,
)
from dealcast.llm.batches import (
    Texts,
    to_contiguous_array,
    iter_row_slices,
    rebatch_by_group,
)
from dealcast.llm.shingles import ShingleSets, build_shingle_sets
from dealcast.llm.tiles import TILE_KEYS, assign_tiles
from dealcast.operators.joins import lookup_join
from dealcast.sources.scratch import Store

# Clusters are split into blocks of roughly this many documents or shingles, whichever limit is reached first.
BLOCK_DOCUMENTS = 768
BLOCK_SHINGLES = 400_000

_MATRIX_CELLS = 1 << 22
_ROUNDING_MARGIN = 1e-6


def verify_candidate_links(
    members: DataFrame, width: int, threshold: float, store: Store
) -> DataFrame:
    """Return ``doc_id``, its verified link count (``links``), and the smallest id reachable via those links (``root``).

    ``members`` is a materialized table of ``doc_id, group, text, shingles`` and the number of ``copies`` each row
    represents. A document can have several output rows; sum ``links`` to get its total.
    """
    members = _with_settled_flag(members, width, threshold, store)
    is_core = F.col("settled")
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"),
        _block_count(~is_core).alias("unsettled_blocks"),
        _block_count(is_core).alias("settled_blocks"),
        F.min(F.when(is_core, F.col("doc_id"))).alias("core_root"),
        F.sum(F.when(is_core, F.col("copies"))).alias("core_copies"),
    )
    members = lookup_join(members, store(group_stats), "group", frequency="size")
    compare = partial(_compare_texts, width, threshold)
    verified = assign_tiles(members, "copies", "text").mapInArrow(
        compare, "doc_id long, root long, links long"
    )
    return verified.union(
        members.filter(is_core).select(
            "doc_id", "core_root", F.col("core_copies") - F.col("copies")
        )
    )


def _block_count(condition: Column) -> Column:
    """Build an aggregate for the number of blocks needed by the cluster members that match ``condition``."""
    n_shingles = F.sum(F.when(condition, F.col("shingles")).otherwise(0))
    return F.ceil(
        F.greatest(F.count_if(condition) / BLOCK_DOCUMENTS, n_shingles / BLOCK_SHINGLES)
    )


def _with_settled_flag(
    members: DataFrame, width: int, threshold: float, store: Store
) -> DataFrame:
    """Flag core members as ``settled``. Results are exact for any centre, so a one-block sample is enough to pick one."""
    sizes = members.groupBy("group").agg(
        F.count("*").alias("size"), _block_count(F.lit(True)).alias("blocks")
    )
    large_groups = store(sizes.filter(F.col("blocks") > 1))
    if large_groups.isEmpty():
        return members.withColumn("settled", F.lit(False))
    sample = lookup_join(members, large_groups, "group", "inner", "size").filter(
        F.pmod(F.xxhash64("doc_id"), "blocks") == 0
    )
    centres = sample.groupBy("group").applyInArrow(
        lambda block: _compute_centre(block, width),
        "group long, size long, centre binary",
    )
    in_core_udf = F.arrow_udf(
        lambda texts, centres: _is_in_core(texts, centres, width, threshold), "boolean"
    )
    with_centres = lookup_join(members, store(centres), "group", frequency="size")
    return store(
        with_centres.select(
            *members.columns, in_core_udf("text", "centre").alias("settled")
        )
    )


def _compute_centre(block: pa.Table, width: int) -> pa.Table:
    shingles, doc_freqs = np.unique(
        build_shingle_sets(to_contiguous_array(block["text"]), width).hashes,
        return_counts=True,
    )
    centre = pa.array([shingles[2 * doc_freqs > len(block)].tobytes()])
    return block.select(["group", "size"])[:1].append_column("centre", centre)


def _is_in_core(
    texts: pa.Array, centres: pa.Array, width: int, threshold: float
) -> pa.Array:
    """Return whether each text is close enough to its centre to guarantee a link to every other such text.

    If two sets are missing m1 and m2 of the centre's c shingles and have e1 and e2 extra, their Jaccard similarity is
    at least (c - m1 - m2) / (c + e1 + e2). This meets the threshold t if m + t * e <= (1 - t) * c / 2 holds for both.
    """
    is_core = np.zeros(len(texts), bool)
    valid_indices = np.flatnonzero(
        to_contiguous_array(centres).is_valid().to_numpy(zero_copy_only=False)
    )
    texts = to_contiguous_array(texts).take(valid_indices)
    for rows in iter_row_slices(Texts.of(texts).offsets):
        sets = build_shingle_sets(texts[rows], width)
        for index, shingles in zip(
            valid_indices[rows].tolist(),
            np.split(sets.hashes, sets.offsets[1:-1]),
            strict=True,
        ):
            centre = np.frombuffer(centres[index].as_py(), np.uint64)
            n_shared = len(np.intersect1d(shingles, centre, assume_unique=True))
            distance = len(centre) - n_shared + threshold * (len(shingles) - n_shared)
            is_core[index] = (
                distance + _ROUNDING_MARGIN <= (1 - threshold) * len(centre) / 2
            )
    return pa.array(is_core)


def _compare_texts(
    width: int, threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_group(batches, *TILE_KEYS):
        tiles = tiles.sort_by([(key, "ascending") for key in (*TILE_KEYS, "doc_id")])
        group, low, high = (tiles[key].to_numpy() for key in TILE_KEYS)
        block, ids, copies = (
            tiles[name].to_numpy() for name in ("block", "doc_id", "copies")
        )
        roots = ids.copy()
        links = np.zeros(len(ids), np.int64)
        for start, stop in pairwise(run_offsets(group, low, high).tolist()):
            tile = slice(start, stop)
            left = np.flatnonzero(block[tile] == low[start])
            right = np.flatnonzero(block[tile] == high[start])
            adjacency = (
                _pairwise_jaccard(
                    build_shingle_sets(tiles["text"][tile], width), left, right
                )
                >= threshold
            )
            adjacency &= left[:, None] != right
            links[start + left], links[start + right] = (
                adjacency @ copies[tile][right],
                copies[tile][left] @ adjacency,
            )
            src, dst = np.nonzero(adjacency)
            roots[tile] = ids[tile][
                find_component_roots(stop - start, left[src], right[dst])
            ]
        yield pa.record_batch({"doc_id": ids, "root": roots, "links": links}).filter(
            links > 0
        )


def _pairwise_jaccard(
    sets: ShingleSets, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of every ``left`` and ``right`` pair using indicator matrix products."""
    sizes = np.diff(sets.offsets)
    order = np.argsort(sets.hashes)
    doc_freqs = np.diff(run_offsets(sets.hashes[order]))
    rows = offsets_to_row_indices(sets.offsets)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    shingle_ids = np.repeat(np.arange(len(doc_freqs)), doc_freqs)

    intersection = np.zeros((len(left), len(right)))
    step = max(1, _MATRIX_CELLS // len(sizes))
    for start in range(0, len(doc_freqs), step):
        entries = slice(*np.searchsorted(shingle_ids, [start, start + step]))
        indicators = np.zeros(
            (len(sizes), min(step, len(doc_freqs) - start)), np.float32
        )
        indicators[rows[entries], shingle_ids[entries] - start] = 1
        intersection += indicators[left] @ indicators[right].T
    return intersection / (sizes[left, None] + sizes[right] - intersection)
