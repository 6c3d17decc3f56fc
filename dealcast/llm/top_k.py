"""Exact top-k maximum inner product search over vectors sorted by norm.

Based on Li, Chan, Yiu and Mamoulis, "FEXIPRO: Fast and Exact Inner Product Retrieval in Recommender Systems" (2017).
Candidates are split into blocks by descending norm. Every query searches the first block to get a threshold, a lower
bound on its k-th score. It then probes only the blocks whose maximum norm is large enough to reach that threshold.

Within a block, vectors are rotated onto the right singular vectors of the candidates, which concentrates most of each
inner product in the leading dimensions. A partial sum plus the product of the residual norms is an upper bound on the
score (Cauchy-Schwarz). Only unpruned pairs are scored, using integer arithmetic so rounding cannot affect the result.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealcast.llm.arrays import offsets_to_row_indices, concat_ranges, run_offsets
from dealcast.llm.batches import to_contiguous_array, from_lists
from dealcast.llm.tables import deduplicate_by_key
from dealcast.operators.joins import lookup_join
from dealcast.operators.ordering import with_ordinal
from dealcast.sources.scratch import materialize, working_tables

# Approximate number of vector components per block. A task holds one query block and one candidate block.
BLOCK_COMPONENTS = 1 << 19

# Dimensions are split into _PARTS segments. Bounds are checked after each segment, for _PAIRS pairs at a time.
_PARTS = 4
_PAIRS = 1 << 18
# Once at most this fraction of pairs remains, scoring them is cheaper than computing another bound.
_FEW = 1 / 64
# Tolerance added to bounds, relative to the product of the norms. It far exceeds any floating-point error.
_SLACK = 1e-9
_LONG = np.iinfo(np.int64)
_HITS = "query_id long, vec_id long, score long"


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``. Return null for a null vector or any null or non-finite component."""
    all_finite = F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs must have ``vec_id`` and ``vector``, an array of integers. The score is the inner product, with ties
    broken by ascending ``vec_id``. A candidate with the same ID as the query is excluded.

    Rows with a null ID, vector or component are dropped, and duplicate IDs resolve to the greatest vector. Vectors
    with fewer dimensions are zero-padded, and scores are clamped to the range of a long. Other columns are ignored.
    The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    with working_tables(queries.sparkSession) as store:
        queries = store(_prepare_vectors(queries))
        candidates, n_candidates = with_ordinal(
            store(_prepare_vectors(candidates)), [F.desc("length"), "vec_id"]
        )
        dim = (
            candidates.select("vector")
            .union(queries.select("vector"))
            .agg(F.max(F.size("vector")))
            .first()[0]
            or 1
        )
        block_rows = max(k + 1, block_components // dim)
        n_batches = max(1, math.ceil(queries.count() / block_rows))
        queries = queries.withColumn(
            "batch", F.pmod(F.xxhash64("vec_id"), F.lit(n_batches))
        )
        candidates = candidates.withColumn(
            "block", F.floor(F.col("ordinal") / block_rows)
        )
        search = partial(
            _search_blocks,
            candidates,
            n_batches,
            _compute_svd_rotation(candidates, dim),
            k,
        )

        hits = store(
            search(
                queries.withColumns({"block": F.lit(0), "floor": F.lit(-math.inf)}),
                F.col("block") == 0,
            )
        )
        if n_candidates > block_rows:
            probes = _plan_block_probes(
                queries, hits, candidates, (n_candidates - 1) // block_rows, k
            )
            hits = hits.union(search(probes, F.col("block") > 0))
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return materialize(
            hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
                F.col("rank") <= k
            )
        )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_df = deduplicate_by_key(typed_df, "vec_id", "vector").filter(
        F.forall("vector", F.isnotnull)
    )
    return valid_df.withColumn(
        "length",
        F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))),
    )


def _compute_svd_rotation(candidates: DataFrame, dim: int) -> np.ndarray:
    """Compute the candidates' right singular vectors from their aggregated Gram matrix.

    The vectors are returned as columns, ordered by descending singular value.
    """

    def compute_partial_gram(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            vectors = _matrix(batch["vector"], dim).astype(float)
            gram += vectors.T @ vectors
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    cells = candidates.select("vector").mapInArrow(
        compute_partial_gram, "cell long, value double"
    )
    sums = cells.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.bincount(sums["cell"].to_numpy(), sums["value"].to_numpy(), dim * dim)
    return np.linalg.svd(gram.reshape(dim, dim), hermitian=True).U


def _plan_block_probes(
    queries: DataFrame, hits: DataFrame, candidates: DataFrame, last_block: int, k: int
) -> DataFrame:
    """Pair each query and its threshold (``floor``) with every remaining ``block`` that cannot be pruned by norm."""
    kth_score = F.when(
        (F.count("*") == k) & (F.min("score") > _LONG.min), F.min("score")
    ).cast("double")
    joined = queries.join(
        hits.groupBy(F.col("query_id").alias("vec_id")).agg(kth_score.alias("floor")),
        "vec_id",
        "left",
    )
    remaining_blocks = F.explode(F.sequence(F.lit(1), F.lit(last_block).cast("long")))
    probes = joined.fillna({"floor": -math.inf}).withColumn("block", remaining_blocks)
    block_stats = candidates.groupBy("block").agg(
        F.max("length").alias("longest"), F.count("*").alias("rows")
    )
    upper_bound = F.col("length") * F.col("longest") * (1 + _SLACK)
    return lookup_join(probes, block_stats, "block", "inner", frequency="rows").filter(
        upper_bound >= F.col("floor")
    )


def _search_blocks(
    candidates: DataFrame,
    batches: int,
    rotation: np.ndarray,
    k: int,
    visits: DataFrame,
    visited: Column,
) -> DataFrame:
    """Cogroup each query batch with each probed candidate block and search the resulting tiles."""
    probes = visits.select(
        "batch", F.col("block").cast("long"), "vec_id", "vector", "floor"
    )
    batch_ids = F.explode(F.sequence(F.lit(0), F.lit(batches - 1).cast("long"))).alias(
        "batch"
    )
    replicated = (
        candidates.filter(visited)
        .select(batch_ids, "block", "vec_id", "vector")
        .toDF(*probes.columns[:4])
    )
    tiles = probes.groupBy("batch", "block").cogroup(
        replicated.groupBy("batch", "block")
    )
    return tiles.applyInArrow(
        lambda left, right: _search(rotation, k, left, right), _HITS
    )


def _matrix(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(column), dim), np.int64)
    if len(column):
        values, offsets = from_lists(to_contiguous_array(column))
        matrix[offsets_to_row_indices(offsets), concat_ranges(0, np.diff(offsets))] = (
            values
        )
    return matrix


class _VectorBlock:
    """A block's IDs, integer vectors, rotated vectors and residual norms (``tails``) at each segment boundary."""

    def __init__(self, table: pa.Table, rotation: np.ndarray):
        self.ids = table["vec_id"].to_numpy()
        self.exact = _matrix(table["vector"], len(rotation))
        self.rotated = self.exact @ rotation
        self.cuts = np.linspace(0, len(rotation), _PARTS + 1).astype(int)
        self.tails = np.stack(
            [np.linalg.norm(self.rotated[:, start:], axis=1) for start in self.cuts]
        )
        self.lengths = self.tails[0]


def _search(
    rotation: np.ndarray, k: int, query_table: pa.Table, candidate_table: pa.Table
) -> pa.Table:
    """Return each query's top ``k`` candidates within one block, excluding scores below its threshold."""
    queries = _VectorBlock(query_table, rotation)
    candidates = _VectorBlock(candidate_table, rotation)
    thresholds = query_table["floor"].to_numpy().copy()
    rows = ids = scores = np.zeros(0, np.int64)
    pending = np.argsort(-candidates.lengths)
    chunk_size = k + 1
    while len(pending):
        active_rows = np.flatnonzero(
            queries.lengths * candidates.lengths[pending[0]] * (1 + _SLACK)
            >= thresholds
        )
        if not len(active_rows):
            break
        chunk_size = min(2 * chunk_size, max(1, _PAIRS // len(active_rows)))
        left, right = _prune_pairs(
            queries, candidates, active_rows, pending[:chunk_size], thresholds
        )
        pending = pending[chunk_size:]

        rows, ids = np.concatenate([rows, left]), np.concatenate(
            [ids, candidates.ids[right]]
        )
        scores = np.concatenate(
            [scores, _exact_scores(queries, candidates, left, right)]
        )
        order = np.lexsort((ids, ~scores, rows))
        ranks = concat_ranges(1, np.diff(run_offsets(rows[order])))
        kth_idx = order[(ranks == k) & (scores[order] > _LONG.min)]
        thresholds[rows[kth_idx]] = np.maximum(
            thresholds[rows[kth_idx]], scores[kth_idx]
        )
        rows, ids, scores = (
            column[order[ranks <= k]] for column in (rows, ids, scores)
        )
    return pa.table(
        {"query_id": queries.ids[rows], "vec_id": ids, "score": scores}
    ).filter(scores >= thresholds[rows])


def _prune_pairs(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    rows: np.ndarray,
    columns: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query-candidate index pairs whose upper bound meets the query's threshold, excluding self-matches."""
    sums = np.outer(_SLACK * queries.lengths[rows], candidates.lengths[columns])
    for part, (start, stop) in enumerate(pairwise(queries.cuts), 1):
        sums += (
            queries.rotated[rows, start:stop]
            @ candidates.rotated[columns, start:stop].T
        )
        eligible = (
            sums + np.outer(queries.tails[part, rows], candidates.tails[part, columns])
            >= thresholds[rows, None]
        )
        if np.count_nonzero(eligible) <= _FEW * eligible.size:
            break
    left, right = np.nonzero(eligible)
    not_self_match = queries.ids[rows[left]] != candidates.ids[columns[right]]
    return rows[left[not_self_match]], columns[right[not_self_match]]


def _exact_scores(
    queries: _VectorBlock, candidates: _VectorBlock, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(left), np.int64)
    chunk_size = max(1, BLOCK_COMPONENTS // queries.exact.shape[1])
    for start in range(0, len(left), chunk_size):
        pairs = slice(start, start + chunk_size)
        scores[pairs] = np.einsum(
            "ij,ij->i", queries.exact[left[pairs]], candidates.exact[right[pairs]]
        )
    for pair in np.flatnonzero(
        queries.lengths[left] * candidates.lengths[right] > _LONG.max / 2
    ):
        score = queries.exact[left[pair]].astype(object) @ candidates.exact[
            right[pair]
        ].astype(object)
        scores[pair] = min(max(score, _LONG.min), _LONG.max)
    return scores
