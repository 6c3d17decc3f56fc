import math

import numpy as np
import pyarrow as pa

from dealcast.llm import jobs, jobs_sql, top_k
from dealcast.sources.scratch import create_small_table
from tests.llm.corpus import with_clashing_columns
from tests.llm.sql import query_sorted_rows


def vectors(spark, rows):
    return with_clashing_columns(
        create_small_table(spark, rows, "vec_id long, vector array<long>")
    )


def brute_force(queries, candidates, k):
    hits = []
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, vector, strict=False)), i)
            for i, vector in candidates
            if i != query_id
        ]
        hits += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(hits)


def test_multi_block_search_matches_brute_force(spark, as_if_large):
    rng = np.random.default_rng(0)
    matrix = (
        (rng.normal(size=(500, 8)) * rng.lognormal(3, 1, (500, 1))).astype(int).tolist()
    )
    matrix += [matrix[0]] * 60 + [[0] * 8] * 15 + [[5, 5], [], [-900] * 8]
    rows = list(zip(rng.permutation(len(matrix)).tolist(), matrix, strict=True))
    queries = rows[:-4:7] + rows[-4:]
    neighbors_df = top_k.top_k(
        vectors(spark, queries), vectors(spark, rows), k=5, block_components=8 * 50
    )
    assert sorted(neighbors_df.collect()) == brute_force(queries, rows, 5)


def test_bounds_prune_most_exact_score_computations(monkeypatch):
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(4000, 32)) * 1000 * 0.8 ** np.arange(32)).astype(int)
    block = pa.table(
        {
            "vec_id": np.arange(4000),
            "vector": matrix.tolist(),
            "floor": np.full(4000, -math.inf),
        }
    )
    pair_counts = []
    exact_scores = top_k._exact_scores
    monkeypatch.setattr(
        top_k,
        "_exact_scores",
        lambda *args: pair_counts.append(len(args[2])) or exact_scores(*args),
    )
    assert len(top_k._search(np.eye(32), 10, block[:50], block)) == 500
    assert sum(pair_counts) < 0.05 * 50 * 4000


def test_top_k_handles_overflow_duplicate_ids_and_nulls(spark):
    rows = [
        (0, [2**40, 1]),
        (1, [2**40, 0]),
        (2, [-(2**40), 0]),
        (3, [0, 7]),
        (3, [0, 7]),
        (3, [0, 1]),
    ]
    rows += [(4, None), (5, [1, None]), (None, [1, 1])]
    neighbors_df = top_k.top_k(
        vectors(spark, rows[:1] + rows[-3:]), vectors(spark, rows)
    )
    assert sorted(neighbors_df.collect()) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 3, 7),
        (0, 3, 2, -(2**63)),
    ]


def test_top_k_handles_empty_queries_or_candidates(spark):
    empty_df = vectors(spark, [])
    non_empty_df = vectors(spark, [(1, [1])])
    assert (
        top_k.top_k(empty_df, non_empty_df).collect()
        == top_k.top_k(non_empty_df, empty_df).collect()
        == []
    )


def test_quantize_scales_values_and_returns_null_for_invalid_vectors(spark):
    embeddings = [[0.5, -0.0001, 1.0], [1.0, math.nan], [-math.inf], [None], None, []]
    df = create_small_table(
        spark, [(vector,) for vector in embeddings], "embedding array<float>"
    )
    quantized = [
        row[0] for row in df.select(top_k.quantize("embedding", 1024)).collect()
    ]
    assert quantized == [[512, -1, 1024], None, None, None, None, []]


def test_job_matches_reference_sql_on_sample_data(spark, medium_data):
    expected = query_sorted_rows(jobs_sql.NEAREST_EMBEDDINGS, medium_data, "embeddings")
    assert sorted(jobs.nearest_embeddings(spark, medium_data).collect()) == expected
