"""N-gram Jaccard similarity join using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). MinHash first maps each set
to a fixed number of tokens, one per signature position. Each run starts with all sets in one bucket. Every bucket
samples its own positions and is split so that sets with the same token at a sampled position share a child bucket.
Small buckets are compared by brute force, and large ones are split recursively.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from dealcast.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    counts_to_offsets,
    offsets_to_row_indices,
    random_uint64,
    concat_ranges,
)
from dealcast.llm.minhash import MinHash
from dealcast.llm.near_duplicates import cluster_near_duplicates
from dealcast.llm.shingles import NEAR_DUPLICATE_THRESHOLD


@dataclass(frozen=True)
class ChosenPaths:
    """Bucketing strategy that executes several independent Chosen Path runs at once.

    A bucket samples ``1 / threshold`` positions on average, so a pair at the threshold shares one child bucket in
    expectation, while less similar pairs are progressively filtered out.
    """

    threshold: float
    runs: int
    leaf_size: int
    max_depth: int
    seed: int

    def _sample(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a pseudorandom 64-bit value per sampled position, and each bucket's offset into those values."""
        counts = np.floor(1 / self.threshold + mix64(buckets) / 2.0**64).astype(
            np.int64
        )
        return mix64(
            np.repeat(buckets, counts)
            + concat_ranges(1, counts).astype(np.uint64) * GOLDEN_RATIO_64
        ), counts_to_offsets(counts)

    def roots(self, signatures: np.ndarray) -> np.ndarray:
        samples, _ = self._sample(random_uint64(self.seed + 1, self.runs))
        return mix64(samples + signatures[:, samples % signatures.shape[1]])

    def children(
        self, buckets: np.ndarray, signatures: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        samples, offsets = self._sample(buckets)
        return (
            mix64(
                samples
                + signatures[
                    offsets_to_row_indices(offsets), samples % signatures.shape[1]
                ]
            ),
            offsets,
        )


def expected_recall(
    threshold: float, n_runs: int, depth: int, permutations: int
) -> float:
    """Return the probability that a pair exactly at the threshold shares a bucket after ``depth`` splits.

    This is a lower bound: recall is higher for more similar pairs and for pairs that reach a leaf bucket earlier.
    """
    min_samples, p_extra_sample = divmod(1 / threshold, 1)
    p_miss = 0.0
    for n_matches in range(permutations + 1):
        match_rate = n_matches / permutations
        p_separated = 0.0
        for _ in range(depth):
            p_branch_miss = 1 - match_rate * (1 - p_separated)
            p_separated = p_branch_miss**min_samples * (
                1 - p_extra_sample + p_extra_sample * p_branch_miss
            )
        binomial_pmf = (
            math.comb(permutations, n_matches)
            * threshold**n_matches
            * (1 - threshold) ** (permutations - n_matches)
        )
        p_miss += binomial_pmf * p_separated**n_runs
    return 1 - p_miss


def runs_for_recall(
    threshold: float, recall: float, depth: int, permutations: int
) -> int:
    """Return the minimum number of runs for which :func:`expected_recall` reaches ``recall``."""
    if not 0 < threshold <= 1 or not 0 < recall < 1 - (1 - threshold) ** permutations:
        raise ValueError(
            f"no number of runs gives recall {recall} at threshold {threshold}"
        )
    n_runs = 1
    while expected_recall(threshold, n_runs, depth, permutations) < recall:
        n_runs += 1
    return n_runs


def jaccard_join(
    docs: DataFrame,
    threshold: float = NEAR_DUPLICATE_THRESHOLD,
    recall: float = 0.999,
    minhash: MinHash = MinHash(),
    leaf_size: int = 128,
    max_depth: int = 5,
) -> DataFrame:
    """Return each document's near-duplicate cluster and links.

    See :func:`~dealcast.llm.near_duplicates.cluster_near_duplicates` for the output and edge-case handling.

    Uses enough runs to find each link with probability ``recall``. Buckets are never truncated: one that still
    exceeds ``leaf_size`` after ``max_depth`` splits is compared exhaustively, block by block.
    """
    n_runs = runs_for_recall(threshold, recall, max_depth, minhash.permutations)
    return cluster_near_duplicates(
        docs,
        minhash,
        ChosenPaths(threshold, n_runs, leaf_size, max_depth, minhash.seed),
        threshold,
    )
