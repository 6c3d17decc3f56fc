"""Near-duplicate detection with MinHash LSH: documents whose signatures match in any band are joined and verified."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from dealcast.llm.arrays import mix64, random_uint64
from dealcast.llm.minhash import MinHash
from dealcast.llm.near_duplicates import cluster_near_duplicates
from dealcast.llm.shingles import NEAR_DUPLICATE_THRESHOLD


@dataclass(frozen=True)
class LshBands:
    """Hashes each band of ``rows`` signature values to a bucket. Large buckets are compared blockwise, not split."""

    rows: int
    leaf_size: int = 128
    max_depth: int = 2

    def roots(self, signatures: np.ndarray) -> np.ndarray:
        num_bands = signatures.shape[1] // self.rows
        bucket_keys = random_uint64(0, num_bands)
        for row in range(self.rows):
            bucket_keys = mix64(
                bucket_keys + signatures[:, row : num_bands * self.rows : self.rows]
            )
        return bucket_keys

    def children(
        self, buckets: np.ndarray, signatures: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return buckets, np.arange(len(buckets) + 1)


def banded_join(
    docs: DataFrame,
    threshold: float = NEAR_DUPLICATE_THRESHOLD,
    minhash: MinHash = MinHash(),
    band_rows: int = 5,
) -> DataFrame:
    """Return each document's near-duplicate cluster and links, using LSH banding.

    See :func:`~dealcast.llm.near_duplicates.cluster_near_duplicates` for the output definition and edge cases.

    A pair with similarity s matches in at least one of b bands with probability 1 - (1 - s ** band_rows) ** b. With
    the defaults, that is 0.99995 at the threshold.
    """
    if not 0 < threshold <= 1 or not 0 < band_rows <= minhash.permutations:
        raise ValueError(
            "threshold must be in (0, 1], and a band must fit into the signature"
        )
    return cluster_near_duplicates(docs, minhash, LshBands(band_rows), threshold)
