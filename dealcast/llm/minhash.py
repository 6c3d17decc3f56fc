"""MinHash text signatures, used by ``banding`` and ``chosen_path`` for near-duplicate detection."""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from dealcast.llm.arrays import random_uint64
from dealcast.llm.batches import from_matrix, map_bytes, encode_utf8
from dealcast.llm.shingles import SHINGLE_WORDS, ShingleSets, build_shingle_sets

SIGNATURE_TYPE = "<u4"


@dataclass(frozen=True)
class MinHash:
    """Compute signatures containing a text's minimum shingle hash under each of several permutations.

    The probability that two signatures match at a position equals the Jaccard similarity of their shingle sets. The
    permutations come from the multiply-add-shift universal hash family. Null text is treated as empty, and text is
    never truncated.
    """

    permutations: int = 128
    shingle_words: int = SHINGLE_WORDS
    seed: int = 0

    def signatures(self, shingle_sets: ShingleSets) -> np.ndarray:
        """Return a matrix with one row of 32-bit MinHash values per shingle set."""
        keys = shingle_sets.hashes >> 32
        permuted = np.empty_like(keys)
        min_hashes = np.empty(
            (self.permutations, len(shingle_sets.offsets) - 1), np.uint64
        )
        for row, (multiplier, addend) in enumerate(
            random_uint64(self.seed, 2 * self.permutations).reshape(-1, 2)
        ):
            np.multiply(keys, multiplier, out=permuted)
            permuted += addend
            np.minimum.reduceat(
                permuted, shingle_sets.offsets[:-1], out=min_hashes[row]
            )
        return (min_hashes.T >> 32).astype(SIGNATURE_TYPE)

    def fingerprint(self, text: Column | str) -> Column:
        """Return the text's deterministic signature as binary, with four bytes per permutation."""

        def compute_signatures(texts: pa.Array) -> pa.Array:
            return from_matrix(
                self.signatures(build_shingle_sets(texts, self.shingle_words))
            )

        return map_bytes(encode_utf8(text), compute_signatures, "binary")

    def profile(self, text: Column | str) -> Column:
        """Return a struct of the ``signature``, the number of ``shingles``, and a ``digest`` identifying the set."""

        def compute_profiles(texts: pa.Array) -> pa.Array:
            sets = build_shingle_sets(texts, self.shingle_words)
            digests = [
                hashlib.sha256(hashes).digest()[:16]
                for hashes in np.split(sets.hashes, sets.offsets[1:-1])
            ]
            fields = [
                from_matrix(self.signatures(sets)),
                np.diff(sets.offsets),
                pa.array(digests, pa.binary()),
            ]
            return pa.StructArray.from_arrays(
                fields, ["signature", "shingles", "digest"]
            )

        return map_bytes(
            encode_utf8(text),
            compute_profiles,
            "signature binary, shingles long, digest binary",
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity as the fraction of positions at which two signatures match."""
        starts = F.sequence(F.lit(1), F.lit(4 * self.permutations), F.lit(4))
        matches = F.filter(
            starts,
            lambda start: F.substr(left, start, F.lit(4))
            == F.substr(right, start, F.lit(4)),
        )
        return F.size(matches) / self.permutations
