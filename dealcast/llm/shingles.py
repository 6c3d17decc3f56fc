"""Convert texts to sets of hashed word shingles."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dealcast.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
)
from dealcast.llm.batches import UNSPACED, Texts

SHINGLE_WORDS = 5
NEAR_DUPLICATE_THRESHOLD = 0.8


class ShingleSets(NamedTuple):
    """Shingle hashes per text. Set i is ``hashes[offsets[i]:offsets[i + 1]]``: sorted, distinct and never empty."""

    hashes: np.ndarray
    offsets: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return the distinct 64-bit hashes of the ``width``-word shingles in each UTF-8 text.

    Text is lowercased and split on ASCII whitespace. A text with fewer than ``width`` words produces a single
    shingle, so all texts without words have the same set.
    """
    lowercased = pa.array(
        [text.decode(errors="replace").lower() for text in texts.to_pylist()],
        pa.large_string(),
    )
    words = Texts.of(lowercased).words(UNSPACED)
    n_words = np.diff(words.offsets)
    padded_offsets = counts_to_offsets(np.maximum(n_words, width))
    padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes
    window_hashes = np.full(padded_offsets[-1], GOLDEN_RATIO_64)
    for shift in range(width):
        window_hashes = mix64(
            window_hashes + padded_hashes[shift : shift + padded_offsets[-1]]
        )

    n_shingles = np.diff(padded_offsets) - (width - 1)
    hashes = window_hashes[concat_ranges(padded_offsets[:-1], n_shingles)]
    offsets = counts_to_offsets(n_shingles)
    for shingles in np.split(hashes, offsets[1:-1]):
        shingles.sort()
    is_first = run_start_mask(hashes)
    is_first[offsets[:-1]] = True
    return ShingleSets(hashes[is_first], counts_to_offsets(is_first)[offsets])
