"""NumPy utilities for executor-side code: ragged arrays, spans and hashing."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def random_uint64(seed: int, count: int) -> np.ndarray:
    """Generate ``count`` pseudorandom 64-bit integers that depend only on the seed, not on the NumPy version."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64 + np.uint64(seed)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets in a flattened array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flattened ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every i, in order."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any key. The first row is always True."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > stops[:-1]
    return starts[is_new_span], stops[np.roll(is_new_span, -1)]


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of the bytes in each span. Spans must not be empty."""
    lengths = stops - starts
    lane_counts = (lengths + 7) >> 3
    offsets = counts_to_offsets(lane_counts)
    lane_indices = concat_ranges(0, lane_counts)
    lanes = _uint64_windows(data)[np.repeat(starts, lane_counts) + 8 * lane_indices]
    lanes[offsets[1:] - 1] <<= (8 * (-lengths & 7)).astype(np.uint64)
    lanes += (lane_indices + 1).view(np.uint64) * GOLDEN_RATIO_64
    return mix64(
        np.add.reduceat(mix64(lanes), offsets[:-1]) + lengths.astype(np.uint64)
    )


def hash_windows(data: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of every full sliding window of ``window_size`` bytes."""
    width = min(window_size, 8)
    hashes = mix64(
        (_uint64_windows(data)[: max(len(data) - width + 1, 0)] << 8 * (8 - width))
        + GOLDEN_RATIO_64
    )
    while width < window_size:
        step = min(width, window_size - width)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        width += step
    return hashes


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, given undirected edges ``(src[i], dst[i])``."""
    roots = np.arange(num_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return roots
