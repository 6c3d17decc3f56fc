"""Prefilter that reduces the number of suffixes prefix doubling must sort, without changing its result.

A window is a substring of the threshold length. Its anchor is its minimizer, the smallest hash among its shorter
substrings, so equal windows have equal anchors. Consecutive windows usually share an anchor and form a single piece.

- If a piece's anchor is unique, all of its windows are unique.
- If a piece duplicates an earlier one, all of its windows are repeats and only the earlier piece needs sorting.
  This keeps passages with thousands of duplicates from dominating the sort.
- Pieces with the same anchor but different content are unresolved (``OPEN``). They contain the repeat boundaries
  and are resolved by prefix doubling.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dealcast.llm.arrays import (
    GOLDEN_RATIO_64,
    merge_spans,
    mix64,
    run_start_mask,
    run_offsets,
    hash_spans,
    hash_windows,
)
from dealcast.llm.batches import Texts, chunks, iter_row_slices

UNDECIDED, REPEATED, OPEN = 0, 1, 2

# Size of the text slices within which pieces are deduplicated before the shuffle.
LOCAL_BYTES = 1 << 21
# Maximum pieces per slice shuffled to the same anchor. The rest are marked OPEN, which is always safe.
PIECES_PER_ANCHOR = 4

# Number of windows per anchor selection pass, chosen so that an index fits in 16 bits.
_STRIDE = 1 << 15
_MAX_CHOICES = 1 << 10
_PIECES = "anchor long, content long, doc_id long, start int, size int, state byte"


def prefilter_repeats(texts: DataFrame, length: int) -> DataFrame:
    """Return the ``REPEATED`` and ``OPEN`` spans (``doc_id, start, stop, state``) of binary texts (``doc_id, text``).

    A window not contained in any returned span is a first occurrence. If an ``OPEN`` window has an earlier
    occurrence, its first occurrence is also ``OPEN``.
    """
    # Map-side classification depends on row order, so sort to keep task retries deterministic.
    sorted_texts = texts.select("doc_id", "text").sortWithinPartitions("doc_id")
    pieces = sorted_texts.mapInArrow(partial(_emit_local_pieces, length), _PIECES)
    by_anchor = pieces.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(
        _classify_pieces, "doc_id long, start int, stop int, state byte"
    )


def _split_into_pieces(texts: Texts, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield arrays of piece anchors, content hashes, starts and stops, in text order."""
    n_candidates = min(length * 3 // 8 + 1, _MAX_CHOICES)
    # Positions where windows start or stop crossing a text boundary.
    boundaries = np.sort(np.concatenate([texts.offsets, texts.offsets - length + 1]))
    for base in range(0, len(texts.data) - length + 1, _STRIDE):
        data = texts.data[base : base + _STRIDE + length - 1]
        hashes = hash_windows(data, length - n_candidates + 1)
        minimizers = hashes.astype(np.uint32) << 16 | np.arange(
            len(hashes), dtype=np.uint32
        )
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step

        is_start = run_start_mask(minimizers)
        is_start[
            boundaries[
                slice(*np.searchsorted(boundaries, [base, base + len(minimizers)]))
            ]
            - base
        ] = True
        starts = np.flatnonzero(is_start)
        stops = np.append(starts[1:], len(minimizers)) + length - 1
        in_bounds = (
            base + stops
            <= texts.offsets[np.searchsorted(texts.offsets, base + starts, "right")]
        )
        starts = starts[in_bounds]
        stops = stops[in_bounds]
        yield hashes[minimizers[starts] & 0xFFFF], hash_spans(
            data, starts, stops
        ), base + starts, base + stops


def _find_duplicates_and_variants(
    anchors: np.ndarray, hashes: np.ndarray, *order_by: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each piece's duplicate flag, its variant index, and the number of variants of its anchor.

    Variants are the distinct content hashes of an anchor. Among equal pieces, all but the first by ``order_by`` are
    duplicates.
    """
    by_anchor = np.argsort(anchors)
    group_sizes = np.diff(run_offsets(anchors[by_anchor]))
    shared_idx = by_anchor[np.repeat(group_sizes > 1, group_sizes)]
    shared_idx = shared_idx[
        np.lexsort([key[shared_idx] for key in reversed((anchors, hashes, *order_by))])
    ]

    is_first = run_start_mask(anchors[shared_idx], hashes[shared_idx])
    offsets = run_offsets(anchors[shared_idx])
    dense_ranks = np.cumsum(is_first)
    is_dup = np.zeros(len(anchors), bool)
    variant = np.zeros(len(anchors), int)
    n_variants = np.ones(len(anchors), int)
    is_dup[shared_idx] = ~is_first
    variant[shared_idx] = dense_ranks - np.repeat(
        dense_ranks[offsets[:-1]], np.diff(offsets)
    )
    n_variants[shared_idx] = np.repeat(
        variant[shared_idx[offsets[1:] - 1]] + 1, np.diff(offsets)
    )
    return is_dup, variant, n_variants


def _batch_pieces(
    piece_chunks: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate a slice's piece arrays, flushing early if a text is very long or produces many pieces."""
    buffer, n_pieces = [], 0
    for chunk in piece_chunks:
        buffer.append(chunk)
        n_pieces += len(chunk[0])
        if n_pieces >= LOCAL_BYTES // 8:
            yield [np.concatenate(field) for field in zip(*buffer, strict=True)]
            buffer, n_pieces = [], 0
    if n_pieces:
        yield [np.concatenate(field) for field in zip(*buffer, strict=True)]


def _emit_local_pieces(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into pieces. Pieces classified map-side get a pseudorandom anchor to avoid partition skew."""
    for batch in batches:
        for row_slice in iter_row_slices(Texts.of(batch["text"]).offsets, LOCAL_BYTES):
            texts = Texts.of(batch["text"][row_slice])
            doc_ids = batch["doc_id"][row_slice].to_numpy()
            for anchors, hashes, starts, stops in _batch_pieces(
                _split_into_pieces(texts, length)
            ):
                text_idx = np.searchsorted(texts.offsets, starts, "right") - 1
                is_dup, variant, _ = _find_duplicates_and_variants(
                    anchors, hashes, doc_ids[text_idx], starts
                )
                states = np.select(
                    [is_dup, variant >= PIECES_PER_ANCHOR], [REPEATED, OPEN], UNDECIDED
                )
                # Offset by the text index so that spans from adjacent texts are not merged.
                merged_starts, merged_stops = merge_spans(
                    (starts + text_idx)[is_dup], (stops + text_idx)[is_dup]
                )
                first_idx = np.searchsorted(starts + text_idx, merged_starts)
                stops[first_idx], is_dup[first_idx] = (
                    merged_stops - text_idx[first_idx],
                    False,
                )

                is_classified = states != UNDECIDED
                random_anchors = mix64(
                    doc_ids[text_idx].view(np.uint64) * GOLDEN_RATIO_64
                    + starts.view(np.uint64)
                )
                pieces = {
                    "anchor": np.where(is_classified, random_anchors, anchors).view(
                        np.int64
                    ),
                    "content": np.where(is_classified, 0, hashes).view(np.int64),
                    "doc_id": doc_ids[text_idx],
                    "start": (starts - texts.offsets[text_idx]).astype(np.int32),
                    "size": (stops - starts).astype(np.int32),
                    "state": states.astype(np.int8),
                }
                yield pa.record_batch(pieces).filter(~is_dup)


def _classify_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Classify pieces sorted by anchor.

    An anchor at a chunk boundary may also appear in an adjacent chunk, so it is treated as ``OPEN`` rather than unique.
    """
    for pieces in chunks(batches):
        anchors, hashes, doc_ids, starts, sizes, states = (
            column.to_numpy() for column in pieces.columns
        )
        is_dup, _, n_variants = _find_duplicates_and_variants(
            anchors, hashes, doc_ids, starts
        )
        is_unresolved = (
            (n_variants > 1) | (anchors == anchors[0]) | (anchors == anchors[-1])
        )
        states = np.select(
            [states != UNDECIDED, is_dup, is_unresolved],
            [states, REPEATED, OPEN],
            UNDECIDED,
        )
        spans = {
            "doc_id": doc_ids,
            "start": starts,
            "stop": starts + sizes,
            "state": states.astype(np.int8),
        }
        yield pa.record_batch(spans).filter(states != UNDECIDED)
