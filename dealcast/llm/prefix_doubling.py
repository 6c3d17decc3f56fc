"""Distributed prefix doubling to find suffixes that share a fixed-length prefix with an earlier suffix.

Positions are initially ranked by their first few bytes. Each round pairs a position's rank with the rank at a fixed
offset, sorts the pairs in Spark, and assigns equal pairs the same new rank: the position of their first occurrence.
The ranked prefix length doubles every round until it reaches the threshold. A suffix is discarded as soon as any part
of its prefix is known to be unique (Dementiev et al., "Better External Memory Suffix Array Construction", 2008).

Between rounds, ranks are stored in blocks of contiguous positions, so looking up the rank at an offset needs no join.
Each block deduplicates its pairs before the shuffle, so even the most frequent pair produces only one row per block.
Those rows are streamed, so no task holds all occurrences of a pair in memory.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.llm.arrays import (
    merge_spans,
    concat_ranges,
    run_start_mask,
    run_offsets,
    hash_windows,
)
from dealcast.llm.batches import Texts, chunks, iter_row_slices
from dealcast.sources.scratch import Store

# Maximum prefix length for the initial ranks. These are 64-bit hashes, so computing them needs no shuffle.
SEED_BYTES = 32
BLOCK_BYTES = 1 << 18

# A position packs the range partition ID, the block number within that partition, and the byte index within the block.
_INDEX_BITS = 20
_BLOCK_BITS = 20
_BLOCKS = "block long, fragments binary, text binary, suffixes binary, ranks binary"
_FRAGMENT = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("index", "<i4")])


class _DoublingRound(NamedTuple):
    """A round that extends ranks from ``known`` to ``known + offset`` bytes at ``distances`` from active suffixes."""

    known: int
    offset: int
    distances: tuple[int, ...]

    def reads(self) -> tuple[int, ...]:
        return tuple(
            sorted(
                {
                    distance + shift
                    for distance in self.distances
                    for shift in (0, self.offset)
                }
            )
        )


def _plan_rounds(length: int, seed_bytes: int) -> list[_DoublingRound]:
    rounds, distances = [], (0,)
    while length > seed_bytes or not rounds:
        rounds.insert(0, _DoublingRound((length + 1) // 2, length // 2, distances))
        length = rounds[0].known
        distances = rounds[0].reads()
    return rounds


def find_later_occurrences(
    fragments: DataFrame, length: int, store: Store, seed_bytes: int = SEED_BYTES
) -> DataFrame:
    """Return ``doc_id, start, stop`` spans covering every ``length``-byte substring that has an earlier occurrence.

    ``fragments`` is a materialized table of ``doc_id, start, text``, with texts of ``length`` to ``BLOCK_BYTES`` bytes.
    Every substring contained in a fragment is considered. No occurrence may be contained in more than one fragment.
    """
    sorted_df = fragments.repartitionByRange("doc_id", "start").sortWithinPartitions(
        "doc_id", "start"
    )
    blocks = sorted_df.withColumn("range", F.spark_partition_id()).mapInArrow(
        partial(_pack_fragments, length), _BLOCKS
    )
    for step in _plan_rounds(length, seed_bytes):
        blocks = store(blocks)
        pairs = blocks.mapInArrow(
            partial(_emit_rank_pairs, step), "rank long, next_rank long, position long"
        )
        sorted_pairs = pairs.repartition("rank", "next_rank").sortWithinPartitions(
            "rank", "next_rank", "position"
        )
        updates = store(
            sorted_pairs.mapInArrow(
                _rerank, "block long, indexes binary, new_ranks binary"
            )
        )
        updates = updates.groupBy("block").agg(
            F.collect_list(F.struct("indexes", "new_ranks")).alias("replies")
        )
        blocks = blocks.join(updates, "block", "left").mapInArrow(
            partial(_apply_rank_updates, step), _BLOCKS
        )
    return store(blocks).mapInArrow(
        partial(_emit_repeated_spans, length), "doc_id long, start int, stop int"
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch[i : i + 1].to_pylist()[0]


def _build_block_row(
    block: int,
    fragments: bytes,
    suffixes: np.ndarray,
    text: bytes = b"",
    ranks: bytes = b"",
) -> pa.RecordBatch:
    row = {
        "block": block,
        "fragments": fragments,
        "text": text,
        "suffixes": np.packbits(suffixes).tobytes(),
    }
    return pa.RecordBatch.from_pylist([row | {"ranks": ranks}])


def _pack_fragments(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate sorted fragments into blocks so that positions follow corpus order."""
    block_number = 0
    for batch in batches:
        for row_slice in iter_row_slices(Texts.of(batch["text"]).offsets, BLOCK_BYTES):
            chunk = batch[row_slice]
            texts = Texts.of(chunk["text"])
            fields = [
                chunk["doc_id"].to_numpy(),
                chunk["start"].to_numpy(),
                texts.offsets[:-1],
            ]
            active = np.zeros(len(texts.data), bool)
            active[
                concat_ranges(texts.offsets[:-1], np.diff(texts.offsets) - length + 1)
            ] = True
            if block_number >> _BLOCK_BITS:
                raise OverflowError(
                    "too much text for one partition; raise spark.sql.shuffle.partitions"
                )
            block = chunk["range"][0].as_py() << _BLOCK_BITS | block_number
            yield _build_block_row(
                block,
                np.rec.fromarrays(fields, _FRAGMENT).tobytes(),
                active,
                texts.data.tobytes(),
            )
            block_number += 1


def _active_suffix_mask(row: dict) -> np.ndarray:
    return np.unpackbits(np.frombuffer(row["suffixes"], np.uint8)).view(bool)


def _shift_suffix_indices(
    suffixes: np.ndarray, distances: tuple[int, ...]
) -> np.ndarray:
    """Return the sorted, distinct indices obtained by shifting each active suffix by each of ``distances``."""
    shifted_mask = np.zeros(len(suffixes), bool)
    for distance in distances:
        shifted_mask[distance:] |= suffixes[: len(suffixes) - distance]
    return np.flatnonzero(shifted_mask)


def _sort_rank_pairs(
    row: dict, step: _DoublingRound
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rank, next rank and index of each block position ranked in this round, sorted by those keys."""
    active = _active_suffix_mask(row)
    if row["text"]:
        ranks = hash_windows(np.frombuffer(row["text"], np.uint8), step.known).view(
            np.int64
        )
    else:
        ranks = np.arange(len(active))
        ranks[_shift_suffix_indices(active, step.reads())] += np.frombuffer(
            row["ranks"], "<i8"
        )
    indices = _shift_suffix_indices(active, step.distances)
    indices = indices[np.lexsort((ranks[indices + step.offset], ranks[indices]))]
    return ranks[indices], ranks[indices + step.offset], indices


def _emit_rank_pairs(
    step: _DoublingRound, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        rank, next_rank, indices = _sort_rank_pairs(row, step)
        pairs = {
            "rank": rank,
            "next_rank": next_rank,
            "position": row["block"] << _INDEX_BITS | indices,
        }
        yield pa.record_batch(pairs).filter(run_start_mask(rank, next_rank))


def _prepend_run_starts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield chunks of sorted pairs, prepending the first row of the previous chunk's last run of equal pairs."""
    carryover = []
    for chunk in chunks(batches):
        pairs = pa.concat_batches([*carryover, chunk])
        carryover = [
            pairs.slice(
                run_offsets(pairs["rank"].to_numpy(), pairs["next_rank"].to_numpy())[
                    -2
                ],
                1,
            )
        ]
        yield pairs


def _rerank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit per-block rank updates for pairs that occur in more than one block.

    Ranks are shuffled and stored as deltas from their index, which are constant within a repeat and compress well.
    """
    for pairs in _prepend_run_starts(batches):
        positions = pairs["position"].to_numpy()
        offsets = run_offsets(pairs["rank"].to_numpy(), pairs["next_rank"].to_numpy())
        run_starts = offsets[:-1][np.diff(offsets) > 1]
        counts = np.diff(offsets)[np.diff(offsets) > 1]
        shared_positions = positions[concat_ranges(run_starts, counts)]
        ranks = np.repeat(positions[run_starts], counts)
        order = np.argsort(shared_positions)
        blocks, indices = np.divmod(shared_positions[order], 1 << _INDEX_BITS)
        offsets = run_offsets(blocks)
        yield pa.record_batch(
            {
                "block": blocks[offsets[:-1]],
                "indexes": Texts(
                    indices.astype("<i4").view(np.uint8), 4 * offsets
                ).to_arrow(),
                "new_ranks": Texts(
                    (ranks[order] - indices).astype("<i8").view(np.uint8), 8 * offsets
                ).to_arrow(),
            }
        )


def _apply_rank_updates(
    step: _DoublingRound, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Update each block's ranks and discard suffixes whose prefix contains a globally unique substring."""
    for row in _rows(batches):
        active, updates = _active_suffix_mask(row), row["replies"] or []
        updated = np.frombuffer(
            b"".join(update["indexes"] for update in updates), "<i4"
        )
        ranks = row["block"] << _INDEX_BITS | np.arange(len(active))
        is_repeated = np.zeros(len(active), bool)
        ranks[updated] = updated + np.frombuffer(
            b"".join(update["new_ranks"] for update in updates), "<i8"
        )
        is_repeated[updated] = True

        rank, next_rank, indices = _sort_rank_pairs(row, step)
        offsets = run_offsets(rank, next_rank)
        first_indices = indices[offsets[:-1]]
        counts = np.diff(offsets)
        ranks[indices] = np.repeat(ranks[first_indices], counts)
        is_repeated[indices] = np.repeat(
            is_repeated[first_indices] | (counts > 1), counts
        )
        for distance in step.distances:
            active[: len(active) - distance] &= is_repeated[distance:]
        if len(retained_indices := _shift_suffix_indices(active, step.distances)):
            rank_deltas = (ranks[retained_indices] - retained_indices).astype("<i8")
            yield _build_block_row(
                row["block"], row["fragments"], active, ranks=rank_deltas.tobytes()
            )


def _emit_repeated_spans(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        is_first = np.frombuffer(row["ranks"], "<i8") == row["block"] << _INDEX_BITS
        repeat_starts = np.flatnonzero(_active_suffix_mask(row))[~is_first]
        fragments = np.frombuffer(row["fragments"], _FRAGMENT)
        fragment_idx = np.searchsorted(fragments["index"], repeat_starts, "right") - 1
        # Offset by the fragment index so that spans from adjacent fragments are not merged.
        starts, stops = merge_spans(
            repeat_starts + fragment_idx, repeat_starts + fragment_idx + length
        )
        fragment_idx = fragment_idx[
            np.searchsorted(repeat_starts + fragment_idx, starts)
        ]
        shifts = (
            fragments["start"][fragment_idx]
            - fragments["index"][fragment_idx]
            - fragment_idx
        )
        spans = {
            "start": (starts + shifts).astype(np.int32),
            "stop": (stops + shifts).astype(np.int32),
        }
        yield pa.record_batch({"doc_id": fragments["doc_id"][fragment_idx]} | spans)
