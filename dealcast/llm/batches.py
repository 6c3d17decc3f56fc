"""Utilities for passing Spark's Arrow batches to NumPy code in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from dealcast.llm.arrays import run_offsets, hash_spans

# Slice size for kernels that produce several values per input byte, chosen to keep the working set in the CPU cache.
SLICE_BYTES = 1 << 18
# Approximate batch size for processing sorted rows.
CHUNK_BYTES = 1 << 23


class WordHashes(NamedTuple):
    """Word hashes for a batch of texts. The hashes of text i are ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray


class Texts(NamedTuple):
    """A batch of texts in one contiguous byte buffer. Text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of a string or binary column, which must not contain nulls."""
        array = to_contiguous_array(column).cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def words(self, translation_table: bytes) -> WordHashes:
        """Hash the words of each text. ``translation_table`` normalizes word bytes and maps delimiters to spaces."""
        data = np.frombuffer(self.data.tobytes().translate(translation_table), np.uint8)
        in_word = data != ord(" ")
        mid_word = np.zeros(len(data) + 1, bool)
        mid_word[1:-1] = in_word[:-1] & in_word[1:]
        mid_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~mid_word[:-1])
        stops = np.flatnonzero(in_word & ~mid_word[1:]) + 1
        return WordHashes(
            hash_spans(data, starts, stops), np.searchsorted(starts, self.offsets)
        )


# Translation table for splitting words on ASCII whitespace only.
UNSPACED = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_matrix(column: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Convert a non-empty column of equal-length binary values to a matrix with one row per value."""
    return Texts.of(column).data.view(dtype).reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Pack each row of a matrix into one binary value."""
    data = np.ascontiguousarray(matrix).view(np.uint8)
    return Texts(data.ravel(), np.arange(len(data) + 1) * data.shape[1]).to_arrow()


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list column, which must not contain nulls."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.flatten().to_numpy(), offsets - offsets[0]


def iter_row_slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole rows, each with at most ``size`` elements excluding its last row."""
    return (
        slice(start, stop)
        for start, stop in pairwise(run_offsets(offsets[:-1] // size).tolist())
    )


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce a stream into batches of about ``CHUNK_BYTES``, ignoring group boundaries."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream sorted by numeric ``keys`` into large batches that never split a group."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffered_bytes >= CHUNK_BYTES and (
            boundary := run_offsets(*(batch[key].to_numpy() for key in keys))[-2]
        ):
            yield pa.concat_batches([*buffer, batch[:boundary]])
            buffer, buffered_bytes, batch = [], 0, batch[boundary:]
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def map_bytes(
    values: Column,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to a non-null binary column in slices of about ``size`` bytes, without splitting values."""

    def apply_kernel(batch: pa.Array) -> pa.Array:
        batch = to_contiguous_array(batch)
        return pa.concat_arrays(
            [
                kernel(batch[rows])
                for rows in iter_row_slices(Texts.of(batch).offsets, size)
            ]
        )

    return F.arrow_udf(apply_kernel, return_type)(values)
