"""Suffix-array deduplication: remove long substrings that already occur earlier in the corpus."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.llm.arrays import (
    merge_spans,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
)
from dealcast.llm.batches import (
    Texts,
    to_contiguous_array,
    from_lists,
    iter_row_slices,
    to_lists,
    encode_utf8,
)
from dealcast.llm.prefix_doubling import BLOCK_BYTES, SEED_BYTES, find_later_occurrences
from dealcast.llm.repeat_sieve import OPEN, REPEATED, prefilter_repeats
from dealcast.llm.tables import columns, deduplicate_by_key
from dealcast.sources.scratch import materialize, working_tables

MIN_REPEAT_BYTES = 100

# Adjacent OPEN pieces are merged into one fragment if they start within the same aligned byte range of this size.
_FRAGMENT_BYTES = BLOCK_BYTES // 4


def find_repeated_spans(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, seed_bytes: int = SEED_BYTES
) -> DataFrame:
    """Return ``doc_id, start, stop`` spans covering exactly the ``length``-byte substrings that also occur earlier.

    Texts are encoded as UTF-8, and substrings never cross document boundaries. Occurrences are ordered by ``doc_id``
    and then by byte offset, and overlapping occurrences count. The returned spans may overlap. Substrings are
    compared using pairs of 64-bit hashes.

    Null text is treated as empty, and text shorter than ``length`` has no repeats. Rows with a null ``doc_id`` are
    dropped, and duplicate IDs resolve to the greatest text. Other columns are ignored. Empty input gives empty output.
    """
    return _find_repeated_spans(
        deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text"),
        length,
        seed_bytes,
    )


def remove_repeats(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, seed_bytes: int = SEED_BYTES
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, merged ``removed`` spans (``start, stop``) and ``kept`` bytes.

    See :func:`find_repeated_spans` for what is removed and how nulls and duplicate IDs are handled.
    """
    docs = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text")
    joined = docs.join(
        _collect_span_bounds(_find_repeated_spans(docs, length, seed_bytes)),
        "doc_id",
        "left",
    )
    removal = F.arrow_udf(
        _remove_spans, "removed array<struct<start: int, stop: int>>, kept binary"
    )(encode_utf8("text"), _bounds_or_empty())
    result = joined.select(
        "doc_id",
        F.length(encode_utf8("text")).cast("long").alias("n_bytes"),
        removal.alias("cut"),
    )
    return result.select("doc_id", "n_bytes", "cut.*")


def deduplicate_substrings(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from ``text``, preserving all other columns.

    Partial UTF-8 characters left at span boundaries are also removed. Documents that become empty are dropped.
    Documents without repeats are returned unchanged, even if their text is null or empty.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    rows = docs.select("doc_id", F.struct(*columns(docs.columns)).alias("row"))
    joined = rows.join(
        _collect_span_bounds(_find_repeated_spans(docs, length, SEED_BYTES)),
        "doc_id",
        "left",
    )
    # Mark the UDF as nondeterministic so that the filter below does not make Spark evaluate it twice.
    deduped = F.arrow_udf(_remove_spans_and_decode, "string").asNondeterministic()(
        encode_utf8("row.text"), _bounds_or_empty()
    )
    is_unchanged = F.col("bounds").isNull()
    updated_row = F.col("row").withField(
        "text", F.when(F.col("row.text").isNotNull(), deduped)
    )
    return (
        joined.withColumn("row", updated_row)
        .filter(is_unchanged | (F.col("row.text") != ""))
        .select("row.*")
    )


def _find_repeated_spans(docs: DataFrame, length: int, seed_bytes: int) -> DataFrame:
    if not 0 < length <= _FRAGMENT_BYTES or seed_bytes < 1:
        raise ValueError(
            f"length must be between 1 and {_FRAGMENT_BYTES}, and seed_bytes positive"
        )
    texts = docs.select(F.col("doc_id").cast("long"), encode_utf8("text").alias("text"))
    with working_tables(docs.sparkSession) as store:
        pieces = store(prefilter_repeats(texts, length))
        unresolved = texts.join(
            _collect_span_bounds(pieces.filter(F.col("state") == OPEN)), "doc_id"
        )
        fragments = store(
            unresolved.mapInArrow(
                partial(_extract_fragments, length),
                "doc_id long, start int, text binary",
            )
        )
        known_repeats = pieces.filter(F.col("state") == REPEATED).drop("state")
        return materialize(
            find_later_occurrences(fragments, length, store, seed_bytes).union(
                known_repeats
            )
        )


def _collect_span_bounds(spans: DataFrame) -> DataFrame:
    """Collect each document's spans into ``bounds``, a flat array of alternating starts and stops.

    The array size is bounded because a document has fewer spans than bytes.
    """
    return spans.groupBy("doc_id").agg(
        F.flatten(F.collect_list(F.array("start", "stop"))).alias("bounds")
    )


def _bounds_or_empty() -> Column:
    return F.coalesce("bounds", F.array().cast("array<int>"))


def _flatten_spans(
    texts: Texts, bounds: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's text index, and its start and stop as offsets into the concatenated texts."""
    values, offsets = from_lists(bounds)
    text_idx = offsets_to_row_indices(offsets // 2)
    return (
        text_idx,
        values[0::2] + texts.offsets[text_idx],
        values[1::2] + texts.offsets[text_idx],
    )


def _extract_fragments(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes of ``OPEN`` pieces, merging pieces with consecutive windows into one fragment."""
    for batch in batches:
        for row_slice in iter_row_slices(Texts.of(batch["text"]).offsets):
            texts = Texts.of(batch["text"][row_slice])
            text_idx, starts, stops = _flatten_spans(texts, batch["bounds"][row_slice])
            starts, stops = np.sort(starts), np.sort(stops)
            is_start = run_start_mask(text_idx, starts // _FRAGMENT_BYTES)
            is_start[1:] |= starts[1:] != stops[:-1] - length + 1
            text_idx, starts, sizes = (
                text_idx[is_start],
                starts[is_start],
                stops[np.roll(is_start, -1)] - starts[is_start],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(text_idx),
                    "start": (starts - texts.offsets[text_idx]).astype(np.int32),
                    "text": Texts(
                        texts.data[concat_ranges(starts, sizes)],
                        counts_to_offsets(sizes),
                    ).to_arrow(),
                }
            )


def _remove_spans_from_slice(texts: Texts, bounds: pa.ListArray) -> pa.StructArray:
    text_idx, starts, stops = _flatten_spans(texts, bounds)
    # Offset by the text index so that spans from adjacent texts are not merged.
    starts, stops = merge_spans(starts + text_idx, stops + text_idx)
    span_offsets = np.searchsorted(
        starts, texts.offsets + np.arange(len(texts.offsets))
    )
    text_idx = offsets_to_row_indices(span_offsets)
    starts, stops = starts - text_idx, stops - text_idx

    segment_lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(texts.data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    deduped = Texts(
        texts.data[keep_mask],
        texts.offsets - counts_to_offsets(stops - starts)[span_offsets],
    )
    local_bounds = [
        (positions - texts.offsets[text_idx]).astype(np.int32)
        for positions in (starts, stops)
    ]
    removed_spans = to_lists(
        pa.StructArray.from_arrays(local_bounds, ["start", "stop"]), span_offsets
    )
    return pa.StructArray.from_arrays(
        [removed_spans, deduped.to_arrow()], ["removed", "kept"]
    )


def _remove_spans(texts: pa.Array, bounds: pa.Array) -> pa.Array:
    texts, bounds = to_contiguous_array(texts), to_contiguous_array(bounds)
    row_slices = iter_row_slices(Texts.of(texts).offsets)
    return pa.concat_arrays(
        [
            _remove_spans_from_slice(Texts.of(texts[rows]), bounds[rows])
            for rows in row_slices
        ]
    )


def _remove_spans_and_decode(texts: pa.Array, bounds: pa.Array) -> pa.Array:
    deduped = _remove_spans(texts, bounds).field("kept")
    return pa.array(
        (text.as_py().decode(errors="ignore") for text in deduped),
        pa.string(),
        size=len(deduped),
    )
