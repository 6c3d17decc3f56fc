import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dealcast.llm import batches
from dealcast.llm.arrays import merge_spans, find_component_roots, hash_windows
from dealcast.llm.batches import UNSPACED, Texts, iter_row_slices, rebatch_by_group


def same_partition(left: list, right: list) -> bool:
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@settings(deadline=None)
@given(st.lists(st.text("ab \n\0é", max_size=40), min_size=1, max_size=6))
def test_words_respect_text_boundaries_and_hash_by_content(texts):
    words = Texts.of(pa.array(["skipped", *texts])[1:]).words(UNSPACED)
    expected = [text.encode().split() for text in texts]
    assert np.diff(words.offsets).tolist() == [
        len(text_words) for text_words in expected
    ]
    assert same_partition(
        words.hashes.tolist(), [word for text_words in expected for word in text_words]
    )


@settings(deadline=None)
@given(st.text("a\0", max_size=80), st.integers(1, 30))
def test_windows_hash_by_content(text, width):
    hashes = hash_windows(np.frombuffer(text.encode(), np.uint8), width)
    assert same_partition(
        hashes.tolist(), [text[i : i + width] for i in range(len(text) - width + 1)]
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6))))
def test_merge_spans_preserves_coverage_and_merges_adjacent_spans(spans):
    starts, sizes = np.array(spans, int).reshape(-1, 2).T
    merged_starts, merged_ends = merge_spans(starts, starts + sizes)
    covered = {
        position for start, size in spans for position in range(start, start + size)
    }
    assert [
        position
        for span in zip(merged_starts, merged_ends, strict=True)
        for position in range(*span)
    ] == sorted(covered)
    assert (merged_starts[1:] > merged_ends[:-1]).all()


def test_shuffled_chain_forms_one_connected_component():
    chain = np.random.default_rng(0).permutation(1000)
    assert find_component_roots(1001, chain[:-1], chain[1:]).tolist() == [0] * 1000 + [
        1000
    ]


def test_row_slices_cover_each_row_once():
    assert list(iter_row_slices(np.array([0, 0, 3, 50, 51, 52, 52]), 10)) == [
        slice(0, 3),
        slice(3, 6),
    ]


def test_rebatching_does_not_split_groups(monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 50)
    keys = np.repeat(np.arange(30), np.arange(30) % 11 + 1)
    input_batches = pa.table({"key": keys}).to_batches(max_chunksize=4)
    chunks = [
        chunk["key"].to_pylist() for chunk in rebatch_by_group(input_batches, "key")
    ]
    assert len(chunks) > 5
    assert [key for chunk in chunks for key in chunk] == keys.tolist()
    assert sum(len(set(chunk)) for chunk in chunks) == 30
