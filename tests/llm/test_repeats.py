import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from dealcast.llm import batches, jobs, prefix_doubling, repeat_sieve
from dealcast.llm.repeats import remove_repeats, deduplicate_substrings
from dealcast.session import temporary_settings
from dealcast.sources.scratch import materialize, create_small_table
from tests.llm.corpus import (
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
)


def brute_force(texts: dict, min_length: int) -> dict:
    """Remove repeated substrings and return each document's ID, original byte size, removed spans and retained bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                removal_mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        retained = bytes(
            byte
            for byte, removed in zip(data, removal_mask, strict=True)
            if not removed
        )
        results[doc_id] = (
            doc_id,
            len(data),
            [match.span() for match in re.finditer(b"\1+", removal_mask)],
            retained,
        )
    return results


@pytest.fixture(scope="module")
def hard_texts():
    base = generate_text(0, 300)
    passage = generate_text(1, 60)
    ascii_text = generate_text(2, 80).encode("ascii", "ignore").decode()
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 40_000,
        "ab" * 300,
        "é" * 60,
        generate_text(3, 12_000) + passage + generate_text(4, 30),
    ]
    texts += [base] * 20 + [
        replace_random_words(base, seed, 1 + seed % 12) for seed in range(40)
    ]
    texts += [
        f"{generate_text(100 + seed, seed)} {passage} {generate_text(200 + seed, 40 - seed)}"
        for seed in range(41)
    ]
    texts += [
        f"<{ascii_text[:99]}>",
        f"[{ascii_text[:99]}]",
        f"<{ascii_text[100:200]}>",
        f"[{ascii_text[100:200]}]",
        ascii_text[100:200],
    ]
    texts += [
        ascii_text[250:310],
        ascii_text[310:370],
        ascii_text[250:370],
        f"{generate_text(5, 40)}|{generate_text(6, 9)}|{generate_text(5, 40)}",
    ]
    return dict(
        zip(random.Random(0).sample(range(-300, 300), len(texts)), texts, strict=True)
    )


def test_remove_repeats_matches_brute_force(
    spark, as_if_large, monkeypatch, hard_texts
):
    monkeypatch.setattr(prefix_doubling, "BLOCK_BYTES", 3000)
    assert collect_by_id(remove_repeats(documents(spark, hard_texts))) == brute_force(
        hard_texts, 100
    )


@pytest.mark.parametrize(("length", "seed_bytes"), [(1, 1), (13, 1), (17, 9)])
def test_removes_dense_repeats_in_random_text(spark, monkeypatch, length, seed_bytes):
    monkeypatch.setattr(prefix_doubling, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(repeat_sieve, "LOCAL_BYTES", 4000)
    rng = random.Random(length)
    texts = {
        doc_id: "".join(rng.choices("a\0", k=rng.randrange(150)))
        for doc_id in range(200)
    }
    assert collect_by_id(
        remove_repeats(documents(spark, texts), length, seed_bytes)
    ) == brute_force(texts, length)


def test_removes_repeats_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 1)
    monkeypatch.setattr(prefix_doubling, "BLOCK_BYTES", 200)
    monkeypatch.setattr(repeat_sieve, "LOCAL_BYTES", 200)
    texts = {
        doc_id: f"{generate_text(doc_id, doc_id % 7)} {generate_text(100, 25)} {generate_text(200 + doc_id, doc_id % 30)}"
        for doc_id in range(60)
    }
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "13"}
    ):
        assert collect_by_id(remove_repeats(documents(spark, texts))) == brute_force(
            texts, 100
        )


def test_prefix_doubling_matches_brute_force_without_prefilter(spark, hard_texts):
    rows = [
        (doc_id, 0, text.encode())
        for doc_id, text in hard_texts.items()
        if len((text or "").encode()) >= 100
    ]
    fragments = create_small_table(spark, rows, "doc_id long, start int, text binary")
    spans_df = prefix_doubling.find_later_occurrences(
        fragments, 100, materialize, seed_bytes=13
    )
    expected = [
        (doc_id, *span)
        for doc_id, _, spans, _ in brute_force(hard_texts, 100).values()
        for span in spans
    ]
    assert sorted(spans_df.collect()) == expected


def test_job_matches_brute_force_on_sample_data(spark, small_data):
    table = pq.read_table(f"{small_data}/documents.parquet").to_pydict()
    expected = {
        doc_id: (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force(
            dict(zip(table["doc_id"], table["text"], strict=True)), 100
        ).values()
    }
    assert collect_by_id(jobs.repeat_removal(spark, small_data)) == expected


def test_deduplicate_substrings_preserves_columns_and_utf8_boundaries(spark):
    passage = generate_text(0, 40)
    rows = [
        (1, passage + "é"),
        (1, passage + "é"),
        (2, f"new:{passage}è!"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs = documents(spark, [*rows, (None, passage)])
    deduplicated_df = deduplicate_substrings(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == [
        (1, passage + "é"),
        (2, "new:!"),
        (4, None),
        (5, ""),
    ]
