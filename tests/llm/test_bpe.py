import hashlib
import itertools
import os
import random
import struct
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from dealcast.llm import bpe, jobs
from dealcast.llm.bpe_automaton import TokenAutomaton
from dealcast.sources.scratch import create_small_table
from tests.llm.corpus import collect_by_id, documents, generate_text

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  we'LL\t\n\n x  y  ",
    "<|endoftext|>",
    "a <|endoftext|><|endoftext|> b<|endof",
    "日本語 🙂‍↔️ ё́\0\x1f\x85",
    "a" * 20_001,
    "-=" * 3000,
    " " * 999,
    "1234567890" * 50,
    generate_text(0, 20_000),
]


@pytest.fixture(scope="module")
def tokenizer():
    return jobs.load_corpus_tokenizer()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    )


def pack_token_ids(reference_tokenizer, text: str | None) -> bytes:
    ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids)


def apply_merges_in_order(word: bytes, merges: list) -> list[bytes]:
    tokens = [bytes([byte]) for byte in word]
    for left, right in merges:
        index = 0
        while index < len(tokens) - 1:
            if (tokens[index], tokens[index + 1]) == (left, right):
                tokens[index : index + 2] = [left + right]
            index += 1
    return tokens


@pytest.mark.parametrize("seed", range(30))
def test_automaton_accepts_exactly_the_canonical_tokenizations(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 8:
        if (left := rng.choice(tokens)) + (right := rng.choice(tokens)) not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    vocabulary = {bytes([byte]): byte for byte in range(256)} | {
        token: i for i, token in enumerate(tokens[2:], 256)
    }
    automaton = TokenAutomaton(vocabulary, merges)
    for sequence in itertools.product(tokens, repeat=3):
        ids, expected = [
            vocabulary[token] for token in sequence
        ], apply_merges_in_order(b"".join(sequence), merges)
        accepted = all(
            map(
                automaton.has_arc,
                [0, *(automaton.targets[token] for token in ids)],
                ids,
            )
        )
        assert accepted == (list(sequence) == expected)
        assert automaton.path(b"".join(sequence)) == [
            vocabulary[token] for token in expected
        ]


@settings(deadline=None, max_examples=300)
@given(
    text=st.text(st.characters(exclude_categories=["Cs"]) | st.sampled_from(" \n'st1."))
)
def test_encoding_matches_reference_tokenizer(tokenizer, library, text):
    assert tokenizer.encode_text(text) == pack_token_ids(library, text)


def test_character_classes_match_reference_tokenizer(tokenizer, library):
    for start in [*range(0, 0xD800, 0x800), *range(0xE000, 0x34000, 0x800)]:
        text = "".join(
            f"a{chr(code)}1{chr(code)}.{chr(code)}\n"
            for code in range(start, start + 0x800)
        )
        expected_lengths = [
            word_end - word_start
            for _, (word_start, word_end) in library.pre_tokenizer.pre_tokenize_str(
                text
            )
        ]
        assert [
            len(word) for word in tokenizer.full_pattern.findall(text)
        ] == expected_lengths


def test_round_trip_handles_edge_cases(spark, tokenizer, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, "no id")]
    expected = [
        (
            doc_id,
            len(pack_token_ids(library, text)) // 4,
            pack_token_ids(library, text),
            text or "",
        )
        for doc_id, text in rows
    ]
    actual = bpe.round_trip(documents(spark, rows), tokenizer).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
    assert bpe.round_trip(documents(spark, []), tokenizer).collect() == []


def test_decodes_id_arrays_including_invalid_sequences(spark, tokenizer, library):
    input_ids = [[15496, 995], [8582], [8582, 15496, 50256], [99_999, 15496], [], None]
    ids_df = create_small_table(spark, [(ids,) for ids in input_ids], "ids array<int>")
    decoded_df = ids_df.select(bpe.decode(bpe.pack_ids("ids"), tokenizer).alias("text"))
    rows = decoded_df.withColumn(
        "ids", bpe.unpack_ids(bpe.encode("text", tokenizer))
    ).collect()
    assert [row.text for row in rows] == [
        library.decode(ids or [], skip_special_tokens=False) for ids in input_ids
    ]
    assert rows[0].ids == input_ids[0]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_digests_match_reference_on_sample_data(spark, tiny_data, library):
    actual = collect_by_id(jobs.token_digests(spark, tiny_data))
    for doc in pq.read_table(f"{tiny_data}/documents.parquet").to_pylist():
        packed_ids = pack_token_ids(library, doc["text"])
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (packed_ids, doc["text"].encode())
        ]
        assert actual.pop(doc["doc_id"])[1:] == (len(packed_ids) // 4, *digests)
    assert not actual
