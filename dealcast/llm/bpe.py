"""Byte-level BPE encoding and decoding of DataFrames using a tokenization automaton.

The merges are compiled once and serialized to the executors with the job; their size depends only on the vocabulary.
Tasks pre-tokenize texts into words and run the automaton on each cache miss. Decoding concatenates the transition
labels that correspond to the token IDs. No shuffle is required.
"""

import json
import re
import sys
from array import array
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.llm.arrays import merge_spans
from dealcast.llm.batches import Texts, from_lists, map_bytes, to_lists, encode_utf8
from dealcast.llm.bpe_automaton import TokenAutomaton

# The byte-level BPE pre-tokenization pattern, with placeholders for the letter, number and whitespace classes.
WORD_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
# The characters with Unicode's White_Space property.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A task clears its word cache when the estimated size exceeds this many bytes.
WORD_CACHE_BYTES = 1 << 26

_CACHE_ENTRY_BYTES = 160
_NON_BMP_PATTERN = re.compile(r"[^\x00-\uffff]")


def _compile_word_pattern(max_code_point: int) -> re.Pattern:
    """Compile the pre-tokenization pattern for texts with code points up to ``max_code_point``.

    Uses Arrow's Unicode tables because they match those of the ``tokenizers`` library, whereas Python's lag behind.
    """
    code_points = np.r_[0:0xD800, 0xE000 : max_code_point + 1]
    chars = pa.array(map(chr, code_points.tolist()), pa.string(), size=len(code_points))

    def build_char_class(mask: pa.Array) -> str:
        starts = code_points[mask.to_numpy(zero_copy_only=False)]
        return "".join(
            f"{chr(start)}-{chr(stop - 1)}"
            for start, stop in zip(*merge_spans(starts, starts + 1))
        )

    letters = build_char_class(pc.utf8_is_alpha(chars))
    numbers = build_char_class(pc.utf8_is_numeric(chars))
    return re.compile(WORD_PATTERN.format(L=letters, N=numbers, S=WHITE_SPACE))


def _build_byte_decoder() -> dict[int, int]:
    """Map the code points from 256 up, which vocabulary files use for space and non-printable bytes, back to bytes."""
    escaped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {256 + index: byte for index, byte in enumerate(escaped_bytes)}


class _WordCache(dict):
    """A cache of packed token IDs by word, populated by the automaton on a miss."""

    def __init__(self, automaton: TokenAutomaton):
        super().__init__()
        self.automaton = automaton
        self.size = 0

    def __missing__(self, word: str) -> bytes:
        if self.size > WORD_CACHE_BYTES:
            self.clear()
            self.size = 0
        ids = self[word] = array("I", self.automaton.path(word.encode())).tobytes()
        self.size += _CACHE_ENTRY_BYTES + len(word) + len(ids)
        return ids


class Tokenizer:
    """A byte-level BPE tokenizer. Token IDs are packed as little-endian unsigned 32-bit integers."""

    def __init__(
        self,
        vocabulary: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int],
    ):
        self.words = _WordCache(TokenAutomaton(vocabulary, merges))
        self.special = {
            text: token_id.to_bytes(4, "little")
            for text, token_id in special_tokens.items()
        }
        # Character classes within the Basic Multilingual Plane compile to bitmaps, which are several times faster.
        self.basic_pattern = _compile_word_pattern(0xFFFF)
        self.full_pattern = _compile_word_pattern(sys.maxunicode)
        alternation = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self.special_pattern = re.compile(f"({alternation or '(?!)'})")
        id_to_token = {token_id: token for token, token_id in vocabulary.items()}
        id_to_token |= {
            token_id: text.encode() for text, token_id in special_tokens.items()
        }
        # The last entry is an empty sentinel for unknown IDs.
        self.labels = pa.array(
            [id_to_token.get(i, b"") for i in range(max(id_to_token) + 2)],
            pa.large_binary(),
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "Tokenizer":
        """Load and compile a ``tokenizers`` JSON file. Raise ``ValueError`` unless it is plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
        ]
        unsupported += map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        )
        unsupported += [
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ]
        if (
            model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        byte_decoder = _build_byte_decoder()
        token_bytes = {
            token: token.translate(byte_decoder).encode("latin-1")
            for token in model["vocab"]
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            {
                token_bytes[token]: token_id
                for token, token_id in model["vocab"].items()
            },
            [(token_bytes[left], token_bytes[right]) for left, right in merges],
            {token["content"]: token["id"] for token in added_tokens},
        )

    def encode_text(self, text: str) -> bytes:
        """Encode one text as packed token IDs. Special token strings are mapped to their reserved IDs."""
        word_pattern = (
            self.full_pattern if _NON_BMP_PATTERN.search(text) else self.basic_pattern
        )
        return b"".join(
            self.special.get(part)
            or b"".join(map(self.words.__getitem__, word_pattern.findall(part)))
            for part in self.special_pattern.split(text)
        )

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                self.encode_text(text.decode(errors="replace"))
                for text in texts.to_pylist()
            ],
            pa.binary(),
        )

    def decode_batch(self, ids: pa.Array) -> pa.Array:
        """Decode packed token IDs to texts. Unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        packed = Texts.of(ids)
        tokens = Texts.of(
            self.labels.take(np.minimum(packed.data.view("<u4"), len(self.labels) - 1))
        )
        text_bytes = Texts(tokens.data, tokens.offsets[packed.offsets // 4]).to_arrow()
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )


def encode(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Encode text as packed token IDs without adding tokens, truncating or padding. Null or empty text gives no IDs."""
    return map_bytes(encode_utf8(text), tokenizer.encode_batch, "binary")


def decode(ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode packed token IDs to text, including special tokens. Null gives an empty string."""
    return map_bytes(F.coalesce(ids, F.lit(b"")), tokenizer.decode_batch, "string")


def unpack_ids(ids: Column | str) -> Column:
    """Unpack binary token IDs into an integer array. Null gives an empty array."""

    def unpack(batch: pa.Array) -> pa.Array:
        packed = Texts.of(batch)
        return to_lists(packed.data.view("<i4"), packed.offsets // 4)

    return map_bytes(F.coalesce(ids, F.lit(b"")), unpack, "array<int>")


def pack_ids(ids: Column | str) -> Column:
    """Pack an integer array of token IDs into binary, dropping nulls."""

    def pack(batch: pa.Array) -> pa.Array:
        values, offsets = from_lists(batch)
        return Texts(values.astype("<u4").view(np.uint8), 4 * offsets).to_arrow()

    return F.arrow_udf(pack, "binary")(F.array_compact(F.coalesce(ids, F.array())))


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode every ``text`` in one pass, returning ``doc_id, n_tokens, ids`` (packed) and ``decoded``.

    Null text is treated as empty. Each input row produces one output row, even if it is a duplicate or has a null
    ``doc_id``. Other columns are ignored, and empty input gives empty output.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode_batch(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer.decode_batch(ids)], ["ids", "decoded"]
        )

    tokenized_df = docs.select(
        "doc_id",
        map_bytes(
            encode_utf8("text"), encode_and_decode, "ids binary, decoded string"
        ).alias("coded"),
    )
    return tokenized_df.select(
        "doc_id", (F.length("coded.ids") / 4).cast("long").alias("n_tokens"), "coded.*"
    )
