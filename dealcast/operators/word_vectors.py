"""Word embeddings built from co-occurrence counts.

A word's vector is its row of positive pointwise mutual information (PPMI) with context words (Levy and Goldberg, 2014),
reduced in dimension by signed feature hashing, which preserves cosine similarity. This needs only counts and joins.
MLlib's Word2Vec would hold the whole vocabulary in every task, and loses accuracy as partitions are added.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.functions.text import tokenize
from dealcast.operators.joins import lookup_join
from dealcast.sources.scratch import materialize

# Each word is added to its own context with this small weight, so a word with no other context gets a nonzero vector.
_OWN_WEIGHT = 1e-3
# A task flushes its partial counts once it holds this many distinct pairs, which bounds its memory use.
PAIRS_PER_TASK = 3_000_000
_SLICE_TEXTS = 10_000
_ROWS_PER_BATCH = 100_000


def _count_cooccurrences(texts: DataFrame, column: str, window: int) -> DataFrame:
    """Count unordered token pairs (``one`` <= ``other``) that occur at most ``window`` tokens apart.

    Rows with an empty ``one`` hold unigram counts. Each task pre-aggregates its pairs as integer keys, which is
    much cheaper than emitting a row of two strings for every occurrence.
    """

    def encode_pairs(tokens: pa.Array, vocab: pa.Array) -> tuple[np.ndarray, pa.Array]:
        encoded = pa.concat_arrays(
            [vocab, tokens.flatten().cast(vocab.type)]
        ).dictionary_encode()
        ids = encoded.indices.to_numpy()[len(vocab) :].astype(np.int64)
        keys = [ids]
        doc_ids = np.repeat(np.arange(len(tokens)), tokens.value_lengths().fill_null(0))
        for gap in range(1, window + 1):
            pairs = np.minimum(ids[:-gap], ids[gap:]) << 32 | np.maximum(
                ids[:-gap], ids[gap:]
            )
            keys.append(pairs[doc_ids[:-gap] == doc_ids[gap:]])
        return np.concatenate(keys), encoded.dictionary

    def merge_counts(
        keys: np.ndarray, counts: np.ndarray, pending: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        new_keys, new_counts = np.unique(np.concatenate(pending), return_counts=True)
        keys = np.concatenate([keys, new_keys])
        counts = np.concatenate([counts, new_counts])
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        return keys[order[starts]], np.add.reduceat(counts[order], starts)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[0].slice(i, _SLICE_TEXTS)
            for batch in batches
            for i in range(0, len(batch), _SLICE_TEXTS)
        )
        tokens = next(slices, None)
        while tokens is not None:
            vocab, (keys, counts), pending = (
                pa.array([""]),
                np.zeros((2, 0), np.int64),
                [],
            )
            while tokens is not None and len(keys) < PAIRS_PER_TASK:
                pair_keys, vocab = encode_pairs(tokens, vocab)
                pending.append(pair_keys)
                tokens = next(slices, None)
                if tokens is None or sum(map(len, pending)) >= PAIRS_PER_TASK:
                    (keys, counts), pending = merge_counts(keys, counts, pending), []
            for offset in range(0, len(keys), _ROWS_PER_BATCH):
                batch_slice = slice(offset, offset + _ROWS_PER_BATCH)
                left, right = map(vocab.take, np.divmod(keys[batch_slice], 1 << 32))
                yield pa.record_batch(
                    {"one": left, "other": right, "count": counts[batch_slice]}
                )

    partials = texts.select(tokenize(F.col(column))).mapInArrow(
        count_pairs, "one string, other string, count bigint"
    )
    pair = F.least("one", "other").alias("one"), F.greatest("one", "other").alias(
        "other"
    )
    return partials.groupBy(*pair).agg(F.sum("count").alias("count"))


def word_vectors(
    texts: DataFrame, column: str, size: int, min_count: int, window: int
) -> DataFrame:
    """Return ``term``, ``term_count`` and a unit-length ``vector`` for each token seen at least ``min_count`` times."""
    counts = materialize(_count_cooccurrences(texts, column, window))
    is_unigram = F.col("one") == ""
    terms = materialize(
        counts.filter(is_unigram & (F.col("count") >= min_count))
        .drop("one")
        .toDF("term", "term_count")
    )
    symmetric_pairs = F.stack(F.lit(2), "one", "other", "other", "one").alias(
        "term", "context"
    )
    pairs = counts.filter(~is_unigram).select(symmetric_pairs, "count")
    pairs = lookup_join(pairs, terms, "term", "inner", frequency="term_count")
    pairs = lookup_join(
        pairs,
        terms.toDF("context", "context_count"),
        "context",
        "inner",
        frequency="context_count",
    )

    n_tokens = float(terms.agg(F.sum("term_count")).first()[0] or 1)
    expected = F.col("term_count") / n_tokens * F.col("context_count") * window
    # Down-weight rare pairs: a PMI based on one or two occurrences is unreliable, however high it is.
    weighted_pmi = F.log(F.col("count") / expected) * F.log1p("count")
    weighted = pairs.filter(F.col("count") > expected).select(
        "term", "context", weighted_pmi.alias("weight")
    )
    weighted = weighted.union(terms.select("term", "term", F.lit(_OWN_WEIGHT)))

    context_hash = F.xxhash64("context")
    value = (
        F.sum((F.signum(context_hash) * F.col("weight")).cast("decimal(28, 12)"))
        .cast("double")
        .alias("value")
    )
    buckets = weighted.groupBy(
        "term", F.pmod(context_hash, F.lit(size)).cast("int").alias("axis")
    ).agg(value)
    sparse = buckets.groupBy("term").agg(
        F.map_from_entries(F.collect_list(F.struct("axis", "value"))).alias("cells")
    )

    def get_component(axis: Column) -> Column:
        return F.coalesce(F.try_element_at("cells", axis), F.lit(0.0))

    dense = sparse.select(
        "term",
        F.transform(F.sequence(F.lit(0), F.lit(size - 1)), get_component).alias(
            "vector"
        ),
    )
    with_norm = dense.withColumn(
        "length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    )
    unit_vector = F.transform("vector", lambda x: x / F.col("length")).alias("vector")
    return terms.join(with_norm, "term").select("term", "term_count", unit_vector)
