"""Detect each host's template: the token n-grams ("runs") shared by many of its distinct pages.

The token streams of a host's pages are concatenated, and a suffix array groups identical n-grams. Hosts too large for
one task are sharded. Each shard emits the n-grams whose local page frequency exceeds half the required share, and
Spark sums the partial counts. The undercount is at most that half share of the host's pages, so no frequent n-gram is
missed. If the undercount could change whether an n-gram meets a threshold, it is recounted over all pages. The result
matches that of a single suffix array over the whole host, regardless of sharding.

Template size is bounded regardless of host size: at most ``mean tokens per page / share`` n-grams can reach ``share``.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
)
from dealcast.llm.batches import (
    UNSPACED,
    Texts,
    to_contiguous_array,
    iter_row_slices,
    to_lists,
)
from dealcast.operators.dedup import union_all
from dealcast.operators.joins import lookup_join
from dealcast.sources.scratch import Store, materialize, working_tables

# Target shard size in distinct pages or bytes of visible text, whichever is reached first.
SHARD_PAGES = 256
SHARD_BYTES = 1 << 22
# Hosts are processed in sequential batches to limit how much text is held in shuffle files at once.
NUM_HOST_BATCHES = 4


@dataclass(frozen=True)
class FrequencyThreshold:
    """Minimum frequency of an n-gram: a ``share`` of the host's distinct pages, and at least ``pages`` of them."""

    share: float
    pages: int

    def of(self, page_count_col: str) -> Column:
        return F.greatest(F.ceil(self.share * F.col(page_count_col)), F.lit(self.pages))


class TokenStream:
    """The concatenated tokens of several pages, with separator 0 before each block and after each page's last block.

    Page i's blocks start at ``block_offsets[i]`` and block j's words at ``word_offsets[j]``. ``places`` holds each
    word's position in ``tokens``. N-grams never cross page boundaries; those of page i start at
    ``starts[run_offsets[i]:run_offsets[i + 1]]``.
    """

    def __init__(self, pages: pa.Array | pa.ChunkedArray, ngram_size: int):
        self.blocks = to_contiguous_array(pages).flatten()
        self.run_tokens = ngram_size
        self.block_offsets = counts_to_offsets(
            to_contiguous_array(pages).value_lengths().to_numpy()
        )
        words, self.word_offsets = Texts.of(self.blocks).words(UNSPACED)
        word_counts = np.diff(self.word_offsets)
        is_last_block = np.roll(
            run_start_mask(offsets_to_row_indices(self.block_offsets)), -1
        )
        offsets = counts_to_offsets(1 + word_counts + is_last_block)
        self.places = concat_ranges(offsets[:-1] + 1, word_counts)
        self.tokens = np.zeros(offsets[-1], np.uint64)
        self.tokens[self.places] = words
        page_offsets = offsets[self.block_offsets]
        ngram_counts = np.maximum(np.diff(page_offsets) - ngram_size + 1, 0)
        self.starts = concat_ranges(page_offsets[:-1], ngram_counts)
        self.run_offsets = counts_to_offsets(ngram_counts)

    def run_hashes(self, starts: np.ndarray) -> np.ndarray:
        """Return 64-bit hashes of the n-grams at ``starts``, used to identify them across tasks."""
        hashes = np.full(len(starts), GOLDEN_RATIO_64)
        for shift in range(self.run_tokens):
            hashes = mix64(hashes + self.tokens[starts + shift])
        return hashes.view(np.int64)


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens and return their start positions and dense ranks."""
    suffixes, prefix_length = np.argsort(tokens), 1
    sorted_ranks = np.cumsum(run_start_mask(tokens[suffixes]))
    while prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        ranks = np.zeros(len(tokens) + step, np.int64)
        ranks[suffixes] = sorted_ranks
        sort_keys = ranks[:-step] * (len(tokens) + 1) + ranks[step:]
        suffixes = np.argsort(sort_keys)
        prefix_length = prefix_length + step
        sorted_ranks = np.cumsum(run_start_mask(sort_keys[suffixes]))
    return suffixes, sorted_ranks


def find_host_templates(
    pages: DataFrame,
    ngram_size: int,
    thresholds: dict[str, FrequencyThreshold],
    shard_pages: int = SHARD_PAGES,
) -> DataFrame:
    """Return one row per ``host`` that has a template, with a column of sorted n-gram hashes per named threshold.

    ``pages`` must be materialized, with a unique ``row`` id, ``host``, ``blocks``, their size in ``bytes`` and their
    ``content`` hash. A host's pages are deduplicated by ``identity``, keeping the one with the smallest ``content``.
    """
    min_counts = [threshold.of("host_pages") for threshold in thresholds.values()]
    count = F.col("count")
    prune_fraction = min(threshold.share for threshold in thresholds.values()) / 2
    with working_tables(pages.sparkSession) as store:
        canonical_page = F.min_by(F.struct("row", "bytes"), "content").alias("first")
        deduped_df = store(pages.groupBy("host", "identity").agg(canonical_page))
        hosts_df = deduped_df.groupBy("host").agg(
            F.count("*").alias("host_pages"),
            F.ceil(
                F.greatest(
                    F.count("*") / shard_pages, F.sum("first.bytes") / SHARD_BYTES
                )
            ).alias("shards"),
        )
        hosts_df = hosts_df.withColumn("fewest", F.array_min(F.array(*min_counts)))
        hosts_df = store(hosts_df.filter(F.col("host_pages") >= F.col("fewest")))
        assignments_df = lookup_join(
            deduped_df, hosts_df, "host", "inner", "host_pages"
        )
        assignments_df = assignments_df.withColumn(
            "shard", F.pmod("identity", "shards")
        )
        assignments_df = store(
            assignments_df.select("first.row", "host", "shard", "host_pages", "fewest")
        )

        shard_counts_df = union_all(
            store(
                _find_frequent_ngrams_per_shard(
                    pages, assignments_df, host_batch, ngram_size, prune_fraction
                )
            )
            for host_batch in range(NUM_HOST_BATCHES)
        )
        counts_df = shard_counts_df.groupBy("host", "run").agg(
            F.sum(count).alias("count")
        )
        upper_bound = count + F.when(
            F.col("shards") > 1, F.ceil(prune_fraction * F.col("host_pages"))
        ).otherwise(0)
        is_borderline = F.array_contains(
            F.array(
                *(
                    (count < min_count) & (upper_bound >= min_count)
                    for min_count in min_counts
                )
            ),
            True,
        )
        counts_df = lookup_join(
            counts_df, hosts_df, "host", "inner", "host_pages"
        ).filter(upper_bound >= F.col("fewest"))
        counts_df = store(
            counts_df.select(
                "host", "host_pages", "run", "count", is_borderline.alias("doubtful")
            )
        )

        final_counts_df = _recount_borderline_ngrams(
            counts_df,
            assignments_df,
            pages.select("row", "blocks", "bytes"),
            ngram_size,
            store,
        )
        template_aggs = [
            F.sort_array(F.collect_list(F.when(count >= min_count, F.col("run"))))
            for min_count in min_counts
        ]
        return materialize(
            final_counts_df.groupBy("host")
            .agg(*template_aggs)
            .toDF("host", *thresholds)
        )


def _find_frequent_ngrams_per_shard(
    pages: DataFrame,
    assignments_df: DataFrame,
    host_batch: int,
    ngram_size: int,
    prune_fraction: float,
) -> DataFrame:
    """Return the frequent n-grams of every shard in one batch of hosts."""
    in_batch = F.pmod(F.xxhash64("host"), F.lit(NUM_HOST_BATCHES)) == host_batch
    shards = (
        pages.filter(in_batch)
        .select("row", "blocks")
        .join(assignments_df.filter(in_batch), "row")
        .groupBy("host", "shard")
    )
    return shards.applyInArrow(
        lambda shard: _find_frequent_ngrams(shard, ngram_size, prune_fraction),
        "host string, run long, count long",
    )


def _find_frequent_ngrams(
    shard: pa.Table, ngram_size: int, prune_fraction: float
) -> pa.Table:
    """Return the n-grams that occur in more than ``prune_fraction`` of the shard's pages, with their page counts.

    Skips n-grams that could not meet a threshold even if they occurred in all of the host's other pages.
    """
    stream = TokenStream(shard["blocks"], ngram_size)
    n_pages = len(shard)
    suffixes, ranks = build_suffix_array(stream.tokens, ngram_size)
    page_indices = np.full(len(suffixes), -1)
    page_indices[stream.starts] = offsets_to_row_indices(stream.run_offsets)
    is_full_ngram = page_indices[suffixes] >= 0
    suffixes = suffixes[is_full_ngram]
    ranks = ranks[is_full_ngram]
    is_group_start = run_start_mask(ranks)
    counts = np.bincount(
        ranks[run_start_mask(np.sort(ranks * n_pages + page_indices[suffixes]))]
    )[ranks[is_group_start]]

    n_other_pages = shard["host_pages"][0].as_py() - n_pages
    is_frequent = counts >= max(
        math.floor(prune_fraction * n_pages) + 1,
        shard["fewest"][0].as_py() - n_other_pages,
    )
    ngram_columns = {
        "run": stream.run_hashes(suffixes[is_group_start][is_frequent]),
        "count": counts[is_frequent],
    }
    return pa.table(
        {"host": pa.repeat(shard["host"][0], is_frequent.sum())} | ngram_columns
    )


def _recount_borderline_ngrams(
    counts_df: DataFrame,
    assignments_df: DataFrame,
    texts_df: DataFrame,
    ngram_size: int,
    store: Store,
) -> DataFrame:
    """Replace the counts of borderline n-grams with exact counts over all distinct pages of their hosts."""
    host_cols = ["host", "host_pages"]
    resolved_df = counts_df.filter(~F.col("doubtful")).drop("doubtful")
    borderline_df = store(
        counts_df.filter("doubtful")
        .groupBy(*host_cols)
        .agg(F.collect_list("run").alias("runs"))
    )
    if borderline_df.isEmpty():
        return resolved_df
    # Join the n-gram lists last to avoid shuffling a copy for every page.
    affected_rows_df = store(
        lookup_join(
            assignments_df.select("row", "host"),
            borderline_df,
            "host",
            "left_semi",
            "host_pages",
        )
    )
    pages_df = lookup_join(
        texts_df.join(affected_rows_df, "row"),
        borderline_df,
        "host",
        "inner",
        "host_pages",
    )
    hash_ngrams_udf = F.arrow_udf(
        lambda blocks, byte_sizes: _hash_page_ngrams(blocks, byte_sizes, ngram_size),
        "array<long>",
    )
    matches_df = pages_df.select(
        *host_cols,
        F.explode(F.array_intersect(hash_ngrams_udf("blocks", "bytes"), "runs")).alias(
            "run"
        )
    )
    return resolved_df.unionByName(matches_df.groupBy(*host_cols, "run").count())


def _hash_page_ngrams(
    blocks: pa.Array, byte_sizes: pa.Array, ngram_size: int
) -> pa.Array:
    streams = (
        TokenStream(blocks[row_slice], ngram_size)
        for row_slice in iter_row_slices(counts_to_offsets(byte_sizes.to_numpy()))
    )
    return pa.concat_arrays(
        [
            to_lists(stream.run_hashes(stream.starts), stream.run_offsets)
            for stream in streams
        ]
    )
