"""Pipeline that turns raw documents into a tokenized training mix. Part of the ``dealcast.llm`` subpackage.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input columns. Null text is treated as empty, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.llm import (
    bpe,
    chosen_path,
    jobs,
    mixing,
    near_duplicates,
    repeats,
    toxicity,
)
from dealcast.llm.tables import read_table
from dealcast.sources.scratch import materialize, scratch_scope, working_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the fitted lexicon flags as toxic. Each row is classified using only its text."""
    return toxicity.filter_toxic_docs(
        docs, jobs.fit_corpus_lexicon(docs, read_table(spark, data_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ``doc_id``, per cluster of exact or near duplicates. Null IDs are dropped."""
    return near_duplicates.deduplicate_by_cluster(docs, chosen_path.jaccard_join(docs))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove previously seen substrings of 100+ bytes, recompute ``n_chars`` and drop documents left empty."""
    deduplicated = repeats.deduplicate_substrings(docs)
    if "n_chars" not in deduplicated.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the mix, and interleave the sources."""
    return mixing.apply_mix(docs, jobs.build_corpus_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, the packed token ``ids`` and the SHA-256 of the decoded text for each row."""
    tokenized = bpe.round_trip(docs, jobs.load_corpus_tokenizer())
    return tokenized.select(
        "doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_table(spark, data_dir, "documents")
    with working_tables(spark) as store:
        for _, stage in intermediate_stages:
            with scratch_scope(spark):
                docs = store(stage(spark, docs, data_dir))
        return materialize(final_stage(spark, docs, data_dir))
