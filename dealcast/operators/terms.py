"""Vocabularies and TF-IDF weights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealcast.functions.text import TERM_PATTERN, tokenize
from dealcast.operators.joins import fits_broadcast, lookup_join, materialize_if_needed
from dealcast.operators.ordering import head_rows


def term_frequencies(
    documents: DataFrame, column: str, pattern: str = TERM_PATTERN
) -> DataFrame:
    """Count the occurrences of each ``term`` across all documents as ``term_count``."""
    terms = documents.select(F.explode(tokenize(F.col(column), pattern)).alias("term"))
    return terms.groupBy("term").agg(F.count("*").alias("term_count"))


def fit_vocabulary(
    documents: DataFrame, column: str, pattern: str = TERM_PATTERN
) -> DataFrame:
    """Compute ``term_count``, ``doc_count`` and the smoothed ``idf``, ln((1 + n) / (1 + doc_count)) + 1, per ``term``.

    Each document emits its distinct terms followed by all its terms, so one aggregation yields both counts and only
    partial sums are shuffled. n is the total row count, including rows without text.
    """
    tokenized_df = documents.select(
        tokenize(F.col(column), pattern).alias("all")
    ).withColumn("once", F.array_distinct("all"))
    terms = tokenized_df.select(
        F.size("once").alias("n_once"),
        F.posexplode(F.concat("once", "all")).alias("place", "term"),
    )
    is_distinct_entry = F.col("place") < F.col("n_once")
    counts = terms.groupBy("term").agg(
        F.count_if(~is_distinct_entry).alias("term_count"),
        F.count_if(is_distinct_entry).alias("doc_count"),
    )
    n_documents = documents.agg(F.count("*")).scalar()
    return counts.withColumn(
        "idf", F.log((1 + n_documents) / (1 + F.col("doc_count"))) + 1
    )


def top_terms(counts: DataFrame, k: int, stop_words: DataFrame) -> DataFrame:
    """Return the ``k`` most frequent terms and their ``rank``, excluding stop words. Ties sort by term, ascending."""
    return head_rows(
        counts.join(stop_words.toDF("term"), "term", "left_anti"),
        k,
        [F.desc("term_count"), "term"],
    )


def _count_terms_per_document(
    documents: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Compute ``term_count`` per document and ``term``. Run-length encoding the sorted terms avoids an aggregation."""
    terms = documents.select(
        *keys, F.sort_array(tokenize(F.col(column), TERM_PATTERN)).alias("_terms")
    )
    run_ends = F.transform(
        "_terms",
        lambda term, i: F.when(~term.eqNullSafe(F.get("_terms", i + 1)), i + 1),
    )
    run_ends_df = terms.withColumn("_ends", F.array_compact(run_ends))
    # With an inner explode, the optimizer would add a non-empty filter that tokenizes every document again.
    runs = run_ends_df.select(
        "*", F.posexplode_outer("_ends").alias("_run", "_end")
    ).dropna(subset="_end")
    run_length = F.col("_end") - F.coalesce(F.get("_ends", F.col("_run") - 1), F.lit(0))
    return runs.select(
        *keys,
        F.get("_terms", F.col("_end") - 1).alias("term"),
        run_length.cast("long").alias("term_count")
    )


def tfidf_weights(
    documents: DataFrame, keys: Sequence[str], column: str, vocabulary: DataFrame
) -> DataFrame:
    """Return a sparse TF-IDF matrix: ``term_count`` and L2-normalized ``weight`` per document and vocabulary term."""
    texts = documents.select(*keys, column)
    vocabulary = materialize_if_needed(vocabulary.select("term", "idf", "doc_count"))
    if fits_broadcast(vocabulary):
        # The norm needs a document's terms in one partition, and raw text is cheaper to shuffle than exploded terms.
        texts = texts.repartition(*keys)
    counts = _count_terms_per_document(texts, keys, column)
    tfidf = F.col("term_count") * F.col("idf")
    l2_norm = F.sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy(*keys)))
    matched_df = lookup_join(counts, vocabulary, "term", "inner", frequency="doc_count")
    return matched_df.select(
        *keys, "term", "term_count", (tfidf / l2_norm).alias("weight")
    )
