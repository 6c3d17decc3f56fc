"""Build verified near-duplicate clusters from the candidate buckets assigned by ``banding`` or ``chosen_path``.

1. Deduplicate documents with identical shingle sets, keeping the smallest id, so exact duplicates add no further work.
2. Within each bucket, compare signatures against a relaxed threshold to form candidate clusters.
3. Within each candidate cluster, verify links using the exact Jaccard similarity of the texts.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.llm.batches import encode_utf8
from dealcast.llm.candidates import BucketingStrategy, find_candidate_edges
from dealcast.llm.components import connected_components
from dealcast.llm.minhash import MinHash
from dealcast.llm.tables import columns, deduplicate_by_key
from dealcast.llm.verification import verify_candidate_links
from dealcast.operators.joins import lookup_join
from dealcast.sources.scratch import materialize, working_tables

# A pair is pruned only if its estimated similarity is this many standard deviations below the threshold.
LENIENCY = 4.0


def cluster_near_duplicates(
    docs: DataFrame, minhash: MinHash, bucketing: BucketingStrategy, threshold: float
) -> DataFrame:
    """Cluster ``docs`` (``doc_id, text``), returning ``doc_id, class_id, n_links, n_copies`` for each document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``. ``class_id`` is
    the smallest id in a document's connected component, ``n_links`` counts its linked documents, and ``n_copies``
    counts those with an identical shingle set. Links are verified exactly; only bucketing can cause false negatives.

    Texts with no words, including nulls, are duplicates of each other. Rows with a null ``doc_id`` are dropped, and
    the rest are deduplicated by ``doc_id``, keeping the maximum text. Other columns are ignored, and empty input
    produces empty output.
    """
    texts = docs.select(F.col("doc_id").cast("long"), encode_utf8("text").alias("text"))
    texts = deduplicate_by_key(texts, "doc_id", "text")
    stddev = math.sqrt(threshold * (1 - threshold) * minhash.permutations)
    min_matches = max(
        1, math.floor(threshold * minhash.permutations - LENIENCY * stddev)
    )
    with working_tables(docs.sparkSession) as store:
        profiles = store(
            texts.select("doc_id", minhash.profile("text").alias("profile")).select(
                "doc_id", "profile.*"
            )
        )
        grouped_profiles = profiles.groupBy("digest", "signature", "shingles")
        unique_sets = store(
            grouped_profiles.agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
            )
        )

        candidate_edges = find_candidate_edges(
            unique_sets.select("doc_id", "signature"), bucketing, min_matches, store
        )
        candidate_clusters = connected_components(candidate_edges, store)
        members = candidate_clusters.union(
            candidate_clusters.select("root", "root").distinct()
        ).toDF("doc_id", "group")
        members = store(
            members.join(
                unique_sets.select("doc_id", "shingles", "copies"), "doc_id"
            ).join(texts, "doc_id")
        )
        verified = store(
            verify_candidate_links(members, minhash.shingle_words, threshold, store)
        )
        roots = connected_components(
            verified.filter(F.col("doc_id") != F.col("root")).select("doc_id", "root"),
            store,
        )

        link_counts = verified.groupBy("doc_id").agg(F.sum("links").alias("links"))
        clusters = (
            unique_sets.join(link_counts, "doc_id", "left")
            .join(roots, "doc_id", "left")
            .fillna({"links": 0})
        )
        clusters = store(
            clusters.select(
                "digest",
                F.coalesce("root", "doc_id").alias("class_id"),
                "links",
                "copies",
            )
        )
        clustered_docs = lookup_join(
            profiles.select("doc_id", "digest"), clusters, "digest", frequency="copies"
        )
        count_cols = [
            (F.col("links") + F.col("copies") - 1).alias("n_links"),
            (F.col("copies") - 1).alias("n_copies"),
        ]
        return materialize(clustered_docs.select("doc_id", "class_id", *count_cols))


def deduplicate_by_cluster(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster, preserving all columns of ``docs``."""
    duplicate_ids = clusters.filter(F.col("doc_id") != F.col("class_id")).select(
        "doc_id"
    )
    return (
        deduplicate_by_key(docs, "doc_id", "text")
        .join(duplicate_ids, "doc_id", "left_anti")
        .select(*columns(docs.columns))
    )
