"""Jobs that run each corpus operator on a full table with production settings. Digests replace large outputs."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.llm import (
    banding,
    bpe,
    chosen_path,
    extraction,
    licenses,
    mixing,
    repeats,
    top_k,
    toxicity,
    warc,
)
from dealcast.llm.tables import read_table
from dealcast.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET_SHARE = 1.5
MIX_MAX_EPOCHS = 2
TOKENIZER_FILE = "byte_bpe_50k.json"


def held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout split, the third of documents reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def fit_corpus_lexicon(docs: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    """Fit the toxicity lexicon on the labels outside the holdout split."""
    return toxicity.fit_lexicon(docs, labels.filter(~held_out()))


def build_corpus_mix(docs: DataFrame) -> mixing.Mix:
    """Build a mix 1.5 times the corpus size, with at most two epochs and source weights cycling through 5, 2, 1."""
    return mixing.mix_sources(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        MIX_BUDGET_SHARE,
        MIX_MAX_EPOCHS,
    )


def load_corpus_tokenizer(path: str | None = None) -> bpe.Tokenizer:
    """Load the tokenizer from ``path``, defaulting to the 50k vocabulary in ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, using MinHash LSH banding."""
    return banding.banded_join(read_table(spark, data_dir, "documents"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and the SHA-256 of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        read_table(spark, data_dir, "documents"), load_corpus_tokenizer(tokenizer_path)
    )
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return tokenized.select("doc_id", "n_tokens", *digests)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses as comma-separated labels, with the base phrase positions."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    ).drop("matches")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length in code points."""
    extracted = extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_repeated_blocks"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write each page as a WARC record, then read the archive back and return the record metadata.

    ``archive_dir`` defaults to a path in the application's scratch directory.
    """
    archive = warc.WarcArchive(spark, archive_dir or new_scratch_path(spark, "archive"))
    archive.write(warc.build_warc_records(read_table(spark, data_dir, "pages")))
    return archive.read().select(
        warc.extract_page_id(warc.extract_header_field("WARC-Record-ID")).alias(
            "page_id"
        ),
        F.length("content").cast("long").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        warc.extract_header_field("WARC-Type").alias("record_type"),
        warc.extract_page_id(warc.extract_header_field("WARC-Refers-To")).alias(
            "refers_to"
        ),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other embeddings by quantized inner product for each ``vec_id`` divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize("embedding", 1024).alias("vector")
    )
    return top_k.top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, using the chosen-path join."""
    return chosen_path.jaccard_join(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted class and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    score = toxicity.toxicity(
        "text", fit_corpus_lexicon(docs, read_table(spark, data_dir, "labels"))
    )
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 100+ bytes, returning per-document removal counts and the remaining text's SHA-256."""
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    mix = build_corpus_mix(read_table(spark, data_dir, "documents"))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )
