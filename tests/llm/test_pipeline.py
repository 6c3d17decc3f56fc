import hashlib
from collections import Counter

import corpus_pipeline
from dealcast.sources.scratch import materialize, create_small_table
from tests.llm.corpus import replace_random_words, generate_text, with_clashing_columns

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, texts, labels):
    rows = [
        (doc_id, text, None, [None, "a", "b"][doc_id % 3], text and len(text) or 0)
        for doc_id, text in texts
    ]
    with_clashing_columns(create_small_table(spark, rows, DOCUMENTS)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_small_table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_applies_and_preserves_clean_documents(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 120) for doc_id in range(30)} | {
        30: None,
        31: generate_text(31, 20_000),
    }
    # The insults are synthetic test data.
    toxic = {
        40: "you stupid w0rthless idiot",
        41: f"{generate_text(41, 50)} moron, idiot, loser",
    }
    duplicates = {50: clean[1], 51: replace_random_words(clean[2], 0, 1), 52: ""}
    overlapping = {60: f"{generate_text(60, 200)}<{clean[3]}>"}
    texts = [*(clean | toxic | duplicates | overlapping).items(), (5, clean[5])]
    data_dir = write_tables(
        spark, tmp_path, texts, [*((doc_id, 0) for doc_id in clean), (40, 1), (41, 1)]
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = []
    input_columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, data_dir))
        results.append(docs.collect())
    non_toxic, deduplicated, repeats_removed, mixed, tokenized = results

    assert {
        row.doc_id: row.text for row in non_toxic
    } == clean | duplicates | overlapping
    assert sorted(row.doc_id for row in deduplicated) == [*clean, *overlapping]
    assert {row.doc_id: row.text for row in repeats_removed} == clean | {
        60: f"{generate_text(60, 200)}<>"
    }
    assert all(row.n_chars == len(row.text or "") for row in repeats_removed)
    assert set(mixed) <= set(repeats_removed)
    assert max(Counter(mixed).values()) == 2
    digests = [
        (row.doc_id, hashlib.sha256((row.text or "").encode()).hexdigest())
        for row in mixed
    ]
    assert sorted((row.doc_id, row.decoded_sha256) for row in tokenized) == sorted(
        digests
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
