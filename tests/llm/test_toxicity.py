import random

import pytest
from pyspark.sql import functions as F

from dealcast.llm import jobs
from dealcast.llm.lexicon import LexiconMatcher, fold
from dealcast.llm.tables import read_table
from dealcast.llm.toxicity import (
    TOXICITY_THRESHOLD,
    Lexicon,
    fit_lexicon,
    toxicity,
    filter_toxic_docs,
)
from dealcast.sources.scratch import create_small_table
from tests.llm.corpus import documents, generate_text

# The insults and their obfuscated spellings are synthetic test data.


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("IDIOT! 1d10t id!ot іdіоt ｉｄｉｏｔ id​iot idiots", {0: 7}),
        ("l0ser 1oser lo$er loser$$$ (loser)", {1: 5}),
        ("closer losers ioser 10537 antiidiot", {}),
        ("shut\n\n UP, shut upstairs", {2: 1}),
        ("an idiot-proof sore loser, idiot", {0: 1}),
        ("", {}),
    ],
)
def test_lexicon_matcher_counts_terms(text, expected):
    assert (
        LexiconMatcher(
            ["idiot*", "loser", "shut up"], ["idiot proof", "sore los*"]
        ).count(text)[0]
        == expected
    )


def test_normalization_preserves_numbers_and_accents():
    assert fold("Ça coûte $455, été!") == ["ça", "coûte", "455", "été"]


def test_toxicity_score_uses_term_density_over_full_text(spark):
    insults = "you stupid idiot"
    texts = {
        1: None,
        2: "",
        3: insults,
        4: f"{insults} {generate_text(0, 3000)}",
        5: "the trash can holds soap scum",
    }
    texts[6] = f"{generate_text(0, 30_000)} {f'{insults} ' * 400}"
    docs = documents(spark, [*texts.items(), (2, ""), (None, insults)])
    scores = dict(docs.select("doc_id", toxicity("text", Lexicon())).collect())
    assert (
        0
        < scores[1]
        == scores[2]
        == scores[5]
        < scores[4]
        < TOXICITY_THRESHOLD
        < scores[3]
        == scores[None]
        < 1
    )
    non_toxic_df = filter_toxic_docs(docs, Lexicon())
    assert non_toxic_df.columns == docs.columns
    assert sorted(row.doc_id for row in non_toxic_df.collect()) == [1, 2, 2, 4, 5]


def test_fit_lexicon_learns_toxic_terms_and_downweights_benign_terms(spark):
    rng = random.Random(0)
    slurs = ["zoq", "vyx", *(f"qoxil{suffix}" for suffix in "abdefghk")]
    texts = {
        doc_id: " ".join(
            [
                generate_text(doc_id, 60),
                *(["trash"] if doc_id % 5 else rng.sample(slurs, 3)),
            ]
        )
        for doc_id in range(300)
    }
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in texts] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    lexicon = fit_lexicon(
        documents(spark, texts),
        create_small_table(spark, labels, "doc_id long, toxic int"),
    )
    unseen = {
        1: f"{generate_text(900, 60)} z0q qoxilum VYX",
        2: f"{generate_text(901, 60)} trash trash",
        3: generate_text(0, 60),
    }
    assert sorted(
        row.doc_id
        for row in filter_toxic_docs(documents(spark, unseen), lexicon).collect()
    ) == [2, 3]


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, None)]])
def test_fit_lexicon_returns_default_when_a_class_is_missing(spark, labels):
    assert (
        fit_lexicon(
            documents(spark, {1: "text"}),
            create_small_table(spark, labels, "doc_id long, toxic int"),
        )
        == Lexicon()
    )


def test_holdout_labels_do_not_leak_into_lexicon(spark, tiny_data):
    docs = read_table(spark, tiny_data, "documents")
    labels = read_table(spark, tiny_data, "labels")
    flipped_labels = labels.withColumn(
        "toxic", F.when(jobs.held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    assert jobs.fit_corpus_lexicon(docs, labels) == jobs.fit_corpus_lexicon(
        docs.repartition(5), flipped_labels
    )


def test_holdout_precision_and_recall(spark, medium_data):
    predictions = jobs.toxicity_scores(spark, medium_data).filter("held_out")
    predictions = predictions.join(
        read_table(spark, medium_data, "labels"), "doc_id"
    ).collect()
    true_positives = sum(row.predicted and row.toxic for row in predictions)
    assert true_positives / sum(row.predicted for row in predictions) > 0.95
    assert true_positives / sum(row.toxic for row in predictions) > 0.9
