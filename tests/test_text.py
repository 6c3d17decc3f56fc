import re

import numpy as np
import pytest

from dealcast.features.text import TextFeatures
from dealcast.operators import syntax, terms
from dealcast.plans import shared_sql, text, text_sql
from tests import market
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    to_pandas,
    get_physical_plan,
    query_to_pandas,
)


def test_tfidf_worked_example(spark):
    documents = spark.createDataFrame(
        [(1, "red RED car"), (2, "red bike"), (3, "")], "id int, body string"
    )
    vocabulary = terms.fit_vocabulary(documents, "body")
    idf = dict(vocabulary.select("term", "idf").collect())
    assert idf == pytest.approx(
        {"red": 1.287682, "car": 1.693147, "bike": 1.693147}, abs=1e-6
    )
    weights = terms.tfidf_weights(documents, ["id"], "body", vocabulary).where("id = 1")
    assert dict(weights.select("term", "weight").collect()) == pytest.approx(
        {"red": 0.835592, "car": 0.549351}, abs=1e-6
    )


def test_saved_vocabularies_vectorize_new_ads_without_shuffle(spark, tmp_path):
    schema = "item_id string, title string, description string"
    train = spark.createDataFrame(
        [("1", "стол и стул", "!"), ("2", "Стол", "?")], schema
    )
    TextFeatures.fit(train, spark.createDataFrame([("и",)]), size=2).save(
        f"{tmp_path}/state"
    )
    new_ads = spark.createDataFrame([("3", "СТУЛ, диван", None)], schema)
    features_df = TextFeatures.load(spark, f"{tmp_path}/state").as_columns(
        new_ads, ["item_id"]
    )
    assert "Exchange" not in get_physical_plan(features_df)
    assert_rows(features_df, [("3", 11, 2, 0.0, 1.0, 0.0, 0.0, 0)])


def test_keyword_patterns_are_regular_expressions(spark, tmp_path):
    data_dir = market.write_tables(
        tmp_path, {"ads_train": [{"item_id": "1", "description": "Б/У, 2 шт"}]}
    )
    assert_rows(
        text.keyword_flags(spark, data_dir, patterns=["^б.у", r"\d+ шт", "^шт"]),
        [("1", 1, 1, 0)],
    )


def test_translation_falls_back_to_lemma_and_counts_untranslated_words(spark, tmp_path):
    glossary = {"стол": "table", "стулья": "chairs", "стул": "chair"}
    tables = {
        "ads_train": [
            {
                "item_id": "1",
                "title": "Столы, стулья — 2 шт!\nIKEA",
                "description": None,
            }
        ],
        "ads_test": [{"item_id": "1", "title": "", "description": " стол  Москва "}],
        "word_forms": [
            {"form": "столы", "lemma": "стол", "score": 1.0},
            {"form": "стулья", "lemma": "стул", "score": 1.0},
        ],
        "translations": [
            {"phrase": word, "kind": "term", "english": english}
            for word, english in glossary.items()
        ],
    }
    data_dir = market.write_tables(tmp_path, tables)
    expected = [
        ("train", "1", "table, chairs — 2 шт!\nikea", None, 2, 3, 0, 0),
        ("test", "1", "", " table  москва ", 0, 0, 1, 1),
    ]
    assert_rows(text.translate_listing_text(spark, data_dir), expected)
    assert_rows(
        text.translate_listing_text(spark, data_dir, columns=["title"]),
        [row[:3] + row[4:6] for row in expected],
    )


def test_translation_covers_most_description_words(spark, small_data):
    translated = to_pandas(text.translate_listing_text(spark, small_data))
    assert translated.desc_translated.sum() > translated.desc_untranslated.sum() > 0


def test_tokenization_handles_large_stop_word_list(spark, as_if_large, tmp_path):
    tables = market.generate_messy_tables()
    tables["stop_words"] += [{"word": str(i)} for i in range(30_000)]
    data_dir = market.write_tables(tmp_path, tables)
    assert_matches_sql(
        text.tokenize_descriptions(spark, data_dir),
        data_dir,
        text_sql.TOKENIZE_DESCRIPTIONS,
    )


def test_large_vocabulary_shuffles_terms_twice_without_shuffling_documents(
    spark, tiny_data, as_if_large
):
    plan = get_physical_plan(text.tfidf_weights(spark, tiny_data))
    assert plan.count("Exchange hashpartitioning(item_id") == 1
    assert plan.count("Exchange hashpartitioning") == 3


def test_annotate_tokens_matches_manual_annotations(spark):
    body = "\nПродам новые красные диваны XW46 за 3.5 в Нижнем Новгороде Великом. Новый!\u00a0Диван нижний\rновгород"
    ads = spark.createDataFrame([(1, body), (2, None), (3, "?")], "id int, body string")
    lemmas = {
        "новые": "новый",
        "красные": "красный",
        "диваны": "диван",
        "нижнем": "нижний",
        "новгороде": "новгород",
    }
    pos_tags = {"новый": "ADJ", "красный": "ADJ", "диван": "NOUN", "за": "ADP"}
    entity_types = {
        "нижний": "PER",
        "нижний новгород": "LOC",
        "новгород великом": "ORG",
    }
    lexicons = (
        spark.createDataFrame(list(entries.items()))
        for entries in (lemmas, pos_tags, entity_types)
    )
    assert_rows(
        syntax.annotate_tokens(ads, ["id"], "body", *lexicons).drop("id", "token"),
        [
            (0, "продам", 0, "X", None, None, None),
            (1, "новый", 0, "ADJ", None, None, 3),
            (2, "красный", 0, "ADJ", None, None, 3),
            (3, "диван", 0, "NOUN", None, None, 3),
            (4, "xw46", 0, "X", None, None, None),
            (5, "за", 0, "ADP", None, None, None),
            (6, "3", 0, "NUM", None, None, None),
            (7, "5", 0, "NUM", None, None, None),
            (8, "в", 0, "X", None, None, None),
            (9, "нижний", 0, "X", "LOC", 9, None),
            (10, "новгород", 0, "X", "LOC", 9, None),
            (11, "великом", 0, "X", None, None, None),
            (12, "новый", 1, "ADJ", None, None, None),
            (13, "диван", 2, "NOUN", None, None, 13),
            (14, "нижний", 2, "X", "PER", 14, None),
            (15, "новгород", 3, "X", None, None, None),
        ],
    )


def test_syntax_covers_every_token_and_uses_leftmost_longest_entity_match(
    spark, messy_data, empty_data, as_if_large
):
    annotated = text.annotate_description_syntax(spark, messy_data)
    tokens_sql = (
        f"SELECT item_id, token_no, token FROM ({text_sql.TOKENIZE_DESCRIPTIONS})"
    )
    assert_matches_sql(
        annotated.select("item_id", "token_no", "token"), messy_data, tokens_sql
    )
    entity_names = sorted(
        {entry["name"] for entry in market.generate_messy_tables()["entity_names"]},
        key=len,
        reverse=True,
    )
    for _, sentence in (
        to_pandas(annotated).sort_values("token_no").groupby(["item_id", "sentence_no"])
    ):
        expected = re.findall(
            rf"(?<!\S)(?:{'|'.join(entity_names)})(?!\S)", " ".join(sentence.lemma)
        )
        assert sentence.groupby("entity_start").lemma.agg(" ".join).tolist() == expected
    assert text.annotate_description_syntax(spark, empty_data).count() == 0


def test_words_in_same_category_have_similar_vectors(spark, medium_data):
    tokens_sql = f"""SELECT category_name, unnest(regexp_extract_all(lower(concat(title, ' ', description)),
        '[\\p{{L}}\\p{{N}}_''-]+')) AS term FROM {shared_sql.DEDUPLICATED_ADS}"""
    counts = query_to_pandas(
        medium_data,
        f"SELECT term, category_name, count(*) AS n FROM ({tokens_sql}) GROUP BY ALL",
    )
    vectors = to_pandas(text.train_word_vectors(spark, medium_data))
    totals = counts.groupby("term").n.sum()
    assert (
        vectors.set_index("term").term_count.to_dict() == totals[totals >= 5].to_dict()
    )

    category_terms = vectors.merge(counts.dropna()).query(
        "term_count >= 100 and 2 * n > term_count"
    )
    embeddings = np.stack(category_terms.vector)
    categories = category_terms.category_name.to_numpy()
    nearest_indices = (embeddings @ embeddings.T - 2 * np.eye(len(embeddings))).argmax(
        axis=1
    )
    assert (categories[nearest_indices] == categories).mean() > 0.75


def test_word_without_other_context_words_gets_unit_vector(spark, empty_data, tmp_path):
    data_dir = market.write_tables(
        tmp_path,
        {"ads_test": [{"item_id": "1", "title": "Стол", "description": "стол"}]},
    )
    (row,) = text.train_word_vectors(spark, data_dir, size=3, min_count=2).collect()
    assert (row.term, row.term_count, sorted(map(abs, row.vector))) == (
        "стол",
        2,
        [0, 0, 1],
    )
    assert text.train_word_vectors(spark, empty_data).count() == 0
