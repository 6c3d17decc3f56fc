"""Text processing jobs for ad titles and descriptions. Each job processes every text in full."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.features.listings import deduplicate_ads
from dealcast.features.text import CONDITION_KEYWORDS
from dealcast.functions.text import KEYWORD_CANDIDATE_PATTERN, contains_pattern
from dealcast.operators import syntax, terms, words
from dealcast.operators.joins import map_labels
from dealcast.operators.ordering import with_ordinal
from dealcast.operators.word_vectors import word_vectors
from dealcast.sources.scratch import materialize
from dealcast.sources.tables import AD_KEY, AD_SORT_KEY, AD_TABLES, Tables
from dealcast.sources.workspace import Workspace

TEXT_COLUMNS = ("title", "description")

_SHORT_NAMES = {"title": "title", "description": "desc"}


def _move_key_columns_first(df: DataFrame) -> DataFrame:
    return df.select(*AD_KEY, *df.drop(*AD_KEY).columns)


def tokenize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each labelled ad's description into lowercase tokens with positions and stop word flags."""
    tables = Tables(spark, data_dir)
    return words.build_token_table(
        tables.read("ads_train"), ["item_id"], "description", tables.stop_words()
    )


def descriptions_without_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled ad's description as space-separated lowercase tokens with stop words removed."""
    tables = Tables(spark, data_dir)
    return words.remove_stop_words(
        tables.read("ads_train"), ["item_id"], "description", tables.stop_words()
    )


def text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count characters, words, numbers, stop words and special characters per labelled ad title and description."""
    tables = Tables(spark, data_dir)
    texts = tables.read("ads_train").unpivot(
        "item_id", list(TEXT_COLUMNS), "text_column", "text"
    )
    return words.text_stats(
        texts, ["item_id", "text_column"], "text", tables.stop_words()
    )


def keyword_flags(
    spark: SparkSession, data_dir: str, *, patterns: Sequence[str] = CONDITION_KEYWORDS
) -> DataFrame:
    """Return one ``kw_<i>`` flag per regex, indicating whether the lowercased description contains a match."""
    ads = (
        Tables(spark, data_dir)
        .read("ads_train")
        .select("item_id", F.lower("description").alias("text"))
    )
    flags = [
        contains_pattern(F.col("text"), pattern).alias(f"kw_{index}")
        for index, pattern in enumerate(patterns)
    ]
    return ads.select("item_id", *flags)


def lemmatize_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize titles and descriptions, replacing each word found in the lexicon with its lemma."""
    tables = Tables(spark, data_dir)
    output_cols = {"title": "title_norm", "description": "desc_norm"}
    return _move_key_columns_first(
        words.lemmatize(
            tables.ads(), AD_SORT_KEY, output_cols, tables.read("word_forms")
        )
    )


def translate_listing_text(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Translate titles, descriptions or both into English word by word, using the dictionary and lexicon.

    This lets non-Russian speakers skim the ads without calling an external service. Words without an entry are left
    untranslated. Each text's ``_translated`` and ``_untranslated`` columns hold the corresponding word counts.
    """
    tables = Tables(spark, data_dir)
    output_cols = {column: f"{_SHORT_NAMES[column]}_en" for column in columns}
    glossary = tables.dictionary("term")
    word_forms = tables.read("word_forms")
    count_renames = {
        f"{output_col}_{old_suffix}": f"{_SHORT_NAMES[column]}_{new_suffix}"
        for column, output_col in output_cols.items()
        for old_suffix, new_suffix in (
            ("hits", "translated"),
            ("misses", "untranslated"),
        )
    }
    translated_df = words.translate_words(
        tables.ads(), AD_SORT_KEY, output_cols, glossary, word_forms
    )
    return _move_key_columns_first(translated_df.withColumnsRenamed(count_renames))


def annotate_description_syntax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate labelled ads' description tokens with their lemma, sentence, part of speech, entity and noun phrase."""
    tables = Tables(spark, data_dir)
    lemmas = words.select_best_lemmas(tables.read("word_forms"))
    pos_tags = tables.read("word_classes").distinct()
    entity_names = tables.read("entity_names").distinct()
    return syntax.annotate_tokens(
        tables.read("ads_train"),
        ["item_id"],
        "description",
        lemmas,
        pos_tags,
        entity_names,
    )


def train_word_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    size: int = 256,
    min_count: int = 5,
    window: int = 5,
) -> DataFrame:
    """Train embeddings for frequent words in all ad titles and descriptions, and write them to ``word_vectors``."""
    ads = deduplicate_ads(Tables(spark, data_dir).read_all(AD_TABLES), TEXT_COLUMNS)
    texts = materialize(ads.select(F.explode(F.array(*TEXT_COLUMNS)).alias("text")))
    vectors = word_vectors(texts, "text", size, min_count, window)
    return Workspace(spark, output_dir).table("word_vectors").replace(vectors)


def top_terms_translated(
    spark: SparkSession, data_dir: str, *, k: int = 100
) -> DataFrame:
    """Return the ``k`` most frequent description terms with English translations, for manual keyword selection."""
    tables = Tables(spark, data_dir)
    term_counts = terms.term_frequencies(
        tables.read("ads_train"), "description", KEYWORD_CANDIDATE_PATTERN
    )
    top_terms = terms.top_terms(term_counts, k, tables.stop_words()).select(
        "term", "rank", "term_count"
    )
    return map_labels(top_terms, "term", tables.dictionary("term"), "english")


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every term in the labelled ads' descriptions with its alphabetical index, counts and IDF."""
    vocabulary = terms.fit_vocabulary(
        Tables(spark, data_dir).read("ads_train"), "description"
    )
    indexed_df, _ = with_ordinal(vocabulary, ["term"], "term_index")
    return indexed_df.select("term", "term_index", "term_count", "doc_count", "idf")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sparse TF-IDF matrix of train and test descriptions using the labelled ads' full vocabulary."""
    tables = Tables(spark, data_dir)
    vocabulary = terms.fit_vocabulary(tables.read("ads_train"), "description")
    return _move_key_columns_first(
        terms.tfidf_weights(tables.ads(), AD_SORT_KEY, "description", vocabulary)
    )
