"""Word-level text operators: token tables, text statistics and dictionary-based replacement."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealcast.functions.text import (
    SPECIAL_CHARACTER_PATTERN,
    TOKEN_PATTERN,
    WORD_PATTERN,
    matches,
    tokenize,
)
from dealcast.operators.columns import alias_columns
from dealcast.operators.dedup import first_per_key, union_by_priority
from dealcast.operators.joins import lookup_join, map_labels

DIGITS_PATTERN = r"\A[0-9]+\z"

_TOKEN_OR_SEPARATOR = rf"{TOKEN_PATTERN}|[^{TOKEN_PATTERN[1:]}"


def _with_stop_flag(df: DataFrame, column: str, stop_words: DataFrame) -> DataFrame:
    """Add an ``is_stop`` flag. ``stop_words`` must have a single column of distinct words."""
    flagged = map_labels(
        df, column, stop_words.withColumn("is_stop", F.lit(True)), "is_stop"
    )
    return flagged.fillna({"is_stop": False})


def _collect_ordered_words(position: str, word: Column) -> Column:
    """Return an aggregate expression that collects a text's words into an array ordered by ``position``."""
    return F.sort_array(
        F.collect_list(F.struct(position, word.alias("word")))
    ).getField("word")


def build_token_table(
    df: DataFrame, keys: Sequence[str], column: str, stop_words: DataFrame
) -> DataFrame:
    """Return one row per token: ``token_no``, ``token``, ``is_stop`` and ``kept_no`` (index among non-stop words)."""
    tokens = df.select(
        *keys, F.posexplode(tokenize(F.col(column))).alias("token_no", "token")
    )
    non_stop_index = (
        F.count_if(~F.col("is_stop")).over(
            Window.partitionBy(*keys).orderBy("token_no")
        )
        - 1
    )
    flagged = _with_stop_flag(tokens, "token", stop_words)
    return flagged.withColumn(
        "kept_no", F.when(~F.col("is_stop"), non_stop_index.cast("int"))
    )


def remove_stop_words(
    df: DataFrame, keys: Sequence[str], column: str, stop_words: DataFrame
) -> DataFrame:
    """Drop stop words and rejoin the tokens with single spaces, preserving order, duplicates and null text."""
    exploded = F.posexplode_outer(tokenize(F.col(column))).alias("_position", "_token")
    tokens = _with_stop_flag(
        df.select(*keys, F.isnotnull(column).alias("_present"), exploded),
        "_token",
        stop_words,
    )
    filtered_text = F.array_join(
        _collect_ordered_words("_position", F.when(~F.col("is_stop"), F.col("_token"))),
        " ",
    )
    return tokens.groupBy(*keys).agg(
        F.when(F.max("_present"), filtered_text).alias(column)
    )


def text_stats(
    df: DataFrame, keys: Sequence[str], column: str, stop_words: DataFrame
) -> DataFrame:
    """Count characters, words, numbers, stop words and special characters. Null text is treated as empty."""
    text = F.coalesce(column, F.lit(""))
    word = F.col("_word")
    char_counts = [
        F.length(text).alias("n_chars"),
        F.regexp_count(text, F.lit(SPECIAL_CHARACTER_PATTERN)).alias("n_special"),
    ]
    words = df.select(*keys, *char_counts, matches(text, WORD_PATTERN).alias("_words"))
    words = words.select(
        *keys, "n_chars", "n_special", F.explode_outer("_words").alias("_word")
    )
    return (
        _with_stop_flag(words.withColumn("_lower", F.lower(word)), "_lower", stop_words)
        .groupBy(*keys)
        .agg(
            F.max("n_chars").alias("n_chars"),
            F.count(word).cast("int").alias("n_words"),
            F.count_if(word.rlike(DIGITS_PATTERN)).cast("int").alias("n_numbers"),
            F.count_if("is_stop").cast("int").alias("n_stop_words"),
            F.max("n_special").alias("n_special"),
            F.avg(F.length(word)).alias("mean_word_length"),
        )
    )


def replace_words(
    df: DataFrame,
    keys: Sequence[str],
    outputs: Mapping[str, str],
    dictionary: DataFrame,
    pattern: str = TOKEN_PATTERN,
    separator: str = " ",
) -> DataFrame:
    """Replace the tokens of each text column using a dictionary of (word, replacement) rows, and rejoin them.

    ``keys`` must uniquely identify a row, so each group collects only one row's text. The dictionary is joined, so it
    can be any size. Unmatched tokens are left unchanged, and null text stays null. For each output,
    ``<output>_hits`` and ``<output>_misses`` count the matched and unmatched words.
    """
    tokenized = df.select(
        *keys, *(tokenize(F.col(column), pattern).alias(column) for column in outputs)
    )
    sizes = [F.array_size(column).alias(f"_{column}") for column in outputs]
    all_tokens = F.concat(*(F.coalesce(column, F.array()) for column in outputs))
    tokens = tokenized.select(
        *keys, *sizes, F.posexplode_outer(all_tokens).alias("_position", "_token")
    )

    is_word = (
        F.lit(True)
        if pattern == TOKEN_PATTERN
        else F.col("_token").rlike(TOKEN_PATTERN)
    )
    entry = F.when(is_word, F.col("_entry"))
    texts, counts, start = [], {}, F.lit(0)
    for column, output in outputs.items():
        end = start + F.coalesce(f"_{column}", F.lit(0))
        texts.append(
            F.array_join(
                F.slice("_words", start + 1, F.col(f"_{column}")), separator
            ).alias(output)
        )
        is_column_word = (
            is_word & (F.col("_position") >= start) & (F.col("_position") < end)
        )
        counts[f"{output}_hits"] = F.count_if(is_column_word & entry.isNotNull()).cast(
            "int"
        )
        counts[f"{output}_misses"] = F.count_if(is_column_word & entry.isNull()).cast(
            "int"
        )
        start = end
    aggregated = (
        map_labels(tokens, "_token", dictionary, "_entry")
        .groupBy(*keys, *(f"_{column}" for column in outputs))
        .agg(
            _collect_ordered_words("_position", F.coalesce(entry, "_token")).alias(
                "_words"
            ),
            *alias_columns(counts),
        )
    )
    return aggregated.select(*keys, *texts, *counts)


def select_best_lemmas(word_forms: DataFrame) -> DataFrame:
    """Return the highest-scoring ``lemma`` for each ``form``, breaking ties by ascending lemma."""
    return first_per_key(word_forms, "form", [-F.col("score"), "lemma"]).select(
        "form", "lemma"
    )


def lemmatize(
    df: DataFrame,
    keys: Sequence[str],
    outputs: Mapping[str, str],
    word_forms: DataFrame,
) -> DataFrame:
    """Convert each text to its lowercase lemmas, joined by single spaces."""
    return replace_words(df, keys, outputs, select_best_lemmas(word_forms)).select(
        *keys, *outputs.values()
    )


def translate_words(
    df: DataFrame,
    keys: Sequence[str],
    outputs: Mapping[str, str],
    glossary: DataFrame,
    word_forms: DataFrame,
) -> DataFrame:
    """Lowercase each text and translate it word by word, preserving numbers, punctuation and spacing.

    Each word is looked up in the glossary of (word, translation) rows, falling back to the entry for its lemma.
    Unmatched words are left unchanged and counted as described in :func:`replace_words`.
    """
    direct = glossary.toDF("form", "translation")
    by_lemma = lookup_join(
        select_best_lemmas(word_forms),
        glossary.toDF("lemma", "translation"),
        "lemma",
        "inner",
    )
    dictionary = union_by_priority(
        {"direct": direct, "lemma": by_lemma.select(direct.columns)}, "form", []
    )
    return replace_words(
        df,
        keys,
        outputs,
        dictionary.select(direct.columns),
        _TOKEN_OR_SEPARATOR,
        separator="",
    )
