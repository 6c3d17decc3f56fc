"""Lexicon-based shallow parsing. Out-of-vocabulary words are tagged as unknown rather than inferred."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealcast.functions.text import TOKEN_PATTERN, tokenize
from dealcast.operators.joins import lookup_join, map_labels
from dealcast.operators.words import DIGITS_PATTERN
from dealcast.sources.scratch import materialize

# A sentence ends at a line break, or at whitespace directly after terminal punctuation.
_SENTENCE_BREAK_PATTERN = r"[\r\n]|[.!?]\p{IsWhite_Space}"


def annotate_tokens(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    lemmas: DataFrame,
    pos_tags: DataFrame,
    gazetteer: DataFrame,
) -> DataFrame:
    """Return one row per lowercase token, with its lemma, sentence, part of speech, named entity and noun phrase.

    Each lookup table must be unique on its first column: ``lemmas`` (form, lemma), ``pos_tags`` (lemma, pos) and
    ``gazetteer`` (space-separated lemmas, kind). A token without a POS tag gets 'NUM' if it is all digits, else 'X'.
    Entities are matched leftmost-longest, and their tokens get ``entity_kind`` and ``entity_start``. A noun and its
    immediately preceding adjectives get the noun's token index as ``phrase_root``. No window or aggregation group
    spans more than one document.
    """
    separators = F.split(F.lower(column), TOKEN_PATTERN)
    token_pairs = F.arrays_zip(
        tokenize(F.col(column)).alias("token"), separators.alias("gap")
    )
    tokens = df.select(
        *keys, F.posexplode(token_pairs).alias("token_no", "_piece")
    ).filter(F.isnotnull("_piece.token"))
    starts_new_sentence = (F.col("token_no") > 0) & F.col("_piece.gap").rlike(
        _SENTENCE_BREAK_PATTERN
    )
    tokens = tokens.select(
        *keys, "token_no", "_piece.token", starts_new_sentence.alias("_opens")
    )
    tokens = map_labels(tokens, "token", lemmas, "lemma").withColumn(
        "lemma", F.coalesce("lemma", "token")
    )
    fallback_pos = F.when(F.col("token").rlike(DIGITS_PATTERN), "NUM").otherwise("X")
    tokens = map_labels(tokens, "lemma", pos_tags, "pos").withColumn(
        "pos", F.coalesce("pos", fallback_pos)
    )

    doc_window = Window.partitionBy(*keys)
    tokens = tokens.withColumn(
        "sentence_no",
        F.count_if("_opens").over(doc_window.orderBy("token_no")).cast("int"),
    )
    non_adjective = F.when(
        F.col("pos") != "ADJ", F.struct("token_no", "sentence_no", "pos")
    )
    head = F.last(non_adjective, ignorenulls=True).over(
        doc_window.orderBy(F.desc("token_no"))
    )
    phrase_root = F.when(
        (head["pos"] == "NOUN") & (head["sentence_no"] == F.col("sentence_no")),
        head["token_no"],
    )
    token_columns = [*keys, "token_no", "token", "lemma", "sentence_no", "pos"]
    tokens = materialize(
        tokens.select(*token_columns, phrase_root.alias("phrase_root"))
    )
    annotated_df = tokens.join(
        _find_entity_tokens(tokens, keys, gazetteer.toDF("_name", "kind")),
        [*keys, "token_no"],
        "left",
    )
    return annotated_df.select(
        *token_columns, "entity_kind", "entity_start", "phrase_root"
    )


def _find_entity_tokens(
    tokens: DataFrame, keys: Sequence[str], gazetteer: DataFrame
) -> DataFrame:
    """Return named entity tokens. Only n-grams matching a gazetteer entry's first word and length are looked up."""
    words = F.split("_name", " ")
    sizes_by_first_word = gazetteer.groupBy(words[0]).agg(F.collect_set(F.size(words)))
    sorted_tokens = F.sort_array(
        F.collect_list(F.struct("token_no", "lemma", "_sizes"))
    ).alias("_tokens")
    sentences = (
        map_labels(tokens, "lemma", sizes_by_first_word, "_sizes")
        .groupBy(*keys, "sentence_no")
        .agg(sorted_tokens)
    )

    def build_ngrams_at(token: Column, index: Column) -> Column:
        def build_ngram(size: Column) -> Column:
            name = F.array_join(F.slice("_tokens", index + 1, size)["lemma"], " ")
            return F.struct(
                token["token_no"].alias("start"),
                size.alias("size"),
                name.alias("_name"),
            )

        return F.transform(
            F.filter(token["_sizes"], lambda size: index + size <= F.size("_tokens")),
            build_ngram,
        )

    ngrams = sentences.select(
        *keys,
        F.inline(F.flatten(F.array_compact(F.transform("_tokens", build_ngrams_at))))
    )
    match = F.struct(
        "start",
        (-F.col("size")).alias("order"),
        (F.col("start") + F.col("size")).alias("stop"),
        "kind",
    )
    matches = (
        lookup_join(ngrams, gazetteer, "_name", "inner")
        .groupBy(*keys)
        .agg(F.collect_list(match).alias("_matches"))
    )

    def append_if_disjoint(acc: Column, candidate: Column) -> Column:
        overlaps = F.try_element_at(acc, F.lit(-1))["stop"] > candidate["start"]
        return F.when(overlaps, acc).otherwise(F.concat(acc, F.array(candidate)))

    empty_spans = F.array().cast(
        "array<struct<start: int, order: int, stop: int, kind: string>>"
    )
    entities = matches.select(
        *keys,
        F.inline(F.aggregate(F.sort_array("_matches"), empty_spans, append_if_disjoint))
    )
    token_no = F.explode(F.sequence("start", F.col("stop") - 1)).alias("token_no")
    return entities.select(
        *keys,
        token_no,
        F.col("kind").alias("entity_kind"),
        F.col("start").alias("entity_start")
    )
