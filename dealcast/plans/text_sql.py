"""DuckDB SQL equivalents of the text jobs."""

from dealcast.features.text import CONDITION_KEYWORDS
from dealcast.plans.shared_sql import TRAIN_AND_TEST_ADS

_WORD_CHARACTERS = r"\p{L}\p{N}_"
_WHITE_SPACE = r"\p{Z}\t-\r\x85"
_TOKEN = f"'[{_WORD_CHARACTERS}''-]+'"
_TOKEN_OR_SEPARATOR = f"'[{_WORD_CHARACTERS}''-]+|[^{_WORD_CHARACTERS}''-]+'"
_LEMMAS = "(SELECT form, first(lemma ORDER BY score DESC, lemma) AS lemma FROM word_forms GROUP BY form)"
_TERM = f"'[{_WORD_CHARACTERS}]{{2,}}'"

TOKENIZE_DESCRIPTIONS = f"""
WITH tokens AS (
    SELECT item_id, (generate_subscripts(found, 1) - 1)::INT AS token_no, unnest(found) AS token
    FROM (SELECT item_id, regexp_extract_all(lower(description), {_TOKEN}) AS found FROM ads_train)
)
SELECT *, CASE WHEN NOT is_stop
    THEN row_number() OVER (PARTITION BY item_id, is_stop ORDER BY token_no) - 1 END::INT AS kept_no
FROM (SELECT *, token IN (SELECT word FROM stop_words) AS is_stop FROM tokens)
"""

DESCRIPTIONS_WITHOUT_STOP_WORDS = f"""
SELECT item_id, CASE WHEN a.description IS NOT NULL THEN coalesce(body, '') END AS description
FROM ads_train a LEFT JOIN (
    SELECT item_id, string_agg(token, ' ' ORDER BY kept_no) AS body FROM ({TOKENIZE_DESCRIPTIONS})
    WHERE NOT is_stop GROUP BY item_id
) USING (item_id)
"""

TEXT_STATS = f"""
WITH texts AS (
    SELECT item_id, 'title' AS text_column, coalesce(title, '') AS body FROM ads_train
    UNION ALL SELECT item_id, 'description', coalesce(description, '') FROM ads_train
),
split AS (
    SELECT *, regexp_extract_all(body, '[{_WORD_CHARACTERS}]+') AS words, (SELECT list(word) FROM stop_words) AS stops
    FROM texts
)
SELECT item_id, text_column, length(body)::INT AS n_chars, len(words)::INT AS n_words,
    len([w FOR w IN words IF regexp_full_match(w, '[0-9]+')])::INT AS n_numbers,
    len([w FOR w IN words IF list_contains(stops, lower(w))])::INT AS n_stop_words,
    length(regexp_replace(body, '[{_WORD_CHARACTERS}{_WHITE_SPACE}]', '', 'g'))::INT AS n_special,
    list_avg([length(w) FOR w IN words]) AS mean_word_length
FROM split
"""

_KEYWORD_FLAGS = (
    f"coalesce(contains(lower(description), '{word}'), false)::INT AS kw_{index}"
    for index, word in enumerate(CONDITION_KEYWORDS)
)
KEYWORD_FLAGS = f"SELECT item_id, {', '.join(_KEYWORD_FLAGS)} FROM ads_train"


def _build_lemmatize_sql(column: str) -> str:
    return f"""(
        SELECT source, item_id, string_agg(coalesce(lemma, token), ' ' ORDER BY place) AS body FROM (
            SELECT source, item_id, generate_subscripts(found, 1) AS place, unnest(found) AS token
            FROM (SELECT *, regexp_extract_all(lower({column}), {_TOKEN}) AS found FROM {TRAIN_AND_TEST_ADS})
        ) LEFT JOIN {_LEMMAS} ON token = form
        GROUP BY ALL
    )"""


LEMMATIZE_LISTINGS = f"""
SELECT source, item_id, CASE WHEN title IS NOT NULL THEN coalesce(t.body, '') END AS title_norm,
    CASE WHEN description IS NOT NULL THEN coalesce(d.body, '') END AS desc_norm
FROM {TRAIN_AND_TEST_ADS}
LEFT JOIN {_build_lemmatize_sql("title")} t USING (source, item_id)
LEFT JOIN {_build_lemmatize_sql("description")} d USING (source, item_id)
"""


def _build_translate_sql(column: str) -> str:
    return f"""(
        SELECT source, item_id, string_agg(coalesce(own.english, normal.english, piece), '' ORDER BY place) AS body,
            count(coalesce(own.english, normal.english)) AS hits, count(token) - hits AS misses
        FROM (
            SELECT *, CASE WHEN regexp_full_match(piece, {_TOKEN}) THEN piece END AS token FROM (
                SELECT source, item_id, generate_subscripts(found, 1) AS place, unnest(found) AS piece
                FROM (SELECT *, regexp_extract_all(lower({column}), {_TOKEN_OR_SEPARATOR}) AS found FROM {TRAIN_AND_TEST_ADS})
            )
        ) LEFT JOIN {_LEMMAS} ON token = form
        LEFT JOIN translations own ON own.kind = 'term' AND own.phrase = token
        LEFT JOIN translations normal ON normal.kind = 'term' AND normal.phrase = lemma
        GROUP BY source, item_id
    )"""


TRANSLATE_LISTING_TEXT = f"""
SELECT source, item_id, coalesce(t.body, title) AS title_en, coalesce(d.body, description) AS desc_en,
    coalesce(t.hits, 0)::INT AS title_translated, coalesce(t.misses, 0)::INT AS title_untranslated,
    coalesce(d.hits, 0)::INT AS desc_translated, coalesce(d.misses, 0)::INT AS desc_untranslated
FROM {TRAIN_AND_TEST_ADS}
LEFT JOIN {_build_translate_sql("title")} t USING (source, item_id)
LEFT JOIN {_build_translate_sql("description")} d USING (source, item_id)
"""

TOP_TERMS_TRANSLATED = f"""
WITH counts AS (
    SELECT term, row_number() OVER (ORDER BY count(*) DESC, term)::INT AS rank, count(*) AS term_count
    FROM (SELECT unnest(regexp_extract_all(lower(description), '[^0-9{_WHITE_SPACE}]{{2,}}')) AS term FROM ads_train)
    WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY term
)
SELECT counts.*, english FROM counts LEFT JOIN translations ON kind = 'term' AND phrase = term WHERE rank <= 100
"""

TFIDF_VOCABULARY = f"""
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, count(*) AS term_count,
    count(DISTINCT item_id) AS doc_count, ln((1 + (SELECT count(*) FROM ads_train)) / (1 + doc_count)) + 1 AS idf
FROM (SELECT item_id, unnest(regexp_extract_all(lower(description), {_TERM})) AS term FROM ads_train) GROUP BY term
"""

TFIDF_WEIGHTS = f"""
WITH counts AS (
    SELECT *, count(*) AS term_count FROM (
        SELECT source, item_id, unnest(regexp_extract_all(lower(description), {_TERM})) AS term
        FROM {TRAIN_AND_TEST_ADS}
    ) GROUP BY ALL
)
SELECT counts.*, term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY source, item_id)) AS weight
FROM counts JOIN (SELECT term, idf FROM ({TFIDF_VOCABULARY})) USING (term)
"""
