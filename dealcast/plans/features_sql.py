"""DuckDB SQL equivalents of the feature jobs."""

from dealcast.plans.history_sql import USER_PERIOD_FEATURES
from dealcast.plans.shared_sql import (
    FINITE_PRICE,
    LOG_PRICE,
    MARKET_PRICES,
    TRAIN_AND_TEST_ADS,
    calendar_features_sql,
    sample_std_sql,
)


def _label_code_sql(column: str) -> str:
    """Build a subquery for the index of ``a.<column>`` in the sorted training levels, or null if there is no match."""
    return f"""(
        SELECT code FROM (
            SELECT DISTINCT {column}, dense_rank() OVER (ORDER BY {column}) - 1 AS code
            FROM ads_train WHERE {column} IS NOT NULL
        ) levels WHERE levels.{column} = a.{column}
    )"""


CALENDAR_FEATURES = f"""
SELECT source, item_id, {calendar_features_sql("activation_date", "item_activation_date")} FROM {TRAIN_AND_TEST_ADS}
"""

CATEGORY_PRICES = f"""
SELECT category_name, avg(price) AS cat_price, {sample_std_sql("price")} AS cat_std
FROM {MARKET_PRICES} WHERE isfinite(price) AND category_name IS NOT NULL GROUP BY category_name
"""

NORMALIZE_PRICES = f"""
SELECT source, item_id, category_name, x AS price, deal_probability, cat_price, cat_std,
    (x - cat_price) / nullif(cat_std, 0) AS norm_price
FROM (SELECT *, {FINITE_PRICE} AS x FROM {TRAIN_AND_TEST_ADS}) LEFT JOIN ({CATEGORY_PRICES}) USING (category_name)
"""

LOG_PRICE_ZSCORES = f"""
WITH ads AS (SELECT item_id, category_name, {LOG_PRICE} AS price_log FROM ads_train)
SELECT *, (price_log - cat_price_log) / nullif(cat_std_log, 0) AS norm_price_log
FROM ads LEFT JOIN (
    SELECT category_name, avg(price_log) AS cat_price_log, {sample_std_sql("price_log")} AS cat_std_log
    FROM ads GROUP BY category_name
) USING (category_name)
"""

TABULAR_FEATURES = f"""
WITH scored AS (
    SELECT *, ({LOG_PRICE} - mean) / nullif(std, 0) AS z FROM {TRAIN_AND_TEST_ADS} LEFT JOIN (
        SELECT category_name, avg({LOG_PRICE}) AS mean, {sample_std_sql(LOG_PRICE)} AS std
        FROM {MARKET_PRICES} GROUP BY category_name
    ) USING (category_name)
)
SELECT source, item_id,
    coalesce(z, (SELECT avg(z) FROM scored WHERE source = 'train'), 0) AS norm_price_log,
    coalesce(item_seq_number, (SELECT avg(item_seq_number) FROM ads_train), 0) AS item_seq_number,
    (description IS NULL)::INT AS description_missing, (param_1 IS NULL)::INT AS param_1_missing,
    (param_2 IS NULL)::INT AS param_2_missing, (param_3 IS NULL)::INT AS param_3_missing,
    (image IS NULL)::INT AS image_missing, (image_top_1 IS NULL OR isnan(image_top_1))::INT AS image_top_1_missing,
    {_label_code_sql("user_type")}::INT AS user_type_slot, {_label_code_sql("parent_category_name")}::INT AS parent_category_name_slot,
    {_label_code_sql("category_name")}::INT AS category_name_slot, {_label_code_sql("region")}::INT AS region_slot,
    {_label_code_sql("city")}::INT AS city_slot
FROM scored a
"""


def _tfidf_columns_sql(column: str, prefix: str) -> str:
    """Build a subquery for each ad's TF-IDF weights over the 100 most frequent training terms in ``column``."""
    weights = ", ".join(
        f"coalesce(max(weight) FILTER (place = {i}), 0) AS {prefix}_{i}"
        for i in range(100)
    )
    return rf"""(
        WITH counts AS (
            SELECT source, item_id, term, count(*) AS n FROM (
                SELECT *, unnest(regexp_extract_all(lower(coalesce({column}, 'na')), '[\p{{L}}\p{{N}}_]{{2,}}')) AS term
                FROM {TRAIN_AND_TEST_ADS}
            ) GROUP BY ALL
        ),
        top AS (
            SELECT term, ln((1 + (SELECT count(*) FROM ads_train)) / (1 + count(*))) + 1 AS idf FROM counts
            WHERE source = 'train' AND term NOT IN (SELECT word FROM stop_words)
            GROUP BY term ORDER BY sum(n) DESC, term LIMIT 100
        ),
        cells AS (
            SELECT source, item_id, place,
                n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY source, item_id)) AS weight
            FROM counts JOIN (SELECT *, row_number() OVER (ORDER BY term) - 1 AS place FROM top) USING (term)
        )
        SELECT source, item_id, {weights}
        FROM {TRAIN_AND_TEST_ADS} LEFT JOIN cells USING (source, item_id) GROUP BY source, item_id
    )"""


_TEXT_LENGTHS = """coalesce(length(lower(title)), 2)::INT AS char_len_title,
    coalesce(length(lower(description)), 2)::INT AS char_len_desc"""

TEXT_FEATURES = f"""
SELECT source, item_id, {_TEXT_LENGTHS}, COLUMNS('^tfidf_'), (description IS NOT NULL)::INT AS has_desc
FROM {TRAIN_AND_TEST_ADS}
JOIN {_tfidf_columns_sql("title", "tfidf_title")} USING (source, item_id)
JOIN {_tfidf_columns_sql("description", "tfidf_des")} USING (source, item_id)
"""

LABEL_ENCODE_LISTINGS = f"""
SELECT source, item_id, coalesce({_label_code_sql("user_id")}, -1) AS user_id_code,
    coalesce({_label_code_sql("region")}, -1)::INT AS region_code, coalesce({_label_code_sql("city")}, -1)::INT AS city_code,
    coalesce({_label_code_sql("category_name")}, -1)::INT AS category_name_code,
    coalesce({_label_code_sql("user_type")}, -1)::INT AS user_type_code
FROM {TRAIN_AND_TEST_ADS} a
"""

FEATURE_MATRIX = f"""
WITH ads AS (
    SELECT * FROM {TRAIN_AND_TEST_ADS} WHERE isfinite(price) AND category_name IS NOT NULL AND user_type IS NOT NULL
),
cells AS (
    SELECT *, 'price' AS feature, price AS feature_value FROM ads
    UNION ALL SELECT *, 'category_name_' || category_name, 1 FROM ads
    UNION ALL SELECT *, 'user_type_' || user_type, 1 FROM ads
),
layout AS (
    SELECT feature, (row_number() OVER (ORDER BY feature <> 'price', feature) - 1)::INT AS feature_index
    FROM (SELECT feature FROM cells WHERE source = 'train' UNION SELECT 'price')
)
SELECT source, item_id, feature_index, feature, feature_value, deal_probability
FROM cells JOIN layout USING (feature) WHERE feature_value <> 0
"""

TRAINING_TABLE = f"""
SELECT source, item_id, user_id, a.deal_probability, norm_price,
    {calendar_features_sql("activation_date", "item_activation_date")},
    {_TEXT_LENGTHS}, (description IS NOT NULL)::INT AS has_desc, h.* EXCLUDE (user_id)
FROM {TRAIN_AND_TEST_ADS} a
JOIN ({NORMALIZE_PRICES}) USING (source, item_id) LEFT JOIN ({USER_PERIOD_FEATURES}) h USING (user_id)
"""
