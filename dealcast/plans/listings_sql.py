"""DuckDB SQL equivalents of the ad-cleaning jobs."""

from dealcast.plans.shared_sql import (
    FINITE_PRICE,
    DEDUPLICATED_ADS,
    LOG_PRICE,
    NUMBERED_AD_ROWS,
    sample_std_sql,
)

CLEAN_LISTINGS = f"""
WITH ads AS (SELECT *, {LOG_PRICE} AS x FROM {DEDUPLICATED_ADS} WHERE category_name IS NOT NULL),
categories AS (SELECT category_name, avg(x) AS mean, {sample_std_sql("x")} AS std FROM ads GROUP BY category_name)
SELECT item_id, user_id, region, city, parent_category_name, category_name,
    coalesce(param_1, 'na') AS param_1, coalesce(param_2, 'na') AS param_2, coalesce(param_3, 'na') AS param_3,
    coalesce(title, 'na') AS title, coalesce(description, 'na') AS description,
    coalesce(item_seq_number, (SELECT median(item_seq_number::DOUBLE) FROM ads)) AS item_seq_number,
    activation_date, coalesce(user_type, 'Private') AS user_type, coalesce((x - mean) / nullif(std, 0), 0) AS price_norm
FROM ads JOIN categories USING (category_name)
WHERE activation_date IS NOT NULL
"""

DAILY_LISTING_COUNTS = f"""
SELECT activation_date, count(*) AS n_ads FROM {DEDUPLICATED_ADS}
WHERE category_name IS NOT NULL AND activation_date IS NOT NULL GROUP BY activation_date
"""

DUPLICATE_LISTING_ROWS = f"""
SELECT item_id, occurrence, table_name, line_no, user_id, title, activation_date
FROM {NUMBERED_AD_ROWS} WHERE occurrence > 1
"""

EARLIEST_LISTING_PER_SELLER = f"""
SELECT user_id, item_id, activation_date, region, city, parent_category_name, category_name,
    coalesce(user_type, 'Private') AS user_type
FROM {DEDUPLICATED_ADS} WHERE category_name IS NOT NULL AND activation_date IS NOT NULL AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY activation_date, item_id) = 1
"""

TOP_CATEGORY_LISTINGS = """
SELECT item_id, category_name, price, deal_probability FROM ads_train WHERE category_name IN (
    SELECT category_name FROM ads_train WHERE category_name IS NOT NULL
    GROUP BY category_name ORDER BY count(*) DESC, category_name LIMIT 3
)
"""

IMPUTE_MISSING_VALUES = f"""
SELECT line_no, item_id,
    coalesce({FINITE_PRICE}, (SELECT avg({FINITE_PRICE}) FROM ads_train_active)) AS price,
    coalesce(item_seq_number, (SELECT median(item_seq_number::DOUBLE) FROM ads_train_active)) AS item_seq_number,
    coalesce(user_type, (
        SELECT user_type FROM ads_train_active WHERE user_type IS NOT NULL
        GROUP BY user_type ORDER BY count(*) DESC, user_type LIMIT 1
    )) AS user_type,
    coalesce(param_1, 'na') AS param_1, coalesce(title, 'na') AS title
FROM ads_train_active
"""

TRANSLATE_LABELS = """
SELECT item_id, r.english AS region_en, p.english AS parent_category_name_en, c.english AS category_name_en,
    (region IS NOT NULL AND r.english IS NULL)::INT + (parent_category_name IS NOT NULL AND p.english IS NULL)::INT
        + (category_name IS NOT NULL AND c.english IS NULL)::INT AS n_unknown
FROM ads_train
LEFT JOIN translations r ON r.kind = 'region' AND r.phrase = region
LEFT JOIN translations p ON p.kind = 'parent_category_name' AND p.phrase = parent_category_name
LEFT JOIN translations c ON c.kind = 'category_name' AND c.phrase = category_name
"""
