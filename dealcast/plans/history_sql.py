"""DuckDB SQL equivalents of the period and seller-history jobs."""

from dealcast.plans.shared_sql import (
    ALL_PERIODS,
    DEDUPLICATED_ADS,
    AD_OWNERS,
    REPAIRED_PERIODS,
    TRAIN_AND_TEST_ADS,
    VALID_PERIODS,
    calendar_features_sql,
)

PERIOD_FEATURES = f"""
SELECT *, {calendar_features_sql("activation_date", "activation_date")},
    {calendar_features_sql("date_from", "date_from")}, {calendar_features_sql("date_to", "date_to")}
FROM {VALID_PERIODS}
"""

_ITEM_AGGREGATES = f"""
    count(*) AS nlisted, sum(days_online)::BIGINT AS sum_days_online, avg(days_online) AS mean_days_online,
    last(days_online ORDER BY date_from, date_to) AS last_days_online,
    sum(days_to_publish)::BIGINT AS sum_days_to_publish, avg(days_to_publish) AS mean_days_to_publish,
    median(date_to_isholiday) AS median_date_to_isholiday, median(date_to_wday) AS median_date_to_wday,
    median(date_to_yday) AS median_date_to_yday,
    {calendar_features_sql("min(date_from)", "start_date")}, {calendar_features_sql("max(date_to)", "end_date")}
"""

ITEM_PERIOD_FEATURES = f"""
SELECT source, item_id, {_ITEM_AGGREGATES} FROM ({PERIOD_FEATURES}) WHERE days_to_publish >= 0 GROUP BY source, item_id
"""

USER_PERIOD_FEATURES = f"""
WITH periods AS ({PERIOD_FEATURES}),
first_periods AS (
    SELECT * EXCLUDE (source, activation_date, date_from, date_to) FROM periods
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY date_from, date_to, activation_date) = 1
),
items AS (SELECT item_id, {_ITEM_AGGREGATES} FROM periods GROUP BY item_id),
owned AS (SELECT * FROM first_periods JOIN items USING (item_id) JOIN {AD_OWNERS} USING (item_id))
SELECT user_id, avg(COLUMNS(* EXCLUDE (item_id, user_id))), count(*) AS nitems FROM owned GROUP BY user_id
"""

VALIDATE_PERIODS = "\nUNION ALL\n".join(
    f"""
    SELECT '{source}' AS source, '{rule}' AS rule, count(*) AS n_rows,
        count(*) FILTER (({condition}) IS NOT TRUE) AS n_failed,
        count(*) FILTER (({condition}) IS NULL) AS n_failed_by_null, n_failed = 0 AS passed
    FROM {REPAIRED_PERIODS} p WHERE p.source = '{source}'
    """
    for source in ("train", "test")
    for rule, condition in (
        ("ends_after_start", "date_to >= date_from"),
        ("starts_after_activation", "date_from >= activation_date"),
    )
)

RELISTED_ITEM_PERIODS = (
    "SELECT * FROM periods_train QUALIFY count(*) OVER (PARTITION BY item_id) > 1"
)

LISTINGS_WITH_PERIODS = f"""
SELECT a.item_id, a.user_id, a.activation_date, p.date_from, p.date_to, p.item_id IS NOT NULL AS "matched"
FROM {DEDUPLICATED_ADS} a LEFT JOIN {ALL_PERIODS} p ON a.item_id = p.item_id AND a.activation_date = p.activation_date
"""

SELLERS_WITHOUT_HISTORY = f"""
SELECT user_id, count(*) FILTER (source = 'train') AS n_train_ads, count(*) FILTER (source = 'test') AS n_test_ads
FROM {TRAIN_AND_TEST_ADS}
WHERE user_id NOT IN (SELECT user_id FROM {AD_OWNERS} JOIN {VALID_PERIODS} USING (item_id))
GROUP BY user_id
"""
