"""Batch DuckDB SQL queries that compute the final tables of the streaming jobs."""

from dealcast.plans.shared_sql import FINITE_PRICE, VALID_PERIODS, sample_std_sql

STREAM_ITEM_PERIODS = f"""
SELECT item_id, count(*) AS nlisted, sum(days_online)::BIGINT AS sum_days_online,
    sum(days_to_publish)::BIGINT AS sum_days_to_publish,
    last(days_online ORDER BY date_from, date_to) AS last_days_online,
    min(date_from) AS start_date, max(date_to) AS end_date
FROM {VALID_PERIODS} WHERE source = 'train' GROUP BY item_id
"""

STREAM_CATEGORY_PRICES = f"""
SELECT activation_date, category_name, count(*) AS n_ads, count(x) AS n_prices, avg(x) AS price_mean,
    {sample_std_sql("x")} AS price_std
FROM (SELECT DISTINCT line_no, activation_date, category_name, {FINITE_PRICE} AS x FROM ads_train_active)
WHERE activation_date IS NOT NULL AND category_name IS NOT NULL GROUP BY ALL
"""
