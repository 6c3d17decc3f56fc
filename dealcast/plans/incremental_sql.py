"""DuckDB SQL equivalents of the incremental jobs, computing each final table as a full rebuild."""

from dealcast.plans.history_sql import USER_PERIOD_FEATURES
from dealcast.plans.shared_sql import DEDUPLICATED_ADS, AD_OWNERS, VALID_PERIODS

MERGE_LISTING_BATCHES = f"SELECT item_id, user_id, category_name, activation_date, table_name FROM {DEDUPLICATED_ADS}"

REFRESH_USER_HISTORY = f"""
SELECT user_id, nitems, nlisted, days_online, last_days_online, sum_days_online, mean_days_online, change_type
FROM ({USER_PERIOD_FEATURES}) JOIN (
    SELECT user_id, CASE WHEN bool_and(source = 'test') THEN 'inserted'
        WHEN bool_and(source = 'train') THEN 'untouched' ELSE 'updated' END AS change_type
    FROM {VALID_PERIODS} JOIN {AD_OWNERS} USING (item_id) GROUP BY user_id
) USING (user_id)
"""
