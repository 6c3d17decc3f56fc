"""DuckDB SQL equivalents of the fold and slice jobs."""

TIME_SERIES_FOLDS = """
WITH ads AS (
    SELECT item_id, activation_date, row_number() OVER (ORDER BY activation_date, item_id) - 1 AS ordinal,
        count(*) OVER () AS n, n // 5 AS t
    FROM ads_train
)
SELECT item_id, activation_date, ordinal,
    CASE WHEN ordinal >= n - 4 * t THEN (ordinal - (n - 4 * t)) // t END::INT AS test_fold,
    coalesce(3 - test_fold, 4) AS n_train_folds
FROM ads
"""

SLICE_PERIODS = """
SELECT row_number() OVER (ORDER BY date_from, date_to, activation_date, item_id) - 1 AS ordinal, * FROM periods_train
QUALIFY ordinal >= count(*) OVER () // 16 AND ordinal < 3 * count(*) OVER () // 32
"""
