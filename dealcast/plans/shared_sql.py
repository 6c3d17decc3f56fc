"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from dealcast.functions.dates import HOLIDAYS


def calendar_features_sql(date: str, prefix: str) -> str:
    holiday_literals = ", ".join(f"DATE '{day}'" for day in HOLIDAYS)
    return f"""({date} IN ({holiday_literals}))::INT AS {prefix}_isholiday,
        (isodow({date}) - 1)::INT AS {prefix}_wday, dayofyear({date})::INT AS {prefix}_yday"""


def sample_std_sql(value: str) -> str:
    return f"CASE WHEN count(DISTINCT {value}) > 1 THEN stddev_samp({value}) WHEN count({value}) > 1 THEN 0 END"


def bin_index_sql(value: str, low: str, high: str, bins: int | str) -> str:
    bin_index = f"floor(({value} - {low}) * {bins} / ({high} - {low}))"
    return (
        f"CASE WHEN {low} = {high} THEN 0 ELSE least({bin_index}, {bins} - 1) END::INT"
    )


FINITE_PRICE = "CASE WHEN isfinite(price) THEN price END"
LOG_PRICE = "CASE WHEN isfinite(price) AND price >= 0 THEN ln(1 + price) END"

TRAIN_AND_TEST_ADS = """(
    SELECT 'train' AS source, * FROM ads_train UNION ALL BY NAME SELECT 'test' AS source, * FROM ads_test
)"""

ALL_AD_ROWS = """(
    SELECT 1 AS table_no, 'ads_train' AS table_name, * FROM ads_train
    UNION ALL BY NAME SELECT 2 AS table_no, 'ads_train_active' AS table_name, * FROM ads_train_active
    UNION ALL BY NAME SELECT 3 AS table_no, 'ads_test' AS table_name, * FROM ads_test
    UNION ALL BY NAME SELECT 4 AS table_no, 'ads_test_active' AS table_name, * FROM ads_test_active
)"""

NUMBERED_AD_ROWS = f"""(
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY table_no, line_no) AS occurrence FROM {ALL_AD_ROWS}
)"""

DEDUPLICATED_ADS = f"(SELECT * FROM {NUMBERED_AD_ROWS} WHERE occurrence = 1)"

AD_OWNERS = (
    f"(SELECT item_id, user_id FROM {DEDUPLICATED_ADS} WHERE user_id IS NOT NULL)"
)

ALL_PERIODS = "(SELECT 'train' AS source, * FROM periods_train UNION ALL SELECT 'test', * FROM periods_test)"

REPAIRED_PERIODS = f"(SELECT * REPLACE (coalesce(activation_date, date_from) AS activation_date) FROM {ALL_PERIODS})"

VALID_PERIODS = f"""(
    SELECT *, (date_from - activation_date)::INT AS days_to_publish, (date_to - date_from)::INT AS days_online
    FROM {REPAIRED_PERIODS} WHERE date_to >= date_from
)"""

MARKET_PRICES = """(
    SELECT category_name, price FROM ads_train UNION ALL SELECT category_name, price FROM ads_train_active
)"""
