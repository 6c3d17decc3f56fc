"""DuckDB SQL equivalents of the exact profiling jobs."""

from pyspark.sql.types import DoubleType, StructField

from dealcast.plans.shared_sql import ALL_AD_ROWS
from dealcast.sources import schemas
from dealcast.sources.tables import AD_TABLES, RAW_TABLES

_UNION_ALL = "\nUNION ALL\n"


def _missing(field: StructField) -> str:
    return f"{field.name} IS NULL" + (
        f" OR isnan({field.name})" if field.dataType == DoubleType() else ""
    )


SOURCE_SUMMARY = _UNION_ALL.join(f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows, count(DISTINCT item_id) AS n_items,
        {"count(DISTINCT user_id)" if table in AD_TABLES else "NULL::BIGINT"} AS n_users,
        (SELECT count(*) FROM (SELECT item_id FROM {table} GROUP BY item_id HAVING count(*) > 1)) AS n_repeated_items,
        count(*) = count(DISTINCT item_id) AS item_id_unique,
        min(activation_date) AS first_activation, max(activation_date) AS last_activation,
        {"avg(deal_probability)" if table == "ads_train" else "NULL::DOUBLE"} AS mean_deal_probability
    FROM {table}
    """ for table in RAW_TABLES)

TABLE_SUMMARY = _UNION_ALL.join(f"""
    SELECT '{column}' AS column_name, count(*) AS n_values, avg(x) AS mean, min(x) AS min, max(x) AS max
    FROM (SELECT {column}::DOUBLE AS x FROM ads_train) WHERE isfinite(x)
    """ for column in ("price", "item_seq_number", "image_top_1", "deal_probability"))

DISTINCT_COUNTS = _UNION_ALL.join(f"""
    SELECT '{column}' AS column_name, count(DISTINCT {column}) AS n_values, count({column}) < count(*) AS has_null
    FROM ads_train HAVING count(*) > 0
    """ for column in (*schemas.AD.names[1:9], "user_type"))

NULL_PROFILE = _UNION_ALL.join(
    f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS n_rows,
        count(*) FILTER ({_missing(field)}) AS n_missing,
        100 * n_missing / nullif(n_rows, 0) AS percent_missing
    FROM {table}
    """
    for table in RAW_TABLES
    for field in schemas.TABLES[table]
    if field.name != "line_no"
)

LABEL_VALUE_COUNTS = f"""
SELECT table_name, column_name, label, count(*) AS n_rows,
    row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, label)::INT AS rank
FROM {ALL_AD_ROWS} UNPIVOT (label FOR column_name IN (region, city, parent_category_name, category_name, user_type))
GROUP BY table_name, column_name, label
"""

KEY_OVERLAP = _UNION_ALL.join(
    f"""
    SELECT '{left}' AS left_table, '{right}' AS right_table, '{key}' AS key_column,
        count(*) FILTER (r.k IS NULL) AS left_only, count(*) FILTER (l.k IS NULL) AS right_only,
        count(*) FILTER (l.k = r.k) AS in_both
    FROM (SELECT DISTINCT {key} AS k FROM {left} WHERE {key} IS NOT NULL) l
    FULL JOIN (SELECT DISTINCT {key} AS k FROM {right} WHERE {key} IS NOT NULL) r ON l.k = r.k
    """
    for left, right, key in (
        ("ads_train", "periods_train", "item_id"),
        ("periods_train", "ads_train_active", "item_id"),
        ("ads_train", "ads_train_active", "user_id"),
    )
)

SELLER_OVERLAP_REGIONS = f"""
WITH sellers AS (
    SELECT user_id, bool_or(table_name = 'ads_train') AS in_train, bool_or(table_name = 'ads_test') AS in_test,
        bool_or(table_name = 'ads_test_active') AS in_test_active
    FROM {ALL_AD_ROWS} GROUP BY user_id
),
regions AS (SELECT i & 1 > 0 AS in_train, i & 2 > 0 AS in_test, i & 4 > 0 AS in_test_active FROM range(1, 8) r(i))
SELECT in_train, in_test, in_test_active, count(user_id) AS n_users
FROM regions LEFT JOIN sellers USING (in_train, in_test, in_test_active) GROUP BY ALL
"""
