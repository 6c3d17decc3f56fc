"""DuckDB reference queries for the exploration jobs."""

from dealcast.plans.features_sql import LOG_PRICE_ZSCORES, NORMALIZE_PRICES
from dealcast.plans.history_sql import USER_PERIOD_FEATURES
from dealcast.plans.shared_sql import LOG_PRICE, bin_index_sql

_PLOT_KEY = "group_column, measure, group_value"
_LABELS_WITH_HISTORY = f"(SELECT deal_probability, h.* FROM ads_train JOIN ({USER_PERIOD_FEATURES}) h USING (user_id))"


def _plot_values_sql(*plots: tuple[str, str]) -> str:
    ads = f"(SELECT *, {LOG_PRICE} AS price_log, isodow(activation_date) - 1 AS weekday FROM ads_train)"
    return " UNION ALL ".join(
        f"""SELECT '{group}' AS group_column, '{measure}' AS measure, {group}::VARCHAR AS group_value, {measure} AS v
        FROM {ads} WHERE {group} IS NOT NULL AND {measure} IS NOT NULL"""
        for group, measure in plots
    )


def _box_stats_sql(values_sql: str, group_key: str) -> str:
    return f"""
    WITH vals AS ({values_sql}),
    boxes AS (
        SELECT {group_key}, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3
        FROM vals GROUP BY ALL
    ),
    fenced AS (
        SELECT *, q1 - 1.5 * (q3 - q1) - v < 1e-12 AND v - (q3 + 1.5 * (q3 - q1)) < 1e-12 AS inside
        FROM vals JOIN boxes USING ({group_key})
    )
    SELECT {group_key}, count(*) AS n_ads, q1, q2, q3, min(v) FILTER (inside) AS whisker_low,
        max(v) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
    FROM fenced GROUP BY ALL
    """


def _density_sql(values_sql: str, group_key: str) -> str:
    return f"""
    WITH vals AS ({values_sql}),
    spans AS (
        SELECT {group_key}, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) - 2 * h AS lo, max(v) + 2 * h AS hi
        FROM vals GROUP BY {group_key} HAVING count(DISTINCT v) > 1
    ),
    points AS (SELECT *, unnest(range(100))::INT AS grid_point FROM spans),
    grid AS (SELECT *, lo + grid_point * (hi - lo) / 99 AS x FROM points)
    SELECT {group_key}, grid_point, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM grid JOIN vals USING ({group_key}) GROUP BY ALL
    """


LISTING_HISTOGRAMS = f"""
WITH logs AS ({LOG_PRICE_ZSCORES}),
vals AS (
    SELECT 'price' AS measure, 20 AS bins, price AS v FROM ads_train WHERE isfinite(price) AND price < 20000
    UNION ALL SELECT 'price_log', 25, price_log FROM logs WHERE price_log IS NOT NULL
    UNION ALL SELECT 'norm_price_log', 70, norm_price_log FROM logs WHERE norm_price_log IS NOT NULL
    UNION ALL SELECT 'deal_probability', 120, deal_probability FROM ads_train
),
axes AS (
    SELECT measure, bins, min(v) - 0.5 * (min(v) = max(v))::INT AS lo, max(v) + 0.5 * (min(v) = max(v))::INT AS hi
    FROM vals GROUP BY ALL
),
placed AS (SELECT measure, v, {bin_index_sql("v", "lo", "hi", "bins")} AS bin FROM vals JOIN axes USING (measure, bins))
SELECT measure, bin, lo + bin * (hi - lo) / bins AS bin_low, lo + (bin + 1) * (hi - lo) / bins AS bin_high,
    count(v) AS n_ads
FROM (SELECT *, unnest(range(bins))::INT AS bin FROM axes) LEFT JOIN placed USING (measure, bin) GROUP BY ALL
"""

BOX_STATS = _box_stats_sql(
    _plot_values_sql(
        ("parent_category_name", "price_log"),
        ("parent_category_name", "deal_probability"),
        ("user_type", "deal_probability"),
        ("weekday", "deal_probability"),
    ),
    _PLOT_KEY,
)

GROUP_DENSITY = _density_sql(
    _plot_values_sql(
        ("parent_category_name", "price_log"),
        ("parent_category_name", "deal_probability"),
        ("user_type", "price_log"),
        ("user_type", "deal_probability"),
    ),
    _PLOT_KEY,
)

NORMALIZED_PRICE_DENSITY = _density_sql(
    f"""SELECT parent_category_name, norm_price_log AS v FROM ads_train JOIN ({LOG_PRICE_ZSCORES}) USING (item_id)
    WHERE norm_price_log IS NOT NULL""",
    "parent_category_name",
)

PRICE_TARGET_GRID = f"""
SELECT *, count(*) AS n_ads FROM (
    SELECT parent_category_name, {bin_index_sql("x", "min(x) OVER ()", "max(x) OVER ()", 20)} AS price_bin,
        {bin_index_sql("y", "min(y) OVER ()", "max(y) OVER ()", 20)} AS target_bin
    FROM (SELECT *, {LOG_PRICE} AS x, deal_probability AS y FROM ads_train)
    WHERE parent_category_name IS NOT NULL AND x IS NOT NULL
) GROUP BY ALL
"""

PRICE_TARGET_TRENDS = "\nUNION ALL\n".join(
    f"""
    SELECT '{feature}' AS feature, count(*) AS n_ads,
        CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
        CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
        CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation
    FROM (
        SELECT {feature} AS x, deal_probability AS y
        FROM ({NORMALIZE_PRICES}) JOIN ({LOG_PRICE_ZSCORES}) USING (item_id) WHERE source = 'train'
    ) WHERE isfinite(x)
    """
    for feature in ("price", "cat_price", "norm_price", "price_log", "norm_price_log")
)

TARGET_BY_PRICE_PERCENTILE = """
WITH ads AS (SELECT price, deal_probability FROM ads_train WHERE isfinite(price)),
ranked AS (SELECT price, row_number() OVER (ORDER BY price) - 1 AS place FROM ads),
sorted AS (SELECT price, place, lead(price, 1, price) OVER (ORDER BY place) AS above FROM ranked),
edges AS (
    SELECT list(price + (above - price) * (scaled % 100 / 100) ORDER BY k) AS edge
    FROM (SELECT k, k * (SELECT count(*) - 1 FROM ads) AS scaled FROM range(101) r(k))
    JOIN sorted ON place = scaled // 100
),
binned AS (
    SELECT *, len([e FOR e IN edge[2:100] IF e < price])::INT AS bin
    FROM (SELECT *, (SELECT edge FROM edges) AS edge FROM ads)
)
SELECT bin, edge[bin + 1] AS bin_low, edge[bin + 2] AS bin_high, count(*) AS n_ads,
    avg(price) AS mean_price, avg(deal_probability) AS mean_target
FROM binned GROUP BY ALL
"""

TARGET_BANDS_BY_HISTORY_DAY = f"""
SELECT round_even(activation_date_yday, 0)::INT AS history_day, count(*) AS n_ads,
    avg(deal_probability) AS mean_target, min(deal_probability) AS min_target,
    quantile_cont(deal_probability, 0.25) AS q1, quantile_cont(deal_probability, 0.5) AS q2,
    quantile_cont(deal_probability, 0.75) AS q3, max(deal_probability) AS max_target
FROM {_LABELS_WITH_HISTORY} GROUP BY ALL
"""

TARGET_BOXES_BY_HISTORY_WEEKDAY = _box_stats_sql(
    f"""SELECT round_even(activation_date_wday, 0)::INT AS history_weekday, deal_probability AS v
    FROM {_LABELS_WITH_HISTORY}""",
    "history_weekday",
)

TARGET_BY_RELIST_COUNT = f"""
SELECT nlisted, count(*) AS n_ads, avg(deal_probability) AS mean_target FROM {_LABELS_WITH_HISTORY} GROUP BY nlisted
"""

TARGET_DENSITY_BY_RELIST_COUNT = _density_sql(
    f"SELECT round_even(nlisted, 0)::INT AS nlisted, deal_probability AS v FROM {_LABELS_WITH_HISTORY}",
    "nlisted",
)

TARGET_BY_SELLER_SIZE = f"""
SELECT nitems, count(*) AS n_sellers, avg(own_mean) AS mean_target
FROM (SELECT user_id, nitems, avg(deal_probability) AS own_mean FROM {_LABELS_WITH_HISTORY} GROUP BY ALL)
GROUP BY nitems
"""
