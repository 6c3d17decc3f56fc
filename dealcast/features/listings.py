"""Deduplication and cleaning of four overlapping ad tables into one record per ad."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.features.prices import compute_log_price_statistics, with_log_price
from dealcast.operators.dedup import first_per_key, union_by_priority
from dealcast.operators.joins import materialize_if_needed
from dealcast.operators.missing import fill_missing, compute_medians
from dealcast.sources import schemas

AdTables = Mapping[str, DataFrame]

LABEL_COLUMNS = ("region", "city", "parent_category_name", "category_name", "user_type")
# Fill values for missing data.
DEFAULT_USER_TYPE = "Private"
MISSING_TEXT = "na"

_TEXT_COLUMNS = ("param_1", "param_2", "param_3", "title", "description")


def deduplicate_ads(ad_tables: AdTables, columns: Sequence[str]) -> DataFrame:
    """Return ``item_id``, ``columns`` and ``table_name`` of each ad's first row, by table order, then ``line_no``."""
    projected_tables = {
        name: df.select(
            "item_id",
            *columns,
            df.line_no if "line_no" in df.columns else F.lit(0).alias("line_no")
        )
        for name, df in ad_tables.items()
    }
    return union_by_priority(projected_tables, "item_id", ["line_no"]).drop("line_no")


def get_item_owners(ad_tables: AdTables) -> DataFrame:
    """Map each ad to the ``user_id`` of its first row, dropping ads where that value is null."""
    return (
        deduplicate_ads(ad_tables, ["user_id"])
        .select("item_id", "user_id")
        .filter(F.col("user_id").isNotNull())
    )


def get_categorised_ads(ad_tables: AdTables, columns: Sequence[str]) -> DataFrame:
    """Deduplicate ads, then drop those with a null category, even if a later duplicate has one.

    ``columns`` must include ``category_name``.
    """
    return (
        deduplicate_ads(ad_tables, columns)
        .drop("table_name")
        .filter(F.col("category_name").isNotNull())
    )


def filter_dated_ads(ads: DataFrame) -> DataFrame:
    return ads.filter(F.col("activation_date").isNotNull())


def get_earliest_ad_per_seller(ads: DataFrame) -> DataFrame:
    """Return each seller's earliest ad, ignoring null dates and breaking ties by lowest ``item_id``."""
    return first_per_key(
        filter_dated_ads(ads).filter(F.col("user_id").isNotNull()),
        "user_id",
        ["activation_date", "item_id"],
    )


def _with_price_norm(ads: DataFrame, fit_on: DataFrame) -> DataFrame:
    """Replace ``price`` with ``price_norm``, the per-category z-score of log price, or 0 (the mean) if undefined."""
    normalized = with_log_price(ads, compute_log_price_statistics(fit_on))
    return normalized.select(
        *ads.drop("price").columns,
        F.coalesce("norm_price_log", F.lit(0.0)).alias("price_norm")
    )


def clean_ads(ad_tables: AdTables) -> DataFrame:
    """Return one imputed row per ad with a category and a date. Undated ads still contribute to the statistics."""
    # Compute the statistics from a separate projection so the free text is shuffled and written only once.
    stats_input = materialize_if_needed(
        get_categorised_ads(ad_tables, ["category_name", "price", "item_seq_number"])
    )
    fill_values = {
        "user_type": DEFAULT_USER_TYPE,
        **dict.fromkeys(_TEXT_COLUMNS, MISSING_TEXT),
    }
    fill_values |= compute_medians(stats_input, ["item_seq_number"])
    ads = _with_price_norm(
        filter_dated_ads(get_categorised_ads(ad_tables, schemas.AD.names[1:])),
        fit_on=stats_input,
    )
    return fill_missing(
        ads.withColumn("item_seq_number", F.col("item_seq_number").cast("double")),
        fill_values,
    )


def build_ad_profiles(ad_tables: AdTables) -> DataFrame:
    """Return the ID, date, categorical and ``price_norm`` columns of :func:`clean_ads` without reading free text."""
    ads = materialize_if_needed(
        get_categorised_ads(
            ad_tables, ["user_id", "activation_date", *LABEL_COLUMNS, "price"]
        )
    )
    return fill_missing(
        _with_price_norm(filter_dated_ads(ads), fit_on=ads),
        {"user_type": DEFAULT_USER_TYPE},
    )
