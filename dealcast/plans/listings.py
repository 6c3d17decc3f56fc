"""Jobs that combine and clean the ad tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.features import listings
from dealcast.operators.dedup import find_duplicate_rows, union_with_table_name
from dealcast.operators.encoding import filter_top_groups
from dealcast.operators.joins import map_labels
from dealcast.operators.missing import (
    fill_missing,
    means,
    compute_medians,
    compute_modes,
    null_profile,
)
from dealcast.sources.tables import AD_TABLES, LABEL, Tables
from dealcast.sources.workspace import Workspace

TRANSLATED_COLUMNS = ("region", "parent_category_name", "category_name")


def clean_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union and deduplicate the four ad tables, impute missing values and standardise log price within each category.

    Overwrites the ``clean_listings`` table and reports the percentage of remaining nulls per column.
    """
    workspace = Workspace(spark, output_dir)
    cleaned = workspace.table("clean_listings").replace(
        listings.clean_ads(Tables(spark, data_dir).read_all(AD_TABLES))
    )
    null_percentages = null_profile(cleaned).select("column_name", "percent_missing")
    workspace.report("clean_listings", percent_null=dict(null_percentages.collect()))
    return cleaned


def daily_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct ads with a category per activation date."""
    ads = listings.get_categorised_ads(
        Tables(spark, data_dir).read_all(AD_TABLES),
        ["category_name", "activation_date"],
    )
    return (
        listings.filter_dated_ads(ads)
        .groupBy("activation_date")
        .agg(F.count("*").alias("n_ads"))
    )


def duplicate_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows dropped by deduplication, for auditing. ``occurrence`` starts at 2 for each ad."""
    detail_columns = ["table_name", "line_no", "user_id", "title", "activation_date"]
    ads = union_with_table_name(Tables(spark, data_dir).read_all(AD_TABLES)).select(
        "item_id", "table_no", *detail_columns
    )
    return find_duplicate_rows(ads, "item_id", ["table_no", "line_no"]).select(
        "item_id", "occurrence", *detail_columns
    )


def earliest_listing_per_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's location, category and seller type from their earliest valid ad."""
    detail_columns = ["activation_date", *listings.LABEL_COLUMNS]
    ads = listings.get_categorised_ads(
        Tables(spark, data_dir).read_all(AD_TABLES), ["user_id", *detail_columns]
    )
    earliest_ads = listings.get_earliest_ad_per_seller(ads).select(
        "user_id", "item_id", *detail_columns
    )
    return fill_missing(earliest_ads, {"user_type": listings.DEFAULT_USER_TYPE})


def top_category_listings(
    spark: SparkSession, data_dir: str, *, k: int = 3
) -> DataFrame:
    """Return the labelled ads in the ``k`` largest categories, which have enough rows for per-category models."""
    ads = (
        Tables(spark, data_dir)
        .read("ads_train")
        .select("item_id", "category_name", "price", LABEL)
    )
    return filter_top_groups(ads, "category_name", k)


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the active training ads' price (mean), sequence number (median), seller type (mode) and text ('na')."""
    ads = Tables(spark, data_dir).read("ads_train_active")
    ads = ads.withColumn("item_seq_number", F.col("item_seq_number").cast("double"))
    fill_values = (
        means(ads, ["price"])
        | compute_medians(ads, ["item_seq_number"])
        | compute_modes(ads, ["user_type"])
    )
    fill_values |= dict.fromkeys(("param_1", "title"), listings.MISSING_TEXT)
    return fill_missing(ads, fill_values).select("line_no", "item_id", *fill_values)


def translate_labels(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Translate each labelled ad's region and categories to English, and count its unmapped labels.

    With ``strict``, the job fails if a label is missing from the dictionary.
    """
    tables = Tables(spark, data_dir)
    ads = tables.read("ads_train").select("item_id", *TRANSLATED_COLUMNS)
    for column in TRANSLATED_COLUMNS:
        ads = map_labels(ads, column, tables.dictionary(column), f"{column}_en", strict)
    n_unknown = sum(
        (F.isnotnull(column) & F.isnull(f"{column}_en")).cast("int")
        for column in TRANSLATED_COLUMNS
    )
    return ads.withColumn("n_unknown", n_unknown).drop(*TRANSLATED_COLUMNS)
