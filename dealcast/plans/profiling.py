"""Profiling jobs for the raw tables: row counts, missing values, categorical values and join key overlap."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.features.listings import LABEL_COLUMNS
from dealcast.functions.numeric import finite
from dealcast.operators import missing, overlap
from dealcast.operators.columns import alias_columns, stack_rows
from dealcast.operators.dedup import union_all, union_with_table_name
from dealcast.operators.encoding import value_counts
from dealcast.sources.tables import AD_TABLES, LABEL, RAW_TABLES, Tables
from dealcast.sources.workspace import Workspace

# Joins that the history features depend on: (left table, right table, join key).
JOIN_RELATIONSHIPS = (
    ("ads_train", "periods_train", "item_id"),
    ("periods_train", "ads_train_active", "item_id"),
    ("ads_train", "ads_train_active", "user_id"),
)
NUMERIC_COLUMNS = ("price", "item_seq_number", "image_top_1", LABEL)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _summarize_source(df: DataFrame) -> DataFrame:
    label = F.col(LABEL) if LABEL in df.columns else F.lit(None).cast("double")
    n_sellers = (
        df.agg(F.count_distinct("user_id")).scalar()
        if "user_id" in df.columns
        else F.lit(None).cast("long")
    )
    item_stats = df.groupBy("item_id").agg(
        F.count("*").alias("rows"),
        F.min("activation_date").alias("first"),
        F.max("activation_date").alias("last"),
        F.sum(label).alias("labels"),
    )
    n_duplicated_items = F.count_if(F.col("rows") > 1)
    return item_stats.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("n_rows"),
        F.count("item_id").alias("n_items"),
        n_sellers.alias("n_users"),
        n_duplicated_items.alias("n_repeated_items"),
        (n_duplicated_items == 0).alias("item_id_unique"),
        F.min("first").alias("first_activation"),
        F.max("last").alias("last_activation"),
        (F.sum("labels") / F.sum("rows")).alias("mean_deal_probability"),
    )


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each raw table: row count, distinct ads and sellers, item_id uniqueness, date range and mean label."""
    tables = Tables(spark, data_dir).read_all(RAW_TABLES)
    return union_all(
        _summarize_source(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, min and max of the finite values in each numeric column of the labelled ads."""

    def summarize_column(column: str) -> Column:
        value = finite(F.col(column).cast("double"))
        stats = {
            "n_values": F.count(value),
            "mean": F.avg(value),
            "min": F.min(value),
            "max": F.max(value),
        }
        return F.struct(F.lit(column).alias("column_name"), *alias_columns(stats))

    ads = Tables(spark, data_dir).read("ads_train")
    return ads.agg(
        F.array(*map(summarize_column, NUMERIC_COLUMNS)).alias("columns")
    ).select(F.inline("columns"))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact cardinality, and so the encoded width, of each categorical column of the labelled ads."""
    ads = Tables(spark, data_dir).read("ads_train")
    columns = ("user_id", *LABEL_COLUMNS, "param_1", "param_2", "param_3")
    values = stack_rows(
        ads, [{"column_name": F.lit(column), "x": F.col(column)} for column in columns]
    ).distinct()
    return values.groupBy("column_name").agg(
        F.count("x").alias("n_values"), F.bool_or(F.isnull("x")).alias("has_null")
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of null or NaN values in every data column of the raw tables."""
    return union_all(
        missing.null_profile(df.drop("line_no")).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df in Tables(spark, data_dir).read_all(RAW_TABLES).items()
    )


def label_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for every location, category and seller type in each ad table, ranked by frequency."""
    ads = union_with_table_name(Tables(spark, data_dir).read_all(AD_TABLES))
    return value_counts(ads, LABEL_COLUMNS, ["table_name"]).withColumn(
        "rank", F.col("rank").cast("int")
    )


def key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count left-only, right-only and shared keys for the joins between labelled ads, active ads and periods."""
    tables = Tables(spark, data_dir)
    return union_all(
        overlap.key_overlap(tables.read(left), tables.read(right), key).select(
            F.lit(left).alias("left_table"),
            F.lit(right).alias("right_table"),
            F.lit(key).alias("key_column"),
            "*",
        )
        for left, right, key in JOIN_RELATIONSHIPS
    )


def seller_overlap_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sellers in each of the seven Venn diagram regions of the train, test and active test ads."""
    tables = Tables(spark, data_dir)
    datasets = {
        name: tables.read(f"ads_{name}") for name in ("train", "test", "test_active")
    }
    return overlap.overlap_regions(datasets, "user_id", "n_users")


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct ad and seller counts, per ad table and overall, without shuffling ids.

    The sketches are stored as ``distinct_sketches``, so later batches can be merged in without a rescan.
    """
    aliases = {"item_id": "approx_items", "user_id": "approx_users"}
    sketches = overlap.distinct_sketches(
        Tables(spark, data_dir).read_all(AD_TABLES), list(aliases)
    )
    return overlap.estimate_distinct(
        Workspace(spark, output_dir).table("distinct_sketches").replace(sketches),
        aliases,
    )


def approx_seller_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the union and intersection of sellers for each pair of ad tables."""
    return overlap.estimate_overlaps(
        Tables(spark, data_dir).read_all(AD_TABLES), "user_id"
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's exact price range and approximate quartiles across all ad tables, in bounded memory."""
    ads = union_all(Tables(spark, data_dir).read_all(AD_TABLES).values())
    prices = ads.select("category_name", finite(F.col("price")).alias("price")).dropna()
    quartiles = F.percentile_approx("price", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return prices.groupBy("category_name").agg(
        F.count("*").alias("n_prices"),
        F.min("price").alias("min_price"),
        *(quartiles[index].alias(f"q{index + 1}") for index in range(3)),
        F.max("price").alias("max_price"),
    )
