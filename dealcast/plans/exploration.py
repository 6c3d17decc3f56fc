"""Exploratory jobs that relate deal probability to price and seller history. Each returns the data for a chart."""

from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.features import prices
from dealcast.features.history_scores import PCA_SCORE_COLUMNS
from dealcast.features.listings import get_earliest_ad_per_seller
from dealcast.functions.numeric import finite, log_transform, round_to_int
from dealcast.operators import distributions
from dealcast.operators.columns import alias_columns, stack_rows
from dealcast.operators.joins import lookup_join
from dealcast.plans.features import history_pca_scores
from dealcast.plans.history import read_seller_history
from dealcast.sources.tables import LABEL, Tables

HISTOGRAM_BINS = {"price": 20, "price_log": 25, "norm_price_log": 70, LABEL: 120}
# The raw price histogram shows typical prices only; the log price histogram covers the full range.
TYPICAL_PRICE_LIMIT = 20_000
GRID_BINS = 20

_PLOT_KEY = ("group_column", "measure", "group_value")


def _unpivot_measures(ads: DataFrame, plots: Iterable[tuple[str, str]]) -> DataFrame:
    """Unpivot to one ``value`` per ad and (group column, measure) pair, so that all plots share the same scans."""
    return stack_rows(
        ads,
        [
            {
                "group_column": F.lit(group),
                "measure": F.lit(measure),
                "group_value": F.col(group).cast("string"),
                "value": F.col(measure),
            }
            for group, measure in plots
        ],
    )


def _read_labelled_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    derived = {
        "price_log": log_transform(F.col("price")),
        "weekday": F.weekday("activation_date"),
    }
    return Tables(spark, data_dir).read("ads_train").withColumns(derived)


def _read_labels_with_history(
    spark: SparkSession, data_dir: str, feature: str
) -> DataFrame:
    """Return the seller, label and one seller history feature for each labelled ad whose seller has a history."""
    tables = Tables(spark, data_dir)
    history = read_seller_history(tables).select("user_id", feature)
    return lookup_join(
        tables.read("ads_train").select("user_id", LABEL), history, "user_id", "inner"
    )


def listing_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of the labelled ads' price, log price, normalised log price and label."""
    ads = Tables(spark, data_dir).read("ads_train")
    typical_price = F.when(finite(F.col("price")) < TYPICAL_PRICE_LIMIT, F.col("price"))
    measures = prices.with_log_price(
        ads, prices.compute_log_price_statistics(ads)
    ).withColumn("price", typical_price)
    rows = [
        {"measure": F.lit(name), "bins": F.lit(bins), "value": F.col(name)}
        for name, bins in HISTOGRAM_BINS.items()
    ]
    return distributions.histogram(
        stack_rows(measures, rows),
        ["measure"],
        "value",
        F.col("bins"),
        {"n_ads": F.lit(True)},
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plots of log price by parent category, and the label by parent category, seller type and weekday."""
    plots = [
        ("parent_category_name", "price_log"),
        *product(("parent_category_name", "user_type", "weekday"), [LABEL]),
    ]
    return distributions.box_stats(
        _unpivot_measures(_read_labelled_ads(spark, data_dir), plots),
        _PLOT_KEY,
        "value",
        "n_ads",
    )


def group_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate violin plot densities of log price and of the label, by parent category and by seller type."""
    plots = product(("parent_category_name", "user_type"), (LABEL, "price_log"))
    return distributions.group_density(
        _unpivot_measures(_read_labelled_ads(spark, data_dir), plots),
        _PLOT_KEY,
        "value",
    )


def normalized_price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate violin plot densities of normalised log price by parent category, to check that they align."""
    ads = Tables(spark, data_dir).read("ads_train")
    normalised = prices.with_log_price(ads, prices.compute_log_price_statistics(ads))
    return distributions.group_density(
        normalised, ["parent_category_name"], "norm_price_log"
    )


def price_target_grid(
    spark: SparkSession, data_dir: str, *, by: str = "parent_category_name"
) -> DataFrame:
    """Compute a 2D histogram of log price against the label, per parent category or another categorical column."""
    axes = {"price_log": "price_bin", LABEL: "target_bin"}
    grid = distributions.scatter_grid(
        _read_labelled_ads(spark, data_dir), [by], axes, GRID_BINS
    )
    return grid.withColumnRenamed("n_rows", "n_ads")


def price_target_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend line and correlation of the label with each of five price features in one aggregation."""
    tables = Tables(spark, data_dir)
    ads = tables.read("ads_train")
    normalised = prices.PriceFeatures(
        prices.price_statistics(prices.get_market_prices(tables))
    ).transform(ads)
    features = prices.with_log_price(
        normalised, prices.compute_log_price_statistics(ads)
    )
    trends = [
        F.struct(
            F.lit(name).alias("feature"),
            *alias_columns(
                distributions.trend_line_aggregates(finite(F.col(name)), F.col(LABEL))
            ),
        )
        for name in ("price", "cat_price", "norm_price", "price_log", "norm_price_log")
    ]
    return (
        features.agg(F.array(*trends).alias("trends"))
        .select(F.inline("trends"))
        .withColumnRenamed("n_rows", "n_ads")
    )


def target_by_price_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price and mean label in 100 equal-frequency price bins."""
    ads = (
        Tables(spark, data_dir)
        .read("ads_train")
        .withColumn("price", finite(F.col("price")))
    )
    bins = distributions.binned_target_mean(ads, [], "price", LABEL)
    return bins.withColumnsRenamed({"n_rows": "n_ads", "mean_value": "mean_price"})


def target_by_history_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean label of sellers' earliest ads in 100 equal-frequency bins per history PCA component."""
    ads = (
        Tables(spark, data_dir)
        .read("ads_train")
        .select("user_id", "item_id", "activation_date", LABEL)
    )
    sellers = get_earliest_ad_per_seller(ads).join(
        history_pca_scores(spark, data_dir), "user_id"
    )
    rows = [
        {"component": F.lit(number), "score": F.col(name)}
        for number, name in enumerate(PCA_SCORE_COLUMNS, start=1)
    ]
    bins = distributions.binned_target_mean(
        stack_rows(sellers, rows, [LABEL]), ["component"], "score", LABEL
    )
    return bins.drop("bin_low", "bin_high").withColumnsRenamed(
        {"n_rows": "n_sellers", "mean_value": "mean_score"}
    )


def target_bands_by_history_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, range and quartiles of the label by the seller's typical activation day of year."""
    ads = _read_labels_with_history(spark, data_dir, "activation_date_yday")
    days = ads.withColumn("history_day", round_to_int(F.col("activation_date_yday")))
    renames = {
        "n_rows": "n_ads",
        "mean": "mean_target",
        "min": "min_target",
        "max": "max_target",
    }
    return distributions.quantile_bands(
        days, ["history_day"], LABEL
    ).withColumnsRenamed(renames)


def target_boxes_by_history_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plots of the label by the seller's typical activation weekday."""
    ads = _read_labels_with_history(spark, data_dir, "activation_date_wday")
    weekdays = ads.withColumn(
        "history_weekday", round_to_int(F.col("activation_date_wday"))
    )
    return distributions.box_stats(weekdays, ["history_weekday"], LABEL, "n_ads")


def target_by_relist_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean label by the seller's average number of listings per ad, weighting ads equally."""
    ads = _read_labels_with_history(spark, data_dir, "nlisted")
    return ads.groupBy("nlisted").agg(
        F.count("*").alias("n_ads"), F.avg(LABEL).alias("mean_target")
    )


def target_density_by_relist_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate violin plot densities of the label by the seller's average listings per ad, rounded to an integer."""
    ads = _read_labels_with_history(spark, data_dir, "nlisted")
    return distributions.group_density(
        ads.withColumn("nlisted", round_to_int(F.col("nlisted"))), ["nlisted"], LABEL
    )


def target_by_seller_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean label by the number of ads the seller has listed, weighting sellers equally."""
    means = distributions.mean_of_means(
        _read_labels_with_history(spark, data_dir, "nitems"), "user_id", "nitems", LABEL
    )
    return means.withColumnRenamed("n_entities", "n_sellers")
