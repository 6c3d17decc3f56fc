"""Price features, normalized within each ad category."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.features.base import FeatureSet
from dealcast.functions.numeric import finite, log_transform
from dealcast.learning.training import FeatureLayout
from dealcast.operators.dedup import union_all
from dealcast.operators.scaling import group_mean_std, group_zscore
from dealcast.sources.tables import Tables


def get_market_prices(tables: Tables) -> DataFrame:
    """Return the category and price of all ads available at training time. The vast majority are unlabelled."""
    return union_all(
        tables.read(name).select("category_name", "price")
        for name in ("ads_train", "ads_train_active")
    )


def price_statistics(market_prices: DataFrame) -> DataFrame:
    """Compute the per-category mean (``cat_price``) and standard deviation (``cat_std``) of finite prices."""
    return group_mean_std(
        market_prices, "category_name", finite(F.col("price")), "cat_price", "cat_std"
    )


def compute_log_price_statistics(market_prices: DataFrame) -> DataFrame:
    """Compute per-category ``cat_price_log`` and ``cat_std_log`` from ln(1 + price), which dampens outliers."""
    return group_mean_std(
        market_prices,
        "category_name",
        log_transform(F.col("price")),
        "cat_price_log",
        "cat_std_log",
    )


def with_log_price(ads: DataFrame, statistics: DataFrame) -> DataFrame:
    """Add ``price_log``, the category's :func:`compute_log_price_statistics`, and the z-score ``norm_price_log``."""
    log_prices = ads.withColumn("price_log", log_transform(F.col("price")))
    return group_zscore(log_prices, F.col("price_log"), statistics, "norm_price_log")


@dataclass(frozen=True)
class PriceFeatures(FeatureSet):
    """The finite price and its z-score ``norm_price``, based on :func:`price_statistics`. Both are nullable."""

    statistics: DataFrame
    inputs: Sequence[str] = ("price", "norm_price")

    def transform(self, ads: DataFrame) -> DataFrame:
        cleaned_ads = ads.withColumn("price", finite(F.col("price")))
        return group_zscore(cleaned_ads, F.col("price"), self.statistics, "norm_price")

    @property
    def layout(self) -> FeatureLayout:
        return FeatureLayout(self.inputs)
