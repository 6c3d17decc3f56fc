"""Features from an ad's structured attributes: numeric values, missing-value indicators and categorical encodings."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.concurrency import run_steps_concurrently
from dealcast.features.base import FeatureSet
from dealcast.features.prices import compute_log_price_statistics, with_log_price
from dealcast.learning.training import FeatureLayout
from dealcast.operators.encoding import fit_levels, label_encode, count_levels
from dealcast.operators.missing import fill_missing, means, null_flags
from dealcast.sources.scratch import materialize

NUMERIC_COLUMNS = ("norm_price_log", "item_seq_number")
OPTIONAL_COLUMNS = (
    "description",
    "param_1",
    "param_2",
    "param_3",
    "image",
    "image_top_1",
)
ONE_HOT_COLUMNS = (
    "user_type",
    "parent_category_name",
    "category_name",
    "region",
    "city",
)


@dataclass(frozen=True)
class PlainNumbers(FeatureSet):
    """Passthrough numeric columns. Missing and non-finite values are replaced with ``fill``."""

    columns: Sequence[str]
    fill: float | None = None

    def transform(self, ads: DataFrame) -> DataFrame:
        return fill_missing(ads, dict.fromkeys(self.columns, self.fill))

    @property
    def layout(self) -> FeatureLayout:
        return FeatureLayout(self.columns)


@dataclass(frozen=True)
class NumericFeatures(FeatureSet):
    """Normalized log price and sequence number, imputed with training means. ``complete`` flags unimputed rows."""

    statistics: DataFrame
    fills: Mapping[str, float]

    @classmethod
    def fit(cls, train: DataFrame, market_prices: DataFrame) -> Self:
        statistics = materialize(compute_log_price_statistics(market_prices))
        train_means = means(with_log_price(train, statistics), NUMERIC_COLUMNS)
        return cls(
            statistics, {name: mean or 0.0 for name, mean in train_means.items()}
        )

    def transform(self, ads: DataFrame) -> DataFrame:
        is_complete = (
            F.col("norm_price_log").isNotNull() & F.col("item_seq_number").isNotNull()
        )
        return fill_missing(
            with_log_price(ads, self.statistics).withColumn("complete", is_complete),
            self.fills,
        )

    @property
    def layout(self) -> FeatureLayout:
        return FeatureLayout(NUMERIC_COLUMNS)


@dataclass(frozen=True)
class MissingFlags(FeatureSet):
    """Missing-value indicators for optional fields."""

    columns: Sequence[str] = OPTIONAL_COLUMNS

    def transform(self, ads: DataFrame) -> DataFrame:
        return null_flags(ads, self.columns)

    @property
    def layout(self) -> FeatureLayout:
        return FeatureLayout([f"{column}_missing" for column in self.columns])


@dataclass(frozen=True)
class LabelFeatures(FeatureSet):
    """Encodes categorical columns as one-hot indices (``<column>_slot``) or ordinal codes (``<column>_code``).

    Unseen values get a null index or a code of -1.
    """

    levels: DataFrame
    widths: Mapping[str, int]
    ordinal: Sequence[str]

    @classmethod
    def fit(
        cls, train: DataFrame, one_hot: Sequence[str] = (), ordinal: Sequence[str] = ()
    ) -> Self:
        levels = materialize(fit_levels(train, [*one_hot, *ordinal]))
        return cls(levels, count_levels(levels, one_hot) if one_hot else {}, ordinal)

    def transform(self, ads: DataFrame) -> DataFrame:
        index_cols = {column: f"{column}_slot" for column in self.widths}
        indexed = label_encode(ads, self.levels, index_cols, unknown=None)
        indexed = indexed.withColumns(
            {
                index_col: F.col(index_col).cast("int")
                for index_col in index_cols.values()
            }
        )
        return label_encode(
            indexed, self.levels, {column: f"{column}_code" for column in self.ordinal}
        )

    @property
    def layout(self) -> FeatureLayout:
        one_hot_widths = {
            f"{column}_slot": width for column, width in self.widths.items()
        }
        return FeatureLayout(
            [f"{column}_code" for column in self.ordinal], one_hot_widths
        )


def fit_tabular(train: DataFrame, market_prices: DataFrame) -> list[FeatureSet]:
    """Fit the standard tabular feature sets on ``train``, using ``market_prices`` for the price statistics."""
    numeric_features, categorical_features = run_steps_concurrently(
        train.sparkSession,
        lambda: NumericFeatures.fit(train, market_prices),
        lambda: LabelFeatures.fit(train, one_hot=ONE_HOT_COLUMNS),
    )
    return [numeric_features, MissingFlags(), categorical_features]
