"""Feature engineering jobs for the train and test ads. All transformers are fitted on training data only."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.concurrency import run_concurrently
from dealcast.features import prices
from dealcast.features.calendar import CALENDAR_FEATURES, CalendarFeatures
from dealcast.features.history import SELLER_FEATURES
from dealcast.features.history_scores import (
    HistoryImputer,
    fit_history_pca,
    project_history,
)
from dealcast.features.listings import build_ad_profiles, get_earliest_ad_per_seller
from dealcast.features.model import Featurizer
from dealcast.features.tabular import ONE_HOT_COLUMNS, fit_tabular
from dealcast.features.text import TextFeatures, text_stat_columns
from dealcast.functions.numeric import finite
from dealcast.operators.columns import alias_columns
from dealcast.operators.dedup import union_all
from dealcast.operators.encoding import (
    fit_levels,
    label_encode,
    one_hot,
    to_sparse_entries,
)
from dealcast.operators.joins import lookup_join
from dealcast.plans.history import read_seller_history
from dealcast.sources.scratch import materialize
from dealcast.sources.tables import (
    AD_KEY,
    AD_TABLES,
    LABEL,
    SOURCES,
    Tables,
    filter_by_source,
)
from dealcast.sources.workspace import Workspace

BASIC_CATEGORICAL_COLUMNS = ("category_name", "user_type")
DENSE_ONE_HOT_LEVELS = {"user_type": ("Company", "Private", "Shop")}


def filter_complete_basic_features(ads: DataFrame) -> DataFrame:
    """Keep ads with a finite price and a non-null category and seller type. Other columns may be null."""
    return ads.filter(finite(F.col("price")).isNotNull()).dropna(
        subset=BASIC_CATEGORICAL_COLUMNS
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the holiday flag, day of week and day of year from each ad's activation date."""
    return (
        CalendarFeatures()
        .transform(Tables(spark, data_dir).ads())
        .select(*AD_KEY, *CALENDAR_FEATURES)
    )


def category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price mean and standard deviation per category over the labelled and active training ads."""
    return prices.price_statistics(prices.get_market_prices(Tables(spark, data_dir)))


def normalize_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each ad's price z-score within its category, using statistics from the labelled and active training ads.

    Writes the statistics to ``category_prices`` and the results to ``normalized_prices_<source>``.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    statistics = workspace.table("category_prices").replace(
        category_prices(spark, data_dir)
    )
    normalized = prices.PriceFeatures(statistics).transform(tables.ads())
    normalized = normalized.select(
        *AD_KEY, "category_name", "price", LABEL, "cat_price", "cat_std", "norm_price"
    )

    def write_source(source: str) -> DataFrame:
        return workspace.table(f"normalized_prices_{source}").replace(
            filter_by_source(normalized, source)
        )

    return union_all(run_concurrently(spark, write_source, SOURCES))


def log_price_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of ln(1 + price) within each category, using labelled ads only."""
    ads = Tables(spark, data_dir).read("ads_train")
    normalized = prices.with_log_price(ads, prices.compute_log_price_statistics(ads))
    return normalized.select(
        "item_id",
        "category_name",
        "price_log",
        "cat_price_log",
        "cat_std_log",
        "norm_price_log",
    )


def tabular_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each ad's normalised log price, sequence number, six missing-value flags and five one-hot indices.

    Saves the fitted featurizer as the model ``tabular_features``; use ``Featurizer.load`` to apply it to new data.
    """
    tables = Tables(spark, data_dir)
    featurizer = Featurizer(
        fit_tabular(tables.read("ads_train"), prices.get_market_prices(tables))
    )
    Workspace(spark, output_dir).model("tabular_features").publish(featurizer.save)
    return featurizer.transform(tables.ads()).select(
        *AD_KEY, *featurizer.layout.numbers, *featurizer.layout.one_hot
    )


def text_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    size: int = 100,
) -> DataFrame:
    """Build text lengths, a description flag and TF-IDF for the ``size`` most frequent title and description terms.

    Saves the vocabularies as the model ``text_features``; use ``TextFeatures.load`` to apply them to new data.
    """
    tables = Tables(spark, data_dir)
    features = TextFeatures.fit(tables.read("ads_train"), tables.stop_words(), size)
    Workspace(spark, output_dir).model("text_features").publish(features.save)
    return features.as_columns(tables.ads(), AD_KEY)


def label_encode_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode the seller, region, city, category and seller type columns in sorted order.

    Values not seen in the labelled ads are encoded as -1. Writes the fitted levels to ``label_levels``.
    """
    tables = Tables(spark, data_dir)
    code_columns = {
        column: f"{column}_code"
        for column in ("user_id", "region", "city", "category_name", "user_type")
    }
    levels = (
        Workspace(spark, output_dir)
        .table("label_levels")
        .replace(fit_levels(tables.read("ads_train"), list(code_columns)))
    )
    seller_code_column, *int_code_columns = code_columns.values()
    encoded = label_encode(
        tables.ads().select(*AD_KEY, *code_columns), levels, code_columns
    )
    return encoded.select(
        *AD_KEY,
        seller_code_column,
        *(F.col(column).cast("int") for column in int_code_columns),
    )


def one_hot_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    flat: Mapping[str, Sequence[str]] = DENSE_ONE_HOT_LEVELS,
) -> DataFrame:
    """One-hot encode the categorical columns: a dense 0/1 column per level in ``flat``, sparse for other columns.

    Sparse columns are named ``<column>_slot`` and hold the training level's index, or null for null or unseen values.
    """
    tables = Tables(spark, data_dir)
    slot_columns = {
        column: f"{column}_slot" for column in ONE_HOT_COLUMNS if column not in flat
    }
    ads = tables.ads().select(*AD_KEY, *flat, *slot_columns)
    if slot_columns:
        ads = label_encode(
            ads,
            materialize(fit_levels(tables.read("ads_train"), list(slot_columns))),
            slot_columns,
            unknown=None,
        )
    return one_hot(ads.select(*AD_KEY, *slot_columns.values(), *flat), flat)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse matrix of named features (price, one-hot category and seller type), one row per non-zero entry."""
    ads = filter_complete_basic_features(Tables(spark, data_dir).ads())
    levels = materialize(
        fit_levels(filter_by_source(ads, "train"), BASIC_CATEGORICAL_COLUMNS)
    )
    entries = to_sparse_entries(
        ads, [*AD_KEY, LABEL], ["price"], BASIC_CATEGORICAL_COLUMNS, levels
    )
    return entries.select(*AD_KEY, "feature_index", "feature", "feature_value", LABEL)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a wide table of each ad's label and price, calendar and text features, left-joined to seller history."""
    tables = Tables(spark, data_dir)
    price_features = prices.PriceFeatures(
        prices.price_statistics(prices.get_market_prices(tables))
    )
    ads = Featurizer([price_features, CalendarFeatures()]).transform(tables.ads())
    ad_features = ads.select(
        *AD_KEY,
        "user_id",
        LABEL,
        "norm_price",
        *CALENDAR_FEATURES,
        *alias_columns(text_stat_columns()),
    )
    return lookup_join(ad_features, read_seller_history(tables), "user_id").select(
        *ad_features.columns, *SELLER_FEATURES
    )


def history_pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each seller's history features, excluding day-of-year features, onto four principal components."""
    history = materialize(read_seller_history(Tables(spark, data_dir)))
    return project_history(history, fit_history_pca(history))


def fit_history_scores(
    tables: Tables, workspace: Workspace, history: DataFrame
) -> DataFrame:
    """Fit and save ``history_imputer`` on a materialized history table, then score the sellers in all ad tables."""
    profiles = materialize(
        get_earliest_ad_per_seller(build_ad_profiles(tables.read_all(AD_TABLES)))
    )
    imputer = HistoryImputer.fit(history, profiles)
    workspace.model("history_imputer").publish(imputer.save)
    sellers = union_all(
        df.select("user_id") for df in (tables.ads(), history, profiles)
    )
    return imputer.scores(sellers, history, profiles)


def impute_history_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return four history scores per train and test seller, imputing missing scores from the seller's earliest ad."""
    tables = Tables(spark, data_dir)
    scores = fit_history_scores(
        tables, Workspace(spark, output_dir), materialize(read_seller_history(tables))
    )
    return scores.join(tables.ads().select("user_id").distinct(), "user_id")
