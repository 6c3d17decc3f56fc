"""Random forest training jobs. Each job reports error metrics and exports predictions under its own name."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.features import history
from dealcast.features.base import FeatureSet
from dealcast.features.calendar import CALENDAR_FEATURES
from dealcast.features.history_scores import PCA_SCORE_COLUMNS, HistoryFeatures
from dealcast.features.listings import build_ad_profiles, get_earliest_ad_per_seller
from dealcast.features.model import DealModel, Featurizer
from dealcast.features.prices import get_market_prices
from dealcast.features.tabular import LabelFeatures, PlainNumbers, fit_tabular
from dealcast.features.text import TextFeatures
from dealcast.learning.training import (
    FEATURES,
    PREDICTION,
    FeatureLayout,
    checkpoint_training_rows,
)
from dealcast.learning.trees import (
    Forest,
    SparseForest,
    fit_multi_output_model,
    rank_feature_importances,
)
from dealcast.operators.joins import join_tables, lookup_join
from dealcast.operators.splits import (
    FIT,
    HOLDOUT,
    random_role,
    tail_role,
    filter_by_role,
)
from dealcast.plans import predictions
from dealcast.plans.features import fit_history_scores
from dealcast.plans.history import read_seller_history
from dealcast.plans.searches import search_calendar_forest
from dealcast.sources.scratch import materialize, create_small_table
from dealcast.sources.tables import (
    AD_KEY,
    AD_SORT_KEY,
    AD_TABLES,
    LABEL,
    TIME_ORDER,
    Tables,
    filter_by_source,
)
from dealcast.sources.workspace import Workspace

HISTORY_FOREST = Forest(trees=30, depth=6, min_leaf=5, seed=13)
TABULAR_FOREST = SparseForest(
    trees=200, depth=12, min_leaf=20, feature_share=0.2, seed=27
)
DURATION_FOREST = Forest(trees=20, depth=10, min_leaf=20, feature_share=0.5, seed=13)


def calendar_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_settings: int = 7,
    seed: int = 13,
) -> DataFrame:
    """Predict deal probability from the activation date only, using a forest tuned by time-series cross-validation."""
    tables = Tables(spark, data_dir)
    search_result = search_calendar_forest(tables.read("ads_train"), n_settings, seed)
    role = predictions.role_or_test(
        F.when(F.col("ordinal") < search_result.n_fit, FIT).otherwise(HOLDOUT)
    )
    labelled_ads = search_result.numbered.withColumn("source", F.lit("train"))
    ads = labelled_ads.unionByName(
        filter_by_source(tables.ads(), "test"), allowMissingColumns=True
    ).withColumn("role", role)
    # Predict once per distinct date rather than once per ad.
    daily_predictions = search_result.model.predict(
        ads.select("activation_date").distinct()
    ).select("activation_date", PREDICTION)
    return predictions.publish_predictions(
        Workspace(spark, output_dir),
        "calendar_model",
        lookup_join(ads, daily_predictions, "activation_date"),
        setting=asdict(search_result.trials[0].setting),
        importances=rank_feature_importances(
            search_result.model.regressor, CALENDAR_FEATURES
        ),
    )


def history_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    forest: Forest = HISTORY_FOREST,
) -> DataFrame:
    """Predict deal probability from the seller's four observed or imputed history scores.

    Trains on one ad per seller with an observed history, so high-volume sellers do not dominate the model.
    Writes the history scores for all ads to ``ad_history_scores``.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    seller_history = materialize(read_seller_history(tables))
    featurizer = Featurizer(
        [
            HistoryFeatures(
                materialize(fit_history_scores(tables, workspace, seller_history))
            )
        ]
    )
    ads = tables.ads().select(*AD_KEY, "user_id", "activation_date", LABEL)
    ad_scores = workspace.table("ad_history_scores").replace(featurizer.transform(ads))

    earliest_ads = get_earliest_ad_per_seller(filter_by_source(ads, "train")).join(
        seller_history.select("user_id"), "user_id"
    )
    roles = earliest_ads.select(
        *AD_KEY, tail_role(earliest_ads, TIME_ORDER).alias("role")
    )
    role = predictions.role_or_test(F.coalesce("role", F.lit(predictions.UNUSED)))
    assembled = featurizer.layout.assemble(
        join_tables([ad_scores, roles], AD_SORT_KEY).withColumn("role", role)
    )
    regressor = forest.fit(predictions.prepare_training_rows(assembled), LABEL)
    workspace.model("history_model").publish(DealModel(featurizer, regressor).save)
    return predictions.publish_predictions(
        workspace,
        "history_model",
        regressor.transform(assembled),
        importances=rank_feature_importances(regressor, PCA_SCORE_COLUMNS),
    )


def history_feature_importance(
    spark: SparkSession, data_dir: str, *, forest: Forest = HISTORY_FOREST
) -> DataFrame:
    """Rank the 27 seller-history features by their importance in a random forest that predicts deal probability."""
    tables = Tables(spark, data_dir)
    labels = tables.read("ads_train").select("item_id", "user_id", LABEL)
    ads_with_history = lookup_join(
        labels, materialize(read_seller_history(tables)), "user_id", "inner"
    )
    ads = FeatureLayout(history.SELLER_FEATURES).assemble(ads_with_history)
    training_rows = checkpoint_training_rows(
        ads.select("item_id", FEATURES, LABEL), "item_id"
    )
    importances = rank_feature_importances(
        forest.fit(training_rows, LABEL), history.SELLER_FEATURES
    )
    n_ads = training_rows.count()
    ranking = [
        (name, rank, importance, n_ads)
        for rank, (name, importance) in enumerate(importances.items(), start=1)
    ]
    return create_small_table(
        spark, ranking, "feature string, rank int, importance double, n_ads bigint"
    )


def _run_tabular_forest(
    tables: Tables,
    workspace: Workspace,
    model_name: str,
    extra_features: Sequence[FeatureSet],
    forest: Forest,
) -> DataFrame:
    featurizer = Featurizer(
        [
            *fit_tabular(tables.read("ads_train"), get_market_prices(tables)),
            *extra_features,
        ]
    )
    role = predictions.time_role(
        featurizer.transform(tables.ads()), usable=F.col("complete")
    )
    regressor = forest.fit(
        predictions.prepare_training_rows(
            featurizer.assemble(tables.ads()).withColumn("role", role)
        ),
        LABEL,
    )
    model = predictions.save_and_reload(
        workspace, model_name, DealModel(featurizer, regressor)
    )
    return predictions.publish_predictions(
        workspace, model_name, model.predict(tables.ads()).withColumn("role", role)
    )


def tabular_forest_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    forest: Forest = TABULAR_FOREST,
) -> DataFrame:
    """Train and save a random forest on the tabular features, then score all ads with the reloaded model.

    Trains on ads that needed no imputation, holding out the most recent 20% of them.
    """
    return _run_tabular_forest(
        Tables(spark, data_dir),
        Workspace(spark, output_dir),
        "tabular_forest_model",
        [],
        forest,
    )


def tabular_text_forest_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    forest: Forest = TABULAR_FOREST,
) -> DataFrame:
    """Like :func:`tabular_forest_model`, with the text features beside the tabular ones."""
    tables = Tables(spark, data_dir)
    text_features = TextFeatures.fit(tables.read("ads_train"), tables.stop_words())
    return _run_tabular_forest(
        tables,
        Workspace(spark, output_dir),
        "tabular_text_forest_model",
        [text_features],
        forest,
    )


def period_duration_model(
    spark: SparkSession, data_dir: str, *, forest: Forest = DURATION_FOREST
) -> DataFrame:
    """Predict ``days_to_publish`` and ``days_online`` for each ad's first period.

    Trains on ads with periods, holding out a random 25%. Ads without periods are 'unlabelled' and only get predictions.
    """
    tables = Tables(spark, data_dir)
    output_columns = {
        target: f"predicted_{target}" for target in ("days_to_publish", "days_online")
    }
    first_periods = history.aggregate_item_history(
        history.get_valid_periods(tables.periods())
    ).select("item_id", *output_columns)
    role = F.when(F.isnull("days_online"), "unlabelled").otherwise(
        random_role("item_id", 0.25, forest.seed)
    )
    profiles = build_ad_profiles(tables.read_all(AD_TABLES))
    ads = materialize(
        profiles.join(first_periods, "item_id", "left").withColumn("role", role)
    )

    categorical_features = LabelFeatures.fit(
        ads,
        ("parent_category_name", "category_name", "user_type"),
        ordinal=("region", "city"),
    )
    assembled = Featurizer(
        [PlainNumbers(["price_norm"]), categorical_features]
    ).assemble(ads)
    training_rows = checkpoint_training_rows(
        filter_by_role(assembled, FIT).select("item_id", FEATURES, *output_columns),
        "item_id",
    )
    predicted = fit_multi_output_model(forest, training_rows, output_columns).transform(
        assembled
    )
    return predicted.select(
        "item_id", "role", *output_columns, *output_columns.values()
    )
