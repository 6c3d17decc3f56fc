"""Jobs that train gradient-boosted trees."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.features.calendar import CalendarFeatures
from dealcast.features.model import DealModel, Featurizer
from dealcast.features.prices import PriceFeatures, get_market_prices, price_statistics
from dealcast.features.tabular import LabelFeatures, MissingFlags
from dealcast.features.text import LENGTHS, TextFeatures
from dealcast.learning.scoring import REGRESSION_SCORERS
from dealcast.learning.search import (
    SearchResult,
    CrossValidation,
    sample_hyperparameters,
    search,
)
from dealcast.learning.training import FEATURES
from dealcast.learning.trees import (
    BOOSTING_ROWS_PER_TASK,
    BOOSTING_SPACE,
    BinnedBoosting,
    Boosting,
    fit_with_early_stopping,
    staged_mse,
)
from dealcast.operators.splits import HOLDOUT, random_folds, random_role, filter_by_role
from dealcast.plans import predictions
from dealcast.sources.scratch import materialize, create_small_table
from dealcast.sources.tables import AD_KEY, LABEL, Tables
from dealcast.sources.workspace import Workspace

BASE_BOOSTING = Boosting(iterations=500, rate=0.01, depth=4, seed=27)
TEXT_BOOSTING = BinnedBoosting(
    iterations=1000,
    rate=0.3,
    depth=3,
    min_leaf=20,
    row_share=0.9,
    feature_share=0.5,
    seed=99,
)
EARLY_STOPPING_ROUNDS = 25
SEARCH_FOLDS = 2

_ONE_HOT_COLUMNS = ("category_name", "user_type", "region")


def _build_price_features(tables: Tables, inputs: Sequence[str]) -> PriceFeatures:
    return PriceFeatures(
        materialize(price_statistics(get_market_prices(tables))), inputs
    )


def _build_price_location_featurizer(tables: Tables) -> Featurizer:
    categorical = LabelFeatures.fit(
        tables.read("ads_train"), _ONE_HOT_COLUMNS, ordinal=["city"]
    )
    return Featurizer(
        [_build_price_features(tables, ["price", "norm_price"]), categorical]
    )


def _tune_hyperparameters(
    assembled: DataFrame, space: Mapping[str, Sequence], n_settings: int, seed: int
) -> SearchResult:
    """Run a random search scored by cross-validated R-squared on the ads with role 'fit', and refit the best model."""
    # The holdout split uses the same hash, so the folds need a different seed.
    folds = random_folds("item_id", SEARCH_FOLDS, seed + 1)
    train = predictions.prepare_training_rows(
        assembled, folds.block.alias("block"), min_rows_per_task=BOOSTING_ROWS_PER_TASK
    )
    cv = CrossValidation(train, LABEL, folds.splits, REGRESSION_SCORERS["r2"])
    return search(
        cv,
        [
            BinnedBoosting(seed=seed, **params)
            for params in sample_hyperparameters(space, n_settings, seed)
        ],
    )


def tabular_boosted_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    space: Mapping[str, Sequence] = BOOSTING_SPACE,
    n_settings: int = 5,
    seed: int = 27,
) -> DataFrame:
    """Tune boosting on price, category, seller type and location, and score the ads that have a normalised price.

    A random 25% of the labelled ads is held out. Each sampled configuration is cross-validated without early stopping.
    """
    tables = Tables(spark, data_dir)
    assembled = _build_price_location_featurizer(tables).assemble(
        predictions.with_random_roles(tables.ads(), 0.25, seed)
    )
    result = _tune_hyperparameters(assembled, space, n_settings, seed)
    return predictions.publish_predictions(
        Workspace(spark, output_dir),
        "tabular_boosted_model",
        result.model.transform(assembled),
        clipped=False,
        setting=asdict(result.trials[0].setting),
    )


def tabular_calendar_boosted_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    space: Mapping[str, Sequence] = BOOSTING_SPACE,
    n_settings: int = 20,
    seed: int = 27,
) -> DataFrame:
    """Tune and save a boosted model on tabular and calendar features, and score the ads that have a normalised price.

    The latest 20% of labelled ads is held out. Each sampled configuration is cross-validated without early stopping.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    name = "tabular_calendar_boosted_model"
    price = _build_price_features(tables, ["norm_price"])
    categorical = LabelFeatures.fit(tables.read("ads_train"), _ONE_HOT_COLUMNS)
    featurizer = Featurizer([price, MissingFlags(), CalendarFeatures(), categorical])
    role = predictions.time_role(
        price.transform(tables.ads()), usable=F.isnotnull("norm_price")
    )
    result = _tune_hyperparameters(
        featurizer.assemble(tables.ads()).withColumn("role", role),
        space,
        n_settings,
        seed,
    )
    model = predictions.save_and_reload(
        workspace, name, DealModel(featurizer, result.model)
    )
    predicted = model.predict(tables.ads()).withColumn("role", role)
    best_params = asdict(result.trials[0].setting)
    return predictions.publish_predictions(
        workspace, name, predicted, clipped=False, setting=best_params
    )


def boosting_loss_curve(
    spark: SparkSession, data_dir: str, *, boosting: Boosting = BASE_BOOSTING
) -> DataFrame:
    """Return the base model's training and holdout MSE after each iteration, to show where overfitting starts."""
    tables = Tables(spark, data_dir)
    labelled = tables.read("ads_train").withColumn(
        "role", random_role("item_id", 0.25, boosting.seed)
    )
    assembled = _build_price_location_featurizer(tables).assemble(labelled)
    train = predictions.prepare_training_rows(
        assembled, min_rows_per_task=BOOSTING_ROWS_PER_TASK
    )
    holdout = filter_by_role(assembled, HOLDOUT)
    model = boosting.fit(train, LABEL)
    row_counts = (train.count(), holdout.count())
    losses = zip_longest(staged_mse(model, train), staged_mse(model, holdout))
    curve = [
        (iteration, *row_counts, *mse_pair)
        for iteration, mse_pair in enumerate(losses, start=1)
    ]
    return create_small_table(
        spark,
        curve,
        "iteration int, n_fit bigint, n_holdout bigint, fit_mse double, holdout_mse double",
    )


def text_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    boosting: Boosting = TEXT_BOOSTING,
) -> DataFrame:
    """Predict deal probability from title and description, using a random 20% holdout for early stopping."""
    tables = Tables(spark, data_dir)
    text_features = replace(
        TextFeatures.fit(tables.read("ads_train"), tables.stop_words()), inputs=LENGTHS
    )
    assembled = Featurizer([text_features]).assemble(
        predictions.with_random_roles(tables.ads(), 0.2, boosting.seed)
    )
    assembled = materialize(assembled.select(*AD_KEY, "role", FEATURES, LABEL))
    train = predictions.prepare_training_rows(
        assembled, min_rows_per_task=BOOSTING_ROWS_PER_TASK
    )
    model = fit_with_early_stopping(
        boosting,
        train,
        filter_by_role(assembled, HOLDOUT),
        LABEL,
        EARLY_STOPPING_ROUNDS,
    )
    return predictions.publish_predictions(
        Workspace(spark, output_dir),
        "text_model",
        model.transform(assembled),
        best_iteration=model.getNumTrees,
    )
