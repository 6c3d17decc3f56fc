"""Jobs that run hyperparameter searches and rank the results."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.features.calendar import CalendarFeatures
from dealcast.features.history import SELLER_FEATURES
from dealcast.features.model import DealModel, Featurizer
from dealcast.features.tabular import LabelFeatures, PlainNumbers
from dealcast.functions.numeric import finite
from dealcast.learning import automl
from dealcast.learning.scoring import REGRESSION_SCORERS
from dealcast.learning.search import (
    Trial,
    CrossValidation,
    sample_hyperparameters,
    search,
)
from dealcast.learning.training import FEATURES, checkpoint_training_rows
from dealcast.learning.trees import BOOSTING_ROWS_PER_TASK, FOREST_SPACE, BinnedForest
from dealcast.operators.joins import lookup_join
from dealcast.operators.ordering import with_ordinal
from dealcast.operators.splits import consecutive_folds, fit_count, time_folds
from dealcast.plans.features import (
    BASIC_CATEGORICAL_COLUMNS,
    filter_complete_basic_features,
)
from dealcast.plans.history import read_seller_history
from dealcast.sources.scratch import materialize, create_small_table
from dealcast.sources.tables import LABEL, TIME_ORDER, Tables
from dealcast.sources.workspace import Workspace

CALENDAR_FOLDS = 4
CALENDAR_DEPTH = 5
LOW_PRICE_LIMIT = 10_000


@dataclass(frozen=True)
class CalendarSearchResult:
    """Result of a hyperparameter search on calendar features.

    ``numbered`` holds the labelled ads numbered chronologically, of which the first ``n_fit`` were used in the search.
    ``trials`` is sorted best first, and ``model`` is the best model.
    """

    numbered: DataFrame
    n_fit: int
    trials: Sequence[Trial]
    model: DealModel


def search_calendar_forest(
    train_ads: DataFrame, n_settings: int, seed: int
) -> CalendarSearchResult:
    """Tune a forest on calendar features with expanding-window cross-validation, holding out the latest 20% of ads."""
    indexed_df, n_rows = with_ordinal(train_ads.select(*TIME_ORDER, LABEL), TIME_ORDER)
    n_fit = fit_count(n_rows)
    folds = time_folds(n_fit, CALENDAR_FOLDS)
    featurizer = Featurizer([CalendarFeatures()])
    fit_df = featurizer.assemble(indexed_df.filter(F.col("ordinal") < n_fit))
    cv_df = checkpoint_training_rows(
        fit_df.select("item_id", FEATURES, LABEL, folds.block.alias("block")), "item_id"
    )
    sampled_params = sample_hyperparameters(FOREST_SPACE, n_settings, seed)
    candidates = [
        BinnedForest(depth=CALENDAR_DEPTH, seed=seed, **params)
        for params in sampled_params
    ]
    result = search(
        CrossValidation(cv_df, LABEL, folds.splits, REGRESSION_SCORERS["r2"]),
        candidates,
    )
    return CalendarSearchResult(
        indexed_df, n_fit, result.trials, DealModel(featurizer, result.model)
    )


def forest_random_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_settings: int = 7,
    seed: int = 13,
) -> DataFrame:
    """Run a random search for the calendar forest, ranking trials by mean R-squared over four time series folds.

    The best candidate is refitted on all ads used in the search and saved as the model ``forest_random_search``.
    """
    result = search_calendar_forest(
        Tables(spark, data_dir).read("ads_train"), n_settings, seed
    )
    Workspace(spark, output_dir).model("forest_random_search").publish(
        result.model.save
    )
    fold_size = result.n_fit // (CALENDAR_FOLDS + 1)
    rows = [
        (
            rank,
            *(getattr(trial.setting, name) for name in FOREST_SPACE),
            result.n_fit,
            fold_size,
            trial.score,
        )
        for rank, trial in enumerate(result.trials, start=1)
    ]
    return create_small_table(
        spark,
        rows,
        "rank int, trees int, feature_share double, min_leaf int, bootstrap boolean, n_rows bigint, fold_size bigint, "
        "mean_r2 double",
    )


def _rank_model_families(
    spark: SparkSession,
    trials: Sequence[Trial],
    n_fit: int,
    holdout_score: float | None,
) -> DataFrame:
    """Return one row per model family, ranked by its best trial. ``trials`` must be sorted best first."""
    trials_by_family: dict[str, list[Trial]] = {}
    for trial in trials:
        trials_by_family.setdefault(trial.setting.family, []).append(trial)
    rows = [
        (
            rank,
            family,
            family_trials[0].setting.describe(),
            len(family_trials),
            n_fit,
            family_trials[0].score,
            holdout_score if rank == 1 else None,
        )
        for rank, (family, family_trials) in enumerate(
            trials_by_family.items(), start=1
        )
    ]
    return create_small_table(
        spark,
        rows,
        "rank int, family string, settings string, n_trials int, n_fit bigint, cv_score double, holdout_score double",
    )


def search_model_families(
    workspace: Workspace,
    name: str,
    ads: DataFrame,
    featurizer: Featurizer,
    *,
    mode: str,
    metric: str,
    budget_minutes: float = 3,
    seed: int = 23,
) -> DataFrame:
    """Search model families on the earlier ads, rank them by best trial, and evaluate the best model on the holdout.

    Regression predicts the label, using three time series folds. Classification predicts whether the deal probability
    is above zero, using five consecutive folds. All trials are written to the table ``<name>_trials``, and the best
    model is saved as ``name``. The search stops when the time budget or the search space is exhausted.
    """
    task = automl.mode_named(mode)
    is_classification = task is automl.CLASSIFICATION
    target = (F.col(LABEL) > 0).cast("double") if is_classification else F.col(LABEL)
    examples = featurizer.assemble(ads).select(
        *TIME_ORDER, FEATURES, target.alias("target")
    )
    indexed_df, n_rows = with_ordinal(examples, TIME_ORDER)
    n_fit = fit_count(n_rows)
    folds = consecutive_folds(n_fit, 5) if is_classification else time_folds(n_fit, 3)
    fit_df = indexed_df.filter(F.col("ordinal") < n_fit).withColumn(
        "block", folds.block
    )
    result = automl.run_automl(
        checkpoint_training_rows(fit_df, "item_id", BOOSTING_ROWS_PER_TASK),
        "target",
        folds.splits,
        mode=mode,
        metric=metric,
        budget_minutes=budget_minutes,
        seed=seed,
    )
    holdout_score = task.scorer(metric)(
        result.model.transform(indexed_df.filter(F.col("ordinal") >= n_fit)), "target"
    )

    trial_rows = [
        (trial.setting.family, trial.setting.describe(), trial.score)
        for trial in result.trials
    ]
    trials_df = create_small_table(
        workspace.spark, trial_rows, "family string, settings string, cv_score double"
    )
    workspace.table(f"{name}_trials").replace(trials_df)
    workspace.model(name).publish(DealModel(featurizer, result.model).save)
    return _rank_model_families(workspace.spark, result.trials, n_fit, holdout_score)


def _search_basic_features(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str, **options
) -> DataFrame:
    ads = filter_complete_basic_features(Tables(spark, data_dir).read("ads_train"))
    featurizer = Featurizer(
        [
            PlainNumbers(["price"]),
            LabelFeatures.fit(ads, one_hot=BASIC_CATEGORICAL_COLUMNS),
        ]
    )
    return search_model_families(
        Workspace(spark, output_dir), name, ads, featurizer, **options
    )


def auto_regressor_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Find the regressor family that best predicts the label from price, category and seller type.

    ``options`` are passed to :func:`search_model_families`.
    """
    options = {"mode": "regression", "metric": "neg_mean_squared_error"} | options
    return _search_basic_features(
        spark, data_dir, output_dir, "auto_regressor", **options
    )


def auto_classifier_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Find the classifier family that best predicts a nonzero deal probability from price, category and seller type.

    ``options`` are passed to :func:`search_model_families`.
    """
    options = {"mode": "classification", "metric": "accuracy"} | options
    return _search_basic_features(
        spark, data_dir, output_dir, "auto_classifier", **options
    )


def low_price_regressor_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Search regressor families for ads priced below 10,000, ranking by R-squared.

    The features are price, sequence number and ordinal-encoded categorical columns.
    ``options`` are passed to :func:`search_model_families`.
    """
    numeric_columns = ["price", "item_seq_number"]
    categorical_columns = ["city", *BASIC_CATEGORICAL_COLUMNS]
    ads = (
        Tables(spark, data_dir)
        .read("ads_train")
        .filter(finite(F.col("price")) < LOW_PRICE_LIMIT)
    )
    ads = ads.dropna(subset=numeric_columns + categorical_columns)
    featurizer = Featurizer(
        [
            PlainNumbers(numeric_columns),
            LabelFeatures.fit(ads, ordinal=categorical_columns),
        ]
    )
    options = {"mode": "regression", "metric": "r2"} | options
    return search_model_families(
        Workspace(spark, output_dir), "low_price_regressor", ads, featurizer, **options
    )


def history_regressor_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Search regressor families on price, category, seller type and the 27 history features, for sellers with history.

    ``options`` are passed to :func:`search_model_families`. The saved model expects ads joined with seller features.
    """
    tables = Tables(spark, data_dir)
    train_ads = filter_complete_basic_features(tables.read("ads_train"))
    ads = lookup_join(
        train_ads, materialize(read_seller_history(tables)), "user_id", "inner"
    )
    featurizer = Featurizer(
        [
            PlainNumbers(["price", *SELLER_FEATURES]),
            LabelFeatures.fit(train_ads, one_hot=BASIC_CATEGORICAL_COLUMNS),
        ]
    )
    options = {"mode": "regression", "metric": "neg_mean_squared_error"} | options
    return search_model_families(
        Workspace(spark, output_dir), "history_regressor", ads, featurizer, **options
    )


def search_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model families in each logged search by their best trial, minimizing or maximizing as its metric requires."""
    return automl.build_leaderboard(Tables(spark, data_dir).read("search_trials"))
