import itertools
import time
from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql import functions as F

from dealcast.learning import automl
from dealcast.learning.persistence import load_model, save_model
from dealcast.learning.scoring import CLASSIFICATION_SCORERS, REGRESSION_SCORERS
from dealcast.learning.search import CrossValidation, sample_hyperparameters, search
from dealcast.learning.stacking import fit_fold_models, out_of_fold_predictions
from dealcast.learning.training import FeatureLayout, checkpoint_training_rows
from dealcast.learning.trees import (
    Boosting,
    Forest,
    SparseForest,
    find_best_iteration,
    fit_with_early_stopping,
    rank_feature_importances,
    staged_mse,
)
from dealcast.operators.splits import consecutive_folds, time_folds
from tests.compare import assert_rows, to_pandas


@pytest.fixture(scope="module")
def rows(spark):
    """600 rows in three blocks, whose label is a noisy step function of ``x``."""
    noise = F.pmod(F.xxhash64("id"), 100) / 100
    df = spark.range(600).select(
        "id", (F.col("id") % 20).alias("x"), F.expr("id div 200").alias("block")
    )
    return checkpoint_training_rows(
        FeatureLayout(["x"]).assemble(df.withColumn("y", F.expr("x div 5") + noise)),
        "id",
    )


def _predictions(model, df) -> np.ndarray:
    return (
        to_pandas(model.transform(df).select("id", "prediction"))
        .sort_values("id")
        .prediction.to_numpy()
    )


@dataclass(frozen=True)
class ConstantModel:
    """Stub estimator that predicts a constant, so its scores are known in advance."""

    value: float

    def fit(self, df, label):
        return SQLTransformer(
            statement=f"SELECT *, {self.value}D AS prediction FROM __THIS__"
        )


def test_feature_vector_layout_is_independent_of_data(spark):
    df = spark.createDataFrame(
        [(0.5, 1, None), (2.0, None, None)], "x double, slot int, unused int"
    )
    assembled_df = FeatureLayout(["x"], {"slot": 3, "unused": 0}).assemble(df)
    assert [row.features.toArray().tolist() for row in assembled_df.collect()] == [
        [0.5, 0, 1, 0],
        [2.0, 0, 0, 0],
    ]


def test_fit_is_independent_of_input_partitioning(rows):
    input_dfs = (
        rows,
        checkpoint_training_rows(rows.orderBy(F.desc("id")).repartition(7), "id"),
    )
    first, second = (
        _predictions(Forest(trees=5, depth=3).fit(df, "y"), rows) for df in input_dfs
    )
    assert (first == second).all()


def test_sampled_hyperparameters_are_unique_and_reproducible():
    search_space = {"a": range(3), "b": "xy"}
    assert sample_hyperparameters(search_space, 4, seed=1) == sample_hyperparameters(
        search_space, 4, seed=1
    )
    assert sorted(
        tuple(params.values())
        for params in sample_hyperparameters(search_space, 99, seed=1)
    ) == [(a, b) for a in range(3) for b in "xy"]


@pytest.mark.parametrize(
    "metric", ["r2", "mean_squared_error", "neg_median_absolute_error"]
)
def test_search_ranks_trials_by_metric_direction(rows, metric):
    cv = CrossValidation(
        rows, "y", time_folds(600, 2).splits, REGRESSION_SCORERS[metric]
    )
    result = search(cv, [ConstantModel(9.0), ConstantModel(2.0), ConstantModel(5.0)])
    assert [trial.setting.value for trial in result.trials] == [2.0, 5.0, 9.0]


def test_boosting_search_matches_direct_mllib_fits(rows):
    def fit_mllib(config, train_df):
        step = config.rate / 2 if config.loss == "squared" else config.rate
        booster = GBTRegressor(
            maxIter=config.iterations,
            stepSize=step,
            maxDepth=config.depth,
            lossType=config.loss,
        )
        return booster.setParams(labelCol="y", seed=config.seed).fit(train_df)

    configs = [
        Boosting(6, 0.01, 1),
        Boosting(4, 0.5, 2),
        Boosting(5, 0.5, 1, loss="absolute"),
    ]
    r2 = REGRESSION_SCORERS["r2"]
    scores = {
        c: r2(
            fit_mllib(c, rows.where("block < 2")).transform(rows.where("block = 2")),
            "y",
        )
        for c in configs
    }
    result = search(CrossValidation(rows, "y", [([0, 1], 2)], r2), configs)
    assert {trial.setting: trial.score for trial in result.trials} == pytest.approx(
        scores
    )
    assert (
        _predictions(result.model, rows)
        == _predictions(fit_mllib(max(scores, key=scores.get), rows), rows)
    ).all()


def test_feature_importances_are_normalized_by_total_forest_gain(spark):
    df = spark.range(400).selectExpr(
        "id % 2 AS a", "id div 2 % 2 AS b", "7 AS c", "3D * a + b AS y"
    )
    forest = Forest(trees=12, depth=1, feature_share=0.3, bootstrap=False)
    model = forest.fit(FeatureLayout(["a", "b", "c"]).assemble(df), "y")
    a_splits, b_splits = (
        model.toDebugString.count(f"If (feature {index}") for index in (0, 1)
    )
    assert a_splits and b_splits
    expected = {
        "a": 9 * a_splits / (9 * a_splits + b_splits),
        "b": b_splits / (9 * a_splits + b_splits),
        "c": 0,
    }
    assert rank_feature_importances(model, ["a", "b", "c"]) == pytest.approx(expected)


def test_dropping_rare_levels_does_not_change_predictions(rows):
    wide_df = FeatureLayout(["x"], {"rare": 200}).assemble(
        rows.drop("features").withColumn("rare", F.col("id") % 200)
    )
    params = {"trees": 1, "depth": 3, "min_leaf": 4, "bootstrap": False}
    np.testing.assert_allclose(
        *(
            _predictions(forest_cls(**params).fit(wide_df, "y"), wide_df)
            for forest_cls in (Forest, SparseForest)
        )
    )


def test_boosting_tree_adds_residual_scaled_by_learning_rate(rows):
    one_tree, two_trees = (
        _predictions(Boosting(iterations=n, rate=0.3, depth=1).fit(rows, "y"), rows)
        for n in (1, 2)
    )
    residuals = to_pandas(rows).sort_values("id").y.to_numpy() - one_tree
    leaf_mask = np.isclose(two_trees - one_tree, (two_trees - one_tree)[0])
    assert (two_trees - one_tree)[0] == pytest.approx(0.3 * residuals[leaf_mask].mean())


@pytest.mark.parametrize(
    ("losses", "expected"),
    [([3, 2, 2, 4, 1], (2, True)), ([3, 2, 4, 1, 5], (4, False)), ([3], (1, False))],
)
def test_patience_counts_iterations_without_improvement(losses, expected):
    assert find_best_iteration(losses, patience=2) == expected


def test_early_stopping_matches_full_loss_curve_without_redundant_fits(
    spark, rows, tmp_path, monkeypatch
):
    config = Boosting(iterations=24, rate=0.8, depth=1, row_share=0.5)
    train = rows.where("block = 0")
    holdout = rows.where("block > 0")
    losses = staged_mse(config.fit(train, "y"), holdout)
    best_iteration, _ = find_best_iteration(losses, patience=2)
    assert best_iteration > 4

    iteration_counts, original_fit = [], Boosting.fit
    monkeypatch.setattr(
        Boosting,
        "fit",
        lambda self, *args: iteration_counts.append(self.iterations)
        or original_fit(self, *args),
    )
    model = fit_with_early_stopping(config, train, holdout, "y", patience=2)
    assert staged_mse(model, holdout) == pytest.approx(losses[:best_iteration])
    assert iteration_counts == ([8] if best_iteration + 2 <= 8 else [8, 24])
    save_model(model, f"{tmp_path}/model")
    assert (
        _predictions(load_model(spark, f"{tmp_path}/model"), rows)
        == _predictions(model, rows)
    ).all()


def test_early_stopping_with_empty_holdout_keeps_first_tree(rows):
    assert (
        fit_with_early_stopping(
            Boosting(depth=1), rows, rows.limit(0), "y", patience=2
        ).getNumTrees
        == 1
    )


def test_fold_with_single_training_row_is_not_scored(rows):
    cv = CrossValidation(
        rows.where("id >= 199"),
        "y",
        time_folds(600, 2).splits,
        REGRESSION_SCORERS["r2"],
    )
    with pytest.warns(UserWarning, match="fold 0 has too few rows"):
        (trial,) = cv.cross_validate([ConstantModel(2.0)])
    assert trial.fold_scores == [None, trial.score]


def test_out_of_fold_predictions_have_no_leakage(rows):
    models = fit_fold_models(
        Forest(trees=1, depth=0, bootstrap=False),
        rows,
        "block",
        consecutive_folds(600, 3).splits,
    )
    with_new_row_df = rows.withColumn(
        "block", F.when(F.col("id") > 0, F.col("block")).cast("int")
    )
    predictions_df = (
        out_of_fold_predictions(models, with_new_row_df, 3)
        .select("block", "prediction")
        .distinct()
    )
    assert_rows(predictions_df, [(0, 1.5), (1, 1.0), (2, 0.5), (None, 1.0)])


def test_automl_resolves_mode_aliases_and_rejects_invalid_names():
    assert (
        automl.mode_named("CLASSIFY")
        is automl.mode_named("Classifier")
        is automl.CLASSIFICATION
    )
    assert automl.mode_named("regress") is automl.REGRESSION
    with pytest.raises(ValueError, match="clustering"):
        automl.mode_named("clustering")
    with pytest.raises(ValueError, match="accuracy"):
        automl.REGRESSION.scorer("accuracy")


def test_automl_with_zero_budget_runs_one_trial_per_model_family(rows):
    train_df = rows.withColumn("y", (F.col("x") >= 10).cast("double"))
    result = automl.run_automl(
        train_df,
        "y",
        [([0, 1], 2)],
        mode="classify",
        metric="roc_auc",
        budget_minutes=0,
        seed=1,
    )
    assert sorted(trial.setting.family for trial in result.trials) == sorted(
        automl.CLASSIFICATION.families
    )
    predictions_df = result.model.transform(train_df)
    assert {
        scorer(predictions_df, "y") for scorer in CLASSIFICATION_SCORERS.values()
    } == {1.0}


@pytest.mark.parametrize(
    ("budget_minutes", "n_trials"), [(0, 1), (3, 3), (6, 6), (100, 8)]
)
def test_automl_runs_until_budget_or_search_space_is_exhausted(
    rows, monkeypatch, budget_minutes, n_trials
):
    tree_config = automl.ProblemConfig(
        {"Tree": (DecisionTreeRegressor, {"minInstancesPerNode": range(1, 9)})},
        REGRESSION_SCORERS,
    )
    monkeypatch.setattr(automl, "mode_named", lambda _: tree_config)
    fake_clock = itertools.count(0, 60).__next__
    options = {
        "mode": "trees",
        "metric": "r2",
        "budget_minutes": budget_minutes,
        "seed": 1,
        "clock": fake_clock,
    }
    assert (
        len(automl.run_automl(rows, "y", [([0, 1], 2)], **options).trials) == n_trials
    )


@pytest.mark.parametrize(("busy_rows_per_core", "n_trials"), [(10**6, 3), (1, 1)])
def test_in_flight_trials_are_bounded_and_finish_after_budget_expires(
    rows, monkeypatch, busy_rows_per_core, n_trials
):
    tree_config = automl.ProblemConfig(
        {"Tree": (DecisionTreeRegressor, {"minInstancesPerNode": range(1, 9)})},
        REGRESSION_SCORERS,
    )
    completed_fits = []

    def slow_score_fold(_, config, fold):
        time.sleep(1)
        completed_fits.append(config)
        return fold

    monkeypatch.setattr(automl, "mode_named", lambda _: tree_config)
    monkeypatch.setattr(automl, "BUSY_ROWS_PER_CORE", busy_rows_per_core, raising=False)
    monkeypatch.setattr(CrossValidation, "score_fold", slow_score_fold)
    options = {
        "mode": "trees",
        "metric": "r2",
        "budget_minutes": 3,
        "seed": 1,
        "clock": lambda: 3600 * len(completed_fits),
    }
    trials = automl.run_automl(
        rows, "y", consecutive_folds(600, 3).splits, **options
    ).trials
    assert [trial.fold_scores for trial in trials] == [[0, 1, 2]] * n_trials
