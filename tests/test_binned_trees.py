"""Histogram-based trees match MLlib when random sampling is disabled, at a lower training cost."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from dealcast.learning import growing, histograms
from dealcast.learning.scoring import REGRESSION_SCORERS
from dealcast.learning.search import CrossValidation
from dealcast.learning.stacking import fit_fold_models, out_of_fold_predictions
from dealcast.learning.training import FeatureLayout, checkpoint_training_rows
from dealcast.learning.trees import (
    BinnedBoosting,
    BinnedForest,
    Boosting,
    Forest,
    SparseForest,
    find_best_iteration,
    fit_with_early_stopping,
    rank_feature_importances,
    staged_mse,
)
from dealcast.plans.boosting import TEXT_BOOSTING
from dealcast.plans.searches import search_calendar_forest
from dealcast.plans.submission import BASE_MODELS
from dealcast.sources.tables import Tables
from tests.compare import to_pandas

LEVELS = 40


@pytest.fixture(scope="module")
def rows(spark):
    """3,000 rows with a signed numeric feature, a sparse numeric feature and a one-hot encoded category."""
    df = spark.range(3000).selectExpr(
        "id",
        "id % 2 AS block",
        "pmod(xxhash64(id, 1), 1000) / 100 - 4 AS x",
        "greatest(pmod(xxhash64(id, 2), 1000) - 800, 0) / 100 AS rare",
        f"int(pmod(xxhash64(id, 3), {LEVELS})) AS slot",
        "sin(x) + rare + slot % 3 + pmod(xxhash64(id, 4), 9973) / 9973 AS y",
    )
    return checkpoint_training_rows(
        FeatureLayout(["x", "rare"], {"slot": LEVELS}).assemble(df), "id"
    )


@pytest.fixture
def passes(monkeypatch):
    """Record the number of trees trained in each pass over the binned rows."""
    tree_counts = []
    original_deepen = growing.BinnedRows.deepen

    def deepen_spy(binned_rows, trees, finished):
        tree_counts.append(len(trees))
        return original_deepen(binned_rows, trees, finished)

    monkeypatch.setattr(growing.BinnedRows, "deepen", deepen_spy)
    return tree_counts


def _predictions(model, df) -> np.ndarray:
    return (
        to_pandas(model.transform(df).select("id", "prediction"))
        .sort_values("id")
        .prediction.to_numpy()
    )


def test_binned_forest_matches_mllib_without_sampling(rows):
    params = {"trees": 2, "depth": 6, "min_leaf": 10, "bootstrap": False}
    binned, mllib = (
        forest_cls(**params).fit(rows, "y") for forest_cls in (BinnedForest, Forest)
    )
    np.testing.assert_allclose(
        _predictions(binned, rows), _predictions(mllib, rows), atol=1e-9
    )
    names = [str(index) for index in range(2 + LEVELS)]
    assert rank_feature_importances(binned, names) == pytest.approx(
        rank_feature_importances(mllib, names)
    )


def test_sparse_forest_avoids_dense_fit_and_is_independent_of_task_count(
    rows, monkeypatch
):
    monkeypatch.setattr(RandomForestRegressor, "fit", None)
    forest = SparseForest(trees=6, depth=4, min_leaf=5, feature_share=0.3)
    single_task_predictions = _predictions(forest.fit(rows, "y"), rows)
    monkeypatch.setattr(growing, "MIN_ROWS_PER_TASK", 700)
    monkeypatch.setattr(growing, "MAX_COLLECTED_CELLS", 0)
    monkeypatch.setattr(growing, "CELLS_PER_CHUNK", 10_000)
    monkeypatch.setattr(histograms, "CELLS_PER_TASK", 100)
    assert (_predictions(forest.fit(rows, "y"), rows) == single_task_predictions).all()


def test_binned_chunk_omits_zeros_and_deduplicates_rows():
    batch = pa.record_batch(
        {
            "indices": [[7], [900], [7]],
            "values": [[1.0]] * 3,
            "label": [0.0] * 3,
            "lot": [1, 2, 3],
        }
    )
    thresholds = np.full((1000, histograms.MAX_BINS - 1), np.inf)
    thresholds[:, 0] = 0.5
    chunk = histograms.build_binned_chunk(batch, thresholds)
    assert sorted(zip(chunk["features"], chunk["copies"], strict=True)) == [
        (7, 2),
        (900, 1),
    ]


def test_fit_rejects_null_labels(rows):
    with pytest.raises(ValueError, match="finite y"):
        BinnedForest().fit(
            rows.withColumn("y", F.when(F.col("id") > 0, F.col("y"))), "y"
        )


@pytest.mark.parametrize("loss", ["squared", "absolute"])
def test_binned_boosting_matches_mllib_without_sampling(rows, monkeypatch, loss):
    monkeypatch.setattr(growing, "PASSES_PER_UPDATE", 3)
    monkeypatch.setattr(growing, "UPDATES_PER_CHECKPOINT", 2)
    binned, mllib = (
        cls(6, 0.3, 2, min_leaf=10, loss=loss).fit(rows, "y")
        for cls in (BinnedBoosting, Boosting)
    )
    np.testing.assert_allclose(
        _predictions(binned, rows), _predictions(mllib, rows), atol=1e-8
    )


def test_batched_boosting_configs_share_passes_and_match_individual_scores(
    rows, passes
):
    configs = [
        BinnedBoosting(3, 0.5, 2, row_share=0.5),
        BinnedBoosting(4, 0.1, 1, feature_share=0.5, loss="absolute"),
    ]
    cv = CrossValidation(rows, "y", [([0], 1)], REGRESSION_SCORERS["r2"])
    scores = [trial.score for trial in cv.cross_validate(configs)]
    assert passes == [2, 2, 2, 2, 1, 1]
    assert scores == pytest.approx([cv.score_fold(config, 0) for config in configs])


@pytest.mark.parametrize(
    ("family", "size"), [("tabular", {"trees": 5}), ("text", {"iterations": 3})]
)
def test_high_dimensional_submission_base_models_avoid_dense_fit(
    rows, monkeypatch, family, size
):
    for mllib_cls in (RandomForestRegressor, GBTRegressor):
        monkeypatch.setattr(mllib_cls, "fit", None)
    models = fit_fold_models(
        replace(BASE_MODELS[family], **size), rows, "y", [([1], 0), ([0], 1)]
    )
    predictions_df = out_of_fold_predictions(
        models, rows.withColumn("block", F.col("block").cast("int")), 2
    )
    assert REGRESSION_SCORERS["r2"](predictions_df, "y") > 0.1


def test_text_model_early_stopping_does_not_refit_trees(rows, passes):
    config = replace(TEXT_BOOSTING, iterations=12)
    train = rows.where("block = 0")
    holdout = rows.where("block = 1")
    model = fit_with_early_stopping(config, train, holdout, "y", patience=2)
    assert len(passes) == config.passes
    losses = staged_mse(config.fit(train, "y"), holdout)
    assert staged_mse(model, holdout) == pytest.approx(
        losses[: find_best_iteration(losses, patience=2)[0]]
    )


def test_std_of_bootstrap_means_matches_standard_error(rows):
    model = BinnedForest(trees=60, depth=0).fit(rows, "y")
    labels = to_pandas(rows.select("y")).y
    row = rows.first()
    means = np.array([tree.predict(row.features) for tree in model.trees])
    standard_error = labels.std() / np.sqrt(len(labels))
    assert means.mean() == pytest.approx(labels.mean(), abs=standard_error / 2)
    assert means.std() == pytest.approx(standard_error, rel=0.3)


def test_calendar_search_does_not_materialize_bootstrap_weights(
    spark, messy_data, monkeypatch
):
    monkeypatch.setattr(RandomForestRegressor, "fit", None)
    result = search_calendar_forest(
        Tables(spark, messy_data).read("ads_train"), n_settings=1, seed=13
    )
    assert result.model.regressor.getNumTrees == result.trials[0].setting.trees
    assert np.isfinite(result.trials[0].fold_scores).all()


def test_batched_forest_configs_share_passes_and_match_individual_scores(rows, passes):
    configs = [
        BinnedForest(trees=2, depth=3, feature_share=0.5),
        BinnedForest(trees=9, depth=2, min_leaf=20),
    ]
    cv = CrossValidation(rows, "y", [([0], 1)], REGRESSION_SCORERS["r2"])
    scores = [trial.score for trial in cv.cross_validate(configs)]
    assert passes == [11, 11, 2]
    assert scores == pytest.approx(
        [cv.score_fold(config, 0) for config in configs], abs=1e-12
    )
