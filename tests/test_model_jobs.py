"""Test the model jobs on messy tables, using small ensembles to keep the tests fast."""

from datetime import date
from functools import partial

import numpy as np
import pandas as pd
import pytest

from dealcast import cli
from dealcast.features.history import SELLER_FEATURES
from dealcast.features.history_scores import PCA_SCORE_COLUMNS, HistoryImputer
from dealcast.features.model import DealModel
from dealcast.learning.training import NoTrainingRowsError
from dealcast.learning.trees import Boosting, Forest, SparseForest
from dealcast.plans import (
    boosting,
    features,
    forests,
    history_sql,
    listings_sql,
    scores,
    scoring,
    searches,
    submission,
)
from dealcast.sources.csv_files import read_csv
from dealcast.sources.tables import Tables
from dealcast.sources.workspace import Workspace
from tests import market
from tests.compare import assert_rows, to_pandas, query_to_pandas
from tests.faults import SimulatedCrash, crash_at_call

FOREST = Forest(trees=4, depth=4, min_leaf=2)
SPARSE_FOREST = SparseForest(trees=4, depth=4, min_leaf=4, feature_share=0.5)
BOOSTING = Boosting(iterations=4, rate=0.3, depth=2)

MODEL_JOBS = {
    "calendar_model": partial(forests.calendar_model, n_settings=1),
    "history_model": partial(forests.history_model, forest=FOREST),
    "tabular_forest_model": partial(forests.tabular_forest_model, forest=SPARSE_FOREST),
    "tabular_text_forest_model": partial(
        forests.tabular_text_forest_model, forest=SPARSE_FOREST
    ),
    "tabular_boosted_model": partial(
        boosting.tabular_boosted_model, space={"iterations": [6], "depth": [1, 2]}
    ),
    "tabular_calendar_boosted_model": partial(
        boosting.tabular_calendar_boosted_model,
        space={"iterations": [3], "depth": [1, 2]},
    ),
    "text_model": partial(
        boosting.text_model, boosting=Boosting(iterations=1, depth=3)
    ),
    "stack_models": partial(scores.stack_models, forest=FOREST),
}


def _with_flipped_labels(output_dir, item_ids) -> str:
    """Write the messy tables in reverse row order, replacing the given ads' labels with 1 - label."""
    tables = market.generate_messy_tables()
    ids_to_flip = set(item_ids)
    for ad in tables["ads_train"]:
        if ad["item_id"] in ids_to_flip:
            ad["deal_probability"] = 1 - ad["deal_probability"]
    return market.write_tables(
        output_dir, {name: rows[::-1] for name, rows in tables.items()}
    )


def _load_labelled_ads(data_dir: str) -> pd.DataFrame:
    return query_to_pandas(
        data_dir,
        "SELECT item_id, user_id, deal_probability AS y FROM ads_train ORDER BY activation_date, item_id",
    )


@pytest.mark.parametrize("name", MODEL_JOBS)
def test_model_job_scores_reports_and_exports_without_label_leakage(
    spark, messy_data, tmp_path, name
):
    workspace = Workspace(spark, str(tmp_path / "out"))
    result = MODEL_JOBS[name](spark, messy_data, workspace.folder)
    predictions = to_pandas(result)
    assert not predictions.duplicated(["source", "item_id"]).any()
    assert ((predictions.source == "test") == (predictions.role == "test")).all()
    if "boosted" in name:
        assert (
            len(predictions)
            == features.normalize_prices(spark, messy_data)
            .dropna(subset="norm_price")
            .count()
        )
        assert np.isfinite(predictions.deal_probability).all()
    else:
        assert len(predictions) == Tables(spark, messy_data).ads().count()
        assert predictions.deal_probability.between(0, 1).all()

    train = _load_labelled_ads(messy_data).merge(predictions.query("source == 'train'"))
    fit_ads = train.query("role == 'fit'")
    holdout_ads = train.query("role == 'holdout'")
    report = workspace.read_report(name)
    assert report["holdout"]["mse"] == pytest.approx(
        ((holdout_ads.deal_probability - holdout_ads.y) ** 2).mean()
    )
    assert report["fit"]["mse"] < np.var(fit_ads.y)
    if name not in ("tabular_boosted_model", "text_model", "stack_models"):
        assert len(holdout_ads) == (len(fit_ads) + len(holdout_ads)) // 5
        assert fit_ads.index.max() < holdout_ads.index.min()

    exported = read_csv(
        spark,
        workspace.export(f"{name}_test").location(),
        "item_id string, deal_probability double",
    )
    assert_rows(exported, result.where("source = 'test'").select(exported.columns))
    flipped_data_dir = _with_flipped_labels(
        tmp_path / "flipped", train.query("role != 'fit'").item_id
    )
    assert_rows(MODEL_JOBS[name](spark, flipped_data_dir), result)


def test_imputed_scores(spark, tmp_path):
    tables = market.generate_messy_tables()
    tables["ads_test"].append(
        {"item_id": "x", "user_id": "no profile", "activation_date": date(2017, 5, 1)}
    )
    data_dir = market.write_tables(tmp_path / "in", tables)
    workspace = Workspace(spark, str(tmp_path / "out"))
    sellers = to_pandas(
        features.impute_history_scores(spark, data_dir, workspace.folder)
    ).set_index("user_id")
    pca_scores = to_pandas(features.history_pca_scores(spark, data_dir)).set_index(
        "user_id"
    )
    observed, imputed, defaulted = (
        sellers[sellers.origin == origin][list(PCA_SCORE_COLUMNS)]
        for origin in ("history", "model", "none")
    )

    assert sorted(sellers.index) == sorted(
        {ad["user_id"] for ad in tables["ads_train"] + tables["ads_test"]}
    )
    assert set(observed.index) == set(pca_scores.index) & set(sellers.index)
    np.testing.assert_allclose(observed, pca_scores.loc[observed.index], atol=1e-9)
    assert ((imputed >= pca_scores.min()) & (imputed <= pca_scores.max())).all(
        axis=None
    )
    assert (imputed.nunique() > 1).all()
    assert "no profile" in defaulted.index and (defaulted == 0).all(axis=None)
    assert (
        len(
            HistoryImputer.load(
                spark, workspace.model("history_imputer").location()
            ).forests.stages
        )
        == 4
    )


def test_history_model_stores_imputed_scores_unchanged(spark, messy_data, tmp_path):
    forests.history_model(spark, messy_data, str(tmp_path), forest=FOREST)
    stored = (
        Workspace(spark, str(tmp_path))
        .table("ad_history_scores")
        .read()
        .select("user_id", *PCA_SCORE_COLUMNS)
        .distinct()
    )
    assert_rows(
        stored, features.impute_history_scores(spark, messy_data).drop("origin")
    )


def test_missing_periods_impute_mean_scores_and_fail_history_training(spark, tmp_path):
    data_dir = market.write_tables(
        tmp_path, {"ads_train": market.generate_messy_tables()["ads_train"]}
    )
    assert_rows(
        features.impute_history_scores(spark, data_dir)
        .select(*PCA_SCORE_COLUMNS)
        .distinct(),
        [(0.0, 0.0, 0.0, 0.0)],
    )
    with pytest.raises(NoTrainingRowsError):
        forests.history_feature_importance(spark, data_dir)


def test_importances_cover_every_history_feature(spark, messy_data):
    ranking = to_pandas(
        forests.history_feature_importance(spark, messy_data, forest=FOREST)
    ).sort_values("rank")
    assert sorted(ranking.feature) == sorted(SELLER_FEATURES)
    assert (
        ranking.importance.is_monotonic_decreasing
        and ranking.importance.sum() == pytest.approx(1)
    )
    assert set(ranking.n_ads) == {
        len(
            _load_labelled_ads(messy_data).merge(
                query_to_pandas(messy_data, history_sql.USER_PERIOD_FEATURES)
            )
        )
    }


def test_durations_are_estimated_for_every_clean_ad(spark, messy_data):
    ads = to_pandas(forests.period_duration_model(spark, messy_data, forest=FOREST))
    assert sorted(ads.item_id) == sorted(
        query_to_pandas(messy_data, listings_sql.CLEAN_LISTINGS).item_id
    )
    first_periods = query_to_pandas(
        messy_data,
        f"""SELECT DISTINCT ON (item_id) item_id, days_to_publish, days_online FROM ({history_sql.PERIOD_FEATURES})
        ORDER BY date_from, date_to, activation_date""",
    )
    has_period = ads.item_id.isin(first_periods.item_id)
    assert (has_period == (ads.role != "unlabelled")).all()
    assert len(ads.merge(first_periods)) == has_period.sum()
    assert np.isfinite(ads.filter(like="predicted")).all(axis=None)


def test_training_loss_decreases_with_each_boosting_iteration(spark, messy_data):
    curve = to_pandas(
        boosting.boosting_loss_curve(spark, messy_data, boosting=BOOSTING)
    ).sort_values("iteration")
    priced_ads = features.normalize_prices(spark, messy_data).where(
        "source = 'train' AND norm_price IS NOT NULL"
    )
    assert curve.iteration.tolist() == [1, 2, 3, 4]
    assert (curve.fit_mse.diff().dropna() < 0).all()
    assert set(curve.n_fit + curve.n_holdout) == {priced_ads.count()}


def test_forest_search_ranks_trials_and_saves_best_model(spark, messy_data, tmp_path):
    trials = to_pandas(
        searches.forest_random_search(spark, messy_data, str(tmp_path), n_settings=2)
    ).sort_values("rank")
    assert trials[["rank", "n_rows", "fold_size"]].to_numpy().tolist() == [
        [1, 120, 24],
        [2, 120, 24],
    ]
    assert trials.mean_r2.is_monotonic_decreasing
    saved_model = DealModel.load(
        spark, Workspace(spark, str(tmp_path)).model("forest_random_search").location()
    )
    assert saved_model.regressor.stages[0].getNumTrees == trials.trees.iloc[0]


@pytest.mark.parametrize(
    "name",
    ["auto_regressor", "auto_classifier", "low_price_regressor", "history_regressor"],
)
def test_model_search_ranks_families_and_saves_trials(
    spark, messy_data, tmp_path, name
):
    job = getattr(searches, f"{name}_search")
    families = to_pandas(
        job(spark, messy_data, str(tmp_path), budget_minutes=0)
    ).sort_values("rank")
    assert (
        families.family.tolist()
        == families.sort_values(
            ["cv_score", "family"], ascending=[False, True]
        ).family.tolist()
    )
    assert families.holdout_score.notna().tolist() == [True, False, False, False]
    assert (
        Workspace(spark, str(tmp_path)).table(f"{name}_trials").read().count()
        == families.n_trials.sum()
    )


def test_resumed_submission_matches_uninterrupted_run_with_flipped_holdout_labels(
    spark, messy_data, tmp_path
):
    base_models = {
        "calendar": FOREST,
        "history": FOREST,
        "tabular": SPARSE_FOREST,
        "text": BOOSTING,
    }
    run_submission = partial(
        submission.raw_to_submission, spark, base_models=base_models
    )
    workspace = Workspace(spark, str(tmp_path / "out"))
    with crash_at_call(submission, "out_of_fold_predictions", 3), pytest.raises(
        SimulatedCrash
    ):
        run_submission(messy_data, workspace.folder)
    resumed = run_submission(messy_data, workspace.folder)

    assert {
        workspace.model(f"{family}_folds").latest().version for family in base_models
    } == {1}
    assert list(workspace.read_report("submission")["holdout_rmse"]) == [
        *base_models,
        "stack",
    ]
    exported = read_csv(
        spark,
        workspace.export("submission").location(),
        "item_id string, deal_probability double",
    )
    assert_rows(
        exported.select("item_id"),
        Tables(spark, messy_data).read("ads_test").select("item_id"),
    )
    holdout_ids = _load_labelled_ads(messy_data).item_id[-30:]
    assert_rows(resumed.where("source = 'train'").select("item_id"), zip(holdout_ids))
    assert_rows(
        run_submission(_with_flipped_labels(tmp_path / "flipped", holdout_ids)), resumed
    )


def test_saved_ensemble_reproduces_predictions_and_scores_unseen_ads(
    spark, messy_data, tmp_path, monkeypatch
):
    base_models = {
        "calendar": FOREST,
        "history": FOREST,
        "tabular": SPARSE_FOREST,
        "text": BOOSTING,
    }
    expected = submission.raw_to_submission(
        spark, messy_data, str(tmp_path), base_models=base_models
    )
    for estimator_cls in (Forest, SparseForest, Boosting):
        monkeypatch.delattr(estimator_cls, "fit")
    scored = scoring.score_with_saved_models(
        spark, messy_data, str(tmp_path), base_models=base_models
    )
    assert_rows(
        scored.where("source != 'test_active'").select(expected.columns), expected
    )
    active_ids = (
        Tables(spark, messy_data).read("ads_test_active").select("item_id").distinct()
    )
    assert_rows(scored.where("source = 'test_active'").select("item_id"), active_ids)
    assert np.isfinite(to_pandas(scored.drop("source", "item_id"))).all(axis=None)
    assert (
        scoring.score_ads(f"{tmp_path}/models/submission", active_ids)
        .drop("item_id")
        .distinct()
        .count()
        == 1
    )


def test_score_command_reproduces_single_model_test_predictions(
    spark, messy_data, tmp_path
):
    expected = forests.tabular_forest_model(
        spark, messy_data, str(tmp_path), forest=SPARSE_FOREST
    )
    model_path = f"{tmp_path}/models/tabular_forest_model"
    ads_path = f"{messy_data}/ads_test.parquet"
    cli.main(["score", model_path, ads_path, "--output", str(tmp_path)])
    export_dir = Workspace(spark, str(tmp_path)).export("scores").location()
    exported = read_csv(spark, export_dir, "item_id string, deal_probability double")
    assert_rows(exported, expected.where("source = 'test'").select(exported.columns))


def test_submission_rejects_duplicate_item_ids(spark, tmp_path):
    with pytest.raises(ValueError, match="not unique"):
        submission.raw_to_submission(
            spark,
            market.write_tables(tmp_path, {"ads_test": [{"item_id": "twice"}] * 2}),
        )
