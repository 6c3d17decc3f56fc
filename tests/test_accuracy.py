"""Check that models beat a mean baseline on holdout ads. The most expensive run at full size only with -m slow."""

from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pytest

from dealcast.plans import boosting, forests, scores, searches, submission
from dealcast.streaming import jobs
from tests.compare import to_pandas, query_to_pandas

slow = pytest.mark.slow

FAST_PARAM_GRID = {"iterations": [12], "rate": [0.3], "depth": [3, 5], "min_leaf": [10]}


@pytest.fixture(scope="module")
def labelled(medium_data):
    return query_to_pandas(
        medium_data,
        "SELECT * RENAME (deal_probability AS y) FROM ads_train ORDER BY activation_date, item_id",
    )


def _error_ratio(predicted: pd.Series, actual: pd.Series, train_mean: float) -> float:
    return np.sqrt(
        ((predicted - actual) ** 2).mean() / ((train_mean - actual) ** 2).mean()
    )


@pytest.mark.parametrize(
    ("job", "limit"),
    [
        (scores.stack_models, 0.9),
        (forests.tabular_forest_model, 0.95),
        pytest.param(forests.tabular_text_forest_model, 0.95, marks=slow),
        (
            partial(
                forests.tabular_text_forest_model,
                forest=replace(forests.TABULAR_FOREST, trees=20),
            ),
            0.95,
        ),
        (partial(boosting.tabular_boosted_model, space=FAST_PARAM_GRID), 0.95),
        (partial(boosting.tabular_calendar_boosted_model, space=FAST_PARAM_GRID), 0.95),
        pytest.param(forests.calendar_model, 1, marks=slow),
        pytest.param(forests.history_model, 1, marks=slow),
        (boosting.text_model, 0.98),
        pytest.param(boosting.tabular_boosted_model, 0.95, marks=slow),
        pytest.param(boosting.tabular_calendar_boosted_model, 0.95, marks=slow),
    ],
)
def test_holdout_rmse_beats_mean_baseline(spark, medium_data, labelled, job, limit):
    ads = labelled.merge(to_pandas(job(spark, medium_data)).query("source == 'train'"))
    holdout = ads.query("role == 'holdout'")
    assert (
        _error_ratio(
            holdout.deal_probability, holdout.y, ads.query("role == 'fit'").y.mean()
        )
        < limit
    )


def test_submission_beats_mean_baseline(spark, medium_data, labelled):
    holdout = labelled.merge(
        to_pandas(submission.raw_to_submission(spark, medium_data)).query(
            "source == 'train'"
        )
    )
    assert (
        _error_ratio(
            holdout.deal_probability, holdout.y, labelled.y[: -len(holdout)].mean()
        )
        < 0.9
    )


def test_period_duration_model_beats_mean_baseline(spark, medium_data):
    ads = to_pandas(forests.period_duration_model(spark, medium_data))
    holdout = ads.query("role == 'holdout'")
    assert (
        _error_ratio(
            holdout.predicted_days_online,
            holdout.days_online,
            ads.query("role == 'fit'").days_online.mean(),
        )
        < 0.97
    )


def test_days_online_has_higher_importance_than_days_to_publish(spark, medium_data):
    importance = (
        to_pandas(forests.history_feature_importance(spark, medium_data))
        .set_index("feature")
        .importance
    )
    assert (
        importance.filter(like="days_online").sum()
        > importance.filter(like="days_to_publish").sum()
    )


def test_forest_random_search_returns_seven_distinct_trials_with_low_r2(
    spark, medium_data
):
    trials = to_pandas(searches.forest_random_search(spark, medium_data))
    assert (
        len(trials.drop_duplicates(["trees", "feature_share", "min_leaf", "bootstrap"]))
        == len(trials)
        == 7
    )
    assert trials.mean_r2.between(-0.2, 0.2).all()


@pytest.mark.parametrize("minutes", [0.01, pytest.param(3, marks=slow)])
def test_auto_searches_beat_mean_and_majority_class_baselines(
    spark, medium_data, labelled, minutes
):
    labels = (
        labelled[np.isfinite(labelled.price)]
        .dropna(subset=["category_name", "user_type"])
        .y
    )
    regressor = (
        searches.auto_regressor_search(spark, medium_data, budget_minutes=minutes)
        .where("rank = 1")
        .first()
    )
    train = labels[: regressor.n_fit]
    holdout = labels[regressor.n_fit :]
    assert len(holdout) == len(labels) // 5
    assert -regressor.holdout_score < ((holdout - train.mean()) ** 2).mean()
    classifier = (
        searches.auto_classifier_search(spark, medium_data, budget_minutes=minutes)
        .where("rank = 1")
        .first()
    )
    assert classifier.holdout_score > ((holdout > 0) == (train > 0).mode()[0]).mean()


@pytest.mark.parametrize("trees", [20, pytest.param(500, marks=slow)])
def test_base_boosting_loss_decreases_over_iterations(spark, medium_data, trees):
    curve = boosting.boosting_loss_curve(
        spark, medium_data, boosting=replace(boosting.BASE_BOOSTING, iterations=trees)
    )
    curve = to_pandas(curve).set_index("iteration").sort_index()
    assert curve.fit_mse.is_monotonic_decreasing
    assert curve.holdout_mse[trees] < curve.holdout_mse[1]


def test_streaming_scores_correlate_negatively_with_price_and_are_calibrated(
    spark, medium_data, labelled
):
    scored = to_pandas(jobs.stream_score_listings(spark, medium_data))
    assert scored.deal_probability.corr(scored.norm_price_log) < 0
    assert scored.deal_probability.mean() == pytest.approx(labelled.y.mean(), abs=0.03)
