"""Time-limited AutoML search across model families, and leaderboards for logged searches."""

import json
import math
import sys
import time
import warnings
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product, zip_longest
from threading import Lock
from typing import Any

from pyspark.ml import Estimator, Model, classification, regression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.concurrency import MAX_CONCURRENT_ACTIONS, run_concurrently
from dealcast.functions.numeric import finite
from dealcast.learning.scoring import (
    CLASSIFICATION_SCORERS,
    KNOWN_METRICS,
    LOWER_IS_BETTER,
    REGRESSION_SCORERS,
    Scorer,
)
from dealcast.learning.search import (
    SearchResult,
    Trial,
    CrossValidation,
    sample_hyperparameters,
)
from dealcast.operators.ordering import rank_within

MAX_NAMES_IN_WARNING = 20
# Rows per core, across all concurrent fits, that saturate a cluster. More parallelism only slows each fit down.
BUSY_ROWS_PER_CORE = 200_000
# Overlap the driver-side work of one fit with the executor-side work of another.
MIN_CONCURRENT_FITS = 2

_LINEAR = {
    "regParam": (0.0001, 0.001, 0.01),
    "elasticNetParam": (0.0, 0.5, 1.0),
    "maxIter": (30,),
}
_TREE = {"maxDepth": range(3, 11), "minInstancesPerNode": (20, 50, 100)}
_FOREST = {
    "numTrees": (30, 50, 100),
    "maxDepth": (8, 10, 12),
    "minInstancesPerNode": (5, 10, 20),
    "featureSubsetStrategy": ("0.2", "0.4", "0.6"),
}
_BOOSTING = {
    "maxIter": (10, 20, 50),
    "maxDepth": (2, 3, 4),
    "stepSize": (0.05, 0.1, 0.2, 0.4),
    "minInstancesPerNode": (5, 20),
}


@dataclass(frozen=True)
class ProblemConfig:
    """Model families (estimator and search space) and supported metrics for one problem type."""

    families: Mapping[str, tuple[type[Estimator], Mapping[str, Sequence]]]
    scorers: Mapping[str, Scorer]

    def scorer(self, metric: str) -> Scorer:
        if metric not in self.scorers:
            raise ValueError(
                f"unknown metric {metric!r}; choose from {sorted(self.scorers)}"
            )
        return self.scorers[metric]


REGRESSION = ProblemConfig(
    {
        "LinearRegression": (regression.LinearRegression, _LINEAR),
        "DecisionTree": (regression.DecisionTreeRegressor, _TREE),
        "RandomForest": (regression.RandomForestRegressor, _FOREST),
        "BoostedTrees": (regression.GBTRegressor, _BOOSTING),
    },
    REGRESSION_SCORERS,
)
CLASSIFICATION = ProblemConfig(
    {
        "LogisticRegression": (classification.LogisticRegression, _LINEAR),
        "DecisionTree": (classification.DecisionTreeClassifier, _TREE),
        "RandomForest": (classification.RandomForestClassifier, _FOREST),
        "BoostedTrees": (classification.GBTClassifier, _BOOSTING),
    },
    CLASSIFICATION_SCORERS,
)
# Accepted aliases for the two modes.
_MODES = {
    **dict.fromkeys(("classifier", "classification", "classify"), CLASSIFICATION),
    **dict.fromkeys(("regressor", "regression", "regress"), REGRESSION),
}


def mode_named(name: str) -> ProblemConfig:
    if name.lower() not in _MODES:
        raise ValueError(f"unknown mode {name!r}; choose from {list(_MODES)}")
    return _MODES[name.lower()]


@dataclass(frozen=True)
class Candidate:
    """A model family with one hyperparameter configuration."""

    family: str
    estimator: type[Estimator]
    parameters: Mapping[str, Any]
    seed: int

    def fit(self, rows: DataFrame, label: str) -> Model:
        estimator = self.estimator(labelCol=label, **self.parameters)
        return (
            estimator.setSeed(self.seed) if estimator.hasParam("seed") else estimator
        ).fit(rows)

    def describe(self) -> str:
        return json.dumps(self.parameters, sort_keys=True)


def _choose_fit_parallelism(rows: DataFrame) -> int:
    fits_to_saturate = math.ceil(
        BUSY_ROWS_PER_CORE
        * rows.sparkSession.sparkContext.defaultParallelism
        / max(rows.count(), 1)
    )
    return min(max(fits_to_saturate, MIN_CONCURRENT_FITS), MAX_CONCURRENT_ACTIONS)


def run_automl(
    rows: DataFrame,
    label: str,
    splits: Sequence[tuple[Sequence[int], int]],
    *,
    mode: str,
    metric: str,
    budget_minutes: float,
    seed: int,
    clock: Callable[[], float] = time.monotonic,
) -> SearchResult:
    """Run a round-robin random search across model families, then refit the best trial on all ``rows``.

    Every family gets at least one trial. Further trials start until the time budget or search space is exhausted;
    running trials always finish. Folds run concurrently, with lower parallelism on larger datasets to limit the work
    still in flight at the deadline. ``clock`` returns the current time in seconds.
    """
    problem = mode_named(mode)
    validation = CrossValidation(rows, label, splits, problem.scorer(metric))
    deadline = clock() + 60 * budget_minutes
    by_family = [
        [
            Candidate(family, estimator, params, seed)
            for params in sample_hyperparameters(space, sys.maxsize, seed)
        ]
        for family, (estimator, space) in problem.families.items()
    ]
    queue = [
        (round_index, candidate)
        for round_index, batch in enumerate(zip_longest(*by_family))
        for candidate in batch
        if candidate
    ]
    started, start_lock = {}, Lock()

    def evaluate_fold(fit: tuple[int, int]) -> float | None:
        index, fold = fit
        round_index, candidate = queue[index]
        with start_lock:
            if index not in started:
                started[index] = round_index == 0 or clock() < deadline
        return validation.score_fold(candidate, fold) if started[index] else None

    folds = range(len(splits))
    fits = list(
        product(
            range(len(queue)), sorted(folds, key=lambda fold: -len(splits[fold][0]))
        )
    )
    scores = dict(
        zip(
            fits,
            run_concurrently(
                rows.sparkSession, evaluate_fold, fits, _choose_fit_parallelism(rows)
            ),
            strict=True,
        )
    )
    completed_trials = [
        Trial(candidate, [scores[index, fold] for fold in folds])
        for index, (_, candidate) in enumerate(queue)
        if started[index]
    ]
    trials = validation.best_first(
        sorted(completed_trials, key=lambda trial: trial.setting.family)
    )
    return SearchResult(trials, trials[0].setting.fit(rows, label))


def build_leaderboard(trials: DataFrame) -> DataFrame:
    """Rank each family's best trial within each logged search, after dropping failed and duplicate trials.

    ``trials`` has the columns search_id, scoring, candidate (``Family(arguments)``) and cv_score. Unknown metrics
    trigger a warning and are treated as higher-is-better.
    """
    unknown_metrics_df = (
        trials.filter(~F.col("scoring").isin(*KNOWN_METRICS))
        .select("scoring")
        .distinct()
    )
    if names := [
        row.scoring
        for row in unknown_metrics_df.orderBy("scoring").take(MAX_NAMES_IN_WARNING)
    ]:
        warning = f"taking higher scores to be better for {unknown_metrics_df.count()} unknown metrics, the first being {names}"
        warnings.warn(warning, stacklevel=2)

    loss = F.when(F.col("scoring").isin(*LOWER_IS_BETTER), F.col("cv_score")).otherwise(
        -F.col("cv_score")
    )
    valid_df = trials.filter(finite(F.col("cv_score")).isNotNull()).distinct()
    family_stats_df = valid_df.groupBy(
        "search_id", "scoring", F.substring_index("candidate", "(", 1).alias("family")
    ).agg(
        F.count("*").alias("n_trials"),
        F.min(F.struct(loss.alias("loss"), "candidate", "cv_score")).alias("best"),
    )
    best_trials_df = family_stats_df.select(
        "search_id", "scoring", "family", "n_trials", "best.*"
    )
    return rank_within(
        best_trials_df, ["search_id", "scoring"], ["loss", "family"]
    ).select(
        "search_id",
        "scoring",
        "family",
        F.col("rank").cast("int"),
        "n_trials",
        "candidate",
        "cv_score",
    )
