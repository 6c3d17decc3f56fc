"""Cross-validation and random search.

MLlib's ``CrossValidator`` always trains on all folds but one, which leaks future data into training. Here each fold
lists its training blocks explicitly, so expanding time windows are supported as well.
"""

import math
import random
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import fmean
from typing import Any, Protocol

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.concurrency import run_concurrently
from dealcast.learning.scoring import Scorer

# MLlib cannot bin a one-hot feature with fewer rows.
MIN_FIT_ROWS = 2
# Maximum number of jointly fitted models to build and score concurrently per fold, to bound memory usage.
MAX_RETAINED_MODELS = 2


class ModelConfig(Protocol):
    def fit(self, train_df: DataFrame, label: str) -> Model: ...


@dataclass(frozen=True)
class Trial:
    """A model config and its per-fold scores. A score is None if the fold is too small or the metric is undefined."""

    setting: Any
    fold_scores: Sequence[float | None]

    @property
    def score(self) -> float | None:
        valid_scores = [score for score in self.fold_scores if score is not None]
        return fmean(valid_scores) if valid_scores else None


def sample_hyperparameters(
    space: Mapping[str, Sequence], num_samples: int, seed: int
) -> list[dict[str, Any]]:
    """Sample ``num_samples`` distinct combinations uniformly from the search space, or all if there are fewer."""
    grid_size = math.prod(len(values) for values in space.values())
    samples = []
    for grid_index in random.Random(seed).sample(
        range(grid_size), min(num_samples, grid_size)
    ):
        params = {}
        for name, values in space.items():
            grid_index, value_index = divmod(grid_index, len(values))
            params[name] = values[value_index]
        samples.append(params)
    return samples


@dataclass(frozen=True)
class CrossValidation:
    """Training data with a ``block`` column, the train/validation splits over those blocks, and the scoring metric."""

    rows: DataFrame
    label: str
    splits: Sequence[tuple[Sequence[int], int]]
    scorer: Scorer

    def _fit_rows(self, fold: int) -> DataFrame | None:
        train_df = self.rows.filter(F.col("block").isin(*self.splits[fold][0]))
        if len(train_df.select("block").take(MIN_FIT_ROWS)) < MIN_FIT_ROWS:
            warnings.warn(
                f"fold {fold} has too few rows to fit on, and is left out of the mean score",
                stacklevel=3,
            )
            return None
        return train_df

    def _score(self, model: Model, fold: int) -> float | None:
        return self.scorer(
            model.transform(self.rows.filter(F.col("block") == self.splits[fold][1])),
            self.label,
        )

    def score_fold(self, config: ModelConfig, fold: int) -> float | None:
        train_df = self._fit_rows(fold)
        return (
            None
            if train_df is None
            else self._score(config.fit(train_df, self.label), fold)
        )

    def _score_together(
        self, configs: Sequence[ModelConfig], fold: int
    ) -> list[float | None]:
        if (train_df := self._fit_rows(fold)) is None:
            return [None] * len(configs)
        builders = configs[0].fit_together(configs, train_df, self.label)
        return run_concurrently(
            self.rows.sparkSession,
            lambda build: self._score(build(), fold),
            builders,
            MAX_RETAINED_MODELS,
        )

    def best_first(self, trials: Sequence[Trial]) -> list[Trial]:
        """Sort trials from best to worst, with unscored trials last. Ties keep their input order."""
        direction = -1 if self.scorer.greater_is_better else 1
        return sorted(
            trials,
            key=lambda trial: (
                math.inf if trial.score is None else direction * trial.score
            ),
        )

    def cross_validate(self, configs: Sequence[ModelConfig]) -> list[Trial]:
        """Return one trial per config, in input order. Fits run concurrently, with the longest scheduled first.

        If all configs have the same type and it supports ``fit_together``, they share their passes over each fold.
        """
        folds = range(len(self.splits))
        if len(set(map(type, configs))) == 1 and getattr(
            configs[0], "fit_together", None
        ):
            fold_scores = run_concurrently(
                self.rows.sparkSession,
                lambda fold: self._score_together(configs, fold),
                folds,
            )
            return [
                Trial(config, [scores[index] for scores in fold_scores])
                for index, config in enumerate(configs)
            ]
        tasks = [(index, fold) for index in range(len(configs)) for fold in folds]
        tasks.sort(key=lambda task: -getattr(configs[task[0]], "passes", 0))
        scores = run_concurrently(
            self.rows.sparkSession,
            lambda task: self.score_fold(configs[task[0]], task[1]),
            tasks,
        )
        task_scores = dict(zip(tasks, scores, strict=True))
        return [
            Trial(config, [task_scores[index, fold] for fold in folds])
            for index, config in enumerate(configs)
        ]


@dataclass(frozen=True)
class SearchResult:
    """The trials sorted from best to worst, and the best model refitted on the full training set."""

    trials: Sequence[Trial]
    model: Model


def search(cv: CrossValidation, configs: Sequence[ModelConfig]) -> SearchResult:
    """Cross-validate every config and refit the best one."""
    trials = cv.best_first(cv.cross_validate(configs))
    return SearchResult(trials, trials[0].setting.fit(cv.rows, cv.label))
