"""Named scoring metrics for model selection."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.learning.training import PREDICTION
from dealcast.operators import metrics


@dataclass(frozen=True)
class Scorer:
    """Compute a scalar score from predictions and labels, or None if the metric is undefined."""

    measure: Callable[[DataFrame, Column], DataFrame]
    figure: str
    sign: int = 1
    greater_is_better: bool = True

    def __call__(self, predicted: DataFrame, label: str) -> float | None:
        row = self.measure(predicted, F.col(label)).select(self.figure).first()
        return None if row is None or row[0] is None else self.sign * row[0]


def _mean_errors(predicted: DataFrame, label: Column) -> DataFrame:
    return metrics.mean_errors(predicted, [], F.col(PREDICTION), label)


def _median_error(predicted: DataFrame, label: Column) -> DataFrame:
    return metrics.median_error(predicted, [], F.col(PREDICTION), label)


def _classification_metrics(predicted: DataFrame, label: Column) -> DataFrame:
    return metrics.classification_metrics(
        predicted, [], F.col(PREDICTION) == 1, label == 1
    )


def _ranking_metrics(predicted: DataFrame, label: Column) -> DataFrame:
    return metrics.ranking_metrics(
        predicted, [], vector_to_array(F.col("probability"))[1], label == 1
    )


_ERROR_METRICS = {
    "mean_squared_error": (_mean_errors, "mse"),
    "mean_absolute_error": (_mean_errors, "mae"),
    "median_absolute_error": (_median_error, "median_ae"),
}
_PER_CLASS_METRICS = ("precision", "recall", "f1")

REGRESSION_SCORERS = {
    "r2": Scorer(_mean_errors, "r2"),
    **{
        name: Scorer(*spec, greater_is_better=False)
        for name, spec in _ERROR_METRICS.items()
    },
    **{f"neg_{name}": Scorer(*spec, sign=-1) for name, spec in _ERROR_METRICS.items()},
}
CLASSIFICATION_SCORERS = {
    "accuracy": Scorer(_classification_metrics, "accuracy"),
    "balanced_accuracy": Scorer(_classification_metrics, "balanced_accuracy"),
    "adjusted_rand_score": Scorer(_classification_metrics, "adjusted_rand"),
    "roc_auc": Scorer(_ranking_metrics, "roc_auc"),
    "average_precision": Scorer(_ranking_metrics, "average_precision"),
    **{
        name: Scorer(_classification_metrics, f"{name}_positive")
        for name in _PER_CLASS_METRICS
    },
    **{
        f"{name}_micro": Scorer(_classification_metrics, "accuracy")
        for name in _PER_CLASS_METRICS
    },
    **{
        f"{name}_{average}": Scorer(_classification_metrics, f"{name}_{average}")
        for name in _PER_CLASS_METRICS
        for average in ("macro", "weighted")
    },
}

LOWER_IS_BETTER = tuple(_ERROR_METRICS)
# Logs from other tools may also contain the sample-averaged metrics used for multi-label problems.
KNOWN_METRICS = (
    *REGRESSION_SCORERS,
    *CLASSIFICATION_SCORERS,
    *(f"{name}_samples" for name in _PER_CLASS_METRICS),
)
