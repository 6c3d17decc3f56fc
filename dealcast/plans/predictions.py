"""Shared steps for model jobs: assigning split roles, preparing training data, and publishing models and predictions."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.concurrency import run_steps_concurrently
from dealcast.features.model import DealModel
from dealcast.functions.numeric import clip
from dealcast.learning.training import FEATURES, PREDICTION, checkpoint_training_rows
from dealcast.operators.metrics import mean_errors
from dealcast.operators.splits import (
    FIT,
    HOLDOUT,
    random_role,
    tail_role,
    filter_by_role,
)
from dealcast.sources.tables import AD_KEY, LABEL, TIME_ORDER, filter_by_source
from dealcast.sources.workspace import Workspace

# Split roles besides 'fit' and 'holdout': ads to score, and labelled ads that cannot be used for training.
TEST = "test"
UNUSED = "unused"


def role_or_test(role: Column | str) -> Column:
    """Return ``role`` for labelled ads and 'test' for all others."""
    return F.when(F.col("source") == "train", role).otherwise(TEST)


def with_random_roles(ads: DataFrame, holdout_share: float, seed: int) -> DataFrame:
    return ads.withColumn(
        "role", role_or_test(random_role("item_id", holdout_share, seed))
    )


def time_role(ads: DataFrame, usable: Column) -> Column:
    """Split the ``usable`` labelled ads chronologically: the latest 20% are 'holdout' and the rest are 'fit'.

    Only one day's ids are sorted, to find the first holdout ad. Roles are assigned by comparing against that cutoff.
    """
    return role_or_test(
        F.when(
            usable, tail_role(filter_by_source(ads, "train").filter(usable), TIME_ORDER)
        ).otherwise(UNUSED)
    )


def prepare_training_rows(
    features_df: DataFrame, *extra_columns: Column, **partition_options: int
) -> DataFrame:
    """Select the feature vectors and labels of the 'fit' ads and pass them to :func:`checkpoint_training_rows`."""
    return checkpoint_training_rows(
        filter_by_role(features_df, FIT).select(
            "item_id", FEATURES, LABEL, *extra_columns
        ),
        "item_id",
        **partition_options,
    )


def save_and_reload(workspace: Workspace, name: str, model: DealModel) -> DealModel:
    """Publish and reload a model, so that scoring uses the same artifact that downstream jobs will load."""
    return DealModel.load(workspace.spark, workspace.model(name).publish(model.save))


def write_predictions(workspace: Workspace, name: str, predictions: DataFrame) -> str:
    """Export ``item_id`` and the predicted ``deal_probability`` as CSV."""
    return workspace.export_csv(name, predictions.select("item_id", LABEL))


def compute_metrics_by_role(predictions: DataFrame) -> dict[str, dict[str, Any]]:
    """Compute the row count, MSE, RMSE, MAE and R-squared for the 'fit' and 'holdout' splits."""
    eval_df = predictions.filter(F.col("role").isin(FIT, HOLDOUT))
    metrics_df = mean_errors(eval_df, ["role"], F.col(PREDICTION), F.col(LABEL))
    return {
        role: dict(zip(metrics_df.columns[1:], values, strict=True))
        for role, *values in metrics_df.collect()
    }


def publish_predictions(
    workspace: Workspace,
    name: str,
    predictions: DataFrame,
    *,
    clipped: bool = True,
    **extra_metrics: Any,
) -> DataFrame:
    """Save predictions, export them as ``<name>_train`` and ``<name>_test``, and report error metrics.

    Returns ``source``, ``item_id``, ``role`` and the prediction as ``deal_probability``.
    """
    score = clip(F.col(PREDICTION)) if clipped else F.col(PREDICTION)
    saved_df = workspace.table(name).replace(
        predictions.select(*AD_KEY, "role", LABEL, score.alias(PREDICTION))
    )
    result = saved_df.drop(LABEL).withColumnRenamed(PREDICTION, LABEL)
    run_steps_concurrently(
        workspace.spark,
        lambda: write_predictions(
            workspace, f"{name}_train", filter_by_source(result, "train")
        ),
        lambda: write_predictions(
            workspace, f"{name}_test", filter_by_source(result, "test")
        ),
        lambda: workspace.report(
            name, **compute_metrics_by_role(saved_df), **extra_metrics
        ),
    )
    return result
