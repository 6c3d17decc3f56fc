"""Out-of-fold base predictions for stacking. To avoid leakage, no row's prediction uses a model trained on it."""

from collections.abc import Sequence

from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealcast.concurrency import run_concurrently
from dealcast.learning.training import PREDICTION
from dealcast.learning.trees import Boosting, Forest


def fit_fold_models(
    config: Forest | Boosting,
    train_df: DataFrame,
    label: str,
    splits: Sequence[tuple[Sequence[int], int]],
) -> PipelineModel:
    """Fit one model per block of ``train_df``, holding that block out. Blocks are numbered from 0."""

    def fit_fold(split: tuple[Sequence[int], int]) -> Model:
        train_blocks, holdout_block = split
        return config.fit(
            train_df.filter(F.col("block").isin(*train_blocks)),
            label,
            f"without_{holdout_block}",
        )

    return PipelineModel(run_concurrently(train_df.sparkSession, fit_fold, splits))


def average_fold_models(fold_models: PipelineModel, num_blocks: int) -> PipelineModel:
    """Build an ensemble for unseen rows whose ``prediction`` is the mean of the fold models' predictions."""
    sum_expr = " + ".join(f"without_{block}" for block in range(num_blocks))
    mean_stage = SQLTransformer(
        statement=f"SELECT *, ({sum_expr}) / {num_blocks} AS {PREDICTION} FROM __THIS__"
    )
    return PipelineModel([fold_models, mean_stage])


def out_of_fold_predictions(
    fold_models: PipelineModel, df: DataFrame, num_blocks: int
) -> DataFrame:
    """Add ``prediction`` from the model that held out the row's ``block``, or the ensemble mean for a null block."""
    oof_prediction = F.get(
        F.array(*(f"without_{block}" for block in range(num_blocks))), "block"
    )
    predictions_df = average_fold_models(fold_models, num_blocks).transform(df)
    return predictions_df.select(
        *df.columns, F.coalesce(oof_prediction, PREDICTION).alias(PREDICTION)
    )
