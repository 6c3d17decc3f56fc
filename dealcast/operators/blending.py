"""Blending of predictions from multiple models."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.functions.numeric import clip, finite


def pivot_scores(
    scores: DataFrame, key: str, model: str, score: str, outputs: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per key and one column per model in ``outputs``, with null where there is no finite score.

    A single aggregation avoids a join per model and also handles duplicate rows.
    """
    columns = [
        F.max(F.when(F.col(model) == name, finite(F.col(score)))).alias(out)
        for name, out in outputs.items()
    ]
    return scores.filter(F.col(model).isin(*outputs)).groupBy(key).agg(*columns)


def blend_scores(weights: Mapping[str, float], fallback: float | None = None) -> Column:
    """Return the weighted mean of the non-null scores, clipped to [0, 1], or ``fallback`` if it is undefined."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError(f"weights must not be negative: {dict(weights)}")
    weighted_sum = sum(
        F.coalesce(F.col(column) * weight, F.lit(0.0))
        for column, weight in weights.items()
    )
    total_weight = sum(
        F.when(F.col(column).isNotNull(), weight).otherwise(0.0)
        for column, weight in weights.items()
    )
    return F.coalesce(clip(F.try_divide(weighted_sum, total_weight)), F.lit(fallback))
