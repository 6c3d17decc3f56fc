"""Save and load fitted MLlib models of any type."""

from pyspark.ml import PipelineModel, Transformer, classification, feature, regression
from pyspark.sql import SparkSession

from dealcast.concurrency import run_concurrently
from dealcast.sources.filesystem import create_json, read_json

_STAGE_TYPES = {
    name: getattr(module, name)
    for module in (classification, feature, regression)
    for name in module.__all__
}


def _flatten_stages(model: Transformer) -> list[Transformer]:
    return (
        [stage for child in model.stages for stage in _flatten_stages(child)]
        if isinstance(model, PipelineModel)
        else [model]
    )


def _get_stage_type(stage: Transformer) -> str:
    return next(
        cls.__name__ for cls in type(stage).__mro__ if cls.__name__ in _STAGE_TYPES
    )


def save_model(model: Transformer, path: str) -> None:
    """Save a model to a new directory. Pipeline stages are written concurrently."""
    spark = SparkSession.active()
    stages = _flatten_stages(model)
    run_concurrently(
        spark, lambda index: stages[index].save(f"{path}/{index}"), range(len(stages))
    )
    create_json(
        spark, f"{path}/stages.json", [_get_stage_type(stage) for stage in stages]
    )


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a model saved by :func:`save_model`. A single model is returned as a one-stage pipeline."""
    stage_types = [
        _STAGE_TYPES[name] for name in read_json(spark, f"{path}/stages.json")
    ]
    return PipelineModel(
        run_concurrently(
            spark,
            lambda index: stage_types[index].load(f"{path}/{index}"),
            range(len(stage_types)),
        )
    )
