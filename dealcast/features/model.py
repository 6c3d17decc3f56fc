"""Models that bundle a regressor with its fitted feature sets to score raw ads."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.concurrency import run_concurrently
from dealcast.features.base import FeatureSet
from dealcast.features.calendar import CalendarFeatures
from dealcast.features.history_scores import HistoryFeatures
from dealcast.features.prices import PriceFeatures
from dealcast.features.tabular import (
    LabelFeatures,
    MissingFlags,
    NumericFeatures,
    PlainNumbers,
)
from dealcast.features.text import TextFeatures
from dealcast.learning.persistence import load_model, save_model
from dealcast.learning.training import PREDICTION, FeatureLayout
from dealcast.operators.columns import all_not_null
from dealcast.sources.filesystem import create_json, list_names, read_json

_FEATURE_SETS = {
    feature_cls.__name__: feature_cls
    for feature_cls in (
        CalendarFeatures,
        HistoryFeatures,
        LabelFeatures,
        MissingFlags,
        NumericFeatures,
        PlainNumbers,
        PriceFeatures,
        TextFeatures,
    )
}


@dataclass(frozen=True)
class Featurizer:
    """Applies feature sets sequentially to the same DataFrame, so no join is needed to combine their outputs."""

    sets: Sequence[FeatureSet]

    @property
    def layout(self) -> FeatureLayout:
        return sum((feature_set.layout for feature_set in self.sets), FeatureLayout())

    @property
    def shuffles(self) -> bool:
        return any(feature_set.shuffles for feature_set in self.sets)

    def transform(self, ads: DataFrame) -> DataFrame:
        for feature_set in self.sets:
            ads = feature_set.transform(ads)
        return ads

    def assemble(self, ads: DataFrame) -> DataFrame:
        """Add the feature columns and feature vector, dropping ads that still have a null numeric input."""
        return self.layout.assemble(
            self.transform(ads).filter(all_not_null(self.layout.numbers))
        )

    def save(self, path: str) -> None:
        spark = SparkSession.active()
        run_concurrently(
            spark,
            lambda index: self.sets[index].save(f"{path}/{index}"),
            range(len(self.sets)),
        )
        create_json(
            spark,
            f"{path}/sets.json",
            [type(feature_set).__name__ for feature_set in self.sets],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        class_names = read_json(spark, f"{path}/sets.json")
        return cls(
            [
                _FEATURE_SETS[class_name].load(spark, f"{path}/{index}")
                for index, class_name in enumerate(class_names)
            ]
        )


@dataclass(frozen=True)
class DealModel:
    """Predicts deal probability for ads that have the input table schema."""

    featurizer: Featurizer
    regressor: Transformer

    def predict(self, ads: DataFrame) -> DataFrame:
        """Add the feature columns and ``prediction``."""
        return self.regressor.transform(self.featurizer.assemble(ads))

    def save(self, path: str) -> None:
        self.featurizer.save(f"{path}/features")
        save_model(self.regressor, f"{path}/regressor")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            Featurizer.load(spark, f"{path}/features"),
            load_model(spark, f"{path}/regressor"),
        )


@dataclass(frozen=True)
class StackedModel:
    """Stacking ensemble whose meta-model reads each base model's prediction from a column named after that model."""

    bases: Mapping[str, DealModel]
    stack: DealModel

    def predict(self, ads: DataFrame) -> DataFrame:
        """Apply the models sequentially, adding each base model's prediction and the stacked ``prediction``.

        Base models that shuffle run last, so only the columns needed downstream are shuffled.
        """
        input_columns = ads.columns
        for name, model in sorted(
            self.bases.items(), key=lambda item: item[1].featurizer.shuffles
        ):
            ads = model.predict(ads).select(*ads.columns, F.col(PREDICTION).alias(name))
        # The inline generator blocks predicate pushdown, so the meta-model's input checks don't rerun the base models.
        return self.stack.predict(
            ads.select(*input_columns, F.inline(F.array(F.struct(*self.bases))))
        )

    def save(self, path: str) -> None:
        spark = SparkSession.active()
        models = [self.stack, *self.bases.values()]
        run_concurrently(
            spark,
            lambda index: models[index].save(f"{path}/{index}"),
            range(len(models)),
        )
        create_json(spark, f"{path}/bases.json", list(self.bases))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        base_names = read_json(spark, f"{path}/bases.json")
        model_dirs = [f"{path}/{index}" for index in range(1 + len(base_names))]
        meta_model, *base_models = run_concurrently(
            spark, lambda model_dir: DealModel.load(spark, model_dir), model_dirs
        )
        return cls(dict(zip(base_names, base_models, strict=True)), meta_model)


def load_scorer(spark: SparkSession, path: str) -> DealModel | StackedModel:
    """Load the model at ``path``, detecting its type from the saved files."""
    return (
        StackedModel if "bases.json" in list_names(spark, path) else DealModel
    ).load(spark, path)
