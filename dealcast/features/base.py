"""Base class for feature sets, which are fitted once, saved, and then applied to any DataFrame of ads."""

from abc import ABC, abstractmethod
from dataclasses import fields
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dealcast.learning.training import FeatureLayout
from dealcast.sources.filesystem import create_json, read_json


class FeatureSet(ABC):
    """A fitted feature transformer. Subclasses are dataclasses of DataFrames and small JSON-serializable values."""

    # True if ``transform`` joins a table that scales with the marketplace data, which may require shuffling the ads.
    shuffles = False

    @abstractmethod
    def transform(self, ads: DataFrame) -> DataFrame:
        """Add the feature columns without dropping or duplicating rows, and without fitting on ``ads``."""

    @property
    @abstractmethod
    def layout(self) -> FeatureLayout:
        """The model input columns."""

    def save(self, path: str) -> None:
        state = {field.name: getattr(self, field.name) for field in fields(self)}
        tables = {
            name: value for name, value in state.items() if isinstance(value, DataFrame)
        }
        for name, table in tables.items():
            table.write.parquet(f"{path}/{name}")
        metadata = {
            "tables": {
                name: table.schema.jsonValue() for name, table in tables.items()
            },
            "values": {
                name: value for name, value in state.items() if name not in tables
            },
        }
        create_json(SparkSession.active(), f"{path}/state.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        metadata = read_json(spark, f"{path}/state.json")
        tables = {
            name: spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{path}/{name}"
            )
            for name, schema in metadata["tables"].items()
        }
        return cls(**tables, **metadata["values"])
