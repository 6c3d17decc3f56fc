"""Readers for the input tables, each stored as a ``<name>.parquet`` file or folder."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.sources import schemas
from dealcast.sources.filesystem import list_files

LABEL = "deal_probability"
# In order of precedence: if an ad appears in multiple tables, the record from the first table is used.
AD_TABLES = ("ads_train", "ads_train_active", "ads_test", "ads_test_active")
PERIOD_TABLES = ("periods_train", "periods_test")
RAW_TABLES = AD_TABLES + PERIOD_TABLES
SOURCES = ("train", "test")
# The same item_id may appear in both sources, so combined tables need a composite key.
AD_KEY = ("source", "item_id")
# AD_KEY reordered for joins and windows. Spark sorts by a prefix of the first column, so the more selective
# column must come first.
AD_SORT_KEY = ("item_id", "source")
TIME_ORDER = ("activation_date", "item_id")


@dataclass(frozen=True)
class Tables:
    """Reads the tables in an input folder using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.TABLES[name]).parquet(self.path(name))

    def read_all(self, names: Sequence[str]) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in names}

    def ads(self) -> DataFrame:
        """Return the union of train and test ads with a ``source`` column. The label is null for test ads."""
        return self._both_sources("ads")

    def periods(self) -> DataFrame:
        """Return the union of train and test display periods with a ``source`` column."""
        return self._both_sources("periods")

    def dictionary(self, kind: str) -> DataFrame:
        """Return the ``phrase`` to ``english`` lookup table for ``kind``: a label column's name, or 'term'."""
        return (
            self.read("translations")
            .filter(F.col("kind") == kind)
            .select("phrase", "english")
        )

    def stop_words(self) -> DataFrame:
        """Return the distinct stop words. They are applied with a join, so the list can be any size."""
        return self.read("stop_words").distinct()

    def check_schema(self, name: str) -> None:
        """Raise ``ValueError`` if a declared column is missing from the stored table or has the wrong type."""
        actual_types = {
            field.name: field.dataType
            for field in self.spark.read.parquet(self.path(name)).schema
        }
        invalid_cols = [
            field.name
            for field in schemas.TABLES[name]
            if actual_types.get(field.name) != field.dataType
        ]
        if invalid_cols:
            raise ValueError(f"{name}: missing or mistyped columns {invalid_cols}")

    def fingerprint(self, *names: str) -> str:
        """Return a token that changes when these tables' files are added, deleted or modified. Reads only metadata."""
        files_df = list_files(self.spark, *map(self.path, names))
        count, digest = files_df.agg(
            F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()
        return f"{count}:{digest}"

    def _both_sources(self, prefix: str) -> DataFrame:
        train, test = (
            self.read(f"{prefix}_{source}").select(F.lit(source).alias("source"), "*")
            for source in SOURCES
        )
        return train.unionByName(test, allowMissingColumns=True)


def filter_by_source(df: DataFrame, source: str) -> DataFrame:
    """Filter a combined table to its 'train' or 'test' rows."""
    return df.filter(F.col("source") == source)
