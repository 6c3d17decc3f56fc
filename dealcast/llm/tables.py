"""Helpers for reading corpus tables, escaping column names and deduplicating rows by key."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def columns(names: Iterable[str]) -> list[Column]:
    """Return column references for ``names``, quoted so that special characters are treated literally."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in names]


def deduplicate_by_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_by`` value for each key.

    Ties are broken deterministically by a hash of the whole row. The duplicate check reads only the key column, so
    full rows are not shuffled when the keys are already unique.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    if non_null_df.groupBy(key).count().filter(F.col("count") > 1).isEmpty():
        return non_null_df
    row = F.struct(*columns(df.columns))
    sort_key = F.struct(order_by, F.xxhash64(F.to_json(row)))
    return (
        non_null_df.groupBy(key)
        .agg(F.max_by(row, sort_key).alias("row"))
        .select("row.*")
    )
