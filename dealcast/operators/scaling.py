"""Per-group feature scaling.

Statistics are aggregated and joined back, because a window would shuffle each group, however large, to one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.functions.aggregates import sample_std
from dealcast.functions.numeric import zscore
from dealcast.operators.joins import lookup_join


def group_mean_std(
    df: DataFrame,
    key: str,
    value: Column,
    mean_column: str = "mean",
    std_column: str = "std",
) -> DataFrame:
    """Compute the mean and sample standard deviation per key, ignoring rows with a missing key or value."""
    non_null_df = df.select(key, value.alias("_value")).dropna()
    return non_null_df.groupBy(key).agg(
        F.avg("_value").alias(mean_column),
        sample_std(F.col("_value")).alias(std_column),
    )


def group_zscore(
    df: DataFrame, value: Column, stats_df: DataFrame, name: str
) -> DataFrame:
    """Join the :func:`group_mean_std` statistics, which may be fitted on another table, and add the z-score."""
    key, mean_column, std_column = stats_df.columns
    return lookup_join(df, stats_df, key).withColumn(
        name, zscore(value, F.col(mean_column), F.col(std_column))
    )


def minmax_scale(df: DataFrame, key: str, column: str, name: str) -> DataFrame:
    """Add ``column`` scaled to [0, 1] within its group; null if the group's values are all equal."""
    bounds = df.groupBy(key).agg(
        F.min(column).alias("_low"), F.max(column).alias("_high")
    )
    scaled = F.try_divide(F.col(column) - F.col("_low"), F.col("_high") - F.col("_low"))
    return lookup_join(df, bounds, key).select(*df.columns, scaled.alias(name))
