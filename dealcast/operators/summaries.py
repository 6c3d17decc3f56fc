"""Group statistics that can be updated incrementally without rescanning historical rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.functions.aggregates import sample_std


def summarize(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute ``n_rows`` per group, plus ``n``, ``mean``, ``std``, ``min`` and ``max`` of the non-null values."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count(column).alias("n"),
        F.avg(column).alias("mean"),
        sample_std(F.col(column)).alias("std"),
        F.min(column).alias("min"),
        F.max(column).alias("max"),
    )


def merge_summaries(
    new_df: DataFrame, old_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge two :func:`summarize` results into statistics over their combined rows, for the groups in ``new_df``.

    Uses the pairwise update of Chan, Golub and LeVeque to avoid catastrophic cancellation in sums of squares.
    """

    def get_stat_pair(name: str) -> tuple[Column, Column]:
        return F.coalesce(f"old.{name}", F.lit(0)), F.coalesce(f"new.{name}", F.lit(0))

    (n_old, n_new), (mean_old, mean_new), (std_old, std_new) = (
        get_stat_pair("n"),
        get_stat_pair("mean"),
        get_stat_pair("std"),
    )
    n = n_old + n_new
    min_value = F.least("old.min", "new.min")
    max_value = F.greatest("old.max", "new.max")
    delta = mean_new - mean_old
    new_weight = F.try_divide(n_new, n)
    sum_squared_deviations = (
        std_old**2 * (n_old - 1)
        + std_new**2 * (n_new - 1)
        + delta**2 * n_old * new_weight
    )
    joined_df = new_df.alias("new").join(old_df.alias("old"), list(keys), "left")
    return joined_df.select(
        *keys,
        sum(get_stat_pair("n_rows")).alias("n_rows"),
        n.alias("n"),
        (mean_old + delta * new_weight).alias("mean"),
        F.when(min_value < max_value, F.sqrt(sum_squared_deviations / (n - 1)))
        .when(n > 1, 0.0)
        .alias("std"),
        min_value.alias("min"),
        max_value.alias("max"),
    )
