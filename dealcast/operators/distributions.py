"""Summary statistics for histograms and box, violin and scatter plots. Rows with a null group or value are skipped."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.functions.aggregates import has_multiple_values
from dealcast.functions.numeric import equal_width_bin
from dealcast.operators.columns import alias_columns, with_global_aggregates
from dealcast.operators.joins import lookup_join, materialize_if_needed
from dealcast.operators.quantiles import (
    quantile_bin,
    quantile_edges,
    quartiles,
    rank_distinct_values,
)

WHISKER_IQR_MULTIPLIER = 1.5
# Values within this tolerance of a Tukey fence count as inliers, so floating-point error cannot create outliers.
FENCE_TOLERANCE = 1e-12
# Number of bandwidths by which a density curve extends past the minimum and maximum values.
DENSITY_MARGIN = 2


def _present(df: DataFrame, *columns: str) -> DataFrame:
    return df.dropna(subset=list(columns))


def histogram(
    df: DataFrame,
    groups: Sequence[str],
    column: str,
    bins: Column | int,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Compute an equal-width histogram per group, including empty bins. A zero-width range is padded by 0.5 per side.

    ``bins`` may vary by group. ``conditions`` maps each output column to a predicate whose matches are counted per bin.
    """
    values = _present(df, *groups, column)
    padding = F.when(has_multiple_values(F.col(column)), 0.0).otherwise(0.5)
    bin_aggs = {
        "_low": F.min(column) - padding,
        "_high": F.max(column) + padding,
        "_bins": F.max(F.lit(bins)),
    }
    bin_specs = materialize_if_needed(
        values.groupBy(*groups).agg(*alias_columns(bin_aggs))
    )
    low, high, n_bins = (F.col(name) for name in bin_aggs)

    bin_counts = (
        lookup_join(values, bin_specs, groups, "inner")
        .groupBy(
            *groups, equal_width_bin(F.col(column), low, high, n_bins).alias("bin")
        )
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    all_bins = bin_specs.withColumn("bin", F.explode(F.sequence(F.lit(0), n_bins - 1)))
    return all_bins.join(bin_counts, [*groups, "bin"], "left").select(
        *groups,
        "bin",
        (low + F.col("bin") * (high - low) / n_bins).alias("bin_low"),
        (low + (F.col("bin") + 1) * (high - low) / n_bins).alias("bin_high"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in conditions),
    )


def box_stats(
    df: DataFrame, groups: Sequence[str], column: str, count_column: str = "n_rows"
) -> DataFrame:
    """Compute exact quartiles, whiskers (the extreme values within 1.5 IQR of the box) and outlier counts per group."""
    ranked = materialize_if_needed(
        rank_distinct_values(_present(df, *groups, column), groups, column)
    )
    fence_offset = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    fence_distance = F.greatest(
        F.col("q1") - fence_offset - F.col("value"),
        F.col("value") - (F.col("q3") + fence_offset),
    )
    is_inlier = fence_distance < FENCE_TOLERANCE
    return (
        lookup_join(ranked, quartiles(ranked, groups), groups, "inner")
        .groupBy(*groups, F.col("n_total").alias(count_column), "q1", "q2", "q3")
        .agg(
            F.min(F.when(is_inlier, F.col("value"))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col("value"))).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n"))).alias("n_outliers"),
        )
    )


def quantile_bands(df: DataFrame, groups: Sequence[str], column: str) -> DataFrame:
    """Compute ``n_rows``, ``mean``, ``min``, exact quartiles and ``max`` per group."""
    ranked = rank_distinct_values(_present(df, *groups, column), groups, column)
    summary = ranked.groupBy(*groups).agg(
        F.sum("n").alias("n_rows"),
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    bands = summary.join(quartiles(ranked, groups), list(groups))
    return bands.select(*groups, "n_rows", "mean", "min", "q1", "q2", "q3", "max")


def group_density(
    df: DataFrame, groups: Sequence[str], column: str, n_points: int = 100
) -> DataFrame:
    """Compute a Gaussian kernel density estimate (Scott's rule) on a grid per group. Constant groups are omitted.

    Rows are pre-aggregated by value, so the kernel is evaluated once per distinct value and grid point.
    """
    values = _present(df, *groups, column)
    bandwidth = F.stddev_samp(column) * F.pow(F.count("*"), -0.2)
    grid_aggs = {
        "_h": bandwidth,
        "_start": F.min(column) - DENSITY_MARGIN * bandwidth,
        "_stop": F.max(column) + DENSITY_MARGIN * bandwidth,
    }
    stats = values.groupBy(*groups).agg(
        *alias_columns(grid_aggs), has_multiple_values(F.col(column)).alias("_varies")
    )
    grids = materialize_if_needed(stats.filter("_varies").drop("_varies"))

    x = F.col("_start") + F.col("grid_point") * (F.col("_stop") - F.col("_start")) / (
        n_points - 1
    )
    distance = (x - F.col(column)) / F.col("_h")
    kernel = F.exp(-distance * distance / 2) / (F.col("_h") * math.sqrt(2 * math.pi))
    return (
        lookup_join(
            values.groupBy(*groups, column).agg(F.count("*").alias("_n")),
            grids,
            groups,
            "inner",
        )
        .withColumn("grid_point", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))))
        .groupBy(*groups, "grid_point")
        .agg(
            F.min(x).alias("x"),
            (F.sum(kernel * F.col("_n")) / F.sum("_n")).alias("density"),
        )
    )


def scatter_grid(
    df: DataFrame, groups: Sequence[str], axes: Mapping[str, str], bins: int
) -> DataFrame:
    """Compute ``n_rows`` per group and non-empty cell of a shared grid. ``axes`` maps input columns to bin columns."""
    bounds = {f"_low_{c}": F.min(c) for c in axes} | {
        f"_high_{c}": F.max(c) for c in axes
    }
    cell = {
        name: equal_width_bin(F.col(c), F.col(f"_low_{c}"), F.col(f"_high_{c}"), bins)
        for c, name in axes.items()
    }
    points = with_global_aggregates(
        _present(df.select(*groups, *axes), *groups, *axes), bounds
    )
    return points.groupBy(*groups, *alias_columns(cell)).agg(
        F.count("*").alias("n_rows")
    )


def trend_line_aggregates(x: Column, y: Column) -> dict[str, Column]:
    """Build aggregates for the least-squares fit of y on x and the Pearson correlation. Undefined results are null."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    slope = F.when(
        has_multiple_values(x), F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    )
    return {
        "n_rows": F.count(x),
        "slope": slope,
        "intercept": F.avg(y) - slope * F.avg(x),
        "correlation": F.when(
            has_multiple_values(y),
            slope * F.sqrt(F.try_divide(F.var_pop(x), F.var_pop(y))),
        ),
    }


def binned_target_mean(
    df: DataFrame, groups: Sequence[str], column: str, target: str, bins: int = 100
) -> DataFrame:
    """Compute bin edges, ``n_rows``, ``mean_value`` and ``mean_target`` per group and non-empty quantile bin."""
    ranked = rank_distinct_values(
        _present(df, *groups, column, target),
        groups,
        column,
        F.sum(target).alias("_target"),
    )
    means = ranked.groupBy(*groups, quantile_bin(bins).alias("bin")).agg(
        F.sum("n").alias("n_rows"),
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean_value"),
        (F.sum("_target") / F.sum("n")).alias("mean_target"),
    )
    edges = quantile_edges(ranked, groups, bins).select(
        *groups, "edges", F.posexplode("edges").alias("bin", "bin_low")
    )
    bounds = edges.select(
        *groups, "bin", "bin_low", F.get("edges", F.col("bin") + 1).alias("bin_high")
    )
    return means.join(bounds, [*groups, "bin"]).select(
        *bounds.columns, "n_rows", "mean_value", "mean_target"
    )


def mean_of_means(df: DataFrame, entity: str, feature: str, target: str) -> DataFrame:
    """Compute ``n_entities`` and ``mean_target`` per value of ``feature``, weighting all entities equally."""
    entity_means = (
        _present(df, entity, feature, target)
        .groupBy(feature, entity)
        .agg(F.avg(target).alias(target))
    )
    return entity_means.groupBy(feature).agg(
        F.count("*").alias("n_entities"), F.avg(target).alias("mean_target")
    )
