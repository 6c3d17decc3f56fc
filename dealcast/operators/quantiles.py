"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds a group's distinct values in the memory of one task. This module computes value counts
first, then uses a distributed running total to find each value's positions in the sorted group.

Edge ``k`` of ``n_bins`` lies at zero-based position ``k * (n - 1) / n_bins``, with linear interpolation.
Positions use integer arithmetic, so an integral position returns exactly the value at that position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.functions.numeric import integer_divide
from dealcast.operators.ordering import running_totals


def rank_distinct_values(
    df: DataFrame, groups: Sequence[str], column: str, *aggregates: Column
) -> DataFrame:
    """Return one row per group and distinct non-null ``value``, with any additional ``aggregates`` over its rows.

    ``n`` counts rows with that value, ``n_before`` rows with a lower value, and ``n_total`` all non-null rows
    in the group.
    """
    non_null_df = df.filter(F.col(column).isNotNull())
    by_value = non_null_df.groupBy(*groups, F.col(column).cast("double").alias("value"))
    return running_totals(
        by_value.agg(F.count("*").alias("n"), *aggregates),
        groups,
        ["value"],
        {"n": F.col("n")},
    )


def _count_edges_before(position: Column, n_bins: int) -> Column:
    """Count the bin edges strictly before a non-negative position."""
    last_position = F.greatest(F.col("n_total") - 1, F.lit(1))
    return integer_divide(position * n_bins + last_position - 1, last_position)


def quantile_edges(
    ranked_df: DataFrame, groups: Sequence[str], n_bins: int
) -> DataFrame:
    """Return ``n_total`` and the ``n_bins + 1`` ascending ``edges`` per group of :func:`rank_distinct_values`."""
    # Interpolation needs only the values adjacent to an edge, so just a few values per edge are collected.
    start = F.col("n_before")
    end = F.col("n_before") + F.col("n")
    is_near_edge = _count_edges_before(end, n_bins) > _count_edges_before(
        F.greatest(start - 1, F.lit(0)), n_bins
    )
    runs = F.sort_array(F.collect_list(F.struct(end.alias("end"), "value")))
    runs_df = (
        ranked_df.filter(is_near_edge)
        .groupBy(*groups, "n_total")
        .agg(runs.alias("runs"))
    )

    def get_value_at(position: Column) -> Column:
        return F.get(F.filter("runs", lambda run: run["end"] > position), 0)["value"]

    def interpolate_edge(k: Column) -> Column:
        numerator = k * (F.col("n_total") - 1)
        position = integer_divide(numerator, n_bins)
        remainder = numerator % n_bins
        lower = get_value_at(position)
        return F.when(remainder == 0, lower).otherwise(
            lower + (get_value_at(position + 1) - lower) * (remainder / n_bins)
        )

    return runs_df.select(
        *groups,
        "n_total",
        F.transform(F.sequence(F.lit(0), F.lit(n_bins)), interpolate_edge).alias(
            "edges"
        ),
    )


def quartiles(ranked_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return ``q1``, ``q2`` and ``q3`` per group of :func:`rank_distinct_values`."""
    return quantile_edges(ranked_df, groups, 4).select(
        *groups, *(F.col("edges")[k].alias(f"q{k}") for k in (1, 2, 3))
    )


def group_median(
    df: DataFrame, groups: Sequence[str], column: str, name: str = "median"
) -> DataFrame:
    """Compute the exact median per group, omitting all-null groups. Even counts average the two middle values."""
    return quantile_edges(rank_distinct_values(df, groups, column), groups, 2).select(
        *groups, F.col("edges")[1].alias(name)
    )


def quantile_bin(n_bins: int) -> Column:
    """Return the equal-frequency bin of a :func:`rank_distinct_values` row: the number of inner edges below its value.

    Bins are right-closed, equal values share a bin, and duplicate edges produce empty bins.
    """
    return F.greatest(
        _count_edges_before(F.col("n_before"), n_bins) - 1, F.lit(0)
    ).cast("int")
