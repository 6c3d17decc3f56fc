"""Aggregate expressions with fixed-size state, regardless of group size."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_multiple_values(value: Column) -> Column:
    """Return whether the group has at least two distinct non-null values, or null if it has none."""
    return F.min(value) < F.max(value)


def sample_std(value: Column) -> Column:
    """Return the sample standard deviation: null for fewer than two values, and exactly 0 for constant values.

    Merging partial aggregates can leave a floating-point error for constant values, which a z-score would amplify.
    """
    return F.when(has_multiple_values(value), F.stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def small_int_median(value: Column, max_value: int) -> Column:
    """Return the exact median of integers in [0, ``max_value``], using one counter per possible value."""
    total = F.count(value)
    twice_median = F.lit(0)
    for threshold in range(max_value):
        twice_cum_count = 2 * F.count_if(value <= threshold)
        twice_median += (twice_cum_count < total).cast("int") + (
            twice_cum_count <= total
        ).cast("int")
    return F.when(total > 0, twice_median / 2)


def mean_squared_error(prediction: Column, label: Column) -> Column:
    """Return the mean squared error between predictions and labels."""
    return F.avg((prediction - label) * (prediction - label))


def r_squared(prediction: Column, label: Column) -> Column:
    """Return the coefficient of determination, or null if the labels are constant."""
    return F.when(
        has_multiple_values(label),
        1 - F.try_divide(mean_squared_error(prediction, label), F.var_pop(label)),
    )
