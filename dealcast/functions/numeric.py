"""Row-wise numeric expressions. Missing values are always represented as null, never NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def log_transform(value: Column, plus_one: bool = True) -> Column:
    """Return ln(1 + value) if ``plus_one``, else ln(value). Negative or non-finite values and ln(0) yield null."""
    valid_value = F.when(finite(value) >= 0, value)
    return F.log(valid_value + 1 if plus_one else valid_value)


def zscore(value: Column, mean: Column, std: Column) -> Column:
    """Return the z-score of ``value``, or null if ``std`` is null or 0."""
    return F.try_divide(value - mean, std)


def clip(value: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Clip ``value`` to [low, high]. Preserves nulls, unlike ``least`` and ``greatest``."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def round_to_int(value: Column) -> Column:
    """Round to the nearest integer using half-even rounding."""
    return F.bround(value).cast("int")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def equal_width_bin(
    value: Column, low: Column, high: Column, bins: Column | int
) -> Column:
    """Return the 0-based index of ``value`` in equal-width bins over [low, high]. The last bin includes ``high``."""
    bin_index = F.least(F.floor((value - low) * bins / (high - low)), F.lit(bins) - 1)
    return F.when(high == low, 0).otherwise(bin_index).cast("int")


def uniform_from_key(key: Column, seed: int) -> Column:
    """Hash ``key`` and ``seed`` to a pseudo-random number in [0, 1).

    Unlike ``rand``, the result for a given key is deterministic across runs, partitionings and tables.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("long"), key), 11) / float(
        1 << 53
    )
