"""Missing value detection and imputation."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.functions.numeric import finite
from dealcast.operators.columns import stack_rows
from dealcast.operators.ordering import sort_rows
from dealcast.operators.quantiles import group_median


def _is_float(df: DataFrame, column: str) -> bool:
    return df.schema[column].dataType.typeName() in ("double", "float")


def is_missing(df: DataFrame, column: str) -> Column:
    """Return whether the column is null or NaN. Empty strings do not count as missing."""
    return (
        F.isnull(column) | F.isnan(column)
        if _is_float(df, column)
        else F.isnull(column)
    )


def null_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a 0/1 ``<column>_missing`` indicator for each column."""
    return df.withColumns(
        {f"{column}_missing": is_missing(df, column).cast("int") for column in columns}
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Compute the count and percentage of missing values in a single pass, returning one row per column."""
    counts = df.agg(
        F.count("*").alias("n_rows"),
        *(F.count_if(is_missing(df, c)).alias(f"_{c}") for c in df.columns),
    )
    rows = [
        {
            "column_name": F.lit(c),
            "n_rows": F.col("n_rows"),
            "n_missing": F.col(f"_{c}"),
        }
        for c in df.columns
    ]
    return stack_rows(counts, rows).withColumn(
        "percent_missing", F.try_divide(100 * F.col("n_missing"), "n_rows")
    )


def _finite_or_null(df: DataFrame, column: str) -> Column:
    return finite(F.col(column)) if _is_float(df, column) else F.col(column)


def means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the mean of each column's finite values."""
    return (
        df.agg(
            *(F.avg(_finite_or_null(df, column)).alias(column) for column in columns)
        )
        .first()
        .asDict()
    )


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column's finite values."""
    unpivoted_df = stack_rows(
        df,
        [
            {"column": F.lit(c), "x": _finite_or_null(df, c).cast("double")}
            for c in columns
        ],
    )
    return dict.fromkeys(columns) | dict(
        group_median(unpivoted_df, ["column"], "x").collect()
    )


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, Any]:
    """Return the most frequent value of each column, breaking ties by the smallest value."""
    modes = {}
    for column in columns:
        counts = (
            df.select(_finite_or_null(df, column).alias("x"))
            .dropna()
            .groupBy("x")
            .count()
        )
        mode_row = sort_rows(counts, [F.desc("count"), "x"]).first()
        modes[column] = mode_row.x if mode_row else None
    return modes


def fill_missing(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Replace null and non-finite values with a fill value per column.

    ``values`` holds constants, or the result of :func:`means`, :func:`compute_medians` or :func:`compute_modes` on
    this or another table. Unlike ``fillna``, this widens integer columns instead of truncating fractional values.
    """
    return df.withColumns(
        {
            column: F.coalesce(_finite_or_null(df, column), F.lit(value))
            for column, value in values.items()
        }
    )
