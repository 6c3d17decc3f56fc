"""Helpers for selecting and reshaping DataFrame columns."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def as_column_names(columns: str | Sequence[str]) -> list[str]:
    """Normalize a column name or a sequence of names to a list."""
    return [columns] if isinstance(columns, str) else list(columns)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [expr.alias(name) for name, expr in columns.items()]


def align_columns(
    df: DataFrame, schema: StructType, fill: float | str | None = None
) -> DataFrame:
    """Select, order and cast the columns of ``df`` to match ``schema``. Missing columns are set to ``fill``."""
    existing = set(df.columns)
    exprs = {
        field.name: F.col(f"`{field.name}`") if field.name in existing else F.lit(fill)
        for field in schema
    }
    return df.select(
        [exprs[field.name].cast(field.dataType).alias(field.name) for field in schema]
    )


def drop_columns_containing(df: DataFrame, substring: str) -> DataFrame:
    """Drop the columns whose names contain ``substring``."""
    return df.drop(*(name for name in df.columns if substring in name))


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null.

    Unlike ``dropna``, this supports predicate pushdown. It is also safe on wide tables, where the optimiser would
    infer exponentially many variants of a single predicate that references every column.
    """
    return reduce(operator.and_, map(F.isnotnull, columns), F.lit(True))


def stack_rows(
    df: DataFrame, rows: Sequence[Mapping[str, Column]], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode each input row into one row per mapping. All mappings must have the same names and types.

    This allows many metrics to be computed with a single scan and aggregation.
    """
    return df.select(
        *id_columns, F.inline(F.array(*(F.struct(*alias_columns(row)) for row in rows)))
    )


def with_global_aggregates(
    df: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add global aggregates to every row using a single scalar subquery."""
    subquery = df.agg(F.struct(*alias_columns(aggregates))).scalar()
    return df.withColumn("_overall", subquery).select(*df.columns, "_overall.*")
