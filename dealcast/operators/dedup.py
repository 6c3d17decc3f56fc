"""Unions and key-based deduplication."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.operators.columns import as_column_names
from dealcast.operators.joins import lookup_join
from dealcast.operators.ordering import SortOrder, rank_within


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_with_table_name(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Apply :func:`union_all`, tagging rows with their source ``table_name`` and its mapping index, ``table_no``."""
    return union_all(
        df.withColumns({"table_name": F.lit(name), "table_no": F.lit(index)})
        for index, (name, df) in enumerate(tables.items())
    )


def first_per_key(
    df: DataFrame, key: str | Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ascending ``order_by`` order (nulls first).

    Partial aggregation means each task shuffles only one row per key, regardless of the number of duplicates.
    All columns are carried through, so select the ones you need first.
    """
    keys = as_column_names(key)
    value_columns = [name for name in df.columns if name not in keys]
    first_rows = df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_columns), F.struct(*order_by)).alias("_first")
    )
    return first_rows.select(*keys, "_first.*").select(df.columns)


def union_by_priority(
    tables: Mapping[str, DataFrame], key: str, order_by: Sequence[str]
) -> DataFrame:
    """Union and deduplicate by key, adding ``table_name``. Earlier tables take priority; ``order_by`` breaks ties."""
    table_name = F.get(F.lit(list(tables)), "table_no")
    first_rows = first_per_key(
        union_with_table_name(tables).drop("table_name"), key, ["table_no", *order_by]
    )
    return first_rows.withColumn("table_name", table_name).drop("table_no")


def find_duplicate_keys(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Return the keys that appear in more than one row."""
    return (
        df.groupBy(*as_column_names(key))
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > 1)
        .drop("_rows")
    )


def find_rows_with_duplicate_keys(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Return all rows with a duplicated non-null key, including the first occurrence."""
    return lookup_join(df, find_duplicate_keys(df, key), key, "left_semi").select(
        df.columns
    )


def find_duplicate_rows(
    df: DataFrame, key: str | Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return all but the first row for each key, with the row number within the key as ``occurrence``."""
    ranked = rank_within(
        find_rows_with_duplicate_keys(df, key),
        as_column_names(key),
        order_by,
        "occurrence",
    )
    return ranked.filter(F.col("occurrence") > 1)
