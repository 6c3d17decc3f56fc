"""Distributed row numbering and running totals that avoid moving a whole table or group to one task.

A plain window sorts each group in a single task. Here rows are range-partitioned by both group and sort keys, so a
large group spans many partitions. Each partition is numbered independently, then offset by the preceding ones.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealcast.sources.scratch import materialize

SortOrder = Sequence[str | Column]


def _sort_keys(order_by: SortOrder) -> list[Column]:
    return [F.asc_nulls_last(key) if isinstance(key, str) else key for key in order_by]


def sort_rows(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort a DataFrame. Throughout this module, columns given by name sort ascending with nulls last."""
    return df.orderBy(*_sort_keys(order_by))


def _range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add a partition ID ``_range`` and a row ID ``_row``, consecutive within a partition. Both follow the sort order.

    Range boundaries are sampled, so the result is materialized to give every later pass the same partitions.
    The input partition ID breaks ties, so even identical rows can span several partitions.
    """
    keys = [*_sort_keys(order_by), F.col("_origin")]
    sorted_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
    )
    numbered_df = sorted_df.withColumns(
        {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
    )
    return materialize(numbered_df.drop("_origin"))


def with_ordinal(
    df: DataFrame, order_by: SortOrder, name: str = "ordinal"
) -> tuple[DataFrame, int]:
    """Add a consecutive zero-based row number. Return the numbered DataFrame and its row count."""
    sorted_df = _range_partition_and_sort(df, order_by)
    # Collects only one row per shuffle partition.
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_row"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    total = 0
    for partition_id, first_row_id, count in partition_stats:
        offsets[partition_id] = total - first_row_id
        total += count
    offset = F.get(
        F.expr(f"array({', '.join(f'{value}L' for value in offsets)})"), "_range"
    )
    return (
        sorted_df.withColumn(name, F.col("_row") + offset).drop("_range", "_row"),
        total,
    )


def _compute_boundary_offsets(
    df: DataFrame, groups: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """For each partition of a multi-partition group, sum the group over preceding partitions and over all of them.

    Only a partition's first and last group can cross a boundary, so there are at most two rows per shuffle partition.
    """
    subtotals = df.groupBy("_range", *groups).agg(
        *(F.sum(value).alias(f"_{name}") for name, value in measures.items())
    )
    running_window = Window.partitionBy(*groups).orderBy("_range")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return subtotals.select(
        F.struct("_range", *groups).alias("_piece"),
        F.count("*").over(full_window).alias("_pieces"),
        *(
            (F.sum(f"_{name}").over(running_window) - F.col(f"_{name}")).alias(
                f"_earlier_{name}"
            )
            for name in measures
        ),
        *(
            F.sum(f"_{name}").over(full_window).alias(f"_total_{name}")
            for name in measures
        ),
    ).filter(F.col("_pieces") > 1)


def running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order_by: SortOrder,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's running total within its group, excluding the current row, and its group total.

    The new columns are ``<name>_before`` and ``<name>_total``. Measures must not be null; null group keys form
    their own group. If ``groups`` is empty, the whole DataFrame is treated as one group.
    """
    sorted_df = _range_partition_and_sort(
        df.withColumn("_table", F.lit(0)), [*groups, *order_by]
    )
    groups = list(groups) or ["_table"]
    offsets = F.broadcast(_compute_boundary_offsets(sorted_df, groups, measures))
    joined_df = sorted_df.withColumn("_piece", F.struct("_range", *groups)).join(
        offsets, "_piece", "left"
    )

    partition_window = Window.partitionBy("_range", *groups).orderBy("_row")
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_columns = []
    for name, value in measures.items():
        preceding_sum = (
            F.sum(value).over(running_window)
            - value
            + F.coalesce(f"_earlier_{name}", F.lit(0))
        )
        total = F.coalesce(f"_total_{name}", F.sum(value).over(full_window))
        total_columns += [
            preceding_sum.alias(f"{name}_before"),
            total.alias(f"{name}_total"),
        ]
    return joined_df.select(*df.columns, *total_columns)


def rank_within(
    df: DataFrame,
    groups: Sequence[str],
    order_by: SortOrder,
    name: str = "rank",
    start: int = 1,
) -> DataFrame:
    """Add a consecutive row number (as a long) within each group, beginning at ``start``."""
    counted_df = running_totals(df, groups, order_by, {"rows": F.lit(1)})
    return counted_df.select(*df.columns, (F.col("rows_before") + start).alias(name))


def head_rows(
    df: DataFrame, n: int, order_by: SortOrder, name: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task emits only its local top ``n``. Intended for reports."""
    top_df = sort_rows(df, order_by).limit(n)
    return top_df.withColumn(
        name, F.row_number().over(Window.orderBy(*_sort_keys(order_by)))
    )


def slice_rows(
    df: DataFrame, start: int, stop: int, order_by: Sequence[str], name: str = "ordinal"
) -> DataFrame:
    """Return the rows at sorted positions ``[start, stop)``, with the position as the first column.

    Value counts of the leading sort key identify which values overlap the slice, so only their rows are sorted.
    """
    if start < 0:
        raise ValueError("start must not be negative")
    leading_key = F.col(order_by[0])
    counts = running_totals(
        df.groupBy(leading_key).count(), [], order_by[:1], {"rows": F.col("count")}
    )
    overlapping_df = counts.filter(
        (F.col("rows_before") < stop) & (F.col("rows_before") + F.col("count") > start)
    )
    low, high, n_nulls, offset = overlapping_df.agg(
        F.min(leading_key),
        F.max(leading_key),
        F.count_if(leading_key.isNull()),
        F.min("rows_before"),
    ).first()
    in_range = (
        leading_key.between(low, high) | leading_key.isNull()
        if n_nulls
        else leading_key.between(low, high)
    )
    numbered_df, _ = with_ordinal(df.filter(in_range), order_by, name)
    indexed_df = numbered_df.select(
        (F.col(name) + (offset or 0)).alias(name), *df.columns
    )
    return indexed_df.filter((F.col(name) >= start) & (F.col(name) < stop))
