"""Exact and sketch-based counts of key overlap between tables."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from dealcast.operators.columns import stack_rows
from dealcast.operators.dedup import union_with_table_name

# Sketches of 2**16 entries have a relative standard error of about 0.4%.
SKETCH_BITS = 16
# Partial sketches are first merged into this many groups, so that no single task receives them all.
MERGE_GROUPS = 256


def _count_venn_regions(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row in which column ``_<mask>`` counts the keys found in exactly the tables of that bitmask."""
    keys = union_with_table_name(
        {name: df.select(key).dropna() for name, df in tables.items()}
    )
    regions = keys.groupBy(key).agg(
        F.bit_or(F.expr("shiftleft(1, table_no)")).alias("_region")
    )
    return regions.agg(
        *(
            F.count_if(F.col("_region") == mask).alias(f"_{mask}")
            for mask in range(1, 2 ** len(tables))
        )
    )


def key_overlap(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return one row counting the distinct non-null keys only in ``left``, only in ``right``, and in both."""
    return _count_venn_regions({"left": left, "right": right}, key).toDF(
        "left_only", "right_only", "in_both"
    )


def overlap_regions(
    tables: Mapping[str, DataFrame], key: str, name: str = "n_keys"
) -> DataFrame:
    """Count the keys in each Venn diagram region, including empty ones, identified by ``in_<table>`` flags."""
    rows = [
        {
            f"in_{table}": F.lit(bool(mask >> bit & 1))
            for bit, table in enumerate(tables)
        }
        | {name: F.col(f"_{mask}")}
        for mask in range(1, 2 ** len(tables))
    ]
    return stack_rows(_count_venn_regions(tables, key), rows)


def _by_merge_group(df: DataFrame) -> GroupedData:
    return df.withColumn("_group", F.spark_partition_id() % MERGE_GROUPS).groupBy(
        "_group"
    )


def distinct_sketches(
    tables: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows`` and per-column HyperLogLog sketches for each table. Results can be stored and merged later."""

    def build_sketches(df: DataFrame) -> DataFrame:
        sketches = [
            F.hll_sketch_agg(column, SKETCH_BITS).alias(column) for column in columns
        ]
        partial_sketches = _by_merge_group(df.select(*columns)).agg(
            F.count("*").alias("n_rows"), *sketches
        )
        merged_sketches = [F.hll_union_agg(column).alias(column) for column in columns]
        return partial_sketches.agg(
            F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"), *merged_sketches
        )

    return union_with_table_name(
        {name: build_sketches(df) for name, df in tables.items()}
    ).drop("table_no")


def estimate_distinct(sketches: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Estimate distinct counts from :func:`distinct_sketches`, per table and across tables (labeled 'all').

    ``aliases`` maps each sketch column to its output column name.
    """
    scoped_df = sketches.withColumn(
        "table_name", F.explode(F.array("table_name", F.lit("all")))
    )
    # Allow mixed sketch sizes, because the sketch of an empty table has the default size.
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(column, True)).alias(name)
        for column, name in aliases.items()
    ]
    return scoped_df.groupBy("table_name").agg(
        F.sum("n_rows").alias("n_rows"), *estimates
    )


def estimate_overlaps(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Estimate key union and intersection sizes for each pair of tables, using one Theta sketch per table."""

    def build_partial_sketches(df: DataFrame) -> DataFrame:
        return _by_merge_group(df.select(key)).agg(
            F.theta_sketch_agg(key, SKETCH_BITS).alias("sketch")
        )

    def merge_sketches(name: str) -> Column:
        return F.theta_union_agg(
            F.when(F.col("table_name") == name, F.col("sketch")), SKETCH_BITS
        ).alias(name)

    sketches = union_with_table_name(
        {name: build_partial_sketches(df) for name, df in tables.items()}
    ).agg(*map(merge_sketches, tables))
    pairs = [
        {
            "left_table": F.lit(left),
            "right_table": F.lit(right),
            "approx_union": F.theta_sketch_estimate(
                F.theta_union(left, right, SKETCH_BITS)
            ),
            "approx_shared": F.theta_sketch_estimate(F.theta_intersection(left, right)),
        }
        for left, right in combinations(tables, 2)
    ]
    return stack_rows(sketches, pairs).withColumn(
        "approx_shared", F.least("approx_shared", "approx_union")
    )
