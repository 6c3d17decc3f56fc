import pytest
from pyspark.sql import functions as F

from dealcast.operators.dedup import first_per_key, union_by_priority
from dealcast.operators.joins import join_tables, lookup_join, map_labels
from tests.compare import assert_rows, to_pandas, get_physical_plan


@pytest.fixture
def facts(spark):
    """Skewed fact table: half the rows are duplicates with join key 0, and some keys are null."""
    join_key = (
        F.when(F.col("id") % 2 == 0, 0)
        .when(F.col("id") % 11 != 0, F.col("id"))
        .cast("long")
    )
    return spark.range(0, 16_000, numPartitions=16).select(join_key.alias("key"))


@pytest.fixture
def lookup(spark):
    return spark.range(0, 16_000, 3).select(
        F.col("id").cast("int").alias("key"), (F.col("id") + 1).alias("value")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_large, facts, lookup, how):
    assert_rows(lookup_join(facts, lookup, "key", how), facts.join(lookup, "key", how))


def test_hot_key_is_distributed_across_partitions(as_if_large, facts, lookup):
    joined_df = lookup_join(facts, lookup, "key")
    partition_ids = (
        to_pandas(joined_df.withColumn("task", F.spark_partition_id()))
        .query("key == 0")
        .task
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert partition_ids.value_counts(normalize=True).max() < 0.5


def test_small_lookup_is_broadcast_to_avoid_shuffle(facts, lookup):
    plan = get_physical_plan(lookup_join(facts, lookup, "key"))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_rejects_join_types_incompatible_with_salting(facts, lookup):
    with pytest.raises(ValueError, match="full"):
        lookup_join(facts, lookup, "key", "full")


def test_join_tables_suffixes_duplicate_column_names(spark):
    left_df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, x string")
    joined_df = join_tables(
        [left_df, spark.createDataFrame([(2, "c")], "id int, x string")], "id"
    )
    assert joined_df.columns == ["id", "x_x", "x_y"]
    assert_rows(joined_df, [(1, "a", None), (2, "b", "c")])


def test_strict_mapping_raises_on_unknown_label_and_allows_nulls(spark):
    mapping_df = spark.createDataFrame([("Юг", "South")])
    labels_df = spark.createDataFrame([("Юг",), (None,), ("Юг ",)], "region string")
    with pytest.raises(KeyError, match="Юг "):
        map_labels(labels_df, "region", mapping_df, "en", strict=True)
    assert_rows(
        map_labels(labels_df.limit(2), "region", mapping_df, "en", strict=True),
        [("Юг", "South"), (None, None)],
    )


def test_first_per_key_preserves_entire_row_including_nulls(spark):
    df = spark.createDataFrame(
        [("a", 2, "x", "y"), ("a", 1, None, "z")],
        "key string, line int, p string, q string",
    )
    assert_rows(first_per_key(df, "key", ["line"]), [("a", 1, None, "z")])


def test_table_priority_takes_precedence_over_row_order(spark):
    first_df = spark.createDataFrame([("a", 9)], "key string, line int")
    second_df = spark.createDataFrame(
        [("a", 1, "x"), ("b", 3, "y"), ("b", 2, "z")],
        "key string, line int, extra string",
    )
    merged_df = union_by_priority(
        {"first": first_df, "second": second_df}, "key", ["line"]
    )
    assert_rows(merged_df, [("a", 9, None, "first"), ("b", 2, "z", "second")])
