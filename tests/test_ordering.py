import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dealcast.operators import ordering, quantiles, splits
from tests.compare import assert_rows, to_pandas

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return skewed (id, group, value, amount) rows: about half have a null group and a third have value 0.0."""
    rng = random.Random(3)
    rows = [
        (
            index,
            rng.choice((None, None, "b", f"g{index % 40}")),
            rng.choice((0.0, rng.gauss(0, 5), rng.random())),
            index % 5,
        )
        for index in range(600)
    ]
    return spark.createDataFrame(
        rows, "id int, group string, value double, amount int"
    ).repartition(5)


def test_ordinals_follow_sort_order_with_nulls_last(spark):
    df = spark.createDataFrame(
        [("b",), (None,), ("a",), ("😀",), ("￠",), ("a",)], "x string"
    )
    numbered, n_rows = ordering.with_ordinal(df, ["x"])
    assert n_rows == 6
    assert_rows(
        numbered, [("a", 0), ("a", 1), ("b", 2), ("￠", 3), ("😀", 4), (None, 5)]
    )


def test_running_totals_match_pandas_cumsum(skewed):
    result = to_pandas(
        ordering.running_totals(
            skewed, ["group"], [F.desc("value"), "id"], {"a": F.col("amount")}
        )
    )
    amounts = result.sort_values(["value", "id"], ascending=[False, True]).groupby(
        "group", dropna=False
    )["amount"]
    assert len(result) == 600
    assert (result.a_before == amounts.cumsum().sort_index() - result.amount).all()
    assert (result.a_total == amounts.transform("sum").sort_index()).all()


def test_rank_within_distributes_identical_rows_across_partitions(spark):
    duplicates = spark.range(0, 8000, numPartitions=16).select(
        F.lit("same").alias("key"), F.lit(1).alias("line")
    )
    ranked = to_pandas(
        ordering.rank_within(duplicates, ["key"], ["line"]).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert sorted(ranked["rank"]) == list(range(1, 8001))
    assert ranked.task.value_counts().max() <= 4000


@pytest.mark.parametrize(
    ("start", "stop"), [(0, 7), (100, 420), (590, 700), (5, 5), (900, 950)]
)
def test_slices_by_position(skewed, start, stop):
    expected = to_pandas(skewed).sort_values(["group", "id"]).id.tolist()[start:stop]
    sliced = ordering.slice_rows(skewed, start, stop, ["group", "id"])
    assert_rows(sliced.select("ordinal", "id"), enumerate(expected, start))


@pytest.mark.parametrize("parts", [2, 4, 100])
def test_quantile_edges_match_numpy(skewed, parts):
    edges = quantiles.quantile_edges(
        quantiles.rank_distinct_values(skewed, ["group"], "value"), ["group"], parts
    ).collect()
    rows = skewed.collect()
    assert len(edges) == len({row.group for row in rows})
    for group, n_rows, actual_edges in edges:
        values = [row.value for row in rows if row.group == group]
        assert n_rows == len(values)
        assert actual_edges == pytest.approx(
            np.quantile(values, np.linspace(0, 1, parts + 1)), abs=1e-9
        )


def test_quantile_bins_match_qcut(spark):
    values = random.Random(1).sample(range(10_000), 233)
    ranked = quantiles.rank_distinct_values(
        spark.createDataFrame([(v,) for v in values], "x int"), [], "x"
    )
    assert_rows(
        ranked.select("value", quantiles.quantile_bin(10)),
        zip(map(float, values), pd.qcut(values, 10, labels=False).tolist()),
    )


@pytest.mark.parametrize(
    ("folds", "blocks"),
    [
        (lambda: splits.time_folds(12, 4), [0, 0, 0, 0, 1, 1, 2, 2, 3, 3, 4, 4]),
        (lambda: splits.time_folds(3, 4), [0, 0, 0]),
        (lambda: splits.consecutive_folds(12, 5), [0, 0, 0, 1, 1, 1, 2, 2, 3, 3, 4, 4]),
    ],
)
def test_fold_blocks(spark, folds, blocks):
    assert [
        row[0]
        for row in spark.range(len(blocks))
        .toDF("ordinal")
        .select(folds().block)
        .collect()
    ] == blocks


def test_time_folds_train_only_on_earlier_blocks(spark):
    assert all(
        max(train_blocks) < test_block
        for train_blocks, test_block in splits.time_folds(100, 4).splits
    )


@pytest.mark.parametrize(("n", "held_out"), [(14, [12, 13]), (4, [])])
def test_tail_role_holds_out_last_fifth(spark, n, held_out):
    df = spark.range(n)
    assert_rows(
        df.where(splits.tail_role(df, ["id"]) == "holdout"), [(i,) for i in held_out]
    )
