import random
import statistics
from datetime import date
from math import inf, nan

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealcast.functions import aggregates, dates, numeric, text
from dealcast.operators import missing
from dealcast.operators.blending import blend_scores
from dealcast.operators.columns import align_columns
from dealcast.operators.encoding import one_hot
from dealcast.operators.scaling import group_mean_std, group_zscore
from tests.compare import assert_rows


@pytest.mark.parametrize(
    ("function", "kind", "inputs", "expected"),
    [
        (
            numeric.finite,
            "double",
            [1.5, nan, inf, -inf, None],
            [1.5, None, None, None, None],
        ),
        (
            numeric.log_transform,
            "double",
            [0.0, -0.5, nan, inf],
            [0.0, None, None, None],
        ),
        (
            lambda x: numeric.log_transform(x, plus_one=False),
            "double",
            [1.0, 0.0],
            [0.0, None],
        ),
        (numeric.clip, "double", [-0.2, 0.4, 1.3, None], [0.0, 0.4, 1.0, None]),
        (numeric.round_to_int, "double", [0.5, 1.5, 2.5], [0, 2, 2]),
        (
            dates.parse_date,
            "string",
            ["2016-02-29", "2017-02-29", "2017-3-1", "2017-03-01\n"],
            [date(2016, 2, 29), None, None, None],
        ),
        (
            dates.is_holiday,
            "date",
            [date(2017, 3, 8), date(2018, 3, 8), None],
            [1, 0, 0],
        ),
        (
            lambda x: dates.is_holiday(x, ["2018-03-08"]),
            "date",
            [date(2017, 3, 8), date(2018, 3, 8)],
            [0, 1],
        ),
        (
            lambda x: F.array(*dates.calendar_columns(x, "d").values()),
            "date",
            [date(2017, 3, 8)],
            [[1, 2, 67]],
        ),
        (
            lambda x: text.tokenize(x, text.TERM_PATTERN),
            "string",
            ["Новый диван, 2 шт.", None],
            [["новый", "диван", "шт"], None],
        ),
        (
            lambda x: text.contains_pattern(x, "new"),
            "string",
            ["renewed", "New", None],
            [1, 0, 0],
        ),
    ],
)
def test_column_function(spark, function, kind, inputs, expected):
    df = spark.createDataFrame([(value,) for value in inputs], f"x {kind}")
    assert [row[0] for row in df.select(function(F.col("x"))).collect()] == expected


def test_interval_keys_sort_chronologically(spark):
    intervals = [
        (date(1, 1, 1), date(9999, 12, 31)),
        (date(2016, 12, 30), date(2016, 12, 30)),
        (date(2016, 12, 30), date(2017, 1, 2)),
    ]
    key = dates.interval_key(F.col("a"), F.col("b"))
    days_df = (
        spark.createDataFrame(intervals[::-1], "a date, b date")
        .orderBy(key)
        .select(dates.interval_days(key))
    )
    assert [row[0] for row in days_df.collect()] == [
        (end - start).days for start, end in intervals
    ]


def test_small_int_median_matches_exact_median(spark):
    rng = random.Random(5)
    groups = {
        group: [rng.randrange(7) for _ in range(1 + group % 8)] for group in range(80)
    }
    df = spark.createDataFrame(
        [(group, x) for group, values in groups.items() for x in values], "g int, x int"
    )
    medians_df = df.groupBy("g").agg(aggregates.small_int_median(F.col("x"), 6))
    assert dict(medians_df.collect()) == {
        group: statistics.median(values) for group, values in groups.items()
    }


def test_sample_std_of_constant_is_zero_across_partitions(spark):
    assert (
        spark.range(0, 1000, numPartitions=7)
        .agg(aggregates.sample_std(F.lit(0.1)))
        .first()[0]
        == 0
    )


def test_zscores_are_null_for_single_row_and_constant_groups(spark):
    rows = [
        ("a", 10.0, -1.0),
        ("a", 20.0, 0.0),
        ("a", 30.0, 1.0),
        ("a", None, None),
        ("b", 5.0, None),
    ] + [("c", 7.0, None)] * 2
    df = spark.createDataFrame([row[:2] for row in rows], "g string, x double")
    assert_rows(
        group_zscore(df, F.col("x"), group_mean_std(df, "g", F.col("x")), "z").select(
            "g", "x", "z"
        ),
        rows,
    )


def test_imputation_does_not_truncate_fractional_median(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "x int")
    assert_rows(
        missing.fill_missing(df, missing.compute_medians(df, ["x"])),
        [(1.0,), (2.0,), (2.5,), (3.0,), (4.0,)],
    )


def test_blend_skips_missing_scores(spark):
    df = spark.createDataFrame(
        [(0.2, 0.6), (None, 0.6), (None, None)], "a double, b double"
    )
    weights = {"a": 3, "b": 1}
    assert_rows(
        df.select(blend_scores(weights), blend_scores(weights, fallback=0.1)),
        [(0.3, 0.3), (0.6, 0.6), (None, 0.1)],
    )


def test_align_columns_adds_drops_and_casts_to_match_schema(spark):
    df = spark.createDataFrame([(1, "extra")], "`a.b` int, c string")
    assert_rows(
        align_columns(df, StructType.fromDDL("z double, `a.b` string"), fill=0),
        [(0.0, "1")],
    )


def test_one_hot_encodes_only_specified_categories(spark):
    df = spark.createDataFrame(
        [(1, "shop"), (2, "a.b"), (3, "new"), (4, None)], "id int, kind string"
    )
    encoded_df = one_hot(df, {"kind": ["Shop", "a.b", "shop"]})
    assert encoded_df.columns == ["id", "kind_Shop", "kind_a.b", "kind_shop_2"]
    assert_rows(encoded_df, [(1, 0, 0, 1), (2, 0, 1, 0), (3, 0, 0, 0), (4, 0, 0, 0)])
