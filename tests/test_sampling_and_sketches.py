from collections import Counter
from math import isfinite, sqrt

import pytest
from pyspark.sql import functions as F

from dealcast.operators import overlap
from dealcast.plans import profiling, splits
from dealcast.sources.tables import AD_TABLES, RAW_TABLES, Tables
from dealcast.sources.workspace import Workspace
from tests import market
from tests.compare import assert_rows, to_pandas


@pytest.fixture(params=["small_data", "messy_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_random_split_preserves_holdout_fraction_per_day_and_seller(spark, medium_data):
    ads = to_pandas(splits.random_split(spark, medium_data)).assign(
        everyone=1, held=lambda ads: ads.role == "holdout"
    )
    for column in ("everyone", "activation_date", "user_id"):
        groups = ads.groupby(column).held
        assert (
            (groups.sum() - groups.size() / 4).abs() <= 2.5 * groups.size() ** 0.5 + 2
        ).all()


def test_random_split_depends_on_seed_not_row_order(spark, messy_data, tmp_path):
    reversed_data = market.write_tables(
        tmp_path, {"ads_train": market.generate_messy_tables()["ads_train"][::-1]}
    )
    split = splits.random_split(spark, messy_data)
    assert_rows(splits.random_split(spark, reversed_data), split)
    assert not splits.random_split(spark, messy_data, seed=1).exceptAll(split).isEmpty()


def test_sample_includes_all_rows_of_sampled_ads_across_tables(spark, small_data):
    sample = splits.sample_linked_tables(spark, small_data).collect()
    sampled_ids = {row.item_id for row in sample}
    tables = market.read_tables(small_data)
    for name in RAW_TABLES:
        source_counts = Counter(row["item_id"] for row in tables[name])
        sample_counts = {
            row.item_id: row.n_rows for row in sample if row.table_name == name
        }
        assert sample_counts == {
            item_id: n for item_id, n in source_counts.items() if item_id in sampled_ids
        }
        assert (
            abs(len(sample_counts) - len(source_counts) / 20)
            <= 1.2 * sqrt(len(source_counts)) + 2
        )


def test_sample_fraction_of_one_keeps_all_rows(spark, messy_data, tmp_path):
    splits.sample_linked_tables(spark, messy_data, str(tmp_path), share=1)
    for name, table in Tables(spark, messy_data).read_all(RAW_TABLES).items():
        assert_rows(
            Workspace(spark, str(tmp_path)).table(f"sample_{name}").read(), table
        )


def _distinct_values(rows: list[dict], column: str) -> set:
    return {row[column] for row in rows} - {None}


def test_distinct_count_estimates(spark, data_dir):
    tables = market.read_tables(data_dir)
    tables["all"] = [row for name in AD_TABLES for row in tables[name]]
    estimates = profiling.approx_distinct_counts(spark, data_dir).collect()
    assert sorted(row.table_name for row in estimates) == sorted([*AD_TABLES, "all"])
    for name, n_rows, n_items, n_users in estimates:
        assert n_rows == len(tables[name])
        assert n_items == pytest.approx(
            len(_distinct_values(tables[name], "item_id")), rel=0.05
        )
        assert n_users == pytest.approx(
            len(_distinct_values(tables[name], "user_id")), rel=0.05
        )


def test_seller_overlap_estimates(spark, data_dir):
    sellers = {
        name: _distinct_values(rows, "user_id")
        for name, rows in market.read_tables(data_dir).items()
        if name in AD_TABLES
    }
    estimates = profiling.approx_seller_overlap(spark, data_dir).collect()
    assert len({row[:2] for row in estimates}) == 6
    for left, right, approx_union, approx_intersection in estimates:
        exact_union = len(sellers[left] | sellers[right])
        exact_intersection = len(sellers[left] & sellers[right])
        assert (approx_union, approx_intersection) == pytest.approx(
            (exact_union, exact_intersection), abs=0.03 * exact_union
        )


def test_overlap_estimates_remain_accurate_beyond_sketch_size(spark):
    sets = {"a": spark.range(600_000), "b": spark.range(400_000, 1_000_000)}
    estimate = overlap.estimate_overlaps(
        {name: df.select(F.hex("id").alias("k")) for name, df in sets.items()}, "k"
    ).first()
    assert (estimate.approx_union, estimate.approx_shared) == pytest.approx(
        (1_000_000, 200_000), abs=20_000
    )


def test_price_quartile_estimates(spark, data_dir):
    tables, prices = market.read_tables(data_dir), {}
    for ad in (ad for name in AD_TABLES for ad in tables[name]):
        if (
            ad["category_name"] is not None
            and ad["price"] is not None
            and isfinite(ad["price"])
        ):
            prices.setdefault(ad["category_name"], []).append(ad["price"])
    estimates = profiling.approx_price_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(prices)
    for category, n, min_price, *quartiles, max_price in estimates:
        values = prices[category]
        assert (n, min_price, max_price) == (len(values), min(values), max(values))
        for probability, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (
                sum(value < estimate for value in values)
                <= (probability + 0.01) * n + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (probability - 0.01) * n - 1
            )
