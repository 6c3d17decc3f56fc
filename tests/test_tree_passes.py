"""Test that tree training limits the number of data passes and the size of task outputs."""

import gc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from dealcast.learning import growing, histograms
from dealcast.learning.training import FeatureLayout
from dealcast.plans import boosting, forests


@pytest.fixture
def trees_per_pass(monkeypatch):
    tree_counts = []
    original_deepen = growing.BinnedRows.deepen
    monkeypatch.setattr(
        growing.BinnedRows,
        "deepen",
        lambda *args: tree_counts.append(len(args[1])) or original_deepen(*args),
    )
    return tree_counts


def test_tabular_forest_trains_all_trees_in_one_pass_per_level(spark, trees_per_pass):
    train_df = FeatureLayout(["x"]).assemble(
        spark.range(400).selectExpr("id AS x", "double(id) AS y")
    )
    replace(forests.TABULAR_FOREST, depth=3).fit(train_df, "y")
    assert trees_per_pass == [200] * 3


def test_partial_sums_emits_only_non_empty_histogram_bins():
    batch = pa.record_batch(
        {
            "indices": [[7], [900]],
            "values": [[1.0]] * 2,
            "label": [2.0, 3.0],
            "lot": [1, 2],
        }
    )
    thresholds = np.full((1000, histograms.MAX_BINS - 1), np.inf)
    thresholds[:, 0] = 0.5
    root = histograms.Tree.root(
        histograms.Rule(seed=(0, 0), depth=1, min_leaf=1, feature_share=1.0, unit=1.0)
    )
    chunks = [histograms.build_binned_chunk(batch, thresholds)]
    bins = histograms.Bins.of(thresholds)
    ((_, (_, weights, sums)),) = histograms.partial_sums(chunks, {0: root}, {}, bins)
    assert (weights.tolist(), sums.tolist()) == ([2, 1, 1], [5, 2, 3])


def test_calendar_model_grows_all_trees_in_shared_passes(
    spark, messy_data, trees_per_pass
):
    forests.calendar_model(spark, messy_data, n_settings=1)
    n_fits, max_depth = 5, 5
    assert (
        len(trees_per_pass) <= n_fits * max_depth
        and trees_per_pass.count(200) >= n_fits
    )


def test_boosted_model_cross_validates_hyperparameters_in_shared_passes(
    spark, messy_data, trees_per_pass
):
    boosting.tabular_boosted_model(
        spark,
        messy_data,
        space={"iterations": [2], "depth": [1], "rate": [0.1, 0.5, 1.0]},
    )
    assert trees_per_pass == [3, 3] * boosting.SEARCH_FOLDS + [1, 1]


def test_forest_pass_reads_deduplicated_feature_patterns_without_raw_labels(
    spark, monkeypatch
):
    train_df = FeatureLayout(["x"]).assemble(
        spark.range(4000).selectExpr("id % 30 AS x", "double(id % 30) AS y")
    )
    chunks = []
    original_deepen = growing.BinnedRows.deepen
    monkeypatch.setattr(growing, "MIN_ROWS_PER_TASK", 1000)
    monkeypatch.setattr(
        growing.BinnedRows,
        "deepen",
        lambda *args: chunks.extend(args[0].chunks.collect()) or original_deepen(*args),
    )
    replace(forests.TABULAR_FOREST, trees=2, depth=1).fit(train_df, "y")
    n_patterns, n_partition_boundaries = 30, 3
    assert (
        n_patterns
        <= sum(len(chunk["lengths"]) for chunk in chunks)
        <= n_patterns + n_partition_boundaries
    )
    assert not any("labels" in chunk for chunk in chunks)
    assert (
        sum(
            totals.real.sum() for chunk in chunks for totals in chunk["totals"].values()
        )
        == 4000
    )


def test_skewed_feature_pattern_is_balanced_across_partitions(spark, monkeypatch):
    train_df = FeatureLayout(["x"]).assemble(
        spark.range(4000).selectExpr("greatest(id - 3900, 1) AS x", "double(id) AS y")
    )
    monkeypatch.setattr(growing, "MIN_ROWS_PER_TASK", 1000)
    with growing.binned_rows(train_df, "features", "y") as binned:
        partition_sizes = [
            sum(len(chunk["labels"]) for chunk in partition)
            for partition in binned.chunks.glom().collect()
        ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1.5 * 4000 / len(
        partition_sizes
    )


def test_boosting_pass_freezes_gc_tracked_objects():
    root = histograms.Tree.root(
        histograms.Rule(seed=(0, 0), depth=1, min_leaf=1, feature_share=1.0, unit=1.0)
    )
    bins = histograms.Bins.of(np.full((1, histograms.MAX_BINS - 1), np.inf))
    n_tracked_before = len(gc.get_objects())
    try:
        list(histograms.partial_sums([], {0: root}, {0: []}, bins))
        assert len(gc.get_objects()) < n_tracked_before / 100
    finally:
        gc.unfreeze()
