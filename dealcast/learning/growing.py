"""Distributed level-wise training of many regression trees at once, with one pass over the data per level."""

import json
import math
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from dealcast.learning.histograms import (
    CELLS_PER_TASK,
    MAX_BINS,
    MAX_WEIGHT,
    Bins,
    Rule,
    Tree,
    best_splits,
    build_binned_chunk,
    partial_sums,
    hash_bin_patterns,
    thresholds_of,
    update_scores,
    with_totals,
)
from dealcast.sources.scratch import new_scratch_path, get_shared_folder

# As in MLlib, bin thresholds are computed from a sample of about this many rows. Trees are then fitted on all rows.
THRESHOLD_ROWS = 10_000
# Each task emits a histogram per tree and level, so use at most one task per core unless partitions get too large.
MIN_ROWS_PER_TASK = 20_000
MAX_VALUES_PER_TASK = 12_000_000
OVERHEAD_VALUES_PER_ROW = 8
# A chunk concatenates a few Arrow batches, up to a size limit in cells (rows times features).
BATCHES_PER_CHUNK = 2
CELLS_PER_CHUNK = 12_000_000
# Within these limits (cells counted across all tasks), histograms are merged on the driver to avoid a shuffle.
MAX_COLLECTED_TREES = 32
MAX_COLLECTED_CELLS = 2_000_000
# Boosting periodically adds finished trees to the cached scores, and checkpoints less often to truncate the lineage.
PASSES_PER_UPDATE = 12
UPDATES_PER_CHECKPOINT = 12


@dataclass
class BinnedRows:
    """Cached chunks of binned training rows, with the upper bounds of each feature's bins."""

    spark: SparkSession
    chunks: RDD
    thresholds: np.ndarray
    n_rows: int
    largest_label: float
    updates: int = 0

    def unit(self, max_abs_target: float) -> float:
        """Return the smallest power-of-two quantisation step that keeps the sum of all targets exact in a double."""
        return 2.0 ** (math.frexp(max_abs_target * self.n_rows * MAX_WEIGHT)[1] - 53)

    def deepen(
        self, trees: Mapping[int, Tree], finished: Mapping[int, Sequence[Tree]]
    ) -> dict[int, Tree]:
        """Grow all trees by one level in one pass. ``finished`` holds boosted trees not yet in the cached scores."""
        bins = Bins.of(self.thresholds)
        n_partitions = self.chunks.getNumPartitions()
        histograms = self.chunks.mapPartitions(
            partial(partial_sums, trees=trees, finished=finished, bins=bins)
        )
        find_splits = partial(best_splits, trees=trees, bins=bins)
        n_cells = sum(tree.cells(bins) for tree in trees.values())
        if (
            len(trees) <= MAX_COLLECTED_TREES
            and n_cells * n_partitions <= MAX_COLLECTED_CELLS
        ):
            splits = find_splits(histograms.collect())
        else:
            n_reducers = min(
                len(trees), max(n_partitions, math.ceil(n_cells / CELLS_PER_TASK))
            )
            splits = (
                histograms.partitionBy(n_reducers, int)
                .mapPartitions(find_splits)
                .collect()
            )
        return {key: Tree(trees[key].rule, *fields) for key, fields in splits}

    def forest(self, configs: Sequence[Rule]) -> list[Tree]:
        """Train one tree per config. A tree's row sample is the same at every level, so it is pre-aggregated once."""
        trees, samples = dict(enumerate(map(Tree.root, configs))), {
            config.sample(): config for config in configs
        }
        chunks = self.chunks.mapPartitions(
            partial(with_totals, samples=samples, bins=Bins.of(self.thresholds))
        )
        aggregated = replace(self, chunks=chunks.persist(StorageLevel.MEMORY_AND_DISK))
        try:
            while active_trees := {
                key: tree for key, tree in trees.items() if len(tree.open)
            }:
                trees |= aggregated.deepen(active_trees, {})
        finally:
            chunks.unpersist()
        return list(trees.values())

    def boost(
        self, lengths: Sequence[int], make_config: Callable[[int, int, float], Rule]
    ) -> Iterator[tuple[int, Tree]]:
        """Train boosted ensembles of the given lengths in shared passes, yielding (ensemble index, finished tree).

        ``make_config`` receives the ensemble index, the tree index and an upper bound on the absolute residuals.
        """
        residual_bounds = [self.largest_label] * len(lengths)
        tree_counts = [0] * len(lengths)
        trees = {
            key: Tree.root(make_config(key, 0, bound))
            for key, bound in enumerate(residual_bounds)
        }
        finished, n_passes = {key: [] for key in trees}, 0
        while trees:
            previous_chunks = self.chunks
            n_passes = n_passes + 1
            if n_passes % PASSES_PER_UPDATE == 0:
                self._update_scores({key: finished[key] for key in trees})
                finished = {key: [] for key in trees}
            trees = self.deepen(trees, finished)
            if previous_chunks is not self.chunks:
                previous_chunks.unpersist()
            for key in [key for key, tree in trees.items() if not len(tree.open)]:
                finished[key].append(tree := trees.pop(key))
                residual_bounds[key] += tree.rule.step * np.abs(tree.value).max()
                tree_counts[key] += 1
                if tree_counts[key] < lengths[key]:
                    trees[key] = Tree.root(
                        make_config(key, tree_counts[key], residual_bounds[key])
                    )
                yield key, tree

    def _update_scores(self, finished: Mapping[int, Sequence[Tree]]) -> None:
        broadcast_trees = self.spark.sparkContext.broadcast(cloudpickle.dumps(finished))
        bins = Bins.of(self.thresholds)
        scored_chunks = self.chunks.map(
            lambda chunk: update_scores(
                chunk, pickle.loads(broadcast_trees.value), bins
            )
        )
        self.chunks, self.updates = (
            scored_chunks.persist(StorageLevel.MEMORY_AND_DISK),
            self.updates + 1,
        )
        if self.updates % UPDATES_PER_CHECKPOINT == 0:
            get_shared_folder(self.spark)
            self.chunks.checkpoint()

    def save(
        self,
        kind: str,
        trees: Sequence[Tree],
        weights: Sequence[float],
        parameters: Mapping,
    ) -> str:
        """Write the trees as an MLlib ensemble and return its scratch path. Node impurities are unknown, so are NaN."""
        spark = self.spark
        path = new_scratch_path(self.spark, "trees")

        def build_metadata(class_name: str, params: Mapping) -> str:
            header = {
                "class": f"org.apache.spark.ml.regression.{class_name}",
                "uid": class_name,
                "sparkVersion": spark.version,
            }
            sizes = {"numFeatures": len(self.thresholds), "numTrees": len(trees)}
            return json.dumps(
                {
                    **header,
                    **sizes,
                    "timestamp": 0,
                    "paramMap": params,
                    "defaultParamMap": {},
                }
            )

        tree_ids = pa.array(range(len(trees)), pa.int32())
        node_arrays = {
            name: [getattr(tree, name) for tree in trees] for name in _NODE_FIELDS
        }
        node_arrays["threshold"] = [
            self.thresholds[tree.feature, tree.bin % MAX_BINS] for tree in trees
        ]
        nodes_df = spark.createDataFrame(pa.table({"treeID": tree_ids, **node_arrays}))
        nodes_df = nodes_df.select(
            "treeID", F.posexplode(F.arrays_zip(*node_arrays)).alias("id", "node")
        )
        nodes_df.selectExpr("treeID", _NODE_DATA).write.parquet(f"{path}/data")
        tree_metadata = [build_metadata("DecisionTreeRegressionModel", {})] * len(trees)
        trees_df = spark.createDataFrame(
            pa.table(
                {"treeID": tree_ids, "metadata": tree_metadata, "weights": weights}
            )
        )
        trees_df.coalesce(1).write.parquet(f"{path}/treesMetadata")
        ensemble_metadata = F.lit(build_metadata(kind, parameters))
        spark.range(1, numPartitions=1).select(ensemble_metadata).write.text(
            f"{path}/metadata"
        )
        return path


_NODE_FIELDS = ("left", "feature", "gain", "weight", "value")
_NODE_DATA = """struct(
    id, node.value AS prediction, double('NaN') AS impurity,
    array(node.weight, node.weight * node.value, double('NaN')) AS impurityStats, bigint(node.weight) AS rawCount,
    if(node.left = id, -1D, node.gain) AS gain,
    int(if(node.left = id, -1, node.left)) AS leftChild, int(if(node.left = id, -1, node.left + 1)) AS rightChild,
    struct(
        int(node.feature) AS featureIndex, array(node.threshold) AS leftCategoriesOrThreshold, -1 AS numCategories
    ) AS split
) AS nodeData"""


def _compute_bin_thresholds(
    sample_df: DataFrame, n_rows: int, n_features: int
) -> np.ndarray:
    nonzero_df = sample_df.select(F.inline(F.arrays_zip("indices", "values"))).filter(
        F.col("values") != 0
    )
    values_by_feature = nonzero_df.groupBy("indices").agg(F.collect_list("values")).rdd
    thresholds = np.full((n_features, MAX_BINS - 1), np.inf)
    for feature, feature_thresholds in values_by_feature.mapValues(
        partial(thresholds_of, n_rows=n_rows)
    ).collect():
        thresholds[feature, : len(feature_thresholds)] = feature_thresholds
    return thresholds


@contextmanager
def binned_rows(rows: DataFrame, features: str, label: str) -> Iterator[BinnedRows]:
    """Bin the rows and cache them until the context exits. Sampling depends on each row's position in ``rows``."""
    vector = F.unwrap_udt(features)
    flat_df = rows.select(
        F.coalesce(vector["size"], F.size(vector["values"])).alias("width"),
        F.coalesce(
            vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1)
        ).alias("indices"),
        vector["values"].alias("values"),
        F.coalesce(F.col(label).cast("double"), F.lit(math.nan)).alias("label"),
        F.xxhash64(F.monotonically_increasing_id()).alias("lot"),
    )
    agg_exprs = (
        F.count("*"),
        F.max("width"),
        F.sum(F.size("values")),
        F.max(F.abs("label")),
    )
    n_rows, n_features, n_values, max_abs_label = flat_df.agg(*agg_exprs).first()
    if not n_rows or not math.isfinite(max_abs_label):
        raise ValueError(f"a fit needs rows, all with a finite {label}")
    sample_df = flat_df.filter(F.pmod("lot", F.lit(n_rows)) < THRESHOLD_ROWS)
    thresholds = _compute_bin_thresholds(
        sample_df, sample_df.count() if n_rows > THRESHOLD_ROWS else n_rows, n_features
    )

    def add_pattern_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "pattern", pa.array(hash_bin_patterns(batch, thresholds))
            )

    def serialize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in batched(batches, BATCHES_PER_CHUNK):
            for batch in (
                pa.Table.from_batches(group)
                .combine_chunks()
                .to_batches(math.ceil(CELLS_PER_CHUNK / n_features))
            ):
                yield pa.record_batch(
                    {"chunk": [pickle.dumps(build_binned_chunk(batch, thresholds))]}
                )

    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(
        (n_values + n_rows * OVERHEAD_VALUES_PER_ROW) / MAX_VALUES_PER_TASK / n_cores
    )
    n_partitions = min(math.ceil(n_rows / MIN_ROWS_PER_TASK), tasks_per_core * n_cores)
    # Co-locate rows with the same bin pattern. The row hash ("lot") salts skewed patterns across partitions.
    keyed_df = flat_df.mapInArrow(
        add_pattern_hash,
        StructType([*flat_df.schema, StructField("pattern", IntegerType())]),
    )
    partitioned_df = keyed_df.repartitionByRange(
        n_partitions, "pattern", "lot"
    ).sortWithinPartitions("pattern")
    serialized_df = (
        partitioned_df if n_partitions > 1 else flat_df.repartition(1)
    ).mapInArrow(serialize_chunks, "chunk binary")
    chunks = serialized_df.rdd.map(lambda row: pickle.loads(row.chunk)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    binned = BinnedRows(rows.sparkSession, chunks, thresholds, n_rows, max_abs_label)
    try:
        yield binned
    finally:
        binned.chunks.unpersist()
