"""Random forests and gradient boosting. All learners produce MLlib models."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.concurrency import run_concurrently
from dealcast.learning.growing import BinnedRows, binned_rows
from dealcast.learning.histograms import Rule, Tree
from dealcast.learning.training import FEATURES, PREDICTION
from dealcast.sources.scratch import new_scratch_path

# Boosting runs a Spark job per tree level, so the overhead of small tasks outweighs the extra parallelism.
BOOSTING_ROWS_PER_TASK = 5000
# Memory budget for node statistics, which limits how many nodes a forest splits per pass over the data.
FOREST_MEMORY_MB = 512
# Forests at least this deep cache each row's node ID per tree, to avoid traversing from the root on every pass.
CACHED_DEPTH = 10
# If a boosting run ends before early stopping triggers, restart it with this many times more iterations.
RESTART_GROWTH_FACTOR = 4
# A warm-started run is re-evaluated each time its tree count grows by this factor.
WARM_START_GROWTH_FACTOR = 2

_SAMPLING_FRACTIONS = tuple(step / 20 for step in range(1, 21))

# Hyperparameter spaces for random search.
FOREST_SPACE = {
    "trees": (100, 200, 400),
    "feature_share": _SAMPLING_FRACTIONS,
    "min_leaf": range(1, 21),
    "bootstrap": (True, False),
}
BOOSTING_SPACE = {
    "iterations": (100, 200, 400),
    "rate": (0.001, 0.01, 0.1, 0.5, 1.0),
    "depth": range(1, 11),
    "min_leaf": range(1, 21),
    "row_share": _SAMPLING_FRACTIONS,
    "feature_share": _SAMPLING_FRACTIONS,
    "loss": ("squared", "absolute"),
}


# To list a new model's parameters, PySpark evaluates every attribute except plain properties. For ``trees`` that takes
# about a hundred JVM calls per tree, so these subclasses override it as a plain property.
class _ForestModel(RandomForestRegressionModel):
    trees = property(lambda self: super().trees)


class _BoostedModel(GBTRegressionModel):
    trees = property(lambda self: super().trees)


class _ForestRegressor(RandomForestRegressor):
    _create_model = staticmethod(_ForestModel)


class _BoostedRegressor(GBTRegressor):
    _create_model = staticmethod(_BoostedModel)


def _subset_strategy(fraction: float) -> str:
    return "all" if fraction >= 1 else str(fraction)


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters."""

    trees: int = 30
    depth: int = 8
    min_leaf: int = 1
    feature_share: float = 1.0
    bootstrap: bool = True
    seed: int = 0

    def estimator(self, label: str) -> RandomForestRegressor:
        return _ForestRegressor(
            labelCol=label,
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf,
            featureSubsetStrategy=_subset_strategy(self.feature_share),
            bootstrap=self.bootstrap,
            maxMemoryInMB=FOREST_MEMORY_MB,
            cacheNodeIds=self.depth >= CACHED_DEPTH,
            checkpointInterval=10,
            seed=self.seed,
        )

    def fit(
        self, train_df: DataFrame, label: str, output_col: str = PREDICTION
    ) -> Model:
        return self.estimator(label).setPredictionCol(output_col).fit(train_df)


def _build_tree_config(
    config: "Forest | Boosting", tree_index: int, unit: float, **tree_options
) -> Rule:
    if config.depth < 0 or config.min_leaf < 1 or config.feature_share <= 0:
        raise ValueError(
            f"depth, min_leaf or feature_share is out of range in {config}"
        )
    seed = (config.seed % 2**64, tree_index)
    return Rule(
        seed, config.depth, config.min_leaf, config.feature_share, unit, **tree_options
    )


def _build_ensemble_model(
    model_cls: type[Model], binned: BinnedRows, trees: Sequence[Tree], params: Mapping
) -> Model:
    """Build a ``model_cls`` instance from the trees, bypassing PySpark's ``load``, which would evaluate ``trees``."""
    path = binned.save(
        model_cls.__base__.__name__, trees, [tree.rule.step for tree in trees], params
    )
    model = model_cls(model_cls.__base__.read()._jread.load(path))
    model._transfer_params_from_java()
    return model


def _tree_parameters(config: "Forest | Boosting", label: str, output_col: str) -> dict:
    return {
        "labelCol": label,
        "predictionCol": output_col,
        "impurity": "variance",
        "maxDepth": config.depth,
        "minInstancesPerNode": config.min_leaf,
        "featureSubsetStrategy": _subset_strategy(config.feature_share),
        "seed": config.seed,
    }


@dataclass(frozen=True)
class BinnedForest(Forest):
    """A random forest optimized for many trees and sparse or low-cardinality features.

    MLlib scans every sampled feature of every row and stores a weight per row and tree. This version scans only
    non-zero features, once for rows with identical bins, and stores nothing per tree. The split criterion is the same.
    """

    def fit(
        self, train_df: DataFrame, label: str, output_col: str = PREDICTION
    ) -> Model:
        return self.fit_together([self], train_df, label, output_col)[0]()

    @staticmethod
    def fit_together(
        configs: Sequence["BinnedForest"],
        train_df: DataFrame,
        label: str,
        output_col: str = PREDICTION,
        features_col: str = FEATURES,
    ) -> list[Callable[[], RandomForestRegressionModel]]:
        """Fit all configs in one pass per tree level, and return a lazy model builder for each."""
        with binned_rows(train_df, features_col, label) as binned:
            trees = iter(
                binned.forest(
                    [
                        tree_config
                        for config in configs
                        for tree_config in config.rules(binned)
                    ]
                )
            )
        forests = [(config, list(islice(trees, config.trees))) for config in configs]
        return [
            partial(config.model, binned, forest, features_col, label, output_col)
            for config, forest in forests
        ]

    def rules(self, binned: BinnedRows) -> list[Rule]:
        unit = binned.unit(binned.largest_label)
        return [
            _build_tree_config(self, index, unit, bootstrap=self.bootstrap)
            for index in range(self.trees)
        ]

    def model(
        self,
        binned: BinnedRows,
        trees: Sequence[Tree],
        features_col: str,
        label: str,
        output_col: str,
    ) -> RandomForestRegressionModel:
        params = {
            "featuresCol": features_col,
            "numTrees": self.trees,
            "bootstrap": self.bootstrap,
        }
        return _build_ensemble_model(
            _ForestModel,
            binned,
            trees,
            _tree_parameters(self, label, output_col) | params,
        )


@dataclass(frozen=True)
class SparseForest(BinnedForest):
    """A forest without bootstrapping for high-dimensional sparse vectors, such as one-hot encoded cities.

    A feature that is non-zero in fewer than ``min_leaf`` rows can never split a node. Such features are dropped first,
    so that each node samples only from usable features.
    """

    bootstrap: bool = False
    # The usable features depend on the minimum leaf size, so configs cannot share their binned rows.
    fit_together = None

    def fit(
        self, train_df: DataFrame, label: str, output_col: str = PREDICTION
    ) -> PipelineModel:
        nonzero_counts = (
            train_df.select(Summarizer.numNonZeros(F.col(FEATURES)))
            .first()[0]
            .toArray()
        )
        usable_indices = [
            index
            for index, count in enumerate(nonzero_counts)
            if count >= self.min_leaf
        ] or [0]
        slicer = VectorSlicer(
            inputCol=FEATURES,
            outputCol=f"_{output_col}_features",
            indices=usable_indices,
        )
        (build,) = BinnedForest.fit_together(
            [self], slicer.transform(train_df), label, output_col, slicer.getOutputCol()
        )
        return PipelineModel([slicer, build()])


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted tree hyperparameters. The first tree has weight 1, and later trees have weight ``rate``."""

    iterations: int = 500
    rate: float = 0.01
    depth: int = 4
    min_leaf: int = 1
    row_share: float = 1.0
    feature_share: float = 1.0
    loss: str = "squared"
    seed: int = 0

    @property
    def passes(self) -> int:
        """The maximum number of passes over the training data: one per level of every tree."""
        return self.iterations * self.depth

    def fit(
        self, train_df: DataFrame, label: str, output_col: str = PREDICTION
    ) -> GBTRegressionModel:
        return _BoostedRegressor(
            labelCol=label,
            predictionCol=output_col,
            maxIter=self.iterations,
            # Under squared loss MLlib fits each tree to twice the residual.
            stepSize=self.rate / 2 if self.loss == "squared" else self.rate,
            lossType=self.loss,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=_subset_strategy(self.feature_share),
            seed=self.seed,
        ).fit(train_df)

    def ever_longer(
        self, train_df: DataFrame, label: str, num_trees: int
    ) -> Iterator[GBTRegressionModel]:
        """Yield models from ``num_trees`` to full size. MLlib has no warm start, but refits reproduce earlier trees."""
        while num_trees < self.iterations:
            yield replace(self, iterations=num_trees).fit(train_df, label)
            num_trees *= RESTART_GROWTH_FACTOR
        yield self.fit(train_df, label)


@dataclass(frozen=True)
class BinnedBoosting(Boosting):
    """Boosting for long runs and hyperparameter searches. Scans only non-zero features; configs can share passes."""

    def fit(
        self, train_df: DataFrame, label: str, output_col: str = PREDICTION
    ) -> GBTRegressionModel:
        return self.fit_together([self], train_df, label, output_col)[0]()

    @staticmethod
    def fit_together(
        configs: Sequence["BinnedBoosting"],
        train_df: DataFrame,
        label: str,
        output_col: str = PREDICTION,
    ) -> list[Callable[[], GBTRegressionModel]]:
        """Fit all configs in as many passes as the longest run needs, and return a lazy model builder for each."""
        ensembles = [[] for _ in configs]
        tree_counts = [config.iterations for config in configs]
        with binned_rows(train_df, FEATURES, label) as binned:
            for i, tree in binned.boost(
                tree_counts, lambda i, *tree_args: configs[i].rule(binned, *tree_args)
            ):
                ensembles[i].append(tree)
        return [
            partial(config.model, binned, ensembles[i], label, output_col)
            for i, config in enumerate(configs)
        ]

    def ever_longer(
        self, train_df: DataFrame, label: str, num_trees: int
    ) -> Iterator[GBTRegressionModel]:
        """Yield models from ``num_trees`` to full size, lazily resuming a single boosting run."""
        trees = []
        with binned_rows(train_df, FEATURES, label) as binned:
            for _, tree in binned.boost(
                [self.iterations], lambda _, *tree_args: self.rule(binned, *tree_args)
            ):
                trees.append(tree)
                if len(trees) == min(num_trees, self.iterations):
                    yield self.model(binned, trees, label, PREDICTION)
                    num_trees *= WARM_START_GROWTH_FACTOR

    def rule(self, binned: BinnedRows, tree_index: int, max_residual: float) -> Rule:
        if (
            self.loss not in ("squared", "absolute")
            or not 0 < self.row_share <= 1
            or self.rate <= 0
        ):
            raise ValueError(f"loss, row_share or rate is out of range in {self}")
        use_signs = tree_index > 0 and self.loss == "absolute"
        step_size = float(self.rate if tree_index else 1)
        unit = binned.unit(1 if use_signs else max_residual)
        return _build_tree_config(
            self,
            tree_index,
            unit,
            row_share=self.row_share,
            signs=use_signs,
            step=step_size,
        )

    def model(
        self, binned: BinnedRows, trees: Sequence[Tree], label: str, output_col: str
    ) -> GBTRegressionModel:
        params = {
            "maxIter": self.iterations,
            "lossType": self.loss,
            "subsamplingRate": float(self.row_share),
        }
        params["stepSize"] = self.rate / (2 if self.loss == "squared" else 1)
        return _build_ensemble_model(
            _BoostedModel,
            binned,
            trees,
            _tree_parameters(self, label, output_col) | params,
        )


def fit_multi_output_model(
    config: Forest | Boosting, df: DataFrame, output_cols: Mapping[str, str]
) -> PipelineModel:
    """Fit one model per target column concurrently. ``output_cols`` maps each target to its prediction column."""
    return PipelineModel(
        run_concurrently(
            df.sparkSession, lambda cols: config.fit(df, *cols), output_cols.items()
        )
    )


def rank_feature_importances(
    model: RandomForestRegressionModel, feature_names: Sequence[str]
) -> dict[str, float]:
    """Return each feature's share of the forest's total squared error reduction, sorted descending, then by name.

    MLlib's importances weight all trees equally regardless of their gain, so this aggregates the saved nodes instead.
    """
    spark = SparkSession.active()
    model.save(path := new_scratch_path(spark, "forest"))
    splits_df = (
        spark.read.parquet(f"{path}/data")
        .select("nodeData.*")
        .filter(F.col("leftChild") >= 0)
    )
    weighted_gain = F.sum(
        (F.col("gain") * F.col("impurityStats")[0]).cast("decimal(38, 15)")
    )
    gain_by_feature = dict(
        splits_df.groupBy("split.featureIndex").agg(weighted_gain).collect()
    )
    total_gain = sum(gain_by_feature.values()) or 1
    importances = [
        (name, float(gain_by_feature.get(i, 0) / total_gain))
        for i, name in enumerate(feature_names)
    ]
    return dict(sorted(importances, key=lambda pair: (-pair[1], pair[0])))


def staged_mse(model: GBTRegressionModel, df: DataFrame) -> list[float]:
    """Compute the mean squared error after each boosting iteration in one pass. Return [] if ``df`` is empty."""
    return [] if df.isEmpty() else list(model.evaluateEachIteration(df, "squared"))


def find_best_iteration(losses: Sequence[float], patience: int) -> tuple[int, bool]:
    """Return the best iteration (1-based) and whether ``patience`` consecutive non-improving ones ended the search."""
    best_index = 0
    for index, loss in enumerate(losses):
        if loss < losses[best_index]:
            best_index = index
        elif index - best_index >= patience:
            return best_index + 1, True
    return best_index + 1, False


def truncate_ensemble(model: GBTRegressionModel, num_trees: int) -> GBTRegressionModel:
    """Return a model with only the first ``num_trees`` trees. The required constructor exists only on the JVM side."""
    jvm = SparkSession.active()._jvm
    java_model = model._java_obj
    trees = java_model.trees()[:num_trees]
    weights = java_model.treeWeights()[:num_trees]
    truncated = jvm.org.apache.spark.ml.regression.GBTRegressionModel(
        model.uid, trees, weights, model.numFeatures
    )
    return model._copyValues(
        _BoostedModel(java_model.copyValues(truncated, model._empty_java_param_map()))
    )


def fit_with_early_stopping(
    config: Boosting,
    train_df: DataFrame,
    holdout_df: DataFrame,
    label: str,
    patience: int,
) -> GBTRegressionModel:
    """Boost until the holdout error has not improved for ``patience`` iterations, and return the best model.

    The run is extended until early stopping triggers. An empty holdout cannot show improvement, so it gives one tree.
    """
    if holdout_df.isEmpty():
        return replace(config, iterations=1).fit(train_df, label)
    with closing(
        config.ever_longer(train_df, label, RESTART_GROWTH_FACTOR * patience)
    ) as models:
        for model in models:
            best_iteration, should_stop = find_best_iteration(
                staged_mse(model, holdout_df), patience
            )
            if should_stop:
                break
    return truncate_ensemble(model, best_iteration)
