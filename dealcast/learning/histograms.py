"""Task-level tree training: bin rows, aggregate histograms per node, and select the best splits.

Only the non-zero features of a row are visited. Targets are quantised to fixed-point integers, so the sums are exact
and splits do not depend on partitioning or task completion order.
"""

import gc
import math
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need dealcast installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BIN_BITS = 5
MAX_BINS = 2**_BIN_BITS
# Approximate number of histogram cells a task builds at a time.
CELLS_PER_TASK = 4_000_000

# At this many rows per pattern or more, a segmented sum (reduceat) is faster than a scatter-add (add.at).
_LONG_RUN = 8
# A worker's garbage collector tracks this many objects only while its imported modules are not yet frozen.
_MANY_OBJECTS = 20_000
_LOT_BITS = 16
# Exclusive upper bound on a row's Poisson bootstrap weight.
MAX_WEIGHT = 12
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(MAX_WEIGHT)])
_LOTS_PER_WEIGHT = np.diff(np.rint(_POISSON_CDF * 2**_LOT_BITS), prepend=0).astype(int)


def thresholds_of(non_zeros: Iterable[float], n_rows: int) -> list[float]:
    """Return a feature's bin thresholds as in MLlib: all midpoints if few, else those nearest to the quantiles."""
    values = np.array(non_zeros, float)
    values, counts = np.unique(
        np.pad(values, (0, n_rows - len(values))), return_counts=True
    )
    midpoints = ((values[:-1] + values[1:]) / 2).tolist()
    if len(midpoints) < MAX_BINS:
        return midpoints
    thresholds = []
    cumulative = np.cumsum(counts).tolist()
    for midpoint, count, next_count in zip(
        midpoints, cumulative[:-1], cumulative[1:], strict=True
    ):
        target_count = (len(thresholds) + 1) * n_rows / MAX_BINS
        if abs(count - target_count) < abs(next_count - target_count):
            thresholds.append(midpoint)
    return thresholds


class Bins(NamedTuple):
    """Each feature's bin count and the index of the bin that contains zero."""

    sizes: np.ndarray
    zero: np.ndarray

    @classmethod
    def of(cls, thresholds: np.ndarray) -> "Bins":
        return cls(
            np.isfinite(thresholds).sum(axis=1) + 1,
            (thresholds < 0).sum(axis=1).astype(np.uint8),
        )


def _bin_values(
    batch, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, feature and bin index of each value in an Arrow batch of vectors."""
    lengths = batch["values"].value_lengths().to_numpy()
    feature, value = (
        batch[name].flatten().to_numpy() for name in ("indices", "values")
    )
    bin_ids = np.zeros(len(value), np.intp)
    step = MAX_BINS
    while step := step // 2:
        bin_ids += step * (thresholds[feature, bin_ids + step - 1] < value)
    return np.repeat(np.arange(len(lengths)), lengths), feature, bin_ids


def hash_bin_patterns(batch, thresholds: np.ndarray) -> np.ndarray:
    """Hash each row's bin pattern. The hash is only used to co-locate rows, so collisions do not affect results."""
    row, feature, bin_ids = _bin_values(batch, thresholds)
    bin_hashes = np.random.default_rng(0).integers(
        2**31, size=(len(thresholds), MAX_BINS), dtype=np.int32
    )
    bin_hashes[np.arange(len(bin_hashes)), Bins.of(thresholds).zero] = 0
    hashes = np.zeros(len(batch), np.int32)
    np.add.at(hashes, row, bin_hashes[feature, bin_ids])
    return hashes


def build_binned_chunk(batch, thresholds: np.ndarray) -> dict:
    """Convert an Arrow batch of vectors, labels and row hashes to arrays. Identically binned rows share a pattern."""
    row, feature, bin_ids = _bin_values(batch, thresholds)
    zero_bins = Bins.of(thresholds).zero
    matrix = np.tile(zero_bins, (len(batch), 1))
    matrix[row, feature] = bin_ids
    patterns, pattern_ids, counts = np.unique(
        matrix.view(f"V{len(zero_bins)}").ravel(),
        return_inverse=True,
        return_counts=True,
    )
    patterns = patterns.view(np.uint8).reshape(-1, len(zero_bins))
    order = np.argsort(pattern_ids)
    nonzero_mask = patterns != zero_bins
    index_dtype = np.min_scalar_type(len(zero_bins))
    return {
        "lengths": nonzero_mask.sum(axis=1).astype(index_dtype),
        "features": nonzero_mask.nonzero()[1].astype(index_dtype),
        "bins": patterns[nonzero_mask],
        "copies": counts.astype(np.min_scalar_type(len(order))),
        "labels": batch["label"].to_numpy()[order],
        "lots": batch["lot"].to_numpy().view(np.uint64)[order],
        "scores": {},
    }


class Rule(NamedTuple):
    """Settings for one tree. ``seed`` controls row and feature sampling; ``unit`` is the target quantisation step.

    The tree fits the residuals of earlier trees, or their signs if ``signs`` is set. ``step`` is the learning rate.
    """

    seed: tuple[int, int]
    depth: int
    min_leaf: int
    feature_share: float
    unit: float
    bootstrap: bool = False
    row_share: float = 1.0
    signs: bool = False
    step: float = 1.0

    def sample(self) -> tuple:
        """Return a key shared by configs that sample the same rows with the same targets."""
        seed = self.seed if self.bootstrap or self.row_share < 1 else None
        return seed, self.bootstrap, self.row_share, self.signs, self.unit

    def n_features(self, bins: Bins) -> int:
        return min(math.ceil(self.feature_share * len(bins.sizes)), len(bins.sizes))


class Tree(NamedTuple):
    """A tree after ``level`` passes. ``open`` holds the nodes that can still be split.

    A row goes to node ``left``, or to ``left + 1`` if its ``feature`` is above ``bin``. Leaves point to themselves.
    """

    rule: Rule
    level: int
    open: np.ndarray
    left: np.ndarray
    feature: np.ndarray
    bin: np.ndarray
    gain: np.ndarray
    weight: np.ndarray
    value: np.ndarray

    @classmethod
    def root(cls, config: Rule) -> "Tree":
        return cls(
            config,
            0,
            *np.zeros((3, 1), np.intp),
            np.full(1, MAX_BINS, np.uint8),
            *np.zeros((3, 1)),
        )

    def cells(self, bins: Bins) -> float:
        """Estimate the number of histogram cells for the open nodes."""
        return len(self.open) * (
            1 + self.rule.n_features(bins) * bins.sizes.sum() / len(bins.sizes)
        )

    def candidates(self, bins: Bins) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sampled (open node, feature) pairs and their histogram offsets, which follow the node totals."""
        shape = (len(self.open), len(bins.sizes))
        n_sampled = self.rule.n_features(bins)
        draws = np.random.default_rng([*self.rule.seed, self.level + 1]).random(shape)
        node, feature = np.divmod(
            np.flatnonzero(
                draws <= np.partition(draws, n_sampled - 1)[:, [n_sampled - 1]]
            ),
            shape[1],
        )
        return node, feature, np.concatenate([[shape[0]], bins.sizes[feature]]).cumsum()

    def deeper(self, feature, split_bin, gain, node_stats, left_stats) -> "Tree":
        """Return the tree grown by one level, applying each open node's best split if its gain is positive."""
        config, n_nodes = self.rule, len(self.left)
        to_split = np.flatnonzero((gain > 0) & (self.level < config.depth))
        weight, target_sum = np.stack(
            [left_stats[:, to_split], (node_stats - left_stats)[:, to_split]], axis=2
        ).reshape(2, -1)
        children = np.arange(n_nodes, n_nodes + len(weight))
        zeros = np.zeros(len(weight), np.uint8)
        child_fields = (
            children,
            zeros,
            zeros + MAX_BINS,
            zeros,
            weight,
            target_sum / weight * config.unit,
        )
        open_nodes = children[
            (weight >= 2 * config.min_leaf) & (self.level + 1 < config.depth)
        ]
        tree = Tree(
            config,
            self.level + 1,
            open_nodes,
            *map(np.concatenate, zip(self[3:], child_fields, strict=True)),
        )
        if self.level == 0:
            tree.weight[0], tree.value[0] = (
                node_stats[0, 0],
                node_stats[1, 0] / max(node_stats[0, 0], 1) * config.unit,
            )
        parents = self.open[to_split]
        tree.left[parents], tree.feature[parents] = children[::2], feature[to_split]
        tree.bin[parents], tree.gain[parents] = (
            split_bin[to_split],
            gain[to_split] * config.unit**2,
        )
        return tree


class _BinPatterns:
    """A chunk's bin patterns, expanded to a dense matrix for tree traversal."""

    def __init__(self, chunk: dict, bins: Bins):
        self.chunk = chunk
        self.places = np.arange(len(chunk["lengths"]))
        self.owner = np.repeat(self.places, chunk["lengths"])
        self.feature = chunk["features"].astype(np.intp)
        if "copies" in chunk:
            self.starts = np.cumsum(chunk["copies"], dtype=np.intp) - chunk["copies"]
            self.of_row = np.repeat(self.places, chunk["copies"])
        self.matrix = np.repeat(bins.zero, len(self.places))
        self.matrix[self.feature * len(self.places) + self.owner] = chunk["bins"]

    def nodes(self, tree: Tree) -> np.ndarray:
        offsets = tree.feature * len(self.places)
        node = tree.left[0] + (
            self.matrix[offsets[0] : offsets[0] + len(self.places)] > tree.bin[0]
        )
        # Adding a bin index above the split bin carries into the node index bits, which selects the right child.
        packed_splits = (tree.left << _BIN_BITS) + (
            MAX_BINS - 1 - np.minimum(tree.bin, MAX_BINS - 1)
        )
        for _ in range(1, tree.level):
            cell_ids = offsets.take(node)
            cell_ids += self.places
            node = packed_splits.take(node)
            node += self.matrix.take(cell_ids)
            node >>= _BIN_BITS
        return node

    def scores(self, key: int, finished: Sequence[Tree]) -> np.ndarray:
        """Return an ensemble's prediction per pattern: its cached scores plus those of newly finished trees."""
        cached_scores = self.chunk["scores"].get(key, np.zeros(len(self.places)))
        return sum(
            ((tree.rule.step * tree.value)[self.nodes(tree)] for tree in finished),
            cached_scores,
        )

    def totals(
        self,
        config: Rule,
        scores: np.ndarray | None,
        poisson_weights: np.ndarray | None,
    ) -> np.ndarray:
        """Return each pattern's sampled row count (real part) and target sum (imaginary part) as a complex number."""
        if "totals" in self.chunk:
            # An unpickled array has its own copy of the dtype, which triggers a slow path in ``np.add.at``.
            return self.chunk["totals"][config.sample()].view(complex)
        targets = (
            self.chunk["labels"]
            if scores is None
            else self.chunk["labels"] - scores[self.of_row]
        )
        row_stats = np.ones(len(targets), complex)
        if config.bootstrap:
            row_stats.real = poisson_weights[self._draws(config)]
        elif config.row_share < 1:
            row_stats.real = self._draws(config) < math.ceil(
                config.row_share * 2**_LOT_BITS
            )
        row_stats.imag = row_stats.real * np.rint(
            (np.copysign(1, targets) if config.signs else targets) * (1 / config.unit)
        )
        if len(row_stats) >= _LONG_RUN * len(self.places):
            return np.add.reduceat(row_stats, self.starts)
        totals = np.zeros(len(self.places), complex)
        np.add.at(totals, self.of_row, row_stats)
        return totals

    def _draws(self, config: Rule) -> np.ndarray:
        multiplier = (
            np.random.SeedSequence(config.seed).generate_state(1, np.uint64) | 1
        )
        return (self.chunk["lots"] * multiplier >> 64 - _LOT_BITS).view(np.int64)


class _Histogram:
    """One task's partial histogram for the open nodes of a tree."""

    def __init__(self, tree: Tree, bins: Bins):
        node, feature, offsets = tree.candidates(bins)
        self.tree = tree
        self.width = len(bins.sizes)
        self.cells = np.zeros(offsets[-1], complex)
        # All closed nodes map to one extra slot with no features. A start offset of 0 marks an unsampled feature.
        self.place = np.full(len(tree.left), len(tree.open))
        self.place[tree.open] = np.arange(len(tree.open))
        self.start = np.zeros((len(tree.open) + 1) * self.width, np.int32)
        self.start[node * self.width + feature] = offsets[:-1]

    def add(self, patterns: _BinPatterns, totals: np.ndarray) -> None:
        closed_slot = len(self.tree.open)
        slots = np.maximum(
            self.place[patterns.nodes(self.tree)], closed_slot * (totals.real == 0)
        )
        node_totals = np.zeros(closed_slot + 1, complex)
        np.add.at(node_totals, slots, totals)
        self.cells[:closed_slot] += node_totals[:closed_slot]
        node_feature_ids = (slots * self.width).take(patterns.owner)
        node_feature_ids += patterns.feature
        offsets = self.start.take(node_feature_ids)
        sampled = np.flatnonzero(offsets > 0)
        cell_ids = offsets.take(sampled) + patterns.chunk["bins"].take(sampled)
        np.add.at(self.cells, cell_ids, totals.take(patterns.owner.take(sampled)))

    def filled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a bitmap of the non-empty cells, with the weights and target sums of those cells."""
        nonempty_mask = self.cells.real > 0
        cells = self.cells[np.flatnonzero(nonempty_mask)]
        weight_dtype = np.min_scalar_type(int(cells.real.max(initial=0)))
        return (
            np.packbits(nonempty_mask),
            cells.real.astype(weight_dtype),
            cells.imag.astype(np.int64),
        )


def _group_trees(trees: Mapping[int, Tree], bins: Bins) -> Iterable[list[int]]:
    groups, n_cells = {}, 0
    for key, tree in trees.items():
        groups.setdefault(n_cells // CELLS_PER_TASK, []).append(key)
        n_cells += tree.cells(bins)
    return groups.values()


def update_scores(
    chunk: dict, finished: Mapping[int, Sequence[Tree]], bins: Bins
) -> dict:
    """Return the chunk with finished trees added to their ensembles' scores. Other ensembles' scores are dropped."""
    patterns = _BinPatterns(chunk, bins)
    return chunk | {
        "scores": {key: patterns.scores(key, trees) for key, trees in finished.items()}
    }


def _poisson_weights(configs: Iterable[Rule]) -> np.ndarray | None:
    """Return a lookup table from random draw to bootstrap weight, or None if no config uses bootstrapping."""
    return (
        np.repeat(np.arange(float(MAX_WEIGHT)), _LOTS_PER_WEIGHT)
        if any(config.bootstrap for config in configs)
        else None
    )


def with_totals(
    chunks: Iterable[dict], samples: Mapping[tuple, Rule], bins: Bins
) -> Iterator[dict]:
    """Pre-aggregate each chunk's rows into totals per sample and pattern, unless that would use more memory.

    Aggregated chunks with few patterns are merged.
    """
    poisson_weights = _poisson_weights(samples.values())
    buffer = []

    def flush_buffer() -> dict:
        lengths, features, bin_ids, totals = map(np.hstack, zip(*buffer, strict=True))
        buffer.clear()
        totals_by_sample = dict(zip(samples, totals, strict=True))
        return {
            "lengths": lengths,
            "features": features,
            "bins": bin_ids,
            "totals": totals_by_sample,
        }

    for chunk in chunks:
        if len(samples) * len(chunk["lengths"]) > len(chunk["labels"]):
            yield chunk
            continue
        patterns = _BinPatterns(chunk, bins)
        totals = np.stack(
            [
                patterns.totals(config, None, poisson_weights)
                for config in samples.values()
            ]
        )
        buffer.append((chunk["lengths"], chunk["features"], chunk["bins"], totals))
        if 2 * sum(len(part[0]) for part in buffer) >= len(chunk["labels"]):
            yield flush_buffer()
    if buffer:
        yield flush_buffer()


def _freeze_imports() -> None:
    """Exclude imported modules from the worker's post-task GC, as scanning them takes longer than a boosting pass."""
    if len(gc.get_objects()) > _MANY_OBJECTS:
        gc.collect()
        gc.freeze()


def partial_sums(
    chunks: Iterable[dict],
    trees: Mapping[int, Tree],
    finished: Mapping[int, Sequence[Tree]],
    bins: Bins,
) -> Iterator[tuple]:
    """Yield each tree's key and its histogram over these chunks. Keys in ``finished`` identify boosted ensembles."""
    if finished:
        _freeze_imports()
    chunks = list(chunks)
    poisson_weights = _poisson_weights(tree.rule for tree in trees.values())
    for keys in _group_trees(trees, bins):
        histograms = {key: _Histogram(trees[key], bins) for key in keys}
        for chunk in chunks:
            patterns = _BinPatterns(chunk, bins)
            for key, histogram in histograms.items():
                scores = (
                    patterns.scores(key, finished[key]) if key in finished else None
                )
                histogram.add(
                    patterns, patterns.totals(trees[key].rule, scores, poisson_weights)
                )
        yield from ((key, histograms.pop(key).filled()) for key in keys)


def best_splits(
    parts: Iterable[tuple], trees: Mapping[int, Tree], bins: Bins
) -> Iterator[tuple]:
    """Merge :func:`partial_sums` output, grow each tree one level, and yield its key and all fields except ``rule``."""
    histograms = {}
    for key, (bitmap, weights, target_sums) in parts:
        if key not in histograms:
            histograms[key] = np.zeros((2, 8 * len(bitmap)), np.int64)
        cells = np.flatnonzero(np.unpackbits(bitmap).view(bool))
        histograms[key][0][cells] += weights
        histograms[key][1][cells] += target_sums
    for key, cells in histograms.items():
        yield key, trees[key].deeper(*_find_best_splits(cells, trees[key], bins))[1:]


def _find_best_splits(cells: np.ndarray, tree: Tree, bins: Bins) -> tuple:
    """Find each open node's split with the largest variance reduction, breaking ties by lowest feature and bin."""
    node, feature, offsets = tree.candidates(bins)
    n_open, sizes = len(tree.open), np.diff(offsets)
    node_stats = cells[:, :n_open]
    cells = cells[:, n_open : offsets[-1]]
    starts = offsets[:-1] - n_open
    left_stats = np.empty_like(cells)
    cell_nodes = np.repeat(node, sizes)
    for bin_sums, totals, cumulative in zip(
        cells, node_stats[:, node], left_stats, strict=True
    ):
        # Rows not counted in any of a feature's bins belong to its zero bin.
        bin_sums[starts + bins.zero[feature]] += totals - np.add.reduceat(
            bin_sums, starts
        )
        bin_sums[starts[1:]] -= totals[:-1]
        np.cumsum(bin_sums, out=cumulative)
    valid = np.flatnonzero(
        np.minimum(left_stats[0], node_stats[0][cell_nodes] - left_stats[0])
        >= tree.rule.min_leaf
    )
    (left_weight, left_sum), (node_weight, node_sum) = left_stats.take(
        valid, axis=1
    ), node_stats.take(cell_nodes[valid], axis=1)
    left_frac = left_weight / node_weight
    gain = np.zeros(len(cell_nodes))
    gain[valid] = (
        left_frac
        * (1 - left_frac)
        * (left_sum / left_weight - (node_sum - left_sum) / (node_weight - left_weight))
        ** 2
    )
    node_starts = np.searchsorted(cell_nodes, np.arange(n_open))
    max_gain_cells = np.flatnonzero(
        gain == np.maximum.reduceat(gain, node_starts)[cell_nodes]
    )
    best_cells = max_gain_cells[np.searchsorted(max_gain_cells, node_starts)]
    pair_ids = np.searchsorted(starts, best_cells, "right") - 1
    return (
        feature[pair_ids],
        best_cells - starts[pair_ids],
        gain[best_cells],
        node_stats.copy(),
        left_stats[:, best_cells],
    )
