"""Histogram-based gradient boosting with squared loss. Histograms are additive across local or distributed blocks.

Bin edges, splits and leaf values follow the rules of Spark ML's ``GBTRegressor``. A histogram holds, for
every bin of every feature, the count, sum and sum of squares of a node's targets.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate
from typing import NamedTuple, Protocol

import numpy as np

from shelfcast.settings import TreeSettings

ROOT = 1
EPSILON = np.finfo(float).eps

# Aggregate rows in slices small enough for the temporary arrays to fit in the CPU cache.
SLICE_ROWS = 4_096

# Above this node size, only the smaller child's histogram is computed; its sibling's is derived by subtraction.
FULL_HISTOGRAM_MAX_ROWS = 5_000

# Several ensembles are trained together, so histograms are keyed by (fit ID, node).
Histograms = dict[tuple[int, int], np.ndarray]


class Split(NamedTuple):
    feature: int
    last_left_bin: int
    gain: float


@dataclass
class Tree:
    """A regression tree with each node's target count, sum and sum of squares.

    Node ``n`` has children ``2n`` and ``2n + 1``. In histogram requests, ``-n`` is leaf ``n`` of the ``previous`` tree.
    """

    weight: float
    totals: dict[int, list[float]] = field(default_factory=dict)
    splits: dict[int, Split] = field(default_factory=dict)
    previous: Tree | None = None

    def value(self, node: int) -> float:
        return self.totals[node][1] / self.totals[node][0]


class Bins:
    """The bin edges of each feature."""

    def __init__(self, sample: np.ndarray, expected_rows: float, max_bins: int) -> None:
        self.edges = [
            _compute_bin_edges(values, expected_rows, max_bins) for values in sample.T
        ]
        self.sizes = [len(edges) + 1 for edges in self.edges]

    def codes(self, features: np.ndarray) -> np.ndarray:
        """Convert a feature matrix to bin indices of shape (features, rows)."""
        codes = [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, features.T)
        ]
        return np.array(codes, np.min_scalar_type(max(self.sizes)))


class TrainingRows(Protocol):
    def histograms(
        self, trees: Mapping[int, Tree], nodes: Mapping[int, set[int]]
    ) -> Histograms:
        """Compute histograms for the requested leaves of each fit's in-progress tree."""

    def add(self, trees: Mapping[int, Tree]) -> None:
        """Update each fit's predictions with its completed tree."""


class Block:
    """A bounded batch of binned rows, with each fit's current predictions."""

    def __init__(
        self, codes: np.ndarray, labels: np.ndarray, sizes: Sequence[int]
    ) -> None:
        self.codes, self.sizes = codes, sizes
        self.predictions: dict[int, np.ndarray] = {}
        self._root_counts = np.concatenate(
            [np.bincount(column, minlength=size) for column, size in zip(codes, sizes)]
        )
        # Dictionary-encode the labels, since every pass reads the whole block from the cache.
        self._label_values, label_indices = np.unique(labels, return_inverse=True)
        self._label_places = label_indices.astype(
            np.min_scalar_type(len(self._label_values))
        )

    @property
    def labels(self) -> np.ndarray:
        return self._label_values.take(self._label_places)

    def histograms(
        self,
        trees: Mapping[int, Tree],
        nodes: Mapping[int, set[int]],
        pending: Sequence[Mapping[int, Tree]] = (),
    ) -> Histograms:
        """Compute histograms as if the ``pending`` trees had been added, applying them only to the aggregated rows."""
        result = {}
        for fit_id, requested_nodes in nodes.items():
            pending_trees = [
                step_trees[fit_id] for step_trees in pending if fit_id in step_trees
            ]
            if ROOT in requested_nodes:
                targets = _compute_targets(
                    self.labels,
                    _update_predictions(
                        pending_trees, self.codes, self.predictions.get(fit_id)
                    ),
                )
                (result[fit_id, ROOT],) = self._count(self.codes, targets)
            for tree, sign in ((trees[fit_id], 1), (trees[fit_id].previous, -1)):
                if keys := [
                    (fit_id, node) for node in requested_nodes if sign * node > ROOT
                ]:
                    leaf_masks = _compute_leaf_masks(tree, self.codes)
                    result.update(
                        zip(
                            keys,
                            self._count_leaves(
                                fit_id,
                                pending_trees,
                                [leaf_masks[abs(node)] for _, node in keys],
                            ),
                        )
                    )
        return result

    def add(self, trees: Mapping[int, Tree]) -> None:
        for fit_id, tree in trees.items():
            self.predictions[fit_id] = _update_predictions(
                [tree], self.codes, self.predictions.get(fit_id)
            )

    def _count_leaves(
        self,
        fit_id: int,
        pending_trees: Sequence[Tree],
        leaf_masks: Sequence[np.ndarray],
    ) -> np.ndarray:
        indices = np.flatnonzero(reduce(np.logical_or, leaf_masks))
        codes = self.codes.take(indices, axis=1)
        labels = self._label_values.take(self._label_places.take(indices))
        predictions = _update_predictions(
            pending_trees,
            codes,
            (
                self.predictions[fit_id].take(indices)
                if fit_id in self.predictions
                else None
            ),
        )
        return self._count(
            codes,
            _compute_targets(labels, predictions),
            _assign_leaf_indices(leaf_masks).take(indices),
            len(leaf_masks),
        )

    def _count(
        self,
        codes: np.ndarray,
        targets: np.ndarray,
        leaf_indices: np.ndarray | None = None,
        num_leaves: int = 1,
    ) -> np.ndarray:
        """Compute per-leaf histograms, or the root's if no leaves are given. Root counts are the same for all trees."""
        total_bins = len(self._root_counts)
        offsets = np.cumsum([0, *self.sizes[:-1]])[:, None]
        counts = (
            self._root_counts
            if leaf_indices is None
            else np.zeros(num_leaves * total_bins, np.intp)
        )
        sums = np.zeros(len(counts), complex)
        # Single-bin features cannot be split. If no feature can, use the first one to get the root totals.
        features = [feature for feature, size in enumerate(self.sizes) if size > 1] or [
            0
        ]
        for start in range(0, len(targets), SLICE_ROWS):
            row_slice = slice(start, start + SLICE_ROWS)
            bin_indices = codes[:, row_slice].astype(np.intp)
            bin_indices += offsets
            if leaf_indices is not None:
                bin_indices += leaf_indices[row_slice].astype(np.intp) * total_bins
                counts += np.bincount(bin_indices.ravel(), minlength=len(counts))
            # Pack each target and its square into a complex number so one scatter-add accumulates both.
            moments = targets[row_slice].astype(complex)
            np.square(moments.real, out=moments.imag)
            for feature in features:
                np.add.at(sums, bin_indices[feature], moments)
        return np.stack(
            [
                stat.reshape(num_leaves, total_bins)
                for stat in (counts, sums.real, sums.imag)
            ],
            axis=1,
        )


def boost(
    rows: TrainingRows,
    bins: Bins,
    configs: Sequence[TreeSettings],
    carry_over: bool = False,
) -> list[list[Tree]]:
    """Train one ensemble per config. All ensembles share one pass over the rows for each level of each tree.

    With ``carry_over``, which helps on large datasets, the root histogram is derived from the previous tree's
    leaves, so most rows need not be aggregated again. The same pass speculatively computes child histograms for
    the predicted root split, which saves a pass if the root histogram confirms that split.
    """
    bin_mask = np.arange(max(2, *bins.sizes)) < np.array(bins.sizes)[:, None]
    ensembles: list[list[Tree]] = [[] for _ in configs]
    histograms: Histograms = {}

    def split_nodes(nodes: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
        return [
            (fit_id, child)
            for fit_id, node in nodes
            for child in _split(
                trees[fit_id],
                node,
                _get_histogram(histograms, fit_id, node),
                bin_mask,
                configs[fit_id],
            )
        ]

    for step in range(max(config.trees for config in configs)):
        trees = {
            fit_id: Tree(config.learning_rate / 2 if step else 1.0)
            for fit_id, config in enumerate(configs)
            if step < config.trees
        }
        nodes = [(fit_id, ROOT) for fit_id in trees]
        # The first tree is fitted to labels rather than residuals, so the second cannot reuse its histograms.
        if carry_over and step > 1:
            speculative_trees, speculative_nodes = {
                fit_id: Tree(0.0, previous=ensembles[fit_id][-1]) for fit_id in trees
            }, []
            for fit_id, candidate in speculative_trees.items():
                estimate = _estimate_root_histogram(
                    candidate.previous, fit_id, histograms, bins.sizes
                )
                speculative_nodes += [
                    (fit_id, child)
                    for child in _split(
                        candidate, ROOT, estimate, bin_mask, configs[fit_id]
                    )
                ]
            histograms = _carry_over_histograms(
                rows, speculative_trees, speculative_nodes, histograms
            )
            nodes = split_nodes(nodes)
            mispredicted = {
                fit_id
                for fit_id in trees
                if _get_root_split(trees[fit_id])
                != _get_root_split(speculative_trees[fit_id])
            }
            mispredicted |= {
                fit_id for fit_id, _ in set(nodes) - set(speculative_nodes)
            }
            histograms = {
                key: histogram
                for key, histogram in histograms.items()
                if key[0] not in mispredicted or key[1] == ROOT
            }
            nodes = [key for key in nodes if key[0] in mispredicted] + split_nodes(
                key for key in nodes if key[0] not in mispredicted
            )
        else:
            histograms = {}
        while nodes:
            histograms |= rows.histograms(trees, _select_histogram_nodes(trees, nodes))
            nodes = split_nodes(nodes)
        rows.add(trees)
        for fit_id, tree in trees.items():
            ensembles[fit_id].append(tree)
    return ensembles


def variance(totals: np.ndarray | Sequence[float]) -> np.ndarray | float:
    count, total, sum_squares = totals
    return (sum_squares - total * total / count) / count


def _compute_leaf_masks(tree: Tree, codes: np.ndarray) -> dict[int, np.ndarray]:
    leaf_masks = {ROOT: np.ones(codes.shape[1], bool)}
    for node, split in tree.splits.items():
        parent_mask = leaf_masks.pop(node)
        left_mask = parent_mask & (codes[split.feature] <= split.last_left_bin)
        leaf_masks[2 * node], leaf_masks[2 * node + 1] = (
            left_mask,
            parent_mask ^ left_mask,
        )
    return leaf_masks


def _assign_leaf_indices(leaf_masks: Sequence[np.ndarray]) -> np.ndarray:
    indices = np.arange(len(leaf_masks), dtype=np.min_scalar_type(len(leaf_masks)))
    return sum(mask.view(np.uint8) * index for index, mask in zip(indices, leaf_masks))


def _update_predictions(
    trees: Iterable[Tree], codes: np.ndarray, predictions: np.ndarray | None
) -> np.ndarray | None:
    """Return the predictions after applying ``trees``. Predictions are ``None`` before the first tree."""
    for tree in trees:
        leaf_masks = _compute_leaf_masks(tree, codes)
        updates = np.array(
            [tree.value(node) * tree.weight for node in leaf_masks]
        ).take(_assign_leaf_indices(list(leaf_masks.values())))
        predictions = (
            updates
            if predictions is None
            else np.add(predictions, updates, out=updates)
        )
    return predictions


def _compute_targets(labels: np.ndarray, predictions: np.ndarray | None) -> np.ndarray:
    # The squared loss has no 1/2 factor, so every tree after the first is fitted to twice the residual.
    return labels if predictions is None else 2 * (labels - predictions)


def _select_histogram_nodes(
    trees: Mapping[int, Tree], nodes: Iterable[tuple[int, int]]
) -> dict[int, set[int]]:
    selected: dict[int, set[int]] = {}
    for fit_id, node in nodes:
        totals = trees[fit_id].totals
        if node != ROOT and totals[node // 2][0] > FULL_HISTOGRAM_MAX_ROWS:
            node = min(node & ~1, node | 1, key=totals.get)
        selected.setdefault(fit_id, set()).add(node)
    return selected


def _get_histogram(histograms: Histograms, fit_id: int, node: int) -> np.ndarray:
    if (fit_id, node) not in histograms:
        histograms[fit_id, node] = (
            histograms[fit_id, node // 2] - histograms[fit_id, node ^ 1]
        )
    return histograms[fit_id, node]


def _carry_over_histograms(
    rows: TrainingRows,
    speculative_trees: Mapping[int, Tree],
    speculative_nodes: Iterable[tuple[int, int]],
    prev_histograms: Histograms,
) -> Histograms:
    """Compute histograms for the next roots and ``speculative_nodes``, reusing the previous trees' histograms."""
    prev_trees = {
        fit_id: candidate.previous for fit_id, candidate in speculative_trees.items()
    }
    leaves = [
        (fit_id, node)
        for fit_id, tree in prev_trees.items()
        for node in tree.totals
        if node not in tree.splits
    ]
    target_shifts = {
        (fit_id, node): 2 * prev_trees[fit_id].value(node) * prev_trees[fit_id].weight
        for fit_id, node in leaves
    }
    missing_leaves = [
        (fit_id, node)
        for fit_id, node in leaves
        if (fit_id, node) not in prev_histograms
        and (fit_id, node ^ 1) not in prev_histograms
    ]
    requested_nodes = _select_histogram_nodes(speculative_trees, speculative_nodes)
    for fit_id, nodes in _select_histogram_nodes(prev_trees, missing_leaves).items():
        requested_nodes.setdefault(fit_id, set()).update(-node for node in nodes)
    histograms = rows.histograms(speculative_trees, requested_nodes)
    for fit_id, node in missing_leaves:
        if (fit_id, -node) in histograms:
            prev_histograms[fit_id, node] = _shift_histogram(
                histograms.pop((fit_id, -node)), target_shifts[fit_id, node]
            )
    for (fit_id, node), shift in target_shifts.items():
        histograms[fit_id, ROOT] = histograms.get(
            (fit_id, ROOT), 0.0
        ) + _shift_histogram(_get_histogram(prev_histograms, fit_id, node), -shift)
    return histograms


def _shift_histogram(histogram: np.ndarray, shift: float) -> np.ndarray:
    """Return the histogram of the same rows with ``shift`` added to every target."""
    counts, sums, sum_squares = histogram
    shifted_sums = sums + shift * counts
    return np.array([counts, shifted_sums, sum_squares + shift * (sums + shifted_sums)])


def _estimate_root_histogram(
    tree: Tree, fit_id: int, histograms: Histograms, sizes: Sequence[int]
) -> np.ndarray:
    """Estimate the next tree's root histogram from the histograms used to build ``tree``."""
    offsets = list(accumulate(sizes, initial=0))

    def sum_predictions_by_bin(node: int) -> np.ndarray:
        children = 2 * node, 2 * node + 1
        if all((fit_id, child) in histograms for child in children):
            return sum(map(sum_predictions_by_bin, children))
        values = np.full(offsets[-1], tree.value(node))
        if node in tree.splits:
            # Leaves have no histograms yet, so their rows can only be distinguished on the split feature.
            feature, split_bin, _ = tree.splits[node]
            feature_view = values[offsets[feature] : offsets[feature + 1]]
            feature_view[: split_bin + 1], feature_view[split_bin + 1 :] = map(
                tree.value, children
            )
        return values * histograms[fit_id, node][0]

    counts, sums, sum_squares = histograms[fit_id, ROOT]
    return np.array(
        [counts, sums - 2 * tree.weight * sum_predictions_by_bin(ROOT), sum_squares]
    )


def _get_root_split(tree: Tree) -> tuple[int, int] | None:
    return tree.splits[ROOT][:2] if ROOT in tree.splits else None


def _split(
    tree: Tree,
    node: int,
    histogram: np.ndarray,
    bin_mask: np.ndarray,
    settings: TreeSettings,
) -> list[int]:
    """Apply the node's best split if its gain is positive, and return the children that can be split further."""
    by_feature = np.zeros((3, *bin_mask.shape))
    by_feature[:, bin_mask] = histogram
    cumulative = by_feature.cumsum(axis=2)
    left = cumulative[:, :, :-1]
    right = cumulative[:, :, -1:] - cumulative[:, :, :-1]
    if node == ROOT:
        tree.totals[ROOT] = (left + right)[:, bin_mask[:, 1].argmax(), 0].tolist()
    totals = tree.totals[node]
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            variance(totals)
            - left[0] / totals[0] * variance(left)
            - right[0] / totals[0] * variance(right)
        )
    gains[np.minimum(left[0], right[0]) < settings.min_leaf_rows] = 0
    feature, split_bin = divmod(int(gains.argmax()), gains.shape[1])
    if gains[feature, split_bin] <= 0 or settings.depth == 0:
        return []
    tree.splits[node] = Split(feature, split_bin, float(gains[feature, split_bin]))
    children = {
        2 * node: left[:, feature, split_bin].tolist(),
        2 * node + 1: right[:, feature, split_bin].tolist(),
    }
    tree.totals.update(children)
    below_max_depth = node.bit_length() < settings.depth
    return [
        child
        for child, stats in children.items()
        if below_max_depth and abs(variance(stats)) >= EPSILON
    ]


def _compute_bin_edges(
    sample: np.ndarray, expected_rows: float, max_bins: int
) -> np.ndarray:
    """Return midpoints that give roughly equal-frequency bins. The sample is zero-padded to its expected size."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    zero_count = expected_rows - counts.sum()
    if zero_count > EPSILON * counts.sum() * 100:
        zero_index = np.searchsorted(values, 0.0)
        values = np.insert(values, zero_index, 0.0)
        counts = np.insert(counts.astype(float), zero_index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    target = stride = expected_rows / max_bins
    cumulative = counts.cumsum().tolist()
    edge_indices = []
    for index, (current_count, next_count) in enumerate(
        zip(cumulative, cumulative[1:])
    ):
        if abs(current_count - target) < abs(next_count - target):
            edge_indices.append(index)
            target += stride
    return midpoints[edge_indices]
