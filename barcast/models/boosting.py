"""Least-squares gradient boosting for training data that fits in a single task.

Each symbol's model trains on a few hundred rows, far too few for MLlib to distribute and too
few to vectorize efficiently in NumPy. The training rows of several models are therefore
concatenated and their trees are grown together, one level per pass. Splits are found by exact
greedy search (Friedman 2001, "Greedy Function Approximation"), with each threshold at the
midpoint of two adjacent values.

Splits are chosen using integer sums, so a model is bit-identical regardless of the other models
in its batch. This makes forecasts independent of partitioning and task retries.

This is the NumPy reference implementation. Tasks run `FitWindow.java`, which finds the same splits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from barcast.settings import TreeSettings

_CHILD_SIDE_CODES = np.array([[1], [2]], np.uint8)


class Trees(NamedTuple):
    """A batch of trees, one per array row, with `2 ** max_depth` leaves ordered left to right.

    A split is stored at the first leaf of its right subtree. Unused splits route all rows left.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray


class _Buffers(NamedTuple):
    excess: np.ndarray
    orders: np.ndarray


class BoostingResult(NamedTuple):
    """Results for a batch of models; column `k` of `rmse` is the training error after `k` trees."""

    forecasts: np.ndarray
    fitted: np.ndarray
    rmse: np.ndarray


def fit_and_predict(
    x: np.ndarray,
    y: np.ndarray,
    sizes: np.ndarray,
    x_predict: np.ndarray,
    settings: TreeSettings,
) -> BoostingResult:
    """Fit model `i` on the next `sizes[i]` rows of `x` and `y`, and predict on `x_predict[i]`."""
    starts = sizes.cumsum() - sizes
    # Averaging offsets from the first label keeps the mean exact when all labels are equal.
    forecasts = y[starts] + np.add.reduceat(y - y[starts].repeat(sizes), starts) / sizes
    residual = y - forecasts.repeat(sizes)
    sse_history = [np.add.reduceat(residual**2, starts)]
    for trees in iter_boosted_trees(x, residual, sizes, settings):
        forecasts += trees.value.take(
            predict_leaf_indices(trees, np.arange(len(sizes)), x_predict)
        )
        sse_history.append(np.add.reduceat(residual**2, starts))
    return BoostingResult(
        forecasts, y - residual, np.sqrt(np.array(sse_history) / sizes).T
    )


def iter_boosted_trees(
    x: np.ndarray, residual: np.ndarray, sizes: np.ndarray, settings: TreeSettings
) -> Iterator[Trees]:
    """For each boosting round, update `residual` in place and yield one tree per model."""
    starts = sizes.cumsum() - sizes
    order = np.array([np.lexsort((column, starts.repeat(sizes))) for column in x.T])
    # Reuse these buffers at every tree level, since first access to new memory is slow.
    buffers = _Buffers(
        np.empty(order.size, np.int32), np.empty((2, order.size), order.dtype)
    )
    for _ in range(settings.trees):
        sum_bound = np.maximum.reduceat(np.abs(residual), starts) * sizes
        scaled_residual = residual / np.where(sum_bound > 0, sum_bound, 1.0).repeat(
            sizes
        )
        quantized_residual = np.rint(scaled_residual * 2**30).astype(np.int32)
        trees, leaf_indices = _grow_trees(
            x, order, quantized_residual, sizes, settings, buffers
        )

        leaf_sums = np.bincount(leaf_indices, residual, trees.value.size)
        leaf_counts = np.bincount(leaf_indices, minlength=trees.value.size)
        trees.value.flat = (
            settings.learning_rate * leaf_sums / np.maximum(leaf_counts, 1)
        )
        residual -= trees.value.take(leaf_indices)
        yield trees


def predict_leaf_indices(
    trees: Trees, tree_index: np.ndarray | int, x: np.ndarray
) -> np.ndarray:
    """Return the leaf each row of `x` reaches in its tree, as an index into the flattened arrays."""
    step = trees.value.shape[1]
    node = tree_index * step
    row_start = np.arange(0, x.size, x.shape[1])
    while step := step // 2:
        split = node + step
        value = x.take(row_start + trees.feature.take(split))
        node = node + step * (value > trees.threshold.take(split))
    return node


def _grow_trees(x, order, quantized_residual, sizes, settings, buffers):
    """Grow one tree per model and return the splits and each row's leaf index.

    `order[f]` lists the rows of the active nodes, grouped by node and sorted by feature `f`. A
    node is identified by its first leaf. Nodes too small to split are deactivated, so deep
    levels are cheap.
    """
    step = 1 << settings.max_depth
    trees = Trees(
        *[np.full((len(sizes), step), fill_value) for fill_value in (0, np.inf, 0.0)]
    )
    nodes = np.arange(len(sizes)) * step
    leaf_indices = nodes.repeat(sizes)
    side = np.empty(len(quantized_residual), np.uint8)
    while step := step // 2:
        excess = quantized_residual.take(
            order, mode="wrap", out=buffers.excess[: order.size].reshape(order.shape)
        )
        feature, threshold, n_right = _best_splits(
            x, order, excess, sizes, settings.min_leaf_rows
        )
        trees.feature.put(nodes + step, feature)
        trees.threshold.put(nodes + step, threshold)

        n_rows = order.shape[1]
        rows = order.take((feature * n_rows).repeat(sizes) + np.arange(n_rows))
        children = np.array([nodes, nodes + step])
        child_sizes = np.array([sizes - n_right, n_right])
        leaf_indices[rows] = children.T.repeat(child_sizes.T.ravel())

        is_splittable = (child_sizes >= 2 * settings.min_leaf_rows) & (n_right > 0)
        if step == 1 or not is_splittable.any():
            break
        side[rows] = (is_splittable * _CHILD_SIDE_CODES).T.repeat(child_sizes.T.ravel())
        nodes, sizes = children[is_splittable], child_sizes[is_splittable]
        order = _partition_by_side(
            order, side, sizes.sum(), buffers.orders[step.bit_length() % 2]
        )
    return trees, leaf_indices


def _partition_by_side(order, side, n_rows, buffer):
    """Partition each feature's rows into left then right children, preserving sort order."""
    partitioned = buffer[: len(order) * n_rows].reshape(len(order), n_rows)
    for rows, out in zip(order, partitioned):
        [indices] = (
            (side.take(rows, mode="wrap") == _CHILD_SIDE_CODES).ravel().nonzero()
        )
        rows.take(indices, mode="wrap", out=out)
    return partitioned


def _best_splits(x, order, excess, sizes, min_leaf_rows):
    """Return each node's best feature, threshold and right child size (zero means no split).

    A split reduces the squared error in proportion to `excess^2 / (n_left * n_right)`, where
    `excess` is the left child's sum of residuals centered on the node mean. On input it holds
    the individual residuals arranged by `order`; the cumulative sums are computed in place.
    """
    ends = sizes.cumsum()
    right_counts = ends.astype(float).repeat(sizes) - np.arange(1.0, ends[-1] + 1)
    left_counts = sizes.astype(float).repeat(sizes) - right_counts
    divisor = np.where(
        np.minimum(left_counts, right_counts) >= min_leaf_rows,
        left_counts * right_counts,
        np.inf,
    )

    # Cumulative sums may overflow across nodes, but their differences within a node cannot.
    mean = np.add.reduceat(excess[0], ends - sizes, dtype=np.int32) / sizes
    excess.cumsum(axis=1, dtype=np.int32, out=excess)
    excess -= excess[0, ends - 1].repeat(sizes) - (
        mean.repeat(sizes) * right_counts
    ).astype(np.int32)
    feature, n_right = _argmax_gain(np.abs(excess, out=excess), divisor, sizes)

    def get_boundary_values():
        first_right = ends - np.maximum(n_right, 1)
        return [
            x[order[feature, index], feature]
            for index in (first_right - 1, first_right)
        ]

    # A split cannot separate equal values. Ties are rare, so only those nodes are searched again.
    lower, upper = get_boundary_values()
    tied = (lower == upper) & (n_right > 0)
    if tied.any():
        [indices] = tied.repeat(sizes).nonzero()
        values = np.take_along_axis(x.T, order.take(indices, axis=1), axis=1)
        masked_excess = excess.take(indices, axis=1)
        masked_excess[:, :-1] *= values[:, :-1] < values[:, 1:]
        feature[tied], n_right[tied] = _argmax_gain(
            masked_excess, divisor[indices], sizes[tied]
        )
        lower, upper = get_boundary_values()
    return feature, np.where(n_right > 0, (lower + upper) / 2, np.inf), n_right


def _argmax_gain(excess, divisor, sizes):
    """Return the feature and right child size that maximize each node's split gain."""
    ends = sizes.cumsum()
    gain = np.square(excess.max(axis=0), dtype=float) / divisor
    best_gain = np.maximum.reduceat(gain, ends - sizes)
    [best_indices] = (gain == best_gain.repeat(sizes)).nonzero()
    split_index = best_indices[best_indices.searchsorted(ends - sizes)]
    return excess.take(split_index, axis=1).argmax(axis=0), (ends - 1 - split_index) * (
        best_gain > 0
    )
