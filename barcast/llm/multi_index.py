"""Inverted multi-index for unit vectors (Babenko and Lempitsky, 2012).

Each half of a vector is quantized with its own codebook, and each cell is a pair of codewords.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from barcast.llm.arrays import sizes_to_offsets

SAMPLE_PARTS = 3
_KMEANS_STEPS = 10
_CALIBRATION_PAIRS = 4096
_BLOCK = 256


@dataclass(frozen=True)
class MultiIndex:
    """Index that probes all cells whose squared distance is within `margin` of the nearest cell's.

    `recall` is the fraction of true neighbor pairs found in the held-out set, or None if it had no
    such pairs.
    """

    first: np.ndarray
    second: np.ndarray
    margin: float = 0.0
    recall: float | None = None

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each half's squared distance to every codeword, minus that to the nearest one."""
        halves = np.hsplit(vectors, [self.first.shape[1]])
        squared_dists = [
            (codebook**2).sum(axis=1) - 2 * half @ codebook.T
            for half, codebook in zip(halves, (self.first, self.second))
        ]
        return tuple(
            dists - dists.min(axis=1, keepdims=True) for dists in squared_dists
        )

    def traverse(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return per-vector offsets and a flat array of the cells to probe, nearest first.

        This is a vectorized multi-sequence algorithm: with both halves' codewords sorted by
        distance, the frontier holds each row's next unvisited cell, and each step pops the nearest.
        """
        row_dists, col_dists = self.distances(vectors)
        rows = row_dists.argsort(axis=1, kind="stable")
        cols = col_dists.argsort(axis=1, kind="stable")
        row_dists = np.sort(row_dists, axis=1)
        col_dists = np.pad(
            np.sort(col_dists, axis=1), ((0, 0), (0, 1)), constant_values=np.inf
        )
        frontier = row_dists.copy()
        next_col = np.zeros(row_dists.shape, np.intp)
        active = np.arange(len(vectors))
        vector_ids = []
        cells = []
        while len(active):
            row = frontier[active, : len(cells) + 1].argmin(axis=1)
            within_margin = frontier[active, row] <= self.margin
            active = active[within_margin]
            row = row[within_margin]
            col = next_col[active, row]
            vector_ids.append(active)
            cells.append(rows[active, row] * len(self.second) + cols[active, col])
            next_col[active, row] += 1
            frontier[active, row] = row_dists[active, row] + col_dists[active, col + 1]
        vector_ids = np.concatenate(vector_ids)
        return (
            sizes_to_offsets(np.bincount(vector_ids)),
            np.concatenate(cells)[vector_ids.argsort(kind="stable")],
        )

    def margins_needed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the minimum margin needed to find each pair.

        A pair is found when the vector with the lower cell id probes the other vector's cell.
        """
        pairs = np.arange(len(left))
        dists = (self.distances(left), self.distances(right))
        codes = [
            (row_dists.argmin(axis=1), col_dists.argmin(axis=1))
            for row_dists, col_dists in dists
        ]
        margins = [
            row_dists[pairs, row] + col_dists[pairs, col]
            for (row_dists, col_dists), (row, col) in zip(dists, codes[::-1])
        ]
        cells = [row * len(self.second) + col for row, col in codes]
        return np.where(cells[0] <= cells[1], *margins)


def fit_multi_index(
    sample: np.ndarray, n_codewords: int, threshold: float, target_recall: float
) -> MultiIndex:
    """Train both codebooks, then calibrate the search margin to reach the target recall.

    The sample is split into thirds. The codebooks are trained on the first and fit it better than
    unseen data, so the margin is calibrated on the second and recall is measured on the third.

    The target must hold both for the calibration set's neighbor pairs, found by brute force, and
    for the worst case: synthetic neighbors at exactly the threshold, in the direction of other
    sample vectors.
    """
    rng = np.random.default_rng(0)
    training, calibration, held_out = np.array_split(
        rng.permutation(sample), SAMPLE_PARTS
    )
    if not len(calibration):
        calibration = training
    # A large duplicate cluster would attract many codewords, so train on its first vector only.
    training = training[_weakest_earlier_links(training, threshold) < 0]
    halves = np.hsplit(training, [sample.shape[1] // 2])
    index = MultiIndex(*(_train_codebook(half, n_codewords, rng) for half in halves))

    def compute_margins(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        blocks = [slice(start, start + _BLOCK) for start in range(0, len(left), _BLOCK)]
        return np.concatenate(
            [index.margins_needed(left[block], right[block]) for block in blocks]
        )

    def compute_neighbor_margins(
        vectors: np.ndarray, neighbors: np.ndarray
    ) -> np.ndarray:
        return compute_margins(
            vectors[neighbors >= 0], vectors[neighbors[neighbors >= 0]]
        )

    neighbors = _weakest_earlier_links(calibration, threshold)
    deduplicated = calibration[neighbors < 0]
    anchors, targets = deduplicated[
        rng.integers(len(deduplicated), size=(2, _CALIBRATION_PAIRS))
    ]
    tangents = targets + rng.normal(scale=1e-3, size=targets.shape)
    tangents -= (tangents * anchors).sum(axis=1, keepdims=True) * anchors
    tangents /= np.linalg.norm(tangents, axis=1, keepdims=True)
    worst_case = compute_margins(
        anchors, threshold * anchors + math.sqrt(1 - threshold**2) * tangents
    )
    margin = float(np.quantile(worst_case, target_recall, method="higher"))
    if (neighbors >= 0).any():
        observed = compute_neighbor_margins(calibration, neighbors)
        margin = max(
            margin, float(np.quantile(observed, target_recall, method="higher"))
        )
    neighbors = _weakest_earlier_links(held_out, threshold)
    if (neighbors < 0).all():
        return replace(index, margin=margin)
    recall = float((compute_neighbor_margins(held_out, neighbors) <= margin).mean())
    return replace(index, margin=margin, recall=recall)


def _weakest_earlier_links(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Return the index of each vector's least similar predecessor meeting `threshold`, or -1."""
    neighbors = [np.zeros(0, np.intp)]
    for start in range(0, len(sample), _BLOCK):
        cosines = np.tril(
            sample[start : start + _BLOCK] @ sample[: start + _BLOCK].T, start - 1
        )
        cosines[cosines < threshold] = np.inf
        neighbors.append(
            np.where(np.isfinite(cosines.min(axis=1)), cosines.argmin(axis=1), -1)
        )
    return np.concatenate(neighbors)


def _train_codebook(
    points: np.ndarray, n_codewords: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = np.unique(rng.permutation(points)[:n_codewords], axis=0)
    for _ in range(_KMEANS_STEPS):
        labels = ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids = sums[counts > 0] / counts[counts > 0, None]
    return centroids
