"""Strategies for partitioning a space into cells with similar point counts, fitted on a bounded sample.

Every cell contains at least ``minimum`` sample points. A search that starts in a point's own cell therefore always
finds that many candidates, which gives an upper bound on the search radius.
"""

from typing import Protocol

import numpy as np


class Cells(Protocol):
    """A partition of a space into cells."""

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the cell containing each point."""

    def nearby(
        self, points: np.ndarray, squared_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indices and the candidate cells to search for each point."""


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product. Fast, but rounding errors grow with squared norms."""
    distances = points @ (-2 * others.T)
    distances += (others**2).sum(axis=1)
    distances += (points**2).sum(axis=1, keepdims=True)
    return distances


class BoxCells:
    """The leaves of a k-d tree, for low-dimensional data. Search is exact: it covers every box within the radius."""

    def __init__(self, sample: np.ndarray, minimum: int) -> None:
        nodes, subsets = [], [sample]
        for subset in subsets:
            split = self._split(subset, minimum)
            nodes.append((0, np.inf, -1) if split is None else (*split, len(subsets)))
            if split is not None:
                is_high = subset[:, split[0]] > split[1]
                subsets += [subset[~is_high], subset[is_high]]
        self.axis, self.cut, self.low_child = map(np.array, zip(*nodes))

    @staticmethod
    def _split(points: np.ndarray, minimum: int) -> tuple[int, float] | None:
        """Find the split nearest the median of the highest-variance axis with at least ``minimum`` points per side."""
        if len(points) < 2 * minimum:
            return None
        for axis in np.argsort(-points.std(axis=0), kind="stable"):
            values = np.sort(points[:, axis])
            sizes = np.flatnonzero(values[:-1] < values[1:]) + 1
            sizes = sizes[(sizes >= minimum) & (sizes <= len(values) - minimum)]
            if len(sizes):
                return int(axis), float(
                    values[sizes[np.abs(sizes - len(values) / 2).argmin()] - 1]
                )
        return None

    def home(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), dtype=int)
        while len(rows := np.flatnonzero(self.low_child[node] >= 0)):
            parent = node[rows]
            node[rows] = self.low_child[parent] + (
                points[rows, self.axis[parent]] > self.cut[parent]
            )
        return node

    def nearby(
        self, points: np.ndarray, squared_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(points))
        node = np.zeros(len(points), dtype=int)
        box_offsets = np.zeros_like(points)
        matches = []
        while len(rows):
            is_leaf = self.low_child[node] < 0
            matches.append(np.stack([rows[is_leaf], node[is_leaf]]))
            rows = rows[~is_leaf]
            node = node[~is_leaf]
            box_offsets = box_offsets[~is_leaf]
            offset = points[rows, self.axis[node]] - self.cut[node]
            far_offsets = box_offsets.copy()
            far_offsets[np.arange(len(rows)), self.axis[node]] = offset
            intersects = (far_offsets**2).sum(axis=1) <= squared_radius[rows] * (
                1 + 1e-9
            )
            near_child = self.low_child[node] + (offset > 0)
            far_child = self.low_child[node] + (offset <= 0)
            rows = np.r_[rows, rows[intersects]]
            node = np.r_[near_child, far_child[intersects]]
            box_offsets = np.r_[box_offsets, far_offsets[intersects]]
        rows, cells = np.concatenate(matches, axis=1)
        return rows, cells


class CentroidCells:
    """The Voronoi cells of k-means centroids, for high-dimensional data where a k-d tree prunes nothing.

    Search is approximate: it probes the cells of a point's nearest centroids. The probe count is tuned on a held-out
    half of the sample, so that the nearest sample point is found at the target ``recall``.
    Neighbors are closer in the full data than in a sample, so this errs toward probing more cells.
    """

    _PASSES = 4
    _TRIALS = 2048
    _CHUNK_DISTANCES = 4_000_000

    def __init__(self, sample: np.ndarray, minimum: int, recall: float = 0.97) -> None:
        training, holdout = sample[::2], sample[1::2]
        self.centroids = training[: max(1, len(sample) // (2 * minimum))].copy()
        for _ in range(self._PASSES):
            assignments = self.home(training)
            sums = np.zeros_like(self.centroids)
            np.add.at(sums, assignments, training)
            sizes = np.bincount(assignments, minlength=len(sums))
            self.centroids = sums[sizes > 0] / sizes[sizes > 0, None]
        sizes = np.bincount(self.home(sample), minlength=len(self.centroids))
        self.centroids = self.centroids[sizes >= min(minimum, sizes.max())]
        self.probes = (
            1 if len(self.centroids) == 1 else self._measure_probes(holdout, recall)
        )

    def _measure_probes(self, points: np.ndarray, recall: float) -> int:
        queries = points[: self._TRIALS]
        neighbor_cells = self.home(points[self._nearest(queries, points, 2)[:, 1]])
        ranked_cells = self._nearest(queries, self.centroids, len(self.centroids))
        required_probes = (ranked_cells == neighbor_cells[:, None]).argmax(axis=1) + 1
        return int(np.quantile(required_probes, recall, method="higher"))

    def _nearest(
        self, points: np.ndarray, candidates: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the indices of each point's ``k`` nearest candidates, with the farthest of them last."""
        chunk_size = max(1, self._CHUNK_DISTANCES // len(candidates))
        nearest = []
        for start in range(0, len(points), chunk_size):
            distances = squared_distances(
                points[start : start + chunk_size], candidates
            )
            ranked = (
                distances.argsort(axis=1)
                if k == len(candidates)
                else distances.argpartition(k - 1, axis=1)
            )
            nearest.append(ranked[:, :k].copy())
        return np.concatenate(nearest)

    def home(self, points: np.ndarray) -> np.ndarray:
        return self._nearest(points, self.centroids, 1)[:, 0]

    def nearby(
        self, points: np.ndarray, squared_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cells = self._nearest(points, self.centroids, self.probes)
        return np.repeat(np.arange(len(points)), self.probes), cells.ravel()
