"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees over the unit hypercube, stored in heap order, one array row per tree.

    Split thresholds are sampled from the node's full bounds rather than the range of its points,
    so a forest trained on inliers also isolates regions that contain no training data.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    @classmethod
    def grow(
        cls,
        points: np.ndarray,
        n_trees: int,
        points_per_tree: int,
        max_depth: int,
        seed: int,
    ) -> "IsolationForest":
        """Fit each tree on its own random subsample of the points."""
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(points))
        features = np.zeros((n_trees, 2**max_depth), np.int8)
        thresholds = np.full((n_trees, 2**max_depth), np.inf, np.float32)
        path_lengths = np.zeros((n_trees, 2**max_depth), np.float32)
        root_bounds = np.tile([0.0, 1.0], (points.shape[1], 1))
        for tree in range(n_trees):
            stack = [(1, rng.choice(points, sample_size, replace=False), root_bounds)]
            while stack:
                node, node_points, bounds = stack.pop()
                depth = node.bit_length() - 1
                if depth == max_depth or len(node_points) <= 1:
                    # Thresholds below a leaf stay infinite, so its points reach the leftmost slot.
                    leaf_index = (node << max_depth - depth) - 2**max_depth
                    path_lengths[tree, leaf_index] = depth + expected_path_length(
                        len(node_points)
                    )
                    continue
                feature = features[tree, node] = rng.integers(len(bounds))
                threshold = thresholds[tree, node] = np.float32(
                    rng.uniform(*bounds[feature])
                )
                for side in (0, 1):
                    child_bounds = bounds.copy()
                    child_bounds[feature, 1 - side] = threshold
                    child_mask = (node_points[:, feature] > threshold) == side
                    stack.append(
                        (2 * node + side, node_points[child_mask], child_bounds)
                    )
        return cls(
            features,
            thresholds,
            path_lengths,
            max(expected_path_length(sample_size), 1.0),
        )

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1. A shorter mean path length gives a higher score."""
        n_leaves = self.cuts.shape[1]
        rows = np.arange(len(points))
        total_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            nodes = np.ones(len(points), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (points[rows, features[nodes]] > thresholds[nodes])
            total_length += path_lengths[nodes - n_leaves]
        return 2 ** -(total_length / len(self.cuts) / self.usual_length)


def expected_path_length(n_points: int) -> float:
    """Return the mean number of random splits needed to isolate one of `n_points` points."""
    if n_points <= 2:
        return max(n_points - 1.0, 0.0)
    return 2 * (math.log(n_points - 1) + np.euler_gamma) - 2 * (n_points - 1) / n_points
