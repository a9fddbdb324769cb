"""Customer segmentation using k-means on log-transformed, standardized order and revenue features.

A single random initialization often converges to a poor local optimum, and MLlib's initialization
depends on how the rows are partitioned. Spark therefore first aggregates customers into a bounded
grid, where many seeded initializations are cheap. The best result is then refined on all customers.
"""

import sys
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("total_orders", "cancelled_orders", "total_revenue")
# The grid spans +/- 4 standard deviations, with outliers clipped to edge cells: at most 49^3 cells.
CELLS_PER_STDDEV = 6
GRID_RADIUS = 4
NUM_INITS = 24
MAX_ITERATIONS = 100
# Refinement stops when at most this fraction of customers would change segment.
CONVERGENCE_TOLERANCE = 0.005


@dataclass(frozen=True)
class SegmentModel:
    """The mean and standard deviation of each log-transformed feature, and the segment centroids."""

    scales: tuple[tuple[float, float], ...]
    centres: np.ndarray

    @classmethod
    def fit(
        cls, customer_summary: DataFrame, num_segments: int = 5, seed: int = 0
    ) -> "SegmentModel":
        """Fit the model. The summary is scanned several times, so it should be materialized."""
        scaling_stats = _compute_scaling_stats(customer_summary)
        features_df = customer_summary.select(*_standardize_features(scaling_stats))
        cells = _aggregate_grid_cells(features_df)
        if not len(cells):
            return cls(scaling_stats, np.zeros((num_segments, len(FEATURES))))
        centroids = _initialize_centroids(
            cells[:, 1:], cells[:, 0], num_segments, np.random.default_rng(seed)
        )
        centroids = _refine_centroids(features_df, centroids)
        return cls(scaling_stats, centroids[np.lexsort(centroids.T)])

    def assign(self, customer_summary: DataFrame) -> DataFrame:
        """Add each customer's `segment`. Segments are numbered from 0 by ascending revenue."""
        nearest = _nearest_centroid(_standardize_features(self.scales), self.centres)
        return customer_summary.withColumn("segment", nearest["segment"])


def _safe_log1p(feature: str) -> Column:
    return F.log1p(F.least(feature, F.lit(sys.float_info.max)))


def _compute_scaling_stats(summary_df: DataFrame) -> tuple[tuple[float, float], ...]:
    def mean_and_stddev(value: Column) -> Column:
        # Rounding can give a constant feature a tiny standard deviation, so check its range instead.
        stddev = F.when(F.min(value) < F.max(value), F.stddev_pop(value)).otherwise(0.0)
        return F.struct(F.coalesce(F.avg(value), F.lit(0.0)), stddev)

    return tuple(
        map(
            tuple,
            summary_df.agg(
                *(mean_and_stddev(_safe_log1p(name)) for name in FEATURES)
            ).first(),
        )
    )


def _standardize_features(
    scaling_stats: tuple[tuple[float, float], ...],
) -> list[Column]:
    return [
        ((_safe_log1p(name) - mean) / stddev if stddev else F.lit(0.0)).alias(name)
        for name, (mean, stddev) in zip(FEATURES, scaling_stats, strict=True)
    ]


def _nearest_centroid(feature_cols: list[Column], centroids: np.ndarray) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its `segment`."""

    def squared_distance(centroid: np.ndarray) -> Column:
        return sum(
            (feature - coord) ** 2
            for feature, coord in zip(feature_cols, centroid.tolist(), strict=True)
        )

    candidates = [
        F.struct(
            squared_distance(centroid).alias("distance"),
            F.lit(segment).alias("segment"),
        )
        for segment, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*candidates))


def _aggregate_grid_cells(features_df: DataFrame) -> np.ndarray:
    """Return the point count and feature means of each non-empty cell, in a deterministic order."""
    radius = F.lit(GRID_RADIUS)
    clipped = (F.greatest(F.least(name, radius), -radius) for name in FEATURES)
    cell_coords = [F.rint(value * CELLS_PER_STDDEV) for value in clipped]
    rows = (
        features_df.groupBy(*cell_coords)
        .agg(F.count("*"), *map(F.avg, FEATURES))
        .collect()
    )
    return np.array([row[len(cell_coords) :] for row in sorted(rows)], dtype=float)


def _initialize_centroids(
    cell_means: np.ndarray,
    weights: np.ndarray,
    num_segments: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the best centroids from `NUM_INITS` runs of weighted k-means++ on the grid cells."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cell_means[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    def sample_centroid(sampling_weights: np.ndarray) -> np.ndarray:
        sampling_weights = sampling_weights if sampling_weights.any() else weights
        return cell_means[
            rng.choice(len(cell_means), p=sampling_weights / sampling_weights.sum())
        ]

    def run_kmeans() -> np.ndarray:
        centroids = np.array([sample_centroid(weights)])
        while len(centroids) < num_segments:
            centroids = np.vstack(
                [
                    centroids,
                    sample_centroid(weights * squared_distances(centroids).min(axis=1)),
                ]
            )
        for _ in range(MAX_ITERATIONS):
            member_weights = (
                np.eye(num_segments)[squared_distances(centroids).argmin(axis=1)].T
                * weights
            )
            sizes = member_weights.sum(axis=1, keepdims=True)
            new_centroids = np.divide(
                member_weights @ cell_means,
                sizes,
                out=centroids.copy(),
                where=sizes > 0,
            )
            if np.array_equal(new_centroids, centroids):
                break
            centroids = new_centroids
        return centroids

    return min(
        (run_kmeans() for _ in range(NUM_INITS)),
        key=lambda c: weights @ squared_distances(c).min(axis=1),
    )


def _refine_centroids(features_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm on all points until convergence, with one aggregation per iteration."""
    feature_cols = [F.col(name) for name in FEATURES]
    prev_centroids = None
    for _ in range(MAX_ITERATIONS):
        segment = F.col("nearest.segment")
        prev_segment = (
            F.lit(-1)
            if prev_centroids is None
            else _nearest_centroid(feature_cols, prev_centroids)["segment"]
        )
        clusters = (
            features_df.withColumns(
                {
                    "nearest": _nearest_centroid(feature_cols, centroids),
                    "was": prev_segment,
                }
            )
            .groupBy(segment)
            .agg(
                F.count("*").alias("size"),
                F.count_if(segment != F.col("was")).alias("moved"),
                F.array(*map(F.avg, feature_cols)).alias("mean"),
                F.max(
                    F.struct("nearest.distance", F.array(*feature_cols).alias("point"))
                ).alias("edge"),
            )
            .collect()
        )
        num_reassigned = sum(row.moved for row in clusters)
        num_points = sum(row.size for row in clusters)
        if num_reassigned <= CONVERGENCE_TOLERANCE * num_points:
            return prev_centroids
        prev_centroids = centroids
        centroids = centroids.copy()
        for row in clusters:
            centroids[row.segment] = row.mean
        empty_segments = set(range(len(centroids))) - {row.segment for row in clusters}
        farthest = max(row.edge for row in clusters)
        if empty_segments and farthest.distance > sys.float_info.epsilon:
            centroids[min(empty_segments)], prev_centroids = farthest.point, None
    return centroids
