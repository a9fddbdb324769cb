"""A quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Each class is a Gaussian over transformed document statistics. Spark aggregates per-class moments
over all labelled rows, and scoring uses native column expressions with precomputed coefficients.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.quality.labels import join_labels
from shopstrata.llm.quality.statistics import compute_document_counts, compute_ratios
from shopstrata.sources.scratch import materialize


@dataclass(frozen=True)
class Shrinkage:
    """Regularisation parameters for the per-class covariance matrices."""

    pooled_rows: float = 1.0  # weight of the pooled covariance, in pseudo-observations
    diagonal: float = 0.1  # fraction by which correlations shrink towards zero
    floor: float = 1e-3  # variance added to every feature, to handle constant features


@dataclass(frozen=True)
class GaussianClass:
    """The prior probability and Gaussian feature distribution of one class."""

    prior: float
    mean: np.ndarray
    covariance: np.ndarray

    @cached_property
    def cholesky(self) -> np.ndarray:
        """The lower-triangular Cholesky factor of the covariance matrix."""
        return np.linalg.cholesky(self.covariance)

    def log_density(self, features: Column) -> Column:
        """Return log(prior * density), up to a constant shared by all classes."""
        centred = F.zip_with(
            features, F.lit(self.mean.tolist()), lambda x, mean: x - mean
        )
        whitening = F.array(
            *(F.lit(row.tolist()) for row in np.linalg.inv(self.cholesky))
        )

        def squared_mahalanobis(vector: Column) -> Column:
            return _array_sum(
                F.transform(whitening, lambda row: F.pow(_dot(row, vector), 2))
            )

        constant = np.log(self.prior) - np.log(np.diag(self.cholesky)).sum()
        return (
            float(constant) - F.transform(F.array(centred), squared_mahalanobis)[0] / 2
        )


@dataclass(frozen=True)
class Discriminant:
    """A fitted QDA model with one Gaussian per label seen in training."""

    classes: dict[int, GaussianClass]

    @classmethod
    def fit(
        cls, train_df: DataFrame, shrinkage: Shrinkage = Shrinkage()
    ) -> "Discriminant":
        """Fit on all rows, each with a `features` array and a `quality` label of 0 or 1."""
        moments = _compute_moments(train_df)
        row_counts = {label: matrix[0, 0] for label, matrix in moments.items()}
        means = {
            label: matrix[0, 1:] / row_counts[label]
            for label, matrix in moments.items()
        }
        scatters = {
            label: matrix[1:, 1:]
            - row_counts[label] * np.outer(means[label], means[label])
            for label, matrix in moments.items()
        }
        total_rows = sum(row_counts.values())
        classes = {}
        for label, scatter in scatters.items():
            pooled_scatter = shrinkage.pooled_rows * sum(scatters.values()) / total_rows
            blended_cov = (scatter + pooled_scatter) / (
                row_counts[label] + shrinkage.pooled_rows
            )
            variances = shrinkage.diagonal * np.diag(blended_cov) + shrinkage.floor
            covariance = (1 - shrinkage.diagonal) * blended_cov + np.diag(variances)
            classes[label] = GaussianClass(
                row_counts[label] / total_rows, means[label], covariance
            )
        return cls(classes)

    def probability(self, features: Column) -> Column:
        """Return P(label = 1). A single-class model returns its label, and an empty model 0.5."""
        if len(self.classes) < 2:
            return F.lit(float(next(iter(self.classes), 0.5)))
        neg_log_odds = self.classes[0].log_density(features) - self.classes[
            1
        ].log_density(features)
        return 1 / (1 + F.exp(neg_log_odds))


def score_quality(
    docs: DataFrame, labels: DataFrame, shrinkage: Shrinkage = Shrinkage()
) -> DataFrame:
    """Train on the labelled documents and return `doc_id` and `score` for every row.

    The score is the probability of quality 1 and depends only on the text, so identical texts get
    the same score. Duplicate rows are preserved. Null text is scored as empty, and text is never
    truncated. Rows with a null id or label are excluded from training. With no labels every score
    is 0.5, and with a single class it is that class's label. Empty input gives empty output. Other
    columns are ignored.
    """
    counts_df = materialize(compute_document_counts(docs), "counts")
    features_df = counts_df.select(
        "doc_id", build_feature_vector(F.col("counts")).alias("features")
    )
    model = Discriminant.fit(join_labels(features_df, labels), shrinkage)
    return features_df.select(
        "doc_id", model.probability(F.col("features")).alias("score")
    )


def build_feature_vector(counts: Column) -> Column:
    """Build roughly Gaussian features: logs of sizes and arcsine square roots of ratios."""
    n_words = counts["n_words"]
    sizes = [
        n_words + 1,
        (counts["word_chars"] + 5) / (n_words + 1),
        (n_words + 1) / (counts["n_lines"] + 1),
        (counts["n_distinct_words"] + 1) / (n_words + 1),
    ]
    arcsine_ratios = [
        F.asin(F.sqrt(ratio)) for ratio in compute_ratios(counts, padding=2).values()
    ]
    return F.array(*map(F.log, sizes), *arcsine_ratios)


def _compute_moments(train_df: DataFrame) -> dict[int, np.ndarray]:
    """Sum the outer products of (1, features) per label, giving the count, sums and cross-products.

    Decimal sums are exact, so the model doesn't depend on how the rows are partitioned.
    """
    point = F.col("point")
    points = train_df.select("quality", F.array_prepend("features", 1.0).alias("point"))
    products = F.flatten(
        F.transform(point, lambda x: F.transform(point, lambda y: x * y))
    )
    cells = points.select("quality", F.posexplode(products).alias("cell", "product"))
    sums = cells.groupBy("quality", "cell").agg(
        F.sum(F.col("product").cast("decimal(18, 10)"))
    )
    sums_by_label: dict[int, list[float]] = {}
    for label, _, total in sorted(sums.collect()):
        sums_by_label.setdefault(label, []).append(float(total))
    return {label: _to_square_matrix(values) for label, values in sums_by_label.items()}


def _to_square_matrix(values: Sequence[float]) -> np.ndarray:
    return np.reshape(values, (round(len(values) ** 0.5), -1))


def _dot(left: Column, right: Column) -> Column:
    return _array_sum(F.zip_with(left, right, lambda x, y: x * y))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
