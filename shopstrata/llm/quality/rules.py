"""Quality filtering with two fixed rules and an isolation forest over document statistics.

The forest is trained on good documents only, so it also rejects kinds of junk absent from the
labels. Its threshold minimises classification errors over all labelled documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.draws import seeded_uniform
from shopstrata.llm.quality.isolation import IsolationForest
from shopstrata.llm.quality.labels import join_labels
from shopstrata.llm.quality.statistics import (
    counts_column,
    compute_document_counts,
    compute_ratios,
)
from shopstrata.llm.tasks import make_batch_udf
from shopstrata.sources.scratch import Workspace, materialize

# Number of equal steps from 0 to 1 in the threshold grid search.
THRESHOLD_STEPS = 10_000


@dataclass(frozen=True)
class RuleSettings:
    """Thresholds for the fixed rules and hyperparameters for the isolation forest."""

    min_words: int = 20
    max_repeat_percent: int = 30
    trees: int = 200
    rows_per_tree: int = 256
    depth: int = 10
    sample_rows: int = (
        8192  # maximum number of good documents sampled to train the forest
    )
    seed: int = 0

    def base_failed(self, counts: Column) -> Column:
        """Return whether a document is too short or has too many words in repeated windows."""
        n_words = counts["n_words"]
        n_repeated = counts["n_repeat_words"]
        return (n_words < self.min_words) | (
            100 * n_repeated > self.max_repeat_percent * n_words
        )


@dataclass(frozen=True)
class QualityRules:
    """Fitted quality rules. `forest` is None if there were no good training examples."""

    settings: RuleSettings
    forest: IsolationForest | None
    threshold: float

    @classmethod
    def fit(
        cls, counts_df: DataFrame, labels: DataFrame, settings: RuleSettings
    ) -> "QualityRules":
        """Fit on the labelled rows from `compute_document_counts` that pass the fixed rules."""
        train_df = join_labels(
            counts_df.filter(~settings.base_failed(F.col("counts"))), labels
        )
        with Workspace("examples") as workspace:
            train_df = workspace.store(train_df)
            points = _sample_points(train_df.filter(F.col("quality") == 1), settings)
            if not len(points):
                return cls(settings, None, 1.0)
            forest = IsolationForest.grow(
                points,
                settings.trees,
                settings.rows_per_tree,
                settings.depth,
                settings.seed,
            )
            return cls(
                settings,
                forest,
                _find_best_threshold(train_df, _anomaly_score(train_df, forest)),
            )

    def judge(self, counts_df: DataFrame) -> DataFrame:
        """Add `base_failed`, `anomaly` and `kept` columns to a DataFrame with a `counts` struct."""
        counts = F.col("counts")
        anomaly = _anomaly_score(counts_df, self.forest) if self.forest else F.lit(0.0)
        scored_df = counts_df.withColumns(
            {"base_failed": self.settings.base_failed(counts), "anomaly": anomaly}
        )
        passes_rules = ~F.col("base_failed") & (F.col("anomaly") <= self.threshold)
        return scored_df.withColumn("kept", passes_rules)


def evaluate_documents(
    docs: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return `doc_id`, the `TextCounts` fields, `base_failed`, `anomaly` and `kept` for every row.

    The result depends only on the full text, so identical texts get the same result. Duplicate rows
    are preserved. Null or empty text has no words and fails the fixed rules. Rows with a null id or
    label are excluded from training. With no good examples, only the fixed rules apply. Empty input
    gives empty output. Other columns are ignored.
    """
    counts_df = materialize(compute_document_counts(docs), "counts")
    evaluated_df = QualityRules.fit(counts_df, labels, settings).judge(counts_df)
    return evaluated_df.select("doc_id", "counts.*", "base_failed", "anomaly", "kept")


def filter_documents(
    docs: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return the rows that pass `evaluate_documents`, preserving all columns regardless of name.

    Counts are recomputed when applying the rules, to avoid shuffling the text for a join.
    """
    with Workspace("counts") as workspace:
        rules = QualityRules.fit(
            workspace.store(compute_document_counts(docs)), labels, settings
        )
    counts = counts_column(docs.sparkSession)
    counts_df = docs.select(F.struct("*").alias("row"), counts.alias("counts"))
    return rules.judge(counts_df).filter("kept").select("row.*")


def build_rule_features(counts: Column) -> Column:
    """Build a feature vector with values from 0 to 1.

    Square roots spread out the small ratios, the range in which prose and junk separate.
    """
    ratios = compute_ratios(counts, padding=10)
    sqrt_features = ["symbols", "capitals", "punctuation", "stutters"]
    squared_features = ["digits", "top_word", "duplicate_lines", "repeated_windows"]
    word_length = counts["word_chars"] / (
        counts["word_chars"] + 5 * counts["n_words"] + 1
    )
    return F.array(
        *(F.sqrt(ratios[name]) for name in sqrt_features),
        *(F.pow(ratios[name], 2) for name in squared_features),
        word_length,
    )


def _sample_points(good_df: DataFrame, settings: RuleSettings) -> np.ndarray:
    """Collect feature vectors for the `sample_rows` documents with the smallest hashes.

    Prefilter to about twice that many rows, so that each task doesn't send its own full top-k.
    """
    counts = F.col("counts")
    sample_key = seeded_uniform(settings.seed, F.col("doc_id"))
    candidates = good_df.filter(sample_key * good_df.count() < 2 * settings.sample_rows)
    sample = candidates.orderBy(sample_key, counts).limit(settings.sample_rows)
    return np.array(
        [point for (point,) in sample.select(build_rule_features(counts)).collect()]
    )


def _anomaly_score(counts_df: DataFrame, forest: IsolationForest) -> Column:
    def score_batch(points: pa.Array) -> pa.Array:
        return pa.array(
            forest.scores(points.flatten().to_numpy().reshape(len(points), -1))
        )

    return make_batch_udf(counts_df.sparkSession, score_batch, "double")(
        build_rule_features(F.col("counts"))
    )


def _find_best_threshold(train_df: DataFrame, anomaly: Column) -> float:
    """Return the threshold that misclassifies the fewest rows, taking the median on ties."""
    step = F.ceil(anomaly * THRESHOLD_STEPS).alias("step")
    histogram = train_df.select("quality", step).groupBy("quality", "step").count()
    junk_counts, good_counts = bin_counts = np.zeros((2, THRESHOLD_STEPS + 1), np.int64)
    for quality, bin_index, count in histogram.collect():
        bin_counts[quality, bin_index] = count
    errors = np.cumsum(junk_counts) + good_counts.sum() - np.cumsum(good_counts)
    best_steps = np.flatnonzero(errors == errors.min())
    # With no junk examples, reject anything more anomalous than every good example.
    return float(
        best_steps[len(best_steps) // 2 if junk_counts.any() else 0] / THRESHOLD_STEPS
    )
