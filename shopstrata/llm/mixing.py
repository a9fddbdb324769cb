"""Mix sources to target weights by upsampling or downsampling their documents.

All logic uses DataFrame expressions. Sources stay in a DataFrame, so their number is unbounded,
and map-side partial aggregation handles skew from sources that dominate the corpus.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.draws import seeded_uniform
from shopstrata.operators.ranking import with_rank_counts
from shopstrata.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Mixture:
    """Configuration for a data mixture."""

    weigh: WeightFunction
    budget: float = 1.0  # Target output size, as a multiple of the corpus size
    max_rate: float = 3.0  # Maximum sampling rate for any source
    seed: int = 0


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, using `default_weight` for each unlisted source."""

    def with_weights(sources_df: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), weight)
            for name, weight in weights.items()
        )
        return sources_df.withColumn(
            "weight", F.coalesce(*cases, F.lit(default_weight))
        )

    return with_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def with_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_rank_counts(sources_df, F.col("source").asc_nulls_last())
        index = (F.col("rows_before") % len(weights)).cast("int")
        return ranked_df.select(
            *sources_df.columns, F.get(F.lit(list(weights)), index).alias("weight")
        )

    return with_weights


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, `target`, `rate` and `copies` per row.

    Sizes are word counts over the full text, with null text counted as 0. A null source is treated
    like any other source. A source with no words has a target and rate of 0. The random draw for
    the extra copy depends only on the id and seed, so it is deterministic and identical for
    duplicate rows, each of which is counted. Rows with a null id are sampled by their text. Empty
    input returns no rows. Other columns are ignored.
    """
    doc_sizes_df = docs.select(
        "doc_id",
        "source",
        _word_count().alias("size"),
        _sampling_draw(mixture).alias("draw"),
    )
    doc_sizes_df = materialize(doc_sizes_df, "sizes")
    plan_df = _with_copy_counts(
        doc_sizes_df, compute_source_targets(doc_sizes_df, mixture)
    )
    return plan_df.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Resample rows to the copy counts from `plan_mix`, preserving columns of any name."""
    targets_df = compute_source_targets(
        docs.select("source", _word_count().alias("size")), mixture
    )
    wrapped_df = docs.select(
        F.struct("*").alias("row"), "source", _sampling_draw(mixture).alias("draw")
    )
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return (
        _with_copy_counts(wrapped_df, targets_df).select("row", copies).select("row.*")
    )


def compute_source_targets(doc_sizes_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute `source_size`, `target` and sampling `rate` per `source` from each row's `size`.

    The result is materialized so Spark knows its size and broadcasts it only if it is small.
    """
    sizes_df = materialize(
        doc_sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")),
        "sources",
    )
    sources_df = materialize(mixture.weigh(sizes_df), "sources")
    size = F.col("source_size")
    weight = F.col("weight").cast("double")
    allocation = weight * _solve_words_per_weight(sources_df, mixture)
    cap = size * float(mixture.max_rate)
    rate = F.least(allocation / size, F.lit(float(mixture.max_rate)))
    targets_df = sources_df.select(
        "source",
        "source_size",
        F.least(allocation, cap).alias("target"),
        F.when(size > 0, rate).otherwise(0.0).alias("rate"),
    )
    return materialize(targets_df, "targets")


def _solve_words_per_weight(sources_df: DataFrame, mixture: Mixture) -> float:
    """Find the words per unit weight by water-filling, redistributing capped sources' excess."""
    size = F.col("source_size")
    weight = F.col("weight").cast("decimal(28, 12)")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= size * float(mixture.max_rate)
        sums = (
            F.sum(size),
            F.sum(F.when(is_capped, size).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        )
        total_size, capped_size, uncapped_weight = sources_df.agg(*sums).first()
        if not uncapped_weight:
            return words_per_weight
        next_estimate = (
            mixture.budget * total_size - mixture.max_rate * capped_size
        ) / float(uncapped_weight)
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _with_copy_counts(df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Add `copies`: floor(rate), plus one if the row's draw is below the rate's fractional part."""
    targets_df = targets_df.withColumnRenamed("source", "of_source")
    joined_df = df.join(targets_df, F.col("source").eqNullSafe(F.col("of_source")))
    base_copies = F.floor("rate")
    return joined_df.withColumn(
        "copies",
        base_copies + (F.col("draw") < F.col("rate") - base_copies).cast("long"),
    )


def _word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def _sampling_draw(mixture: Mixture) -> Column:
    fallback_text = F.when(F.col("doc_id").isNull(), F.col("text"))
    return seeded_uniform(mixture.seed, F.col("doc_id").cast("long"), fallback_text)
