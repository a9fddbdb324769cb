"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword of +1 and -1 bits. Each bit has a binary naive Bayes classifier
trained on hashed byte n-grams. A text is assigned to the nearest codeword, with each bit's loss
weighted by its classifier's accuracy for that language (loss-weighted decoding; Escalera, Pujol and
Radeva, 2008). Individual passages are also classified to detect mixed-language text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.tasks import (
    batch_by_size,
    map_partitions,
    make_row_udf,
    iter_rows,
    valid_text,
)

UNDETERMINED = "und"
FEATURE_BITS = 16
NGRAM_BYTES = (1, 2, 3, 4)
# Caps the model size (2**FEATURE_BITS counts per language), since it is collected and broadcast.
MAX_LANGUAGES = 256
# Interpolation weight for smoothing each language's n-gram distribution towards the overall mean.
SMOOTHING = 0.02
# A margin is MARGIN_SCALE times the mean log odds per n-gram, with this many neutral n-grams added.
PRIOR_NGRAMS = 60
MARGIN_SCALE = 6.0
PASSAGE_BYTES = 2**8
CHUNK_BYTES = 2**14

_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_BLANK_NON_LETTERS = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))
_PREFIX_MASKS = np.array([[256**size - 1] for size in NGRAM_BYTES], np.uint32)
# Multiplicative hashing constant: the largest prime below 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with a codeword and per-bit loss weights (`trust`) for each language."""

    languages: list[str]
    codewords: np.ndarray
    trust: np.ndarray
    log_odds: np.ndarray  # shape: (n-gram features, bits)

    @classmethod
    def fit(cls, docs: DataFrame) -> "LanguageIdentifier":
        """Train on the full `text` of every row with at least one letter and a non-null `lang`.

        Raises ValueError if there are more than MAX_LANGUAGES distinct languages.
        """
        train_df = docs.filter(F.col("lang").isNotNull() & _has_letter()).select(
            "lang", "text"
        )
        lang_rows = (
            train_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(lang_rows) > MAX_LANGUAGES:
            raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
        languages = sorted(lang for (lang,) in lang_rows)
        codewords = build_code_matrix(len(languages))
        if len(languages) < 2:
            return cls(
                languages,
                codewords,
                codewords,
                np.zeros((2**FEATURE_BITS, 0), np.float32),
            )
        log_odds = _compute_log_odds(_count_ngrams(train_df, languages), codewords)
        positive_rates = _compute_positive_rates(train_df, languages, log_odds)
        accuracy = np.where(codewords > 0, positive_rates, 1 - positive_rates)
        return cls(
            languages,
            codewords,
            accuracy / accuracy.mean(axis=1, keepdims=True),
            log_odds,
        )

    def predict(
        self, docs: DataFrame, min_lead: float = 0.5, min_share: float = 0.75
    ) -> DataFrame:
        """Return `doc_id`, `lang_pred`, `score` (0 to 1) and `ambiguous` for every row.

        The prediction depends only on the row's full text; ties go to the first language in code
        point order. The score is the predicted language's probability times the share of passages
        that agree with it. A prediction is ambiguous if its lead over the runner-up is below
        `min_lead`, or if that share is below `min_share`.

        Null text and text without letters are marked ambiguous, with language "und" and score 0,
        as is any text if the model has no languages. Null ids and duplicate rows are preserved,
        empty input returns no rows, and other columns are ignored.
        """
        spark = docs.sparkSession
        undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(0.0), F.lit(0.0))
        schema = "struct<lang_pred: string, probability: double, lead: double, share: double>"
        prediction = undetermined.cast(schema)
        if self.languages:
            decoded = make_row_udf(spark, self.decode, schema)(valid_text())
            prediction = F.when(_has_letter(), decoded).otherwise(prediction)
        pred_df = docs.select("doc_id", prediction.alias("verdict")).select(
            "doc_id", "verdict.*"
        )
        return pred_df.select(
            "doc_id",
            "lang_pred",
            (F.col("probability") * F.col("share")).alias("score"),
            ((F.col("lead") < min_lead) | (F.col("share") < min_share)).alias(
                "ambiguous"
            ),
        )

    def decode(self, text: str) -> tuple[str, float, float, float]:
        """Return the top language, its probability, lead over the runner-up and share of text."""
        total = np.zeros(self.log_odds.shape[1])
        votes = np.zeros(len(self.languages))
        passages = _iter_chunk_log_odds(text, self.log_odds, PASSAGE_BYTES)
        for batch in batch_by_size(passages, CHUNK_BYTES // PASSAGE_BYTES):
            sums, ngram_counts = map(np.array, zip(*batch))
            nearest = self._distances(
                _scale_margins(sums, ngram_counts[:, None])
            ).argmin(axis=1)
            votes += np.bincount(nearest, ngram_counts, len(votes))
            total += sums.sum(axis=0)
        distances = self._distances(_scale_margins(total, votes.sum()))
        nearest = distances.argmin()
        odds = np.exp(distances.min() - distances)
        second, best = np.sort(np.append(odds / odds.sum(), 0))[-2:].tolist()
        return (
            self.languages[nearest],
            best,
            best - second,
            float(votes[nearest] / votes.sum()),
        )

    def _distances(self, margins: np.ndarray) -> np.ndarray:
        """Return each codeword's weighted logistic loss. Bits are the last axis of `margins`."""
        losses = np.logaddexp(0, np.concatenate([-margins, margins], axis=-1))
        return np.einsum("...b,lb->...l", losses, self._loss_weights)

    @cached_property
    def _loss_weights(self) -> np.ndarray:
        """Each language's loss weights for its +1 bits, followed by those for its -1 bits."""
        return np.hstack([self.trust * (self.codewords == sign) for sign in (1, -1)])


def build_code_matrix(languages: int, num_trials: int = 200) -> np.ndarray:
    """Build a matrix of well-separated +1/-1 codewords, one row per language.

    For up to six languages, use an exhaustive code with one bit per binary split. Otherwise, sample
    random codes with balanced splits and pick the one with the largest minimum Hamming distance.
    """
    if languages <= 6:
        splits = np.arange(1, 2 ** max(languages - 1, 0))
        return 2 * (splits >> np.arange(languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    num_bits = round(10 * np.log2(languages))
    balanced_code = np.tile(np.arange(languages)[:, None] % 2 * 2 - 1, num_bits)
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(num_trials))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(languages, 1)].max()
    )


def compute_margins(text: str, log_odds: np.ndarray) -> np.ndarray:
    """Return each bit classifier's margin for the full text. Short texts get small margins."""
    return _scale_margins(
        *map(sum, zip(*_iter_chunk_log_odds(text, log_odds, CHUNK_BYTES)))
    )


def _scale_margins(
    log_odds_sums: np.ndarray, ngram_counts: np.ndarray | float
) -> np.ndarray:
    return MARGIN_SCALE * log_odds_sums / (ngram_counts + PRIOR_NGRAMS)


def _iter_chunk_log_odds(
    text: str, log_odds: np.ndarray, chunk_bytes: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the summed log odds per bit and the n-gram count for each chunk of the text."""
    for features in _extract_features(text, chunk_bytes):
        yield np.ones(len(features), np.float32) @ log_odds.take(features, axis=0), len(
            features
        )


def _extract_features(
    text: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[np.ndarray]:
    """Yield hashed byte n-grams of the lowercased words, one array per chunk."""
    normalized = b" ".join(text.lower().encode().translate(_BLANK_NON_LETTERS).split())
    padded = b" " + normalized + b"   "
    windows = np.ndarray(len(normalized) + 1, "<u4", padded, strides=1)
    for start in range(0, len(windows), chunk_bytes):
        ngrams = windows[start : start + chunk_bytes].copy() & _PREFIX_MASKS
        yield (ngrams * _HASH_MULTIPLIER >> np.uint32(32 - FEATURE_BITS)).ravel()


def _count_ngrams(train_df: DataFrame, languages: list[str]) -> np.ndarray:
    """Count n-gram features per language, pre-aggregating within each partition."""
    texts = train_df.select("lang", valid_text())
    schema = "language int, feature int, uses long"
    partial_counts = map_partitions(
        texts, partial(_count_partition, languages=languages), schema
    )
    aggregated = (
        partial_counts.groupBy("language", "feature").agg(F.sum("uses")).toArrow()
    )
    lang_idx, feature_idx, totals = (column.to_numpy() for column in aggregated.columns)
    counts = np.zeros((len(languages), 2**FEATURE_BITS))
    counts[lang_idx, feature_idx] = totals
    return counts


def _count_partition(
    batches: Iterator[pa.RecordBatch], languages: list[str]
) -> Iterator[tuple]:
    counts = np.zeros((len(languages), 2**FEATURE_BITS), np.int64)
    counts_by_lang = dict(zip(languages, counts))
    for lang, text in iter_rows(batches):
        for features in _extract_features(text):
            np.add.at(counts_by_lang[lang], features, 1)
    for lang_idx, lang_counts in enumerate(counts):
        features = np.flatnonzero(lang_counts)
        yield np.full(len(features), lang_idx), features, lang_counts[features]


def _compute_log_odds(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Compute log odds per feature and bit, weighting languages equally regardless of data size."""
    probs = counts / counts.sum(axis=1, keepdims=True)
    background = probs.mean(axis=0) + 1 / counts.shape[1]
    probs = (1 - SMOOTHING) * probs + SMOOTHING * background / 2
    class_masks = codewords > 0, codewords < 0
    positive, negative = (probs.T @ (mask / mask.sum(axis=0)) for mask in class_masks)
    return np.log(positive / negative).astype(np.float32)


def _compute_positive_rates(
    train_df: DataFrame, languages: list[str], log_odds: np.ndarray
) -> np.ndarray:
    """Return the smoothed fraction of documents classified as +1, per language and bit."""
    margins_udf = make_row_udf(
        train_df.sparkSession,
        partial(compute_margins, log_odds=log_odds),
        "array<double>",
    )
    bit_margins = F.posexplode(margins_udf(valid_text())).alias("bit", "margin")
    positive_rate = (F.count_if(F.col("margin") > 0) + 1) / (F.count("*") + 2)
    rates = np.zeros((len(languages), log_odds.shape[1]))
    rates_df = (
        train_df.select("lang", bit_margins).groupBy("lang", "bit").agg(positive_rate)
    )
    for lang, bit, rate in rates_df.collect():
        rates[languages.index(lang), bit] = rate
    return rates


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
