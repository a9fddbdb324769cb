"""Queries that run each operator with production settings on a directory of Parquet tables.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality)
and `embeddings` (vec_id, embedding). Results are reports, with digests in place of text and tokens.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.llm.language_id import LanguageIdentifier
from shopstrata.llm.language_model.model import TrigramModel
from shopstrata.llm.mixing import Mixture, plan_mix, cyclic_weights
from shopstrata.llm.near_copies.simhash import find_near_duplicate_groups
from shopstrata.llm.packing.sequences import pack_documents
from shopstrata.llm.privacy.identifiers import PII_KINDS
from shopstrata.llm.privacy.personal_data import find_pii
from shopstrata.llm.quality.discriminant import score_quality
from shopstrata.llm.quality.rules import evaluate_documents
from shopstrata.llm.repeats.passages import remove_repeats
from shopstrata.llm.search.index import BitSlicedIndex

QUALITY_THRESHOLD = 0.7
NEIGHBOURS, QUERY_SPACING = 5, 50
MIXTURE = Mixture(cyclic_weights([1, 2, 3]), budget=1.0, max_rate=3.0)
TOKENIZER_NAME = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
REPEAT_BYTES = 100

# Reference implementation of `nearest_vectors` in DuckDB SQL.
NEAREST_VECTORS_SQL = f"""
WITH quantised AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS components
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           list_inner_product(q.components, c.components)::BIGINT AS score
    FROM quantised q JOIN quantised c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % {QUERY_SPACING} = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= {NEIGHBOURS}
"""


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `sf_dir`."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the test fold of an `n_folds`-way split."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == 2


def pack_for_training(docs: DataFrame, keep_ids: bool) -> DataFrame:
    """Pack documents into sequences using the production tokenizer in `$TOKENIZER_DIR`."""
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    return pack_documents(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, keep_ids
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being good, training on three of four folds."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out(4))
    scores = score_quality(read_table(spark, sf_dir, "documents"), labels)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(4).alias("held_out"), "score", predicted)


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on six of seven folds."""
    model, scores = TrigramModel.fit_and_score(
        read_table(spark, sf_dir, "documents"), ~held_out(7)
    )
    return scores.select(
        "doc_id",
        held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.unigrams.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five other vectors by quantised inner product for every fiftieth vector."""
    vectors = read_table(spark, sf_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_SPACING == 0)
    return BitSlicedIndex.build(vectors).search(queries, NEIGHBOURS)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document and the target for its source."""
    plan = plan_mix(read_table(spark, sf_dir, "documents"), MIXTURE)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the unobfuscated ones."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_literal_spans(kind: str) -> Column:
        return F.size(F.filter(literal_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    literal_spans = F.filter("spans", lambda span: span["literal"])
    return find_pii(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(count_literal_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(format_spans(literal_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the quality rules."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluate_documents(docs, labels).select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly"
    )


def packing_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position and checksum of each document segment in the training sequences."""
    return pack_for_training(read_table(spark, sf_dir, "documents"), keep_ids=False)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the remainder."""
    return remove_repeats(read_table(spark, sf_dir, "documents"), REPEAT_BYTES).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on three of four folds."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = LanguageIdentifier.fit(docs.filter(~held_out(4))).predict(docs)
    is_held_out = held_out(4).alias("held_out")
    return predictions.select("doc_id", is_held_out, "lang_pred", "score", "ambiguous")
