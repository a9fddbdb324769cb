"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve their input columns. See the operator docstrings for how nulls,
duplicate rows and other edge cases are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.llm.mixing import mix_sources
from shopstrata.llm.near_copies.simhash import drop_near_duplicates
from shopstrata.llm.privacy.personal_data import redact_pii
from shopstrata.llm.quality.rules import filter_documents
from shopstrata.llm.queries import MIXTURE, pack_for_training, read_table
from shopstrata.llm.tasks import staging_workspace


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and anomalous documents, including null and empty ones."""
    return filter_documents(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the first document in each exact or near-duplicate group."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace emails, IP addresses, card and phone numbers with tags. No rows are dropped."""
    return redact_pii(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target word share. Copies keep the original ID."""
    return mix_sources(docs, MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including upsampled copies, and pack the chunks into sequences."""
    return pack_for_training(docs, keep_ids=True)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", deduplicate),
    ("pii_redaction", redact),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    staged_df = None
    with staging_workspace(spark, "corpus") as workspace:
        for _, stage in STAGES:
            docs = staged_df = workspace.store(
                stage(spark, docs, sf_dir), replacing=staged_df
            )
        return workspace.keep(docs)
