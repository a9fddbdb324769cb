"""Helpers for building small test corpora. All texts, including the edge cases, are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.operators.relational import create_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two still WORDS",
    "İ ß É \x1c \x85   \U0001f600 \x00",
    "x" * 5000,
]
# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "anchor anomaly block component_id copies count counts draw fingerprint ids kept key length "
    "offset quality rate redacted row score size spans start target verdict version weight words"
).split() + ["with.dot"]


def generate_prose(
    seed: object, num_words: int, syllables: str = "ta ne ri so mu ka le di"
) -> str:
    """Generate deterministic sentences of synthetic words, with a few sentences per line."""
    rng = random.Random(str(seed))
    syllable_pool = syllables.split()
    tokens = []
    for _ in range(num_words):
        word = "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        is_sentence_start = not tokens or "." in tokens[-1]
        (separator,) = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3])
        tokens.append((word.capitalize() if is_sentence_start else word) + separator)
    return "".join(tokens).strip()


def generate_low_quality_text(seed: int, num_words: int) -> str:
    """Generate prose with one of four quality defects, selected by the seed."""
    words = generate_prose(seed, num_words).split()
    return [
        " ".join(word + "$#%"[i % 3] * 3 for i, word in enumerate(words)),
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words[::5] for _ in range(5)),
    ][seed % 4]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of doc_id, text and any extra columns, in at most three partitions."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    return create_dataframe(spark, list(rows), schema).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def sample_rows(folder, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))
