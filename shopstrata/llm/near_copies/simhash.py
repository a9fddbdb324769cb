"""Cluster and remove near-duplicate documents using SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.near_copies.covering import (
    FINGERPRINT_BITS,
    MAX_BUCKET_SIZE,
    find_near_duplicate_edges,
)
from shopstrata.llm.tasks import make_row_udf, staging_workspace, text_bytes
from shopstrata.operators.components import find_connected_components
from shopstrata.operators.relational import (
    deduplicate_by_key,
    join_lookup,
    mask_partitioning,
)
from shopstrata.sources.scratch import materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
SEED = 42
SHINGLES_PER_BATCH = 2**15

_ROW_KEY_COLUMNS = ["place", "digest"]


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return `doc_id`, the 64-bit `fingerprint` and `component_id` for each row.

    Fingerprints within Hamming distance `radius` are connected, and the component id is the
    smallest document id in the connected component. Texts are never truncated. Null, empty and
    blank texts have fingerprint 0, which matches like any other. Duplicate rows are preserved, and
    sharing an id does not connect rows. Rows with a null id are clustered as usual; a component
    with only such rows has a null id. Empty input returns no rows. Other columns are ignored.
    """
    fingerprints_df = _compute_fingerprints(
        docs, shingle_words, F.col("doc_id").cast("long")
    )
    return cluster_fingerprints(fingerprints_df, radius)


def cluster_fingerprints(
    df: DataFrame, radius: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Add `component_id` to a DataFrame of `doc_id` and `fingerprint`."""
    clustered_df = _with_component_roots(df, radius, max_bucket_size)
    component_ids_df = clustered_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_lookup(clustered_df, component_ids_df, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, with all its columns.

    The row with the smallest id is kept, nulls last. Ties are broken by hash, so the result is
    deterministic. Different texts that share an id are evaluated independently.
    """
    clustered_df = _with_component_roots(
        _compute_fingerprints(docs, shingle_words, *_build_row_key()), radius
    )
    canonical_df = deduplicate_by_key(
        clustered_df.groupBy("root", *_ROW_KEY_COLUMNS).count(), ["root"]
    )
    canonical_df = materialize(canonical_df.drop("root"), "firsts")
    keyed_df = docs.select(F.struct("*").alias("row"), *_build_row_key())

    def select_canonical_rows(condition: Column) -> DataFrame:
        # The canonical keys scale with the corpus, so never broadcast them.
        return keyed_df.join(
            canonical_df.filter(condition).hint("shuffle_hash"),
            _ROW_KEY_COLUMNS,
            "left_semi",
        )

    # Aggregate only duplicate rows, so other texts aren't sorted and a skewed id can be split.
    duplicate_groups = mask_partitioning(
        select_canonical_rows(F.col("count") > 1), _ROW_KEY_COLUMNS
    ).groupBy(_ROW_KEY_COLUMNS)
    deduplicated_df = duplicate_groups.agg(
        F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
    )
    return (
        select_canonical_rows(F.col("count") == 1)
        .unionByName(deduplicated_df)
        .select("row.*")
    )


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return a signed fingerprint of the bits that are set in over half of the shingle hashes.

    Only ASCII letters are lowercased. A text shorter than `shingle_words` words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, *columns: Column
) -> DataFrame:
    simhash_udf = make_row_udf(
        docs.sparkSession, partial(compute_simhash, shingle_words=shingle_words), "long"
    )
    fingerprints_df = docs.select(
        *columns, simhash_udf(text_bytes()).alias("fingerprint")
    )
    return materialize(fingerprints_df, "fingerprints")


def _with_component_roots(
    df: DataFrame, radius: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Add `root`, the smallest fingerprint in each row's connected component.

    Fingerprints are deduplicated first, so exact duplicates add no clustering cost.
    """
    with staging_workspace(df.sparkSession, "collisions") as workspace:
        nodes_df = workspace.store(df.select("fingerprint").distinct())
        roots_df = find_connected_components(
            find_near_duplicate_edges(nodes_df, radius, workspace, max_bucket_size)
        )
    joined_df = df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined_df.select(
        *df.columns, F.coalesce("parent", "fingerprint").alias("root")
    )


def _build_row_key() -> list[Column]:
    """Build a non-null composite key (id, text hash) that identifies documents and sorts by id."""
    sort_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return [sort_key.alias("place"), F.xxhash64(text_bytes()).alias("digest")]
