"""Covering locality-sensitive hashing (Pagh, 2016): no false negatives within a Hamming radius.

Each bit position is assigned a non-zero binary vector of length radius + 1. Each such vector v
defines a mask that selects the positions whose vector has an odd dot product with v. Any `radius`
vectors are orthogonal to some v, so that mask excludes every position where a close pair differs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.tasks import map_partitions
from shopstrata.operators.relational import create_dataframe, join_lookup, union_all
from shopstrata.sources.scratch import Workspace

FINGERPRINT_BITS = 64
MAX_BUCKET_SIZE = 512


def build_covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Build covering masks for fingerprints known to match on the bits in `fixed_mask`."""
    vectors = range(1, 2 ** (radius + 1))
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not fixed_mask >> bit & 1]
    vector_by_bit = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}
    masks = {
        fixed_mask
        | sum(
            1 << bit
            for bit, bit_vector in vector_by_bit.items()
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    }
    return sorted(masks)


def find_near_duplicate_edges(
    nodes_df: DataFrame,
    radius: int,
    workspace: Workspace,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges from `node` to a smaller `parent` that connect all fingerprints within `radius`.

    `nodes_df` has one row per `fingerprint`. Buckets larger than `max_bucket_size` are split again
    on the bits their mask left free. This terminates because a bucket with f free bits has at most
    2**f members. Each bucket produces fewer edges than it has members.
    """
    size_limit = max(max_bucket_size, 2**radius)
    initial_masks = F.lit(
        [_to_signed_int64(mask) for mask in build_covering_masks(radius)]
    ).cast("array<long>")
    entries_df = nodes_df.select("fingerprint", F.explode(initial_masks).alias("mask"))
    bounded_dfs = []
    while True:
        collisions_df = workspace.store(_find_collisions(entries_df))
        bounded_dfs.append(collisions_df.filter(F.col("members") <= size_limit))
        oversized_df = collisions_df.filter(F.col("members") > size_limit)
        masks = [mask for (mask,) in oversized_df.select("mask").distinct().collect()]
        if not masks:
            break
        entries_df = _refine_buckets(oversized_df, masks, radius)
    members = F.collect_list("fingerprint")
    buckets_df = (
        union_all(bounded_dfs).groupBy("mask", "bits").agg(members.alias("members"))
    )
    build_edges = partial(_build_spanning_edges, radius=radius)
    return map_partitions(
        buckets_df.select("members"), build_edges, "node long, parent long"
    ).distinct()


def _refine_buckets(entries_df: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Emit each `fingerprint` once per refinement of its `mask`, which must be in `masks`."""
    refinements = [
        (mask, _to_signed_int64(refined))
        for mask in masks
        for refined in build_covering_masks(radius, mask % 2**FINGERPRINT_BITS)
    ]
    # Safe to broadcast: the number of masks depends only on the radius.
    refinements_df = F.broadcast(
        create_dataframe(entries_df.sparkSession, refinements, "mask long, finer long")
    )
    return entries_df.join(refinements_df, "mask").select(
        "fingerprint", F.col("finer").alias("mask")
    )


def _find_collisions(entries_df: DataFrame) -> DataFrame:
    """Return entries that share a bucket, with the bucket's key (`bits`) and size (`members`)."""
    entries_df = entries_df.withColumn(
        "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    bucket_sizes_df = entries_df.groupBy("mask", "bits").agg(
        F.count("*").alias("members")
    )
    return join_lookup(
        entries_df, bucket_sizes_df.filter(F.col("members") > 1), ["mask", "bits"]
    )


def _build_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[tuple]:
    for batch in batches:
        buckets = batch["members"]
        nodes = buckets.flatten().to_numpy()
        bucket_sizes = buckets.value_lengths().to_numpy()
        components = _find_bucket_components(
            nodes.view(np.uint64), bucket_sizes, radius
        )
        min_nodes = nodes.copy()
        np.minimum.at(min_nodes, components, nodes)
        has_parent = nodes != min_nodes[components]
        yield nodes[has_parent], min_nodes[components][has_parent]


def _find_bucket_components(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> np.ndarray:
    """Label each fingerprint with the lowest index in its connected component within its bucket.

    All buckets are scanned together, comparing members at offsets 1, 2, 3, and so on. Matches are
    merged immediately with union-find to avoid accumulating a list of pairs.
    """
    parents = np.arange(len(fingerprints))
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    active = parents.copy()
    for offset in range(1, bucket_sizes.max(initial=0)):
        active = active[active + offset < bucket_ends[active]]
        distances = np.bitwise_count(
            fingerprints[active] ^ fingerprints[active + offset]
        )
        matches = active[distances <= radius]
        while len(matches := matches[parents[matches] != parents[matches + offset]]):
            left_roots = parents[matches]
            right_roots = parents[matches + offset]
            parents[np.maximum(left_roots, right_roots)] = np.minimum(
                left_roots, right_roots
            )
            while not np.array_equal(grandparents := parents[parents], parents):
                parents = grandparents
    return parents


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS)
