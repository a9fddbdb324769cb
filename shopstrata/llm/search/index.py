"""A bit-sliced index of quantised vectors, stored as a table of segments and searched in blocks.

Rows and queries are hash-partitioned into blocks by id and vector, so identical vectors do not
cause skew. Each task searches a segment with a block of queries and emits the top k rows per query.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.search.bit_slices import Segment
from shopstrata.llm.tasks import map_partitions
from shopstrata.operators.ranking import top_n_per_group
from shopstrata.sources.scratch import materialize

# Approximate number of vector components per segment or query block.
BLOCK_COMPONENTS = 2**19

_SEGMENT_SCHEMA = "segment int, ids array<long>, least array<long>, slices binary"
_HIT_SCHEMA = "query_id long, vec_id long, score long"


@dataclass(frozen=True)
class BitSlicedIndex:
    """Materialized index segments covering every valid row of a `vec_id` and `embedding` table.

    Each component x is quantised to floor(scale * x). A row is excluded, as both candidate and
    query, if its id or vector is null, if it has a null or non-finite component, or if its scores
    could overflow 64 bits. Shorter vectors are zero-padded, so an empty vector scores 0. Other
    columns are ignored.
    """

    segments: DataFrame
    segment_count: int
    scale: int
    block_components: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        scale: int = 256,
        block_components: int = BLOCK_COMPONENTS,
    ) -> "BitSlicedIndex":
        """Build an index over all valid vectors."""
        blocks, segment_count = _group_into_blocks(
            quantise_vectors(vectors, scale), block_components
        )
        segments = materialize(
            map_partitions(blocks, _build_segments, _SEGMENT_SCHEMA), "segments"
        )
        return cls(segments, segment_count, scale, block_components)

    def search(
        self, queries: DataFrame, count: int, skip_own: bool = True
    ) -> DataFrame:
        """Return each query's top `count` inner products as `query_id`, `rank`, `vec_id`, `score`.

        Ties go to the smaller id. `skip_own` excludes rows with the same id as the query. Duplicate
        rows count once, and different queries with the same id share one ranking. If there are
        fewer than `count` candidates, all are returned. Empty input on either side returns no rows.
        """
        blocks, block_count = _group_into_blocks(
            quantise_vectors(queries, self.scale), self.block_components
        )
        join_keys = ["segment", "block"]
        num_partitions = _choose_partition_count(
            self.segments, self.segment_count * block_count
        )
        segments = self.segments.withColumn("block", _explode_range(block_count))
        blocks = blocks.withColumn("segment", _explode_range(self.segment_count))
        pairs = segments.repartition(num_partitions, *join_keys).join(
            blocks.repartition(num_partitions, *join_keys), join_keys
        )
        hits = map_partitions(
            pairs, partial(_search_cells, count=count, skip_own=skip_own), _HIT_SCHEMA
        )
        top_hits = top_n_per_group(
            hits, ["query_id"], [F.desc("score"), F.asc("vec_id")], count
        )
        return top_hits.select(
            "query_id", F.col("position").alias("rank"), "vec_id", "score"
        )


def quantise_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Drop invalid rows and return `vec_id` with the quantised integer `components`."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # The larger squared norm bounds the inner product. Null, NaN and infinity also fail this check.
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & (squared_norm_bound < float(2**63))
    )
    components = F.transform(scaled, lambda x: F.floor(x))
    return valid_vectors.select(
        F.col("vec_id").cast("long"), components.alias("components")
    )


def _group_into_blocks(df: DataFrame, block_components: int) -> tuple[DataFrame, int]:
    """Return one row per `block` with its distinct `members`, along with the block count."""
    num_rows, max_dims = df.agg(F.count("*"), F.max(F.size("components"))).first()
    block_count = max(math.ceil(num_rows * max(max_dims or 0, 1) / block_components), 1)
    block_id = F.pmod(F.xxhash64("vec_id", "components"), block_count).cast("int")
    partitioned = df.withColumn("block", block_id).repartition(
        _choose_partition_count(df, block_count), "block"
    )
    members = F.collect_list(F.struct("vec_id", "components"))
    return (
        partitioned.distinct().groupBy("block").agg(members.alias("members")),
        block_count,
    )


def _choose_partition_count(df: DataFrame, num_keys: int) -> int:
    """Return an explicit partition count so Spark won't coalesce small but expensive partitions."""
    return min(
        2 * num_keys, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for block_id, members in zip(batch["block"].to_pylist(), batch["members"]):
            segment = Segment.build(*_as_matrix(members))
            yield [block_id], [segment.ids], [segment.least], [segment.slices.tobytes()]


def _search_cells(
    batches: Iterator[pa.RecordBatch], count: int, skip_own: bool
) -> Iterator[tuple]:
    for batch in batches:
        for row_idx in range(len(batch)):
            ids, min_values = (
                batch[name][row_idx].values.to_numpy() for name in ("ids", "least")
            )
            words = np.frombuffer(batch["slices"][row_idx].as_py(), "<u8")
            segment = Segment(
                ids,
                min_values,
                words.reshape(-1, len(min_values), math.ceil(len(ids) / 64)),
            )
            query_ids, queries = _as_matrix(batch["members"][row_idx])
            query_idx, vec_ids, scores = segment.search(
                query_ids, queries, count, skip_own
            )
            yield query_ids[query_idx], vec_ids, scores


def _as_matrix(members: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    ids, vectors = members.values.flatten()
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), max(sizes.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return ids.to_numpy(), matrix
