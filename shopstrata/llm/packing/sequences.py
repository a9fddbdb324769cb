"""Assign pieces to sequences using a corpus-wide packing plan, and assemble the sequences."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.arrays import sizes_to_offsets
from shopstrata.llm.packing.pieces import split_documents
from shopstrata.llm.packing.plan import GROUPS, Placement, plan_packing
from shopstrata.llm.tasks import make_batch_udf
from shopstrata.operators.ranking import with_rank_counts
from shopstrata.sources.scratch import materialize


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    keep_ids: bool = True,
) -> DataFrame:
    """Return the pieces from `split_documents` with `ids_crc32`, `sequence_id` and `offset` added.

    Sequences are numbered from 0, hold at most `capacity` tokens and have no gaps. Pieces of equal
    length are assigned in id order, so the result is deterministic. Null or empty text yields a
    one-token piece, duplicate rows are each packed, and empty input returns no rows. Other columns
    are ignored. If `keep_ids` is false, tokens are dropped early and only the layout is shuffled.
    """
    pieces_df = split_documents(docs, tokenizer_path, capacity, end_id)
    pieces_df = pieces_df.withColumn("ids_crc32", F.crc32("ids"))
    order_by = ["doc_id", "piece", "ids_crc32"]
    return place_pieces(
        pieces_df if keep_ids else pieces_df.drop("ids"), order_by, capacity
    )


def place_pieces(
    pieces_df: DataFrame, order_by: list[str], capacity: int, groups: int = GROUPS
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` between 1 and `capacity`.

    Only the length histogram is collected to the driver. Pieces are then ranked by length and
    `order_by` over evenly sized range partitions, so the many full-length pieces don't cause skew.
    Other columns, such as tokens, are excluded from the ranking step.
    """
    # The row id breaks ties between duplicates. Materialize it so task retries can't change it.
    indexed_df = materialize(
        pieces_df.withColumn("_serial", F.monotonically_increasing_id()), "pieces"
    )
    plan = plan_packing(
        dict(indexed_df.groupBy("length").count().collect()), capacity, groups
    )
    sort_keys = ["length", *order_by, "_serial"]
    ranked_df = with_rank_counts(indexed_df.select(sort_keys), F.struct(*sort_keys))
    placement_udf = make_batch_udf(
        pieces_df.sparkSession,
        _build_placement_lookup(plan),
        "sequence_id long, offset long",
    )
    placements_df = ranked_df.select(
        "_serial", placement_udf("rows_before").alias("_place")
    )
    # Placements scale with the corpus, so never broadcast them, however well they compress.
    return indexed_df.join(placements_df.hint("shuffle_hash"), "_serial").select(
        *pieces_df.columns, "_place.*"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return the concatenated `ids` and the pieces' `doc_ids` and `offsets` per `sequence_id`."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _build_placement_lookup(plan: list[Placement]) -> Callable[[pa.Array], pa.Array]:
    """Build a function that maps piece ranks to placements. Both are ordered by length."""
    table = np.array(sorted(plan), np.int64).reshape(-1, len(Placement._fields))
    length, first_sequence, num_sequences, copies, offset = table.T
    first_rank = sizes_to_offsets(num_sequences * copies)

    def lookup_placements(ranks: pa.Array) -> pa.Array:
        ranks = ranks.to_numpy()
        row = np.searchsorted(first_rank, ranks, side="right") - 1
        # Adjacent pieces may be duplicates of one document, so spread them across sequences.
        copy_idx, sequence_idx = np.divmod(ranks - first_rank[row], num_sequences[row])
        columns = [
            first_sequence[row] + sequence_idx,
            offset[row] + copy_idx * length[row],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return lookup_placements
