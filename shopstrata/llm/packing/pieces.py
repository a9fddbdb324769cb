"""Tokenize documents and split those that exceed the sequence length."""

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.packing.encoding import ID_BYTES, pack_ids, get_text_encoder
from shopstrata.llm.tasks import (
    ROWS_PER_BATCH,
    batch_by_size,
    map_partitions,
    iter_rows,
    valid_text,
)

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def split_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Return one row per piece: `doc_id`, `piece` index, `start` and `length` in tokens, and `ids`.

    Each text is tokenized in full and `end_id` is appended, so null or empty text yields one token.
    Only documents longer than `capacity` are split. `ids` holds little-endian 32-bit integers.
    Every row is processed, including duplicates and rows with a null id. Other columns are ignored.

    The tokenizer file is read on the driver and shipped to executors in the task closure.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encode = get_text_encoder(tokenizer_json)
        end_bytes = pack_ids([end_id])
        for doc_id, text in iter_rows(batches):
            encoded = encode(text) + end_bytes
            for piece_idx, start in enumerate(
                range(0, len(encoded) // ID_BYTES, capacity)
            ):
                ids = encoded[start * ID_BYTES : (start + capacity) * ID_BYTES]
                yield doc_id, piece_idx, start, len(ids) // ID_BYTES, ids

    def iter_piece_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Iterator[tuple]]:
        return (
            zip(*rows) for rows in batch_by_size(iter_pieces(batches), ROWS_PER_BATCH)
        )

    texts_df = docs.select(F.col("doc_id").cast("long"), valid_text().cast("binary"))
    return map_partitions(texts_df, iter_piece_batches, _PIECE_SCHEMA)
