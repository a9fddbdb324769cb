"""Exact substring deduplication: remove every window that also occurs earlier in the corpus.

A suffix array of the whole corpus does not fit on one machine, so the text is indexed in blocks:

1. A window with a unique anchor cannot be a duplicate. All other windows are *candidates*.
2. Each run of candidates is extracted as a *passage*. Passages are partitioned into blocks by
   anchor, which co-locates identical windows. Only the earliest copy of a passage needs shuffling.
3. The Burrows-Wheeler transform of each block identifies the first occurrence of each window.
4. All remaining candidates are duplicates.

Hashes only determine partitioning. Duplicates are confirmed by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.llm.arrays import sizes_to_offsets, is_run_start, find_true_ranges
from shopstrata.llm.repeats.anchors import (
    TextChunk,
    count_anchor_positions,
    iter_anchor_runs,
)
from shopstrata.llm.repeats.burrows_wheeler import flag_first_occurrences
from shopstrata.llm.tasks import (
    batch_by_size,
    map_partitions,
    make_row_udf,
    iter_rows,
    staging_workspace,
    text_bytes,
)
from shopstrata.operators.relational import deduplicate_by_key, join_lookup, union_all
from shopstrata.sources.scratch import Workspace

# A block is flushed at this size. Any single key larger than MAX_BYTES_PER_KEY is split.
BLOCK_BYTES = 2**17
MAX_BYTES_PER_KEY = 2**19
# Number of text batches over which a task deduplicates anchors before the shuffle.
BATCHES_PER_GROUP = 256

_RUN_SCHEMA = "anchor long, doc_id long, start int, end int"
_PASSAGE_SCHEMA = "doc_id long, version int, start int, anchor_at int, passage binary"
_FIRST_OCCURRENCE_SCHEMA = "doc_id long, version int, start int, end int"
_RESULT_SCHEMA = "spans array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    docs: DataFrame, length: int = 100, key_bytes: int = MAX_BYTES_PER_KEY
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed `spans` and the `kept` bytes for each input row.

    A window of `length` UTF-8 bytes is removed if it also occurs in a document with a smaller id,
    or earlier in the same document. Windows may overlap, never cross documents, and are compared
    against the original input. Spans are maximal runs of removed bytes, with an exclusive end. They
    may split a multi-byte character, which is why `kept` is binary.

    Null text is treated as empty, and text is never truncated. Duplicate rows count as one document
    and get the same result. Different texts with the same id are ordered by hash. A row with a null
    id cannot be ordered, so it is kept intact and does not affect other rows. Empty input returns
    no rows. Other columns are ignored.
    """
    if length < 2:
        raise ValueError("Windows must have at least two bytes")
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    texts_with_id = texts.filter(F.col("doc_id").isNotNull())
    with staging_workspace(spark, "passages") as workspace:
        candidates = workspace.keep(
            workspace.store(_find_candidate_ranges(texts_with_id, length))
        )
        passages = _extract_passages(texts_with_id.join(candidates, "doc_id"), length)
        keyed = _assign_bounded_keys(
            passages, length, max(key_bytes, length), workspace
        )
        first_occurrences = workspace.keep(
            workspace.store(_find_first_occurrences(keyed, length))
        )

    doc_ranges = candidates.join(first_occurrences, "doc_id", "left")
    version_occurrences = F.filter(
        "firsts", lambda entry: entry["version"] == F.col("version")
    )
    remove_spans_udf = make_row_udf(
        spark, partial(_remove_duplicate_spans, length=length), _RESULT_SCHEMA
    )
    ranges = F.flatten("suspects"), F.flatten(version_occurrences["range"])
    result = remove_spans_udf(F.col("text"), *ranges).alias("outcome")
    n_bytes = F.length("text").cast("long").alias("n_bytes")
    joined = join_lookup(
        texts.withColumn("version", _version()), doc_ranges, ["doc_id"], "left"
    )
    return joined.select("doc_id", n_bytes, result).select(
        "doc_id", "n_bytes", "outcome.*"
    )


def _version() -> Column:
    return F.hash("text")


def _find_candidate_ranges(texts: DataFrame, length: int) -> DataFrame:
    """Return each document's ranges of window start offsets whose anchor is not unique."""
    runs = map_partitions(texts, partial(_anchor_rows, length=length), _RUN_SCHEMA)
    anchor = F.col("anchor")
    # Rows with a null anchor are already candidates and pass through. Salt them to avoid skew.
    key = F.coalesce(anchor, F.xxhash64("doc_id", "start"))
    counted = runs.withColumn("uses", F.count("*").over(Window.partitionBy(key)))
    candidates = counted.filter(anchor.isNull() | (F.col("uses") > 1))
    return candidates.groupBy("doc_id").agg(
        F.collect_set(F.array("start", "end")).alias("suspects")
    )


def _anchor_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple]:
    """Yield one row per distinct anchor in each group of batches, to limit shuffle skew.

    Ranges whose anchor repeats within the group are also emitted, with a null anchor.
    """
    chunks = (TextChunk(doc_id, 0, text) for doc_id, text in iter_rows(batches))

    def iter_document_runs() -> Iterator[tuple]:
        for chunk_batch, runs in iter_anchor_runs(chunks, length):
            doc_ids, offsets = np.array([chunk[:2] for chunk in chunk_batch])[
                runs.stretch
            ].T
            yield runs.anchor, doc_ids, offsets + runs.start, offsets + runs.end

    for run_batches in batch_by_size(iter_document_runs(), BATCHES_PER_GROUP):
        anchors, doc_ids, starts, ends = map(np.concatenate, zip(*run_batches))
        _, first_idx, inverse, counts = np.unique_all(anchors)
        yield anchors[first_idx], doc_ids[first_idx], starts[first_idx], ends[first_idx]

        doc_ids, starts, ends = (
            column[counts[inverse] > 1] for column in (doc_ids, starts, ends)
        )
        is_start = is_run_start(doc_ids) | (starts != np.roll(ends, 1))
        yield [None] * is_start.sum(), doc_ids[is_start], starts[is_start], ends[
            np.roll(is_start, -1)
        ]


def _extract_passages(texts: DataFrame, length: int) -> DataFrame:
    df = texts.select("doc_id", _version(), "text", F.flatten("suspects"))
    return map_partitions(df, partial(_passage_rows, length=length), _PASSAGE_SCHEMA)


def _passage_rows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[Iterator[tuple]]:
    def iter_candidate_chunks() -> Iterator[TextChunk]:
        for doc_id, version, text, candidates in iter_rows(batches):
            for start, end in zip(
                *find_true_ranges(_ranges_to_mask(candidates, len(text)))
            ):
                yield TextChunk(
                    (doc_id, version), int(start), text[start : end + length - 1]
                )

    for chunk_batch, runs in iter_anchor_runs(iter_candidate_chunks(), length):
        earliest_rows: dict[bytes, tuple] = {}
        for chunk_idx, start, end, anchor_offset in zip(
            *(column.tolist() for column in runs[:4])
        ):
            doc_key, chunk_offset, content = chunk_batch[chunk_idx]
            passage = content[start : end + length - 1]
            row = (*doc_key, chunk_offset + start, anchor_offset - start, passage)
            if row < earliest_rows.setdefault(passage, row):
                earliest_rows[passage] = row
        yield zip(*earliest_rows.values())


def _assign_bounded_keys(
    passages: DataFrame, length: int, key_bytes: int, workspace: Workspace
) -> DataFrame:
    """Deduplicate passages and assign a `key` shared by identical windows, splitting skewed keys.

    A common phrase can anchor many different passages. Keys with more than `key_bytes` of data are
    split into progressively narrower bands until they fit. A band of width one is a single window,
    which occurs only once after deduplication.
    """
    completed = []
    band_width = count_anchor_positions(length)
    while True:
        banded = _split_into_bands(passages, length, band_width)
        keyed = workspace.store(deduplicate_by_key(banded, ["key", "passage"]))
        key_sizes = keyed.groupBy("key").agg(F.sum(F.length("passage")).alias("bytes"))
        skewed_keys = workspace.store(
            key_sizes.filter(F.col("bytes") > key_bytes).select("key")
        )
        if band_width == 1 or skewed_keys.isEmpty():
            return union_all([*completed, keyed])
        completed.append(keyed.join(skewed_keys, "key", "left_anti"))
        passages = keyed.join(skewed_keys, "key", "left_semi")
        band_width = max(band_width // 4, 1)


def _split_into_bands(passages: DataFrame, length: int, band_width: int) -> DataFrame:
    """Split passages by the anchor's offset within each window, `band_width` offsets per band.

    All windows in a band share a substring around the anchor, which is hashed to form the key.
    """
    anchor_offset = F.col("anchor_at")
    last_window = F.length("passage") - length
    bands = F.sequence(
        F.floor((anchor_offset - last_window) / band_width),
        F.floor(anchor_offset / band_width),
    )
    min_offset = F.col("band").cast("int") * band_width
    max_offset = (
        F.least(min_offset + band_width, F.lit(count_anchor_positions(length))) - 1
    )
    first_start = F.greatest(anchor_offset - max_offset, F.lit(0))
    last_start = F.least(anchor_offset - min_offset, last_window)
    shared_text = F.substring(
        "passage", anchor_offset - min_offset + 1, length - (max_offset - min_offset)
    )
    return passages.withColumn("band", F.explode(bands)).select(
        F.xxhash64(F.lit(band_width), "band", shared_text).alias("key"),
        "doc_id",
        "version",
        (F.col("start") + first_start).alias("start"),
        (anchor_offset - first_start).alias("anchor_at"),
        F.substring(
            "passage", first_start + 1, last_start - first_start + length
        ).alias("passage"),
    )


def _find_first_occurrences(passages: DataFrame, length: int) -> DataFrame:
    """Return each document's ranges of candidate windows that are first occurrences."""
    df = passages.select("key", "doc_id", "version", "start", "passage")
    df = df.repartition("key").sortWithinPartitions("key")
    first_occurrences = map_partitions(
        df, partial(_index_blocks, length=length), _FIRST_OCCURRENCE_SCHEMA
    )
    entry = F.struct("version", F.array("start", "end").alias("range"))
    return first_occurrences.groupBy("doc_id").agg(
        F.collect_list(entry).alias("firsts")
    )


def _index_blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple]:
    key_groups = (
        [row[1:] for row in rows]
        for _, rows in groupby(iter_rows(batches), itemgetter(0))
    )
    for block in batch_by_size(
        key_groups, BLOCK_BYTES, lambda rows: sum(len(row[-1]) for row in rows)
    ):
        # Sort in corpus order so the first occurrence in the block is also the first in the corpus.
        *locations, passages = zip(*sorted(row for rows in block for row in rows))
        sizes = [len(passage) for passage in passages]
        block_offsets = sizes_to_offsets(sizes)
        is_window = np.arange(block_offsets[-1]) + length <= np.repeat(
            block_offsets[1:], sizes
        )
        starts, ends = find_true_ranges(
            flag_first_occurrences(b"".join(passages), is_window, length)
        )
        passage_idx = np.searchsorted(block_offsets, starts, side="right") - 1
        doc_ids, versions, doc_offsets = np.array(locations)[:, passage_idx]
        shift = doc_offsets - block_offsets[passage_idx]
        yield doc_ids, versions, starts + shift, ends + shift


def _remove_duplicate_spans(
    text: bytes, suspects: list | None, firsts: list | None, length: int
) -> tuple:
    if not suspects:
        return [], text
    num_windows = max(len(text) - length + 1, 0)
    is_removed = np.zeros(len(text), bool)
    for start, end in zip(
        *find_true_ranges(
            _ranges_to_mask(suspects, num_windows)
            & ~_ranges_to_mask(firsts, num_windows)
        )
    ):
        is_removed[start : end + length - 1] = True
    spans = list(zip(*(bounds.tolist() for bounds in find_true_ranges(is_removed))))
    return spans, np.frombuffer(text, np.uint8)[~is_removed].tobytes()


def _ranges_to_mask(ranges: list[int] | None, size: int) -> np.ndarray:
    """Convert a flat list of alternating starts and ends to a boolean mask of length `size`."""
    mask = np.zeros(size, bool)
    bounds = iter(ranges or ())
    for start, end in zip(bounds, bounds):
        mask[start:end] = True
    return mask
