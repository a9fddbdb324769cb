"""Minimizer anchors, used to cheaply rule out unique text and choose which texts to index together.

A *window* is a substring of `length` bytes. Its *anchor* is the substring, a third as long, whose
prefix has the smallest hash (a minimizer; Roberts et al., 2004). Equal windows have equal anchors,
and adjacent windows usually share one, so a single anchor represents a run of dozens of windows.
"""

from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np

from shopstrata.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    hash_rows,
    is_run_start,
)
from shopstrata.llm.tasks import batch_by_size

CHUNK_BYTES = 2**16


class TextChunk(NamedTuple):
    """A chunk of text: its source document, start offset in that document, and bytes."""

    owner: Any
    start: int
    content: bytes


class AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor. Offsets are relative to the chunk indexed by `stretch`."""

    stretch: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor_at: np.ndarray
    anchor: np.ndarray  # a hash of the anchor's bytes


def count_anchor_positions(length: int) -> int:
    """Return the number of possible anchor start positions in a window."""
    return length - max(length // 3, 1) + 1


def iter_anchor_runs(
    segments: Iterable[TextChunk], length: int
) -> Iterator[tuple[list[TextChunk], AnchorRuns]]:
    """Split the segments into chunks and yield size-bounded batches with their anchor runs."""
    chunks = (
        TextChunk(
            owner, start + offset, content[offset : offset + CHUNK_BYTES + length - 1]
        )
        for owner, start, content in segments
        for offset in range(0, len(content) - length + 1, CHUNK_BYTES)
    )
    for batch in batch_by_size(chunks, CHUNK_BYTES, lambda chunk: len(chunk.content)):
        yield batch, _find_anchor_runs([chunk.content for chunk in batch], length)


def _find_anchor_runs(texts: list[bytes], length: int) -> AnchorRuns:
    n_positions = count_anchor_positions(length)
    anchor_bytes = length - n_positions + 1
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    words = np.ndarray(text_offsets[-1], "<u8", b"".join([*texts, bytes(7)]), strides=1)
    words = words & np.uint64(256 ** min(anchor_bytes, 8) - 1)

    # Pack the position into the key's low bits so that hash ties resolve to the leftmost position.
    position_mask = np.uint64(2**24 - 1)
    min_keys = words * GOLDEN_RATIO_64 & ~position_mask | np.arange(
        len(words), dtype=np.uint64
    )
    width = 1
    while width < n_positions:
        step = min(width, n_positions - width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width = width + step

    is_start = is_run_start(min_keys)
    is_start[text_offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    text_ids = np.searchsorted(text_offsets, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(min_keys)), text_offsets[text_ids + 1] - length + 1
    )
    text_ids, starts, ends = (
        column[starts < ends] for column in (text_ids, starts, ends)
    )

    anchor_starts = (min_keys[starts] & position_mask).astype(np.int64)
    word_offsets = [*range(0, anchor_bytes - 8, 8), max(anchor_bytes - 8, 0)]
    anchors = hash_rows(
        *(words[anchor_starts + offset] for offset in word_offsets)
    ).view(np.int64)
    origin = text_offsets[text_ids]
    return AnchorRuns(
        text_ids, starts - origin, ends - origin, anchor_starts - origin, anchors
    )
