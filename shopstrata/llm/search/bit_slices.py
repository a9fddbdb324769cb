"""Arithmetic on bit slices (Rinfret, O'Neil and O'Neil, 2001).

A column of non-negative integers is held as one bitmap per binary digit, the least significant
first, with 64 rows to a word. In every array here the first axis is the digit and the last is the
word. Axes between them hold independent columns, so that one NumPy call serves many.
"""

from dataclasses import dataclass

import numpy as np

# The sums of all subsets of so many attributes are computed once and shared by all queries.
GROUP_ATTRIBUTES = 8
QUERIES_AT_ONCE = 16


@dataclass(frozen=True)
class Segment:
    """The index of some rows: their rising ids, and each attribute's excess over its least."""

    ids: np.ndarray
    least: np.ndarray
    slices: np.ndarray  # digit, attribute, word

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "Segment":
        """Index a matrix of integers with one row per id."""
        order = np.argsort(ids, kind="stable")
        least = vectors.min(axis=0)
        return cls(ids[order], least, to_slices((vectors[order] - least).T))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, count: int, skip_own: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The `count` best rows of each query, as the query's place, the row's id and the score."""
        shared = min(queries.shape[1], len(self.least))
        queries = queries[:, :shared]
        groups = range(0, shared, GROUP_ATTRIBUTES)
        tables = [
            subset_sums(self.slices[:, at : at + GROUP_ATTRIBUTES]) for at in groups
        ]
        found = []
        for start in range(0, len(queries), QUERIES_AT_ONCE):
            part = slice(start, start + QUERIES_AT_ONCE)
            sums, shift = weighted_sums(tables, queries[part])
            allowed = (self.ids != query_ids[part, None]) | (not skip_own)
            places, rows = top_rows(sums, to_bitmap(allowed), count)
            # Steps may wrap around 64 bits, which cancels out since the true score fits them.
            base = (queries[part] @ self.least[:shared]).view(np.uint64) - np.uint64(
                shift % 2**64
            )
            scores = (read_values(sums, places, rows) + base[places]).view(np.int64)
            found.append((places + start, self.ids[rows], scores))
        return tuple(map(np.concatenate, zip(*found)))


def to_bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into words, filling the last word with zeros."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    packed = np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def to_slices(values: np.ndarray) -> np.ndarray:
    """The bit slices of non-negative integers whose last axis is the row."""
    digits = max(int(values.max()).bit_length(), 1)
    return np.stack([to_bitmap(values >> digit & 1 == 1) for digit in range(digits)])


def read_values(
    slices: np.ndarray, columns: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """The lowest 64 bits of the numbers at these places."""
    digits = slices[:64, columns, rows // 64] >> (rows % 64).astype(
        np.uint64
    ) & np.uint64(1)
    return (digits << np.arange(len(digits), dtype=np.uint64)[:, None]).sum(axis=0)


def add_into(total: np.ndarray, addend: np.ndarray) -> None:
    """Add by rippling a carry bitmap through the slices. `total` must have digits enough."""
    carry = np.zeros_like(total[0])
    for digit, bits in enumerate(total):
        carried = bits & carry
        bits ^= carry
        if digit < len(addend):
            carried |= bits & addend[digit]
            bits ^= addend[digit]
        carry = carried


def subset_sums(slices: np.ndarray) -> np.ndarray:
    """The sum of each subset of the attributes, at the number whose bits name its members."""
    digits, attributes, words = slices.shape
    sums = np.zeros(
        (digits + (attributes - 1).bit_length(), 2**attributes, words), np.uint64
    )
    for attribute in range(attributes):
        with_it = sums[:, 2**attribute : 2 ** (attribute + 1)]
        with_it[:] = sums[:, : 2**attribute]
        add_into(with_it, slices[:, attribute, None])
    return sums


def weighted_sums(
    tables: list[np.ndarray], weights: np.ndarray
) -> tuple[np.ndarray, int]:
    """Slices of every row's inner product with each row of weights plus a shift, and that shift.

    Each binary digit of the weights picks a subset of the attributes to add up. The top digit of
    two's complement counts negatively, so its sum is inverted, which is what causes the shift.
    """
    planes = int(np.maximum(weights, ~weights).max()).bit_length() + 1
    picked = weights >> np.arange(planes)[:, None, None] & 1
    subsets = np.packbits(picked.astype(bool), axis=-1, bitorder="little")
    digits = len(tables[0]) + (len(tables) - 1).bit_length()
    by_plane = np.zeros((digits, planes, len(weights), tables[0].shape[-1]), np.uint64)
    for group, table in enumerate(tables):
        add_into(by_plane, table.take(subsets[:, :, group], axis=1))
    by_plane[:, -1] = ~by_plane[:, -1]
    total = np.zeros((digits + planes, *by_plane.shape[2:]), np.uint64)
    for plane in range(planes):
        add_into(total[plane : plane + digits + 1], by_plane[:, plane])
    return total, 2**digits - 1 << planes - 1


def top_rows(
    slices: np.ndarray, allowed: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """The columns and rows of each column's `count` largest allowed values.

    Going down from the top digit, `above` holds the rows that are certainly in, and `level` those
    that still equal the boundary value. The first of the latter fill the remaining places.
    """
    above, level = np.zeros_like(allowed), allowed
    for bits in slices[::-1]:
        leading = above | level & bits
        fits = _population(leading) <= count
        above = np.where(fits, leading, above)
        level = level & np.where(fits, ~bits, bits)
    certain, tied = (
        np.unpackbits(bitmap.view(np.uint8), axis=-1, bitorder="little").view(bool)
        for bitmap in (above, level)
    )
    return np.nonzero(
        certain | tied & (tied.cumsum(axis=-1) <= count - _population(above))
    )


def _population(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=-1, keepdims=True, dtype=np.int64)
