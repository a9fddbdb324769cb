"""Compact sequence encodings with vectorized random access, without decompression.

Each encoding uses only arrays of 64-bit words, so it can also be backed by a memory-mapped file.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from shopstrata.llm.arrays import sizes_to_offsets

# Lookup table of set-bit positions for each byte value, least significant first.
_SET_BITS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, kind="stable"
).astype(np.uint8)


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Pack values at `width` bits each, after a header word that stores the width."""
    words = np.zeros(len(values) * width // 64 + 3, np.uint64)
    words[0] = width
    idx, shift = _locate_bits(np.arange(len(values)), width)
    values = values.astype(np.uint64)
    np.add.at(words, idx, values << shift)
    np.add.at(words, idx + 1, values >> 64 - shift)
    return words


def read_bits(words: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Read the values at `positions` from an array produced by `pack_bits`."""
    width = int(words[0])
    idx, shift = _locate_bits(positions, width)
    return ((words[idx] >> shift | words[idx + 1] << 64 - shift) & 2**width - 1).view(
        np.int64
    )


@dataclass(frozen=True)
class Quantised:
    """Floats quantised into equal-width bins and stored as packed indices into the bin means."""

    codes: np.ndarray
    means: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray, bits: int) -> "Quantised":
        """Quantise values with an absolute error of at most (max - min) / (2**bits - 1)."""
        min_value, span = (values.min(), np.ptp(values)) if len(values) else (0, 0)
        codes = np.rint((values - min_value) * ((2**bits - 1) / (span or 1))).astype(
            np.int64
        )
        means = np.bincount(codes, values) / np.maximum(np.bincount(codes), 1)
        return cls(pack_bits(codes, bits), means.view(np.uint64))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self.means.view(np.float64)[read_bits(self.codes, positions)]


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence encoded in about 2 + log2(max / count) bits per value.

    The low bits of each value are bit-packed. The high bits are unary-coded in the `high` bitmap:
    each bucket of values with equal high bits is a zero followed by a one for each value.
    """

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a sorted, non-empty array of non-negative integers."""
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        set_positions = (values >> width) + np.arange(1, len(values) + 1)
        bitmap = np.zeros((set_positions[-1] // 64 + 2) * 64, bool)
        bitmap[set_positions] = True
        high = np.packbits(bitmap, bitorder="little").view("<u8")
        return cls(pack_bits(values & 2**width - 1, width), high)

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        buckets = self._select(positions, ones=True) - positions - 1
        return buckets << int(self.low[0]) | read_bits(self.low, positions)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        width = int(self.low[0])
        # Clamp out-of-range targets to the trailing buckets, which are always empty.
        buckets = np.minimum(targets >> width, self._zeros_before[-1] - 2)
        left, right = (self._select(b, ones=False) - b for b in (buckets, buckets + 1))
        target_low_bits = targets & 2**width - 1
        is_match = np.zeros(len(targets), bool)
        active = np.flatnonzero(left < right)
        while len(active):
            start, end = left[active], right[active]
            mid = start + end >> 1
            diff = read_bits(self.low, mid) - target_low_bits[active]
            is_match[active[diff == 0]] = True
            left[active] = start = np.where(diff < 0, mid + 1, start)
            right[active] = end = np.where(diff < 0, end, mid)
            active = active[start < end]
        return left, is_match

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self.high))

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return 64 * np.arange(len(self.high) + 1) - self._ones_before

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Find the position of the 1 (or 0) bit with each rank, locating its word and then byte."""
        rank_offsets = self._ones_before if ones else self._zeros_before
        word_idx = np.searchsorted(rank_offsets, ranks, side="right") - 1
        bits = self.high[word_idx] if ones else ~self.high[word_idx]
        ranks = (ranks - rank_offsets[word_idx]).astype(np.uint8)
        shift = np.zeros(len(word_idx), np.uint8)
        for half_width, half_dtype in ((32, np.uint32), (16, np.uint16), (8, np.uint8)):
            lower_popcount = np.bitwise_count(bits.astype(half_dtype))
            in_upper_half = (ranks >= lower_popcount).view(np.uint8)
            ranks -= lower_popcount * in_upper_half
            shift += half_width * in_upper_half
            bits = (bits >> half_width * in_upper_half).astype(half_dtype)
        return 64 * word_idx + (shift + _SET_BITS.ravel()[bits * np.uint16(8) + ranks])


def _locate_bits(positions: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    bit_offsets = positions * width + 64
    return bit_offsets >> 6, (bit_offsets & 63).view(np.uint64)
