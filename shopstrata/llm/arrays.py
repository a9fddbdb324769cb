"""NumPy helpers for ranges, runs and row hashing, shared by several operators."""

import numpy as np

# The odd number nearest to 2**64 divided by the golden ratio, for multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every position in the half-open ranges and the index of the range it belongs to."""
    sizes = ends - starts
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(range_ids)) + (ends - np.cumsum(sizes))[range_ids], range_ids


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def find_true_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of True values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Compute an unsigned 64-bit hash for each row of the given integer columns."""
    state = np.ones(len(columns[0]), np.uint64)
    for column in columns:
        state += column.astype(np.uint64, copy=False)
        for _ in range(2):
            state *= GOLDEN_RATIO_64
            state ^= state >> np.uint64(29)
    return state
