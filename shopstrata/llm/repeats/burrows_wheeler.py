"""Find duplicate fixed-length substrings in a text block with the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is built by breadth-first backward search (Beller, Gog,
Ohlebusch and Schnattinger, 2013). LCP values are found in increasing order, so the search can stop
at the target length: any unresolved adjacent suffixes share a prefix at least that long.
"""

import numpy as np

from shopstrata.llm.arrays import expand_ranges, is_run_start

# Two ranks and a position must fit in a single 63-bit sort key.
MAX_BLOCK_BYTES = 2**21 - 2


def flag_first_occurrences(
    text: bytes, candidate_mask: np.ndarray, length: int
) -> np.ndarray:
    """Flag the first occurrence of each `length`-byte substring among the candidate positions."""
    if len(text) > MAX_BLOCK_BYTES:
        raise ValueError(f"A block may have at most {MAX_BLOCK_BYTES} bytes")
    symbols = to_symbols(text)
    suffix_array = build_suffix_array(symbols)
    lcp = build_bounded_lcp_array(symbols[suffix_array - 1], length)
    positions = np.where(
        np.append(candidate_mask, False)[suffix_array], suffix_array, len(text)
    )
    flags = np.zeros(len(symbols), bool)
    flags[np.minimum.reduceat(positions, np.flatnonzero(lcp < length))] = True
    return flags[:-1]


def to_symbols(text: bytes) -> np.ndarray:
    """Map bytes to dense symbol ids starting at 1, and append a 0 sentinel."""
    byte_values = np.frombuffer(text, np.uint8)
    byte_to_symbol = np.cumsum(
        np.bincount(byte_values, minlength=256) > 0, dtype=np.uint16
    )
    return np.append(byte_to_symbol[byte_values], np.uint16(0))


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes still tied."""
    size = len(symbols)
    position_bits = size.bit_length()
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = (63 - position_bits) // symbol_bits
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]

    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        packed = keys << position_bits | suffixes
        packed.sort()
        suffix_array[slots] = suffixes = packed & 2**position_bits - 1
        is_start = is_run_start(packed >> position_bits)
        ranks[suffixes] = np.maximum.accumulate(slots * is_start)
        tied = np.flatnonzero(~(is_start & np.append(is_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = ranks[suffixes] << position_bits | ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def build_bounded_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at `max_lcp`.

    Pass n takes the intervals of length-n substrings and extends each backwards by every BWT symbol
    in it. If a new interval ends at a row whose LCP is unset, that LCP is n. Only those intervals
    need to be extended further.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    is_start = is_run_start(bwt[symbol_order])
    last_to_first, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    last_to_first[symbol_order] = np.arange(size)
    prev_occurrence[symbol_order] = np.where(is_start, -1, np.roll(symbol_order, 1))
    next_occurrence[symbol_order] = np.roll(np.where(is_start, size, symbol_order), -1)

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for prefix_length in range(max_lcp):
        rows, interval_ids = expand_ranges(starts, ends)
        # A symbol's first and last occurrences in an interval delimit its extension. Extensions
        # don't overlap, so starts and ends stay paired when sorted independently.
        starts = np.sort(
            last_to_first[rows[prev_occurrence[rows] < starts[interval_ids]]]
        )
        ends = (
            np.sort(last_to_first[rows[next_occurrence[rows] >= ends[interval_ids]]])
            + 1
        )
        unresolved = np.flatnonzero(lcp[ends] == max_lcp)
        if not len(unresolved):
            break
        starts = starts[unresolved]
        ends = ends[unresolved]
        lcp[ends] = prefix_length
    return lcp[:size]
