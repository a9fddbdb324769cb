"""Build a bin-packing plan using linear grouping (Fernandez de la Vega and Lueker, 1981).

The plan uses only the length histogram and represents identically filled sequences as one range.
Its size and cost depend on the capacity and are nearly independent of the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from shopstrata.llm.packing.configurations import optimize_configurations

# Candidate small-piece thresholds, as fractions of the capacity. Small pieces only fill gaps.
SMALL_SHARES = (1 / 4, 1 / 3, 2 / 5)
GROUPS = 512


class Placement(NamedTuple):
    """Consecutive sequences that each hold `copies` pieces of one length, starting at `offset`."""

    length: int
    first_sequence: int
    sequences: int
    copies: int
    offset: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, groups: int = GROUPS
) -> list[Placement]:
    """Return placements for exactly the pieces counted in the length histogram.

    Treating more lengths as large optimizes more of them, but tight configurations leave gaps that
    no small piece fits. Each threshold in SMALL_SHARES is therefore tried, and the plan with the
    fewest sequences is returned.
    """
    plans = (
        plan_by_grouping(histogram, capacity, groups, share) for share in SMALL_SHARES
    )
    return min(plans, key=count_sequences)


def count_sequences(plan: list[Placement]) -> int:
    """Return the number of sequences a plan uses."""
    return max(
        (placement.first_sequence + placement.sequences for placement in plan),
        default=0,
    )


def plan_by_grouping(
    histogram: Mapping[int, int], capacity: int, groups: int, small_share: float
) -> list[Placement]:
    """Build a packing plan for one threshold between small and large lengths.

    Large lengths are split into groups of equal cardinality and rounded up to the group maximum.
    Configurations are optimized for these few sizes, then filled with the actual lengths. Small
    pieces and those left over from fractional usage counts are packed by best-fit decreasing.
    """
    large_counts = {
        length: n for length, n in histogram.items() if length > capacity * small_share
    }
    remaining = Counter(
        {length: n for length, n in histogram.items() if length not in large_counts}
    )
    sequences = _OpenSequences(capacity)
    if queues := build_linear_groups(large_counts, groups):
        sizes = np.array(list(queues))
        demands = np.array(
            [sum(count for _, count in queue) for queue in queues.values()]
        )
        for configuration, uses in zip(
            *optimize_configurations(sizes, demands, capacity)
        ):
            slots = [queues[size] for size in np.repeat(sizes, configuration).tolist()]
            sequences.substitute(slots, int(uses))
        for queue in queues.values():
            for length, count in queue:
                remaining[length] += count
    for length in sorted(remaining, reverse=True):
        sequences.best_fit(length, remaining[length])
    return sequences.placements


def build_linear_groups(
    histogram: Mapping[int, int], groups: int
) -> dict[int, deque[list[int]]]:
    """Map each rounded size to the [length, count] runs it represents, longest first."""
    pieces_per_group = -(-sum(histogram.values()) // groups)
    queues: dict[int, deque[list[int]]] = {}
    size = open_slots = 0
    for length in sorted(histogram, reverse=True):
        count = histogram[length]
        if fill_count := min(open_slots, count):
            queues[size].append([length, fill_count])
            open_slots -= fill_count
        if remaining := count - fill_count:
            size = length
            open_slots = -remaining % pieces_per_group
            queues[size] = deque([[length, remaining]])
    return queues


class _SequenceRange(NamedTuple):
    room: int
    first: int
    sequences: int


class _OpenSequences:
    """The sequences opened so far, stored as ranges sorted by remaining capacity."""

    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._ranges: list[_SequenceRange] = []
        self._opened = 0

    def substitute(self, slots: list[deque[list[int]]], num_sequences: int) -> None:
        """Open sequences for one configuration, filling each slot from its group's queue."""
        num_sequences = min(
            num_sequences, max(sum(count for _, count in queue) for queue in slots)
        )
        ranges = deque([self._open(num_sequences)] if num_sequences else [])
        for queue in slots:
            filled_ranges = deque()
            while ranges and queue:
                length, count = queue[0]
                filled, remainder = self._fill(
                    ranges.popleft(), length, count, copies=1
                )
                filled_ranges.append(filled)
                ranges.extendleft(remainder)
                queue[0][1] -= filled.sequences
                if not queue[0][1]:
                    queue.popleft()
            ranges = filled_ranges + ranges
        for sequence_range in ranges:
            insort(self._ranges, sequence_range)

    def best_fit(self, length: int, count: int) -> None:
        """Place each piece in the fullest sequence it fits in, opening a new one if needed."""
        while count:
            index = bisect_left(self._ranges, (length,))
            free_space = (
                self._ranges[index].room
                if index < len(self._ranges)
                else self._capacity
            )
            copies = min(free_space // length, count)
            num_sequences = count // copies
            target = (
                self._ranges.pop(index)
                if index < len(self._ranges)
                else self._open(num_sequences)
            )
            filled, remainder = self._fill(target, length, num_sequences, copies)
            for sequence_range in (filled, *remainder):
                insort(self._ranges, sequence_range)
            count -= filled.sequences * copies

    def _open(self, num_sequences: int) -> _SequenceRange:
        self._opened += num_sequences
        return _SequenceRange(
            self._capacity, self._opened - num_sequences, num_sequences
        )

    def _fill(
        self, target: _SequenceRange, length: int, max_sequences: int, copies: int
    ) -> tuple[_SequenceRange, list]:
        """Add pieces to the first `max_sequences` of `target`; return those and any remainder."""
        free_space, first, num_sequences = target
        num_filled = min(num_sequences, max_sequences)
        self.placements.append(
            Placement(length, first, num_filled, copies, self._capacity - free_space)
        )
        remainder = (
            [_SequenceRange(free_space, first + num_filled, num_sequences - num_filled)]
            if num_filled < num_sequences
            else []
        )
        return (
            _SequenceRange(free_space - length * copies, first, num_filled),
            remainder,
        )
