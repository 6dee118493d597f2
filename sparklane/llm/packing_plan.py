"""Plan sequence packing from a histogram of piece lengths.

Each sequence starts with the longest remaining piece. Its remaining capacity is looked up in a subset-sum index over
combinations of one, two or three available lengths, and an exact fit is repeated until one of its lengths runs out.
Pieces without such a complement are then packed with best-fit decreasing. The cost depends on the sequence length,
not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

MAX_COMPLEMENT_SIZE = 3

# A layout lists (length, piece count) pairs in sequence order. A plan maps each layout to its sequence count.
SequenceLayout = tuple[tuple[int, int], ...]
PackingPlan = Counter[SequenceLayout]


def plan_sequences(length_counts: Mapping[int, int], capacity: int) -> PackingPlan:
    """Plan how to pack `length_counts[length]` pieces of each length into sequences of at most `capacity`.

    Large complements can consume short pieces that would have filled other gaps, so planning is repeated with
    smaller complement size limits, and the plan with the fewest sequences is returned.
    """
    if not all(1 <= length <= capacity for length in length_counts):
        raise ValueError(f"piece lengths must be between 1 and {capacity}")
    return min(
        (
            _build_plan(length_counts, capacity, size)
            for size in range(MAX_COMPLEMENT_SIZE, 0, -1)
        ),
        key=Counter.total,
    )


class SubsetSumIndex:
    """Tracks the available pieces and how many combinations of one, two and three of them add up to each sum."""

    def __init__(self, length_counts: Mapping[int, int], capacity: int):
        self.available = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((MAX_COMPLEMENT_SIZE + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in length_counts.items():
            self.change(length, count)

    def change(self, length: int, delta: int) -> None:
        """Adjust the number of available pieces of `length` by `delta` and update the index."""
        old_count = min(self.available[length], MAX_COMPLEMENT_SIZE)
        self.available[length] += delta
        new_count = min(self.available[length], MAX_COMPLEMENT_SIZE)
        if old_count != new_count:
            for size in range(1, MAX_COMPLEMENT_SIZE + 1):
                self._ways[size] -= self._ways_using(length, old_count, size)
            for size in range(MAX_COMPLEMENT_SIZE, 0, -1):
                self._ways[size] += self._ways_using(length, new_count, size)

    def take_complement(self, gap: int, size: int) -> list[int] | None:
        """Remove and return `size` pieces that sum to `gap`, preferring frequent lengths, or None if none fit."""
        if not self._ways[size, gap]:
            return None
        if size == 0:
            return []
        lengths = np.flatnonzero(
            (self.available[: gap + 1] > 0) & (self._ways[size - 1, gap::-1] > 0)
        )
        availability = np.minimum(
            self.available[lengths],
            self.available[gap - lengths if size == 2 else lengths],
        )
        for length in lengths[
            np.lexsort((abs(lengths * size - gap), -availability))
        ].tolist():
            self.change(length, -1)
            rest = self.take_complement(gap - length, size - 1)
            if rest is not None:
                return [length, *rest]
            self.change(length, 1)
        return None

    def _ways_using(self, length: int, copies: int, size: int) -> np.ndarray:
        """Count the combinations containing `length` for each sum. Smaller sizes must be indexed without it."""
        ways = np.zeros_like(self._ways[size])
        for num_used in range(1, min(copies, size, (len(ways) - 1) // length) + 1):
            ways[num_used * length :] += self._ways[
                size - num_used, : -num_used * length
            ]
        return ways


def _build_plan(
    length_counts: Mapping[int, int], capacity: int, max_complement_size: int
) -> PackingPlan:
    index = SubsetSumIndex(length_counts, capacity)
    plan = PackingPlan()
    for size in range(max_complement_size + 1):
        for length in sorted(length_counts, reverse=True):
            while index.available[length] and (
                pieces := _take_full_sequence(index, length, capacity, size)
            ):
                repeats = min(
                    int(index.available[piece]) // copies
                    for piece, copies in pieces.items()
                )
                for piece, copies in pieces.items():
                    index.change(piece, -copies * repeats)
                plan[tuple(sorted(pieces.items(), reverse=True))] += 1 + repeats
    return plan + _pack_best_fit(index.available, capacity)


def _take_full_sequence(
    index: SubsetSumIndex, length: int, capacity: int, complement_size: int
) -> Counter[int] | None:
    index.change(length, -1)
    complement = index.take_complement(capacity - length, complement_size)
    if complement is None:
        index.change(length, 1)
        return None
    return Counter([length, *complement])


def _pack_best_fit(available: np.ndarray, capacity: int) -> PackingPlan:
    """Pack pieces with best-fit decreasing, filling sequences that share a layout in bulk."""
    layouts_by_gap: dict[int, list[tuple[SequenceLayout, int]]] = defaultdict(list)
    gaps: list[int] = []

    def add_sequences(gap: int, layout: SequenceLayout, num_sequences: int) -> None:
        if num_sequences:
            if not layouts_by_gap[gap]:
                insort(gaps, gap)
            layouts_by_gap[gap].append((layout, num_sequences))

    add_sequences(capacity, (), int(available.sum()))
    for length in np.flatnonzero(available)[::-1].tolist():
        remaining = int(available[length])
        while remaining:
            gap = gaps[bisect_left(gaps, length)]
            layout, num_sequences = layouts_by_gap[gap].pop()
            if not layouts_by_gap[gap]:
                gaps.remove(gap)
            copies = min(gap // length, remaining)
            num_filled = min(num_sequences, remaining // copies)
            add_sequences(gap, layout, num_sequences - num_filled)
            add_sequences(
                gap - copies * length, (*layout, (length, copies)), num_filled
            )
            remaining -= copies * num_filled
    plan = PackingPlan()
    for layout, num_sequences in (
        entry for entries in layouts_by_gap.values() for entry in entries if entry[0]
    ):
        plan[layout] += num_sequences
    return plan
