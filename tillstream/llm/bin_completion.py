"""Bin packing for a bounded group of lengths using bin completion (Korf, 2003).

Best-fit decreasing provides the initial incumbent. A branch-and-bound search then fills one bin at a
time, starting with the largest remaining item and branching over its undominated completions. A branch
is pruned as soon as its accumulated waste plus a lower bound on future waste rules out saving a bin.
"""

from array import array
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np

BinContents = tuple[int, ...]

_COMPLETIONS_PER_BIN = 512
_STEPS_PER_BRANCH = 10
_MIN_STEPS = 20_000


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[BinContents]:
    """Pack items longest first, placing each in the bin where it leaves the least free space."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        if (best_fit := bisect_left(open_bins, (length, 0))) < len(open_bins):
            free_space, index = open_bins.pop(best_fit)
        else:
            free_space, index = capacity, len(bins)
            bins.append([])
        bins[index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, index))
    return [tuple(contents) for contents in bins]


def complete_bins(
    lengths: Sequence[int], capacity: int, effort: int = 30
) -> list[BinContents]:
    """Pack all lengths by bin completion, never using more bins than best-fit decreasing.

    The search stops when it reaches the lower bound, runs out of branches or exhausts its budget of
    ``effort`` steps per item, and returns the best packing found.
    """
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"Every length must lie between 1 and {capacity}.")
    best_packing, total_length = best_fit_decreasing(lengths, capacity), sum(lengths)
    remaining = _RemainingItems(
        lengths, capacity, max(_MIN_STEPS, effort * len(lengths))
    )
    lower_bound = -(-(total_length + remaining.certain_waste()) // capacity)
    path: list[BinContents] = []
    waste = 0

    def get_waste_budget() -> int:
        """Return the additional waste allowed in a packing with one fewer bin than the incumbent."""
        return (len(best_packing) - 1) * capacity - total_length - waste

    branches = [remaining.completions(get_waste_budget())]
    while branches and len(best_packing) > lower_bound and remaining.steps > 0:
        remaining.steps -= _STEPS_PER_BRANCH
        completion = next(branches[-1], None)
        if completion is None or capacity - sum(completion) > get_waste_budget():
            branches.pop()
            if path:
                waste -= capacity - sum(path[-1])
                remaining.add(path.pop(), 1)
            continue
        remaining.add(completion, -1)
        path.append(completion)
        waste += capacity - sum(completion)
        if not remaining.present:
            best_packing = list(path)
        branches.append(
            remaining.completions(get_waste_budget())
            if remaining.certain_waste() <= get_waste_budget()
            else iter(())
        )
    return best_packing


class _RemainingItems:
    """Counts of unpacked items by length, with ``present`` as a bitset of the available lengths."""

    def __init__(self, lengths: Sequence[int], capacity: int, steps: int) -> None:
        self.capacity = capacity
        self.steps = steps
        self.present = 0
        self._counts = array("q", [0]) * (capacity + 1)
        self._small = np.arange((capacity + 1) // 2)
        self.add(lengths, 1)

    def add(self, lengths: Sequence[int], delta: int) -> None:
        for length in lengths:
            previous_count = self._counts[length]
            self._counts[length] = previous_count + delta
            if not previous_count or not previous_count + delta:
                self.present ^= 1 << length

    def certain_waste(self) -> int:
        """Return a lower bound on waste: space left by items over half capacity that smaller items cannot fill."""
        counts = np.frombuffer(self._counts, np.int64)
        half = len(self._small)
        return int(((counts[::-1][:half] - counts[:half]) * self._small).cumsum().max())

    def completions(self, max_waste: int) -> Iterator[BinContents]:
        """Yield undominated completions of the largest item's bin that waste at most ``max_waste``, fullest first."""
        largest = self._longest_up_to(self.capacity)
        inexact_fits = []
        for rest in islice(
            self._subsets(self.capacity - largest, largest, largest),
            _COMPLETIONS_PER_BIN,
        ):
            self.steps -= 1
            completion = (largest, *rest)
            if 0 < (waste := self.capacity - sum(completion)) <= max_waste:
                inexact_fits.append(completion)
            elif not waste and not self._is_dominated(completion):
                yield completion
        yield from (
            completion
            for completion in sorted(inexact_fits, key=sum, reverse=True)
            if not self._is_dominated(completion)
        )

    def _longest_up_to(self, max_length: int) -> int:
        return ((self.present | 1) & ((2 << max_length) - 1)).bit_length() - 1

    def _subsets(
        self, free_space: int, max_length: int, placed_length: int
    ) -> Iterator[BinContents]:
        """Yield feasible subsets of items up to ``max_length``, longest first, excluding one of ``placed_length``."""
        length = self._longest_up_to(min(free_space, max_length))
        is_leaf = True
        while length:
            for count in range(
                min(
                    self._counts[length] - (length == placed_length),
                    free_space // length,
                ),
                0,
                -1,
            ):
                is_leaf = False
                for rest in self._subsets(
                    free_space - count * length, length - 1, placed_length
                ):
                    yield (length,) * count + rest
            length = self._longest_up_to(length - 1)
        if is_leaf:
            yield ()

    def _is_dominated(self, completion: BinContents) -> bool:
        """Check whether an excluded item could be added, or could replace items whose total is at most its length."""
        excluded = self.present
        free_space = self.capacity - sum(completion)
        for length, count in Counter(completion).items():
            if count == self._counts[length]:
                excluded ^= 1 << length
        # Bitsets of the subset sums reachable with one item and with multiple items.
        single_item_sums = multi_item_sums = 0
        for length in completion[1:]:
            multi_item_sums |= (single_item_sums | multi_item_sums) << length
            single_item_sums |= 1 << length
        improving_lengths = (
            (1 | single_item_sums | multi_item_sums) << 1 if free_space else 0
        )
        span = 1
        while span < free_space:
            step = min(span, free_space - span)
            improving_lengths |= improving_lengths << step
            span += step
        return bool(excluded & (multi_item_sums | improving_lengths))
