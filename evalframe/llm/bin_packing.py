"""Bin packing for a single pool of lengths, using Martello-Toth reduction followed by best-fit decreasing."""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable


def pack_lengths(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Pack lengths between 1 and ``capacity`` into bins, returning each bin as a list of lengths."""
    fixed_bins, remaining = reduce_by_dominance(lengths, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    lengths: Iterable[int], capacity: int
) -> tuple[list[list[int]], list[int]]:
    """Return bins that belong to some optimal packing, along with the remaining lengths.

    Bin A dominates bin B if B's items can be partitioned into groups that are each no longer than a distinct item
    of A. Swapping items for groups then never exceeds capacity, so a bin that dominates all others containing the
    same item can be fixed. Each fixed bin shrinks the instance, which may enable further reductions.
    """
    remaining = sorted(lengths)
    fixed_bins = []
    previous_bin_count = None
    while previous_bin_count != len(fixed_bins):
        previous_bin_count = len(fixed_bins)
        max_length = capacity
        while position := bisect_right(remaining, max_length):
            item = remaining.pop(position - 1)
            dominant_lengths = _find_dominant_lengths(remaining, capacity - item)
            if dominant_lengths is None:
                remaining.insert(position - 1, item)
                max_length = item - 1
            else:
                for length in dominant_lengths:
                    del remaining[bisect_right(remaining, length) - 1]
                fixed_bins.append([item, *dominant_lengths])
    return fixed_bins, remaining


def _find_dominant_lengths(
    sorted_lengths: list[int], free_space: int
) -> list[int] | None:
    """Return up to two of the ascending lengths that dominate every other way to fill ``free_space``, or None."""
    n_feasible = bisect_right(sorted_lengths, free_space)
    if not n_feasible:
        return []
    largest = sorted_lengths[n_feasible - 1]
    if largest == free_space:
        return [largest]
    if n_feasible >= 3 and sum(sorted_lengths[:3]) <= free_space:
        return None
    n_pairable = bisect_right(sorted_lengths, free_space - largest, hi=n_feasible - 1)
    if not n_pairable:
        return (
            [largest]
            if _max_pair_sum(sorted_lengths, n_feasible, free_space) <= largest
            else None
        )
    second = sorted_lengths[n_pairable - 1]
    # A pair can only be non-dominated if both of its lengths exceed ``second``.
    alternative_pair = sorted_lengths[n_pairable : n_pairable + 2]
    return (
        None
        if len(alternative_pair) == 2 and sum(alternative_pair) <= free_space
        else [largest, second]
    )


def _max_pair_sum(sorted_lengths: list[int], count: int, limit: int) -> int:
    """Return the largest pair sum up to ``limit`` among the first ``count`` lengths, or 0 if no pair fits."""
    max_sum = low = 0
    while (
        low + 1 < count
        and (
            high := bisect_right(
                sorted_lengths, limit - sorted_lengths[low], low + 1, count
            )
            - 1
        )
        > low
    ):
        max_sum = max(max_sum, sorted_lengths[low] + sorted_lengths[high])
        low = bisect_right(sorted_lengths, sorted_lengths[low], low, count)
    return max_sum


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Assign each length, in descending order, to the fullest bin with enough free space."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        position = bisect_left(open_bins, (length, 0))
        if position < len(open_bins):
            free_space, bin_index = open_bins.pop(position)
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return bins
