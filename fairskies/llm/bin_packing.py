"""Bin packing on a histogram of item sizes: Martello-Toth reduction, then best fit decreasing.

Items of the same size are interchangeable, so both steps work on counts and return patterns with a bin count for
each. Time and memory depend on the capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A group of ``n_bins`` bins with identical ``contents``, given as ``(item size, item count)`` pairs."""

    contents: tuple[tuple[int, int], ...]
    n_bins: int


def _find_dominant_set(residual: int, candidates: np.ndarray) -> list[int] | None:
    """Return the dominant set of items for a bin's residual capacity, or None if dominance cannot be proved.

    Set A dominates set B if B can be partitioned so that each subset is no larger than a distinct item of A.
    Swapping the two then turns any optimal packing that uses B into one that uses A.

    Args:
        candidates: Sizes of the other items that fit in the residual capacity, in ascending order.
    """
    if not len(candidates):
        return []
    if (
        candidates[-1] == residual
        or len(candidates) == 1
        or candidates[:2].sum() > residual
    ):
        return [candidates[-1]]
    if len(candidates) > 2 and candidates[:3].sum() <= residual:
        return None
    # At most two more items fit. Pair each candidate with the largest preceding candidate that fits alongside it.
    indices = np.arange(len(candidates))
    pair_indices = np.minimum(
        np.searchsorted(candidates, residual - candidates, "right") - 1, indices - 1
    )
    larger = candidates[pair_indices >= 0]
    smaller = candidates[pair_indices[pair_indices >= 0]]
    if candidates[-1] >= (larger + smaller).max():
        return [candidates[-1]]
    if pair_indices[-1] >= 0 and smaller[-1] == smaller.max():
        return [larger[-1], smaller[-1]]
    return None


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Fix bins of up to three items that are guaranteed to appear in some optimal packing (Martello and Toth, 1990).

    Removing items only removes alternatives, so a dominant set stays dominant and is fixed as often as counts allow.

    Returns:
        The fixed bin patterns and the remaining item counts by size.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    fixed: list[BinPattern] = []
    prev_n_fixed = -1
    while len(fixed) > prev_n_fixed:
        prev_n_fixed = len(fixed)
        for size in np.flatnonzero(remaining)[::-1].tolist():
            feasible_sizes = np.arange(capacity - size + 1)
            while remaining[size]:
                # The dominance rules inspect at most three items of each size.
                candidates = np.repeat(
                    feasible_sizes,
                    np.minimum(remaining[feasible_sizes] - (feasible_sizes == size), 3),
                )
                if (
                    dominant_set := _find_dominant_set(capacity - size, candidates)
                ) is None:
                    break
                contents = Counter([size, *map(int, dominant_set)])
                n_bins = min(
                    int(remaining[item_size]) // n_per_bin
                    for item_size, n_per_bin in contents.items()
                )
                remaining[list(contents)] -= n_bins * np.array(list(contents.values()))
                fixed.append(BinPattern(tuple(contents.items()), n_bins))
    return fixed, {
        size: int(remaining[size]) for size in np.flatnonzero(remaining).tolist()
    }


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Assign each item, largest first, to the fullest bin with enough residual capacity.

    The chosen bin remains the best fit for items of that size while they fit, so identical bins are filled in bulk.
    """
    bins_by_residual: dict[int, list[BinPattern]] = {}
    residuals: list[int] = []

    def add_bins(residual: int, contents: tuple, n_bins: int) -> None:
        if n_bins:
            if residual not in bins_by_residual:
                insort(residuals, residual)
            bins_by_residual.setdefault(residual, []).append(
                BinPattern(contents, n_bins)
            )

    add_bins(capacity, (), sum(counts.values()))
    for size, n_items in sorted(counts.items(), reverse=True):
        while n_items:
            residual = residuals[index := bisect_left(residuals, size)]
            contents, n_bins = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del bins_by_residual[residual], residuals[index]
            n_per_bin = min(residual // size, n_items)
            n_filled = min(n_bins, n_items // n_per_bin)
            add_bins(
                residual - n_per_bin * size, (*contents, (size, n_per_bin)), n_filled
            )
            add_bins(residual, contents, n_bins - n_filled)
            n_items -= n_filled * n_per_bin
    return [
        pattern
        for residual in residuals
        if residual < capacity
        for pattern in bins_by_residual[residual]
    ]
