"""Weighted word shingles, probability Jaccard similarity, and ProbMinHash signatures (Ertl, 2020)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fairskies.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_bounds,
    mix64,
    concat_ranges,
    sizes_to_row_indices,
    row_sums,
    run_bounds,
)
from fairskies.llm.words import spaced_words

# Prevents floating-point error from rejecting a similarity that is exactly at the threshold.
TOLERANCE = 1e-9

_OWNER_BITS = 24


@dataclass(frozen=True)
class WeightedSets:
    """Non-empty sets of 64-bit elements with positive weights, stored contiguously and delimited by ``bounds``."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def part(self, start: int, end: int) -> "WeightedSets":
        """Return the sets in the index range ``[start, end)``."""
        bounds = self.bounds[start : end + 1]
        span = slice(bounds[0], bounds[-1])
        return WeightedSets(self.elements[span], self.weights[span], bounds - bounds[0])

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit hashes per set. Identical sets have identical fingerprints."""
        entry_hashes = mix64(self.elements + self.weights.view(np.uint64))
        return np.column_stack(
            [
                row_sums(hashes, self.bounds, np.uint64)
                for hashes in (entry_hashes, mix64(entry_hashes))
            ]
        )


def weighted_shingles(texts: pa.Array, shingle_words: int) -> WeightedSets:
    """Build weighted, lowercased word shingles for each text. A text that is too short or empty yields one shingle.

    A shingle that occurs ``n`` times has weight ``1 + ln(n)``, so repeated phrases contribute without dominating.
    """
    words = spaced_words(texts, lower_case=True)
    shingles = words.grams(range(shingle_words))
    short_rows = np.flatnonzero(shingles.counts == 0)
    sizes = words.counts[short_rows]
    positional_hashes = mix64(
        words.hashes[concat_ranges(words.bounds[short_rows], sizes)]
        + concat_ranges(1, sizes).view(np.uint64)
    )
    hashes = np.concatenate(
        [
            shingles.hashes,
            row_sums(positional_hashes, sizes_to_bounds(sizes), np.uint64),
        ]
    )
    row_indices = np.concatenate([shingles.owners, short_rows])

    order = np.argsort(
        row_indices.view(np.uint64) << (64 - _OWNER_BITS) | hashes >> _OWNER_BITS
    )
    hashes = hashes[order]
    row_indices = row_indices[order]
    runs = run_bounds(hashes, row_indices)
    bounds = np.searchsorted(row_indices[runs[:-1]], np.arange(len(texts) + 1))
    return WeightedSets(hashes[runs[:-1]], 1 + np.log(np.diff(runs)), bounds)


def compute_signatures(sets: WeightedSets, n_registers: int) -> np.ndarray:
    """Compute one ProbMinHash signature per set. Two sets match in a register with probability equal to their similarity.

    Each element is a Poisson process, seeded by its hash and with its weight as the rate, whose arrivals are assigned
    to random registers. Each register stores the element with the earliest arrival. An element stops early once its
    arrival time exceeds the maximum over its set's registers, which for a long text happens after one arrival.
    """
    min_times = np.full(len(sets) * n_registers, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    elements = sets.elements
    weights = sets.weights
    set_ids = sizes_to_row_indices(np.diff(sets.bounds))
    last_times, n_drawn = np.zeros(len(elements)), 0
    while len(elements):
        draws = np.arange(n_drawn, n_drawn + max(1, n_drawn // 2), dtype=np.uint64) + 1
        random_bits = mix64(elements + GOLDEN_RATIO_64 * draws[:, None])
        interarrival_times = (
            -np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2**40) / weights
        )
        times = last_times + interarrival_times.cumsum(axis=0)
        registers = set_ids * n_registers + (
            (random_bits & 0xFFFFFF).view(np.int64) * n_registers >> 24
        )
        np.minimum.at(min_times, registers.ravel(), times.ravel())
        min_indices = np.flatnonzero(times == min_times[registers])
        signatures[registers.ravel()[min_indices]] = elements[
            min_indices % len(elements)
        ]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, n_registers).max(axis=1)[set_ids]
        )
        elements = elements[active]
        weights = weights[active]
        set_ids = set_ids[active]
        last_times = times[-1, active]
        n_drawn += len(draws)
    return signatures.reshape(-1, n_registers)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each signature into one LSH key per band of consecutive registers."""
    positional_hashes = mix64(
        signatures + GOLDEN_RATIO_64 * np.arange(signatures.shape[1], dtype=np.uint64)
    )
    return (
        positional_hashes.reshape(len(signatures), n_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


def probability_jaccard(
    left: np.ndarray, right: np.ndarray, left_total: float, right_total: float
) -> float:
    """Compute probability Jaccard similarity (Moulton and Jiang, 2018) from aligned weight vectors and total weights.

    This is the sum over shared elements ``d`` of ``1 / sum(max(left[e] / left[d], right[e] / right[d]))``. With
    elements sorted by weight ratio, the maximum is the left term from ``d`` onward and the right term before ``d``.
    """
    shared = np.flatnonzero(left * right)
    order = shared[np.argsort(left[shared] / right[shared])]
    left, right = left[order], right[order]
    left_suffix_sums = left_total - (left.cumsum() - left)
    right_prefix_sums = right_total - right[::-1].cumsum()[::-1]
    return float((1 / (left_suffix_sums / left + right_prefix_sums / right)).sum())


def cluster_by_similarity(sets: WeightedSets, threshold: float) -> np.ndarray:
    """Label each set with the smallest index in its connected component. Intended for a small number of sets.

    Two sets are linked if their similarity is at least ``threshold``. A single matrix product gives an upper bound on
    all pairwise similarities, which is tight for uniform weights. The exact similarity is computed only for candidate
    pairs that could reach the threshold and are not already connected.
    """
    _, columns, set_counts = np.unique(
        sets.elements, return_inverse=True, return_counts=True
    )
    is_shared = set_counts > 1
    entries = np.flatnonzero(is_shared[columns])
    weights = np.zeros((len(sets), is_shared.sum()))
    set_ids = sizes_to_row_indices(np.diff(sets.bounds))
    weights[set_ids[entries], (is_shared.cumsum() - 1)[columns[entries]]] = (
        sets.weights[entries]
    )
    totals = row_sums(sets.weights, sets.bounds, np.float64)
    overlap = weights @ np.sign(weights).T / totals[:, None]
    joint_overlap = overlap * overlap.T
    is_candidate = (joint_overlap > 0) & (
        joint_overlap >= (threshold - TOLERANCE) * (overlap + overlap.T - joint_overlap)
    )

    labels = np.arange(len(sets))
    for i in range(1, len(sets)):
        candidates = np.flatnonzero(is_candidate[i, :i])
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            if (
                probability_jaccard(weights[i], weights[j], totals[i], totals[j])
                >= threshold - TOLERANCE
            ):
                min_label, max_label = sorted(labels[[i, j]])
                labels[labels == max_label] = min_label
                candidates = candidates[labels[candidates] != min_label]
    return labels
