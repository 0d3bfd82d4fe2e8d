"""Smith-Waterman local alignment of word sequences, vectorized across pairs."""

import numpy as np

from fairskies.llm.arrays import concat_ranges, sizes_to_row_indices

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs the score (high bits) and the start offset in the passage (low bits), so one maximum selects both.
_START_BITS = 32


def _pad_sequences(
    words: np.ndarray, bounds: np.ndarray, indices: np.ndarray, filler: int
) -> np.ndarray:
    sizes = np.diff(bounds)[indices]
    padded = np.full((len(indices), sizes.max()), filler, words.dtype)
    padded[sizes_to_row_indices(sizes), concat_ranges(0, sizes)] = words[
        concat_ranges(bounds[indices], sizes)
    ]
    return padded


def _align_padded(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    n_pairs, width = passages.shape
    columns = np.arange(width + 1)
    gap_costs = -GAP * columns << _START_BITS
    cells = np.tile(columns, (n_pairs, 1))
    best_cells = cells.copy()
    for words in items.T:
        match_scores = np.where(
            passages == words[:, None], MATCH << _START_BITS, MISMATCH << _START_BITS
        )
        cells[:, 1:] = np.maximum(
            cells[:, :-1] + match_scores, cells[:, 1:] + (GAP << _START_BITS)
        )
        # With a linear gap penalty, the best horizontal transition reduces to a cumulative maximum.
        cells = (
            np.maximum.accumulate(np.maximum(cells, columns) + gap_costs, axis=1)
            - gap_costs
        )
        np.maximum(best_cells, cells, out=best_cells)
    ends = (best_cells >> _START_BITS).argmax(axis=1)
    return np.stack(
        [*np.divmod(best_cells[np.arange(n_pairs), ends], 1 << _START_BITS), ends]
    )


def align(
    items: np.ndarray,
    item_bounds: np.ndarray,
    passages: np.ndarray,
    passage_bounds: np.ndarray,
) -> np.ndarray:
    """Find the best local alignment of each item with its passage, both given as word hashes.

    Returns:
        An array of shape ``(3, n_pairs)``: the scores, and the start and end word offsets in each passage.
    """
    results = np.zeros((3, len(item_bounds) - 1), np.int64)
    # Bucket pairs by length to minimize padding.
    buckets = (
        np.frexp(np.diff(item_bounds))[1] * 64 + np.frexp(np.diff(passage_bounds))[1]
    )
    for bucket in np.unique(buckets):
        indices = np.flatnonzero(buckets == bucket)
        results[:, indices] = _align_padded(
            _pad_sequences(items, item_bounds, indices, filler=0),
            _pad_sequences(passages, passage_bounds, indices, filler=1),
        )
    return results
