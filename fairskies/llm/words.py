"""Vectorized 64-bit hashing of words and word n-grams in a batch of texts, without a Python object per word."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fairskies.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_bounds,
    from_binary,
    mix64,
    concat_ranges,
    sizes_to_row_indices,
    find_true_runs,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TextBuffer:
    """A contiguous UTF-8 buffer of texts, each newline-terminated so that words cannot cross text boundaries.

    Attributes:
        data: The concatenated bytes.
        bounds: The start offset of each text, followed by the end offset of the last.
    """

    def __init__(self, column: pa.Array, lower_case: bool = False):
        column = column.cast(pa.string()).fill_null("")
        terminated = pc.binary_join_element_wise(
            pc.utf8_lower(column) if lower_case else column, "", "\n"
        )
        self.data, self.bounds = from_binary(terminated)

    @cached_property
    def _eights(self) -> np.ndarray:
        """A sliding 8-byte window over the buffer, with one little-endian uint64 per byte offset."""
        return np.ndarray(
            len(self.data),
            "<u8",
            np.concatenate([self.data, np.zeros(8, np.uint8)]),
            strides=(1,),
        )

    def _leading(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span."""
        lengths = ends - starts
        hashes = (
            mix64(self._leading(starts, lengths))
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_spans = np.flatnonzero(lengths > 8)
        n_blocks = (lengths[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, n_blocks)
        offsets = 8 * concat_ranges(1, n_blocks)
        blocks = mix64(
            self._leading(
                starts[span_indices] + offsets, lengths[span_indices] - offsets
            )
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(blocks + offsets.view(np.uint64)), sizes_to_bounds(n_blocks)[:-1]
        )
        return hashes

    def is_visible(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace."""
        return (self.data != ord(" ")) & (self.data - ord("\t") > ord("\r") - ord("\t"))

    def is_alphanumeric(self) -> np.ndarray:
        """Return a mask of the bytes that belong to a Unicode letter, combining mark or number."""
        mask = (
            ((self.data | 0x20) - ord("a") < 26)
            | (self.data - ord("0") < 10)
            | (self.data >= 0x80)
        )
        lead_offsets = np.flatnonzero(self.data >= 0xC0)
        widths = (
            2 + (self.data[lead_offsets] >= 0xE0) + (self.data[lead_offsets] >= 0xF0)
        )
        encoded = pa.array(self._leading(lead_offsets, widths)).dictionary_encode()
        chars = (
            code.to_bytes(4, "little").decode(errors="replace")[0]
            for code in encoded.dictionary.to_pylist()
        )
        separator_lookup = np.array(
            [unicodedata.category(char)[0] not in "LMN" for char in chars], bool
        )
        is_separator = separator_lookup[encoded.indices.to_numpy()]
        mask[concat_ranges(lead_offsets[is_separator], widths[is_separator])] = False
        return mask

    def words(self, starts: np.ndarray, ends: np.ndarray) -> "Words":
        """Hash the given word spans and group them by text. Spans must be in ascending order."""
        return Words(
            self.hash_spans(starts, ends), np.searchsorted(starts, self.bounds)
        )


@dataclass(frozen=True)
class Words:
    """Ordered word or n-gram hashes for a batch of texts, stored as a flat array with per-text offsets."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of hashes per text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of the text that each hash belongs to."""
        return sizes_to_row_indices(self.counts)

    def gram_starts(self, span: int) -> np.ndarray:
        """Return the start index of every window of ``span`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - span + 1, 0))

    def grams(self, offsets: Sequence[int]) -> "Words":
        """Hash the n-grams defined by relative word offsets: ``(0, 1)`` for bigrams, ``(0, 2)`` for skip-grams."""
        span = offsets[-1] + 1
        n_windows = max(len(self.hashes) - span + 1, 0)
        combined = np.full(n_windows, span, np.uint64)
        for offset in offsets:
            combined *= GOLDEN_RATIO_64
            combined += self.hashes[offset : offset + n_windows]
        return Words(
            mix64(combined[self.gram_starts(span)]),
            sizes_to_bounds(np.maximum(self.counts - span + 1, 0)),
        )

    def buckets(self, bits: int) -> np.ndarray:
        """Return the bucket index of each hash in a table of ``2 ** bits`` buckets."""
        return (self.hashes >> (64 - bits)).view(np.int64)


def spaced_words(column: pa.Array, lower_case: bool = False) -> Words:
    """Split texts on ASCII whitespace and hash the words, including any punctuation."""
    texts = TextBuffer(column, lower_case)
    return texts.words(*find_true_runs(texts.is_visible()))


def plain_words(column: pa.Array) -> Words:
    """Hash the alphanumeric words of each text, ignoring case and punctuation."""
    texts = TextBuffer(column, lower_case=True)
    return texts.words(*find_true_runs(texts.is_alphanumeric()))
