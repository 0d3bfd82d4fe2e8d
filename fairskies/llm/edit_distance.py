"""Bounded edit distance as a column expression, using the banded bit-vector algorithm of Hyyrö (2003).

Only diagonals within the limit of the main diagonal can affect the result. Each column of that band is encoded as two
bit vectors marking its positive and negative vertical deltas, and a few bitwise operations compute the next column.
"""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    concat,
    encode,
    getbit,
    greatest,
    least,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    shiftright,
    split,
    struct,
    substring,
    transform,
    when,
)

MAX_LIMIT = 30

_CHAR_BYTES = 4
_PAD_CHAR = b"\xff" * _CHAR_BYTES
# Number of matrix columns processed between early-exit checks against the limit.
_COLUMNS_PER_CHECK = 8


def encode_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 for ``edit_distance``, so that any character can be accessed in constant time."""
    return encode(make_valid_utf8(text), "UTF-32")


def char_parities(text: Column) -> Column:
    """Return a bitmask of the count parities of 64 character classes. One edit flips at most two bits."""

    def flip_bit(bits: Column, char: Column) -> Column:
        return bits.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("long"), F.ascii(char))
        )

    parities = aggregate(
        split(make_valid_utf8(text), ""), lit(0).cast("long"), flip_bit
    )
    return when(text == "", 0).otherwise(parities)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _char_length(text: Column) -> Column:
    return shiftright(F.length(text), 2)


def _char_substring(text: Column, start: Column, count: Column | int) -> Column:
    return substring(text, start * _CHAR_BYTES + 1, count * _CHAR_BYTES)


def _longest_match_length(
    limit: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Find the longest match length by binary search. ``is_match(n, k)`` tests ``k`` characters at offset ``n``."""

    def extend_match(length: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return when(
            (length + stride <= limit) & is_match(length, stride), length + stride
        ).otherwise(length)

    return aggregate(
        sequence(log2(limit + 1).cast("int"), lit(0)), lit(0), extend_match
    )


def _banded_edit_distance(pattern: Column, text: Column, limit: int) -> Column:
    """Compute the distance along the last cell's diagonal. ``pattern`` must start with ``limit`` padding characters."""
    band_width = 2 * limit + 1
    mask = lit(2**band_width - 1).cast("long")
    n_columns = _char_length(text)
    last_diagonal = _char_length(pattern) - n_columns

    def compute_match_mask(column: Column) -> Column:
        char = _char_substring(text, column, 1)
        bits = (
            when(_char_substring(pattern, column + bit, 1) == char, 2**bit).otherwise(0)
            for bit in range(band_width)
        )
        return reduce(operator.add, bits, lit(0).cast("long"))

    def advance_column(state: Column, column: Column) -> Column:
        vertical_pos = state["rises"]
        vertical_neg = state["falls"]

        def compute_diagonal_zero(match_mask: Column) -> Column:
            carry_bits = (
                match_mask.bitwiseAND(vertical_pos) + vertical_pos
            ).bitwiseXOR(vertical_pos)
            return (
                carry_bits.bitwiseOR(match_mask)
                .bitwiseOR(vertical_neg)
                .bitwiseAND(mask)
            )

        def compute_next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = vertical_neg.bitwiseOR(
                diagonal_zero.bitwiseOR(vertical_pos).bitwiseXOR(mask)
            )
            shifted = shiftright(diagonal_zero, 1)
            return struct(
                diagonal_zero.bitwiseAND(vertical_pos)
                .bitwiseOR(shifted.bitwiseOR(horizontal_pos).bitwiseXOR(mask))
                .alias("rises"),
                shifted.bitwiseAND(horizontal_pos).alias("falls"),
                (state["edits"] + 1 - getbit(diagonal_zero, last_diagonal)).alias(
                    "edits"
                ),
            )

        return _let(
            _let(compute_match_mask(column), compute_diagonal_zero), compute_next_state
        )

    def advance_block(state: Column, block_start: Column) -> Column:
        block = sequence(
            block_start, least(block_start + _COLUMNS_PER_CHECK, n_columns) - 1
        )
        should_continue = (state["edits"] <= limit) & (block_start < n_columns)
        return when(should_continue, aggregate(block, state, advance_column)).otherwise(
            state
        )

    initial_state = struct(
        lit(2**band_width - 2**limit).cast("long").alias("rises"),
        lit(0).cast("long").alias("falls"),
        greatest(last_diagonal - limit, lit(0)).alias("edits"),
    )
    return aggregate(
        sequence(lit(0), n_columns, lit(_COLUMNS_PER_CHECK)),
        initial_state,
        advance_block,
    )["edits"]


def edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Return the character-level Levenshtein distance of two ``encode_fixed_width`` texts, capped at ``limit + 1``.

    The common prefix and suffix do not affect the distance and are skipped.
    """
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(
            f"The limit must be from 0 to {MAX_LIMIT}, so that the band fits in 64 bits"
        )
    min_length = least(_char_length(left), _char_length(right))

    def prefix_matches(offset: Column, count: Column) -> Column:
        return _char_substring(left, offset, count) == _char_substring(
            right, offset, count
        )

    def suffix_matches(offset: Column, count: Column) -> Column:
        return _char_substring(
            left, _char_length(left) - offset - count, count
        ) == _char_substring(right, _char_length(right) - offset - count, count)

    def compute_trimmed_distance(prefix_len: Column, suffix_len: Column) -> Column:
        pattern, text = (
            _char_substring(
                encoded, prefix_len, _char_length(encoded) - prefix_len - suffix_len
            )
            for encoded in (left, right)
        )
        pattern = concat(lit(_PAD_CHAR * limit), pattern)
        return _let(
            array(pattern, text),
            lambda trimmed: _banded_edit_distance(trimmed[0], trimmed[1], limit),
        )

    distance = _let(
        _longest_match_length(min_length, prefix_matches),
        lambda prefix_len: _let(
            _longest_match_length(min_length - prefix_len, suffix_matches),
            lambda suffix_len: compute_trimmed_distance(prefix_len, suffix_len),
        ),
    )
    is_in_band = F.abs(_char_length(left) - _char_length(right)) <= limit
    return when(is_in_band, least(distance, lit(limit + 1))).otherwise(limit + 1)
