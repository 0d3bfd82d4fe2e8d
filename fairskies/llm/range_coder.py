"""An adaptive range coder for token ids that mixes order-0, order-1 and order-2 context models.

Order 0 tracks the frequency of every id seen so far. Orders 1 and 2 each predict a single id by a running majority vote
in the context of the previous one or two ids. The three are mixed linearly, with weights learned for each combination
of the two vote counts and whether the predictions agree. Integer arithmetic keeps decoding identical across machines.

To vectorize each step, a sequence is split into lanes that advance in lockstep. Each lane has its own coder state, and
all lanes share one model. The model is reset for each sequence.
"""

import struct
import zlib

import numpy as np
import pyarrow as pa

from fairskies.llm.arrays import GOLDEN_RATIO_64, sizes_to_bounds

LANE_LENGTH = 512

_ORDER_2_BITS = 19
_WEIGHT_BITS = 8
_MAX_VOTES = 7
_N_MIXERS = 2 * (_MAX_VOTES + 1) ** 2
_REFRESH_STEPS = 32
# With a larger alphabet, an interval would not fit in 32 bits.
_MAX_SYMBOLS = (1 << 21) - 1

_WORD_BITS = np.uint64(32)
_WORD_MAX = np.uint64(2**32 - 1)
_HEADER_STRUCT = struct.Struct("<II")


class _ContextMixingModel:
    """Mixture distribution over each lane's next symbol, with probabilities scaled to ``2 ** bits``."""

    def __init__(self, n_symbols: int, n_lanes: int):
        self._order_0_bits = max(16, n_symbols.bit_length() + 1)
        self.bits = np.uint64(self._order_0_bits + _WEIGHT_BITS)
        self._step = 0
        self._counts = np.ones(n_symbols, np.int64)
        # Order-1 contexts followed by hashed order-2 contexts. Each entry packs a symbol and its vote count.
        self._entries = np.zeros(n_symbols + (1 << _ORDER_2_BITS), np.int32)
        self._contexts = np.repeat([[0], [n_symbols]], n_lanes, axis=1)
        self._previous = np.zeros(n_lanes, np.uint32)
        # Per order and mixer, how often that order was the highest one to predict correctly.
        self._successes = np.ones((3, _N_MIXERS), np.int64)
        self._predict()

    def _predict(self) -> None:
        if self._step % _REFRESH_STEPS == 0 or self._step.bit_count() == 1:
            self._frequencies = _scale_counts(self._counts, 1 << self._order_0_bits)
            self._starts = sizes_to_bounds(self._frequencies).astype(np.int32)
            self._symbol_at = None
            self._weights = _scale_counts(self._successes, 1 << _WEIGHT_BITS)
            self._weights[1:] <<= self._order_0_bits
        entries = _look_up(self._entries, self._contexts)
        self._guesses, self._votes = entries >> 3, entries & _MAX_VOTES
        self._mixers = (
            self._votes[0] << 4
            | self._votes[1] << 1
            | (self._guesses[0] == self._guesses[1])
        )
        weights = _look_up(self._weights, self._mixers)
        self._order_0_weight, self._guess_masses = weights[0], weights[1:]

    def locate(self, targets: np.ndarray) -> np.ndarray:
        """Find the symbols whose intervals contain ``targets``: subtract the predictions' mass, then look up in order 0."""
        if self._symbol_at is None:
            self._symbol_at = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), self._frequencies
            )
        masses = self._guess_masses
        second_is_less = (self._guesses[1] - self._guesses[0]) >> 31
        starts = self._order_0_weight * _look_up(self._starts, self._guesses)
        starts[0] += masses[1] & second_is_less
        starts[1] += masses[0] & ~second_is_less
        mass_below = np.minimum(np.maximum(targets, starts) - starts, masses)
        return _look_up(
            self._symbol_at,
            ((targets - mass_below[0] - mass_below[1]) / self._order_0_weight).astype(
                np.intp
            ),
        )

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's current interval start and size, then update the model and predict the next symbols."""
        # An arithmetic shift by 31 turns the sign of a difference into a bit mask.
        mass_below = self._guess_masses & (self._guesses - symbols) >> 31
        hits = (symbols == self._guesses).astype(np.int32)
        hit_mass = self._guess_masses * hits
        indices = symbols.astype(np.intp)
        start = (
            self._order_0_weight * _look_up(self._starts, indices)
            + mass_below[0]
            + mass_below[1]
        )
        size = (
            self._order_0_weight * _look_up(self._frequencies, indices)
            + hit_mass[0]
            + hit_mass[1]
        )

        self._counts += np.bincount(indices, minlength=len(self._counts))
        outcomes = np.maximum(hits[0], hits[1] << 1) * _N_MIXERS + self._mixers
        self._successes += np.bincount(
            outcomes, minlength=self._successes.size
        ).reshape(3, -1)
        votes = self._votes + (hits << 1) - 1
        replace_mask = votes >> 31
        retained_entries = self._guesses << 3 | (votes - (votes >> 3))
        # When several lanes share a context, the last lane's update overwrites the others.
        self._entries.put(
            self._contexts,
            symbols << 3 & replace_mask | retained_entries & ~replace_mask,
        )
        bigram_hashes = (
            self._previous * len(self._counts) + symbols.view(np.uint32)
        ) * np.uint32(GOLDEN_RATIO_64 >> 32)
        self._contexts[0], self._contexts[1] = indices, len(self._counts) + (
            bigram_hashes >> (32 - _ORDER_2_BITS)
        )
        self._previous = symbols.view(np.uint32)
        self._step += 1
        self._predict()
        return start.astype(np.uint64), size.astype(np.uint64)


def _look_up(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return table.take(indices, axis=-1, mode="clip")


def _scale_counts(counts: np.ndarray, total: int) -> np.ndarray:
    """Scale counts proportionally to positive integers that sum to at most ``total`` along the first axis."""
    return (1 + counts * (total - len(counts)) // counts.sum(axis=0)).astype(np.int32)


def _compute_lane_shape(n_ids: int) -> tuple[int, int]:
    """Return the number of lanes and the number of steps per lane."""
    n_lanes = -(-n_ids // LANE_LENGTH)
    return n_lanes, -(-n_ids // n_lanes)


def _encode_lanes(
    symbols_by_step: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode all lanes and return their concatenated 32-bit code words and the word count per lane."""
    n_steps, n_lanes = symbols_by_step.shape
    model = _ContextMixingModel(n_symbols, n_lanes)
    low = np.zeros(n_lanes, np.uint64)
    width = np.full(n_lanes, 2**64 - 1, np.uint64)
    pending_carry = np.zeros(n_lanes, bool)
    high_words = np.empty((n_steps + 1, n_lanes), np.uint32)
    emitted = np.ones(high_words.shape, bool)
    carries = np.empty(high_words.shape, bool)
    for step, symbols in enumerate(symbols_by_step):
        start, size = model.advance(symbols)
        unit = width >> model.bits
        offset, width = unit * start, unit * size
        low += offset
        high_words[step], carries[step], emitted[step] = (
            low >> _WORD_BITS,
            pending_carry | (low < offset),
            width <= _WORD_MAX,
        )
        pending_carry = carries[step] & ~emitted[step]
        shift = emitted[step] * _WORD_BITS
        low <<= shift
        width <<= shift
    # Flush one more word to identify the final interval, assuming the decoder reads zeros after it.
    low += _WORD_MAX
    high_words[-1], carries[-1] = low >> _WORD_BITS, pending_carry | (low < _WORD_MAX)

    words = high_words.T[emitted.T]
    carry_indices = np.flatnonzero(carries.T[emitted.T]) - 1
    while len(carry_indices):
        words[carry_indices] += 1
        carry_indices = carry_indices[words[carry_indices] == 0] - 1
    return words, emitted.sum(axis=0)


def _decode_lanes(
    words: np.ndarray, lane_sizes: np.ndarray, n_steps: int, n_symbols: int
) -> np.ndarray:
    n_lanes = len(lane_sizes)
    bounds = sizes_to_bounds(lane_sizes)
    model = _ContextMixingModel(n_symbols, n_lanes)
    words = np.insert(words, bounds[1:], 0).astype(np.uint64)
    cursors = bounds[:-1] + np.arange(n_lanes) + 2
    code = words[cursors - 2] << _WORD_BITS | words[cursors - 1]
    width = np.full(n_lanes, 2**64 - 1, np.uint64)
    symbols_by_step = np.empty((n_steps, n_lanes), np.int32)
    for step in range(n_steps):
        unit = width >> model.bits
        symbols_by_step[step] = symbols = model.locate((code // unit).astype(np.int32))
        start, size = model.advance(symbols)
        code -= unit * start
        width = unit * size
        needs_renormalization = width <= _WORD_MAX
        shift = needs_renormalization * _WORD_BITS
        code = code << shift | _look_up(words, cursors) * needs_renormalization
        width <<= shift
        cursors += needs_renormalization
    return symbols_by_step


def encode(ids: np.ndarray) -> bytes:
    """Compress unsigned 32-bit ids into a header, the lane sizes, a dictionary of distinct ids, and the code words."""
    if not len(ids):
        return _HEADER_STRUCT.pack(0, 0)
    dict_encoded = pa.array(ids).dictionary_encode()
    alphabet = dict_encoded.dictionary.to_numpy().astype("<u4")
    if len(alphabet) > _MAX_SYMBOLS:
        raise ValueError(f"A block can hold {_MAX_SYMBOLS} different ids at most")
    n_lanes, n_steps = _compute_lane_shape(len(ids))
    symbols = np.pad(
        dict_encoded.indices.to_numpy(), (0, n_lanes * n_steps - len(ids)), mode="edge"
    )
    words, lane_sizes = _encode_lanes(
        symbols.reshape(n_lanes, n_steps).T.copy(), len(alphabet)
    )
    tables = zlib.compress(lane_sizes.astype("<u2").tobytes() + alphabet.tobytes())
    return (
        _HEADER_STRUCT.pack(len(ids), len(tables))
        + tables
        + words.astype("<u4").tobytes()
    )


def decode(data: bytes) -> np.ndarray:
    """Decompress the output of ``encode`` into the original ids."""
    n_ids, tables_size = _HEADER_STRUCT.unpack_from(data)
    if not n_ids:
        return np.zeros(0, "<u4")
    n_lanes, n_steps = _compute_lane_shape(n_ids)
    tables = zlib.decompress(
        data[_HEADER_STRUCT.size : _HEADER_STRUCT.size + tables_size]
    )
    lane_sizes = np.frombuffer(tables, "<u2", n_lanes)
    alphabet = np.frombuffer(tables[2 * n_lanes :], "<u4")
    words = np.frombuffer(data[_HEADER_STRUCT.size + tables_size :], "<u4")
    return alphabet[
        _decode_lanes(words, lane_sizes, n_steps, len(alphabet)).T.ravel()[:n_ids]
    ]
