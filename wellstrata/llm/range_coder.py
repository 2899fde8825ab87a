"""An adaptive context-mixing range coder for one block of token ids.

Three predictors adapt as the block is coded: order 0 tracks id frequencies, while orders 1 and 2 each predict a
candidate id that recently followed the previous one or two ids. An id's probability is a weighted sum of the three,
with separate weights learned for each pair of candidate hit histories. All model state is reset for each block.

The block is split into lanes of consecutive ids. Each lane has its own range coder, but all lanes share the model and
advance in lockstep, so each numpy operation processes thousands of ids. Integer-only arithmetic makes decoding
deterministic across machines.
"""

from __future__ import annotations

import struct
import zlib
from typing import NamedTuple

import numpy as np

from wellstrata.llm.batches import lengths_to_offsets

_LANE_LENGTH = 500
# Counts and weights are updated after steps 1, 2, 4, ... and then at this interval until the end of the block.
_MODEL_UPDATE_INTERVAL = 32
# All model values fit in 31 bits: intervals (weight times count) and context table entries, which pack the step
# that wrote them, a candidate symbol, and its hit history over the last three predictions.
_WEIGHT_BITS, _MOST_COUNT_BITS = 10, 21
_SYMBOL_BITS, _RECORD_BITS = 19, 3
_CONTEXT_BITS = 17
# The three weights of a mixer context are packed into one integer so that a single lookup fetches them.
_WEIGHT_SHIFTS = _WEIGHT_BITS * np.arange(3, dtype=np.int32)[:, None]
_DIGIT_BITS = 32
_DIGIT = 1 << _DIGIT_BITS
# Header fields: id count, distinct id count, and compressed byte size of the alphabet and lane size tables.
_HEAD, _HEAD_SIZE = "<III", 12


def encode_ids(ids: np.ndarray) -> bytes:
    """Encode a non-empty array of unsigned 32-bit ids with at most 524,288 distinct values."""
    alphabet, symbols = _build_symbol_table(ids)
    lane_count, step_count = _get_lane_shape(len(ids))
    symbols_by_step = np.ascontiguousarray(
        np.resize(symbols, (lane_count, step_count)).T
    )
    model = _ContextModel(len(alphabet), lane_count)
    encoder = _RangeEncoder(lane_count, step_count)
    for step_symbols in symbols_by_step:
        encoder.narrow(*model.observe(model.predict(), step_symbols), model.total_bits)
    digits, digit_counts = encoder.finish()
    tables = zlib.compress(
        np.concatenate([np.diff(alphabet, prepend=0), digit_counts])
        .astype("<u4")
        .tobytes(),
        1,
    )
    return (
        struct.pack(_HEAD, len(ids), len(alphabet), len(tables))
        + tables
        + digits.astype("<u4").tobytes()
    )


def decode_ids(encoded: bytes) -> np.ndarray:
    id_count, alphabet_size, tables_size = struct.unpack_from(_HEAD, encoded)
    tables = np.frombuffer(
        zlib.decompress(encoded[_HEAD_SIZE : _HEAD_SIZE + tables_size]), "<u4"
    )
    alphabet = np.cumsum(tables[:alphabet_size], dtype="<u4")
    digit_counts = tables[alphabet_size:]
    lane_count, step_count = _get_lane_shape(id_count)
    model = _ContextModel(alphabet_size, lane_count)
    decoder = _RangeDecoder(
        np.frombuffer(encoded, "<u4", offset=_HEAD_SIZE + tables_size), digit_counts
    )
    ids_by_step = np.empty((step_count, lane_count), "<u4")
    for step_ids in ids_by_step:
        prediction = model.predict()
        symbols = model.symbols_at(prediction, decoder.targets(model.total_bits))
        decoder.narrow(*model.observe(prediction, symbols))
        step_ids[:] = alphabet.take(symbols)
    return ids_by_step.T.ravel()[:id_count]


def _build_symbol_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and each id's index into them. Counting is faster than sorting for small ids."""
    if ids.max() >> _MOST_COUNT_BITS:
        return np.unique(ids, return_inverse=True)
    is_present = np.bincount(ids) > 0
    return np.flatnonzero(is_present), (np.cumsum(is_present, dtype=np.int32) - 1).take(
        ids
    )


def _get_lane_shape(id_count: int) -> tuple[int, int]:
    lane_count = -(-id_count // _LANE_LENGTH)
    return lane_count, -(-id_count // lane_count)


class _Prediction(NamedTuple):
    """Model output for one step.

    `nominees` (candidate symbols), `records` (hit histories) and `weights` have one row for order 1 and one for
    order 2. `situation` is the mixer context and `base_weight` is the order-0 weight.
    """

    nominees: np.ndarray
    records: np.ndarray
    situation: np.ndarray
    base_weight: np.ndarray
    weights: np.ndarray


class _ContextModel:
    """Maps each symbol to an interval in `0 .. 2 ** total_bits`: its candidate weights, then its order-0 share."""

    def __init__(self, alphabet_size: int, lane_count: int) -> None:
        if alphabet_size > 1 << _SYMBOL_BITS:
            raise ValueError("A block has too many distinct ids")
        self._count_bits = min(
            max(alphabet_size.bit_length() + 3, 16), _MOST_COUNT_BITS
        )
        self.total_bits = self._count_bits + _WEIGHT_BITS
        # The context table stores the hashed order-2 contexts first, followed by the order-1 contexts.
        self._nominations = np.zeros((1 << _CONTEXT_BITS) + alphabet_size, np.int32)
        self._contexts = np.array(
            [np.full(lane_count, 1 << _CONTEXT_BITS), np.zeros(lane_count)], np.int64
        )
        self._counts = np.zeros(alphabet_size, np.int64)
        # Outcome counts per mixer context (pair of hit histories): no hit, order 1 only, order 2 only, and both.
        self._outcomes = np.zeros((1 << 2 * _RECORD_BITS, 4), np.int64)
        self._recent: list[tuple[np.ndarray, np.ndarray]] = []
        self._step = 0
        self._rebuild()

    def predict(self) -> _Prediction:
        entries = self._nominations.take(self._contexts)
        candidates = _low_bits(entries >> _RECORD_BITS, _SYMBOL_BITS)
        hit_histories = _low_bits(entries, _RECORD_BITS)
        mixer_context = hit_histories[0] << _RECORD_BITS | hit_histories[1]
        weights = _low_bits(
            self._packed_weights.take(mixer_context) >> _WEIGHT_SHIFTS, _WEIGHT_BITS
        )
        return _Prediction(
            candidates,
            hit_histories,
            mixer_context,
            weights[0],
            weights[1:] << self._count_bits,
        )

    def symbols_at(self, prediction: _Prediction, targets: np.ndarray) -> np.ndarray:
        """Map targets to symbols by subtracting the candidate intervals and looking up the rest in the order-0 table."""
        candidates, _, _, base_weight, weights = prediction
        offsets = targets - base_weight * self._starts.take(candidates)
        is_swapped = (candidates[1] < candidates[0]).astype(np.int32)
        offsets[0] -= weights[1] * is_swapped
        offsets[1] -= weights[0] * (1 - is_swapped)
        clipped_offsets = np.minimum(
            np.maximum(offsets, np.zeros_like(offsets)), weights
        )
        return self._symbol_at.take(
            (targets - clipped_offsets[0] - clipped_offsets[1]) // base_weight
        )

    def observe(
        self, prediction: _Prediction, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each symbol's interval under `prediction`, and update the model."""
        candidates, hit_histories, mixer_context, base_weight, weights = prediction
        indices = symbols.astype(np.int64)
        hits = (candidates == symbols).astype(np.int32)
        preceding_weights = weights * (candidates < symbols).astype(np.int32)
        hit_weights = weights * hits
        start = (
            base_weight * self._starts.take(indices)
            + preceding_weights[0]
            + preceding_weights[1]
        )
        width = (
            base_weight * self._widths.take(indices) + hit_weights[0] + hit_weights[1]
        )

        # Replace a candidate with the observed symbol if its history contains no hits.
        new_candidates = candidates + (symbols - candidates) * (
            hit_histories == 0
        ).astype(np.int32)
        entries = (
            (new_candidates | self._step << _SYMBOL_BITS) << _RECORD_BITS
            | hits << (_RECORD_BITS - 1)
            | hit_histories >> 1
        )
        # When several lanes share a context, keep the maximum entry so numpy's update order does not matter.
        np.maximum.at(self._nominations, self._contexts.ravel(), entries.ravel())
        self._contexts[1] = _low_bits(
            self._contexts[0] * 0x9E3779B1 + indices, _CONTEXT_BITS
        )
        self._contexts[0] = indices + (1 << _CONTEXT_BITS)

        self._step += 1
        self._recent.append((symbols, mixer_context << 2 | hits[1] << 1 | hits[0]))
        if self._step.bit_count() == 1 or self._step % _MODEL_UPDATE_INTERVAL == 0:
            self._rebuild()
        return start.astype(np.uint64), width.astype(np.uint64)

    def _rebuild(self) -> None:
        """Recompute the mixing weights from outcome counts, and the order-0 table from counts of unpredicted symbols."""
        for symbols, outcome in self._recent:
            self._outcomes += np.bincount(
                outcome, minlength=self._outcomes.size
            ).reshape(self._outcomes.shape)
            np.add.at(self._counts, symbols, ((outcome & 3) == 0).astype(np.int64))
        self._recent.clear()
        neither, order1_only, order2_only, both = self._outcomes.T
        weights = _quantize_frequencies(
            np.array([2 * neither + 2, 2 * order1_only + both, 2 * order2_only + both]),
            _WEIGHT_BITS,
        )
        self._packed_weights = np.bitwise_or.reduce(weights << _WEIGHT_SHIFTS)
        self._widths = _quantize_frequencies(8 * self._counts + 1, self._count_bits)
        self._starts = lengths_to_offsets(self._widths).astype(np.int32)
        self._symbol_at = np.repeat(
            np.arange(len(self._widths), dtype=np.int32), self._widths
        )


def _low_bits(values: np.ndarray, bit_count: int) -> np.ndarray:
    return values & ((1 << bit_count) - 1)


def _quantize_frequencies(counts: np.ndarray, bits: int) -> np.ndarray:
    """Scale `counts` to positive integers that sum to at most `2 ** bits` along the first axis."""
    return (counts * ((1 << bits) - len(counts)) // counts.sum(axis=0) + 1).astype(
        np.int32
    )


class _RangeEncoder:
    """Per-lane range encoders with 64-bit state and 32-bit digits. Carries are stored per digit and propagated last."""

    def __init__(self, lane_count: int, step_count: int) -> None:
        self._low = np.zeros(lane_count, np.uint64)
        self._range = np.full(lane_count, 2**64 - 1, np.uint64)
        self._carry = np.zeros(lane_count, bool)
        self._digits = np.zeros((step_count + 2, lane_count), np.uint64)
        self._written = np.zeros(lane_count, np.int64)

    def narrow(self, start: np.ndarray, width: np.ndarray, total_bits: int) -> None:
        scale = self._range >> total_bits
        increment = scale * start
        self._low += increment
        self._carry |= self._low < increment
        self._range = scale * width
        self._shift(np.flatnonzero(self._range < _DIGIT))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush all lanes and return their concatenated digits and the digit count per lane."""
        for _ in range(2):
            self._shift(np.arange(len(self._low)))
        max_digits = self._written.max()
        digits = self._digits[:max_digits].T[
            np.arange(max_digits) < self._written[:, None]
        ]
        while (carries := digits >> _DIGIT_BITS).any():
            digits &= _DIGIT - 1
            digits[:-1] += carries[1:]
        return digits, self._written

    def _shift(self, lanes: np.ndarray) -> None:
        low = self._low[lanes]
        positions = self._written[lanes]
        digits = low >> _DIGIT_BITS | self._carry[lanes] * np.uint64(_DIGIT)
        self._digits.ravel()[positions * len(self._low) + lanes] = digits
        self._low[lanes], self._written[lanes], self._carry[lanes] = (
            low << _DIGIT_BITS,
            positions + 1,
            False,
        )
        self._range[lanes] <<= _DIGIT_BITS


class _RangeDecoder:
    def __init__(self, digits: np.ndarray, digit_counts: np.ndarray) -> None:
        lane_offsets = lengths_to_offsets(digit_counts)[:-1]
        self._digits = digits.astype(np.uint64)
        self._next = lane_offsets + 2
        self._code = (
            self._digits[lane_offsets] << _DIGIT_BITS | self._digits[lane_offsets + 1]
        )
        self._range = np.full(len(lane_offsets), 2**64 - 1, np.uint64)

    def targets(self, total_bits: int) -> np.ndarray:
        """Return each lane's next cumulative frequency target in `0 .. 2 ** total_bits`. Call `narrow` next."""
        self._range >>= total_bits
        return (self._code // self._range).astype(np.int32)

    def narrow(self, start: np.ndarray, width: np.ndarray) -> None:
        self._code -= self._range * start
        self._range *= width
        lanes = np.flatnonzero(self._range < _DIGIT)
        positions = self._next[lanes]
        self._code[lanes] = self._code[lanes] << _DIGIT_BITS | self._digits.take(
            positions
        )
        self._range[lanes] <<= _DIGIT_BITS
        self._next[lanes] = positions + 1
