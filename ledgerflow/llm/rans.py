"""Static range asymmetric numeral systems (rANS) coding (Duda, 2013) with interleaved states (Giesen, 2014).

Symbol i of a block is assigned to lane ``i % num_lanes``. Each lane has its own 64-bit state, and all lanes share one
stream of 32-bit words, so each step is vectorized across lanes with NumPy. The final lane states form the block's
checkpoint, which together with the frequency table allows the block to be decoded independently.
"""

from functools import cached_property

import numpy as np

SCALE_BITS = 20

_LOWEST_STATE = 1 << 31
_MAX_LANES = 4096
_SYMBOLS_PER_LANE = 512


class FrequencyTable:
    """Symbol frequencies normalized to sum to 2 ** SCALE_BITS."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.int64)
        self._first_slots = np.cumsum(self.frequencies) - self.frequencies

    @classmethod
    def of(cls, counts: np.ndarray) -> "FrequencyTable":
        """Build a table by normalizing symbol counts. Every observed symbol gets a frequency of at least 1."""
        remaining_slots = (1 << SCALE_BITS) - np.count_nonzero(counts)
        if remaining_slots < 0:
            raise ValueError(
                f"a frequency table holds at most {1 << SCALE_BITS} symbols"
            )
        frequencies = (counts > 0) + counts * remaining_slots // counts.sum()
        frequencies[counts.argmax()] += (1 << SCALE_BITS) - frequencies.sum()
        return cls(frequencies)

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode a block into its checkpoint and word stream. Symbols are encoded in reverse so they decode in order."""
        num_lanes = min(len(symbols) // _SYMBOLS_PER_LANE + 1, _MAX_LANES)
        states = np.full(num_lanes, _LOWEST_STATE, np.int64)
        words = [np.empty(0, np.uint32)]
        for start in reversed(range(0, len(symbols), num_lanes)):
            row = symbols[start : start + num_lanes]
            state = states[: len(row)]
            frequency = self.frequencies.take(row)
            renorm_lanes = np.flatnonzero(state >> (63 - SCALE_BITS) >= frequency)
            words.append(state[renorm_lanes].astype(np.uint32))
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << SCALE_BITS) + remainder + self._first_slots.take(row)
            )
        return states, np.concatenate(words[::-1])

    def decode(
        self, checkpoint: np.ndarray, words: np.ndarray, count: int
    ) -> np.ndarray:
        """Decode a block of ``count`` symbols from its checkpoint and word stream."""
        states = checkpoint.astype(np.int64)
        symbols = np.empty(count, np.int32)
        read_offset = 0
        for start in range(0, count, len(states)):
            state = states[: count - start]
            slot = state & ((1 << SCALE_BITS) - 1)
            row = symbols[start : start + len(state)] = self._symbol_in_slot.take(slot)
            state[:] = (
                self.frequencies.take(row) * (state >> SCALE_BITS)
                + slot
                - self._first_slots.take(row)
            )
            renorm_lanes = np.flatnonzero(state < _LOWEST_STATE)
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | words[read_offset : read_offset + len(renorm_lanes)]
            )
            read_offset += len(renorm_lanes)
        return symbols

    @cached_property
    def _symbol_in_slot(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.frequencies), dtype=np.int32), self.frequencies
        )
