"""Interleaved range coding of token ids with a static table of frequencies.

A block of ids is written as rows of ``LANES`` ids.  Each lane is a range asymmetric numeral
system of its own, so NumPy codes a whole row at once.  All lanes share one stream of 32-bit
words.  Checkpoints hold the lanes' states and the place in the stream at every
``CHECKPOINT_ROWS``-th row: a reader can start at each of them, and readers can share a block.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LANES = 1024
CHECKPOINT_ROWS = 128

#: Frequencies add up to two to this power; there can't be more different ids.
PRECISION = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to the sum that the coder needs; every id that occurs keeps at least 1."""
    total = 1 << PRECISION
    present = counts > 0
    if present.sum() > total:
        raise ValueError(f"more than {total} different ids")
    if not present.any():
        return np.zeros(len(counts), np.uint32)
    room = total - int(present.sum())
    shares = counts * (room / counts.sum())
    scaled = np.where(present, 1 + np.floor(shares), 0).astype(np.int64)
    scaled[np.argmax(counts)] += total - scaled.sum()
    return scaled.astype(np.uint32)


class Coded(NamedTuple):
    """The words of a block, and per checkpoint the number of words before it and the states."""

    words: np.ndarray
    places: np.ndarray
    states: np.ndarray


class RangeCoder:
    """Codes ids whose ``frequencies`` (by id) come from :func:`scaled_frequencies`."""

    def __init__(self, frequencies: np.ndarray):
        self._width = frequencies.astype(np.uint64)
        self._begin = np.cumsum(self._width) - self._width
        self._id_at = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, ids: np.ndarray) -> Coded:
        lanes = max(1, min(LANES, len(ids)))
        n_rows = -(-len(ids) // lanes)
        states = np.full(lanes, _LOW)
        words, places, checkpoints, written = [], [], [], 0
        for row in range(n_rows - 1, -1, -1):
            own = ids[row * lanes : (row + 1) * lanes]
            width, state = self._width[own], states[: len(own)]
            full = state >= width << np.uint64(63 - PRECISION)
            words.append((state[full] & np.uint64(0xFFFFFFFF)).astype(np.uint32))
            written += len(words[-1])
            state[full] >>= _WORD
            whole, rest = np.divmod(state, width)
            states[: len(own)] = (whole << np.uint64(PRECISION)) + rest + self._begin[own]
            if row % CHECKPOINT_ROWS == 0:
                places.append(written)
                checkpoints.append(states.copy())
        return Coded(
            np.concatenate(words) if words else np.empty(0, np.uint32),
            np.array(places[::-1], np.int64),
            np.concatenate(checkpoints[::-1]) if checkpoints else np.empty(0, np.uint64),
        )

    def decode(self, coded: Coded, n_ids: int, checkpoint: int = 0, n_checkpoints: int | None = None) -> np.ndarray:
        """The ids from one checkpoint on, by default all of the block's ``n_ids``."""
        lanes = max(1, min(LANES, n_ids))
        last = len(coded.places) if n_checkpoints is None else checkpoint + n_checkpoints
        first_id = checkpoint * CHECKPOINT_ROWS * lanes
        ids = np.empty(min(n_ids, last * CHECKPOINT_ROWS * lanes) - first_id, np.uint32)
        if not len(ids):
            return ids
        states = coded.states[checkpoint * lanes : (checkpoint + 1) * lanes].copy()
        place = int(coded.places[checkpoint])
        for begin in range(0, len(ids), lanes):
            state = states[: len(ids) - begin]
            slot = state & np.uint64((1 << PRECISION) - 1)
            own = self._id_at[slot]
            ids[begin : begin + lanes] = own
            state[:] = self._width[own] * (state >> np.uint64(PRECISION)) + slot - self._begin[own]
            empty = state < _LOW
            needed = int(np.count_nonzero(empty))
            state[empty] = (state[empty] << _WORD) | coded.words[place - needed : place]
            place -= needed
        return ids
