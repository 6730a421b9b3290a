"""Range asymmetric numeral systems over a fixed frequency table.

A block of symbols is coded by many interleaved states at once, one for each
column of the block laid out in rows, so that numpy handles a whole row per
step.  Every few rows a checkpoint keeps all states, from which decoding can
start on its own; a checksum covers the symbols up to the next checkpoint.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SCALE = 20  # bits of the frequency scale
LOW = np.uint64(1 << 31)  # states stay between this and 2^63
LANES = 2048
ROWS = 256  # between checkpoints
WORD = np.uint64(32)


class FrequencyTable:
    """Frequencies of all symbols from 0 on, scaled to add up to 2^SCALE."""

    def __init__(self, counts: np.ndarray):
        counts = np.maximum(np.asarray(counts, np.float64), 0)
        if not counts.sum():
            counts = np.ones(max(len(counts), 1))
        present, total = counts > 0, 1 << SCALE
        if present.sum() > total // 2:
            raise ValueError(f"more than {total // 2} different symbols")
        frequency = np.where(present, np.maximum(1, np.floor(counts / counts.sum() * (total - present.sum()))), 0).astype(np.int64)
        frequency[np.argmax(frequency)] += total - frequency.sum()
        self.frequency = frequency.astype(np.uint64)
        self.start = (np.cumsum(frequency) - frequency).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency)


def encode(symbols: np.ndarray, table: FrequencyTable) -> bytes:
    """A block: symbol count, checkpoints and code words."""
    n = len(symbols)
    lanes = max(1, min(LANES, n // 64))
    rows = -(-n // lanes)
    filler = np.uint32(table.frequency.argmax())
    grid = np.concatenate([symbols, np.full(rows * lanes - n, filler)]).reshape(rows, lanes)
    state, words, checkpoints = np.full(lanes, LOW), [np.zeros(0, np.uint32)] * rows, []
    for row in range(rows - 1, -1, -1):
        frequency, start = table.frequency[grid[row]], table.start[grid[row]]
        full = state >= frequency << np.uint64(63 - SCALE)
        words[row] = state[full].astype(np.uint32)
        state = np.where(full, state >> WORD, state)
        quotient = state // frequency
        state = (quotient << np.uint64(SCALE)) + (state - quotient * frequency) + start
        if row % ROWS == 0:
            checkpoints.append((row, state))
    offsets = np.cumsum([0, *map(len, words)])
    parts = [struct.pack("<IIII", n, lanes, len(checkpoints), offsets[-1])]
    for row, state in reversed(checkpoints):
        checksum = zlib.crc32(symbols[row * lanes : (row + ROWS) * lanes].astype("<u4"))
        parts += [struct.pack("<II", offsets[row], checksum), state.astype("<u8").tobytes()]
    return b"".join([*parts, *(w.astype("<u4").tobytes() for w in words)])


def decode(block: bytes, table: FrequencyTable, first: int = 0, last: int | None = None) -> np.ndarray:
    """The symbols from checkpoint ``first`` to checkpoint ``last`` of a
    block, by default all; raises ValueError where a checksum differs."""
    n, lanes, count, size = struct.unpack_from("<IIII", block)
    each = 8 + 8 * lanes
    words = np.frombuffer(block, "<u4", size, 16 + count * each)
    out = []
    for number in range(first, count if last is None else last):
        at, checksum = struct.unpack_from("<II", block, 16 + number * each)
        state = np.frombuffer(block, "<u8", lanes, 24 + number * each)
        rows = min(ROWS, -(-n // lanes) - number * ROWS)
        grid = np.empty((rows, lanes), np.uint32)
        for row in range(rows):
            slot = state & np.uint64((1 << SCALE) - 1)
            grid[row] = symbol = table.symbol[slot]
            state = table.frequency[symbol] * (state >> np.uint64(SCALE)) + slot - table.start[symbol]
            empty = np.flatnonzero(state < LOW)
            state[empty] = (state[empty] << WORD) | words[at : at + len(empty)]
            at += len(empty)
        symbols = grid.ravel()[: n - number * ROWS * lanes]
        if zlib.crc32(symbols.astype("<u4")) != checksum:
            raise ValueError(f"block is damaged after checkpoint {number}")
        out.append(symbols)
    return np.concatenate([np.zeros(0, np.uint32), *out])
