"""Word sequences of whole texts as 64-bit hashes, computed on Arrow buffers.

A word is a run of bytes other than space and 0x09-0x0D, with A-Z lower-cased.
Every function here works on one Arrow batch inside a task. A null text counts
as an empty one. Hashes are equal for equal words in every process and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WINDOW = 1_000_000
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[_LOWER]
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, _WINDOW + 1), base, dtype=np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if n <= _WINDOW + 1:
            _powers[base] = known
    return known


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offset at which each row starts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), starts


def row_slices(texts: pa.Array, size: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts have at most ``size`` bytes together, or one row."""
    _, rows = text_buffers(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(rows, rows[at] + size, side="right")) - 1)
        yield at, min(end, len(texts))
        at = end


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): the words of row i are ``hashes[bounds[i]:bounds[i + 1]]``."""
    data, rows = text_buffers(texts)
    found, starts_found = [], []
    at, end = int(rows[0]), int(rows[-1])
    while at < end:
        stop = _window_end(data, rows, at, end)
        raw = data[at:stop]
        solid = ~_IS_SPACE[raw]
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1]
        last[:-1] &= ~solid[1:]
        edges = rows[np.searchsorted(rows, at):np.searchsorted(rows, stop)] - at
        first[edges] = solid[edges]
        inner = edges[edges > 0] - 1
        last[inner] = solid[inner]
        begins, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[raw] * _powers_of(_BASE, len(raw))[:len(raw)], out=sums[1:])
        found.append(mix((sums[ends] - sums[begins]) * _powers_of(_BASE_INVERSE, len(raw))[begins]))
        starts_found.append(begins + at)
        at = stop
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(starts_found), rows)


def _window_end(data: np.ndarray, rows: np.ndarray, at: int, end: int) -> int:
    """Where a window of the bytes can stop without cutting a word."""
    size = _WINDOW
    while at + size < end:
        stop = at + size
        row = int(rows[np.searchsorted(rows, stop, side="right") - 1])
        if row > at:
            return row
        spaces = np.flatnonzero(_IS_SPACE[data[at:stop]])
        if len(spaces):
            return at + int(spaces[-1]) + 1
        size *= 2
    return end


def shingled(hashes: np.ndarray, bounds: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(values, bounds) of each row's runs of ``size`` words, in order.

    A row with fewer words has its whole sequence as its only run; a row without
    words has none.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(runs)]).astype(np.int64)
    if not out[-1]:
        return np.zeros(0, np.uint64), out
    where = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], runs)
    short = np.repeat(counts < size, runs)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    value = padded[where]
    for k in range(1, size):
        word = padded[where + k]
        if short.any():
            word[short & (np.repeat(counts, runs) <= k)] = 0
        value = value * _STEP + word
    return mix(value), out
