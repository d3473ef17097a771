"""Vectorised views of a text column: its UTF-8 bytes, its words and their 64-bit hashes.

Words are runs of bytes other than blank and tab to carriage return, with A-Z
lower-cased.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SYMBOLS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _SYMBOLS[LOWER]
_POWERS: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and the offsets where each begins (one more than rows)."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows ``first, end`` holding about ``size`` bytes (a longer text comes alone), with bytes and offsets."""
    data, offsets = column_bytes(column)
    first, rows = 0, len(column)
    while first < rows:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        end = min(end, rows)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        size = max(n, 1 << 20) + 1
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                splits: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends; a word never crosses a text's end.

    ``splits`` marks bytes inside words where another word begins.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    solid = ~SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = solid[cuts]
    ends[cuts - 1] = solid[cuts - 1]
    if splits is not None:
        begins |= splits
        ends[:-1] |= splits[1:]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True,
                window: int = 1 << 20) -> np.ndarray:
    """A 64-bit hash of every word, the same for either case of A-Z if ``fold``.

    The text is worked off in windows of about ``window`` bytes.
    """
    symbols = _FOLDED if fold else _SYMBOLS
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + window, "right")))
        low, high = int(starts[i]), int(ends[j - 1])
        up, down = _powers(high - low)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(symbols[data[low:high]] * up[:high - low], out=sums[1:])
        s = starts[i:j] - low
        out[i:j] = (sums[ends[i:j] - low] - sums[s]) * down[s]
        i = j
    return mix(out)


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all runs of ``sizes`` that begin at ``starts``, one run after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word, and where each text's words begin (one more than texts)."""
    starts, ends = word_bounds(data, offsets)
    return word_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, offsets)
