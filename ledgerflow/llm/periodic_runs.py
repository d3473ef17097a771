"""Find stretches of words that repeat with a fixed period, and collapse them.

A run is a stretch of consecutive words in which words one period apart are
equal, that cannot be extended on either side, and that is at least four periods
and six words long.

Words are caught as they are appended: each completed block of 2^k words gets a
catcher, which waits for the block to come back after 2^k to 2^(k+1) - 1 words
and once more after twice that distance.  Every run holds such a block for the
size that fits its period, in its first words.  A catch gives a period; words one
period apart are then compared to the left, and onwards over the appended words,
until they differ.  Squares that touch with the same period are thus one run.
Catchers of one size work on all appended words at once, and several texts are
appended one after another with a mark between them that equals nothing.  Blocks
inside a run of a smaller period are skipped, as they would find it again.  The
work is n log n for n words.

Null, empty and blank texts have no words and no runs.  Repeated documents keep a
row each; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.llm.text_bytes import chunks, mix, ragged, word_bounds, word_hashes

PERIODS = 4
SHORTEST = 6


def _equal_length(words: np.ndarray, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """For how many words the sequences from ``a`` and from ``b`` agree, onwards (``step`` 1) or backwards (-1)."""
    length = np.zeros(len(a), np.int64)
    open_rows, size = np.arange(len(a)), 8
    while len(open_rows):
        x, y = a[open_rows] + step * length[open_rows], b[open_rows] + step * length[open_rows]
        room = np.clip(np.minimum(x, y) + 1 if step < 0 else len(words) - np.maximum(x, y), 0, size)
        at = ragged(np.zeros(len(room), np.int64), room)
        differ = words[np.repeat(x, room) + step * at] != words[np.repeat(y, room) + step * at]
        stops = np.flatnonzero(differ)
        starts = np.cumsum(room) - room
        first = np.append(stops, len(differ))[np.searchsorted(stops, starts)]
        equal = np.minimum(first - starts, room)
        length[open_rows] += equal
        open_rows = open_rows[equal == size]
        size = min(size * 2, max(8, (1 << 18) // max(len(open_rows), 1)))
    return length


def find_runs(words: np.ndarray, longest: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs in a sequence of 64-bit words, by start, then period.

    ``longest`` bounds the length of a run, if it is known.
    """
    n = len(words)
    longest = n if longest is None else longest
    found = np.zeros((3, 0), np.int64)
    blocks, size, factor = words.copy(), 1, np.uint64(0x9E3779B97F4A7C15)
    while size * PERIODS <= longest:
        # Catchers stand at every multiple of the size; column r waits for a period of size + r.
        catchers = (len(blocks) - size) // size
        if catchers < 1:
            break
        seen = blocks[:catchers * size:size, None] == blocks[size:size + catchers * size].reshape(catchers, size)
        seen[1:] &= ~seen[:-1]  # the catcher before has the same run
        row, r = np.nonzero(seen)
        at, period = row * size, r + size
        again = at + 2 * period
        fits = again < len(blocks)
        fits[fits] = blocks[again[fits]] == blocks[at[fits]]
        at, period = at[fits], period[fits]
        if len(at) and found.shape[1]:
            reach = np.zeros(n + 1, np.int64)
            np.maximum.at(reach, found[0], found[0] + found[1])
            inside = np.maximum.accumulate(reach)[at] >= at + size + period
            at, period = at[~inside], period[~inside]
        if len(at):
            left = _equal_length(words, at - 1, at - 1 + period, -1)
            right = _equal_length(words, at + size, at + size + period, 1)
            runs = np.stack([at - left, left + size + right + period, period])
            found = np.concatenate([found, runs[:, runs[1] >= np.maximum(PERIODS * period, SHORTEST)]], axis=1)
        blocks = mix(blocks[:-size] * factor + blocks[size:])
        size *= 2
    order = np.lexsort(found[::-1])
    start, length, period = found = found[:, order]
    # The same stretch under a multiple of its period comes after it.
    new = np.ones(len(start), dtype=bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = found[:, new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in any of the given ranges."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs`` (``doc_id, text``).

    ``runs`` lists ``start, length, period`` in words, by start, then period.
    ``collapsed`` holds the words that stay when each run keeps its first period
    only, with one blank between them.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in chunks(batch.column("text"), 1 << 21):
                begins, ends = word_bounds(data, offsets)
                first = np.searchsorted(begins, offsets)
                rows = np.arange(high - low)
                # One mark after each text: the words of text i begin at first[i] + i.
                hashes = np.insert(word_hashes(data, begins, ends, fold=False), first[1:], mix(rows.astype(np.uint64) + np.uint64(1)))
                start, length, period = find_runs(hashes, int(np.diff(first).max()))
                marks = first[1:] + rows
                gone = np.delete(covered(len(hashes), start + period, start + length), marks)
                text = np.searchsorted(marks, start)
                per_text = np.searchsorted(text, np.arange(high - low + 1)).astype(np.int32)
                runs = pa.StructArray.from_arrays([pa.array(start - first[text] - text), pa.array(length), pa.array(period)],
                                                  names=["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low), pa.array(np.diff(first)),
                     pa.ListArray.from_arrays(pa.array(per_text), runs), _join(data, begins, ends, first, ~gone)],
                    names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        collapse, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def _join(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text with one blank between them; text i holds words first[i] to first[i + 1]."""
    chosen = np.flatnonzero(kept)
    sizes = ends[chosen] - begins[chosen] + 1
    places = np.searchsorted(chosen, first)
    leading = np.zeros(len(chosen), dtype=bool)
    leading[places[:-1][np.diff(places) > 0]] = True
    # Each word brings the byte before it, which becomes the blank; a text's first word brings none.
    at = ragged(begins[chosen] - 1 + leading, sizes - leading)
    out = data[at] if len(at) else np.zeros(0, np.uint8)
    reached = np.cumsum(sizes - leading)
    out[(reached - (sizes - leading))[~leading]] = 0x20
    bounds = np.concatenate([[0], reached])[places]
    return pa.Array.from_buffers(pa.large_string(), len(first) - 1,
                                 [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out)]).cast(pa.string())
