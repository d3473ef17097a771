"""Find passages of benchmark items in documents, also with a few edits.

An item counts as present where the document holds its whole text within an edit
budget, a fraction of the item's length.  Letter case is ignored and a run of
white space counts as one blank.  By the q-gram lemma, a region within ``k``
edits of an item of ``m`` characters still shares ``m - q + 1 - k * q`` of its
q-grams, all within ``k`` diagonals.  Shared q-grams are therefore counted in
diagonal bands that overlap by half, regions below that number are dropped, and
the rest is verified by banded alignment.

Items so short that the lemma demands nothing are looked for without edits.
Null and empty texts contain nothing, and null or blank items match nothing.
Items of equal text are each reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text_bytes import mix, ragged

Q = 10
FILTER_BITS = 22

# Bytes of benchmark text searched for in one pass over the documents; more text takes more passes.
PASS_BYTES = 16 << 20

# Bytes of a text worked on at once.
WINDOW = 1 << 21

# Pairs of equal q-grams counted at once, and a number above that of the bands of a window.
PAIRS = 1 << 20
BANDS = 1 << 32

_STEP = np.uint64(0x100000001B3)


def normalise(text: str | None) -> bytes:
    """Lower-cased UTF-8 with single blanks."""
    return " ".join((text or "").lower().split()).encode("utf-8", "replace")


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` bytes from each position, built by doubling: 2, 4, 8, then 10 bytes."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    one = data.astype(np.uint64)
    two = one[:-1] * _STEP + one[1:]
    four = two[:-2] * _STEP ** np.uint64(2) + two[2:]
    eight = four[:-4] * _STEP ** np.uint64(4) + four[4:]
    return mix(eight[:-2] * _STEP ** np.uint64(2) + two[8:])


@dataclass
class Items:
    """Benchmark items with an index of their q-grams."""

    ids: list[int]
    texts: list[bytes]
    edits: np.ndarray
    shared: np.ndarray
    grams: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    filter: np.ndarray
    short: list[int]


def index_items(rows: list[tuple[int, str | None]], edit_share: float) -> Items:
    """Index the items ``(item_id, text)`` for an edit budget of ``edit_share`` of their length."""
    kept = [(i, normalised) for i, text in rows if (normalised := normalise(text))]
    texts = [text for _, text in kept]
    lengths = np.array([len(text) for text in texts], dtype=np.int64)
    edits = (lengths * edit_share).astype(np.int64)
    shared = lengths - Q + 1 - edits * Q
    edits[shared < 1] = 0
    shared = np.maximum(lengths - Q + 1 - edits * Q, 1)
    grams = [gram_hashes(np.frombuffer(text, np.uint8)) for text in texts]
    owners = np.repeat(np.arange(len(texts)), [len(own) for own in grams])
    places = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(own)) for own in grams)])
    every = np.concatenate([np.zeros(0, np.uint64), *grams])
    order = np.argsort(every, kind="stable")
    table = np.zeros(1 << FILTER_BITS, dtype=bool)
    table[every >> np.uint64(64 - FILTER_BITS)] = True
    return Items([i for i, _ in kept], texts, edits, shared, every[order], owners[order], places[order], table,
                 [i for i, text in enumerate(texts) if len(text) < Q])


def banded_distance(item: bytes, region: bytes, edits: int) -> tuple[int, int]:
    """Fewest edits between ``item`` and any part of ``region``, and where that part ends; more than ``edits``: edits + 1.

    Rows run over the item.  A row holds the diagonals on which a part of the
    region can lie within the edits; they depend on how much longer the region is.
    """
    at = region.find(item)
    if at >= 0:
        return 0, at + len(item)
    width = len(region) - len(item) + 2 * edits + 1
    if width <= 0:
        return edits + 1, 0
    outside = np.full(edits + 1, 256, np.int16)
    target = np.concatenate([outside, np.frombuffer(region, np.uint8), outside, np.full(len(item), 256, np.int16)])[1:]
    steps, far = np.arange(width), len(item) + len(region)
    row = np.where((steps >= edits) & (steps <= edits + len(region)), 0, far)
    for i, byte in enumerate(item):
        new = row + (target[i:i + width] != byte)
        new[:-1] = np.minimum(new[:-1], row[1:] + 1)
        row = np.minimum.accumulate(new - steps) + steps
        if row.min() > edits:
            return edits + 1, 0
    best = int(row.argmin())
    return int(row[best]), len(item) + best - edits


def find_in_text(text: str | None, items: Items) -> list[tuple[int, int, int, int]]:
    """``item_id, start, end, edits`` of each item in a text, by bytes of the normalised text; the best place of each.

    Long texts are searched in windows that overlap by more than the longest item.
    """
    raw = normalise(text)
    overlap = 2 * max(map(len, items.texts), default=0)
    found: dict[int, tuple[int, int, int]] = {}
    for begin in range(0, len(raw), WINDOW):
        for item, (start, end, edits) in _find(raw[begin:begin + WINDOW + overlap], items).items():
            if item not in found or edits < found[item][2]:
                found[item] = (begin + start, begin + end, edits)
    return [(items.ids[item], *where) for item, where in sorted(found.items())]


def _shared_bands(hits: np.ndarray, low: np.ndarray, n: np.ndarray, items: Items) -> dict[int, list[int]]:
    """For each item, the diagonal bands in which it shares enough q-grams with a text.

    The text's gram at ``hits[i]`` is that of the ``n[i]`` index entries from
    ``low[i]``.  The pairs are counted in pieces, so that repetitive texts take no
    more memory than others.
    """
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    pieces = np.cumsum(n) // PAIRS
    cuts = np.flatnonzero(np.diff(pieces, prepend=-1, append=-1)) if len(n) else []
    for a, b in zip(cuts, cuts[1:]):
        which = ragged(low[a:b], n[a:b])
        owner = items.owners[which]
        diagonal = np.repeat(hits[a:b], n[a:b]) - items.places[which]
        # Bands twice as wide as the budget, each starting in the middle of the one before.
        band = np.floor_divide(diagonal, 2 * items.edits[owner] + 1)
        pairs = owner * BANDS + band + BANDS // 2
        some, times = np.unique(np.concatenate([pairs, pairs - 1]), return_counts=True)
        keys, where = np.unique(np.concatenate([keys, some]), return_inverse=True)
        counts = np.bincount(where, np.concatenate([counts, times])).astype(np.int64)
    enough = keys[counts >= items.shared[keys // BANDS]]
    found: dict[int, list[int]] = {}
    for key in enough.tolist():
        found.setdefault(key // BANDS, []).append(key % BANDS - BANDS // 2)
    return found


def _find(raw: bytes, items: Items) -> dict[int, tuple[int, int, int]]:
    data = np.frombuffer(raw, np.uint8)
    found: dict[int, tuple[int, int, int]] = {}
    hashes = gram_hashes(data)
    hits = np.flatnonzero(items.filter[hashes >> np.uint64(64 - FILTER_BITS)])
    low = np.searchsorted(items.grams, hashes[hits], "left")
    n = np.searchsorted(items.grams, hashes[hits], "right") - low
    for item, bands in _shared_bands(hits, low, n, items).items():
        for band in bands:
            if item in found and not found[item][2]:
                break
            k, size = int(items.edits[item]), len(items.texts[item])
            start = max(0, band * (2 * k + 1) - k)
            region = raw[start:(band + 2) * (2 * k + 1) + size + k]
            edits, end = banded_distance(items.texts[item], region, k)
            if edits <= k and (item not in found or edits < found[item][2]):
                found[item] = (max(0, start + end - size), start + end, edits)
    for item in items.short:
        if (at := raw.find(items.texts[item])) >= 0:
            found[item] = (at, at + len(items.texts[item]), 0)
    return found


def _passes(benchmark: DataFrame, edit_share: float) -> Iterator[Items]:
    """The indexed items in groups of bounded size, one group for each pass over the documents."""
    rows = benchmark.select("item_id", "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    for i in range(passes):
        yield index_items([tuple(row) for row in rows.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i)
                           .collect()], edit_share)


def find_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.05) -> DataFrame:
    """``doc_id, item_id, start, end, edits``: every benchmark item found in a document, at its best place.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``.
    """
    schema = "doc_id long, item_id long, start long, end long, edits int"
    result = docs.sparkSession.createDataFrame([], schema)
    for items in _passes(benchmark, edit_share):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc_id.as_py(), *match) for doc_id, text in zip(batch.column("doc_id"), batch.column("text"))
                        for match in find_in_text(text.as_py(), shared.value)]
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in
                     zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32()))],
                    names=["doc_id", "item_id", "start", "end", "edits"])

        result = result.unionByName(docs.select("doc_id", "text").mapInArrow(find, schema))
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.05) -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark item, with all their columns and without a shuffle."""
    for items in _passes(benchmark, edit_share):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not find_in_text(text.as_py(), shared.value)
                                             for text in batch.column("text")], pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
