"""Remove byte strings that occurred before in the corpus, found with a sparse suffix array.

Every string of ``length`` bytes that also starts earlier (in a smaller document,
or earlier in the same one) is removed; overlaps count, and all strings are
judged on the texts as they came.

A suffix array of all positions would be many times the corpus, so positions that
cannot matter are left out first.  Each string of ``length`` bytes has an anchor:
the place of its smallest hashed gram.  Neighbouring strings share anchors, and
equal strings have equal anchors.  Anchors are sorted over the cluster:

* an anchor whose gram occurs once begins no repeated string;
* where the whole stretch around an anchor occurred before, all its strings repeat;
* of the other stretches, at the edges of repeated passages, strings at almost the same
  distance from their anchor have most bytes in common: where those occur once, none of
  the strings repeats;
* only the strings that are left go on as suffixes.

Those suffixes are range-partitioned by their leading bytes with sampled splitters,
each bucket sorts its own by multikey quicksort and compares neighbours, and the
first suffix of each bucket is compared with the last of the bucket before.

Null and empty texts lose nothing.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.scratch import free_shuffles_early
from ledgerflow.llm.text_bytes import chunks, mix, ragged, word_hashes
from ledgerflow.operators.lineage import pin

GRAM = 40

# Starts worked on at once; with 20 bits for a place, 44 bits of hash choose the anchor.
SLICE = 1 << 19
_PLACE = np.uint64((1 << 20) - 1)

# A span holds a stretch's first start, the anchor's distance from it, and, in its last bits, its number of strings.
SPAN = 1 << 32
PLACE = 1 << 16

# Strings are looked at together if their distances from their anchor differ by less.
NEAR = 8


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position, built by doubling."""
    h, step = data.astype(np.uint64) + np.uint64(1), np.array([0x9E3779B97F4A7C15], np.uint64)
    for size in (1, 2, 4, 8, 16):
        h = h[:-size] * step + h[size:]
        step = step * step
        if size == 4:
            eight = h
    return mix(h[:-8] * step + eight[32:])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of strings with one anchor: text index, first start, anchor, number of strings, gram and stretch hash."""
    found = []
    windows = length - GRAM + 1
    for begin in range(0, max(0, len(data) - length + 1), SLICE):
        piece = data[begin:begin + SLICE + length - 1]
        grams = gram_hashes(piece)
        least = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64)
        size = 1
        while size < windows:
            step = min(size, windows - size)
            least = np.minimum(least[:-step], least[step:])
            size += step
        at = (least & _PLACE).astype(np.int64)
        bounds = np.clip(offsets - begin, 0, len(at))
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        fits = np.arange(len(at)) + length <= (offsets[1:] - begin)[rows]
        starts = np.flatnonzero(fits)
        at, rows = at[starts], rows[starts]
        new = np.ones(len(starts), dtype=bool)
        new[1:] = (at[1:] != at[:-1]) | (rows[1:] != rows[:-1])
        first = np.flatnonzero(new)
        n = np.diff(first, append=len(starts))
        low = starts[first]
        stretch = word_hashes(piece, low, low + n + length - 1, fold=False)
        found.append((rows[first], low + begin, at[first] + begin, n, grams[at[first]].view(np.int64), stretch.view(np.int64)))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 6


def sort_suffixes(suffixes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Multikey quicksort: the rows of ``suffixes`` in ascending order, equal ones as in ``order``.

    Characters are eight bytes wide.  Rows are split by one character at a time,
    and only groups of rows that are still equal go on to the next.
    """
    width = -(-suffixes.shape[1] // 8)
    padded = np.zeros((len(suffixes), width * 8), np.uint8)
    padded[:, :suffixes.shape[1]] = suffixes
    keys = padded.view(">u8").astype(np.uint64)
    ranked = order.copy()
    group = np.zeros(len(ranked), np.int64)
    open_rows = np.arange(len(ranked))
    for depth in range(width):
        column = keys[ranked[open_rows], depth]
        sort = np.lexsort((column, group[open_rows]))
        ranked[open_rows] = ranked[open_rows][sort]
        column = column[sort]
        new = np.ones(len(open_rows), dtype=bool)
        new[1:] = (column[1:] != column[:-1]) | (group[open_rows][1:] != group[open_rows][:-1])
        group[open_rows] = open_rows[np.flatnonzero(new)][np.cumsum(new) - 1]
        alone = new & np.append(new[1:], True)
        open_rows = open_rows[~alone]
        if not len(open_rows):
            break
    return ranked


def _batch(names: list[str], *columns: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([column if isinstance(column, pa.Array) else pa.array(column) for column in columns],
                                      names=names)


def _stretches(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, span, edge``: stretches that occurred before as a whole, and those to look at string by string."""
    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for low, _, data, offsets in chunks(batch.column("text"), SLICE):
                rows, starts, at, n, grams, stretch = anchors(data, offsets, length)
                yield _batch(["gram", "stretch", "doc_id", "span"], grams, stretch, ids[low + rows],
                             (starts - offsets[rows]) * SPAN + (at - starts) * PLACE + n)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, forced = np.zeros((4, 0), np.int64), True  # the first row of the last stretch, and whether it is an edge
        for batch in batches:
            gram, stretch, ids, spans = table = np.concatenate(
                [held, np.stack([column.to_numpy() for column in batch.columns])], axis=1)
            if not len(gram):
                continue
            new = np.ones(len(gram), dtype=bool)
            new[1:] = (gram[1:] != gram[:-1]) | (stretch[1:] != stretch[:-1])
            first = np.flatnonzero(new)
            same = gram[first][1:] == gram[first][:-1]
            edge = np.append(forced, same) | np.append(same, False)
            held, forced = table[:, first[-1]:first[-1] + 1], bool(edge[-1])
            edges = first[:-1][edge[:-1]]
            rows = np.concatenate([np.flatnonzero(~new), edges])
            yield _batch(["doc_id", "span", "edge"], ids[rows], spans[rows], np.arange(len(rows)) >= len(rows) - len(edges))
        yield _batch(["doc_id", "span", "edge"], held[2], held[3], np.ones(held.shape[1], bool))

    keys = ["gram", "stretch", "doc_id", "span"]
    return (docs.mapInArrow(anchor, "gram long, stretch long, doc_id long, span long")
            .repartitionByRange(*keys).sortWithinPartitions(*keys)
            .mapInArrow(scan, "doc_id long, span long, edge boolean"))


def _spans(batch: pa.RecordBatch, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """The spans of the texts from ``low`` to ``high``, and the text of each."""
    spans = batch.column("spans").slice(low, high - low)
    rows = np.repeat(np.arange(high - low), [len(own) for own in spans])
    return rows, np.concatenate([np.zeros(0, np.int64), *(own.values.to_numpy() for own in spans)])


def _with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    return docs.join(spans.groupBy("doc_id").agg(F.collect_list("span").alias("spans")), "doc_id")


def _may_repeat(docs: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """``doc_id, span``: the parts of ``edges`` whose strings have bytes in common that occur elsewhere too."""
    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in chunks(batch.column("text"), SLICE):
                rows, flat = _spans(batch, low, high)
                most = flat % SPAN // PLACE
                anchor, least = flat // SPAN + most, most - flat % PLACE + 1
                parts = most // NEAR - least // NEAR + 1
                near = ragged(least // NEAR, parts) * NEAR
                rows, anchor, most, least = (np.repeat(column, parts) for column in (rows, anchor, most, least))
                # all strings at a distance from near to near + NEAR - 1 hold these bytes
                at = anchor - near + offsets[rows]
                order = np.argsort(at)
                hashes = np.empty(len(at), np.int64)
                hashes[order] = word_hashes(data, at[order], at[order] + length - NEAR + 1, fold=False).view(np.int64)
                most, least = np.minimum(most, near + NEAR - 1), np.maximum(least, near)
                yield _batch(["common", "doc_id", "span"], hashes, batch.column("doc_id").slice(low, high - low).to_numpy()[rows],
                             (anchor - most) * SPAN + most - least + 1)

    parts = pin(_with_spans(docs, edges).mapInArrow(common, "common long, doc_id long, span long"))
    often = parts.groupBy("common").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return parts.join(often, "common", "left_semi").select("doc_id", "span")


def _repeated_suffixes(docs: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """``doc_id, span`` of the single strings within ``edges`` that start earlier elsewhere."""
    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in chunks(batch.column("text"), SLICE):
                rows, flat = _spans(batch, low, high)
                rows = np.repeat(rows, flat % PLACE)
                starts = ragged(flat // SPAN, flat % PLACE)
                ids = batch.column("doc_id").slice(low, high - low).to_numpy()[rows]
                at = starts + offsets[rows]
                for i in range(0, len(at), 50_000):
                    some = data[at[i:i + 50_000, None] + np.arange(length)]
                    values = pa.Array.from_buffers(pa.binary(length), len(some), [None, pa.py_buffer(some.tobytes())])
                    yield _batch(["suffix", "doc_id", "start"], values.cast(pa.binary()), ids[i:i + 50_000],
                                 starts[i:i + 50_000])

    def bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "part", "first", "last"]
        columns = [(np.frombuffer(b"".join(batch.column("suffix").to_pylist()), np.uint8).reshape(-1, length),
                    batch.column("doc_id").to_numpy(), batch.column("start").to_numpy())
                   for batch in batches if batch.num_rows]
        if not columns:
            return
        texts, ids, starts = map(np.concatenate, zip(*columns))
        order = sort_suffixes(texts, np.lexsort((starts, ids)))
        same = (texts[order[1:]] == texts[order[:-1]]).all(axis=1)
        rows = order[1:][same]
        nothing = pa.nulls(len(rows), pa.binary())
        part = TaskContext.get().partitionId()
        yield _batch(names, ids[rows], starts[rows], np.full(len(rows), part), nothing, nothing)
        # The bucket's first row is decided by the bucket before.
        yield _batch(names, ids[order[:1]], starts[order[:1]], [part], [texts[order[0]].tobytes()], [texts[order[-1]].tobytes()])

    found = pin(_with_spans(docs, _may_repeat(docs, edges, length)).mapInArrow(suffixes, "suffix binary, doc_id long, start long")
                .repartitionByRange("suffix", "doc_id", "start")
                .mapInArrow(bucket, "doc_id long, start long, part long, first binary, last binary"))
    # One row for each bucket.
    borders = (found.where("first is not null")
               .withColumn("before", F.lag("last").over(Window.orderBy("part"))).where("first = before"))
    return (found.where("first is null").select("doc_id", "start").union(borders.select("doc_id", "start"))
            .select("doc_id", (F.col("start") * SPAN + 1).alias("span")))


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs`` (``doc_id, text``, ids unique).

    ``kept`` holds the remaining bytes, ``n_spans`` counts the stretches removed.
    """
    free_shuffles_early(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    stretches = pin(_stretches(docs, length))
    single = _repeated_suffixes(docs, stretches.where("edge").select("doc_id", "span"), length)
    spans = (stretches.where("not edge").select("doc_id", "span").union(single)
             .groupBy("doc_id").agg(F.collect_list("span").alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in chunks(batch.column("text"), 1 << 21):
                removed, ranges, kept = [], [], []
                for i, own in enumerate(batch.column("spans").slice(low, high - low)):
                    text = data[offsets[i]:offsets[i + 1]]
                    change = np.zeros(len(text) + 1, np.int32)
                    if own.is_valid:
                        flat = own.values.to_numpy()
                        np.add.at(change, flat // SPAN, 1)
                        np.add.at(change, flat // SPAN + flat % PLACE + length - 1, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    removed.append(int(gone.sum()))
                    ranges.append(int((gone[1:] & ~gone[:-1]).sum()) + int(gone[:1].sum()))
                    kept.append(text[~gone].tobytes())
                yield _batch(["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                             batch.column("doc_id").slice(low, high - low), np.diff(offsets),
                             pa.array(removed, pa.int64()), pa.array(ranges, pa.int64()), pa.array(kept, pa.binary()))

    return docs.join(spans, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
