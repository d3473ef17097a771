"""Write documents as compressed blocks of token ids, and read them back.

The ids of each document, with an end id, are cut into blocks of 128.  A block
stores its minimum, then every id minus that minimum in as many bits as a given
percentile of the differences needs; the few larger differences keep their low
bits there and their high bits in an exception list.  A document's payload is::

    uint32 ids, uint32 blocks, uint32 start of each block,
    blocks: uint32 minimum, uint8 bits, uint8 exceptions, packed low bits (16 bytes a bit),
            uint8 exception positions, uint32 exception high bits

all little-endian.  The index of starts lets a reader decode one block alone.
The payloads lie in Parquet files in ascending document order, which Spark
commits as a whole, so a lost executor leaves no half-written file.

Null and empty texts hold the end id only.  Repeated documents are written as
often as they occur; an empty table gives no rows.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.text_bytes import LOWER, chunks, ragged, word_bounds, word_hashes

BLOCK = 128

_HEAD = np.dtype([("minimum", "<u4"), ("bits", "u1"), ("exceptions", "u1")])
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_AFTER = np.zeros(256, dtype=bool)
_AFTER[[ord(c) for c in ".,;:?!*#$%&"]] = True


class WordEncoder:
    """Token ids of whole texts for a lower-casing tokenizer that keeps letters, and white space, apart.

    Texts are cut where that tokenizer cuts them anyway: at white space and
    between a letter and punctuation.  The library encodes each distinct piece
    once; ``limit`` bounds the pieces remembered.
    """

    def __init__(self, definition: str, limit: int = 500_000):
        self.tokenizer, self.limit = Tokenizer.from_str(definition), limit
        vocabulary = self.tokenizer.get_vocab()
        self.final = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.final[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def _call(self, texts: list[str]) -> list[list[int]]:
        return [coded.ids for coded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for each piece; pieces of letters go many to a call, as each ends with one final id."""
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for some in (pieces[i:i + 1000] for i in range(0, len(pieces), 1000)):
            joined = np.array(self._call([" ".join(some)])[0], dtype=np.uint32)
            ends = np.flatnonzero(self.final[joined]) + 1
            if len(ends) != len(some) or not all(map(str.isalpha, some)):
                each = self._call(some)
                joined = np.array([i for own in each for i in own], dtype=np.uint32)
                ends = np.cumsum([len(own) for own in each])
            ids.append(joined)
            sizes.append(np.diff(ends, prepend=0))
        return np.concatenate(ids), np.concatenate(sizes)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        by_kind = sorted(range(len(pieces)), key=lambda i: pieces[i].isalpha())
        ids, sizes = self._encode_pieces([pieces[i] for i in by_kind])
        keys, starts = np.concatenate([self.keys, keys[by_kind]]), len(self.flat) + np.cumsum(sizes) - sizes
        order = np.argsort(keys)
        self.keys = keys[order]
        self.starts, self.sizes = (np.concatenate(x)[order] for x in ((self.starts, starts), (self.sizes, sizes)))
        self.flat = np.concatenate([self.flat, ids])

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        return at, known

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, each with ``end_id``, and the number of ids of each."""
        if not np.isin(data, (0xCC, 0xCD)).any():  # combining marks may compose with one case of a letter only
            data = LOWER[data]
        splits = np.zeros(len(data), dtype=bool)
        splits[1:] = _LETTER[data[:-1]] & _AFTER[data[1:]]
        splits[offsets[:-1][offsets[:-1] < len(data)]] = False
        starts, ends = word_bounds(data, offsets, splits)
        keys, first, which = np.unique(word_hashes(data, starts, ends, fold=False), return_index=True, return_inverse=True)
        _, known = self._find(keys)
        if not known.all():
            if len(self.keys) > self.limit:
                self._clear()
                known[:] = False
            new = first[~known]
            raw = data.tobytes()
            self._learn(keys[~known], [raw[s:e].decode("utf-8", "replace")
                                       for s, e in zip(starts[new].tolist(), ends[new].tolist())])
        at, _ = self._find(keys)
        sizes = self.sizes[at][which]
        ids = self.flat[ragged(self.starts[at][which], sizes)]
        before = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, offsets)]
        return np.insert(ids, before[1:], end_id), np.diff(before) + 1


def pack(ids: np.ndarray, counts: np.ndarray, percentile: float = 95.0) -> list[bytes]:
    """The payload of each document, for the ids of documents one after another."""
    blocks = -(-counts // BLOCK)
    first = np.cumsum(blocks) - blocks
    starts = np.cumsum(counts) - counts
    total = int(blocks.sum())
    at = np.repeat(first * BLOCK - starts, counts) + np.arange(len(ids))
    last = np.repeat(starts + counts - 1, blocks)
    table = ids[np.repeat(last, BLOCK)].astype(np.uint32)  # a short block repeats its last id
    table[at] = ids
    table = table.reshape(total, BLOCK)
    minimum = table.min(axis=1)
    rest = table - minimum[:, None]
    rank = min(BLOCK - 1, int(BLOCK * percentile / 100))
    limit = np.partition(rest, rank, axis=1)[:, rank]
    bits = np.ceil(np.log2(limit.astype(np.float64) + 1)).astype(np.uint8)
    bodies: list[bytes] = [b""] * total
    for width in np.unique(bits):
        rows = np.flatnonzero(bits == width)
        some = rest[rows]
        packed = np.empty((len(rows), width, BLOCK // 8), dtype=np.uint8)
        for bit in range(width):
            packed[:, bit] = np.packbits((some >> np.uint32(bit) & np.uint32(1)).astype(np.uint8), axis=1, bitorder="little")
        high = some >> np.uint32(width) if width < 32 else np.zeros_like(some)
        over = np.count_nonzero(high, axis=1)
        head = np.empty(len(rows), dtype=_HEAD)
        head["minimum"], head["bits"], head["exceptions"] = minimum[rows], width, over
        which, where = np.nonzero(high)
        values, where = high[which, where].astype("<u4").tobytes(), where.astype(np.uint8).tobytes()
        heads, packed = head.tobytes(), packed.tobytes()
        ends, size, step = np.cumsum(over).tolist(), _HEAD.itemsize, int(width) * BLOCK // 8
        for i, (row, end, n) in enumerate(zip(rows.tolist(), ends, over.tolist())):
            bodies[row] = b"".join((heads[i * size:(i + 1) * size], packed[i * step:(i + 1) * step],
                                    where[end - n:end], values[4 * (end - n):4 * end]))
    out = []
    for i, n, count in zip(first.tolist(), blocks.tolist(), counts.tolist()):
        own = bodies[i:i + n]
        begins = np.cumsum([8 + 4 * n, *map(len, own[:-1])])
        out.append(b"".join((np.array([count, n, *begins], dtype="<u4").tobytes(), *own)))
    return out


def _words(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Unsigned 32-bit integers at any byte positions."""
    return data[at[:, None] + np.arange(4)].view("<u4")[:, 0]


def unpack(data: np.ndarray, payloads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all documents one after another, and their number, for payloads that begin at ``payloads``."""
    counts, blocks = _words(data, payloads).astype(np.int64), _words(data, payloads + 4).astype(np.int64)
    at = np.repeat(payloads, blocks) + _words(data, 8 + ragged(np.zeros_like(blocks), blocks) * 4
                                              + np.repeat(payloads, blocks))
    table = _unpack_blocks(data, at)
    first = np.cumsum(blocks) - blocks
    return table.reshape(-1)[ragged(first * BLOCK, counts)], counts


def unpack_block(payload: bytes, block: int) -> np.ndarray:
    """The ids of one block of a document, found through the payload's index."""
    data = np.frombuffer(payload, dtype=np.uint8)
    count, at = _words(data, np.array([0, 8 + 4 * block])).tolist()
    return _unpack_blocks(data, np.array([at]))[0, :count - BLOCK * block]


def _unpack_blocks(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    table = np.repeat(_words(data, at)[:, None], BLOCK, axis=1)
    bits, over = data[at + 4].astype(np.int64), data[at + 5].astype(np.int64)
    body = at + _HEAD.itemsize
    for width in np.unique(bits[bits > 0]):
        rows = np.flatnonzero(bits == width)
        planes = np.unpackbits(data[body[rows][:, None] + np.arange(width * BLOCK // 8)], axis=1, bitorder="little")
        low = np.zeros((len(rows), BLOCK), dtype=np.uint32)
        for bit in range(width):
            low |= planes[:, bit * BLOCK:(bit + 1) * BLOCK].astype(np.uint32) << np.uint32(bit)
        table[rows] += low
    row, tail = np.repeat(np.arange(len(at)), over), body + bits * BLOCK // 8
    where = data[ragged(tail, over)]
    high = _words(data, np.repeat(tail + over, over) + 4 * ragged(np.zeros_like(over), over))
    table[row, where] += high << bits[row].astype(np.uint32)
    return table


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """One encoder for each Python worker, kept between tasks with the words it knows."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; more threads would each hold memory
    return WordEncoder(definition)


def write_token_blocks(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 2,
                       percentile: float = 95.0) -> None:
    """Write the ids of ``docs`` (``doc_id, text``) to the new folder ``path``, in ascending ``doc_id`` order.

    ``tokenizer_file`` is read here and sent to the executors.  The text is
    sorted once; the ids are never shuffled.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for low, high, data, offsets in chunks(batch.column("text"), 1 << 20):
                ids, counts = encoder.encode(data, offsets, end_id)
                local = before + np.cumsum(counts) - counts
                before += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low), pa.array(np.full(high - low, part)),
                     pa.array(local), pa.array(counts), pa.array(pack(ids, counts, percentile), pa.binary())],
                    names=["doc_id", "part", "local_start", "n_tokens", "payload"])

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "doc_id long, part long, local_start long, n_tokens long, payload binary")
     .write.parquet(path))


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, payload`` of a written folder; ``start`` counts the ids of all documents before.

    The offsets of the parts come from a table with one row for each part written.
    """
    blocks = spark.read.parquet(path)
    offsets = (blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
               .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base")))
    return (blocks.join(offsets, "part")
            .select("doc_id", (F.col("base") + F.col("local_start")).alias("start"), "n_tokens", "payload"))


def token_checksums(blocks: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` from decoded payloads."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in chunks(batch.column("payload"), 1 << 22):
                ids, counts = unpack(data, offsets[:-1])
                ends = np.cumsum(counts).tolist()
                sums = [zlib.crc32(ids[end - n:end].astype("<u4").data) for end, n in zip(ends, counts.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low), batch.column("start").slice(low, high - low),
                     pa.array(counts), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
