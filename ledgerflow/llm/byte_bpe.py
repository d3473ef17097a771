"""Encode texts as byte-level BPE token ids, with each token's place in the text, and decode them again.

A rank file lists the tokens, as bytes, in the order in which they merge.  The
tokenizers library works on characters, so each byte gets a printable character
of its own.  A pair of neighbours merges whenever together they are a listed
token, so every way to halve a token is a merge of that token's rank.

Texts are cut where the split pattern cuts them anyway: before a single blank
between two words, and between a letter and punctuation.  The library encodes
each distinct piece once.  A character may be split between tokens: such tokens
share that character's place, and decoding joins the bytes before it reads
characters.

Null and empty texts have no tokens, and byte sequences that are not UTF-8 count
as U+FFFD.  Repeated documents keep a row each; an empty table gives no rows.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from ledgerflow.llm.text_bytes import chunks, ragged, word_hashes

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[[ord(c) for c in ".,;:?!"]] = True
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[0x21:0x7F] = True
# First bytes of characters none of which is white space.
_IN_WORD = _VISIBLE.copy()
_IN_WORD[[*range(0xC3, 0xE0), *range(0xE4, 0xF5)]] = True


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """The id of each token, from lines of a token in base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


class TokenBytes:
    """The bytes of each token, one token after another."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(token) for token in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all lists of ids one after another, and where each list's bytes begin (one more than lists)."""
        sizes = self.sizes[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
        return self.data[ragged(self.starts[ids], sizes)], ends


class ByteEncoder:
    """Encodes many texts at once; ``limit`` bounds the pieces remembered."""

    def __init__(self, rank_file: bytes, limit: int = 500_000):
        ranks = read_ranks(rank_file)
        shown = byte_characters()

        def name(token: bytes) -> str:
            return "".join([shown[byte] for byte in token])

        merges = [(name(token[:cut]), name(token[cut:])) for token in sorted(ranks, key=ranks.get)
                  for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks]
        self.tokenizer = Tokenizer(models.BPE(vocab={name(token): rank for token, rank in ranks.items()}, merges=merges))
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        self.token_sizes = TokenBytes(ranks).sizes
        self.limit = limit
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.int32)

    def _encode_pieces(self, pieces: list[bytes], joined: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for each piece; ``joined`` pieces may follow each other in one text, many to a call."""
        if not joined:
            coded = [own.ids for own in self.tokenizer.encode_batch_fast([piece.decode() for piece in pieces],
                                                                         add_special_tokens=False)]
            return np.array([i for own in coded for i in own], np.int32), np.array([len(own) for own in coded], np.int64)
        coded = self.tokenizer.encode_batch_fast([b"".join(pieces[i:i + 2000]).decode()
                                                  for i in range(0, len(pieces), 2000)], add_special_tokens=False)
        flat = np.array([i for own in coded for i in own.ids], np.int32)
        reached = np.cumsum(self.token_sizes[flat])
        wanted = np.cumsum([len(piece) for piece in pieces])
        return flat, np.diff(np.searchsorted(reached, wanted) + 1, prepend=0)

    def _learn(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        # A piece with one blank in front begins a match of its own after anything but white space.
        joins = np.array([piece[0] == 0x20 and len(piece) > 1 and _IN_WORD[piece[1]] and _VISIBLE[piece[-1]]
                          or len(piece) > 2 and piece[0] == 0x20 and _IN_WORD[piece[1]]
                          and piece[-1] >= 0x80 and 0xC3 <= piece[-2] < 0xE0 for piece in pieces], dtype=bool)
        order = np.argsort(joins, kind="stable")
        ids, sizes = self._encode_pieces([pieces[i] for i in np.flatnonzero(~joins)], False)
        more, more_sizes = self._encode_pieces([pieces[i] for i in np.flatnonzero(joins)], True)
        sizes = np.concatenate([sizes, more_sizes])
        starts = len(self.flat) + np.cumsum(sizes) - sizes
        keys = np.concatenate([self.keys, keys[order]])
        by_key = np.argsort(keys)
        self.keys = keys[by_key]
        self.starts = np.concatenate([self.starts, starts])[by_key]
        self.sizes = np.concatenate([self.sizes, sizes])[by_key]
        self.flat = np.concatenate([self.flat, ids, more])

    def _known(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        return self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), dtype=bool)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the number of ids of each."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        cut = np.zeros(len(data), dtype=bool)
        cut[1:] = _LETTER[data[:-1]] & _STOP[data[1:]]
        before = _VISIBLE[data[1:-1]].copy()
        before[1:] |= (data[2:-1] >= 0x80) & (data[1:-2] >= 0xC3) & (data[1:-2] < 0xE0)
        cut[2:] |= (data[2:] == 0x20) & before & np.append(_IN_WORD[data[3:]], False)
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        keys, first, which = np.unique(word_hashes(data, starts, ends, fold=False), return_index=True, return_inverse=True)
        new = ~self._known(keys)
        if new.any():
            if len(self.keys) > self.limit:
                self._clear()
                new[:] = True
            some, raw = first[new], data.tobytes()
            self._learn(keys[new], [raw[s:e] for s, e in zip(starts[some].tolist(), ends[some].tolist())])
        at = np.searchsorted(self.keys, keys)
        sizes = self.sizes[at][which]
        ids = self.flat[ragged(self.starts[at][which], sizes)]
        sums = np.concatenate([[0], np.cumsum(sizes)])
        return ids, np.diff(sums[np.searchsorted(starts, offsets)])

    def places(self, data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The number, within its text, of the character in which each token starts."""
        sizes = self.token_sizes[ids]
        characters = np.cumsum(data & 0xC0 != 0x80) - 1
        at = characters[np.cumsum(sizes) - sizes]
        first = np.concatenate([characters, [0]])[offsets[:-1]]
        return (at - np.repeat(first, counts)).astype(np.int32)


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes) -> ByteEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; more threads would each hold memory
    return ByteEncoder(rank_file)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values))


def encode_texts(docs: DataFrame, rank_file: str, places: bool = True) -> DataFrame:
    """``doc_id, ids, places`` for every row of ``docs`` (``doc_id, text``).

    ``places`` holds, for each token, the number of the character in which it
    starts; without it only ``doc_id, ids`` are returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for low, high, data, offsets in chunks(batch.column("text")):
                ids, counts = encoder.encode(data, offsets)
                columns = {"doc_id": batch.column("doc_id").slice(low, high - low), "ids": _lists(ids, counts)}
                if places:
                    columns["places"] = _lists(encoder.places(data, offsets, ids, counts), counts)
                yield pa.RecordBatch.from_pydict(columns)

    return (docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
            .mapInArrow(encode, "doc_id long, ids array<int>" + ", places array<int>" * places))


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``encoded`` (``doc_id, ids``); ``decoded`` holds the text's bytes.

    Part of a document's ids may begin or end within a character; its bytes are kept as they are.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = TokenBytes(read_ranks(shared.value))
        for batch in batches:
            ends = np.cumsum(batch.column("ids").value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            low = 0
            while low < batch.num_rows:  # some 200,000 ids at a time
                before = ends[low - 1] if low else 0
                high = max(low + 1, int(np.searchsorted(ends, before + 200_000, "right")))
                some = batch.slice(low, high - low)
                ids = some.column("ids")
                data, bounds = table.decode(ids.flatten().to_numpy(), np.diff(ends[low:high], prepend=before))
                decoded = pa.Array.from_buffers(pa.large_binary(), len(ids),
                                                [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), ids, decoded.cast(pa.binary())],
                                                 names=["doc_id", "ids", "decoded"])
                low = high

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")
