"""Count the tokens of texts under a unigram vocabulary, without building the tokens.

A unigram tokenizer splits each word into the vocabulary pieces with the highest
total score.  An Aho-Corasick automaton lists all pieces that occur in a word;
dynamic programming over the word's characters keeps, for each end, the best
score and its number of pieces.  Of equal scores the longer last piece wins, and
a character that is no piece costs 10 more than the worst piece and becomes one
token for each of its bytes (or one unknown token for each run without byte
pieces): the rules of the common unigram tokenizers, so the counts are theirs.

Words are separated by ASCII white space and get the mark U+2581 in front if they lack it.  Null,
empty and blank texts have 0 tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ledgerflow.llm.text_bytes import chunks, word_bounds, word_hashes

WORD_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_PENALTY = 10.0

# Characters of new words that are worked on at once.
CHARACTERS = 200_000


class Vocabulary(NamedTuple):
    """The pieces that may occur in text, with their scores, and whether other characters fall back to byte pieces."""

    pieces: tuple[tuple[str, float], ...]
    bytes: bool


def read_vocabulary(model_file: str) -> Vocabulary:
    """The vocabulary of a sentencepiece model file; text never matches its control, unknown and byte pieces."""
    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
    return Vocabulary(tuple((model.id_to_piece(i), model.get_score(i)) for i in plain), any(map(model.is_byte, ids)))


class PieceCounter:
    """Tokens of single words, and of texts through a table of the words seen so far."""

    def __init__(self, vocabulary: Vocabulary, limit: int = 2_000_000):
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, (piece, _) in enumerate(vocabulary.pieces):
            if piece:
                self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.sizes = np.array([*(len(piece) for piece, _ in vocabulary.pieces), 1])
        scores = [score for _, score in vocabulary.pieces]
        # the last entry stands for a character that is no piece
        self.scores = np.array([*scores, min(scores, default=0.0) - UNKNOWN_PENALTY])
        self.bytes = vocabulary.bytes
        self.limit = limit
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def count_words(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word, marks included.

        The words are joined by line breaks.  Entry i of the tables below tells of the
        best split up to character i, and a word's split starts at its line break.  All
        words go forward together, one character at a time.
        """
        text = "\n" + "\n".join(words)
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        breaks = np.flatnonzero(codes == 10)
        depth = np.arange(len(codes)) - np.repeat(breaks, np.diff(breaks, append=len(codes)))
        found = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2)
        ends, pieces = found[:, 0], found[:, 1]
        alone = depth > 0
        alone[ends[self.sizes[pieces] == 1]] = False
        others = np.flatnonzero(alone)
        ends = np.concatenate([ends, others])
        pieces = np.concatenate([pieces, np.full(len(others), len(self.sizes) - 1)])
        # by depth, then character; of one character's pieces the longest comes first, no piece last
        place = np.empty(len(codes), np.int64)
        place[np.argsort(depth, kind="stable")] = np.arange(len(codes))
        order = np.argsort(place[ends], kind="stable")
        ends, pieces = ends[order], pieces[order]
        before, scores, unknown = ends - self.sizes[pieces], self.scores[pieces], pieces == len(self.sizes) - 1
        steps = np.searchsorted(depth[ends], np.arange(1, depth.max() + 2))

        best, counts, after_unknown = np.zeros(len(codes)), np.zeros(len(codes), np.int64), np.zeros(len(codes), bool)
        width = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)
        for low, high in zip(steps[:-1].tolist(), steps[1:].tolist()):
            own, total = ends[low:high], best[before[low:high]] + scores[low:high]
            new = np.ones(len(own), bool)
            new[1:] = own[1:] != own[:-1]
            first = np.flatnonzero(new)
            most = np.maximum.reduceat(total, first)
            group = np.cumsum(new) - 1
            equal = np.flatnonzero(total == most[group])
            chosen = low + equal[np.append(True, group[equal][1:] != group[equal][:-1])]
            own, start, odd = own[first], before[chosen], unknown[chosen]
            best[own], after_unknown[own] = most, odd
            counts[own] = counts[start] + np.where(odd, width[own] if self.bytes else ~after_unknown[start], 1)
        return counts[np.append(breaks[1:], len(codes)) - 1]

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The number of tokens of each text."""
        starts, ends = word_bounds(data, offsets)
        keys, first, which = np.unique(word_hashes(data, starts, ends, fold=False),
                                       return_index=True, return_inverse=True)
        if len(self.keys) > self.limit:
            self.keys, self.counts = self.keys[:0], self.counts[:0]
        at = np.searchsorted(self.keys, keys)
        unseen = np.append(self.keys, np.uint64(0))[at] != keys
        unseen |= at == len(self.keys)
        new = first[unseen]
        raw = data.tobytes()
        fresh = [raw[s:e].decode("utf-8", "replace") for s, e in zip(starts[new].tolist(), ends[new].tolist())]
        marked = [word if word.startswith(WORD_MARK) else WORD_MARK + word for word in fresh]
        parts = np.cumsum([0, *map(len, marked)]) // CHARACTERS
        cuts = [0, *(np.flatnonzero(np.diff(parts[:-1])) + 1).tolist(), len(marked)]
        counts = np.concatenate([np.zeros(0, np.int64), *(self.count_words(marked[a:b]) for a, b in zip(cuts, cuts[1:]) if a < b)])
        merged = np.concatenate([self.keys, keys[unseen]])
        order = np.argsort(merged, kind="stable")
        self.keys, self.counts = merged[order], np.concatenate([self.counts, counts])[order]
        sums = np.concatenate([[0], np.cumsum(self.counts[np.searchsorted(self.keys, keys)][which])])
        return np.diff(sums[np.searchsorted(starts, offsets)])


@lru_cache(maxsize=1)
def _counter(vocabulary: Vocabulary) -> PieceCounter:
    return PieceCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, n_tokens`` for every row of ``docs`` (``doc_id, text``)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            counts = [counter.count(data, offsets) for _, _, data, offsets in chunks(batch.column("text"), 1 << 21)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))],
                names=["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long")
