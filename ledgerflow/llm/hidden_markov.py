"""Score texts with a hidden Markov language model trained on the whole corpus.

Tokens are the lower-cased words of a text and then one end.  The latent states
emit word classes, kept to a fixed number by the words' endings; a class emits
each of its words by its smoothed count in the corpus.  One state emits the end
alone, so its transitions say how texts begin.

Baum-Welch training runs on Spark: each task adds up its expected counts, and a
grouped sum joins them, so the driver receives one number for each state and
class.  The model then computes every text's exact likelihood with the scaled
forward recursion.

Word counts are never collected whole.  A bounded table of the commonest words
goes to every task; all other words of a text are looked up by a join.

Null and empty texts consist of the end alone.  Without training texts all words
are unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.scratch import free_shuffles_early
from ledgerflow.llm.text_bytes import LOWER, chunks, words
from ledgerflow.operators.lineage import pin

CLASSES = 4096
SEGMENT = 128

# The end's place among words and classes.
END_KEY, END_CLASS = 0, 0


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of every token with each text's end, and where each text's tokens begin."""
    keys, starts, ends, bounds = words(data, offsets)
    data = LOWER[data].astype(np.uint32) if len(data) else np.zeros(1, np.uint32)
    ending = np.zeros(len(keys), dtype=np.uint32)
    for back in (1, 2, 3):
        inside = ends - back >= starts
        ending = ending * np.uint32(257) + np.where(inside, data[np.maximum(ends - back, 0)] + 1, 0).astype(np.uint32)
    classes = (ending * np.uint32(2654435761) >> np.uint32(8)) % np.uint32(CLASSES - 1) + 1
    return (np.insert(keys.view(np.int64), bounds[1:], END_KEY), np.insert(classes.astype(np.int64), bounds[1:], END_CLASS),
            bounds + np.arange(len(bounds)))


@dataclass
class Model:
    """``move[i, j]`` from state i to j, ``emit[class, state]``, and ``share``: how often each state occurs."""

    move: np.ndarray
    emit: np.ndarray
    share: np.ndarray

    def log10_likelihood(self, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The exact likelihood of each text's classes, for all texts of a chunk side by side."""
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        starts, active = bounds[:-1][order], np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
        state = np.zeros((len(sizes), len(self.move)))
        state[:, 0] = 1
        total = np.zeros(len(sizes))
        for step, n in enumerate(active.tolist()):
            state = (state[:n] @ self.move) * self.emit[classes[starts[:n] + step]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(sizes))
        out[order] = total
        return out

    def expected_counts(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected moves between states, and emissions by class and state, over a run of texts.

        The run is cut into segments that are worked off side by side.  Each begins
        with the last token of the one before, so every move counts once, and starts
        from the states' overall shares.
        """
        cuts = np.arange(max(1, -(-(len(stream) - 1) // (SEGMENT - 1)))) * (SEGMENT - 1)
        at = cuts + np.arange(SEGMENT)[:, None]
        real = at < len(stream)
        table = np.where(real, stream[np.minimum(at, len(stream) - 1)], END_CLASS) if len(stream) else np.full(at.shape, END_CLASS)
        emit = self.emit.astype(np.float32)[table]
        move = self.move.astype(np.float32)
        ahead = np.empty_like(emit)
        scale = np.empty(emit.shape[:2], np.float32)
        state = np.broadcast_to(self.share.astype(np.float32), emit.shape[1:])
        for t in range(SEGMENT):
            state = (state if t == 0 else state @ move) * emit[t]
            scale[t] = state.sum(axis=1)
            ahead[t] = state = state / scale[t][:, None]
        moves = np.zeros(move.shape)
        back = np.ones(emit.shape[1:], np.float32)
        for t in range(SEGMENT - 1, 0, -1):
            coming = np.where(real[t][:, None], back * emit[t] / scale[t][:, None], 0)
            moves += ahead[t - 1].T @ coming
            ahead[t] *= back
            back = np.where(real[t][:, None], coming @ move.T, 1)
        ahead[0] *= back
        own = real.copy()
        own[0, 1:] = False  # counted with the segment before
        emissions = np.stack([np.bincount(table[own], column, minlength=CLASSES) for column in ahead[own].T], axis=1)
        return moves * self.move, emissions


def first_model(class_counts: np.ndarray, states: int, seed: int = 0) -> Model:
    """States that differ at random in their classes and tend to stay."""
    common = (class_counts + 0.5) / (class_counts + 0.5).sum()
    noise = np.random.default_rng(seed).gamma(1.0, size=(CLASSES, states + 1)) + 0.1
    emissions = common[:, None] * noise * common.sum()
    moves = np.full((states + 1, states + 1), 0.1 / states) + 0.9 * np.eye(states + 1)
    moves[0] = 1
    return _normalised(moves, emissions, common)


def _normalised(moves: np.ndarray, emissions: np.ndarray, common: np.ndarray) -> Model:
    """Probabilities from counts; every state keeps a little of each class but the end, which state 0 alone emits."""
    words_only = np.where(np.arange(CLASSES) == END_CLASS, 0.0, common)
    share = emissions.sum(axis=0) + 1e-9
    emit = emissions + words_only[:, None] * (0.001 * share + 1e-6)
    emit[END_CLASS], emit[:, 0] = 0, 0
    emit /= np.maximum(emit.sum(axis=0), 1e-300)
    emit[END_CLASS, 0] = 1
    moves = moves + 1e-4 * share / share.sum() * moves.sum() + 1e-9
    return Model(moves / moves.sum(axis=1, keepdims=True), emit, share / share.sum())


def train(sequences: DataFrame, class_counts: np.ndarray, states: int = 8, rounds: int = 8) -> Model:
    """Baum-Welch over ``sequences`` (``classes``: 16-bit classes of runs of texts as binary)."""
    model = first_model(class_counts, states)
    common = (class_counts + 0.5) / (class_counts + 0.5).sum()
    for _ in range(rounds):
        shared = sequences.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            size = len(shared.value.move)
            total = np.zeros((size + CLASSES, size))
            for batch in batches:
                for stream in batch.column("classes"):
                    moves, emissions = shared.value.expected_counts(np.frombuffer(stream.as_buffer(), np.uint16))
                    total[:size] += moves
                    total[size:] += emissions
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.reshape(-1)[at])], names=["at", "n"])

        sums = (sequences.mapInArrow(expect, "at long, n double").groupBy("at").agg(F.sum("n").alias("n"))
                .toArrow())
        total = np.zeros((len(model.move) + CLASSES) * len(model.move))
        total[sums["at"].to_numpy()] = sums["n"].to_numpy()
        total = total.reshape(-1, len(model.move))
        if total.any():
            model = _normalised(total[:len(model.move)], total[len(model.move):], common)
        shared.unpersist()
    return model


def score_texts(docs: DataFrame, learn_from: Column, states: int = 8, rounds: int = 8,
                common_words: int = 200_000) -> DataFrame:
    """Likelihoods of all ``docs`` (``doc_id, text``) under models learnt from the rows where ``learn_from`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``: tokens,
    those among the learnt ones, the number of tokens learnt from, and the log10
    likelihoods under smoothed word counts alone and under the hidden Markov model.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column("text"), 1 << 23):
                keys, classes, _ = tokens(data, offsets)
                keys, first, n = np.unique(keys, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(classes[first]), pa.array(n)],
                                                 names=["word", "class", "n"])

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            streams = [tokens(data, offsets)[1].astype(np.uint16).tobytes()
                       for _, _, data, offsets in chunks(batch.column("text"), 1 << 21)]
            yield pa.RecordBatch.from_arrays([pa.array(streams, pa.binary())], names=["classes"])

    free_shuffles_early(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    learnt = docs.where(learn_from).select("text")
    counts = pin(learnt.mapInArrow(count, "word long, class long, n long")
                 .groupBy("word", "class").agg(F.sum("n").alias("n")))
    by_class = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    totals, vocabulary = np.zeros(CLASSES), np.zeros(CLASSES)
    totals[by_class["class"].to_numpy()] = by_class["n"].to_numpy()
    vocabulary[by_class["class"].to_numpy()] = by_class["words"].to_numpy()
    model = train(pin(learnt.mapInArrow(classify, "classes binary")), totals, states, rounds)
    within = np.log10(totals + 0.5 * (vocabulary + 1))
    within[END_CLASS] = np.log10(totals[END_CLASS] + 0.5)
    top = counts.orderBy(F.desc("n"), "word").limit(common_words).select("word", "n").toArrow()
    order = np.argsort(top["word"].to_numpy())
    shared = context.broadcast((model, within, top["word"].to_numpy()[order], top["n"].to_numpy()[order]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, within, common, common_counts = shared.value
        for batch in batches:
            for low, high, data, offsets in chunks(batch.column("text"), 1 << 22):
                keys, classes, bounds = tokens(data, offsets)
                rows = np.repeat(np.arange(high - low), np.diff(bounds))
                at = np.minimum(np.searchsorted(common, keys), max(0, len(common) - 1))
                found = common[at] == keys if len(common) else np.zeros(len(keys), bool)
                logs = np.bincount(rows[found], np.log10(common_counts[at[found]] + 0.5), minlength=high - low)
                known = np.bincount(rows[found], minlength=high - low)
                rare = np.concatenate([[0], np.cumsum(~found)])[bounds]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low), pa.array(np.diff(bounds)), pa.array(known),
                     pa.array(logs), pa.array(model.log10_likelihood(classes, bounds)
                                              - np.bincount(rows, within[classes], minlength=high - low)),
                     pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(keys[~found]))],
                    names=["doc_id", "n_tokens", "known", "logs", "states", "rare"])

    scored = pin(docs.select("doc_id", "text").mapInArrow(
        score, "doc_id long, n_tokens long, known long, logs double, states double, rare array<long>"))
    rare = (scored.select("doc_id", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
            .groupBy("doc_id").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"),
                                   F.count("n").alias("rare_known")))
    n, size = float(totals.sum()), float(vocabulary.sum())
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    return (scored.drop("rare").join(rare, "doc_id", "left")
            .select("doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(int(n)).cast("long").alias("train_tokens"),
                    (logs - F.col("n_tokens") * float(np.log10(n + 0.5 * (size + 1)))).alias("base_score"),
                    (logs + F.col("states")).alias("score")))
