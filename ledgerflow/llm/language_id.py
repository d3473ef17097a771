"""Identify languages with bit-sliced Bloom filters of n-grams.

An n-gram is four UTF-8 bytes of the lower-cased text, in which every run of
non-letters counts as one blank.  A language contains an n-gram if its rate there
is near the highest rate in any language.  All languages share one filter whose
slots hold a bit for each language, so a few look-ups return the set of languages
that contain an n-gram.  A text's language is the one with most n-grams, after
subtracting what a language's own share of filled slots would yield by chance.

Null texts and texts without letters are ``und`` with score 0.  Texts without any
known n-gram get the commonest language.  Without training rows all texts are
``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text_bytes import chunks, mix
from ledgerflow.operators.lineage import pin

SLOT_BITS = 22
LOOKUPS = 3
NO_LANGUAGE = "und"

_LETTERS = np.full(256, ord(" "), dtype=np.uint8)
_LETTERS[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[128:] = np.arange(128, 256)


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of lower-cased texts as 32-bit integers, and the text each belongs to."""
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets) + 2)
    data = np.insert(_LETTERS[data], np.concatenate([offsets[:-1], offsets[1:]]), ord(" "))
    kept = np.ones(len(data), dtype=bool)
    kept[1:] = (data[1:] != ord(" ")) | (data[:-1] != ord(" ")) | (rows[1:] != rows[:-1])
    data, rows = data[kept].astype(np.uint32), rows[kept]
    codes = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    same = rows[:-3] == rows[3:]
    return codes[same], rows[:-3][same]


def slots(codes: np.ndarray) -> np.ndarray:
    """The filter slots of each n-gram, one row for each look-up."""
    h = mix(codes.astype(np.uint64) + np.uint64(1))
    return np.stack([(h >> np.uint64(21 * i)) & np.uint64((1 << SLOT_BITS) - 1) for i in range(LOOKUPS)]).astype(np.int64)


@dataclass
class LanguageFilter:
    """Languages in order of name, the commonest, and a slot table for each 63 languages."""

    languages: list[str]
    commonest: int
    tables: np.ndarray

    def __post_init__(self) -> None:
        self.chance = np.array([np.mean(self.tables[i // 63] >> np.uint64(i % 63) & np.uint64(1)) ** LOOKUPS
                                for i in range(len(self.languages))])

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """N-grams of each text in each language, corrected for false positives."""
        codes, rows = grams(data, offsets)
        texts = len(offsets) - 1
        at = slots(codes)
        out = np.zeros((texts, len(self.languages)))
        total = np.bincount(rows, minlength=texts)
        for i in range(len(self.languages)):
            if i % 63 == 0:
                masks = np.bitwise_and.reduce(self.tables[i // 63][at], axis=0)
            found = np.bincount(rows[(masks >> np.uint64(i % 63) & np.uint64(1)).astype(bool)], minlength=texts)
            out[:, i] = np.maximum(0, (found - total * self.chance[i]) / max(1e-9, 1 - self.chance[i]))
        return out


def _lowered(column: pa.Array) -> pa.Array:
    return pc.utf8_lower(column.cast(pa.large_string()))


def learn_languages(docs: DataFrame, near: float = 0.5) -> LanguageFilter | None:
    """A filter of all texts with a language in ``docs`` (``text, lang``), or None if there is none.

    Every n-gram is counted; the driver receives one number for each slot at most.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column("lang").dictionary_encode()
            names = languages.dictionary.to_pylist()
            which = languages.indices.to_numpy(zero_copy_only=False)
            for low, high, data, offsets in chunks(_lowered(batch.column("text")), 1 << 22):
                codes, rows = grams(data, offsets)
                keys, n = np.unique(which[low:high][rows].astype(np.int64) << 32 | codes, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.DictionaryArray.from_arrays(pa.array(keys >> 32), pa.array(names, pa.string())).dictionary_decode(),
                     pa.array(keys & 0xFFFFFFFF), pa.array(n)], names=["lang", "gram", "n"])

    rows = docs.select("text", "lang").where("lang is not null and text is not null")
    counts = pin(rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = sorted((row.lang, row.n) for row in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect())
    if not totals:
        return None
    languages = docs.sparkSession.createDataFrame(
        [(lang, i, float(n)) for i, (lang, n) in enumerate(totals)], "lang string, i int, total double")
    rates = (counts.join(F.broadcast(languages), "lang")
             .groupBy("gram").agg(F.collect_list(F.struct("i", (F.col("n") / F.col("total")).alias("rate"))).alias("all"),
                                  F.max(F.col("n") / F.col("total")).alias("top"))
             .select("gram", F.explode("all").alias("one"), "top").where(F.col("one.rate") >= F.lit(near) * F.col("top"))
             .groupBy("gram", F.expr("one.i div 63").alias("part"))
             .agg(F.expr("bit_or(shiftleft(1L, one.i % 63))").alias("mask")))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in slots(frame["gram"].to_numpy()):
                yield pd.DataFrame({"part": frame["part"], "slot": row, "mask": frame["mask"]})

    filled = (rates.mapInPandas(place, "part long, slot long, mask long")
              .groupBy("part", "slot").agg(F.bit_or("mask").alias("mask")).toPandas())
    tables = np.zeros((-(-len(totals) // 63), 1 << SLOT_BITS), dtype=np.uint64)
    tables[filled["part"], filled["slot"]] = filled["mask"].to_numpy().astype(np.uint64)
    names = [lang for lang, _ in totals]
    return LanguageFilter(names, int(np.argmax([n for _, n in totals])), tables)


def identify(docs: DataFrame, model: LanguageFilter | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id, text``).

    The score is the language's part of the n-grams found in any language.
    """
    if model is None:
        return docs.select("doc_id", F.lit(NO_LANGUAGE).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, NO_LANGUAGE], dtype=object)
        for batch in batches:
            texts = _lowered(batch.column("text"))
            for low, high, data, offsets in chunks(texts, 1 << 22):
                counts = shared.value.counts(data, offsets)
                total = counts.sum(axis=1)
                best = np.where(total > 0, counts.argmax(axis=1), shared.value.commonest)
                score = counts.max(axis=1) / np.maximum(total, 1e-9)
                plain = np.concatenate([[0], np.cumsum((data >= ord("a")) & (data <= ord("z")))])
                for i in np.flatnonzero(np.diff(plain[offsets]) == 0).tolist():
                    if not any(map(str.isalpha, texts[low + i].as_py() or "")):
                        best[i], score[i] = len(names) - 1, 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low), pa.array(names[best], pa.string()), pa.array(score)],
                    names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
