"""Score texts for toxicity with a classifier that ignores which group a text mentions.

A logistic regression over the distinct words of a text learns from labelled
documents.  For each labelled text that names a group, the group's term is also
exchanged for another of its kind, and the training penalises any change of the
score, so neutral mentions of a group that happens to occur in toxic texts do not
count against a text.

Words are runs of letters without regard to case.  Null and empty texts get the
score that labelled texts without known words would.  With labels of one class
only, every text gets that class's share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text_bytes import chunks, column_bytes, words

# Terms of one kind; each is exchanged for the next in its line.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"), ("african", "european", "american", "arab"),
    ("immigrants", "refugees", "natives"), ("disabled", "blind", "deaf"), ("old", "young"),
)

_LETTERS = np.full(256, ord(" "), dtype=np.uint8)
_LETTERS[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[128:] = np.arange(128, 256)


def _lowered(column: pa.Array) -> pa.Array:
    return pc.utf8_lower(column.cast(pa.large_string()))


def distinct_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct words as ``text index, hash``, for lower-cased texts."""
    keys, _, _, bounds = words(_LETTERS[data], offsets)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    order = np.lexsort((keys, rows))
    keys, rows = keys[order], rows[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    return rows[new], keys[new].view(np.int64)


def swapped_terms() -> dict[int, int]:
    """The hash of every identity term and of the term it is exchanged for."""
    pairs = [(term, terms[(i + 1) % len(terms)]) for terms in IDENTITY_TERMS for i, term in enumerate(terms)]
    _, keys = zip(*(distinct_words(*column_bytes(pa.array([word]))) for pair in pairs for word in pair))
    flat = [int(key[0]) for key in keys]
    return dict(zip(flat[::2], flat[1::2]))


@dataclass
class ToxicityModel:
    """Weights of words (sorted by hash) and the intercept."""

    keys: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability that each lower-cased text is toxic."""
        total = np.full(len(offsets) - 1, self.intercept)
        if len(self.keys):
            rows, keys = distinct_words(data, offsets)
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[at] == keys
            total += np.bincount(rows[known], self.weights[at[known]], minlength=len(total))
        return 1 / (1 + np.exp(-total))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _fit(rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, changes: np.ndarray, start: np.ndarray,
         sparsity: float, fairness: float, steps: int) -> np.ndarray:
    """Weights of the columns, and last the intercept, by accelerated proximal gradient steps.

    ``changes`` holds two columns for each mention of a group: the term taken out and the one put in,
    -1 for a term that no text has, whose weight is 0.
    """
    size = len(start) - 1
    absent = size + 1
    out_of, into = (np.where(terms < 0, absent, terms) for terms in changes)

    def add_up(at: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(at, values, minlength=size + 2)

    # A step for each column after how often it occurs; texts share many columns, so steps shrink with their number.
    together = 0.25 * max(1.0, np.sqrt(len(rows) / len(labels)))
    often = together * add_up(columns) + 4 * fairness * (add_up(out_of) + add_up(into))
    often[size] = together * len(labels)
    rate = 1 / np.maximum(often, 1.0)
    penalty = np.where(np.arange(size + 2) < size, sparsity, 0.0)
    weights, momentum = np.append(start, 0.0), 1.0
    ahead = weights.copy()
    for _ in range(steps):
        error = _logistic(np.bincount(rows, ahead[columns], minlength=len(labels)) + ahead[size]) - labels
        change = 2 * fairness * (ahead[out_of] - ahead[into])
        slope = add_up(columns, error[rows]) + add_up(out_of, change) - add_up(into, change)
        slope[size] = error.sum()
        moved = ahead - rate * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
        new[absent] = 0
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = new + (momentum - 1) / following * (new - weights)
        weights, momentum = new, following
    return weights[:-1]


def train(rows: np.ndarray, keys: np.ndarray, labels: np.ndarray, least_rows: int = 4, sparsity: float = 2.0,
          fairness: float = 1.0, steps: int = 150) -> ToxicityModel:
    """Fit weights to ``text index, word`` pairs and each text's label.

    The loss is logistic plus ``fairness`` times the squared score changes under
    exchanged terms.  An L1 penalty of ``sparsity`` first selects words, whose
    weights are then fitted again under a twentieth of it.  Words in fewer than
    ``least_rows`` texts are left out.
    """
    share = float(np.clip(labels.mean(), 0.5 / len(labels), 1 - 0.5 / len(labels)))
    intercept = float(np.log(share / (1 - share)))
    vocabulary, where, n = np.unique(keys, return_inverse=True, return_counts=True)
    keep = n >= least_rows
    weights = np.append(np.zeros(int(keep.sum())), intercept)
    swaps = swapped_terms()
    for penalty in (sparsity, sparsity / 20):
        vocabulary, column = vocabulary[keep], np.where(keep, np.cumsum(keep) - 1, -1)
        where = column[where]
        rows, where = rows[where >= 0], where[where >= 0]
        if labels.min() == labels.max() or not len(vocabulary):
            return ToxicityModel(vocabulary[:0], np.zeros(0), intercept)
        position = {int(key): i for i, key in enumerate(vocabulary)}
        mentions = np.bincount(where, minlength=len(vocabulary))
        changes = np.array([(position[term], position.get(other, -1)) for term, other in swaps.items()
                            if term in position for _ in range(mentions[position[term]])], dtype=np.int64).reshape(-1, 2).T
        weights = _fit(rows, where, labels, changes, weights, penalty, fairness, steps)
        keep = weights[:-1] != 0
        weights = np.append(weights[:-1][keep], weights[-1])
    return ToxicityModel(vocabulary[keep], weights[:-1], float(weights[-1]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, **options: float) -> ToxicityModel | None:
    """A model from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``), or None without labelled texts.

    At most ``max_rows`` labelled documents are used, those with the lowest hash of
    their id; the driver receives their distinct words.
    """
    sample = (labels.where("toxic is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in chunks(_lowered(batch.column("text")), 1 << 21):
                rows, keys = distinct_words(data, offsets)
                bounds = np.searchsorted(rows, np.arange(high - low + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic").slice(low, high - low),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(keys))], names=["toxic", "words"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("text", F.col("toxic").cast("double").alias("toxic"))
            .mapInArrow(featurise, "toxic double, words array<long>").toArrow().combine_chunks())
    if not rows.num_rows:
        return None
    listed = rows["words"].combine_chunks()
    return train(np.repeat(np.arange(len(listed)), pc.list_value_length(listed).to_numpy(zero_copy_only=False)),
                 listed.flatten().to_numpy(), rows["toxic"].to_numpy(), **options)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, column: str = "toxicity") -> DataFrame:
    """All columns of ``docs`` (which has ``text``) and the score ``column``, between 0 and 1; 0 without a model.

    A column of that name is replaced.
    """
    if model is None:
        return docs.withColumn(column, F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.scores(data, offsets)
                      for _, _, data, offsets in chunks(_lowered(batch.column("text")), 1 << 21)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *scores]))],
                                             names=[*batch.schema.names, column])

    schema = docs.drop(column).schema.add(column, "double")
    return docs.drop(column).mapInArrow(score, schema)
