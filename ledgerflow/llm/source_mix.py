"""Mix documents of several sources to target weights by fitting word budgets.

Each source gets a share of the total word budget by its weight, at most
``max_repeats`` times its own words; what a small source cannot use is shared
again among the others.  A source's budget is met in two parts: whole repeats
of all its documents, and a rest for which a subset of documents is chosen.  The
subset is fitted on the counts of documents by exact length: a proportional
share of every length, then a bounded-knapsack fill of what is left.  Further
copies are used only where single documents leave a gap.  Which
documents of a length are taken follows a seeded hash of their ids, so reruns
agree.

Null or empty texts have size 0.  A null source is a source of its own, last in
order.  Repeated rows are separate documents.  An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.scratch import free_shuffles_early
from ledgerflow.operators.lineage import pin

WORD = r"[^\x20\x09-\x0D]+"

# If the shares leave a gap, so many times the longest document, and some words, are given to the fill instead.
REFILL_DOCUMENTS, REFILL_WORDS = 8, 1 << 16

# Documents of one source and length are ranked within so many slices of their hash.
SLICES = 1024


def _fill(lengths: np.ndarray, order: np.ndarray, free: np.ndarray, rest: int) -> tuple[np.ndarray, int]:
    """How many more documents of each length fill ``rest`` best, at most ``free`` of them, and the words still missing.

    Where several choices fill it equally, the lengths first in ``order`` are taken.
    """
    more = np.zeros(len(lengths), dtype=np.int64)
    # Reachable sums; for each, the step (an index of a length and a multiple) that first reached it.
    reached = np.zeros(rest + 1, dtype=bool)
    reached[0] = True
    step = np.full(rest + 1, -1, dtype=np.int32)
    steps: list[tuple[int, int, int]] = []
    for i in order:
        if reached[rest]:
            break
        size, times = int(lengths[i]), 1
        left = min(int(free[i]), rest // size) if size else 0
        while left > 0:
            times = min(times, left)
            words = size * times
            new = np.flatnonzero(reached[:-words] & ~reached[words:]) + words
            reached[new] = True
            step[new] = len(steps)
            steps.append((i, times, words))
            left -= times
            times *= 2
    best = at = int(np.flatnonzero(reached)[-1])
    while at > 0:
        i, times, words = steps[step[at]]
        more[i] += times
        at -= words
    return more, rest - best


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int, copies: int = 1) -> np.ndarray:
    """How many documents of each length to take so that their words come as near to ``budget`` as can be.

    Never over the budget.  Up to ``copies`` of a document are taken only if they
    come nearer than single documents.
    """
    total = int((lengths * counts).sum())
    if budget <= 0 or total <= 0:
        return np.zeros(len(lengths), dtype=np.int64)
    if budget >= total:
        return counts.copy()
    order = np.argsort(-lengths, kind="stable")
    best, least = np.zeros(len(lengths), dtype=np.int64), budget
    # The fill can only add documents: if it leaves a gap, a smaller share gives it more of them to choose from.
    smaller = max(0, budget - REFILL_DOCUMENTS * int(lengths.max()) - REFILL_WORDS)
    for share, times in dict.fromkeys(((budget, 1), (smaller, 1), (budget, copies), (smaller, copies))):
        # Shares are rounded over all longer documents together, so lengths that occur once get theirs as well.
        upto = np.array([int(n) * share // total for n in np.cumsum(counts[order])], dtype=np.int64)
        taken = np.zeros(len(lengths), dtype=np.int64)
        taken[order] = np.diff(upto, prepend=0)
        more, gap = _fill(lengths, order, times * counts - taken, int(budget - (taken * lengths).sum()))
        if gap < least:
            best, least = taken + more, gap
        if gap == 0:
            break
    return best


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """``source, source_size, target`` for rows ``source, size``: the whole budget shared by weight under the caps.

    The windows run over one row per source.
    """
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("rank") % len(weights) + 1).cast("int"))
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("rank", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
              .withColumn("weight", weight)
              .withColumn("cap", F.col("source_size") * float(max_repeats))
              .withColumn("ratio", F.col("cap") / F.col("weight")))
    by_ratio = everything.orderBy("ratio", "rank")
    before = F.coalesce(F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything)
    full = totals.withColumn("full", F.col("ratio") * after <= budget - before)
    left = budget - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return full.select("source", "source_size", F.when(F.col("full"), F.col("cap"))
                       .otherwise(F.col("weight") * left / open_weight).alias("target"))


def _fit_source(rows: pd.DataFrame, max_repeats: int) -> pd.DataFrame:
    """Quotas by length for one source: at most one row for each distinct document length."""
    size, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
    repeats = int(target // size) if size else 0
    n = rows["n"].to_numpy()
    quota = fit_lengths(rows["size"].to_numpy(), n, round(target - repeats * size), max(1, max_repeats - repeats))
    return pd.DataFrame({"source": rows["source"], "size": rows["size"], "source_size": size, "target": target,
                         "repeats": repeats + quota // n, "quota": quota % n})


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), max_repeats: int = 3,
                seed: int = 0) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every row of ``docs`` (``doc_id, text, source``).

    ``copies`` says how often the mix takes the document (0 to ``max_repeats``).
    Sources in code-point order take the ``weights`` in turn.
    """
    free_shuffles_early(docs.sparkSession)
    order = F.xxhash64(F.col("doc_id"), F.lit(seed))
    sized = pin(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                            .cast("long").alias("size"))
                .withColumn("order", order).withColumn("slice", F.pmod("order", F.lit(SLICES))))
    cells = sized.groupBy("source", "size", "slice").agg(F.count("*").alias("n"))
    lengths = cells.groupBy("source", "size").agg(F.sum("n").alias("n"))
    targets = source_targets(sized, weights, max_repeats)
    quotas = (lengths.alias("l").join(targets.alias("t"), F.expr("l.source <=> t.source"))
              .select("l.source", "size", "n", "source_size", "target")
              .groupBy("source").applyInPandas(
                  lambda rows: _fit_source(rows, max_repeats), "source string, size long, source_size long, target double, repeats int, quota long"))
    preceding = (Window.partitionBy("source", "size").orderBy("slice")
                 .rowsBetween(Window.unboundedPreceding, -1))
    cells = (cells.withColumn("before", F.coalesce(F.sum("n").over(preceding), F.lit(0))).alias("c")
             .join(quotas.alias("q"), F.expr("c.source <=> q.source and c.size = q.size"))
             .select("c.source", "c.size", "slice", "source_size", "target", "repeats",
                     (F.col("quota") - F.col("before")).alias("room")))
    ranked = sized.withColumn("rank", F.row_number().over(
        Window.partitionBy("source", "size", "slice").orderBy("order", "doc_id")))
    return (ranked.alias("d")
            .join(cells.alias("c"), F.expr("d.source <=> c.source and d.size = c.size and d.slice = c.slice"))
            .select("doc_id", "d.source", "d.size", "source_size", "target",
                    (F.col("repeats") + (F.col("rank") <= F.col("room")).cast("int")).alias("copies")))
