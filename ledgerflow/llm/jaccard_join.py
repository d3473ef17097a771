"""Join documents whose sets of word n-grams have a Jaccard similarity above a threshold.

All n-grams have one global order: rare ones by hash, then the frequent ones.  Two
sets above the threshold share an n-gram among the first quarter or so of each, its
prefix, so only prefixes are shuffled.  Documents that share prefix n-grams are
compared in two steps:

1. with a few hubs for each n-gram and length band, which joins large groups of
   copies by a number of pairs that grows with the group, not with its square;
2. with every other document of the n-gram that is in another component so far.

To compare a pair exactly, the global order is cut into fragments; the overlap is
counted in each fragment separately and summed for the pair.

Equal sets are one node throughout.  A text with fewer words than an n-gram is one
n-gram as a whole; null texts and texts without words have an empty set and link
with nothing.  Sets and n-grams are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.scratch import free_shuffles_early
from ledgerflow.llm.text_bytes import chunks, mix, words
from ledgerflow.operators.lineage import pin

FRAGMENTS = 4

# One in so many documents is searched for frequent n-grams; the list only orders n-grams, it drops none.
FREQUENT_SAMPLE = 16
MAX_FREQUENT = 200_000

# Documents of an n-gram and length band that all its others are compared with first.
HUBS = 4

# Sets with more than this fraction of all documents are labelled by a broadcast of fewer than this many rows.
LARGE_GROUPS = 10_000

# Bits of the filter that picks the documents to read again for exact comparison.
FILTER_BITS = 26

_FREQUENT = 1 << 62


def ngram_sets(data: np.ndarray, offsets: np.ndarray, size: int, frequent: np.ndarray) -> list[np.ndarray]:
    """Each text's distinct n-grams as places in the global order, ascending.

    ``frequent`` holds the hashes of frequent n-grams, sorted.
    """
    keys, _, _, bounds = words(data, offsets)
    grams = np.zeros(max(0, len(keys) - size + 1), np.uint64)
    for i in range(size):
        grams = mix(grams + keys[i:i + len(grams)])
    out = []
    for low, high in zip(bounds.tolist(), bounds[1:].tolist()):
        own = grams[low:high - size + 1] if high - low >= size else np.zeros(int(high > low), np.uint64)
        if 0 < high - low < size:
            for key in keys[low:high]:
                own = mix(own + key)
        out.append(own >> np.uint64(2))
    sizes = [len(own) for own in out]
    places = np.concatenate([np.zeros(0, np.uint64), *out]).astype(np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, places), len(frequent) - 1)
        places += np.where(frequent[at] == places, _FREQUENT, 0)
    return [np.unique(own) for own in np.split(places, np.cumsum(sizes)[:-1])] if sizes else []


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum([len(x) for x in arrays])]), pa.int32()),
                                    pa.array(np.concatenate([np.zeros(0, np.int64), *arrays])))


def _frequent(docs: DataFrame, size: int) -> np.ndarray:
    """Hashes of n-grams that occur in many documents of a sample, at most ``MAX_FREQUENT``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column("text"), 1 << 22):
                sets = ngram_sets(data, offsets, size, np.zeros(0, np.int64))
                places, n = np.unique(np.concatenate([np.zeros(0, np.int64), *sets]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(n)], names=["place", "n"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(FREQUENT_SAMPLE)) == 0).select("text")
    found = (sample.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
             .where("n >= 5").orderBy(F.desc("n"), "place").limit(MAX_FREQUENT).toArrow())
    return np.sort(found["place"].to_numpy())


def _compare(docs: DataFrame, pairs: DataFrame, size: int, frequent: np.ndarray, threshold: float) -> DataFrame:
    """The ``pairs`` (``a, b``) whose sets reach the threshold."""
    context = docs.sparkSession.sparkContext
    slot = F.shiftrightunsigned(F.xxhash64("id"), 64 - FILTER_BITS)
    bits = (pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
            .groupBy(F.shiftright(slot, 5).alias("word")).agg(F.expr(
                f"bit_or(shiftleft(1L, cast(shiftrightunsigned(xxhash64(id), {64 - FILTER_BITS}) & 31 as int)))").alias("bits"))
            .toArrow())
    table = np.zeros(1 << (FILTER_BITS - 5), np.int64)
    table[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    shared = context.broadcast((table, frequent))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, frequent = shared.value
        for batch in batches:
            slots = batch.column("slot").to_numpy()
            batch = batch.filter(pa.array(table[slots >> 5] >> (slots & 31) & 1 == 1))
            for low, high, data, offsets in chunks(batch.column("text"), 1 << 21):
                sets = ngram_sets(data, offsets, size, frequent)
                cuts = np.arange(1, FRAGMENTS) * (_FREQUENT // FRAGMENTS)
                parts = [part for own in sets for part in np.split(own, np.searchsorted(own, cuts))]
                ids = np.repeat(batch.column("doc_id").slice(low, high - low).to_numpy(), FRAGMENTS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(np.tile(np.arange(FRAGMENTS), high - low)),
                     pa.array(np.repeat([len(own) for own in sets], FRAGMENTS)), _lists(parts)],
                    names=["id", "fragment", "n", "places"])

    parts = pin(docs.select("doc_id", "text", F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - FILTER_BITS).alias("slot"))
                .mapInArrow(cut, "id long, fragment long, n long, places array<long>"))
    one = parts.select(F.col("id").alias("a"), "fragment", F.col("n").alias("n_a"), F.col("places").alias("places_a"))
    two = parts.select(F.col("id").alias("b"), "fragment", F.col("n").alias("n_b"), F.col("places").alias("places_b"))
    return (pairs.select("a", "b").join(one, "a").join(two, ["b", "fragment"])
            .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("places_a", "places_b")).alias("both"))
            .groupBy("a", "b").agg(F.sum("both").alias("both"), F.max("n_a").alias("n_a"), F.max("n_b").alias("n_b"))
            .where(F.col("both") >= F.lit(threshold) * (F.col("n_a") + F.col("n_b") - F.col("both")))
            .select("a", "b"))


def _label_documents(sets: DataFrame, components: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` from each document's set and the components of the sets' smallest documents.

    Fewer than ``LARGE_GROUPS`` sets can each hold more than that fraction of all documents.  These are broadcast, so
    the copies of one text never meet in one task.
    """
    named = pin(sets.where("n > 0").groupBy("n", "mark").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
                .join(components, "node", "left")
                .select("n", "mark", "copies", F.coalesce("component", "node").alias("component_id")))
    large = F.col("copies") > sets.count() / LARGE_GROUPS
    labelled = sets.join(F.broadcast(named.where(large).drop("copies")), ["n", "mark"], "left")
    small = (labelled.where("n > 0 and component_id is null").drop("component_id")
             .join(named.where(~large).drop("copies"), ["n", "mark"]))
    return (labelled.where("n = 0 or component_id is not null").unionByName(small)
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def similar_documents(docs: DataFrame, threshold: float = 0.75, size: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` that links of similar documents lead to.
    """
    free_shuffles_early(docs.sparkSession)
    frequent = _frequent(docs, size)
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, seen = batch.column("doc_id").to_numpy(), {}
            sizes, marks, firsts = [], [], []
            for _, _, data, offsets in chunks(batch.column("text"), 1 << 21):
                for own in ngram_sets(data, offsets, size, shared.value):
                    mark = int(mix(mix(own.view(np.uint64)).sum(keepdims=True) + np.uint64(len(own))).view(np.int64)[0])
                    row = len(sizes)
                    sizes.append(len(own))
                    marks.append(mark)
                    firsts.append(own[:len(own) - math.ceil(threshold * len(own) - 1e-9) + 1])
                    # Of equal sets in a batch, the smallest id alone brings the prefix.
                    other = seen.get(mark)
                    if other is None or ids[row] < ids[other]:
                        seen[mark] = row
                    if other is not None:
                        firsts[other if seen[mark] == row else row] = own[:0]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()),
                                              pa.array(marks, pa.int64()), _lists(firsts)],
                                             names=["doc_id", "n", "mark", "prefix"])

    sets = pin(docs.select("doc_id", "text").mapInArrow(
        prefixes, "doc_id long, n long, mark long, prefix array<long>"))
    by_place, by_id = Window.partitionBy("place"), Window.partitionBy("id")
    # Places that at least two different sets have, with the smallest document of each set.  ``before`` counts a
    # document's shared places ahead of this one.  The text that copies were made from shares more of its places,
    # and with more of them, than any copy: it is the most ``central``.
    postings = pin(sets.select("doc_id", "n", "mark", F.posexplode("prefix").alias("at", "place"))
                   .withColumn("more", F.min("mark").over(by_place) != F.max("mark").over(by_place)).where("more")
                   .groupBy("place", "mark", "n", "at").agg(F.min("doc_id").alias("id"))
                   .withColumn("often", F.log(F.count("*").over(by_place)))
                   .select("place", "id", "n", "at", (F.row_number().over(by_id.orderBy("at")) - 1).alias("before"),
                           (F.sum("often").over(by_id) / F.col("n")).cast("float").alias("central")))

    hubs = (Window.partitionBy("place", "band").orderBy(F.desc("central"), "id")
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    stars = (postings.withColumn("band", F.floor(F.log("n") / -math.log(threshold)))
             .withColumn("hubs", F.array(*[F.nth_value(F.struct("id", "n"), i + 1).over(hubs) for i in range(HUBS)]))
             .select("id", "n", F.explode("hubs").alias("hub")).where("id <> hub.id")
             .groupBy(F.col("id").alias("a"), F.col("hub.id").alias("b"))
             .agg(F.count("*").alias("both"), F.max("n").alias("n_a"), F.max("hub.n").alias("n_b"))
             .where(f"both >= {(1 - threshold) / 4} * greatest(n_a, n_b)"))
    links = pin(_compare(docs, pin(stars), size, frequent, threshold))

    labels = connected_components(links)
    labelled = (postings.drop("central").join(labels.withColumnRenamed("node", "id"), "id", "left")
                .withColumn("component", F.coalesce("component", "id")))
    # Of each place, the component with most sets need not be compared within itself.
    largest = (labelled.groupBy("place", "component").count().groupBy("place")
               .agg(F.max(F.struct("count", "component")).alias("top"), F.count("*").alias("components"))
               .where("components > 1").select("place", F.col("top.component").alias("top")))
    open_places = pin(labelled.join(largest, "place"))
    others = open_places.where("component <> top").select(
        "place", "component", F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("at").alias("at_a"),
        F.col("before").alias("before_a"))
    every = open_places.select("place", F.col("component").alias("component_b"), "top",
                               F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("at").alias("at_b"),
                               F.col("before").alias("before_b"))
    # What two sets have in common ahead of a common place, both share there; behind it, at most the shorter rest follows.
    rest = (others.join(every, "place")
            .where("component <> component_b and (component_b = top or a < b) "
                   f"and least(n_a, n_b) >= {threshold} * greatest(n_a, n_b) "
                   f"and (least(before_a, before_b) + least(n_a - at_a, n_b - at_b)) * {1 + threshold} "
                   f">= {threshold} * (n_a + n_b) - 1e-6")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                    F.when(F.col("a") < F.col("b"), F.struct("n_a", "n_b", "at_a", "at_b"))
                    .otherwise(F.struct(F.col("n_b").alias("n_a"), F.col("n_a").alias("n_b"),
                                        F.col("at_b").alias("at_a"), F.col("at_a").alias("at_b"))).alias("s"))
            .groupBy("a", "b").agg(F.count("*").alias("both"), F.max("s.n_a").alias("n_a"), F.max("s.n_b").alias("n_b"),
                                   F.max("s.at_a").alias("at_a"), F.max("s.at_b").alias("at_b"))
            .where(f"(both + least(n_a - at_a, n_b - at_b) - 1) * {1 + threshold} >= {threshold} * (n_a + n_b) - 1e-6"))
    # All common places up to the end of the prefix that ends first are counted; beyond, at most the rest can follow.
    ends = sets.where("n > 0 and size(prefix) > 0").select(
        "doc_id", F.element_at("prefix", -1).alias("end"), (F.col("n") - F.size("prefix")).alias("after"))
    for side in ("a", "b"):
        rest = rest.join(ends.select(F.col("doc_id").alias(side), F.col("end").alias(f"end_{side}"),
                                     F.col("after").alias(f"after_{side}")), side)
    follow = F.least(F.when(F.col("end_a") <= F.col("end_b"), F.col("after_a")).otherwise(F.col("n_a") - F.col("at_a") - 1),
                     F.when(F.col("end_b") <= F.col("end_a"), F.col("after_b")).otherwise(F.col("n_b") - F.col("at_b") - 1))
    rest = rest.where((F.col("both") + follow) * (1 + threshold) >= F.lit(threshold) * (F.col("n_a") + F.col("n_b")) - 1e-6)
    more = _compare(docs, pin(rest), size, frequent, threshold)
    return _label_documents(sets.select("doc_id", "n", "mark"), connected_components(links.union(more)))
