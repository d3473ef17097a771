"""Group words with the more frequent spellings that differ from them by one character.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  Such words share what lies before and after that character, so the
vocabulary is dealt into groups by where the character may lie: words of one
length, and those one shorter, that agree outside a region of their characters.
The region is halved until every group has at most ``CELLS`` characters there, so
no group grows with the vocabulary, whatever its words have in common.

Each group is a sorted list.  For every word the list is scanned onwards from the
word itself, with three diagonals of the edit matrix: the rows of a shared prefix
with the word before are kept, and as soon as a prefix is two edits away, all
words that share it are skipped.  Every near pair is found once.

Null and empty texts have no words.  Repeated documents count each time.  Ties
between equally frequent spellings go to the smaller one in code-point order.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.scratch import free_shuffles_early
from ledgerflow.operators.lineage import broadcast_if_small, pin, pin_round

# Characters that one scan holds.
CELLS = 1 << 20


def count_words(docs: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """``word, n``: runs of Latin letters in ``docs`` (``text``), A-Z lower-cased, of some length and frequency."""
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{shortest},}}"), F.lit(0))
    lower = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return (docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
            .groupBy(lower.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def near_pairs(words: np.ndarray, sizes: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of the words of one group that are exactly one edit apart, each pair once.

    ``words`` holds one row of code points for each word, padded with 0 to a
    common width; rows are sorted by ``group``, then by their code points.
    """
    n, width = words.shape
    shared = np.zeros(n + 1, np.int64)  # with the word before; -1 where a group begins
    equal = (words[1:] == words[:-1]) & (words[1:] > 0)
    shared[1:n] = np.where(group[1:] == group[:-1], np.logical_and.accumulate(equal, axis=1).sum(axis=1), -1)
    shared[[0, n]] = -1
    # after[i, d]: the next word that does not share d + 1 characters with word i
    after = np.full((n + 1, width), n, np.int32)
    place = np.arange(n + 1, dtype=np.int32)
    for depth in range(width):
        stops = np.where(shared <= depth, place, n)
        after[:-1, depth] = np.minimum.accumulate(stops[::-1])[::-1][1:]
    # rows[q, d]: edits between d characters of the word at hand and d - 1, d, d + 1 characters of word q
    rows = np.tile(np.array([1, 0, 1], np.int8), (n, width + 1, 1))
    padded = np.zeros((n, width + 2), words.dtype)
    padded[:, 1:-1] = words
    query = np.flatnonzero(shared[1:] >= 0)
    word, found = query + 1, [np.zeros((2, 0), np.int64)]
    depth = shared[word]
    while len(query):
        # A finished word is near if the last row says so for the whole of word q.
        ended = depth == sizes[word]
        gap = sizes[query] - depth
        hit = ended & (np.abs(gap) <= 1)
        hit[hit] = rows[query[hit], depth[hit], gap[hit] + 1] == 1
        found.append(np.stack([query[hit], word[hit]]))
        # The next row, from the one above; a place beyond word q equals no character.
        on = np.flatnonzero(~ended)
        q, d = query[on], depth[on]
        above, character = rows[q, d], words[word[on], d]
        low = np.minimum(above[:, 0] + (padded[q, d] != character), above[:, 1] + 1)
        same = np.minimum(np.minimum(above[:, 1] + (padded[q, d + 1] != character), above[:, 2] + 1), low + 1)
        high = np.minimum(above[:, 2] + (padded[q, d + 2] != character), same + 1)
        rows[q, d + 1] = np.minimum(np.stack([low, same, high], axis=1), 2)
        alive = np.zeros(len(query), dtype=bool)
        alive[on] = np.minimum(np.minimum(low, same), high) <= 1
        skip = after[word, np.minimum(depth, width - 1)]
        word = np.where(ended, word + 1, np.where(alive, word, skip))
        depth = np.where(alive, depth + 1, shared[word])
        going = depth >= 0
        query, word, depth = query[going], word[going], depth[going]
    return tuple(np.concatenate(found, axis=1))


def _pairs(table: pa.Table) -> pa.RecordBatch:
    """The near words of each word, from rows of whole groups in order."""
    parts, full, following = table.column("part").to_pylist(), *(table.column(name).to_numpy() for name in ("width", "next"))
    sizes = np.array([len(part) for part in parts])
    width = int(full.max())
    words = np.zeros((len(parts), width), np.uint32)
    words[np.arange(width) < sizes[:, None]] = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
    one, two = near_pairs(words, sizes, _groups(table))
    longer = np.where(sizes[one] >= sizes[two], one, two)
    shorter = one + two - longer
    # Two words of the shorter length meet in a group of their own.  If the longer word goes on with the
    # character that it has too many, that character may as well lie in the next region, which has the pair too.
    last = sizes[longer] - 1
    ahead = np.where(np.arange(width) < last[:, None], words[longer] == words[shorter], True).all(axis=1)
    ahead &= (sizes[shorter] == last) & (words[longer, last] == following[longer])
    keep = (sizes[longer] == full[longer]) & ~ahead
    one, two = np.concatenate([one[keep], two[keep]]), np.concatenate([two[keep], one[keep]])
    names = table.select(["word", "n"])
    return pa.RecordBatch.from_arrays([column.combine_chunks() for rows in (one, two) for column in names.take(rows).columns],
                                      names=["word", "n", "near", "near_n"])


def _groups(table: pa.Table) -> np.ndarray:
    return table.column("key").combine_chunks().dictionary_encode().indices.to_numpy()


def _scan(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Near words within the groups of a partition; whole groups are held until they have ``limit`` characters."""
    held: list[pa.RecordBatch] = []
    cells = 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            cells += batch.num_rows * batch.column("width")[-1].as_py()
        if cells < limit:
            continue
        table = pa.Table.from_batches(held)
        groups = _groups(table)
        end = int(np.searchsorted(groups, groups[-1]))  # the last group may go on
        if end:
            yield _pairs(table.slice(0, end))
        held = table.slice(end).to_batches()
        cells = sum(rest.num_rows for rest in held) * int(table.column("width")[-1].as_py())
    if held:
        yield _pairs(pa.Table.from_batches(held))


def _dealt(words: DataFrame, cells: int) -> DataFrame:
    """Each word once for every region in which it may differ, with the key of its group there."""
    # ``size`` is that of a pair's longer word; it may have one character more than the word.
    rows = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("size"),
                        F.lit(0).alias("low"))
    rows = _halved(rows.withColumn("width", F.col("size")))
    dealt = None
    while True:
        # At most one group for so many characters of the vocabulary.
        large = pin(rows.groupBy("key", "width").agg(F.count(F.lit(1)).alias("members"))
                    .where((F.col("members") * F.col("width") > cells) & (F.col("width") > 1)).select("key"))
        if large.isEmpty():
            return rows if dealt is None else dealt.unionByName(rows)
        large = broadcast_if_small(large)
        small = rows.join(large, "key", "left_anti")
        dealt = small if dealt is None else dealt.unionByName(small)
        rows = _halved(rows.join(large, "key", "left_semi"))


def _halved(rows: DataFrame) -> DataFrame:
    """Both halves of each row's region: ``width`` characters of the longer word after the first ``low``."""
    half = F.floor(F.col("width") / 2).cast("int")
    halves = F.array(F.struct("low", half.alias("width")),
                     F.struct((F.col("low") + half).alias("low"), (F.col("width") - half).alias("width")))
    rows = rows.select("word", "n", "size", F.explode(halves).alias("half")).select("word", "n", "size", "half.*")
    after = F.col("size") - F.col("low") - F.col("width")
    return rows.withColumn("key", F.concat_ws("\n", F.col("width").cast("string"), F.substring("word", F.lit(1), F.col("low")),
                                              F.right("word", after)))


def near_words(words: DataFrame, cells: int = CELLS) -> DataFrame:
    """``word, n, near, near_n``: all pairs of ``words`` (``word, n``, distinct) one edit apart, in both directions."""
    after = F.col("size") - F.col("low") - F.col("width")
    part = F.substring("word", F.col("low") + 1, F.length("word") - F.col("low") - after)
    return (_dealt(words, cells)
            .select("word", "n", "key", "width", part.alias("part"), F.ascii(F.right("word", after)).alias("next"))
            .repartition("key").sortWithinPartitions("width", "key", "part")
            .mapInArrow(partial(_scan, limit=cells), "word string, n long, near string, near_n long"))


def group_spellings(words: DataFrame, times: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (``word, n``, distinct).

    ``form`` is the most frequent near word if it is at least ``times`` as
    frequent as the word, else null; ``root`` is where the forms lead in the end.
    """
    free_shuffles_early(words.sparkSession)
    words = pin(words.select("word", "n"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                                 F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    often = -F.col("best.col1") >= F.col("n") * times
    forms = pin(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, F.col("best.near")).alias("form"), F.when(often, -F.col("best.col1")).alias("form_n")))
    # A form is more frequent by ``times``, so chains are short, and each step doubles the links followed.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = pin_round(roots.join(onward, "root", "left").select("word", "root", "further"))
        roots = steps.select("word", F.coalesce("further", "root").alias("root"))
        if steps.where("further is not null").isEmpty():
            break
    return (forms.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
