"""Approximate nearest neighbours by cosine, over a neighbour graph.

NN-descent builds the graph: every vector starts with chance neighbours, and in
each round the neighbours of a vector, in both directions, are compared with one
another and keep the nearest they meet, until a round changes few of them; larger
tables need more rounds.  A query then walks the graph greedily: it holds its
nearest vectors so far, many more than it returns, looks at their neighbours, and
stops when no step brings a nearer one.  Both are Spark joins; no task holds more
than the neighbours of its own rows.

Equal vectors are one node, which stands for as many of its smallest ids as a
result can hold.  Vectors that are null, zero, or hold null or non-finite
components take no part, neither as queries nor as candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.scratch import free_shuffles_early
from ledgerflow.operators.lineage import pin, pin_round


def _nearest(frame: DataFrame, owner: str, n: int) -> DataFrame:
    """The ``n`` rows with the highest score of each owner, ties to the smaller id."""
    order = Window.partitionBy(owner).orderBy(F.desc("score"), "id")
    return frame.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n).drop("place")


def usable(vectors: DataFrame) -> DataFrame:
    """``id, vector`` rows that have a direction."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(finite & F.exists("vector", lambda x: x != 0))


def _matrix(lists: pa.Array) -> np.ndarray:
    """A list of vectors as rows of length 1."""
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def short_codes(nodes: DataFrame) -> DataFrame:
    """``id, code``: each vector's direction with one byte for a component, enough to build the graph."""
    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("vector")) if batch.num_rows else np.zeros((0, 1))
            rows = np.rint(rows / np.abs(rows).max(axis=1, keepdims=True, initial=1e-9) * 127).astype(np.int8)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([row.tobytes() for row in rows], pa.binary())],
                                             names=["id", "code"])

    return nodes.mapInArrow(shorten, "id long, code binary")


def compare_neighbours(groups: DataFrame, keep: int) -> DataFrame:
    """``owner, id, score``: for each member of a group, its nearest ``keep`` other members above its ``worst`` score.

    ``groups`` has lists ``ids, codes, worst``, whose length the graph's degree bounds.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, others, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
            for members, codes, worst in zip(*map(batch.column, ("ids", "codes", "worst"))):
                ids, worst = members.values.to_numpy(), worst.values.to_numpy()
                rows = np.frombuffer(b"".join(codes.as_py()), np.int8).reshape(len(ids), -1).astype(np.float32)
                rows /= np.linalg.norm(rows, axis=1, keepdims=True)
                near = rows @ rows.T
                np.fill_diagonal(near, -2)
                n = min(keep, len(ids) - 1)
                if n < 1:
                    continue
                at = np.argpartition(-near, n - 1, axis=1)[:, :n]
                score = np.take_along_axis(near, at, 1)
                row, column = np.nonzero(score > worst[:, None] + 1e-6)
                owners.append(ids[row])
                others.append(ids[at[row, column]])
                scores.append(score[row, column].astype(np.float64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (owners, others, scores)],
                                             names=["owner", "id", "score"])

    return groups.mapInArrow(compare, "owner long, id long, score double")


def _links(graph: DataFrame, degree: int) -> DataFrame:
    """``group, id``: the neighbours of each vector, and the nearest ``degree`` of those it is a neighbour of."""
    # A vector may be near to any number of others; the nearest of them bring its news.
    backward = _nearest(graph.select(F.col("id").alias("group"), F.col("owner").alias("id"), "score"), "group", degree)
    return graph.select(F.col("owner").alias("group"), "id").union(backward.select("group", "id")).distinct()


def neighbour_graph(codes: DataFrame, degree: int = 48, settled: float = 0.3, keep: int = 8, seed: int = 0) -> DataFrame:
    """``owner, id, score``: up to ``degree`` near vectors of each of ``codes`` (``id, code``).

    The rounds end when one replaces at most the share ``settled`` of the neighbours.
    """
    count = codes.count()

    def compared(members: DataFrame, worst: DataFrame, n: int) -> DataFrame:
        lists = (F.collect_list(column).alias(name) for column, name in (("id", "ids"), ("code", "codes"), ("worst", "worst")))
        known = codes.join(worst, "id", "left").withColumn("worst", F.coalesce("worst", F.lit(-2.0)))
        return compare_neighbours(members.join(known, "id").groupBy("group").agg(*lists), n)

    # Chance groups of about twice the degree give the first neighbours; two divisions connect the groups.
    nothing = codes.select("id", F.lit(-2.0).alias("worst")).limit(0)
    first, second = (compared(codes.select("id", F.pmod(F.xxhash64("id", F.lit(seed + i)),
                                                        F.lit(count // (2 * degree) + 1)).alias("group")),
                              nothing, degree // 2) for i in range(2))
    graph = pin_round(_nearest(first.union(second).groupBy("owner", "id").agg(F.max("score").alias("score")), "owner", degree))
    changed = 1.0
    while changed > settled:
        itself = codes.select(F.col("id").alias("group"), "id")
        worst = (graph.groupBy(F.col("owner").alias("id")).agg(F.min("score").alias("worst"), F.count("*").alias("n"))
                 .where(F.col("n") >= degree).drop("n"))
        found = compared(_links(graph, degree).union(itself), worst, keep).withColumn("new", F.lit(True))
        merged = (graph.withColumn("new", F.lit(False)).union(found).groupBy("owner", "id")
                  .agg(F.max("score").alias("score"), F.bool_and("new").alias("new")))
        marked = pin_round(_nearest(merged, "owner", degree))
        changed = marked.agg(F.avg(F.col("new").cast("int"))).first()[0] or 0.0
        graph = marked.drop("new")
    return graph


def _scores(pairs: DataFrame, queries: DataFrame, nodes: DataFrame) -> DataFrame:
    """``query, id, score`` for pairs of a query and a node, as cosines in double precision."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.einsum("ij,ij->i", _matrix(batch.column("asked")), _matrix(batch.column("vector"))) \
                if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("query"), batch.column("id"), pa.array(near)],
                                             names=["query", "id", "score"])

    return (pairs.join(queries.select("query", F.col("vector").alias("asked")), "query").join(nodes, "id")
            .select("query", "id", "asked", "vector").mapInArrow(score, "query long, id long, score double"))


def _look_around(frontier: DataFrame) -> DataFrame:
    """``query, id, score`` of the neighbours above the query's ``worst`` score.

    ``frontier`` has ``query, asked, worst`` and the lists ``ids, codes`` of one node's neighbours.
    """
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries, others, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
            worst = batch.column("worst").to_numpy()
            for i, (query, asked, ids, codes) in enumerate(zip(*map(batch.column, ("query", "asked", "ids", "codes")))):
                own = np.frombuffer(asked.as_py(), np.int8).astype(np.float32)
                rows = np.frombuffer(codes.as_py(), np.int8).reshape(-1, len(own)).astype(np.float32)
                score = (rows @ own / np.sqrt(np.einsum("ij,ij->i", rows, rows) * (own @ own))).astype(np.float64)
                near = np.flatnonzero(score > worst[i] + 1e-6)
                queries.append(np.full(len(near), query.as_py()))
                others.append(ids.values.to_numpy()[near])
                scores.append(score[near])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (queries, others, scores)],
                                             names=["query", "id", "score"])

    return frontier.select("query", "asked", "worst", "ids", "codes").mapInArrow(look, "query long, id long, score double")


def search(graph: DataFrame, codes: DataFrame, starts: DataFrame, degree: int = 48, width: int = 256) -> DataFrame:
    """``query, id``: the nearest ``width`` nodes that a greedy walk finds for each node of ``starts`` (``query``)."""
    around = pin_round(_links(graph, degree).join(codes, "id").groupBy(F.col("group").alias("from"))
                       .agg(F.collect_list(F.struct("id", "code")).alias("links"))
                       .select("from", F.col("links.id").alias("ids"),
                               F.aggregate("links.code", F.lit(b""), lambda joined, code: F.concat(joined, code)).alias("codes")))
    asked = pin_round(starts.join(codes.select(F.col("id").alias("query"), F.col("code").alias("asked")), "query"))
    held = asked.select("query", F.col("query").alias("id"), F.lit(1.0).alias("score"), F.lit(True).alias("new"))
    while not held.where("new").isEmpty():
        worst = held.groupBy("query").agg(F.when(F.count("*") >= width, F.min("score")).otherwise(-2.0).alias("worst"))
        frontier = (held.where("new").select("query", F.col("id").alias("from"))
                    .join(asked.join(worst, "query"), "query").join(around, "from"))
        merged = (held.withColumn("new", F.lit(False)).union(_look_around(frontier).withColumn("new", F.lit(True)))
                  .groupBy("query", "id").agg(F.max("score").alias("score"), F.bool_and("new").alias("new")))
        held = pin_round(_nearest(merged, "query", width))
    return held.select("query", "id")


def nearest_neighbours(vectors: DataFrame, asked: Column, n: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``n`` nearest other rows for each row of ``vectors`` where ``asked`` holds.

    ``vectors`` has ``vec_id, embedding``.
    """
    free_shuffles_early(vectors.sparkSession)
    rows = usable(vectors.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")))
    first = Window.partitionBy("vector").orderBy("id")
    ranked = pin(rows.withColumn("place", F.row_number().over(first)).where(F.col("place") <= n + 1))
    nodes = pin(ranked.where("place = 1").select("id", "vector"))
    members = ranked.join(nodes.withColumnRenamed("id", "node"), "vector").select("node", F.col("id").alias("vec_id"))
    queries = pin(rows.withColumnRenamed("id", "vec_id").where(asked)
                  .join(nodes.withColumnRenamed("id", "node"), "vector").select(F.col("vec_id").alias("id"), "node"))
    codes = pin(short_codes(nodes))
    # Equal queries walk once.  A node has at least one id, so n + 1 nodes give n others.
    walked = search(neighbour_graph(codes), codes, queries.select(F.col("node").alias("query")).distinct())
    near = _nearest(_scores(walked, nodes.withColumnRenamed("id", "query"), nodes), "query", n + 1)
    ids = _nearest(near.withColumnRenamed("id", "node").join(members, "node")
                   .select("query", F.col("vec_id").alias("id"), "score"), "query", n + 1)
    found = (queries.select(F.col("id").alias("query_id"), F.col("node").alias("query")).join(ids, "query")
             .where("id <> query_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))
