"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.lineage import pin_round


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); the component is its smallest node.

    Each round gives a node the smallest label next to it and then that label's
    own label, so long chains shrink by halves.  Rounds end when nothing changes.
    """
    both = pin_round(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = pin_round(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                       .select("node", F.least("node", "b").alias("component")))
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        lowered = labels.join(near, "node").select("node", F.col("component").alias("old"),
                                                   F.least("component", "near").alias("component"))
        jump = lowered.select(F.col("node").alias("component"), F.col("component").alias("further"))
        new = pin_round(lowered.join(jump, "component", "left")
                        .select("node", "old", F.coalesce("further", "component").alias("component")))
        labels = new.select("node", "component")
        if new.where("component <> old").isEmpty():
            return labels
