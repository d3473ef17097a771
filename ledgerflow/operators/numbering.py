"""Dense, gapless numbering of rows in a sort order, without a single-task window.

A global ``row_number()`` pulls every row into one partition.  Here the rows are
range-partitioned and sorted by Spark, each row is tagged with its partition
and its position inside it, and the tagged rows are pinned with a checkpoint
(range bounds are sampled, so a recomputation could split rows differently).
The row count of each partition, one small row per partition, comes back to
the driver; the running offsets become an array literal indexed by partition,
so numbering is a narrow projection with no further shuffle or join.  Numbers
are exactly ``start .. start+n-1`` whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.lineage import pin, remember_rows

_PART = "__part"
_SEQ = "__seq"


def number_rows(df: DataFrame, order: list[Column], id_col: str, start: int = 1,
                keep: Callable[[DataFrame], DataFrame] = pin) -> DataFrame:
    """``df`` with ``id_col`` = position in ``order`` (ties in any order), from ``start``.

    The result is pinned, so it can be joined or counted repeatedly at no extra cost.
    ``keep`` pins it: by a checkpoint, or by writing and rereading a table.
    """
    tagged = keep(
        df.orderBy(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_SEQ, F.monotonically_increasing_id())
    )
    # one row per partition: bounded by the shuffle partition count, not the data
    sizes = dict(tagged.groupBy(_PART).count().collect())
    parts = max(sizes, default=-1) + 1
    counts = [sizes.get(p, 0) for p in range(parts)]
    offsets = [0, *accumulate(counts)][:parts] or [0]
    # monotonically_increasing_id = (partition index << 33) + position in partition
    local = F.col(_SEQ) - F.shiftleft(F.col(_PART).cast("long"), 33)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col(_PART) + 1)
    numbered = tagged.withColumn(id_col, (offset + local + F.lit(start)).cast("long")).drop(_PART, _SEQ)
    return remember_rows(numbered, sum(counts))
