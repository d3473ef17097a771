"""The table reader: rows are dealt out whenever few splits hold them."""

import os

from pyspark.sql import functions as F

from ledgerflow.sources import read_table


def test_a_single_row_group_cut_into_many_splits_is_spread(spark, scratch_dir):
    spark.range(40_000).select(F.sha2(F.col("id").cast("string"), 256).alias("texto")).coalesce(1).write.parquet(
        os.path.join(scratch_dir, "gastos.parquet"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        as_read, spread = (read_table(spark, scratch_dir, "gastos", spread=s) for s in (False, True))
        assert as_read.rdd.getNumPartitions() >= 4
        sizes = [[r["count"] for r in t.groupBy(F.spark_partition_id()).count().collect()] for t in (as_read, spread)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sizes[0] == [40_000]
    assert sum(sizes[1]) == 40_000 and max(sizes[1]) < 20_000
