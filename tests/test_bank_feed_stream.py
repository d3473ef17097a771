"""The deduplicated bank feed: one row per movement id, from its earliest delivery."""

import datetime as dt
import os

from ledgerflow.streaming import FEED_SCHEMA, start_dedup_ingest


def test_earliest_delivery_of_each_id_is_kept_by_a_built_in_state(spark, scratch_dir):
    def delivery(i, text, day):
        return f"B-{i}", "2025-01-02", text, "Débito", "CRC", "-1.50", dt.datetime(2025, 1, day)

    landing, target = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "target")
    rows = [delivery(i, text, day) for i in range(300) for text, day in (("again", 9), ("first", 3), ("first", 3), ("later", 5))]
    spark.createDataFrame(rows, FEED_SCHEMA).repartition(3).write.parquet(os.path.join(landing, "drop=0"))
    spark.createDataFrame([delivery(i, "repeat", 20) for i in range(200, 400)], FEED_SCHEMA).write.parquet(
        os.path.join(landing, "drop=1"))
    query = start_dedup_ingest(spark, landing, target, os.path.join(scratch_dir, "checkpoint"))
    query.awaitTermination()
    found = {row.move_id: row.descripcion for row in spark.read.parquet(target).collect()}
    assert spark.read.parquet(target).count() == len(found) == 400
    assert found == {f"B-{i}": "first" if i < 300 else "repeat" for i in range(400)}
    # a function called once for each id would take days on a large feed
    assert {state["operatorName"] for progress in query.recentProgress for state in progress["stateOperators"]} == {"dedupe"}


def test_state_has_few_partitions_whatever_the_session_shuffles_into(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    row = ("B-1", "2025-01-02", "fee", "Débito", "CRC", "-1.50", dt.datetime(2025, 1, 3))
    spark.createDataFrame([row], FEED_SCHEMA).write.parquet(landing)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        query = start_dedup_ingest(spark, landing, os.path.join(scratch_dir, "target"), os.path.join(scratch_dir, "checkpoint"))
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {state["numShufflePartitions"] for progress in query.recentProgress for state in progress["stateOperators"]} == {24}
