"""What keeps a task small on large ledgers: dealt rows, short CSV parts, and deliveries that change nothing."""

import datetime as dt
import os

from ledgerflow.operators import incremental
from ledgerflow.sources import csv, read_table, write_csv


def test_one_file_is_dealt_out_without_sorting_it(spark, scratch_dir):
    spark.range(1000).coalesce(1).write.parquet(os.path.join(scratch_dir, "ventas.parquet"))
    table = read_table(spark, scratch_dir, "ventas")
    assert "RoundRobin" not in table._jdf.queryExecution().executedPlan().toString()
    sizes = [len(rows) for rows in table.rdd.glom().collect()]
    assert sum(sizes) == 1000 and len(sizes) == 4 and min(sizes) > 150
    assert sorted(row.id for row in table.collect()) == list(range(1000))


def test_csv_parts_hold_a_bounded_number_of_rows(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(csv, "MAX_ROWS_PER_PART", 10)
    target = os.path.join(scratch_dir, "export")
    write_csv(spark.range(35).coalesce(1), target)
    assert len([name for name in os.listdir(target) if name.endswith(".csv")]) == 4
    assert sorted(int(row.id) for row in csv.read_csv_text(spark, target).collect()) == list(range(35))


def test_a_delivery_that_changes_nothing_writes_nothing(spark, scratch_dir):
    row = ("B-1", "2025-01-02", "fee", "Débito", "CRC", "-1.50", dt.datetime(2025, 1, 3))
    feed = spark.createDataFrame(
        [row], "move_id string, fecha string, descripcion string, tipo string, moneda string, monto string, recibido timestamp_ntz")
    first = incremental.merge_bank_feed(spark, scratch_dir, feed).collect()
    files = sorted(os.listdir(scratch_dir))
    assert incremental.merge_bank_feed(spark, scratch_dir, feed).collect() == first
    assert sorted(os.listdir(scratch_dir)) == files
