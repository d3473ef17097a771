"""Bank feed streams: deduplicated ingest and monthly cash flow.

Feed files land in a folder in delivery (``recibido``) order.  A movement can
be delivered again later with a new ``recibido``, or twice identically.

* ``first_deliveries`` keeps, per ``move_id``, the delivery with the earliest
  ``recibido``.  Within one micro-batch the earliest of an id's rows wins, and
  Spark's streaming ``dropDuplicates`` then remembers each id already emitted, so
  the result does not depend on how arrivals are cut into batches.  Output is
  append-only.
* The dedup query appends to a Parquet table through the file sink, whose
  commit log together with the checkpoint makes it exactly-once.
* The monthly cash flow streams from that deduplicated table, so a redelivery
  never counts twice, and aggregates per (month, currency) in update mode.
  Each micro-batch's updated rows are written to a new ``lote=<batch>/intento=<id>``
  folder (a replayed batch writes the same rows into another attempt folder,
  and nothing is deleted); the current value of a month is its row in the
  highest batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerflow.functions import SUM_MONEY, month_key
from ledgerflow.operators.lineage import join_path
from ledgerflow.operators.movements import bank_movements

FEED_SCHEMA = (
    "move_id string, fecha string, descripcion string, tipo string, moneda string, "
    "monto string, recibido timestamp_ntz"
)
MOVEMENT_SCHEMA = (
    "move_id string, fecha date, descripcion string, tipo string, moneda string, "
    "monto decimal(18,2), recibido timestamp_ntz"
)

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    The dedup state holds one entry per movement id ever seen, so it grows with
    the feed; RocksDB keeps it on local disk instead of the executor heap.  The
    provider is recorded in each query's checkpoint on its first start.
    """
    if spark.conf.get(STATE_STORE_KEY, DEFAULT_STATE_STORE) == DEFAULT_STATE_STORE:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)


# Fewest partitions of the streaming state, where the session allows as many.
MIN_STATE_PARTITIONS = 24
PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query whose state has about two partitions for each core, at most the session's shuffle partitions.

    Every micro-batch opens and commits the state of every partition, however few rows
    it has, so hundreds of partitions cost more than the rows do.  The number is recorded
    in the query's checkpoint on its first start.
    """
    use_rocksdb_state(spark)
    chosen = spark.conf.get(PARTITIONS_KEY)
    wanted = max(MIN_STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
    spark.conf.set(PARTITIONS_KEY, str(min(int(chosen), wanted)))
    try:
        return writer.start()  # the query keeps a copy of the settings
    finally:
        spark.conf.set(PARTITIONS_KEY, chosen)


def feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw feed rows from Parquet files landing in ``landing_dir``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _one_per_id(moves: pa.Table) -> pa.Table:
    """The row with the earliest ``recibido`` of each ``move_id``."""
    moves = moves.take(pc.sort_indices(moves, sort_keys=[("recibido", "ascending")])).combine_chunks()
    ids = pc.dictionary_encode(moves["move_id"].combine_chunks(), null_encoding="encode")
    return moves.take(np.unique(ids.indices.to_numpy(), return_index=True)[1])


def _earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per ``move_id`` of a partition; repeats are dropped as they pile up."""
    kept, fresh, rows = None, [], 0
    for batch in batches:
        fresh.append(batch)
        rows += batch.num_rows
        if rows > max(100_000, 0 if kept is None else kept.num_rows):
            kept, fresh, rows = _one_per_id(_joined(kept, fresh)), [], 0
    if kept is not None or fresh:
        yield from _one_per_id(_joined(kept, fresh)).to_batches(max_chunksize=10_000)


def _joined(kept: pa.Table | None, fresh: list[pa.RecordBatch]) -> pa.Table:
    return pa.Table.from_batches([*([] if kept is None else kept.to_batches()), *fresh])


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Typed movements, one per ``move_id``: its earliest delivery (append-only stream)."""
    together = bank_movements(feed).repartition("move_id")
    return together.mapInArrow(_earliest, MOVEMENT_SCHEMA).dropDuplicates(["move_id"])


def start_dedup_ingest(spark: SparkSession, landing_dir: str, target_dir: str, checkpoint_dir: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the dedup query appending first deliveries to the Parquet table ``target_dir``."""
    stream = first_deliveries(feed_stream(spark, landing_dir, max_files_per_trigger))
    writer = (
        stream.writeStream.format("parquet")
        .option("path", target_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _start(spark, writer)


def run_dedup_ingest(spark: SparkSession, landing_dir: str, target_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything that has landed, then return the deduplicated table."""
    query = start_dedup_ingest(spark, landing_dir, target_dir, checkpoint_dir, True, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(MOVEMENT_SCHEMA).parquet(target_dir)


def _monthly(moves: DataFrame) -> DataFrame:
    zero = F.lit(0).cast(SUM_MONEY)
    return moves.groupBy(month_key("fecha").alias("anio_mes"), "moneda").agg(
        F.coalesce(F.sum(F.when(F.col("monto") > 0, F.col("monto"))), zero).cast(SUM_MONEY).alias("entradas"),
        F.coalesce(-F.sum(F.when(F.col("monto") < 0, F.col("monto"))), zero).cast(SUM_MONEY).alias("salidas"),
        F.coalesce(F.sum("monto"), zero).cast(SUM_MONEY).alias("neto"))


def start_monthly_cash_flow(spark: SparkSession, movements_dir: str, target_dir: str, checkpoint_dir: str,
                            available_now: bool = True):
    """Start the monthly cash-flow query over the deduplicated movements table."""
    moves = spark.readStream.schema(MOVEMENT_SCHEMA).parquet(movements_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        batch.write.mode("errorifexists").parquet(join_path(target_dir, f"lote={batch_id:012d}", f"intento={attempt}"))

    writer = (
        _monthly(moves).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _start(spark, writer)


def read_monthly_cash_flow(spark: SparkSession, target_dir: str) -> DataFrame:
    """Current monthly cash flow: each (month, currency) row from its latest batch."""
    updates = spark.read.parquet(target_dir)
    latest = Window.partitionBy("anio_mes", "moneda").orderBy(F.col("lote").desc())
    return (
        updates.withColumn("_r", F.row_number().over(latest))
        .filter(F.col("_r") == 1)
        .select("anio_mes", "moneda", "entradas", "salidas", "neto")
    )


def run_monthly_cash_flow(spark: SparkSession, landing_dir: str, work_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the dedup table and the monthly cash flow up to date; return the cash flow."""
    movements_dir = join_path(work_dir, "movimientos")
    run_dedup_ingest(spark, landing_dir, movements_dir, join_path(work_dir, "_checkpoints", "dedup"),
                     max_files_per_trigger)
    target = join_path(work_dir, "flujo_mensual")
    query = start_monthly_cash_flow(spark, movements_dir, target, join_path(work_dir, "_checkpoints", "flujo"))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_monthly_cash_flow(spark, target)
