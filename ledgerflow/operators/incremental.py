"""Maintain stored tables from deliveries, without rebuilding their history.

``load_movements`` brings sales and expenses into the stored fact: each calendar
month found in a delivery replaces that month.  ``merge_bank_feed`` keeps one row
per bank movement.  Both give the same table when a delivery is loaded again,
also after a load that was interrupted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import month_key
from ledgerflow.operators.dimensions import keep_count
from ledgerflow.operators.joins import lookup
from ledgerflow.operators.lineage import broadcast_if_small, join_path, pin_round
from ledgerflow.operators.movements import bank_movements
from ledgerflow.operators.numbering import number_rows
from ledgerflow.sources.stored import StoredTable


def counterparty_ids(spark: SparkSession, folder: str, names: DataFrame) -> DataFrame:
    """``entidad, entidad_id`` of all counterparties known so far, those new in ``names`` (``entidad``) included.

    The ids are stored in ``folder`` and never change.  New names follow the
    highest id in code-point order, null last.
    """
    table = StoredTable(spark, folder)
    known = table.read()
    names = names.select("entidad").distinct()
    if known is not None:
        names = names.join(known.select(F.col("entidad").alias("_known"), F.lit(True).alias("_has")),
                           F.col("entidad").eqNullSafe(F.col("_known")), "left_anti")
    first = 1 if known is None else (known.agg(F.max("entidad_id")).first()[0] or 0) + 1
    numbered = number_rows(names, [F.col("entidad").asc_nulls_last()], "entidad_id", start=first)
    fresh = keep_count(numbered, numbered.select("entidad", "entidad_id"))
    if known is not None and fresh.isEmpty():
        return known
    table.replace(fresh, F.lit(f"desde-{first:019d}"))
    return table.read()


def load_movements(spark: SparkSession, folder: str, movements: DataFrame, carga: int) -> DataFrame:
    """Load delivery number ``carga`` of ``movements`` into the fact stored in ``folder``; returns the stored fact.

    Repeated rows are kept.  Months that the delivery lacks are neither read nor
    written.  Counterparty ids are stored first: should the load end before the
    fact is published, the next one finds them and gives the same ids.
    """
    ids = counterparty_ids(spark, join_path(folder, "entidades"), movements)
    rows = lookup(movements, broadcast_if_small(ids), ["entidad"]).withColumn("carga", F.lit(carga).cast("int"))
    table = StoredTable(spark, join_path(folder, "movimientos"))
    table.replace(rows, month_key("fecha"))
    return table.read()


def _one_per_movement(rows: DataFrame) -> DataFrame:
    """The earliest delivery's values of each ``move_id``, and the latest delivery's time."""
    values = ("fecha", "descripcion", "tipo", "moneda", "monto", "recibido")
    return (rows.groupBy("move_id")
            .agg(F.min_by(F.struct(*values), F.struct("recibido")).alias("first"),
                 F.max("ultimo_recibido").alias("ultimo_recibido"))
            .select("move_id", "first.*", "ultimo_recibido"))


def _changes(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """The delivered movements that are new, or widen the stored times, with the month they were stored under (``_mes``)."""
    known = stored.select("move_id", F.col("recibido").alias("_primero"), F.col("ultimo_recibido").alias("_ultimo"),
                          month_key("fecha").alias("_mes"))
    first, last = F.col("recibido"), F.col("ultimo_recibido")
    # a missing time counts as the earliest, and never as the latest
    earlier = F.coalesce(first < F.col("_primero"), first.isNull() & F.col("_primero").isNotNull())
    later = F.coalesce(last > F.col("_ultimo"), last.isNotNull() & F.col("_ultimo").isNull())
    return (delivered.join(known, "move_id", "left")
            .where(F.col("_mes").isNull() | earlier | later).drop("_primero", "_ultimo"))


def merge_bank_feed(spark: SparkSession, folder: str, banco: DataFrame) -> DataFrame:
    """Merge a delivery of the bank feed into the table stored in ``folder``; returns the stored table.

    A movement has the values of its earliest delivery, in whatever order the
    deliveries come.  Only the months of movements that the delivery changes are
    rewritten: those that they fall in, and those under which they were stored before.
    """
    table = StoredTable(spark, folder)
    delivered = _one_per_movement(bank_movements(banco).withColumn("ultimo_recibido", F.col("recibido")))
    stored, before = table.read(), []
    if stored is not None:
        changed = pin_round(_changes(delivered, stored))
        months = changed.select(month_key("fecha").alias("mes")).union(changed.where("_mes is not null").select("_mes"))
        # one row for each calendar month
        before = [row.mes for row in months.distinct().collect()]
        if not before:
            return stored
        delivered = _one_per_movement(table.read(before).unionByName(changed.drop("_mes")))
    table.replace(delivered, month_key("fecha"), emptied=before)
    return table.read()
