"""Monthly income, expense and profit over the movements table.

One ``groupBy`` with conditional sums: Spark aggregates partially on each
partition before the shuffle, so the shuffle carries one row per month (and
currency) per partition, whatever the skew of customers or suppliers.
Currencies are never converted; ``by=['moneda']`` keeps them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import SUM_MONEY, month_key


def _sum_where(cond, amount="monto"):
    return F.coalesce(F.sum(F.when(cond, F.col(amount))), F.lit(0)).cast(SUM_MONEY)


def monthly_totals(movements: DataFrame) -> DataFrame:
    """Sum and count of movements per (anio_mes, tipo), long form."""
    return movements.groupBy(month_key("fecha").alias("anio_mes"), "tipo").agg(
        F.sum("monto").cast(SUM_MONEY).alias("monto"),
        F.count(F.lit(1)).alias("movimientos"),
    )


def monthly_summary(movements: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Gasto, Ingreso and utilidad = Ingreso - Gasto per month (and ``by`` keys).

    Both columns are always present and 0 when a month has no such rows; a
    month with no movements at all is absent.
    """
    grouped = movements.groupBy(month_key("fecha").alias("anio_mes"), *by).agg(
        _sum_where(F.col("tipo") == "Gasto").alias("Gasto"),
        _sum_where(F.col("tipo") == "Ingreso").alias("Ingreso"),
    )
    return grouped.select(
        "anio_mes", *by, "Gasto", "Ingreso",
        (F.col("Ingreso") - F.col("Gasto")).cast(SUM_MONEY).alias("utilidad"),
    )
