"""Warnings about single expenses: probable double payments and unusual amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import MONEY, parse_iso_date, parse_money, strip_ws
from ledgerflow.operators.joins import lookup

EXPENSE = ("expense_id", "fecha", "proveedor", "moneda", "monto")


def supplier_expenses(gastos: DataFrame) -> DataFrame:
    """Distinct expenses with a supplier name and a positive amount; repeated rows count once."""
    return (gastos.select("expense_id", parse_iso_date("fecha").alias("fecha"), strip_ws("proveedor").alias("proveedor"),
                          strip_ws("moneda").alias("moneda"), parse_money("monto").cast(MONEY).alias("monto"))
            .where("monto > 0 and proveedor <> ''").distinct())


def double_payment_suspects(expenses: DataFrame, dias: int = 7) -> DataFrame:
    """Expenses that follow an equal one, under another id, within ``dias`` days.

    Equal means the same supplier, currency and amount.  Each expense is compared
    with its direct predecessor by date, then id.  That one lies in the same
    stretch of ``dias`` days or is the last of the stretch before, so groups are
    cut into such stretches, each of which gets the last expense before it: a
    supplier with any number of equal payments is spread over many tasks.
    """
    group = ["proveedor", "moneda", "monto"]
    cut = expenses.withColumn("_tramo", F.floor(F.unix_date("fecha") / dias).cast("int"))
    before = (cut.groupBy(*group, "_tramo").agg(F.max(F.struct("fecha", "expense_id")).alias("_last"))
              .select(*group, (F.col("_tramo") + 1).alias("_tramo"), "_last.fecha", "_last.expense_id", F.lit(False).alias("_own")))
    order = Window.partitionBy(*group, "_tramo").orderBy("fecha", "expense_id")
    previous = cut.withColumn("_own", F.lit(True)).unionByName(before).withColumns({
        "anterior_id": F.lag("expense_id").over(order), "_antes": F.lag("fecha").over(order)})
    days = F.datediff("fecha", "_antes")
    return (previous.where(F.col("_own") & (F.col("anterior_id") != F.col("expense_id")) & (days <= dias))
            .select(*EXPENSE, "anterior_id", days.alias("dias_entre")))


def expense_outliers(expenses: DataFrame, factor: int = 10, minimo: int = 10) -> DataFrame:
    """Expenses of more than ``factor`` times their supplier's median amount in that currency.

    Suppliers with fewer than ``minimo`` expenses are left out.  The median is exact.
    Amounts are counted first, so a supplier's window holds its distinct amounts only.
    """
    group = ["proveedor", "moneda"]
    amounts = expenses.groupBy(*group, "monto").agg(F.count(F.lit(1)).alias("_n"))
    window = Window.partitionBy(*group)
    ranked = amounts.select(*group, "monto", F.sum("_n").over(window.orderBy("monto")).alias("_upto"),
                            F.sum("_n").over(window).alias("_all"))
    # The two middle places, which are one and the same for an odd number.
    middle = [F.min(F.when(F.col("_upto") >= place, F.col("monto")))
              for place in (F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1)]
    medians = ranked.where(F.col("_all") >= minimo).groupBy(*group).agg(
        ((middle[0] + middle[1]).cast("decimal(21,3)") * F.lit("0.5").cast("decimal(2,1)")).cast("decimal(18,3)").alias("mediana"))
    return (lookup(expenses, medians, group, "inner").where(F.col("monto") > F.col("mediana") * factor)
            .select(*EXPENSE, "mediana", (F.col("monto").cast("double") / F.col("mediana").cast("double")).alias("veces")))
