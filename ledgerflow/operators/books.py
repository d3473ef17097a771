"""Double-entry books: sales, expenses and bank movements as postings to accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import SUM_MONEY, month_key, parse_iso_date, parse_money, strip_ws
from ledgerflow.operators.movements import distinct_rows
from ledgerflow.operators.reconciliation import document_origin


def postings(ventas: DataFrame, gastos: DataFrame, bank_moves: DataFrame) -> DataFrame:
    """``fecha, moneda, cuenta, importe``: signed postings (debit positive) that add up to 0 for each document."""
    monto, zero = F.col("monto"), F.lit(0).cast("decimal(18,2)")
    common = {"fecha": parse_iso_date("fecha"), "moneda": strip_ws("moneda"), "monto": parse_money("monto")}
    tax = F.coalesce(parse_money("impuesto"), zero)
    origin = document_origin(F.col("descripcion"))
    counter = F.when(origin == "Ventas", "Clientes").when(origin == "Gastos", "Proveedores").otherwise("Comisiones Bancarias")

    def entries(rows: DataFrame, *lines) -> DataFrame:
        """One posting for each (account, amount) of each row."""
        pairs = [F.struct(account.alias("cuenta"), amount.cast("decimal(20,2)").alias("importe")) for account, amount in lines]
        return rows.select("fecha", "moneda", F.explode(F.array(*pairs)).alias("a")).select("fecha", "moneda", "a.*")

    sales = distinct_rows(ventas, **common, impuesto=tax)
    return (entries(sales, (F.lit("Clientes"), monto), (F.lit("IVA"), -F.col("impuesto")), (F.lit("Ventas"), F.col("impuesto") - monto))
            .unionByName(entries(distinct_rows(gastos, **common), (F.lit("Gastos"), monto), (F.lit("Proveedores"), -monto)))
            .unionByName(entries(bank_moves, (F.lit("Banco"), monto), (counter, -monto))))


def trial_balance(entries: DataFrame) -> DataFrame:
    """Debits, credits and running balance per currency, account and month.

    Each account has a row for every month from its currency's first to last posting.
    """
    zero = F.lit(0).cast(SUM_MONEY)
    monthly = entries.groupBy("moneda", "cuenta", month_key("fecha").alias("anio_mes")).agg(
        F.coalesce(F.sum(F.when(F.col("importe") > 0, F.col("importe"))), zero).cast(SUM_MONEY).alias("debe"),
        F.coalesce(-F.sum(F.when(F.col("importe") < 0, F.col("importe"))), zero).cast(SUM_MONEY).alias("haber"))
    # One row per currency, account and month from here on.
    currency = Window.partitionBy("moneda")
    spans = monthly.withColumns({"_first": F.min("anio_mes").over(currency), "_last": F.max("anio_mes").over(currency)})
    days = [F.to_date(name, "yyyy-MM") for name in ("_first", "_last")]
    empty = (spans.select("moneda", "cuenta", "_first", "_last").distinct()
             .select("moneda", "cuenta", F.explode(F.sequence(*days, F.expr("interval 1 month"))).alias("mes"))
             .select("moneda", "cuenta", month_key("mes").alias("anio_mes"), zero.alias("debe"), zero.alias("haber")))
    full = monthly.unionByName(empty).groupBy("moneda", "cuenta", "anio_mes").agg(
        F.sum("debe").cast(SUM_MONEY).alias("debe"), F.sum("haber").cast(SUM_MONEY).alias("haber"))
    running = F.sum(F.col("debe") - F.col("haber")).over(Window.partitionBy("moneda", "cuenta").orderBy("anio_mes"))
    return full.withColumn("saldo", running.cast(SUM_MONEY))
