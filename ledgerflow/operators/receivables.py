"""Receivables indicators per currency, and receivables derived from sales and payments.

All indicators take an aged receivables table (``receivables_aging_at``) and
never add currencies together.  Top-k rankings are ``row_number`` filters, which
Spark limits per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import MONEY, SUM_MONEY, parse_iso_date, parse_money, percent, strip_ws
from ledgerflow.operators.billing import resolved_due_date

# Hash groups in which the debtors of a currency are ranked.
DEBTOR_GROUPS = 64


def _money_sum(col, cond=None):
    value = F.col(col) if cond is None else F.when(cond, F.col(col))
    return F.coalesce(F.sum(value), F.lit(0)).cast(SUM_MONEY)


def aging_summary(aged: DataFrame) -> DataFrame:
    """Invoices, balance and share of the currency's balance per (moneda, bucket)."""
    per_bucket = aged.groupBy("moneda", "bucket").agg(
        F.count(F.lit(1)).alias("facturas"), F.sum("saldo").cast(SUM_MONEY).alias("saldo"))
    total = F.sum("saldo").over(Window.partitionBy("moneda"))
    # the window runs over at most five buckets per currency
    return per_bucket.select(
        "moneda", "bucket", "facturas", "saldo", percent(F.col("saldo"), total).alias("participacion"))


def receivables_balance(aged_cxc: DataFrame) -> DataFrame:
    """Invoice count and sums of invoice, paid and balance amounts per currency.

    ``aged_cxc`` carries ``monto_factura`` and ``pagado`` as well as ``saldo``.
    """
    return aged_cxc.groupBy("moneda").agg(
        F.count(F.lit(1)).alias("facturas"),
        F.sum("monto_factura").cast(SUM_MONEY).alias("monto_factura"),
        F.sum("pagado").cast(SUM_MONEY).alias("pagado"),
        F.sum("saldo").cast(SUM_MONEY).alias("saldo"),
    )


def overdue_share(aged: DataFrame) -> DataFrame:
    """Balance past due, total balance and their percentage per currency."""
    out = aged.groupBy("moneda").agg(
        _money_sum("saldo", F.col("dias_vencidos") > 0).alias("vencido"),
        F.sum("saldo").cast(SUM_MONEY).alias("total"),
    )
    return out.withColumn("pct_vencido", percent(F.col("vencido"), F.col("total")))


def overdue_severity(aged: DataFrame) -> DataFrame:
    """Percentage of the balance more than 30 and more than 90 days past due."""
    out = aged.groupBy("moneda").agg(
        _money_sum("saldo", F.col("dias_vencidos") > 30).alias("_v30"),
        _money_sum("saldo", F.col("dias_vencidos") > 90).alias("_v90"),
        F.sum("saldo").alias("_total"),
    )
    return out.select(
        "moneda",
        percent(F.col("_v30"), F.col("_total")).alias("pct_30"),
        percent(F.col("_v90"), F.col("_total")).alias("pct_90"),
    )


def debt_measures(aged: DataFrame, n: int = 3) -> DataFrame:
    """Per currency: overdue balance, balance of the ``n`` largest debtors, and total balance."""
    debtors = aged.groupBy("moneda", "cliente").agg(
        F.sum("saldo").alias("saldo"), _money_sum("saldo", F.col("dias_vencidos") > 0).alias("_overdue"))
    # Each task ranks the debtors of one hash group, so a currency with most debtors is spread as well.
    order = [F.col("saldo").desc(), F.col("cliente").asc_nulls_last()]
    some = Window.partitionBy("moneda", F.pmod(F.xxhash64("cliente"), F.lit(DEBTOR_GROUPS))).orderBy(*order)
    ranked = debtors.withColumn("_place", F.row_number().over(some))
    first = F.sort_array(F.collect_list(F.when(F.col("_place") <= n, F.col("saldo"))), asc=False)
    sums = ranked.groupBy("moneda").agg(
        F.sum("_overdue").cast(SUM_MONEY).alias("vencido"), F.slice(first, 1, n).alias("_first"), F.sum("saldo").cast(SUM_MONEY).alias("total"))
    largest = F.aggregate("_first", F.lit(0).cast(SUM_MONEY), lambda total, saldo: (total + saldo).cast(SUM_MONEY))
    return sums.select("moneda", "vencido", largest.alias("mayores"), "total")


def top_customer_concentration(aged: DataFrame, n: int = 3) -> DataFrame:
    """Balance of the ``n`` largest debtors, total balance and their share, per currency."""
    out = debt_measures(aged, n).select("moneda", F.col("mayores").alias("top3"), "total")
    return out.withColumn("pct_top3", percent(F.col("top3"), F.col("total")))


def receivables_by_customer(aged: DataFrame) -> DataFrame:
    """Each customer's balance split across the five aging buckets, per currency."""
    buckets = (("No vencido", "no_vencido"), ("1-30", "d1_30"), ("31-60", "d31_60"),
               ("61-90", "d61_90"), ("90+", "d90_mas"))
    return aged.groupBy("moneda", "cliente").agg(
        F.count(F.lit(1)).alias("facturas"),
        F.sum("saldo").cast(SUM_MONEY).alias("saldo"),
        *[_money_sum("saldo", F.col("bucket") == label).alias(name) for label, name in buckets],
    )


def payments_by_invoice(pagos: DataFrame) -> DataFrame:
    """Sum of applied payments per invoice id; unapplied payments are ignored."""
    return (
        pagos.filter(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(F.sum("monto").cast(SUM_MONEY).alias("pagado"))
    )


def open_receivables(ventas: DataFrame, pagos: DataFrame) -> DataFrame:
    """Unpaid invoices (distinct sales rows not 'Pagada') with paid amount and balance."""
    unpaid = ventas.distinct().filter(~strip_ws("estado").eqNullSafe(F.lit("Pagada")))
    inv = unpaid.select(
        "invoice_id",
        parse_iso_date("fecha").alias("fecha_emision"),
        resolved_due_date(unpaid).alias("fecha_vencimiento"),
        "cliente",
        "moneda",
        parse_money("monto").cast(MONEY).alias("monto_factura"),
    )
    paid = payments_by_invoice(pagos).withColumnRenamed("invoice_id", "_inv")
    joined = inv.join(paid, inv["invoice_id"] == paid["_inv"], "left")
    pagado = F.coalesce(F.col("pagado"), F.lit(0)).cast(SUM_MONEY)
    return joined.select(
        "invoice_id", "fecha_emision", "fecha_vencimiento", "cliente", "moneda", "monto_factura",
        pagado.alias("pagado"),
        (F.col("monto_factura") - pagado).cast(SUM_MONEY).alias("saldo"),
        F.when(pagado > 0, "Parcial").otherwise("Pendiente").alias("estado"),
    )


def receivables_reconciliation(cxc: DataFrame, open_recv: DataFrame, pagos: DataFrame) -> DataFrame:
    """Snapshot balance against derived balance per invoice, with a verdict.

    ``estado``: solo_cxc, solo_ventas, coincide or difiere.
    """
    snap = cxc.select(
        F.col("invoice_id").alias("_sid"),
        parse_money("saldo").cast(SUM_MONEY).alias("saldo_cxc"),
        parse_money("pagado").cast(MONEY).alias("pagado_cxc"),
    )
    derived = open_recv.groupBy("invoice_id").agg(
        F.sum("saldo").cast(SUM_MONEY).alias("saldo_calculado")).withColumnRenamed("invoice_id", "_did")
    both = snap.join(derived, snap["_sid"] == derived["_did"], "full")
    both = both.withColumn("invoice_id", F.coalesce("_sid", "_did"))
    paid = payments_by_invoice(pagos).withColumnRenamed("invoice_id", "_pid")
    both = both.join(paid, both["invoice_id"] == paid["_pid"], "left")
    estado = (
        F.when(F.col("_did").isNull(), "solo_cxc")
        .when(F.col("_sid").isNull(), "solo_ventas")
        .when(F.col("saldo_cxc") == F.col("saldo_calculado"), "coincide")
        .otherwise("difiere")
    )
    return both.select(
        "invoice_id", "saldo_cxc", "saldo_calculado", "pagado_cxc",
        F.coalesce(F.col("pagado"), F.lit(0)).cast(SUM_MONEY).alias("pagado_pagos"),
        estado.alias("estado"),
    )
