"""Receivables per aging bucket at each month end, from a few dated changes of each invoice.

An invoice is not compared with every month end.  It changes the totals only when
it opens, moves to the next bucket, is paid in part, or is settled, so each one
gives at most one row per bucket that it passes through, entering and leaving.
These changes are summed per month, and a running sum over the months (one row for
each month, currency and bucket) gives the balances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import SUM_MONEY, parse_iso_date, parse_money, strip_ws
from ledgerflow.operators.aging import BUCKET_EDGES, bucket_labels
from ledgerflow.operators.billing import resolved_due_date
from ledgerflow.operators.movements import distinct_rows
from ledgerflow.operators.reconciliation import first_bookings


def _open_balances(ventas: DataFrame, pagos: DataFrame, bank_moves: DataFrame) -> DataFrame:
    """Amounts that are open from the month end ``desde`` until before ``hasta`` (null: for good).

    A paid invoice is open until its first deposit; without one it never was.
    Others stay open, and each month's payments count against them from then on.
    """
    invoices = distinct_rows(
        ventas, invoice_id=F.col("invoice_id"), moneda=strip_ws("moneda"), vence=resolved_due_date(ventas),
        desde=F.last_day(parse_iso_date("fecha")), monto=parse_money("monto").cast(SUM_MONEY),
        pagada=F.coalesce(strip_ws("estado") == "Pagada", F.lit(False)))
    deposits = first_bookings(bank_moves).where("origen = 'Ventas'").select(
        F.col("documento").alias("invoice_id"), F.last_day("fecha_banco").alias("hasta"))
    settled = invoices.where("pagada").join(deposits, "invoice_id")
    others = invoices.where("not pagada")
    payments = (pagos.where("invoice_id is not null").groupBy("invoice_id", F.last_day("fecha").alias("_mes"))
                .agg(F.sum("monto").alias("_pagado")))
    reduced = others.join(payments, "invoice_id").withColumns({
        "desde": F.greatest("desde", "_mes"), "monto": (-F.col("_pagado")).cast(SUM_MONEY)})
    columns = ["moneda", "vence", "desde", "hasta", "monto", "facturas"]
    never = F.lit(None).cast("date")
    return (settled.withColumn("facturas", F.lit(1)).select(columns)
            .unionByName(others.withColumns({"hasta": never, "facturas": F.lit(1)}).select(columns))
            .unionByName(reduced.withColumns({"hasta": never, "facturas": F.lit(0)}).select(columns)))


def aging_trend(ventas: DataFrame, pagos: DataFrame, bank_moves: DataFrame, edges=BUCKET_EDGES) -> DataFrame:
    """Invoices and open balance per month end, currency and aging bucket, for the months that have sales dates.

    ``bank_moves`` holds one row per bank movement (``fecha, descripcion, monto``).
    Invoices without a due date are never overdue.
    """
    balances = _open_balances(ventas, pagos, bank_moves)
    # The first month end at which an invoice is more than ``edge`` days overdue.
    enters = [F.col("desde"), *(F.last_day(F.date_add("vence", edge + 1)) for edge in edges)]
    stays = []
    for i, label in enumerate(bucket_labels(edges)):
        first = F.greatest("desde", enters[i]) if i else enters[0]
        last = F.least("hasta", enters[i + 1]) if i < len(edges) else F.col("hasta")
        stay = F.struct(F.lit(label).alias("bucket"), first.alias("entra"), last.alias("sale"))
        stays.append(stay if not i else F.when(F.col("vence").isNotNull(), stay))
    passed = balances.select("moneda", "monto", "facturas", F.explode(F.array(*stays)).alias("s")).where(
        F.col("s").isNotNull() & (F.col("s.sale").isNull() | (F.col("s.entra") < F.col("s.sale"))))
    changes = F.array(F.struct(F.col("s.entra").alias("fin_mes"), F.lit(1).alias("signo")),
                      F.struct(F.col("s.sale").alias("fin_mes"), F.lit(-1).alias("signo")))
    last_month = ventas.select(F.max(F.last_day(parse_iso_date("fecha"))).alias("m")).scalar()
    monthly = (passed.select("moneda", "s.bucket", "monto", "facturas", F.explode(changes).alias("c"))
               .groupBy("moneda", "bucket", "c.fin_mes")
               .agg(F.sum(F.col("facturas") * F.col("c.signo")).alias("facturas"),
                    F.sum(F.col("monto") * F.col("c.signo")).alias("saldo"))
               .where(F.col("fin_mes") <= last_month))
    months = Window.partitionBy("moneda", "bucket").orderBy("fin_mes")
    running = monthly.select("moneda", "bucket", "fin_mes", F.sum("facturas").over(months).alias("facturas"),
                             F.sum("saldo").over(months).cast(SUM_MONEY).alias("saldo"),
                             F.lead("fin_mes").over(months).alias("_next"))
    # A balance holds until the month of the next change.
    until = F.coalesce(F.add_months("_next", -1), last_month)
    held = F.sequence(F.trunc("fin_mes", "month"), F.trunc(until, "month"), F.expr("interval 1 month"))
    return (running.where("facturas > 0").withColumn("_mes", F.explode(held))
            .select(F.last_day("_mes").alias("fin_mes"), "moneda", "bucket", "facturas", "saldo"))
