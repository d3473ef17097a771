"""What the books expect: future bank balances, and contract charges that never reached the ledgers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import SUM_MONEY, month_key, parse_iso_date, parse_money, strip_ws
from ledgerflow.operators.aging import aged_receivables
from ledgerflow.operators.billing import recurring_schedule


def liquidity_projection(bank_moves: DataFrame, cxc: DataFrame, contratos: DataFrame,
                         corte: dt.date, meses: int = 6) -> DataFrame:
    """Each currency's expected cash flow and bank balance for the ``meses`` months after ``corte``.

    Receivables are expected when they fall due, contracts on their billing days.
    Receivables that were due by ``corte``, or have no due date, are not counted on.
    ``bank_moves`` holds one row per movement; the balance starts from those up to ``corte``.
    """
    after = F.add_months(F.trunc(F.lit(corte), "month"), F.lit(1))
    first, last = bank_moves.sparkSession.range(1).select(
        after, F.last_day(F.add_months(after, meses - 1))).first()

    def flow(rows: DataFrame, month, **amounts) -> DataFrame:
        """Rows of one source in the common shape; a null month only makes the currency known."""
        return rows.select(strip_ws("moneda").alias("moneda"), month.alias("anio_mes"),
                           *[amounts.get(name, F.lit(None)).cast(SUM_MONEY).alias(name)
                             for name in ("apertura", "cobros", "ingresos_fijos", "gastos_fijos")])

    none = F.lit(None).cast("string")
    due = F.col("fecha_vencimiento")
    charges = recurring_schedule(contratos, first, last)
    flows = (
        flow(bank_moves, none, apertura=F.when(F.col("fecha") <= F.lit(corte), F.col("monto")))
        .unionByName(flow(aged_receivables(cxc, corte), F.when(due.between(first, last) & (due > F.lit(corte)), month_key(due)),
                          cobros=F.col("saldo")))
        .unionByName(flow(charges, month_key("fecha"), ingresos_fijos=F.when(F.col("tipo") == "Ingreso", F.col("monto")),
                          gastos_fijos=F.when(F.col("tipo") == "Gasto", F.col("monto"))))
        .unionByName(flow(contratos, none))
        .groupBy("moneda", "anio_mes")
        .agg(*[F.sum(name).alias(name) for name in ("apertura", "cobros", "ingresos_fijos", "gastos_fijos")]))
    # From here on there is one row per currency and month.  Each currency's row without a month brings all of its months.
    months = F.transform(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month")), lambda day: F.date_format(day, "yyyy-MM"))
    calendar = flows.groupBy("moneda").agg(F.sum("apertura").alias("apertura")).withColumn("anio_mes", F.explode(months))
    zero = F.lit(0).cast(SUM_MONEY)
    parts = [F.sum(F.coalesce(F.col(name), zero)).cast(SUM_MONEY).alias(name) for name in ("cobros", "ingresos_fijos", "gastos_fijos")]
    monthly = (flows.where("anio_mes is not null").select("moneda", "anio_mes", zero.alias("apertura"), "cobros", "ingresos_fijos", "gastos_fijos")
               .unionByName(calendar.select("moneda", "anio_mes", "apertura", *[zero.alias(name) for name in ("cobros", "ingresos_fijos", "gastos_fijos")]))
               .groupBy("moneda", "anio_mes").agg(F.sum("apertura").alias("apertura"), *parts))
    neto = (F.col("cobros") + F.col("ingresos_fijos") - F.col("gastos_fijos")).cast(SUM_MONEY)
    running = F.sum("neto").over(Window.partitionBy("moneda").orderBy("anio_mes"))
    return monthly.withColumn("neto", neto).select(
        "moneda", "anio_mes", "cobros", "ingresos_fijos", "gastos_fijos", "neto",
        (F.coalesce("apertura", zero) + running).cast(SUM_MONEY).alias("saldo"))


def missing_contract_charges(contratos: DataFrame, ventas: DataFrame, gastos: DataFrame,
                             desde: dt.date, hasta: dt.date) -> DataFrame:
    """Months in which a counterparty has fewer documents than charges agreed for an item.

    A document covers an item if its text is the item's or continues it with
    ``' - '`` and a note.  Such a text is cut at each ``' - '``, so the join is by
    equality.  Amounts need not agree, and repeated ledger rows count once.
    """
    keys = ["tipo", "entidad", "concepto", "moneda", "anio_mes"]
    charges = (recurring_schedule(contratos, desde, hasta)
               .select("tipo", *[strip_ws(name).alias(name) for name in ("entidad", "concepto", "moneda")],
                       month_key("fecha").alias("anio_mes"), "monto")
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("cargos"), F.sum("monto").cast(SUM_MONEY).alias("esperado")))

    def documents(ledger: DataFrame, tipo: str, document: str, name: str, item: str) -> DataFrame:
        return (ledger.where(parse_money("monto") > 0)
                .select(F.lit(tipo).alias("tipo"), strip_ws(name).alias("entidad"), strip_ws(item).alias("_texto"),
                        strip_ws("moneda").alias("moneda"), month_key(parse_iso_date("fecha")).alias("anio_mes"),
                        F.col(document).alias("_documento")))

    pieces = F.split("_texto", " - ", -1)
    starts = F.transform(F.sequence(F.lit(1), F.size(pieces)), lambda n: F.array_join(F.slice(pieces, 1, n), " - "))
    items = charges.select(*keys).distinct()
    found = (documents(ventas, "Ingreso", "invoice_id", "cliente", "producto")
             .unionByName(documents(gastos, "Gasto", "expense_id", "proveedor", "concepto"))
             .where("_texto is not null")
             .join(charges.select("tipo", "entidad", "moneda", "anio_mes").distinct(), ["tipo", "entidad", "moneda", "anio_mes"], "left_semi")
             .withColumn("concepto", F.explode(starts)).join(items, keys, "left_semi")
             .select(*keys, "_documento").distinct()
             .groupBy(*keys).agg(F.count("_documento").alias("documentos")))
    joined = charges.alias("c").join(found.alias("d"), [F.col(f"c.{key}").eqNullSafe(F.col(f"d.{key}")) for key in keys], "left")
    documentos = F.coalesce("documentos", F.lit(0)).cast("bigint")
    return (joined.select(*[F.col(f"c.{key}") for key in keys], "cargos", documentos.alias("documentos"),
                          (F.col("cargos") - documentos).alias("faltantes"), "esperado").where("faltantes > 0"))
