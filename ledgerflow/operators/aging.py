"""Receivables aging: overdue days and buckets at a cutoff date.

The default cutoff is the latest date seen anywhere in the mart, future due
dates included.  Receivables whose due date does not parse are dropped from
the default aging and kept in a quarantine table with the reason.  The cutoff
is one value: it is planned as a scalar subquery, computed once and inlined,
never joined row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import MONEY, parse_iso_date, parse_money, strip_ws
from ledgerflow.operators.lineage import broadcast_if_small

CXC_COLUMNS = (
    "invoice_id", "fecha_emision", "fecha_vencimiento", "cliente", "moneda",
    "monto_factura", "pagado", "saldo", "estado", "dias_vencidos",
)

# Upper bounds (inclusive, in days overdue) of the aging buckets; beyond the last is open.
BUCKET_EDGES = (0, 30, 60, 90)
NOT_DUE = "No vencido"


def bucket_labels(edges=BUCKET_EDGES) -> list[str]:
    """Labels of the buckets that ``edges`` define: 'No vencido', '1-30', ..., '90+'."""
    labels = [NOT_DUE]
    labels += [f"{lo + 1}-{hi}" for lo, hi in zip(edges, edges[1:])]
    return labels + [f"{edges[-1]}+"]


def aging_bucket(days: Column, edges=BUCKET_EDGES) -> Column:
    """Bucket label of a number of overdue days; with the default edges <=0, 1-30, 31-60, 61-90, 90+."""
    labels = bucket_labels(edges)
    expr = F.when(days <= edges[0], labels[0])
    for upper, label in zip(edges[1:], labels[1:]):
        expr = expr.when(days <= upper, label)
    return expr.otherwise(labels[-1])


def has_valid_due_date(cxc: DataFrame) -> Column:
    return parse_iso_date("fecha_vencimiento").isNotNull()


def rejected_receivables(cxc: DataFrame) -> DataFrame:
    """Receivables with a null, blank or invalid due date, as text, with ``motivo``."""
    raw = F.col("fecha_vencimiento")
    motivo = (
        F.when(raw.isNull(), "nula")
        .when(strip_ws(raw) == "", "vacia")
        .otherwise("invalida")
    )
    return cxc.filter(~has_valid_due_date(cxc)).select(
        *[F.col(c).cast("string").alias(c) for c in CXC_COLUMNS], motivo.alias("motivo")
    )


def typed_receivables(cxc: DataFrame) -> DataFrame:
    """Receivables with dates and amounts parsed; names and codes as given."""
    return cxc.select(
        "invoice_id",
        parse_iso_date("fecha_emision").alias("fecha_emision"),
        parse_iso_date("fecha_vencimiento").alias("fecha_vencimiento"),
        "cliente",
        "moneda",
        parse_money("monto_factura").alias("monto_factura"),
        parse_money("pagado").alias("pagado"),
        parse_money("saldo").alias("saldo"),
        "estado",
    )


def agable_receivables(cxc: DataFrame) -> DataFrame:
    """Typed receivables whose due date parses (the others are quarantined)."""
    return typed_receivables(cxc.filter(has_valid_due_date(cxc)))


def aging_cutoff(movements: DataFrame, bank: DataFrame, receivables: DataFrame) -> DataFrame:
    """One row, ``as_of``: the latest movement, bank, issue or due date.

    ``receivables`` are the agable ones; the bank rows are all delivered rows.
    """
    dates = (
        movements.select("fecha")
        .unionByName(bank.select("fecha"))
        .unionByName(receivables.select(F.col("fecha_emision").alias("fecha")))
        .unionByName(receivables.select(F.col("fecha_vencimiento").alias("fecha")))
    )
    return dates.agg(F.max("fecha").alias("as_of"))


def receivables_aging(receivables: DataFrame, entities: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Agable receivables aged at the single date of ``cutoff`` with counterparty ids.

    The stripped ``cliente`` is looked up null-safely in the entity dimension;
    an unknown customer keeps its row with a null id and its raw spelling.
    """
    as_of = cutoff.select("as_of").scalar()
    ent = broadcast_if_small(entities).select(F.col("entidad").alias("_name"), "entidad_id")
    aged = receivables.withColumn("as_of", as_of).withColumn(
        "dias_vencidos", F.datediff(F.col("as_of"), F.col("fecha_vencimiento")))
    aged = aged.join(ent, strip_ws(aged["cliente"]).eqNullSafe(ent["_name"]), "left")
    return aged.select(
        "invoice_id", "fecha_emision", "fecha_vencimiento", "cliente", "moneda",
        "monto_factura", "pagado", "saldo", "estado", "as_of",
        F.col("dias_vencidos").cast("int").alias("dias_vencidos"),
        aging_bucket(F.col("dias_vencidos")).alias("bucket"),
        "entidad_id",
    )


def aged_receivables(cxc: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Every receivable aged at a closing date, with all parsed amounts.

    Days may be negative, and are 0 when the due date is null, empty or invalid.
    ``cliente`` and ``moneda`` are stripped (case kept).
    """
    as_of_col = F.lit(as_of).cast("date")
    due = parse_iso_date("fecha_vencimiento")
    days = F.coalesce(F.datediff(as_of_col, due), F.lit(0)).cast("int")
    return cxc.select(
        "invoice_id",
        strip_ws("cliente").alias("cliente"),
        strip_ws("moneda").alias("moneda"),
        due.alias("fecha_vencimiento"),
        parse_money("monto_factura").cast(MONEY).alias("monto_factura"),
        parse_money("pagado").cast(MONEY).alias("pagado"),
        parse_money("saldo").cast(MONEY).alias("saldo"),
        days.alias("dias_vencidos"),
        aging_bucket(days).alias("bucket"),
    )


def receivables_aging_at(cxc: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Every receivable aged at a closing date (the report columns of ``aged_receivables``)."""
    return aged_receivables(cxc, as_of).select(
        "invoice_id", "cliente", "moneda", "fecha_vencimiento", "saldo", "dias_vencidos", "bucket")
