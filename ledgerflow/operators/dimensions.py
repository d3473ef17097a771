"""The star schema: calendar, category and counterparty dimensions and the keyed fact.

Dimension ids are dense and follow code-point order of the sort keys with null
last (null is one member).  They are assigned by ``number_rows``, which never
funnels the data through one task.  The fact joins the dimensions null-safely;
a dimension is broadcast only after its rows are counted against a bound.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import parse_iso_date
from ledgerflow.operators.lineage import broadcast_if_small, known_rows, pin, remember_rows
from ledgerflow.operators.numbering import number_rows

FACT_COLUMNS = (
    "fecha", "tipo", "origen", "documento", "entidad", "categoria", "detalle",
    "estado", "moneda", "subtotal", "impuesto", "monto", "metodo_pago",
    "categoria_id", "entidad_id",
)


def activity_dates(ventas: DataFrame, gastos: DataFrame, banco: DataFrame) -> DataFrame:
    """Parsed ``fecha`` of every sales, expense and bank row (one column, ``fecha``)."""
    return (
        ventas.select(parse_iso_date("fecha").alias("fecha"))
        .unionByName(gastos.select(parse_iso_date("fecha").alias("fecha")))
        .unionByName(banco.select(parse_iso_date("fecha").alias("fecha")))
    )


def date_bounds(dates: DataFrame) -> DataFrame:
    """One row: earliest (``desde``) and latest (``hasta``) date."""
    return dates.agg(F.min("fecha").alias("desde"), F.max("fecha").alias("hasta"))


def date_dimension(bounds: DataFrame) -> DataFrame:
    """Every day from ``desde`` to ``hasta``, ends included, with calendar attributes.

    The calendar grows with the time span, not with the ledgers.
    """
    days = bounds.select(
        F.explode(F.sequence("desde", "hasta", F.expr("interval 1 day"))).alias("fecha")
    )
    return days.select(
        "fecha",
        F.year("fecha").alias("anio"),
        F.month("fecha").alias("mes_num"),
        F.date_format("fecha", "MMM").alias("mes"),
        F.quarter("fecha").alias("trimestre"),
        F.dayofmonth("fecha").alias("dia"),
        F.date_format("fecha", "EEE").alias("dia_semana"),
        F.date_format("fecha", "yyyy-MM").alias("anio_mes"),
    )


def keep_count(source: DataFrame, projected: DataFrame) -> DataFrame:
    """``projected`` with the known row count of ``source`` (a projection keeps every row)."""
    rows = known_rows(source)
    return projected if rows is None else remember_rows(projected, rows)


def category_dimension(movements: DataFrame, keep: Callable[[DataFrame], DataFrame] = pin) -> DataFrame:
    """Distinct (tipo, categoria), sorted with null last, numbered 1..n."""
    pairs = movements.select("tipo", "categoria").distinct()
    numbered = number_rows(
        pairs,
        [F.col("tipo").asc_nulls_last(), F.col("categoria").asc_nulls_last()],
        "categoria_id", keep=keep,
    )
    return keep_count(numbered, numbered.select("tipo", "categoria", "categoria_id"))


def entity_dimension(movements: DataFrame, keep: Callable[[DataFrame], DataFrame] = pin) -> DataFrame:
    """Distinct counterparty names (customers and suppliers together), numbered 1..n."""
    names = movements.select("entidad").distinct()
    numbered = number_rows(names, [F.col("entidad").asc_nulls_last()], "entidad_id", keep=keep)
    return keep_count(numbered, numbered.select("entidad", "entidad_id"))


def attach_ids(movements: DataFrame, categories: DataFrame, entities: DataFrame) -> DataFrame:
    """The 15-column fact: movements with ``categoria_id`` and ``entidad_id``.

    Both joins are many-to-one, left and null-safe, so no movement is lost or
    repeated.  A dimension too large to broadcast is joined by shuffle; AQE's
    skew handling splits a hot counterparty's partition on the fact side.
    """
    cat = broadcast_if_small(categories).select(
        F.col("tipo").alias("_c_tipo"), F.col("categoria").alias("_c_cat"), "categoria_id"
    )
    ent = broadcast_if_small(entities).select(F.col("entidad").alias("_e_name"), "entidad_id")
    keyed = movements.join(
        cat,
        movements["tipo"].eqNullSafe(cat["_c_tipo"]) & movements["categoria"].eqNullSafe(cat["_c_cat"]),
        "left",
    )
    keyed = keyed.join(ent, keyed["entidad"].eqNullSafe(ent["_e_name"]), "left")
    return keyed.select(*FACT_COLUMNS)
