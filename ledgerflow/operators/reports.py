"""Star-schema reports: totals by quarter, category, counterparty, and top-k rankings.

Reports aggregate the movements down to their grouping keys first and join
the small aggregate to a dimension afterwards, so no ledger row is shuffled
for a dimension lookup.  Rankings use ``row_number`` filters, which Spark
limits per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.functions import SUM_MONEY, month_key, parse_iso_date, parse_money, strip_ws
from ledgerflow.operators.joins import lookup
from ledgerflow.operators.lineage import broadcast_if_small

def _zero():
    return F.lit(0).cast(SUM_MONEY)


def _sum_if(cond, col="monto"):
    return F.coalesce(F.sum(F.when(cond, F.col(col))), _zero()).cast(SUM_MONEY)


def profit_by_quarter(movements: DataFrame, calendar: DataFrame) -> DataFrame:
    """Income, expense, profit and count per (anio, trimestre, moneda) through the calendar.

    Movements are summed per (fecha, moneda) before the calendar lookup; the
    calendar is broadcast if it is small.
    """
    per_day = movements.groupBy("fecha", "moneda").agg(
        _sum_if(F.col("tipo") == "Ingreso").alias("_in"),
        _sum_if(F.col("tipo") == "Gasto").alias("_out"),
        F.count(F.lit(1)).alias("_n"))
    cal = broadcast_if_small(calendar).select(F.col("fecha").alias("_f"), "anio", "trimestre")
    joined = per_day.join(cal, per_day["fecha"] == cal["_f"], "inner")
    out = joined.groupBy("anio", "trimestre", "moneda").agg(
        F.sum("_in").cast(SUM_MONEY).alias("ingreso"),
        F.sum("_out").cast(SUM_MONEY).alias("gasto"),
        F.sum("_n").alias("movimientos"))
    return out.select("anio", "trimestre", "moneda", "ingreso", "gasto",
                      (F.col("ingreso") - F.col("gasto")).cast(SUM_MONEY).alias("utilidad"),
                      "movimientos")


def category_month_totals(movements: DataFrame, categories: DataFrame) -> DataFrame:
    """Sum and count per (anio_mes, categoria_id), with the category's tipo and name."""
    per = movements.groupBy(month_key("fecha").alias("anio_mes"), "tipo", "categoria").agg(
        F.sum("monto").cast(SUM_MONEY).alias("monto"), F.count(F.lit(1)).alias("movimientos"))
    joined = lookup(per, broadcast_if_small(categories), ["tipo", "categoria"])
    return joined.select("anio_mes", "categoria_id", "tipo", "categoria", "monto", "movimientos")


def counterparty_totals(movements: DataFrame, entities: DataFrame) -> DataFrame:
    """Income, expense, distinct documents and rows per (entidad_id, moneda)."""
    per_doc = movements.groupBy("entidad", "moneda", "documento").agg(
        _sum_if(F.col("tipo") == "Ingreso").alias("_in"),
        _sum_if(F.col("tipo") == "Gasto").alias("_out"),
        F.count(F.lit(1)).alias("_n"))
    per = per_doc.groupBy("entidad", "moneda").agg(
        F.sum("_in").cast(SUM_MONEY).alias("ingreso"),
        F.sum("_out").cast(SUM_MONEY).alias("gasto"),
        F.count("documento").alias("documentos"),
        F.sum("_n").alias("movimientos"))
    ent = broadcast_if_small(entities).select(F.col("entidad").alias("_name"), "entidad_id")
    joined = per.join(ent, per["entidad"].eqNullSafe(ent["_name"]), "left")
    return joined.select("entidad_id", "moneda", F.col("_name").alias("entidad"),
                         "ingreso", "gasto", "documentos", "movimientos")


def top_counterparties(movements: DataFrame, tipo: str, measure: str, n: int = 10) -> DataFrame:
    """The ``n`` counterparties with the largest total of ``tipo`` rows, per currency."""
    per = movements.filter(F.col("tipo") == tipo).groupBy("moneda", "entidad").agg(
        F.sum("monto").cast(SUM_MONEY).alias(measure), F.count(F.lit(1)).alias("movimientos"))
    rank = Window.partitionBy("moneda").orderBy(F.col(measure).desc(), F.col("entidad").asc_nulls_last())
    return (
        per.withColumn("rango", F.row_number().over(rank))
        .filter(F.col("rango") <= n)
        .select("moneda", F.col("rango").cast("int").alias("rango"), "entidad", measure, "movimientos")
    )


def tax_collected_monthly(ventas: DataFrame) -> DataFrame:
    """Invoiced subtotal, tax and total per month and currency, credit notes netted."""
    return ventas.groupBy(
        month_key(parse_iso_date("fecha")).alias("anio_mes"), strip_ws("moneda").alias("moneda")
    ).agg(
        F.count(F.lit(1)).alias("facturas"),
        F.sum(parse_money("subtotal")).cast(SUM_MONEY).alias("subtotal"),
        F.sum(parse_money("impuesto")).cast(SUM_MONEY).alias("impuesto"),
        F.sum(parse_money("monto")).cast(SUM_MONEY).alias("monto"),
    )


def fixed_variable_costs(movements: DataFrame) -> DataFrame:
    """Monthly expenses split by description prefix: 'Pago ' fixed, 'Gasto ' variable, rest other."""
    exp = movements.filter(F.col("tipo") == "Gasto")
    fijo = F.col("detalle").startswith("Pago ")
    variable = F.col("detalle").startswith("Gasto ")
    return exp.groupBy(month_key("fecha").alias("anio_mes"), "moneda").agg(
        _sum_if(F.coalesce(fijo, F.lit(False))).alias("fijos"),
        _sum_if(F.coalesce(variable, F.lit(False))).alias("variables"),
        _sum_if(~F.coalesce(fijo | variable, F.lit(False))).alias("otros"))


CALENDAR_ATTRIBUTES = ("anio", "mes_num", "mes", "trimestre", "dia", "dia_semana", "anio_mes")


def attributes_in(expression: Column | str, attributes: DataFrame) -> list[str]:
    """The columns of ``attributes`` that a filter expression needs.

    Without a column that it refers to, Spark cannot resolve the expression.
    Columns are given by name, not taken from another DataFrame.
    """
    spark, fields = attributes.sparkSession, attributes.schema.fields
    spark.createDataFrame([], attributes.schema).filter(expression)  # what is no attribute at all is reported here
    needed = []
    for field in fields:
        try:
            spark.createDataFrame([], StructType([other for other in fields if other is not field])).filter(expression)
        except AnalysisException:
            needed.append(field.name)
    return needed


def star_slice(movements: DataFrame, by, calendar: DataFrame | None = None,
               categories: DataFrame | None = None, entities: DataFrame | None = None,
               where: Column | str | None = None) -> DataFrame:
    """Income, expense, profit and row count grouped by any star-schema attributes.

    ``by`` names attributes of the movements (any of their columns), of the
    ``calendar``, or the ids ``categoria_id`` and ``entidad_id`` of ``categories``
    and ``entities``.  ``where`` is an optional filter, a column expression or SQL
    text, on any of these attributes, grouped by or not; a dimension is needed
    only if one of its attributes is used.  Text is compared exactly.

    Movements are first summed per the keys that the attributes hang on, so each
    dimension joins an aggregate, never ledger rows, and Spark moves the part of
    the filter that needs no dimension into the scan.
    """
    by = list(by)
    offered = movements.limit(0)
    for dimension, names in ((calendar, CALENDAR_ATTRIBUTES), (categories, ["categoria_id"]), (entities, ["entidad_id"])):
        if dimension is not None:
            types = {field.name: field.dataType for field in dimension.schema}
            offered = offered.withColumns({name: F.lit(None).cast(types[name]) for name in names})
    unknown = [name for name in by if name not in offered.columns]
    if unknown:
        raise ValueError(f"no attribute {', '.join(unknown)}; known: {', '.join(offered.columns)}")
    known = list(dict.fromkeys([*by, *(attributes_in(where, offered) if where is not None else [])]))
    dates = [name for name in known if name in CALENDAR_ATTRIBUTES]
    keys = [name for name in known if name in movements.columns]
    needs = {"fecha": bool(dates), "tipo": "categoria_id" in known, "categoria": "categoria_id" in known,
             "entidad": "entidad_id" in known}
    keys += [name for name, needed in needs.items() if needed and name not in keys]
    per = movements.groupBy(*keys).agg(
        _sum_if(F.col("tipo") == "Ingreso").alias("_in"),
        _sum_if(F.col("tipo") == "Gasto").alias("_out"),
        F.count(F.lit(1)).alias("_n"))
    if dates:
        per = lookup(per, broadcast_if_small(calendar).select("fecha", *dates), ["fecha"])
    if "categoria_id" in known:
        per = lookup(per, broadcast_if_small(categories).select("tipo", "categoria", "categoria_id"), ["tipo", "categoria"])
    if "entidad_id" in known:
        per = lookup(per, broadcast_if_small(entities).select("entidad", "entidad_id"), ["entidad"])
    if where is not None:
        per = per.filter(where)
    out = per.groupBy(*by).agg(
        F.sum("_in").cast(SUM_MONEY).alias("ingreso"),
        F.sum("_out").cast(SUM_MONEY).alias("gasto"),
        F.sum("_n").alias("movimientos"))
    return out.select(*by, "ingreso", "gasto",
                      (F.col("ingreso") - F.col("gasto")).cast(SUM_MONEY).alias("utilidad"), "movimientos")
