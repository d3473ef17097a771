"""Billing rules applied to real ledgers: tax, due dates, recurring charges, seasonality.

Rates and factors are exact decimals and rounding is half away from zero
(``round`` on decimals), so 13 % of 0.50 is 0.07 and of -100 is -13.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import MONEY, PLAIN_DECIMAL_PATTERN, parse_iso_date, parse_money, strip_ws
from ledgerflow.operators.lineage import broadcast_if_small

TAX_RATE = Decimal("0.13")
DEFAULT_TERM_DAYS = 30


def _rate(rate) -> Column:
    value = Decimal(str(rate))
    return F.lit(value)


def invoice_tax(ventas: DataFrame, rate=TAX_RATE) -> DataFrame:
    """Tax and total recomputed from the subtotal, flagged against the stored total."""
    subtotal = parse_money("subtotal").cast(MONEY)
    impuesto = F.round(subtotal * _rate(rate), 2).cast(MONEY)
    monto = (subtotal + impuesto).cast(MONEY)
    archivo = parse_money("monto").cast(MONEY)
    return ventas.select(
        "invoice_id",
        subtotal.alias("subtotal"),
        impuesto.alias("impuesto"),
        monto.alias("monto"),
        archivo.alias("monto_archivo"),
        F.when(subtotal.isNotNull(), F.coalesce(monto == archivo, F.lit(False))).alias("coincide"),
    )


def credit_term(df: DataFrame, default_days: int = DEFAULT_TERM_DAYS) -> Column:
    """``dias_credito`` as whole days: a plain decimal truncated, else ``default_days``."""
    if "dias_credito" not in df.columns:
        return F.lit(default_days)
    text = strip_ws("dias_credito")
    days = F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("decimal(38,10)").try_cast("int"))
    return F.coalesce(days, F.lit(default_days)).cast("int")


def resolved_due_date(df: DataFrame, default_days: int = DEFAULT_TERM_DAYS) -> Column:
    """The given due date when present (null if invalid), else fecha + credit term."""
    fecha = parse_iso_date("fecha")
    if "fecha_vencimiento" not in df.columns:
        return F.date_add(fecha, credit_term(df, default_days))
    given = F.col("fecha_vencimiento")
    blank = given.isNull() | (strip_ws(given) == "")
    return F.when(blank, F.date_add(fecha, credit_term(df, default_days))).otherwise(
        parse_iso_date(given))


def due_dates(ventas: DataFrame, default_days: int = DEFAULT_TERM_DAYS) -> DataFrame:
    """Each invoice's credit term and resolved due date."""
    return ventas.select(
        "invoice_id",
        parse_iso_date("fecha").alias("fecha"),
        credit_term(ventas, default_days).alias("dias_credito"),
        resolved_due_date(ventas, default_days).alias("fecha_vencimiento"),
    )


def recurring_schedule(contratos: DataFrame, desde: dt.date | str, hasta: dt.date | str) -> DataFrame:
    """One charge per contract and month on its billing day, clamped to the month's end.

    A charge exists when it falls within [desde, hasta] and [inicio, fin]
    (open-ended when fin is null); a contract ending before it starts yields none.
    Each contract expands only over its own months inside the window.
    """
    lo = F.lit(desde).cast("date")
    hi = F.lit(hasta).cast("date")
    start = F.greatest(F.col("inicio"), lo)
    end = F.least(F.coalesce(F.col("fin"), hi), hi)
    active = contratos.filter(start <= end)
    months = F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("interval 1 month"))
    expanded = active.withColumn("_mes", F.explode(months))
    fecha = F.least(F.date_add(F.col("_mes"), F.col("dia_cobro") - 1), F.last_day(F.col("_mes")))
    charges = expanded.withColumn("fecha", fecha).filter(
        (F.col("fecha") >= start) & (F.col("fecha") <= end))
    return charges.select(
        "contrato_id", "fecha", "tipo", "entidad", "concepto", "categoria", "moneda",
        F.col("monto").cast(MONEY).alias("monto"),
    )


def seasonal_adjust(movements: DataFrame, factores: DataFrame) -> DataFrame:
    """Movements with their seasonal factor (1 when none) and the adjusted amount.

    Sales use scope 'Ventas'; expenses their category.  Repeated factor rows are
    copies, so they are collapsed before the lookup and never multiply movements.
    """
    factors = factores.select("alcance", "mes", F.col("factor").cast("decimal(6,3)").alias("factor")).distinct()
    factors = broadcast_if_small(factors).select(
        F.col("alcance").alias("_alcance"), F.col("mes").alias("_mes"), F.col("factor").alias("_factor"))
    scope = F.when(F.col("origen") == "Ventas", F.lit("Ventas")).otherwise(F.col("categoria"))
    keyed = movements.select("origen", "documento", "fecha", "monto", scope.alias("_scope"),
                             F.month("fecha").alias("_m"))
    joined = keyed.join(
        factors, (keyed["_scope"] == factors["_alcance"]) & (keyed["_m"] == factors["_mes"]), "left")
    factor = F.coalesce(F.col("_factor"), F.lit(Decimal("1.000")).cast("decimal(6,3)"))
    return joined.select(
        "origen", "documento", "fecha", "monto",
        factor.alias("factor"),
        F.round(F.col("monto") * factor, 2).cast(MONEY).alias("monto_ajustado"),
    )
