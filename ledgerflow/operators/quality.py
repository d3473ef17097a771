"""Data-quality reports over the raw ledgers: repeats, spellings, credit notes, late feed rows.

Each report pre-aggregates before its final grouping, so a document, name or
month holding a large share of the rows is reduced map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import MONEY, month_key, parse_iso_date, parse_money, strip_ws
from ledgerflow.operators.movements import row_hash


def _repeated_ids(df: DataFrame, id_col: str, origen: str) -> DataFrame:
    # distinct rows with their multiplicity; a hash stands for each row's other columns
    rows = df.groupBy(id_col, row_hash(df)).agg(F.count(F.lit(1)).alias("_n"))
    per_id = rows.groupBy(F.col(id_col).alias("documento")).agg(
        F.sum("_n").alias("filas"), F.count(F.lit(1)).alias("distintas"))
    return per_id.filter(F.col("filas") > 1).select(
        F.lit(origen).alias("origen"), "documento", "filas", "distintas")


def duplicate_documents(ventas: DataFrame, gastos: DataFrame) -> DataFrame:
    """Invoice and expense ids occurring in more than one row, with how many rows differ."""
    return _repeated_ids(ventas, "invoice_id", "Ventas").unionByName(
        _repeated_ids(gastos, "expense_id", "Gastos"))


def name_spelling_variants(ventas: DataFrame, gastos: DataFrame, cxc: DataFrame) -> DataFrame:
    """Stripped counterparty names that occur with more than one raw padding."""
    raw = (
        ventas.select(F.col("cliente").alias("raw"))
        .unionByName(gastos.select(F.col("proveedor").alias("raw")))
        .unionByName(cxc.select(F.col("cliente").alias("raw")))
        .filter(F.col("raw").isNotNull())
    )
    spellings = raw.groupBy("raw").agg(F.count(F.lit(1)).alias("_n"))
    per_name = spellings.groupBy(strip_ws("raw").alias("entidad")).agg(
        F.count(F.lit(1)).alias("variantes"), F.sum("_n").alias("filas"))
    return per_name.filter(F.col("variantes") > 1)


def credit_notes(ventas: DataFrame) -> DataFrame:
    """Sales rows with a negative amount, with their signed amounts."""
    monto = parse_money("monto").cast(MONEY)
    return ventas.filter(monto < 0).select(
        "invoice_id",
        parse_iso_date("fecha").alias("fecha"),
        strip_ws("cliente").alias("cliente"),
        strip_ws("moneda").alias("moneda"),
        parse_money("subtotal").cast(MONEY).alias("subtotal"),
        parse_money("impuesto").cast(MONEY).alias("impuesto"),
        monto.alias("monto"),
    )


def late_bank_arrivals(banco: DataFrame, late_days: int = 2) -> DataFrame:
    """Per booking month: deliveries, late ones, the longest delay and repeated deliveries."""
    fecha = parse_iso_date("fecha")
    delay = F.datediff(F.to_date("recibido"), fecha)
    per_move = banco.groupBy(month_key(fecha).alias("anio_mes"), "move_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(delay > late_days).alias("_late"),
        F.max(delay).alias("_max"))
    return per_move.groupBy("anio_mes").agg(
        F.sum("_n").alias("entregas"),
        F.sum("_late").alias("tardias"),
        F.max("_max").cast("int").alias("max_dias"),
        (F.sum("_n") - F.count("move_id")).alias("repetidas"))


def unmatched_receivable_customers(aging: DataFrame) -> DataFrame:
    """Aged receivables whose customer has no counterparty id."""
    return aging.filter(F.col("entidad_id").isNull()).select(
        "invoice_id", "cliente", "moneda", "saldo", "dias_vencidos")
