"""Conform sales and expenses into one movements table, and clean the bank feed.

Sales become income (``tipo='Ingreso'``) and expenses become expenses
(``tipo='Gasto'``) in a common 13-column shape; the union keeps repeated rows.
Amounts become exact cents and ``monto`` is the absolute value, so a credit note
counts as positive income while its ``subtotal`` and ``impuesto`` keep their sign.
Every text column is stripped of Unicode white space, keeping case and accents.

Columns absent from an export get documented defaults (never applied to nulls
inside a present column): ``moneda`` CRC, ``categoria`` Ingresos / Gastos,
``estado`` Pagada, ``subtotal`` = signed ``monto``, ``impuesto`` 0, other text
(including the document id) ''.  Only ``fecha`` and ``monto`` are required.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import MONEY, parse_iso_date, parse_money, strip_ws

MOVEMENT_COLUMNS = (
    "fecha", "tipo", "origen", "documento", "entidad", "categoria", "detalle",
    "estado", "moneda", "subtotal", "impuesto", "monto", "metodo_pago",
)

BANK_COLUMNS = ("move_id", "fecha", "descripcion", "tipo", "moneda", "monto", "recibido")

SALES_REQUIRED = ("fecha", "monto")
EXPENSES_REQUIRED = ("fecha", "monto")


class MissingColumnError(ValueError):
    """A required ledger column is absent."""


def require_columns(df: DataFrame, columns, ledger: str) -> None:
    """Fail before any Spark job when a required column is absent, naming it."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{ledger}: missing required column(s) {', '.join(missing)}")


def row_hash(df: DataFrame) -> Column:
    """A SHA-256 of all columns, which tells rows apart; null differs from empty text."""
    return F.sha2(F.to_json(F.struct(*[F.col(name).cast("string") for name in df.columns])), 256)


def distinct_rows(df: DataFrame, **needed: Column) -> DataFrame:
    """The ``needed`` columns of every distinct row of a text ledger.

    Rows are told apart by a SHA-256 of all their columns, so long notes are not shuffled.
    It is shuffled as 32 bytes, half the length of its text, which does not compress.
    """
    rows = df.select(*[column.alias(name) for name, column in needed.items()], F.unhex(row_hash(df)).alias("_fila"))
    return rows.dropDuplicates(["_fila"]).drop("_fila")


def _text(df: DataFrame, name: str, default: str = "") -> Column:
    return strip_ws(name) if name in df.columns else F.lit(default)


def sales_movements(ventas: DataFrame) -> DataFrame:
    """One income movement per sales row, in the movement shape."""
    require_columns(ventas, SALES_REQUIRED, "ventas")
    signed = parse_money("monto")
    subtotal = parse_money("subtotal") if "subtotal" in ventas.columns else signed
    impuesto = parse_money("impuesto") if "impuesto" in ventas.columns else F.lit(0).cast(MONEY)
    return ventas.select(
        parse_iso_date("fecha").alias("fecha"),
        F.lit("Ingreso").alias("tipo"),
        F.lit("Ventas").alias("origen"),
        _text(ventas, "invoice_id").alias("documento"),
        _text(ventas, "cliente").alias("entidad"),
        _text(ventas, "categoria", "Ingresos").alias("categoria"),
        _text(ventas, "producto").alias("detalle"),
        _text(ventas, "estado", "Pagada").alias("estado"),
        _text(ventas, "moneda", "CRC").alias("moneda"),
        subtotal.cast(MONEY).alias("subtotal"),
        impuesto.cast(MONEY).alias("impuesto"),
        F.abs(signed).cast(MONEY).alias("monto"),
        _text(ventas, "metodo_pago").alias("metodo_pago"),
    )


def expense_movements(gastos: DataFrame) -> DataFrame:
    """One expense movement per expense row, in the movement shape; tax is 0."""
    require_columns(gastos, EXPENSES_REQUIRED, "gastos")
    amount = F.abs(parse_money("monto")).cast(MONEY)
    return gastos.select(
        parse_iso_date("fecha").alias("fecha"),
        F.lit("Gasto").alias("tipo"),
        F.lit("Gastos").alias("origen"),
        _text(gastos, "expense_id").alias("documento"),
        _text(gastos, "proveedor").alias("entidad"),
        _text(gastos, "categoria", "Gastos").alias("categoria"),
        _text(gastos, "concepto").alias("detalle"),
        F.lit("Pagado").alias("estado"),
        _text(gastos, "moneda", "CRC").alias("moneda"),
        amount.alias("subtotal"),
        F.lit(0).cast(MONEY).alias("impuesto"),
        amount.alias("monto"),
        _text(gastos, "metodo_pago").alias("metodo_pago"),
    )


def movements(ventas: DataFrame, gastos: DataFrame) -> DataFrame:
    """Sales then expense movements (UNION ALL: repeated rows survive)."""
    return sales_movements(ventas).unionByName(expense_movements(gastos))


def bank_movements(banco: DataFrame) -> DataFrame:
    """The bank feed typed and trimmed, one row per delivered row (repeats kept).

    ``monto`` keeps its sign (negative for outflows); ``recibido`` passes through.
    Plain exports may lack ``recibido`` (then null) and ``moneda`` (then CRC).
    """
    received = F.col("recibido") if "recibido" in banco.columns else F.lit(None).cast("timestamp_ntz")
    currency = strip_ws("moneda") if "moneda" in banco.columns else F.lit("CRC")
    return banco.select(
        F.col("move_id"),
        parse_iso_date("fecha").alias("fecha"),
        strip_ws("descripcion").alias("descripcion"),
        strip_ws("tipo").alias("tipo"),
        currency.alias("moneda"),
        parse_money("monto").alias("monto"),
        received.alias("recibido"),
    )


def unique_bank_movements(banco: DataFrame, columns=BANK_COLUMNS) -> DataFrame:
    """One movement per ``move_id``: the earliest delivery (lowest ``recibido``).

    Redeliveries and identical copies collapse.  ``min_by`` aggregates partially
    before the shuffle, so a feed full of repeats shrinks map-side.  ``columns``
    names the columns to keep (``move_id`` always); column pruning cannot see
    inside the aggregated struct, so a report that needs three columns should
    ask for three and leave the others unparsed.
    """
    keep = [c for c in BANK_COLUMNS if c in columns and c != "move_id"]
    typed = bank_movements(banco).select("move_id", *dict.fromkeys([*keep, "recibido"]))
    payload = F.struct(*[F.col(c) for c in keep])
    return (
        typed.groupBy("move_id")
        .agg(F.min_by(payload, F.struct("recibido")).alias("m"))
        .select("move_id", *[F.col(f"m.{c}").alias(c) for c in keep])
    )
