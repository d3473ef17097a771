"""Load checks: required dates and amounts must parse before anything is written.

Each ledger is scanned once by a single aggregate that counts, per checked
column, the rows whose value is null or does not parse (``parse_iso_date`` /
``parse_money``).  Only those counts, and at most fifteen example rows per
failing date column, reach the driver.  A bad ``cxc.fecha_vencimiento`` does
not block the load: such receivables are dropped from the aging instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import parse_iso_date, parse_money
from ledgerflow.functions.parse import is_plain_decimal
from ledgerflow.operators.movements import MissingColumnError


@dataclass(frozen=True)
class Check:
    tabla: str
    columna: str
    kind: str  # "date" or "money"
    bloquea: bool


# The checked columns, in report order: ledger, column, kind, whether it blocks the load.
CHECKS = (
    Check("ventas", "fecha", "date", True),
    Check("ventas", "monto", "money", True),
    Check("gastos", "fecha", "date", True),
    Check("gastos", "monto", "money", True),
    Check("banco", "fecha", "date", True),
    Check("banco", "monto", "money", True),
    Check("cxc", "fecha_emision", "date", True),
    Check("cxc", "fecha_vencimiento", "date", False),
    Check("cxc", "monto_factura", "money", True),
    Check("cxc", "pagado", "money", True),
    Check("cxc", "saldo", "money", True),
)

# Document id and customer shown with each invalid date, per ledger.
DOCUMENT_COLUMN = {"ventas": "invoice_id", "gastos": "expense_id", "banco": "move_id", "cxc": "invoice_id"}
CUSTOMER_COLUMN = {"ventas": "cliente", "cxc": "cliente"}

EXAMPLE_LIMIT = 15


class LedgerValidationError(ValueError):
    """A blocking column has missing or unparseable values, or is absent."""


def _invalid(check: Check, gate: bool = False):
    """Whether a value is no date or plain decimal; the gate also rejects amounts too large for a ledger."""
    if check.kind == "date":
        return parse_iso_date(check.columna).isNull()
    if gate:
        return parse_money(check.columna).isNull()
    return ~F.coalesce(is_plain_decimal(check.columna), F.lit(False))


def _in_gate(check: Check, gate: bool):
    if gate and check.tabla == "cxc" and check.kind == "money":
        return parse_iso_date("fecha_vencimiento").isNotNull()
    return F.lit(True)


def _require(tables: dict[str, DataFrame]) -> None:
    for check in CHECKS:
        if check.tabla in tables and check.columna not in tables[check.tabla].columns:
            raise MissingColumnError(f"{check.tabla}: missing required column {check.columna}")


def require_all(tables: dict[str, DataFrame]) -> None:
    """Fail, naming the column, when a checked column is absent from its ledger."""
    _require(tables)


def validation_report(tables: dict[str, DataFrame], gate: bool = False,
                      only: tuple[str, ...] = ("ventas", "gastos", "banco", "cxc")) -> DataFrame:
    """One row per checked column: tabla, columna, filas, invalidos, bloquea.

    Counts cover every row.  With ``gate=True`` the receivable amounts are
    checked only on rows whose due date parses, because the load drops the
    other receivables before it checks amounts.  ``only`` limits the ledgers.
    """
    _require({t: tables[t] for t in only})
    parts = []
    for tabla in only:
        checks = [c for c in CHECKS if c.tabla == tabla]
        counts = tables[tabla].agg(
            F.count(F.lit(1)).alias("filas"),
            *[F.count_if(_invalid(c, gate) & _in_gate(c, gate)).alias(f"bad_{i}") for i, c in enumerate(checks)],
        )
        rows = F.explode(F.array(*[
            F.struct(
                F.lit(c.columna).alias("columna"),
                F.col(f"bad_{i}").alias("invalidos"),
                F.lit(c.bloquea).alias("bloquea"),
            )
            for i, c in enumerate(checks)
        ])).alias("r")
        parts.append(counts.select(F.lit(tabla).alias("tabla"), "filas", rows).select(
            "tabla", "r.columna", "filas", "r.invalidos", "r.bloquea"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def invalid_date_examples(tables: dict[str, DataFrame], limit: int = EXAMPLE_LIMIT) -> DataFrame:
    """The first ``limit`` invalid rows of each date column, by documento then valor."""
    return invalid_examples(tables, [c for c in CHECKS if c.kind == "date"], limit)


def invalid_examples(tables: dict[str, DataFrame], checks: list[Check], limit: int = EXAMPLE_LIMIT,
                     gate: bool = False) -> DataFrame:
    """The first ``limit`` invalid rows of each checked column; absent id or customer columns are null.

    The per-column top-k is a ``row_number`` filter, which Spark plans as a
    partial group limit before the shuffle, so a column full of junk ships at
    most ``limit`` rows per task.
    """
    _require(tables)
    parts = []
    for check in checks:
        df = tables[check.tabla]
        document, cliente = (F.col(name) if name in df.columns else F.lit(None)
                             for name in (DOCUMENT_COLUMN[check.tabla], CUSTOMER_COLUMN.get(check.tabla)))
        parts.append(
            df.filter(_invalid(check, gate) & _in_gate(check, gate)).select(
                F.lit(check.tabla).alias("tabla"),
                F.lit(check.columna).alias("columna"),
                document.cast("string").alias("documento"),
                F.col(check.columna).cast("string").alias("valor"),
                cliente.cast("string").alias("cliente"),
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    order = Window.partitionBy("tabla", "columna").orderBy(
        F.col("documento").asc_nulls_last(), F.col("valor").asc_nulls_last())
    return (
        rows.withColumn("_n", F.row_number().over(order))
        .filter(F.col("_n") <= limit)
        .drop("_n")
    )


def enforce(tables: dict[str, DataFrame]) -> list:
    """Raise ``LedgerValidationError`` when a blocking column has invalid rows.

    The message names each failing column with its count and up to fifteen
    example rows.  Returns the collected report otherwise.
    """
    report = validation_report(tables, gate=True).collect()
    failing = [r for r in report if r["bloquea"] and r["invalidos"] > 0]
    if not failing:
        return report
    failed = {(r["tabla"], r["columna"]) for r in failing}
    examples = invalid_examples(tables, [c for c in CHECKS if (c.tabla, c.columna) in failed], gate=True).collect()
    lines = []
    for r in failing:
        lines.append(f"{r['tabla']}.{r['columna']}: {r['invalidos']} of {r['filas']} rows missing or unparseable")
        for ex in examples:
            if ex["tabla"] == r["tabla"] and ex["columna"] == r["columna"]:
                lines.append(f"    documento={ex['documento']!r} valor={ex['valor']!r} cliente={ex['cliente']!r}")
    raise LedgerValidationError("ledger validation failed:\n" + "\n".join(lines))
