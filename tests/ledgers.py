"""Build small ledger folders from hand-written rows, as the exports would hold them."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import SparkSession

VENTAS = ("invoice_id", "dias_credito", "fecha_vencimiento", "fecha", "cliente", "producto", "categoria",
          "moneda", "subtotal", "impuesto", "monto", "metodo_pago", "estado")
GASTOS = ("expense_id", "fecha", "proveedor", "concepto", "categoria", "moneda", "monto", "metodo_pago")
BANCO = ("move_id", "fecha", "descripcion", "tipo", "moneda", "monto")
CXC = ("invoice_id", "fecha_emision", "fecha_vencimiento", "cliente", "moneda", "monto_factura", "pagado",
       "saldo", "estado", "dias_vencidos")

TYPED = {
    "banco": ", ".join(f"{c} string" for c in BANCO) + ", recibido timestamp_ntz",
    "pagos": "pago_id bigint, invoice_id string, fecha date, monto decimal(18,2), metodo_pago string",
    "contratos": ("contrato_id bigint, tipo string, entidad string, concepto string, categoria string, "
                  "moneda string, monto decimal(18,2), dia_cobro int, inicio date, fin date"),
    "factores": "alcance string, mes int, factor decimal(6,3)",
}
TEXT = {"ventas": VENTAS, "gastos": GASTOS, "cxc": CXC}


def sale(invoice_id="F-1", fecha="2025-01-10", monto="113.00", **kw):
    row = {c: None for c in VENTAS}
    row.update(invoice_id=invoice_id, fecha=fecha, monto=monto, cliente="Cliente A", producto="Servicio",
               categoria="Ingresos", moneda="USD", subtotal="100.00", impuesto="13.00",
               metodo_pago="Transferencia", estado="Pagada", dias_credito="30")
    row.update(kw)
    return row


def expense(expense_id="G-1", fecha="2025-01-10", monto="50.00", **kw):
    row = {c: None for c in GASTOS}
    row.update(expense_id=expense_id, fecha=fecha, monto=monto, proveedor="Proveedor B",
               concepto="Gasto Software", categoria="Software", moneda="USD", metodo_pago="SINPE")
    row.update(kw)
    return row


def movement(move_id="B-1", fecha="2025-01-10", monto="113.00", recibido=None, **kw):
    row = {c: None for c in BANCO}
    row.update(move_id=move_id, fecha=fecha, monto=monto, descripcion="Depósito Cliente A (F-1)",
               tipo="Ingreso", moneda="USD")
    row["recibido"] = recibido or dt.datetime.fromisoformat(fecha.strip() + "T12:00:00")
    row.update(kw)
    return row


def receivable(invoice_id="F-9", fecha_vencimiento="2025-02-10", saldo="113.00", **kw):
    row = {c: None for c in CXC}
    row.update(invoice_id=invoice_id, fecha_emision="2025-01-10", fecha_vencimiento=fecha_vencimiento,
               cliente="Cliente A", moneda="USD", monto_factura=saldo, pagado="0.0", saldo=saldo,
               estado="Pendiente", dias_vencidos="0")
    row.update(kw)
    return row


def write_ledgers(spark: SparkSession, **tables) -> str:
    """Write each given table (a list of row dicts) as Parquet in a new folder; others are empty."""
    folder = tempfile.mkdtemp(prefix="ledgers-")
    for name in ("ventas", "gastos", "banco", "cxc", "pagos", "contratos", "factores"):
        rows = tables.get(name, [])
        if name in TEXT:
            cols = TEXT[name]
            schema = ", ".join(f"{c} string" for c in cols)
        else:
            schema = TYPED[name]
            cols = [part.split()[0] for part in schema.split(", ")]
        data = [tuple(r.get(c) for c in cols) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def money(text: str) -> Decimal:
    return Decimal(text)
