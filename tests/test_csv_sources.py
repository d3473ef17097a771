"""CSV exports: columns bind by header name, text survives quoting, a missing file is an error."""

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from ledgerflow.operators import movements
from ledgerflow.operators.mart import MART_TABLES
from ledgerflow.plans import billing, mart, star
from ledgerflow.plans.context import FORMAT_SETTING, Ledgers
from ledgerflow.sources import read_csv_text, read_table, write_csv
from ledgerflow.sources.csv import MULTILINE_SETTING


def write_text(folder, name, text):
    with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)


def csv_folder():
    folder = tempfile.mkdtemp(prefix="csv-ledgers-")
    # columns deliberately out of the usual order; names and notes are made up for the test
    write_text(folder, "ventas",
               "monto,fecha,invoice_id,cliente,producto,categoria,moneda,subtotal,impuesto,metodo_pago,estado\n"
               '113.00,2025-01-10,F-1,NA,"Diseño, web",Ingresos,USD,100.00,13.00,Tarjeta,Pagada\n'
               '56.50,2025-01-11,F-2,"Acme ""Norte""","línea 1\nlínea 2",Ingresos,USD,50.00,6.50,SINPE,Pendiente\n')
    write_text(folder, "gastos",
               "fecha,expense_id,monto,proveedor,concepto,categoria,moneda,metodo_pago\n"
               "2025-01-12,G-1,40.00,Proveedor,Gasto Software,Software,USD,SINPE\n")
    write_text(folder, "banco", "move_id,fecha,descripcion,tipo,moneda,monto,recibido\n"
               "B-1,2025-01-10,Depósito NA (F-1),Ingreso,USD,113.00,2025-01-10 10:00:00\n")
    write_text(folder, "cxc", "invoice_id,fecha_emision,fecha_vencimiento,cliente,moneda,monto_factura,pagado,saldo,estado,dias_vencidos\n"
               "F-2,2025-01-11,2025-02-10,\"Acme \"\"Norte\"\"\",USD,56.50,0,56.50,Pendiente,0\n")
    return folder


def test_csv_binds_by_name_and_keeps_text(spark):
    folder = csv_folder()
    ventas = read_table(spark, folder, "ventas", fmt="csv")
    got = {r["documento"]: r for r in movements.sales_movements(ventas).collect()}
    assert got["F-1"]["entidad"] == "NA" and got["F-1"]["detalle"] == "Diseño, web"
    assert got["F-1"]["monto"] == Decimal("113.00") and got["F-1"]["moneda"] == "USD"
    assert got["F-2"]["entidad"] == 'Acme "Norte"' and got["F-2"]["detalle"] == "línea 1\nlínea 2"


def test_jobs_run_on_csv_ledgers(spark):
    books = Ledgers(spark, csv_folder(), fmt="csv")
    assert books.fact.count() == 3
    assert {r["entidad"] for r in books.entities.collect()} == {"Acme \"Norte\"", "NA", "Proveedor"}


def test_session_setting_makes_jobs_read_csv(spark, scratch_dir):
    folder = csv_folder()
    write_text(folder, "contratos",
               "contrato_id,tipo,entidad,concepto,categoria,moneda,monto,dia_cobro,inicio,fin\n"
               "1,Gasto,Proveedor,Hosting,Software,USD,20.50,31,2025-01-01,\n")
    spark.conf.set(FORMAT_SETTING, "csv")
    try:
        summary = star.monthly_summary(spark, folder).collect()
        charges = billing.recurring_schedule(spark, folder)
        assert charges.count() > 0 and dict(charges.dtypes)["monto"].startswith("decimal")
        built = {r["tabla"]: r["filas"] for r in mart.build_ledger_mart(spark, folder, scratch_dir).collect()}
    finally:
        spark.conf.unset(FORMAT_SETTING)
    assert [r["utilidad"] for r in summary] == [Decimal("129.50")]
    folders = mart.export_published_mart(spark, scratch_dir, os.path.join(scratch_dir, "csv"))
    assert {name: read_csv_text(spark, path).count() for name, path in folders.items()} == built
    assert set(built) == {name for name, _ in MART_TABLES}


def test_csv_sink_round_trip(spark):
    folder = csv_folder()
    fact = Ledgers(spark, folder, fmt="csv").fact
    out = os.path.join(tempfile.mkdtemp(prefix="csv-out-"), "fact")
    write_csv(fact, out)
    back = spark.read.options(header="true", multiLine="true", escape='"').csv(out)
    assert back.columns == fact.columns
    assert {r["detalle"] for r in back.collect()} == {"Diseño, web", "línea 1\nlínea 2", "Gasto Software"}


def test_plain_export_is_split_over_tasks(spark):
    folder = tempfile.mkdtemp(prefix="plain-")
    write_text(folder, "gastos", "expense_id,monto\n" + "".join(f"G-{i},{i}\n" for i in range(20000)))
    path = os.path.join(folder, "gastos.csv")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    spark.conf.set(MULTILINE_SETTING, "false")
    try:
        split = read_csv_text(spark, path)
        assert split.count() == 20000 and split.rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset(MULTILINE_SETTING)
    assert read_csv_text(spark, path).rdd.getNumPartitions() == 1


def test_missing_file_names_the_path(spark):
    folder = tempfile.mkdtemp(prefix="empty-")
    with pytest.raises(AnalysisException, match="ventas"):
        star.monthly_summary(spark, folder).collect()
