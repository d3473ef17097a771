"""Early warnings and books, on hand-worked rows: double payments, outliers, projections, missing charges, accounts."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import expense_checks, reports
from ledgerflow.operators.books import postings, trial_balance
from ledgerflow.operators.forecast import liquidity_projection, missing_contract_charges
from ledgerflow.plans import billing, receivables
from ledgerflow.plans.context import Ledgers
from tests.ledgers import expense, movement, receivable, sale, write_ledgers


def contract(tipo="Gasto", moneda="USD", monto="20.00", entidad="Proveedor B", concepto="Hosting", **kw):
    return {"contrato_id": 1, "tipo": tipo, "entidad": entidad, "concepto": concepto, "categoria": "Software", "moneda": moneda,
            "monto": D(monto), "dia_cobro": 31, "inicio": dt.date(2025, 1, 1), "fin": None, **kw}


def suspects(spark, *gastos, dias=7):
    expenses = expense_checks.supplier_expenses(Ledgers(spark, write_ledgers(spark, gastos=gastos)).gastos)
    return {r.expense_id: (r.anterior_id, r.dias_entre) for r in expense_checks.double_payment_suspects(expenses, dias).collect()}


def test_three_equal_expenses_on_one_day_give_two_suspects(spark):
    assert suspects(spark, *[expense(f"G-{i}") for i in (1, 2, 3)]) == {"G-2": ("G-1", 0), "G-3": ("G-2", 0)}


def test_suspects_across_stretches_and_near_misses(spark):
    got = suspects(spark, expense("G-1", "2025-01-01"), expense("G-2", "2025-01-08"), expense("G-3", "2025-01-16"),
                   expense("G-3", "2025-01-16"), expense("G-4", "2025-01-16", monto="50.01"),
                   expense("G-5", "2025-01-16", moneda="CRC"), expense("G-6", "2025-01-16", proveedor=None))
    assert got == {"G-2": ("G-1", 7)}


def test_suspects_equal_a_plain_scan_of_one_busy_supplier(spark):
    days = [(i * i) % 97 for i in range(400)]
    rows = [expense(f"G-{i:03d}", str(dt.date(2025, 1, 1) + dt.timedelta(day))) for i, day in enumerate(days)]
    in_order = sorted((r["fecha"], r["expense_id"]) for r in rows)
    expected = {}
    for (before, first), (after, second) in zip(in_order, in_order[1:]):
        gap = (dt.date.fromisoformat(after) - dt.date.fromisoformat(before)).days
        if gap <= 3:
            expected[second] = (first, gap)
    assert suspects(spark, *rows, dias=3) == expected


def test_outliers_against_an_exact_median(spark):
    rows = [expense(f"G-{i}", monto=str(m)) for i, m in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 9, 55, 56])]
    checked = expense_checks.supplier_expenses(Ledgers(spark, write_ledgers(spark, gastos=rows)).gastos)
    assert expense_checks.expense_outliers(checked).count() == 0  # the median is 6
    even = expense_checks.expense_outliers(checked.where("monto <> 9")).collect()  # the median is 5.5
    assert [(r.monto, r.mediana, round(r.veces, 3)) for r in even] == [(D("56.00"), D("5.500"), 10.182)]


def test_projection_for_two_currencies_and_months_without_flows(spark):
    books = Ledgers(spark, write_ledgers(
        spark, banco=[movement("B-1", "2025-12-30", "100.00"), movement("B-2", "2026-01-02", "7.00")],
        cxc=[receivable("F-1", "2026-02-10", "30.00"), receivable("F-2", "2025-12-31", "99.00"), receivable("F-3", "junk", "99.00")],
        contratos=[contract(fin=dt.date(2026, 1, 31)), contract("Ingreso", "CRC", "5.00", inicio=dt.date(2026, 3, 1))]))
    got = liquidity_projection(books.bank_flows, books.cxc, books.contratos, dt.date(2025, 12, 31), meses=3)
    rows = {(r.moneda, r.anio_mes): tuple(map(int, (r.cobros, r.ingresos_fijos, r.gastos_fijos, r.neto, r.saldo))) for r in got.collect()}
    assert rows == {
        ("USD", "2026-01"): (0, 0, 20, -20, 80), ("USD", "2026-02"): (30, 0, 0, 30, 110), ("USD", "2026-03"): (0, 0, 0, 0, 110),
        ("CRC", "2026-01"): (0, 0, 0, 0, 0), ("CRC", "2026-02"): (0, 0, 0, 0, 0), ("CRC", "2026-03"): (0, 5, 0, 5, 5)}


def test_missing_charges_count_documents_per_item_and_month(spark):
    books = Ledgers(spark, write_ledgers(
        spark, contratos=[contract(), contract(concepto="Hosting - Web")],
        gastos=[expense("G-1", "2025-01-31", concepto=" Hosting - Web - enero"), expense("G-1", "2025-01-31", concepto=" Hosting - Web - enero"),
                expense("G-2", "2025-02-28", concepto="Hosting"), expense("G-3", "2025-02-28", concepto="Hostings")]))
    got = missing_contract_charges(books.contratos, books.ventas, books.gastos, dt.date(2025, 1, 1), dt.date(2025, 2, 28))
    assert [(r.concepto, r.anio_mes, r.cargos, r.documentos, r.faltantes) for r in got.collect()] == [("Hosting - Web", "2025-02", 1, 0, 1)]


def test_books_balance(spark):
    books = Ledgers(spark, write_ledgers(
        spark, ventas=[sale("F-1", "2025-01-10")], gastos=[expense("G-1", "2025-01-12")],
        banco=[movement("B-1", "2025-03-01", "113.00"), movement("B-2", "2025-03-02", "-2.00", descripcion="Comisión tarjeta F-1")]))
    got = trial_balance(postings(books.ventas, books.gastos, books.unique_bank)).collect()
    assert {r.cuenta: int(r.saldo) for r in got if r.anio_mes == "2025-03"} == {
        "Clientes": 0, "IVA": -13, "Ventas": -100, "Gastos": 50, "Proveedores": -50, "Banco": 111, "Comisiones Bancarias": 2}
    assert len(got) == 7 * 3 and sum(r.debe - r.haber for r in got) == 0


def test_payment_terms_of_paid_and_unpaid_expenses(spark):
    folder = write_ledgers(spark, gastos=[expense("G-1", "2025-01-10"), expense("G-2", "2025-01-10"), expense("G-3", proveedor=None)],
                           banco=[movement("B-1", "2025-01-14", "-50", descripcion="Pago Proveedor B (G-1)"),
                                  movement("B-2", "2025-01-12", "-50", descripcion="Pago Proveedor B (G-1)")])
    got = {r.proveedor: tuple(r)[1:] for r in billing.supplier_payment_terms(spark, folder).collect()}
    assert got == {"Proveedor B": (2, 1, 2.0, 2, 2), None: (1, 0, None, None, None)}


def test_trend_of_a_part_payment_and_a_settled_invoice(spark):
    folder = write_ledgers(
        spark, ventas=[sale("F-1", "2025-01-10", "100.00", estado="Pendiente", dias_credito="0", fecha_vencimiento="2025-01-10"),
                       sale("F-2", "2025-02-10", "40.00", dias_credito="30"), sale("F-3", "2025-04-10", "1.00")],
        pagos=[{"pago_id": 1, "invoice_id": "F-1", "fecha": dt.date(2025, 3, 31), "monto": D("60.00"), "metodo_pago": None}],
        banco=[movement("B-1", "2025-03-31", "40.00", descripcion="Depósito Cliente A (F-2)")])
    got = {(str(r.fin_mes), r.bucket): (r.facturas, int(r.saldo)) for r in receivables.receivables_aging_trend(spark, folder).collect()}
    assert got == {("2025-01-31", "1-30"): (1, 100), ("2025-02-28", "31-60"): (1, 100), ("2025-02-28", "No vencido"): (1, 40),
                   ("2025-03-31", "61-90"): (1, 40), ("2025-04-30", "90+"): (1, 40)}


def test_slices_group_and_filter_on_any_attribute(spark):
    books = Ledgers(spark, write_ledgers(
        spark, ventas=[sale("F-1", "2025-01-10", "100"), sale("F-2", "2025-04-10", "40", producto="Curso")], gastos=[expense("G-1", "2025-04-11")]))
    by_document = reports.star_slice(books.movements, ["documento"], calendar=books.calendar, where="trimestre = 2 and detalle <> 'Servicio'")
    assert {r.documento: int(r.utilidad) for r in by_document.collect()} == {"F-2": 40, "G-1": -50}
    by_text = reports.star_slice(books.movements, ["detalle"], entities=books.entities, where=F.col("entidad_id") == 1)
    assert {r.detalle: int(r.ingreso) for r in by_text.collect()} == {"Servicio": 100, "Curso": 40}
    assert reports.attributes_in("moneda = 'USD' and trimestre = 2", books.attributes) == ["moneda", "trimestre"]
    with pytest.raises(ValueError, match="trimestre"):
        reports.star_slice(books.movements, ["trimestre"])
