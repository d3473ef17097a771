"""Hand-written ledgers for the decisions that the shipped data never exercises."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerflow.operators import dimensions, kpis, movements, validation
from ledgerflow.operators.movements import MissingColumnError
from ledgerflow.plans import billing as billing_jobs
from ledgerflow.plans import cash, mart, quality, receivables as recv_jobs, star
from tests.ledgers import expense, money, movement, receivable, sale, write_ledgers

D = Decimal


def rows(df, order=None):
    out = [r.asDict() for r in df.collect()]
    return sorted(out, key=lambda r: tuple(str(r[k]) for k in (order or r.keys())))


def test_padded_names_share_an_id_and_aging_keeps_padding(spark):
    # names padded with a tab and a no-break space, made up for the test
    folder = write_ledgers(
        spark,
        ventas=[sale("F-1", cliente="Acme"), sale("F-2", cliente="\tAcme ")],
        cxc=[receivable("F-2", cliente=" Acme\t")],
    )
    ents = rows(star.entity_dimension(spark, folder))
    assert ents == [{"entidad": "Acme", "entidad_id": 1}]
    aged = rows(recv_jobs.receivables_aging(spark, folder))
    assert aged[0]["cliente"] == " Acme\t" and aged[0]["entidad_id"] == 1


def test_code_point_order_and_shared_names(spark):
    folder = write_ledgers(
        spark,
        ventas=[sale("F-1", cliente="Zed"), sale("F-2", cliente="Ab"), sale("F-3", cliente=None)],
        gastos=[expense("G-1", proveedor="Ñu"), expense("G-2", proveedor="AZ"), expense("G-3", proveedor="Ab")],
    )
    ents = [(r["entidad"], r["entidad_id"]) for r in star.entity_dimension(spark, folder).orderBy("entidad_id").collect()]
    assert ents == [("AZ", 1), ("Ab", 2), ("Zed", 3), ("Ñu", 4), (None, 5)]
    fact = star.fact_movements(spark, folder)
    assert fact.count() == 6
    assert fact.filter("entidad is null").select("entidad_id").first()[0] == 5


def test_category_under_both_types_gets_two_ids(spark):
    folder = write_ledgers(spark, ventas=[sale(categoria="Mixta")], gastos=[expense(categoria="Mixta")])
    cats = rows(star.category_dimension(spark, folder), ["categoria_id"])
    assert [(c["tipo"], c["categoria"], c["categoria_id"]) for c in cats] == [
        ("Gasto", "Mixta", 1), ("Ingreso", "Mixta", 2)]
    assert star.fact_movements(spark, folder).count() == 2


def test_credit_note_counts_as_positive_income(spark):
    folder = write_ledgers(spark, ventas=[
        sale("F-1", subtotal="-100", impuesto="-13", monto="-113"), sale("F-1", subtotal="-100", impuesto="-13",
                                                                         monto="-113")])
    fact = rows(star.fact_movements(spark, folder))
    assert len(fact) == 2
    assert (fact[0]["subtotal"], fact[0]["impuesto"], fact[0]["monto"]) == (D("-100.00"), D("-13.00"), D("113.00"))
    notes = rows(quality.credit_notes(spark, folder))
    assert len(notes) == 2 and notes[0]["monto"] == D("-113.00")


def test_bucket_edges(spark):
    as_of = dt.date(2025, 12, 31)
    days = [-1, 0, 1, 30, 31, 60, 61, 90, 91]
    cxc = [receivable(f"F-{i}", fecha_vencimiento=str(as_of - dt.timedelta(days=d))) for i, d in enumerate(days)]
    folder = write_ledgers(spark, cxc=cxc)
    aged = rows(recv_jobs.receivables_aging_at(spark, folder))
    by_days = {r["dias_vencidos"]: r["bucket"] for r in aged}
    assert by_days == {-1: "No vencido", 0: "No vencido", 1: "1-30", 30: "1-30", 31: "31-60", 60: "31-60",
                       61: "61-90", 90: "61-90", 91: "90+"}


def test_bad_due_dates_are_quarantined_and_reasons_given(spark):
    cxc = [receivable("F-1", fecha_vencimiento=None), receivable("F-2", fecha_vencimiento=" "),
           receivable("F-3", fecha_vencimiento="2024-02-30"), receivable("F-4", fecha_vencimiento="31/12/2024"),
           receivable("F-5", fecha_vencimiento=" 2025-03-01 ")]
    folder = write_ledgers(spark, cxc=cxc, ventas=[sale()])
    rejected = {r["invoice_id"]: r["motivo"] for r in quality_rejected(spark, folder)}
    assert rejected == {"F-1": "nula", "F-2": "vacia", "F-3": "invalida", "F-4": "invalida"}
    aged = rows(recv_jobs.receivables_aging(spark, folder))
    assert [r["invoice_id"] for r in aged] == ["F-5"]
    # the future due date becomes the cutoff, outside the calendar
    assert aged[0]["as_of"] == dt.date(2025, 3, 1)
    cal = star.date_dimension(spark, folder).agg({"fecha": "max"}).first()[0]
    assert cal == dt.date(2025, 1, 10)


def quality_rejected(spark, folder):
    return recv_jobs.rejected_receivables(spark, folder).collect()


def test_invalid_sale_dates_fail_the_load_with_fifteen_examples(spark, scratch_dir):
    bad = [sale(f"F-{i:02d}", fecha=v) for i, v in enumerate(["2025-02-30", "x", ""] * 7)]
    folder = write_ledgers(spark, ventas=bad + [sale("F-99")])
    report = {(r["tabla"], r["columna"]): r["invalidos"] for r in quality.ledger_validation_report(spark, folder).collect()}
    assert report[("ventas", "fecha")] == 21
    examples = quality.invalid_date_examples(spark, folder).collect()
    assert len(examples) == 15 and examples[0]["documento"] == "F-00"
    target = os.path.join(scratch_dir, "mart")
    with pytest.raises(validation.LedgerValidationError, match="ventas.fecha: 21"):
        mart.build_ledger_mart(spark, folder, target)
    assert not os.path.exists(target)


@pytest.mark.parametrize("junk", ["NaN", "inf", "1,000", "", None])
def test_junk_amounts_fail_the_load(spark, scratch_dir, junk):
    folder = write_ledgers(spark, ventas=[sale()], gastos=[expense(monto=junk)])
    with pytest.raises(validation.LedgerValidationError, match="gastos.monto"):
        mart.build_ledger_mart(spark, folder, os.path.join(scratch_dir, "mart"))


def test_receivable_with_bad_due_date_and_bad_balance_is_dropped_without_error(spark, scratch_dir):
    folder = write_ledgers(spark, ventas=[sale()], cxc=[receivable("F-1", fecha_vencimiento="x", saldo="junk"),
                                                        receivable("F-2")])
    out = {r["tabla"]: r for r in mart.build_ledger_mart(spark, folder, os.path.join(scratch_dir, "m")).collect()}
    assert out["cxc_aging"]["filas"] == 1


def test_missing_required_column_is_named(spark):
    folder = write_ledgers(spark, ventas=[sale()])
    ventas = spark.read.parquet(os.path.join(folder, "ventas.parquet")).drop("fecha")
    with pytest.raises(MissingColumnError, match="fecha"):
        movements.sales_movements(ventas)


def test_defaults_apply_only_to_absent_columns(spark):
    folder = write_ledgers(spark, ventas=[sale(moneda=None)])
    ventas = spark.read.parquet(os.path.join(folder, "ventas.parquet"))
    reduced = rows(movements.sales_movements(ventas.select("fecha", "monto")))[0]
    assert (reduced["moneda"], reduced["categoria"], reduced["estado"], reduced["entidad"], reduced["documento"]) == (
        "CRC", "Ingresos", "Pagada", "", "")
    assert reduced["subtotal"] == D("113.00") and reduced["impuesto"] == D("0.00")
    full = rows(movements.sales_movements(ventas))[0]
    assert full["moneda"] is None


def test_expenses_only_month(spark):
    folder = write_ledgers(spark, gastos=[expense(monto="80.00")])
    summary = rows(star.monthly_summary(spark, folder))
    assert summary == [{"anio_mes": "2025-01", "Gasto": D("80.00"), "Ingreso": D("0.00"), "utilidad": D("-80.00")}]
    assert rows(cash.net_margin(spark, folder))[0]["margen_neto"] is None


def test_currencies_stay_apart(spark):
    folder = write_ledgers(spark, ventas=[sale("F-1", moneda="USD", estado="Pendiente"),
                                          sale("F-2", moneda="CRC", estado="Pagada")])
    assert rows(star.monthly_summary(spark, folder))[0]["Ingreso"] == D("226.00")
    assert len(rows(star.monthly_summary_by_currency(spark, folder))) == 2


def test_tax_rounding(spark):
    folder = write_ledgers(spark, ventas=[sale("F-1", subtotal="0.50", monto="0.57"),
                                          sale("F-2", subtotal="-100", monto="-113"),
                                          sale("F-3", subtotal=None)])
    tax = {r["invoice_id"]: r for r in billing_jobs.invoice_tax(spark, folder).collect()}
    assert tax["F-1"]["impuesto"] == D("0.07") and tax["F-1"]["coincide"] is True
    assert tax["F-2"]["impuesto"] == D("-13.00")
    assert tax["F-3"]["coincide"] is None


def test_due_dates(spark):
    folder = write_ledgers(spark, ventas=[
        sale("F-1", fecha_vencimiento=" ", dias_credito=None),
        sale("F-2", fecha_vencimiento=None, dias_credito="30 días"),
        sale("F-3", fecha_vencimiento=None, dias_credito="45.0"),
        sale("F-4", fecha_vencimiento="2024-02-30", dias_credito="15"),
        sale("F-5", fecha_vencimiento="2025-03-01", dias_credito="15")])
    due = {r["invoice_id"]: (r["dias_credito"], r["fecha_vencimiento"]) for r in billing_jobs.due_dates(spark, folder).collect()}
    assert due == {"F-1": (30, dt.date(2025, 2, 9)), "F-2": (30, dt.date(2025, 2, 9)),
                   "F-3": (45, dt.date(2025, 2, 24)), "F-4": (15, None), "F-5": (15, dt.date(2025, 3, 1))}


def test_recurring_schedule_clamps_to_month_end(spark):
    folder = write_ledgers(spark, contratos=[
        {"contrato_id": 1, "tipo": "Ingreso", "entidad": "A", "concepto": "Plan", "categoria": "Ingresos",
         "moneda": "USD", "monto": D("10.00"), "dia_cobro": 31, "inicio": dt.date(2025, 1, 15), "fin": dt.date(2025, 3, 30)},
        {"contrato_id": 2, "tipo": "Gasto", "entidad": "B", "concepto": "Pago Alquiler", "categoria": "Alquiler",
         "moneda": "USD", "monto": D("5.00"), "dia_cobro": 1, "inicio": dt.date(2025, 5, 1), "fin": dt.date(2025, 4, 1)}])
    got = [(r["contrato_id"], r["fecha"]) for r in billing_jobs.recurring_schedule(spark, folder).orderBy("fecha").collect()]
    assert got == [(1, dt.date(2025, 1, 31)), (1, dt.date(2025, 2, 28))]


def test_mom_change_with_a_gap(spark):
    folder = write_ledgers(spark, ventas=[sale("F-1", fecha="2025-01-05", monto="100"),
                                          sale("F-2", fecha="2025-03-05", monto="100")])
    mom = {r["anio_mes"]: r["var_ingreso"] for r in cash.mom_change(spark, folder).collect()}
    assert mom == {"2025-01": None, "2025-02": -100.0, "2025-03": None}


def test_concentration_with_equal_debtors(spark):
    four = [receivable(f"F-{i}", cliente=f"C{i}", saldo="10") for i in range(4)]
    folder = write_ledgers(spark, cxc=four)
    assert rows(recv_jobs.top_customer_concentration(spark, folder))[0]["pct_top3"] == 75.0
    folder = write_ledgers(spark, cxc=four[:2])
    assert rows(recv_jobs.top_customer_concentration(spark, folder))[0]["pct_top3"] == 100.0


def test_runway_from_opening_cash(spark):
    flows = spark.createDataFrame(
        [("USD", "2025-01", D("0"), D("100"), D("-100")), ("USD", "2025-02", D("0"), D("100"), D("-100")),
         ("USD", "2025-03", D("0"), D("100"), D("-100"))],
        "moneda string, anio_mes string, entradas decimal(38,2), salidas decimal(38,2), neto decimal(38,2)")
    out = rows(kpis.runway(kpis.burn_rate(flows), 1000), ["anio_mes"])
    assert out[2]["burn_neto"] == 100.0 and out[2]["runway_meses"] == 7.0 and out[2]["caja"] == D("700.00")


def test_alert_thresholds(spark):
    scores = spark.createDataFrame([("A", 39.99), ("B", 40.0), ("C", 70.0)], "moneda string, score double")
    got = {r["moneda"]: r["alerta"] for r in kpis.risk_alert(scores).collect()}
    assert got == {"A": "Bajo riesgo", "B": "Riesgo moderado", "C": "Riesgo crítico"}


def test_calendar_bounds(spark):
    bounds = spark.createDataFrame([(dt.date(2024, 2, 28), dt.date(2024, 3, 1))], "desde date, hasta date")
    cal = rows(dimensions.date_dimension(bounds), ["fecha"])
    assert [c["fecha"] for c in cal] == [dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]
    assert (cal[0]["mes"], cal[0]["dia_semana"], cal[0]["trimestre"]) == ("Feb", "Wed", 1)
    empty = spark.createDataFrame([(None, None)], "desde date, hasta date")
    assert dimensions.date_dimension(empty).count() == 0


def test_unknown_receivable_customer_keeps_its_row(spark):
    folder = write_ledgers(spark, ventas=[sale(cliente="Acme")], cxc=[receivable(cliente="Desconocido")])
    got = rows(quality.unmatched_receivable_customers(spark, folder))
    assert [r["cliente"] for r in got] == ["Desconocido"]


def test_bank_redeliveries_count_once(spark):
    first = dt.datetime(2025, 1, 11, 9, 0)
    folder = write_ledgers(spark, banco=[
        movement("B-1", monto="100", recibido=first),
        movement("B-1", monto="100", recibido=first + dt.timedelta(days=8)),
        movement("B-2", monto="-30", tipo="Gasto", descripcion="Pago X (G-1)", recibido=first),
        movement("B-2", monto="-30", tipo="Gasto", descripcion="Pago X (G-1)", recibido=first)])
    flow = rows(cash.net_cash_flow(spark, folder))[0]
    assert (flow["entradas"], flow["salidas"], flow["neto"]) == (D("100.00"), D("30.00"), D("70.00"))
    late = rows(quality.late_bank_arrivals(spark, folder))[0]
    assert (late["entregas"], late["repetidas"], late["tardias"], late["max_dias"]) == (4, 2, 1, 9)


def test_open_receivables_and_reconciliation(spark):
    folder = write_ledgers(
        spark,
        ventas=[sale("F-1", estado="Pendiente ", monto="100"), sale("F-2", estado=None, monto="50"),
                sale("F-3", estado="Pagada", monto="70")],
        pagos=[{"pago_id": 1, "invoice_id": "F-1", "fecha": dt.date(2025, 1, 20), "monto": D("40.00"), "metodo_pago": "SINPE"},
               {"pago_id": 2, "invoice_id": None, "fecha": dt.date(2025, 1, 21), "monto": D("5.00"), "metodo_pago": "SINPE"}],
        cxc=[receivable("F-1", saldo="60.00"), receivable("F-7", saldo="10.00")])
    open_rows = {r["invoice_id"]: (r["pagado"], r["saldo"], r["estado"]) for r in recv_jobs.open_receivables(spark, folder).collect()}
    assert open_rows == {"F-1": (D("40.00"), D("60.00"), "Parcial"), "F-2": (D("0.00"), D("50.00"), "Pendiente")}
    rec = {r["invoice_id"]: r["estado"] for r in recv_jobs.receivables_reconciliation(spark, folder).collect()}
    assert rec == {"F-1": "coincide", "F-2": "solo_ventas", "F-7": "solo_cxc"}


def test_gross_margin_direct_categories(spark):
    folder = write_ledgers(spark, ventas=[sale(monto="200")],
                           gastos=[expense("G-1", categoria="Suministros", monto="50"),
                                   expense("G-2", categoria="suministros", monto="30")])
    got = rows(cash.gross_margin(spark, folder))[0]
    assert got["costo_directo"] == D("50.00") and got["margen_bruto"] == 0.75


def test_star_slice_by_category_id_and_month_with_filter(spark):
    from pyspark.sql import functions as F
    from ledgerflow.operators import reports
    folder = write_ledgers(spark, ventas=[sale("F-1", monto="100"), sale("F-2", fecha="2025-02-03", monto="40")],
                           gastos=[expense("G-1", monto="30"), expense("G-2", monto="20", categoria="Alquiler")])
    from ledgerflow.plans.context import Ledgers
    books = Ledgers(spark, folder)
    cal = dimensions.date_dimension(books.date_bounds)
    out = reports.star_slice(books.movements, ["anio_mes", "categoria_id"], calendar=cal,
                             categories=books.categories, where=F.col("anio_mes") == "2025-01")
    got = {r["categoria_id"]: (r["ingreso"], r["gasto"], r["movimientos"]) for r in out.collect()}
    # ids: (Gasto, Alquiler)=1, (Gasto, Software)=2, (Ingreso, Ingresos)=3
    assert got == {1: (D("0.00"), D("20.00"), 1), 2: (D("0.00"), D("30.00"), 1), 3: (D("100.00"), D("0.00"), 1)}


def test_bank_reconciliation_keeps_unreadable_amounts_and_missing_ids(spark):
    folder = write_ledgers(
        spark, ventas=[sale(None), sale("F-2", monto="x")],
        gastos=[expense("G-1", monto="x"), expense("G-2"), expense("G-2")],
        banco=[movement("B-1", monto="x", descripcion="Pago B (G-1)"), movement("B-2", "2025-01-11", "-50.00", descripcion="Pago B (G-2)"),
               movement("B-3", monto="x", descripcion="Pago B ()")])
    got = {(r.origen, r.documento): (r.esperado, r.en_banco, r.movimientos, r.estado)
           for r in billing_jobs.bank_reconciliation(spark, folder).collect()}
    assert got == {
        ("Ventas", None): (money("113.00"), None, 0, "sin_movimiento"), ("Ventas", "F-2"): (None, None, 0, "sin_movimiento"),
        ("Gastos", "G-1"): (None, None, 1, "conciliado"), ("Gastos", "G-2"): (money("-50.00"), money("-50.00"), 1, "conciliado"),
        ("Gastos", ""): (None, None, 1, "solo_banco")}


def test_bank_reconciliation_outcomes(spark):
    folder = write_ledgers(
        spark,
        ventas=[sale("F-1", monto="113.00", cliente="Acme"), sale("F-2", monto="50.00", cliente="Beta")],
        gastos=[expense("G-1", monto="40.00", proveedor="Prov (Sur)")],
        banco=[movement("B-1", monto="113.00", descripcion="Depósito Acme (F-1)"),
               movement("B-2", monto="-41.00", tipo="Gasto", descripcion="Pago Prov (Sur) (G-1)"),
               movement("B-3", monto="20.00", descripcion="Depósito Nadie (F-9)"),
               movement("B-4", monto="-15.00", tipo="Gasto", descripcion="Comisión bancaria mensual")])
    got = {(r["origen"], r["documento"]): (r["estado"], r["movimientos"])
           for r in billing_jobs.bank_reconciliation(spark, folder).collect()}
    assert got == {("Ventas", "F-1"): ("conciliado", 1), ("Ventas", "F-2"): ("sin_movimiento", 0),
                   ("Gastos", "G-1"): ("diferencia", 1), ("Ventas", "F-9"): ("solo_banco", 1)}
