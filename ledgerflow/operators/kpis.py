"""Dashboard indicators: margins, month-over-month change, cash flow, burn, runway, risk.

Windows always run over aggregates (one row per month or day and currency),
never over ledger rows.  Calendars of months or days are generated per
currency from its first to its last period, so a quiet period counts as 0
instead of being skipped.  Every ratio is null for a zero denominator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import SUM_MONEY, clamp, fraction, month_key, percent
from ledgerflow.operators.joins import lookup
from ledgerflow.operators.receivables import debt_measures


def _zero():
    return F.lit(0).cast(SUM_MONEY)

# Risk score weights (liquidity, delinquency, concentration) and alert cut-offs.
RISK_WEIGHTS = (0.4, 0.4, 0.2)
ALERT_CUTS = (40.0, 70.0)
ALERT_LABELS = ("Bajo riesgo", "Riesgo moderado", "Riesgo crítico")


def _same(left: DataFrame, right: DataFrame, keys) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def fill_months(df: DataFrame, measures, by=("moneda",)) -> DataFrame:
    """``df`` on every month from each ``by`` group's first to last; missing measures become 0.

    Each row brings the quiet months up to the next one, so ``df`` is computed once.
    """
    month = F.to_date("anio_mes", "yyyy-MM")
    following = F.lead(month).over(Window.partitionBy(*by).orderBy("anio_mes"))
    until = F.coalesce(F.add_months(following, -1), month)
    rows = df.select(*by, *measures, month.alias("_own"), until.alias("_until")).withColumn(
        "_m", F.explode(F.sequence("_own", "_until", F.expr("interval 1 month"))))
    return rows.select(*by, month_key("_m").alias("anio_mes"), *[
        F.coalesce(F.when(F.col("_m") == F.col("_own"), F.col(m)), _zero()).cast(SUM_MONEY).alias(m) for m in measures])


# ---- accrual ---------------------------------------------------------------

def net_margin(summary_by_currency: DataFrame) -> DataFrame:
    """Profit as a fraction of income per month and currency (null without income)."""
    s = summary_by_currency
    return s.select(
        "anio_mes", "moneda",
        F.col("Ingreso").alias("ingreso"), F.col("Gasto").alias("gasto"), "utilidad",
        fraction(F.col("Ingreso") - F.col("Gasto"), F.col("Ingreso")).alias("margen_neto"))


def gross_margin(movements: DataFrame, directas=("Suministros", "Honorarios")) -> DataFrame:
    """(income - direct cost) / income per month and currency; direct = chosen categories."""
    out = movements.groupBy(month_key("fecha").alias("anio_mes"), "moneda").agg(
        F.coalesce(F.sum(F.when(F.col("tipo") == "Ingreso", F.col("monto"))), _zero()).cast(SUM_MONEY).alias("ingreso"),
        F.coalesce(F.sum(F.when((F.col("tipo") == "Gasto") & F.col("categoria").isin(*directas),
                                F.col("monto"))), _zero()).cast(SUM_MONEY).alias("costo_directo"))
    return out.withColumn(
        "margen_bruto", fraction(F.col("ingreso") - F.col("costo_directo"), F.col("ingreso")))


def _change(cur: Column, prev: Column) -> Column:
    p = prev.cast("double")
    return F.when(p != 0, (cur.cast("double") / p - 1.0) * 100.0)


def mom_change(summary_by_currency: DataFrame, by=("moneda",)) -> DataFrame:
    """Month-over-month % change of income, expense and profit per ``by`` group (currency)."""
    by = list(by)
    base = summary_by_currency.select(
        *by, "anio_mes", F.col("Ingreso").alias("ingreso"),
        F.col("Gasto").alias("gasto"), "utilidad")
    full = fill_months(base, ("ingreso", "gasto", "utilidad"), by)
    w = Window.partitionBy(*by).orderBy("anio_mes")
    return full.select(
        *by, "anio_mes", "ingreso", "gasto", "utilidad",
        *[_change(F.col(m), F.lag(m).over(w)).alias(f"var_{m}") for m in ("ingreso", "gasto", "utilidad")])


# ---- cash ------------------------------------------------------------------

def net_cash_flow(bank_moves: DataFrame, by=("moneda",)) -> DataFrame:
    """Inflow, outflow and net flow per month and ``by`` group; the sign of monto decides."""
    return bank_moves.groupBy(month_key("fecha").alias("anio_mes"), *by).agg(
        F.coalesce(F.sum(F.when(F.col("monto") > 0, F.col("monto"))), _zero()).cast(SUM_MONEY).alias("entradas"),
        F.coalesce(-F.sum(F.when(F.col("monto") < 0, F.col("monto"))), _zero()).cast(SUM_MONEY).alias("salidas"),
        F.coalesce(F.sum("monto"), _zero()).cast(SUM_MONEY).alias("neto"))


def burn_rate(cash_flow: DataFrame, months: int = 3, by=("moneda",)) -> DataFrame:
    """Trailing mean outflow (gross burn) and max(0, -trailing mean net flow) (net burn)."""
    by = list(by)
    full = fill_months(cash_flow.select(*by, "anio_mes", "entradas", "salidas", "neto"),
                       ("entradas", "salidas", "neto"), by)
    w = Window.partitionBy(*by).orderBy("anio_mes").rowsBetween(-(months - 1), 0)
    return full.select(
        *by, "anio_mes", "neto",
        F.avg(F.col("salidas").cast("double")).over(w).alias("burn_bruto"),
        F.greatest(F.lit(0.0), -F.avg(F.col("neto").cast("double")).over(w)).alias("burn_neto"))


def runway(burn: DataFrame, apertura=0, by=("moneda",)) -> DataFrame:
    """Cash on hand (opening + running net flow) and months it lasts at the net burn."""
    by = list(by)
    w = Window.partitionBy(*by).orderBy("anio_mes").rowsBetween(Window.unboundedPreceding, 0)
    caja = (F.lit(apertura).cast(SUM_MONEY) + F.sum("neto").over(w)).cast(SUM_MONEY)
    out = burn.select(*by, "anio_mes", caja.alias("caja"), "burn_neto")
    return out.withColumn(
        "runway_meses",
        F.when(F.col("burn_neto") != 0,
               F.greatest(F.col("caja").cast("double"), F.lit(0.0)) / F.col("burn_neto")))


def daily_bank_balance(bank_moves: DataFrame, by=("moneda",)) -> DataFrame:
    """Per ``by`` group and day (quiet days included): movements, net movement, running balance."""
    by = list(by)
    per_day = bank_moves.groupBy(*by, "fecha").agg(
        F.count(F.lit(1)).alias("movimientos"), F.sum("monto").cast(SUM_MONEY).alias("neto_dia"))
    span = per_day.groupBy(*by).agg(F.min("fecha").alias("_lo"), F.max("fecha").alias("_hi"))
    days = span.select(*by, F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 day"))).alias("fecha"))
    full = lookup(days, per_day, [*by, "fecha"]).select(
        *by, "fecha",
        F.coalesce(F.col("movimientos"), F.lit(0).cast("bigint")).alias("movimientos"),
        F.coalesce(F.col("neto_dia"), _zero()).cast(SUM_MONEY).alias("neto_dia"))
    w = Window.partitionBy(*by).orderBy("fecha").rowsBetween(Window.unboundedPreceding, 0)
    return full.withColumn("saldo", F.sum("neto_dia").over(w).cast(SUM_MONEY))


def cash_vs_accrual(summary_by_currency: DataFrame, cash_flow: DataFrame) -> DataFrame:
    """Accrual profit against bank net flow per month and currency (0 where absent)."""
    acc = summary_by_currency.select("anio_mes", "moneda", "utilidad", F.lit(True).alias("_acc"))
    cash = cash_flow.select("anio_mes", "moneda", "neto")
    both = acc.join(cash, _same(acc, cash, ["anio_mes", "moneda"]), "full")
    utilidad = F.coalesce(acc["utilidad"], _zero()).cast(SUM_MONEY)
    neto = F.coalesce(cash["neto"], _zero()).cast(SUM_MONEY)
    from_acc = acc["_acc"].isNotNull()
    return both.select(
        F.when(from_acc, acc["anio_mes"]).otherwise(cash["anio_mes"]).alias("anio_mes"),
        F.when(from_acc, acc["moneda"]).otherwise(cash["moneda"]).alias("moneda"),
        utilidad.alias("utilidad"), neto.alias("neto"), (utilidad - neto).cast(SUM_MONEY).alias("diferencia"))


def executive_kpi_panel(summary_by_currency: DataFrame, cash_flow: DataFrame) -> DataFrame:
    """Income, expense, profit, net margin, income change and net cash flow per month and currency."""
    months = Window.partitionBy("moneda").orderBy("anio_mes")
    month_before = month_key(F.add_months(F.to_date("anio_mes", "yyyy-MM"), -1))
    before = F.when(F.lag("anio_mes").over(months) == month_before, F.lag("ingreso").over(months))
    accrual = net_margin(summary_by_currency).withColumn("var_ingreso", _change(F.col("ingreso"), before))
    cash = cash_flow.select("anio_mes", "moneda", F.col("neto").alias("flujo_neto"))
    return lookup(accrual, cash, ["anio_mes", "moneda"]).select(
        "anio_mes", "moneda", "ingreso", "gasto", "utilidad", "margen_neto", "var_ingreso", "flujo_neto")


# ---- risk ------------------------------------------------------------------

def risk_score(bank_moves: DataFrame, aged: DataFrame, top: int = 3, weights=RISK_WEIGHTS) -> DataFrame:
    """0-100 score per currency from liquidity, delinquency and concentration.

    liquidez = 100 x outflow / inflow clamped to 0-100 (100 for outflow without
    inflow, 0 without flows); morosidad and concentracion are the shares of the
    receivables balance that is overdue and owed by the ``top`` largest debtors,
    clamped, 0 when missing.
    """
    owed = ("_overdue", "_top", "_owed")
    flows = bank_moves.groupBy("moneda").agg(
        (-F.sum(F.when(F.col("monto") < 0, F.col("monto")))).cast(SUM_MONEY).alias("_out"),
        F.sum(F.when(F.col("monto") > 0, F.col("monto"))).cast(SUM_MONEY).alias("_in"))
    out = (flows.unionByName(debt_measures(aged, top).toDF("moneda", *owed), allowMissingColumns=True)
           .groupBy("moneda").agg(*[F.coalesce(F.max(c), _zero()).alias(c) for c in ("_out", "_in", *owed)]))
    liquidez = (
        F.when(F.col("_in") > 0, clamp(percent(F.col("_out"), F.col("_in")), 0.0, 100.0))
        .when(F.col("_out") > 0, F.lit(100.0))
        .otherwise(F.lit(0.0))
    )
    morosidad = F.coalesce(clamp(percent(F.col("_overdue"), F.col("_owed")), 0.0, 100.0), F.lit(0.0))
    concentracion = F.coalesce(clamp(percent(F.col("_top"), F.col("_owed")), 0.0, 100.0), F.lit(0.0))
    scored = out.select("moneda", liquidez.alias("liquidez"), morosidad.alias("morosidad"),
                        concentracion.alias("concentracion"))
    wl, wm, wc = weights
    return scored.withColumn(
        "score", F.col("liquidez") * wl + F.col("morosidad") * wm + F.col("concentracion") * wc)


def risk_alert(scores: DataFrame, cuts=ALERT_CUTS) -> DataFrame:
    """Traffic-light label of each score: below 40 low, below 70 moderate, else critical."""
    low, high = cuts
    label = (F.when(F.col("score") < low, ALERT_LABELS[0])
             .when(F.col("score") < high, ALERT_LABELS[1])
             .otherwise(ALERT_LABELS[2]))
    return scores.select("moneda", "score", label.alias("alerta"))
