"""Cash and dashboard jobs: margins, month-over-month change, bank flows, burn, runway, risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import aging, forecast, kpis, summary
from ledgerflow.plans.context import Ledgers
from ledgerflow.plans.receivables import CLOSING_DATE

# Categories counted as direct cost of sales by the gross margin.
DIRECT_COST_CATEGORIES = ("Suministros", "Honorarios")
OPENING_CASH = 0


def _by_currency(books: Ledgers) -> DataFrame:
    return summary.monthly_summary(books.movements, by=("moneda",))


def net_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net margin per month and currency: profit as a fraction of income."""
    return kpis.net_margin(_by_currency(Ledgers(spark, data_dir)))


def gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross margin per month and currency with supplies and fees as direct cost."""
    return kpis.gross_margin(Ledgers(spark, data_dir).movements, DIRECT_COST_CATEGORIES)


def mom_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month % change in income, expense and profit per currency."""
    return kpis.mom_change(_by_currency(Ledgers(spark, data_dir)))


def net_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank inflow, outflow and net flow per month and currency (one row per movement id)."""
    return kpis.net_cash_flow(Ledgers(spark, data_dir).bank_flows)


def burn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing three-month gross and net cash burn per currency."""
    return kpis.burn_rate(kpis.net_cash_flow(Ledgers(spark, data_dir).bank_flows))


def runway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months of cash left at the current net burn, per currency and month."""
    flows = kpis.net_cash_flow(Ledgers(spark, data_dir).bank_flows)
    return kpis.runway(kpis.burn_rate(flows), OPENING_CASH)


def daily_bank_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily net movement and running bank balance per currency."""
    return kpis.daily_bank_balance(Ledgers(spark, data_dir).bank_flows)


def cash_vs_accrual_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accrual profit against bank net cash flow per month and currency."""
    books = Ledgers(spark, data_dir)
    return kpis.cash_vs_accrual(_by_currency(books), kpis.net_cash_flow(books.bank_flows))


def executive_kpi_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income, expense, profit, margin, income change and cash flow per month and currency."""
    books = Ledgers(spark, data_dir)
    return kpis.executive_kpi_panel(_by_currency(books), kpis.net_cash_flow(books.bank_flows))


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite 0-100 credit and liquidity risk score per currency."""
    books = Ledgers(spark, data_dir)
    return kpis.risk_score(books.bank_flows, aging.aged_receivables(books.cxc, CLOSING_DATE))


def risk_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic-light risk label per currency."""
    return kpis.risk_alert(risk_score(spark, data_dir))


def liquidity_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected cash flow and bank balance per currency for the six months after 2025-12-31."""
    books = Ledgers(spark, data_dir)
    return forecast.liquidity_projection(books.bank_flows, books.cxc, books.contratos, CLOSING_DATE)
