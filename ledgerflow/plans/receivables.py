"""Receivables jobs: aging at the default cutoff or a closing date, and their indicators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import aging, movements, receivables, trend
from ledgerflow.operators.lineage import new_run_id, work_path
from ledgerflow.plans.context import Ledgers

# Closing date of the receivables snapshot used by the indicator jobs.
CLOSING_DATE = dt.date(2025, 12, 31)


def _aged(spark: SparkSession, data_dir: str, as_of=CLOSING_DATE) -> DataFrame:
    return aging.aged_receivables(Ledgers(spark, data_dir).cxc, as_of)


def default_aging(books: Ledgers) -> DataFrame:
    agable = aging.agable_receivables(books.cxc)
    cutoff = aging.aging_cutoff(books.movements, books.bank, agable)
    return aging.receivables_aging(agable, books.entities, cutoff)


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open invoices aged at the default cutoff, with bucket and counterparty id."""
    return default_aging(Ledgers(spark, data_dir))


def receivables_aging_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open invoices and balance per aging bucket, currency and month end."""
    books = Ledgers(spark, data_dir)
    return trend.aging_trend(books.ventas, books.pagos,
                             movements.unique_bank_movements(books.banco, ("fecha", "descripcion", "monto")))


def aging_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default aging date: the latest date seen in movements, bank rows and receivables."""
    books = Ledgers(spark, data_dir)
    return aging.aging_cutoff(books.movements, books.bank, aging.agable_receivables(books.cxc))


def rejected_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receivables the aging drops because their due date is missing or invalid.

    They are written to a new quarantine table under the shared folder and returned from it.
    """
    path = work_path(spark, "quarantine", f"cxc-{new_run_id()}")
    aging.rejected_receivables(Ledgers(spark, data_dir).cxc).write.parquet(path)
    return spark.read.parquet(path)


def receivables_aging_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """All open invoices aged at the closing date 2025-12-31."""
    return aging.receivables_aging_at(Ledgers(spark, data_dir).cxc, CLOSING_DATE)


def aging_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice count, balance and share per aging bucket and currency."""
    return receivables.aging_summary(_aged(spark, data_dir))


def receivables_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total receivables balance per currency, net of part payments."""
    return receivables.receivables_balance(_aged(spark, data_dir))


def overdue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of the receivables balance that is past due, per currency."""
    return receivables.overdue_share(_aged(spark, data_dir))


def overdue_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of the balance more than 30 and more than 90 days past due."""
    return receivables.overdue_severity(_aged(spark, data_dir))


def top_customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the balance owed by the three largest debtors, per currency."""
    return receivables.top_customer_concentration(_aged(spark, data_dir))


def receivables_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's open balance split by aging bucket, per currency."""
    return receivables.receivables_by_customer(_aged(spark, data_dir))


def open_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpaid invoices derived from sales and payments, with paid amount and balance."""
    books = Ledgers(spark, data_dir)
    return receivables.open_receivables(books.ventas, books.pagos)


def receivables_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot balances against balances derived from sales and payments."""
    books = Ledgers(spark, data_dir)
    derived = receivables.open_receivables(books.ventas, books.pagos)
    return receivables.receivables_reconciliation(books.cxc, derived, books.pagos)
