"""Billing and bank-posting jobs: tax, due dates, recurring charges, seasonality, postings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import billing, forecast, movements, postings, reconciliation
from ledgerflow.plans.context import Ledgers

# Window of the recurring-charge schedule.
SCHEDULE_START = dt.date(2023, 1, 1)
SCHEDULE_END = dt.date(2025, 12, 31)


def invoice_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales tax at 13 % and invoice totals recomputed and checked."""
    return billing.invoice_tax(Ledgers(spark, data_dir).ventas)


def due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit term and due date of each invoice, 30 days by default."""
    return billing.due_dates(Ledgers(spark, data_dir).ventas)


def recurring_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring contracts expanded into monthly charges, 2023-01-01 to 2025-12-31."""
    return billing.recurring_schedule(Ledgers(spark, data_dir).contratos, SCHEDULE_START, SCHEDULE_END)


def seasonal_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements with monthly seasonal factors applied."""
    books = Ledgers(spark, data_dir)
    return billing.seasonal_adjust(books.movements, books.factores)


def document_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank movements renumbered gaplessly in date order from B-9000."""
    return postings.document_numbers(Ledgers(spark, data_dir).banco)


def deposit_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposits implied by paid sales invoices."""
    return postings.deposit_postings(Ledgers(spark, data_dir).ventas)


def card_fee_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card fees charged on paid card invoices."""
    return postings.card_fee_postings(Ledgers(spark, data_dir).ventas)


def expense_payment_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank payments implied by recorded expenses."""
    return postings.expense_payment_postings(Ledgers(spark, data_dir).gastos)


def monthly_fee_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed monthly bank fee for every month with sales."""
    return postings.monthly_fee_postings(Ledgers(spark, data_dir).ventas)


def bank_ledger_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected bank ledger from sales and expenses with ids in posting order."""
    books = Ledgers(spark, data_dir)
    return postings.bank_ledger(books.ventas, books.gastos)


def bank_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid invoices and expenses matched to bank movements by document id."""
    books = Ledgers(spark, data_dir)
    return reconciliation.bank_reconciliation(
        postings.deposit_postings(books.ventas),
        postings.expense_payment_postings(books.gastos),
        movements.unique_bank_movements(books.banco, ("descripcion", "monto")),
    )


def posting_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per origin and days from document date to first bank booking."""
    books = Ledgers(spark, data_dir)
    return reconciliation.posting_lag_histogram(
        books.ventas, books.gastos,
        movements.unique_bank_movements(books.banco, ("fecha", "descripcion", "monto")))


def supplier_payment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from an expense to its bank payment, per supplier."""
    books = Ledgers(spark, data_dir)
    return reconciliation.supplier_payment_terms(
        books.gastos, movements.unique_bank_movements(books.banco, ("fecha", "descripcion", "monto")))


def missing_contract_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract charges of 2023 to 2025 that have no invoice or expense."""
    books = Ledgers(spark, data_dir)
    return forecast.missing_contract_charges(books.contratos, books.ventas, books.gastos, SCHEDULE_START, SCHEDULE_END)
