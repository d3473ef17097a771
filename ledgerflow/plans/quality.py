"""Load-check and data-quality jobs over the raw ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import quality, validation
from ledgerflow.plans.context import Ledgers
from ledgerflow.plans.receivables import default_aging


def _four(books: Ledgers) -> dict[str, DataFrame]:
    return {"ventas": books.ventas, "gastos": books.gastos, "banco": books.banco, "cxc": books.cxc}


def ledger_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing or unparseable required dates and amounts per ledger column."""
    return validation.validation_report(_four(Ledgers(spark, data_dir)))


def invalid_date_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to fifteen example rows per date column that fails parsing."""
    return validation.invalid_date_examples(_four(Ledgers(spark, data_dir)))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice and expense ids occurring more than once, and how many of those rows differ."""
    books = Ledgers(spark, data_dir)
    return quality.duplicate_documents(books.ventas, books.gastos)


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counterparty names seen with different white-space padding."""
    books = Ledgers(spark, data_dir)
    return quality.name_spelling_variants(books.ventas, books.gastos, books.cxc)


def credit_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales with negative amounts."""
    return quality.credit_notes(Ledgers(spark, data_dir).ventas)


def late_bank_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateness and repetition of bank feed deliveries per booking month."""
    return quality.late_bank_arrivals(Ledgers(spark, data_dir).banco)


def unmatched_receivable_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aged receivables whose customer matches no counterparty of the mart."""
    return quality.unmatched_receivable_customers(default_aging(Ledgers(spark, data_dir)))
