"""Star-schema and sketch report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import books as accounts, classifier, expense_checks, reports, sketches
from ledgerflow.plans.context import Ledgers


def profit_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income, expense and profit per calendar quarter and currency through the calendar."""
    books = Ledgers(spark, data_dir)
    return reports.profit_by_quarter(books.movements, books.calendar)


def category_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per month and category through the category dimension."""
    books = Ledgers(spark, data_dir)
    return reports.category_month_totals(books.movements, books.categories)


def counterparty_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income and expense per counterparty and currency through the counterparty dimension."""
    books = Ledgers(spark, data_dir)
    return reports.counterparty_totals(books.movements, books.entities)


def top_suppliers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten suppliers with the largest total expense, per currency."""
    return reports.top_counterparties(Ledgers(spark, data_dir).movements, "Gasto", "gasto", 10)


def top_customers_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the largest invoiced income, per currency."""
    return reports.top_counterparties(Ledgers(spark, data_dir).movements, "Ingreso", "ingreso", 10)


def tax_collected_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoiced subtotal, tax and total per month and currency."""
    return reports.tax_collected_monthly(Ledgers(spark, data_dir).ventas)


def fixed_variable_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly expenses split into fixed payments, variable spending and other."""
    return reports.fixed_variable_costs(Ledgers(spark, data_dir).movements)


def approx_active_counterparties_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active customers and suppliers per month."""
    return sketches.approx_active_counterparties(Ledgers(spark, data_dir).movements)


def invoice_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of invoice totals per month and currency."""
    return sketches.invoice_amount_quantiles(Ledgers(spark, data_dir).ventas)


def expense_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted category for every expense that has none, learnt from labelled expenses."""
    return classifier.fill_missing_categories(Ledgers(spark, data_dir).gastos)


def expense_classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the expense classifier (ids divisible by 5 held out)."""
    return classifier.holdout_accuracy(Ledgers(spark, data_dir).gastos)


def profit_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income, expense and profit per weekday and currency, a slice of the star schema."""
    books = Ledgers(spark, data_dir)
    return reports.star_slice(books.movements, ["dia_semana", "moneda"], calendar=books.calendar)


def star_slice_by(spark: SparkSession, data_dir: str, by=("anio", "categoria", "entidad"),
                  where="moneda = 'USD' and trimestre = 4") -> DataFrame:
    """Income, expense and profit by chosen attributes under a chosen filter (default: dollars in fourth quarters)."""
    books = Ledgers(spark, data_dir)
    used = {*by, *reports.attributes_in(where, books.attributes)}
    return reports.star_slice(books.movements, by, where=where,
                              calendar=books.calendar if used & set(reports.CALENDAR_ATTRIBUTES) else None,
                              categories=books.categories if "categoria_id" in used else None,
                              entities=books.entities if "entidad_id" in used else None)


def trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, expenses and bank movements as double-entry books: debits, credits and balance per account and month."""
    ledgers = Ledgers(spark, data_dir)
    return accounts.trial_balance(accounts.postings(ledgers.ventas, ledgers.gastos, ledgers.unique_bank))


def double_payment_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expenses probably paid twice: same supplier, currency and amount within a week."""
    return expense_checks.double_payment_suspects(expense_checks.supplier_expenses(Ledgers(spark, data_dir).gastos))


def expense_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expenses far above what their supplier normally charges."""
    return expense_checks.expense_outliers(expense_checks.supplier_expenses(Ledgers(spark, data_dir).gastos))
