"""Jobs of the star schema: movements, fact, dimensions, bank table and monthly summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import dimensions, summary
from ledgerflow.plans.context import Ledgers


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income, expense and profit per calendar month over all movements.

    Fed from the movements, not the keyed fact: the ids are not needed, so the
    dimension joins are never planned.
    """
    return summary.monthly_summary(Ledgers(spark, data_dir).movements)


def monthly_summary_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income, expense and profit per month and currency (no conversion)."""
    out = summary.monthly_summary(Ledgers(spark, data_dir).movements, by=("moneda",))
    return out.select("anio_mes", "moneda", "Gasto", "Ingreso", "utilidad")


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count of movements per month and movement type."""
    return summary.monthly_totals(Ledgers(spark, data_dir).movements)


def fact_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales and expense row as one movement, with category and counterparty ids."""
    return Ledgers(spark, data_dir).fact


def category_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct movement type and category pairs with dense sorted ids."""
    return Ledgers(spark, data_dir).categories


def entity_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer and supplier names with dense ids in code-point order."""
    return Ledgers(spark, data_dir).entities


def activity_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest activity date over sales, expenses and the bank feed."""
    return Ledgers(spark, data_dir).date_bounds


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily calendar covering all ledger activity."""
    return dimensions.date_dimension(Ledgers(spark, data_dir).date_bounds)


def bank_movements_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bank feed with text trimmed and dates and signed amounts typed."""
    return Ledgers(spark, data_dir).bank
