"""Shared inputs of the report jobs: the ledgers of a data folder and the star schema.

A ``Ledgers`` object reads each table lazily once, and builds the movements,
the dimensions (pinned by their numbering) and the keyed fact on first use, so
a job that needs several of them computes each only once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import dimensions, movements
from ledgerflow.operators.lineage import remember_rows
from ledgerflow.sources import read_table

# Session setting that names the file format of all jobs' tables: parquet (default) or csv.
FORMAT_SETTING = "spark.ledgerflow.format"


class Ledgers:
    """The tables of ``data_dir`` and the mart built from them.

    ``fmt`` is ``parquet`` or ``csv``; without it, the session's ``FORMAT_SETTING`` holds.
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt or spark.conf.get(FORMAT_SETTING, "parquet")
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name, self.fmt)
        return self._tables[name]

    @property
    def ventas(self) -> DataFrame:
        return self.table("ventas")

    @property
    def gastos(self) -> DataFrame:
        return self.table("gastos")

    @property
    def banco(self) -> DataFrame:
        return self.table("banco")

    @property
    def cxc(self) -> DataFrame:
        return self.table("cxc")

    @property
    def pagos(self) -> DataFrame:
        return self.table("pagos")

    @property
    def contratos(self) -> DataFrame:
        return self.table("contratos")

    @property
    def factores(self) -> DataFrame:
        return self.table("factores")

    @cached_property
    def movements(self) -> DataFrame:
        return movements.movements(self.ventas, self.gastos)

    @cached_property
    def categories(self) -> DataFrame:
        return dimensions.category_dimension(self.movements)

    @cached_property
    def entities(self) -> DataFrame:
        return dimensions.entity_dimension(self.movements)

    @cached_property
    def fact(self) -> DataFrame:
        return dimensions.attach_ids(self.movements, self.categories, self.entities)

    @cached_property
    def bank(self) -> DataFrame:
        return movements.bank_movements(self.banco)

    @cached_property
    def unique_bank(self) -> DataFrame:
        return movements.unique_bank_movements(self.banco)

    @cached_property
    def bank_flows(self) -> DataFrame:
        """Unique bank movements with only fecha, moneda and monto (what cash reports use)."""
        return movements.unique_bank_movements(self.banco, ("fecha", "moneda", "monto"))

    @cached_property
    def attributes(self) -> DataFrame:
        """No rows, but every attribute of the fact and its dimensions, to check filters against."""
        calendar = dimensions.date_dimension(self.spark.range(0).select(*[F.lit(None).cast("date").alias(c) for c in ("desde", "hasta")]))
        return self.movements.limit(0).join(calendar, "fecha").withColumns({
            "categoria_id": F.lit(None).cast("bigint"), "entidad_id": F.lit(None).cast("bigint")})

    @cached_property
    def calendar(self) -> DataFrame:
        """The calendar over all activity.  Its two bounds are fetched once, so its size is known."""
        first, last = self.date_bounds.first()
        bounds = self.spark.range(1).select(F.lit(first).cast("date").alias("desde"), F.lit(last).cast("date").alias("hasta"))
        days = 0 if first is None else (last - first).days + 1
        return remember_rows(dimensions.date_dimension(bounds), days)

    @cached_property
    def date_bounds(self) -> DataFrame:
        return dimensions.date_bounds(
            dimensions.activity_dates(self.ventas, self.gastos, self.banco)
        )
