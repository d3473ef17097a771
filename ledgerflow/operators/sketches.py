"""Approximate aggregates for large ledgers: distinct counterparties and amount quantiles.

HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna
(``percentile_approx``) merge partial sketches across partitions, so a month
or currency holding a large share of the rows never needs all its values in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import MONEY, month_key, parse_iso_date, parse_money, strip_ws

# Relative standard deviation of the distinct-count sketch (1 %).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_active_counterparties(movements: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact movement count and estimated distinct non-null counterparties per (month, origen)."""
    return movements.groupBy(month_key("fecha").alias("anio_mes"), "origen").agg(
        F.count(F.lit(1)).alias("movimientos"),
        F.approx_count_distinct("entidad", rsd).alias("contrapartes"))


def invoice_amount_quantiles(ventas: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median, 90th and 99th percentile of signed invoice totals per month and currency."""
    monto = parse_money("monto").cast(MONEY)
    q = F.percentile_approx(monto, F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    out = ventas.groupBy(
        month_key(parse_iso_date("fecha")).alias("anio_mes"), strip_ws("moneda").alias("moneda")
    ).agg(F.count(F.lit(1)).alias("facturas"), q.alias("_q"))
    return out.select("anio_mes", "moneda", "facturas",
                      *[F.col("_q")[i].cast(MONEY).alias(name) for i, name in enumerate(("p50", "p90", "p99"))])
