"""Locate and read the ledger tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.lineage import join_path
from ledgerflow.sources.csv import read_csv_text

# The four exported ledgers and the three typed side tables.
LEDGERS = ("ventas", "gastos", "banco", "cxc", "pagos", "contratos", "factores")

# Columns that are not text, by table; a CSV export is cast to them.
TYPED_COLUMNS = {
    "banco": {"recibido": "timestamp_ntz"},
    "pagos": {"pago_id": "bigint", "fecha": "date", "monto": "decimal(18,2)"},
    "contratos": {"contrato_id": "bigint", "monto": "decimal(18,2)", "dia_cobro": "int", "inicio": "date", "fin": "date"},
    "factores": {"mes": "int", "factor": "decimal(6,3)"},
}


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet",
               spread: bool = True) -> DataFrame:
    """Read table ``name`` from ``data_dir``.

    ``fmt='parquet'`` reads ``<data_dir>/<name>.parquet``; ``fmt='csv'`` reads
    ``<data_dir>/<name>.csv`` (a file or a folder of parts) as text columns,
    apart from ``TYPED_COLUMNS``, where a malformed value is an error.
    With ``spread``, an input whose rows arrive in very few splits (one large row
    group, one CSV file) is spread over the default parallelism, so
    parsing is not left to a single task.  Inputs with enough splits are
    returned as read.
    """
    if fmt == "parquet":
        df = spark.read.parquet(join_path(data_dir, f"{name}.parquet"))
    elif fmt == "csv":
        df = read_csv_text(spark, join_path(data_dir, f"{name}.csv"))
        df = df.withColumns({column: F.col(column).cast(kind) for column, kind in TYPED_COLUMNS.get(name, {}).items()
                             if column in df.columns})
    else:
        raise ValueError(f"unsupported table format: {fmt}")
    return spread_small_splits(df, count_rows=fmt == "parquet") if spread else df


# Inputs whose fullest split holds more than two such shares of the rows are spread; better-split
# inputs are parallel enough as read, and shuffling them only to widen parsing would cost more than it saves.
SPREAD_BELOW_SPLITS = 32


def spread_small_splits(df: DataFrame, count_rows: bool = False) -> DataFrame:
    """Spread ``df`` over the default parallelism if its splits would leave half of it idle.

    Rows are dealt by their number.  Spark's plain ``repartition`` would first sort each
    split as a whole, in memory that grows with the file.  ``count_rows`` finds splits
    without rows: Parquet is split by bytes, but a row group is read by one task.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    shares = min(target, SPREAD_BELOW_SPLITS)
    idle = 2 * df.rdd.getNumPartitions() <= shares
    if not idle and count_rows and shares > 1:
        # no column is read for this, only the row counts that the files state
        fullest, rows = df.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
        idle = rows is not None and fullest * shares >= 2 * rows
    return df.repartition(target, F.monotonically_increasing_id()) if idle else df


def read_ledgers(spark: SparkSession, data_dir: str, names=("ventas", "gastos", "banco", "cxc"),
                 fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read several tables at once, keyed by name."""
    return {name: read_table(spark, data_dir, name, fmt) for name in names}
