"""Mart jobs: the full validated rebuild and its CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import mart
from ledgerflow.operators.lineage import join_path, work_path
from ledgerflow.plans.context import Ledgers
from ledgerflow.sources import read_csv_text, write_csv
from ledgerflow.sources.stored import file_names, publish_text

# Marks an export whose tables are all written.
COMPLETE = "_complete"


def build_ledger_mart(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the four ledgers, write and publish the seven mart tables.

    ``out_dir`` defaults to ``ledger_mart`` under the session's shared folder
    (``spark.checkpoint.dir``).  Returns one row per table with its row count
    and control total.
    """
    books = Ledgers(spark, data_dir)
    target = out_dir or work_path(spark, "ledger_mart")
    return mart.build_mart(spark, books.ventas, books.gastos, books.banco, books.cxc, target)


def export_mart_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fact table as CSV (header, ISO dates) and read it back as text.

    Each export goes to a new ``export=<run>`` folder under ``out_dir`` (default
    ``exports/fact_movimientos`` under the shared folder); the newest one
    supersedes the earlier ones, which are never deleted by the job.
    """
    base = out_dir or work_path(spark, "exports", "fact_movimientos")
    target = join_path(base, f"export={mart.run_id()}")
    write_csv(Ledgers(spark, data_dir).fact, target)
    return read_csv_text(spark, target)


def export_published_mart(spark: SparkSession, mart_dir: str, out_dir: str, compression: str = "none") -> dict[str, str]:
    """Write the seven tables of the mart published in ``mart_dir`` as CSV; returns each table's folder.

    All tables come from one published version, also when a rebuild ends meanwhile.
    An export counts once all seven are written, and then takes the place of the
    earlier ones for ``current_export``; their folders are left alone.
    """
    version = mart.current_version(spark, mart_dir)
    run = f"export={mart.run_id()}"
    for name, _ in mart.MART_TABLES:
        write_csv(mart.read_mart_table(spark, mart_dir, name, version), join_path(out_dir, run, name), compression)
    publish_text(spark, join_path(out_dir, run, COMPLETE), version)
    return current_export(spark, out_dir)


def current_export(spark: SparkSession, out_dir: str) -> dict[str, str]:
    """The folder of each table in the newest complete export under ``out_dir``."""
    exports = [name for name in file_names(spark, out_dir)
               if name.startswith("export=") and COMPLETE in file_names(spark, join_path(out_dir, name))]
    if not exports:
        raise FileNotFoundError(f"no complete export under {out_dir}")
    return {name: join_path(out_dir, exports[-1], name) for name, _ in mart.MART_TABLES}


def mart_from_csv_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          compression: str = "none") -> DataFrame:
    """The whole run on files: four CSV exports in, the mart's seven tables out as CSV.

    ``data_dir`` holds ``ventas.csv``, ``gastos.csv``, ``banco.csv`` and ``cxc.csv``;
    ``out_dir`` gets the mart and its CSV export (default: ``csv_mart`` under the
    session's shared folder).  With ``compression="gzip"`` the CSV parts are compressed,
    which large ledgers need; the exports read may be compressed too.  Returns the rows and control total per table and
    currency, as found in the written files.
    """
    books = Ledgers(spark, data_dir, "csv")
    target = out_dir or work_path(spark, "csv_mart")
    mart.build_mart(spark, books.ventas, books.gastos, books.banco, books.cxc, join_path(target, "mart"))
    written = export_published_mart(spark, join_path(target, "mart"), join_path(target, "csv"), compression)
    controls = None
    for name, total_col in mart.MART_TABLES:
        table = read_csv_text(spark, written[name])
        currency = F.col("moneda") if "moneda" in table.columns else F.lit(None).cast("string")
        total = F.sum(F.col(total_col).cast("decimal(38,2)")) if total_col else F.lit(None)
        control = table.groupBy(currency.alias("moneda")).agg(
            F.count(F.lit(1)).alias("filas"), total.cast("decimal(38,2)").alias("total")).select(
            F.lit(name).alias("tabla"), "moneda", "filas", "total")
        controls = control if controls is None else controls.unionByName(control)
    return controls
