"""Full rebuild of the finance mart with an all-or-nothing publish.

The four ledgers are validated first (one aggregate per ledger); nothing is
written when a blocking column fails.  The seven tables are then written as
Parquet into a fresh version folder, their row counts and control totals are
read back from the written files, and only then is a manifest for the run
written.  Readers resolve the newest run that has a complete manifest, so an
interrupted run is never visible and a rerun replaces every table at once.

The text ledgers are parsed for the fact and the bank table only.  Each of these
written tables is read back once, into its totals per day; the calendar, the
summary, the aging date and the control totals come from these few rows.

Earlier versions stay until ``expire_versions`` is called.  It removes versions
that this application wrote; older ones are only reported, for whoever manages the
storage.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import SUM_MONEY
from ledgerflow.operators import aging, dimensions, movements, summary, validation
from ledgerflow.operators.lineage import join_path, new_run_id
from ledgerflow.sources.stored import file_names, remove_folder

# Written tables, in manifest order, with the column summed as their control total.
MART_TABLES = (
    ("fact_movimientos", "monto"),
    ("dim_fecha", None),
    ("dim_categoria", None),
    ("dim_entidad", None),
    ("banco_movimientos", "monto"),
    ("resumen_mensual", "utilidad"),
    ("cxc_aging", "saldo"),
)

# Receivables that the aging drops; kept with the version, but no table of the mart.
QUARANTINE = "cxc_rechazadas"

MANIFEST = "_manifest"
VERSIONS = "versions"

# Version folders written by this application.
_WRITTEN: set[str] = set()


def run_id() -> str:
    """A run id that sorts by start time (UTC, microseconds) with a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + os.urandom(4).hex()


def daily_totals(table: DataFrame, *by: str) -> DataFrame:
    """Row count (``filas``) and sum of ``monto`` per ``fecha`` and ``by``: grows with the time span only."""
    return table.groupBy("fecha", *by).agg(
        F.count(F.lit(1)).alias("filas"), F.sum("monto").cast(SUM_MONEY).alias("monto"))


def build_mart(spark: SparkSession, ventas: DataFrame, gastos: DataFrame, banco: DataFrame,
               cxc: DataFrame, out_dir: str) -> DataFrame:
    """Validate, write the seven tables under ``out_dir`` and publish them.

    Returns the run's manifest: one row per table with ``tabla``, ``filas``
    (rows written) and ``total`` (control sum, null for dimensions).  Raises
    ``LedgerValidationError`` before any write when validation fails.
    """
    moves = movements.movements(ventas, gastos)
    validation.enforce({"ventas": ventas, "gastos": gastos, "banco": banco, "cxc": cxc})
    run = run_id()
    version = join_path(out_dir, VERSIONS, run)
    _WRITTEN.add(version)

    def write(name: str, table: DataFrame) -> DataFrame:
        target = join_path(version, name)
        table.write.mode("errorifexists").parquet(target)
        return spark.read.parquet(target)

    def keep(table: DataFrame) -> DataFrame:
        return write(f"_numeracion/{new_run_id()}", table)

    def write_dated(name: str, table: DataFrame, *by: str) -> DataFrame:
        return write(f"_por_dia/{name}", daily_totals(write(name, table), *by))

    # independent jobs submitted together fill executors that one small table would leave idle
    with ThreadPoolExecutor(max_workers=len(MART_TABLES)) as pool:
        bank = pool.submit(write_dated, "banco_movimientos", movements.bank_movements(banco))
        # both dimensions are numbered from one pass over the ledgers
        names = keep(moves.select("tipo", "categoria", "entidad").distinct())
        categories = pool.submit(dimensions.category_dimension, names, keep)
        entities = dimensions.entity_dimension(names, keep)
        categories, agable = categories.result(), aging.agable_receivables(cxc)
        others = [pool.submit(write, "dim_categoria", categories), pool.submit(write, "dim_entidad", entities),
                  pool.submit(write, QUARANTINE, aging.rejected_receivables(cxc))]
        fact = write_dated("fact_movimientos", dimensions.attach_ids(moves, categories, entities), "tipo")
        by_day = {"fact_movimientos": fact, "banco_movimientos": bank.result()}
        bounds = dimensions.date_bounds(fact.select("fecha").unionByName(by_day["banco_movimientos"].select("fecha")))
        cutoff = aging.aging_cutoff(fact, by_day["banco_movimientos"], agable)
        others += [pool.submit(write, "dim_fecha", dimensions.date_dimension(bounds)),
                   pool.submit(write, "resumen_mensual", summary.monthly_summary(fact)),
                   pool.submit(write, "cxc_aging", aging.receivables_aging(agable, entities, cutoff))]
        for other in others:
            other.result()
    controls = None
    for name, total_col in MART_TABLES:
        total = F.sum(total_col).cast(SUM_MONEY) if total_col else F.lit(None).cast(SUM_MONEY)
        if name in by_day:
            table, rows = by_day[name], F.coalesce(F.sum("filas"), F.lit(0))
        else:
            table, rows = spark.read.parquet(join_path(version, name)), F.count(F.lit(1))
        control = table.agg(F.lit(name).alias("tabla"), rows.alias("filas"), total.alias("total"))
        controls = control if controls is None else controls.unionByName(control)
    # one file, which appears as a whole
    controls.coalesce(1).write.mode("errorifexists").parquet(join_path(out_dir, MANIFEST, f"run={run}"))
    return read_manifest(spark, out_dir, run)


def versions(spark: SparkSession, out_dir: str) -> list[str]:
    """Run ids of the published versions under ``out_dir``, oldest first."""
    base = join_path(out_dir, MANIFEST)
    runs = [name for name in file_names(spark, base) if name.startswith("run=")]
    return [name[4:] for name in runs if any(file.endswith(".parquet") for file in file_names(spark, join_path(base, name)))]


def current_version(spark: SparkSession, out_dir: str) -> str:
    """Run id of the newest published version under ``out_dir``."""
    published = versions(spark, out_dir)
    if not published:
        raise FileNotFoundError(f"no published mart under {out_dir}")
    return published[-1]


def read_manifest(spark: SparkSession, out_dir: str, version: str) -> DataFrame:
    """Row count and control total of each table of a version."""
    return spark.read.parquet(join_path(out_dir, MANIFEST, f"run={version}")).select("tabla", "filas", "total")


def read_mart_table(spark: SparkSession, out_dir: str, name: str, version: str | None = None) -> DataFrame:
    """Read table ``name`` of a version, by default the newest one."""
    return spark.read.parquet(join_path(out_dir, VERSIONS, version or current_version(spark, out_dir), name))


def expire_versions(spark: SparkSession, out_dir: str, keep: int = 2) -> tuple[list[str], list[str]]:
    """Remove all but the newest ``keep`` versions, with their quarantine and numbering tables.

    Only what this application wrote is removed.  Returns the versions removed,
    and those that expired too but come from other runs and were left alone.
    """
    if keep < 1:
        raise ValueError("the newest version cannot expire")
    removed, left = [], []
    for run in versions(spark, out_dir)[:-keep]:
        folder = join_path(out_dir, VERSIONS, run)
        if folder not in _WRITTEN:
            left.append(run)
            continue
        # the manifest goes last: after an interruption, the next call finds the version again
        remove_folder(spark, folder)
        remove_folder(spark, join_path(out_dir, MANIFEST, f"run={run}"))
        _WRITTEN.discard(folder)
        removed.append(run)
    return removed, left
