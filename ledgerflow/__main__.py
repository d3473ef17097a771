"""Run one report job from the command line.

    python -m ledgerflow monthly_summary /data/ledgers                # print the result
    python -m ledgerflow fact_movements /data/ledgers --out /data/out  # write it as Parquet
    python -m ledgerflow monthly_summary /data/exports --format csv    # read CSV exports
    python -m ledgerflow --list                                        # list the jobs

The session comes from ``spark-submit`` or the local defaults; set
``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerflow.plans import billing, cash, mart, quality, receivables, reports, star
from ledgerflow.plans.context import FORMAT_SETTING

MODULES = (star, receivables, quality, billing, cash, reports, mart)


def jobs() -> dict:
    """Every job of the plans modules: public functions taking ``(spark, data_dir)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerflow", description="Run a ledgerflow report job.")
    parser.add_argument("job", nargs="?", help="job name, for example monthly_summary")
    parser.add_argument("data_dir", nargs="?", help="folder holding the ledger tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--format", choices=("parquet", "csv"), help="file format of the tables (default parquet)")
    parser.add_argument("--rows", type=int, default=50, help="rows to print (default 50)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    spark = SparkSession.builder.appName(f"ledgerflow-{args.job}").getOrCreate()
    if args.format:
        spark.conf.set(FORMAT_SETTING, args.format)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
