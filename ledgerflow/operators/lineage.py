"""Checkpointing and size checks shared by the operators.

Lineage is cut with a reliable ``checkpoint()`` into the shared folder that the
cluster names in ``spark.checkpoint.dir``; a machine-local folder is used only
for a local-mode session that names none (tests, a laptop run).  A broadcast is
used only after the rows have been counted against an explicit bound.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension (rows) that a join broadcasts, about 40 MB of names and ids;
# bigger ones shuffle and let AQE split skewed partitions.
MAX_BROADCAST_ROWS = 500_000


# Temporary shared folders taken for local sessions that name none, per application.
_LOCAL_BASES: dict[str, str] = {}


def resolve_base(configured: str | None, master: str, app_id: str) -> str:
    """The shared folder: the configured one, else (local mode only) one temporary folder per app."""
    if configured:
        return configured
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    if app_id not in _LOCAL_BASES:
        _LOCAL_BASES[app_id] = tempfile.mkdtemp(prefix="ledgerflow-")
    return _LOCAL_BASES[app_id]


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session runs in
    local mode, a temporary folder is taken once per application; on a cluster
    an unset value is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    return resolve_base(configured, sc.master, sc.applicationId)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext checkpoint folder at ``checkpoint_base`` when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(join_path(checkpoint_base(spark), "checkpoints"))
    return sc.getCheckpointDir()


def pin(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint so every later use sees the same rows."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def pin_round(df: DataFrame) -> DataFrame:
    """``pin`` for the rounds of a loop: ``df`` written as a table of the shared folder, and read back.

    A checkpoint keeps the size that Spark estimated for the plan behind it, and a join
    multiplies its inputs' estimates.  Where each round joins the result of the last one,
    that number doubles its digits every round, until it fills the driver's memory.  A
    table read back is estimated by its files.
    """
    path = work_path(df.sparkSession, "rounds", new_run_id())
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, for job outputs that have no explicit target."""
    return join_path(checkpoint_base(spark), *parts)


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


# Row counts already known for pinned DataFrames, so a size check needs no extra job.
_KNOWN_ROWS: "weakref.WeakKeyDictionary[DataFrame, int]" = weakref.WeakKeyDictionary()


def remember_rows(df: DataFrame, rows: int) -> DataFrame:
    """Record the exact row count of a pinned ``df`` for later size checks."""
    _KNOWN_ROWS[df] = rows
    return df


def known_rows(df: DataFrame) -> int | None:
    """The row count recorded for ``df`` by ``remember_rows``, if any."""
    return _KNOWN_ROWS.get(df)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when its rows are within ``max_rows``, else ``df``.

    Uses a count recorded by ``remember_rows`` when there is one; otherwise
    counting is one action, so call it on pinned or small inputs.
    """
    rows = known_rows(df)
    if rows is None:
        rows = df.count()
    return F.broadcast(df) if rows <= max_rows else df


def join_path(base: str, *parts: str) -> str:
    """``base`` joined with ``parts``, for local paths and URIs alike."""
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)
