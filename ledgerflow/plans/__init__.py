"""Report jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the ledger tables as ``<name>.parquet``.
Where a job has an exact SQL statement of its result, a ``<job>.sql`` file
beside this package states it for DuckDB over the same tables.
"""

from __future__ import annotations

from importlib import resources


def oracle_sql(name: str) -> str:
    """Text of the DuckDB statement ``<name>.sql`` of this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def oracle_names() -> list[str]:
    """Names of the jobs that have a DuckDB statement."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
