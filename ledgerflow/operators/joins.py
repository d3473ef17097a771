"""Null-safe key lookups between DataFrames that may share lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup(left: DataFrame, right: DataFrame, keys, how: str = "left") -> DataFrame:
    """Join ``right`` onto ``left`` by ``keys`` with null equal to null.

    The right side's key columns are renamed first, so both sides may derive
    from the same table without ambiguous references; the output keeps
    ``left``'s keys and ``right``'s other columns.
    """
    keys = list(keys)
    renamed = right.select(
        *[right[k].alias(f"__r_{k}") for k in keys], *[right[c] for c in right.columns if c not in keys]
    )
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])
