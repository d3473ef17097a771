"""Ratios with a defined answer for a zero denominator (null), never inf or an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fraction(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    den = denominator.cast("double")
    return F.when(den != 0, numerator.cast("double") / den)


def percent(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator as a double, null when the denominator is 0 or null."""
    den = denominator.cast("double")
    return F.when(den != 0, numerator.cast("double") * 100.0 / den)


def clamp(value: Column, low: float, high: float) -> Column:
    """value limited to [low, high]; null stays null (least/greatest skip nulls)."""
    return F.when(value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high)))
