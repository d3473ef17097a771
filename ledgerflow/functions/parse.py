"""Strict parsing of the text columns of the exported ledgers.

Dates must be ISO ``yyyy-mm-dd`` calendar dates after stripping white space;
amounts must be plain decimals (optional minus, digits, optional dot and
digits).  Anything else parses to null, never to a guess: a bare cast would
accept ``2025`` or ``1e3``.  Money is exact: ``decimal(18,2)`` per row and
``decimal(38,2)`` for sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import _as_column, strip_ws

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"

MONEY = "decimal(18,2)"
SUM_MONEY = "decimal(38,2)"


def parse_iso_date(col: Column | str) -> Column:
    """The stripped text as a date, or null when it is not a valid ISO calendar date."""
    text = strip_ws(col)
    # the pattern fixes the layout; the cast then rejects impossible days such as 02-30
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_money(col: Column | str, data_type: str = MONEY) -> Column:
    """The stripped text as exact money, or null when it is not a plain decimal."""
    text = strip_ws(col)
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast(data_type))


def is_plain_decimal(col: Column | str) -> Column:
    """Whether the stripped text is a plain decimal of any size; null for null."""
    return strip_ws(col).rlike(PLAIN_DECIMAL_PATTERN)


def month_key(date_col: Column | str) -> Column:
    """Calendar month of a date as ``yyyy-MM`` text."""
    return F.date_format(_as_column(date_col), "yyyy-MM")


def date_validity(col: Column | str) -> Column:
    """True when the column holds a valid ISO date (null and junk are invalid)."""
    return parse_iso_date(col).isNotNull()


def money_validity(col: Column | str) -> Column:
    """True when the column holds a plain decimal that fits the money type."""
    return parse_money(col).isNotNull()
