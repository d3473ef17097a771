"""Column expressions shared by the operators; all are Spark built-ins."""

from ledgerflow.functions.text import WHITESPACE, strip_ws
from ledgerflow.functions.parse import (
    ISO_DATE_PATTERN,
    PLAIN_DECIMAL_PATTERN,
    MONEY,
    SUM_MONEY,
    parse_iso_date,
    parse_money,
    month_key,
    date_validity,
    money_validity,
)
from ledgerflow.functions.ratios import percent, fraction, clamp

__all__ = [
    "WHITESPACE",
    "strip_ws",
    "ISO_DATE_PATTERN",
    "PLAIN_DECIMAL_PATTERN",
    "MONEY",
    "SUM_MONEY",
    "parse_iso_date",
    "parse_money",
    "month_key",
    "date_validity",
    "money_validity",
    "percent",
    "fraction",
    "clamp",
]
