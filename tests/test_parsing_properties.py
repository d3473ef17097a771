"""The column parsers agree with plain Python on generated odd text."""

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.functions import WHITESPACE, parse_iso_date, parse_money, strip_ws

PADDING = st.text(alphabet=WHITESPACE + "x", max_size=3)
CORE = st.one_of(
    st.text(alphabet="0123456789-./ ,", max_size=12),
    st.dates(min_value=dt.date(1000, 1, 1), max_value=dt.date(9999, 12, 31)).map(str),
    st.decimals(allow_nan=False, allow_infinity=False, places=2, min_value=-10**9, max_value=10**9).map(str),
    st.sampled_from(["2024-02-30", "2025-13-01", "2025-1-5", "NaN", "inf", "1e3", "1,000", "+5", ".5", "5.",
                     "31/12/2024", "", "Ñu", "A\tB"]),
)
TEXT = st.builds(lambda a, b, c: a + b + c, PADDING, CORE, PADDING)


def py_strip(s):
    return None if s is None else s.strip()


def py_date(s):
    if s is None:
        return None
    t = s.strip()
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def py_money(s):
    if s is None:
        return None
    t = s.strip()
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t):
        return None
    try:
        value = Decimal(t).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 16 else None


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=200))
def test_parsers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(strip_ws("s").alias("t"), parse_iso_date("s").alias("d"), parse_money("s").alias("m")).collect()
    for v, row in zip(values, got):
        assert row["t"] == py_strip(v), repr(v)
        assert row["d"] == py_date(v), repr(v)
        assert row["m"] == py_money(v), repr(v)


def test_whitespace_set_is_pythons():
    assert len(WHITESPACE) == 29
    assert all(ch.isspace() for ch in WHITESPACE)
    assert "\u200b" not in WHITESPACE and "\xa0" in WHITESPACE and "\t" in WHITESPACE
