"""Number recognition in feed text agrees with the plain patterns it stands for."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from feedgate.functions.columns import DECIMAL_TEXT, INTEGER_TEXT, decimal_value, is_bigint_text, is_decimal_text

EDGE = ["1", "-1", "+1", "1.", "1.5", ".5", "-.5", "1e5", "1E-5", "+.5e+3", "1e", "e5", ".", "+", "-", "1.2.3",
        "1d", "1f", "NaN", "Infinity", "-Infinity", "0x1p3", " 15", "15 ", "\t-3\n", "12 units", "1,5", "", "--1",
        "1e5.5", "9223372036854775808", "-9223372036854775808", "00012", "1_000", "١٢"]

pieces = st.sampled_from(list("0123456789.eE+- xdNa\t"))


def _expected(v: str):
    decimal = re.fullmatch(DECIMAL_TEXT[1:-1], v) is not None
    integer = re.fullmatch(INTEGER_TEXT[1:-1], v) is not None and -(2**63) <= int(v) < 2**63
    t = v.strip(" \t\n\x0b\f\r")
    value = float(t) if re.fullmatch(DECIMAL_TEXT[1:-1], t) else None
    return decimal, integer, value


def _check(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", is_decimal_text("v"), is_bigint_text("v"), decimal_value("v")).collect()
    for v, d, b, x in rows:
        assert (bool(d), bool(b), x) == _expected(v), repr(v)


def test_edge_cases(spark):
    _check(spark, EDGE)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(pieces, max_size=8), min_size=50, max_size=200))
def test_random_text(spark, values):
    _check(spark, values)
