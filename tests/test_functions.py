"""Parsing and rounding against plain-Python versions of the same rules."""

from __future__ import annotations

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.columns import exact_mean, r2
from tillroll.functions.parsing import parse_date, parse_decimal, parse_integer, parse_timestamp

# Text made up for the test: digits, signs, spaces, separators and letters.
TEXT = st.text(alphabet="0123456789 +-.,:/aOT", max_size=12)
NUMBERS = st.integers(min_value=-10**12, max_value=10**12).map(str)
DATES = st.dates(min_value=date(1, 1, 1)).map(lambda d: f"{d:%Y-%m-%d}" if d.year >= 1000 else d.isoformat())


def spark_values(spark, texts, parse):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r.v for r in df.select("i", parse(F.col("t")).alias("v")).orderBy("i").collect()]


def py_int(text, bits=64):
    if text is None or not re.fullmatch(r" *[+-]?[0-9]+ *", text):
        return None
    value = int(text.strip())
    return value if -2 ** (bits - 1) <= value < 2 ** (bits - 1) else None


def py_decimal(text, precision=10):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]{1,2})?", text):
        return None
    value = Decimal(text).quantize(Decimal("0.01"))
    return value if abs(value) < Decimal(10) ** (precision - 2) else None


def py_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return date.fromisoformat(text)
    except ValueError:
        return None


def py_timestamp(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(TEXT, NUMBERS, st.none()), min_size=1, max_size=40))
def test_integer_text(spark, texts):
    assert spark_values(spark, texts, parse_integer) == [py_int(t) for t in texts]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(TEXT, st.decimals(min_value=-10**9, max_value=10**9, places=2).map(str)),
                min_size=1, max_size=40))
def test_decimal_text(spark, texts):
    assert spark_values(spark, texts, parse_decimal) == [py_decimal(t) for t in texts]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(DATES, st.tuples(st.integers(1000, 9999), st.integers(0, 13), st.integers(0, 32))
                          .map(lambda t: f"{t[0]}-{t[1]:02d}-{t[2]:02d}"), TEXT), min_size=1, max_size=40))
def test_date_text(spark, texts):
    assert spark_values(spark, texts, parse_date) == [py_date(t) for t in texts]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(1000, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
                          st.integers(0, 61), st.integers(0, 61))
                .map(lambda t: f"{t[0]}-{t[1]:02d}-{t[2]:02d} {t[3]:02d}:{t[4]:02d}:{t[5]:02d}"),
                min_size=1, max_size=40))
def test_timestamp_text(spark, texts):
    assert spark_values(spark, texts, parse_timestamp) == [py_timestamp(t) for t in texts]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.integers(min_value=-10**9, max_value=10**9), min_size=1, max_size=7),
                min_size=1, max_size=20))
def test_mean_rounds_half_away_from_zero(spark, groups):
    rows = [(g, Decimal(c).scaleb(-2)) for g, cents in enumerate(groups) for c in cents]
    df = spark.createDataFrame(rows, "g int, x decimal(12,2)")
    got = {r.g: r.m for r in df.groupBy("g").agg(r2(exact_mean(F.sum("x"), F.count("x"))).alias("m")).collect()}
    for g, cents in enumerate(groups):
        exact = Decimal(sum(cents)).scaleb(-2) / Decimal(len(cents))
        assert got[g] == exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP), (cents, got[g])
