"""Edge vectors for amount, date, installment and text rules."""

from __future__ import annotations

import datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from spendlake.constants import WHITESPACE_CHARS
from spendlake.functions.amounts import parse_amount
from spendlake.functions.dates import parse_purchase_date
from spendlake.functions.installments import installment_parts
from spendlake.functions.text import clean_text, is_missing, strip

AMOUNTS = [
    ("1.234,56", D("1234.56")), ("1,234.56", D("1234.56")), ("1234.56", D("1234.56")),
    ("R$ -45,90", D("-45.90")), ("1.234", D("1.23")), ("1,234", D("1.23")), ("2,675", D("2.68")),
    (",5", D("0.50")), ("5,", D("5.00")), ("(10,00)", D("10.00")), ("1e3", D("13.00")),
    ("-0,005", D("-0.01")), ("1.234.567", None), ("1,234,567", None), ("10,00-", None), ("-", None),
    (".", None), ("abc", None), ("", None), (None, None), ("NA", None), ("null", None),
]


def _values(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_amounts(spark):
    got = _values(spark, [a for a, _ in AMOUNTS], parse_amount)
    assert got == [b for _, b in AMOUNTS]


def test_rate_keeps_four_places(spark):
    assert _values(spark, ["5,20655"], lambda c: parse_amount(c, "decimal(10,4)")) == [D("5.2066")]


def test_amount_overflow_fails_the_job(spark):
    with pytest.raises(Exception, match="out of range"):
        _values(spark, ["99999999999999,00"], parse_amount)


DATES = [
    ("05/03/2025", datetime.date(2025, 3, 5)), ("5/3/2025", datetime.date(2025, 3, 5)),
    (" 5/3/2025\t", datetime.date(2025, 3, 5)), ("29/02/2024", datetime.date(2024, 2, 29)),
    ("31/02/2025", None), ("05/03/25", None), ("2025-03-05", None), ("05/03/2025 10:00", None),
    ("00/00/0000", None), ("01/01/1500", None), ("01/01/9999", None), ("", None), (None, None), ("NaN", None),
]


def test_dates(spark):
    assert _values(spark, [d for d, _ in DATES], parse_purchase_date) == [e for _, e in DATES]


INSTALLMENTS = [
    ("Única", (1, 1)), ("UNICA", (1, 1)), ("1", (1, 1)), ("1/1", (1, 1)), ("", (1, 1)),
    ("3/10", (3, 10)), ("03 / 10", (3, 10)), ("2/6 x", (2, 6)), ("0/0", (0, 0)),
    ("2", (None, None)), ("-", (None, None)), ("x", (None, None)), ("x 2/6", (None, None)), ("UNICA x", (None, None)),
]


def test_installments(spark):
    df = spark.createDataFrame([(v,) for v, _ in INSTALLMENTS], "v string")
    num, total = installment_parts(F.col("v"))
    got = [(r[0], r[1]) for r in df.select(num, total).collect()]
    assert got == [e for _, e in INSTALLMENTS]


def test_text_cleaning_strips_unicode_space_and_keeps_case(spark):
    values = [" Ana\tLima ", "N/A", None, "  ", "Lazer "]
    assert _values(spark, values, clean_text) == ["Ana\tLima", "", "", "", "Lazer"]
    assert _values(spark, ["NA", " NA", "na", ""], is_missing) == [True, False, False, True]


def test_strip_removes_each_white_space_character_at_either_end(spark):
    texts = ["a", "~x!", "Única", "é", "\u1681", "\u4e2d\u6587", "a b"]
    padded = [f"{left}{t}{right}" for t in texts for c in WHITESPACE_CHARS for left, right in ((c, ""), ("", c), (c, c))]
    assert _values(spark, [*texts, *padded], strip) == [*texts, *[p.strip() for p in padded]]
