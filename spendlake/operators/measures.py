"""Aggregate expressions shared by reports, dashboard datasets and checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL = "decimal(25,2)"

def amount() -> Column:
    """The signed BRL amount of a transaction."""
    return F.col("valor_brl")


def is_purchase() -> Column:
    """valor_brl > 0."""
    return amount() > 0


def is_refund() -> Column:
    """valor_brl < 0 (a refund or credit)."""
    return amount() < 0


def mean(c: Column) -> Column:
    """DOUBLE mean: sum of non-NULL values over their count; NULL when there are none."""
    return F.when(F.count(c) > 0, F.sum(c).cast("double") / F.count(c))


def total(c: Column) -> Column:
    """Sum as DECIMAL(25,2); NULL when no value."""
    return F.sum(c).cast(TOTAL)


def refunds_abs(otherwise_zero: bool = False) -> Column:
    """Sum of |valor_brl| over refunds; NULL (or 0.00) when there are none."""
    if otherwise_zero:
        return F.sum(F.when(is_refund(), F.abs(amount())).otherwise(F.lit(0))).cast(TOTAL)
    return F.sum(F.when(is_refund(), F.abs(amount()))).cast(TOTAL)


def percent_half_up(part: str, whole: str) -> Column:
    """round(100 * part / whole, 2) half up, computed exactly, as DOUBLE.

    ``part`` and ``whole`` name non-negative columns. Integral division on
    decimals keeps every digit, so no intermediate rounding can move a value
    across a half-hundredth boundary.
    """
    a = f"CAST({part} AS DECIMAL(28,2))"
    b = f"CAST({whole} AS DECIMAL(28,2))"
    return F.expr(f"CASE WHEN {b} > 0 THEN CAST(({a} * 20000 + {b}) div ({b} * 2) AS DOUBLE) / 100 END")


def cents_half_up_mean(sum_name: str, count_name: str) -> Column:
    """Mean of a non-negative decimal sum over a count, rounded half up to cents, as DECIMAL(25,2)."""
    s = f"CAST({sum_name} AS DECIMAL(28,2))"
    n = f"CAST({count_name} AS DECIMAL(20,0))"
    return F.expr(
        f"CASE WHEN {count_name} > 0 THEN CAST(CAST(({s} * 200 + {n}) div ({n} * 2) AS DECIMAL(27,0)) / 100 AS DECIMAL(25,2)) END"
    )
