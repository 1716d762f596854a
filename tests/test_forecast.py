"""Forecasts per category against a direct version, and their error on the given statements."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from spendlake import jobs
from spendlake.operators.forecast import SPANS, spend_forecast

SCHEMA = "arquivo_origem string, categoria string, valor_brl decimal(15,2)"


def _month(n: int) -> dt.date:
    return dt.date(2025 + n // 12, n % 12 + 1, 1)


def _rows(sums):
    return [(f"Fatura_{_month(n):%Y-%m}-17_1.csv", c, v) for (c, n), v in sums.items()]


def _direct(sums, newest):
    """Forecasts from whole numbers of each category and month, counted from month 0."""
    names = {c for c, _ in sums}

    def mean(c, last, span):
        part = [sums.get((c, n), 0) for n in range(max(0, last - span + 1), last + 1)]
        return sum(part) / len(part)

    def best(last):
        made = range(last - 2)
        miss = {s: sum(abs(mean(c, m, s) - sums.get((c, m + h), 0)) for c in names for m in made for h in (1, 2, 3)) for s in SPANS}
        return min(SPANS, key=miss.get)

    return {
        (c, _month(last + h)): (sums.get((c, last + h), 0) if last < newest else None, mean(c, last, best(last)))
        for last in (newest - 3, newest) if last >= 0 for c in names for h in (1, 2, 3)
    }


def test_forecast_equals_direct_version(spark):
    rng = random.Random(8)
    for months in (20, 5, 3, 1):
        sums = {(c, n): rng.randint(1, 900) for c in "abc" for n in range(months) if rng.random() < 0.8 or n in (0, months - 1)}
        rows = [*_rows(sums), ("Fatura_2025-02-31_1.csv", "a", 5), ("other.csv", "z", 5), ("Fatura_2025-01-17_1.csv", "a", -5)]
        rows = [(name, category, Decimal(value)) for name, category, value in rows]
        got = {(r.categoria, r.mes): r for r in spend_forecast(spark.createDataFrame(rows, SCHEMA)).collect()}
        expected = _direct(sums, months - 1)
        assert got.keys() == expected.keys()
        for key, (real, foretold) in expected.items():
            assert got[key].real == real and abs(got[key].previsto - foretold) < 1e-6


def test_forecast_is_better_than_repeating_the_last_month(spark, data_dir):
    rows = jobs.spend_forecast(spark, f"{data_dir}/sf0.01").where("real is not null").collect()
    first = min(r.mes for r in rows)
    before = (first - dt.timedelta(days=1)).strftime("Fatura_%Y-%m")
    t = jobs.clean_statements(spark, f"{data_dir}/sf0.01").where("valor_brl > 0")
    last = dict(t.where(t.arquivo_origem.startswith(before)).groupBy("categoria").agg({"valor_brl": "sum"}).collect())
    assert sum(abs(r.previsto - float(r.real)) for r in rows) < sum(abs(float(last.get(r.categoria, 0) - r.real)) for r in rows)
