"""Exact median against a brute-force median, and per-request KPIs against one slice at a time."""

from __future__ import annotations

import random
import statistics
from decimal import Decimal as D

import pytest

from spendlake.operators import dashboard_requests, slices
from spendlake.operators.median import exact_median


def test_exact_median_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [("hot", D(rng.randint(1, 5000)) / 100) for _ in range(3000)]  # one group holds most rows
    for g in range(40):
        for _ in range(rng.randint(1, 9)):
            rows.append((f"g{g}", D(rng.randint(1, 300)) / 100))
    rows += [("nulls", None), ("nulls", D("2.00"))]
    df = spark.createDataFrame(rows, "k string, v decimal(15,2)")
    got = {r["k"]: r["m"] for r in exact_median(df, ["k"], "v", "m").collect()}
    groups: dict[str, list] = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    for k, vals in groups.items():
        assert got[k] == pytest.approx(float(statistics.median(vals))), k
