"""Report runs, exported files, quality checks that fail, and the datasets of a dashboard refresh."""

from __future__ import annotations

import json
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from spendlake.operators import quality, slices
from spendlake.plans import dashboard, reporting


def test_a_sorted_report_keeps_its_order_over_many_parts(spark, scratch):
    df = spark.range(0, 5000, 1, 7).select(F.col("id").alias("n"), F.lit('a;"b"').alias("texto")).repartition(5).orderBy(F.desc("n"))
    target = f"{scratch}/out/report.csv"
    assert reporting.write_csv_with_bom(df, target) == 5000
    with open(target, encoding="utf-8", newline="") as file:
        lines = file.read().split("\n")
    assert lines[0] == "﻿n;texto" and lines[1] == '4999;"a;""b"""' and lines[-1] == ""
    assert [int(line.split(";")[0]) for line in lines[1:-1]] == list(range(4999, -1, -1))


def test_a_raising_check_keeps_its_whole_error_text(spark):
    text = "first line\n" + "x" * 2000

    def fail():
        raise ValueError(text)

    row = quality.run_checks(spark, [("broken", fail, True)]).first()
    assert (row["Resultado"], row["Status"]) == (text, "ERRO")


def test_large_totals_keep_their_cents(spark):
    df = spark.createDataFrame([(D("99999999999999999.99"),), (None,)], "v decimal(25,2)")
    assert [r[0] for r in df.select(slices.brl_money(F.col("v"))).collect()] == ["R$ 99.999.999.999.999.999,99", "R$ —"]
