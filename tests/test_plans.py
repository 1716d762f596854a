"""Plans that stay cheap on large tables."""

from __future__ import annotations

import re
from pyspark.sql import functions as F

from spendlake import jobs
from spendlake.operators import analysis, dimensions, quality
from spendlake.plans import dashboard
from spendlake.plans.warehouse import TABLE_SCHEMAS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_split_by_the_manifest_meet_it_once(spark):
    rows = spark.createDataFrame([("a.csv", 1), ("b.csv", 1)], "arquivo_origem string, linha int")
    manifest = spark.createDataFrame([("a.csv",)], "arquivo_origem string")
    for part, name in zip(analysis.split_by_manifest(rows, manifest), ("a.csv", "b.csv"), strict=True):
        assert "Join" not in _plan(part)
        assert [r.arquivo_origem for r in part.collect()] == [name]


def _star(spark) -> dict:
    return {name: spark.createDataFrame([], schema) for name, schema in TABLE_SCHEMAS.items()}


def test_key_checks_count_facts_before_they_are_moved(spark):
    below_join = _plan(quality.check_missing_holder_key(_star(spark))).split("LeftAnti")[1]
    assert "partial_count(1)" in below_join


def test_a_report_joins_only_the_dimensions_that_it_shows(spark):
    t = dimensions.as_transactions(dimensions.transactions_view(_star(spark)))
    assert _plan(t.groupBy("categoria").agg(F.sum("valor_brl"))).count("LeftOuter") == 1
    assert _plan(t).count("LeftOuter") == 4


def test_a_dashboard_refresh_cleans_the_lines_once(spark, data_dir, monkeypatch):
    given = []
    refresh = dashboard.dashboard_refresh
    monkeypatch.setattr(dashboard, "dashboard_refresh", lambda t, **filters: given.append(t) or refresh(t, **filters))
    assert jobs.dashboard_refresh(spark, f"{data_dir}/sf0.001").count() > 0
    assert "Exchange" not in _plan(given[0])
