"""Warehouse loads: full, incremental, interrupted and rerun, full reload, export round trip."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from spendlake.operators import dimensions
from spendlake.plans import etl, reporting
from spendlake.plans.warehouse import Warehouse


def _facts(wh):
    return wh.star()[dimensions.FACTS]


HEADER = "Data de Compra;Nome no Cartão;Final do Cartão;Categoria;Descrição;Parcela;Valor (em US$);Cotação (em R$);Valor (em R$)\n"


def _listing(spark, **contents):
    """Made-up statement files by the last part of their names."""
    rows = [
        (f"/landing/Fatura_2025-01-01_{name}.csv", dt.datetime(2025, 1, 1), len(text), bytearray(text.encode()))
        for name, text in contents.items()
    ]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, size_bytes bigint, content binary")


@pytest.mark.parametrize("step", ["_rule_counts", "fact_table", "write_manifest", "publish"])
def test_stopped_load_leaves_nothing_behind(spark, scratch, monkeypatch, step):
    one = HEADER + "05/01/2025;ANA;1234;Casa;LOJA A;Única;0;0;10,00\n"
    two = HEADER + "06/01/2025;BIA;9876;Casa;LOJA B;Única;0;0;20,00\n"

    def stop(*_args, **_kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(Warehouse if hasattr(Warehouse, step) else etl, step, stop)
        with pytest.raises(RuntimeError):
            etl.incremental_load(spark, _listing(spark, x=one), scratch)
    # The next load gets other files, none of them with a line.
    etl.incremental_load(spark, _listing(spark, empty="", header=HEADER), scratch)
    etl.incremental_load(spark, _listing(spark, x=one, y=two, header=HEADER), scratch)
    etl.incremental_load(spark, _listing(spark, x=one, y=two), scratch)
    wh = Warehouse(spark, scratch)
    assert sorted(r.valor_brl for r in _facts(wh).collect()) == [D("10.00"), D("20.00")]
    assert wh.star()[dimensions.DIM_MERCHANT].count() == 2


def test_export_round_trip(spark, scratch):
    df = spark.createDataFrame(
        [("a;b", 'say "hi"', D("1.50")), ("line\nbreak", "", None), ("plain", "x", D("-2.00"))],
        "nome string, texto string, valor decimal(15,2)",
    )
    d = reporting.export_report_csv(spark, df, "amostra", scratch).first()
    assert (d["arquivo"], d["cabecalho"], d["linhas"], d["bom"]) == ("resultados_analiticos/amostra.csv", "nome;texto;valor", 3, True)
    raw = open(f"{scratch}/resultados_analiticos/amostra.csv", "rb").read()
    assert raw.startswith(b"\xef\xbb\xbfnome;texto;valor\n")
    assert b'"a;b";"say ""hi""";1.50' in raw
    back = spark.read.option("header", True).option("sep", ";").option("escape", '"').option("multiLine", True).csv(
        f"{scratch}/resultados_analiticos/amostra.csv"
    )
    assert {r[0] for r in back.collect()} == {"a;b", "line\nbreak", "plain"}
