"""One load from landed lines and files, each statement from one copy."""

from __future__ import annotations

import datetime as dt

from conftest import landed_rows
from test_warehouse import HEADER

from spendlake import jobs
from spendlake.operators.dimensions import FACTS
from spendlake.plans import etl

FILE_SCHEMA = "path string, modification_time timestamp, size_bytes bigint, content binary"


def _line(merchant, usd="0", brl="10,00"):
    return f"05/01/2025;ANA;1234;Casa;{merchant};Única;{usd};0;{brl}\n"


def _landed(name, line, merchant):
    return (name, line, "05/01/2025", "ANA", "1234", "Casa", merchant, "Única", "0", "0", "10,00")


def test_newest_copy_of_each_statement(spark, scratch):
    """All statements here are made up."""
    files = [
        ("/b/Fatura_2025-01-31_1.csv", 1, HEADER + _line("OLD")),
        ("/a/Fatura_2025-01-31_1.csv", 2, HEADER + _line("SAME TIME")),
        ("/c/Fatura_2025-01-31_1.csv", 2, HEADER + _line("NEW") + _line("NEW")),
        ("/a/Fatura_2025-01-31_2.csv", 1, HEADER.replace("Categoria", "Descrição") + _line("UNREADABLE")),
        ("/a/Fatura_2025-01-31_3.csv", 1, HEADER + _line("ABROAD", usd="5")),
        ("/a/notes.csv", 9, HEADER + _line("NO STATEMENT")),
    ]
    files = [(path, dt.datetime(2025, 2, day), 1, bytearray(text.encode())) for path, day, text in files]
    names = ["Fatura_2025-01-31_1.csv", "Fatura_2025-01-31_2.csv", "Fatura_2025-01-31_4.csv"]
    rows = [_landed(names[0], 2, "LANDED"), _landed(names[1], 2, "LANDED"), _landed(names[2], 2, "ABROAD"), _landed(names[2], 3, "SHOP")]
    load = etl.consolidated_load(spark, landed_rows(spark, rows + rows[-1:]), spark.createDataFrame(files, FILE_SCHEMA), scratch)
    got = sorted((r.origem, r.arquivo_origem[-5], r.linha, r.descricao) for r in load.transactions.collect())
    # The landed ABROAD line goes as the fee of the file's purchase.
    assert got == [("arquivo", "1", 1, "NEW"), ("arquivo", "1", 2, "NEW"), ("arquivo", "3", 1, "ABROAD"), ("linhas", "4", 3, "SHOP")]
    assert sorted((r.arquivo_origem[-5], r.path) for r in load.superseded.where("path is not null").collect()) == [
        ("1", "/a/Fatura_2025-01-31_1.csv"), ("1", "/b/Fatura_2025-01-31_1.csv"),
    ]
    assert {r.arquivo_origem for r in load.superseded.where("origem = 'linhas'").collect()} == set(names[:2])
    assert [r.path for r in load.rejected.collect()] == ["/a/Fatura_2025-01-31_2.csv"]
    warehouse = load.result.warehouse
    assert {r.arquivo_origem[-5] for r in warehouse.manifest().collect()} == {"1", "3", "4"}
    assert warehouse.star()[FACTS].count() == 4
    counts = {r.regra: r.linhas for r in load.result.rule_counts.collect()}
    assert (counts["lidas"], counts["repetidas"], counts["taxa_estrangeira"], counts["mantidas"]) == (6, 1, 1, 4)


def test_given_statements_load_once(spark, data_dir):
    got = jobs.consolidated_load(spark, f"{data_dir}/sf0.001")
    keys = got.groupBy("arquivo_origem", "linha").count()
    assert keys.where("count > 1").count() == 0
    assert got.groupBy("arquivo_origem").agg({"origem": "max"}).count() == got.select("arquivo_origem", "origem").distinct().count()
    assert {r.origem for r in got.select("origem").distinct().collect()} == {"arquivo", "linhas"}
