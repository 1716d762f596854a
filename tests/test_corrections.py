"""Loaded statements corrected by files sent again. All statements here are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from test_consolidated_load import FILE_SCHEMA, _line
from test_warehouse import HEADER
from spendlake.operators.dimensions import DIM_MERCHANT, transactions_view
from spendlake.plans import etl
from spendlake.plans.corrections import correct_statements, offered_copies
from spendlake.plans.warehouse import Warehouse


def _file(folder, account, day, *lines):
    return (f"/{folder}/Fatura_2025-01-31_{account}.csv", dt.datetime(2025, 2, day), 1, bytearray((HEADER + "".join(lines)).encode()))


def _facts(warehouse):
    return Counter((r.arquivo_origem[-5], r.nome_estabelecimento) for r in transactions_view(warehouse.star()).collect())


def test_corrections(spark, scratch):
    first = [
        _file("a", 1, 1, _line("SHOP"), _line("SHOP"), _line("OLD")),
        _file("a", 2, 1, _line("TRIP", usd="5")),
        _file("a", 3, 1, _line("TRIP"), _line("SAME")),
        _file("a", 4, 1, _line("KEPT")),
        _file("a", 5, 1, _line("GONE")),
    ]
    etl.incremental_load(spark, spark.createDataFrame(first, FILE_SCHEMA), scratch, summarise=False)
    before = Warehouse(spark, scratch)
    merchants = {tuple(r) for r in before.star()[DIM_MERCHANT].collect()}
    again = [
        _file("b", 1, 2, _line("NEW"), _line("SHOP")),
        _file("b", 2, 2, _line("TRIP")),
        _file("b", 3, 1, _line("SAME"), _line("TRIP")),
        _file("b", 5, 2),
        _file("b", 6, 2, _line("NOT LOADED YET")),
        (*_file("c", 1, 3)[:3], bytearray((HEADER.replace("Categoria", "Descrição") + _line("REJECTED")).encode())),
    ]
    # Statement 4 is not offered any more.
    files = spark.createDataFrame([f for f in first if "_4" not in f[0]] + again, FILE_SCHEMA)
    changed = correct_statements(spark, files, scratch).collect()
    got = {(r.arquivo_origem[-5], r.descricao, int(r.valor_usd)): (r.antes, r.depois) for r in changed}
    # Without the purchase abroad, its fee line in statement 3 is an ordinary purchase again.
    assert len(changed) == len(got) and got == {
        ("1", "SHOP", 0): (2, 1), ("1", "OLD", 0): (1, 0), ("1", "NEW", 0): (0, 1),
        ("2", "TRIP", 5): (1, 0), ("2", "TRIP", 0): (0, 1), ("3", "TRIP", 0): (0, 1), ("5", "GONE", 0): (1, 0),
    }
    after = Warehouse(spark, scratch)
    assert _facts(after) == {
        ("1", "NEW"): 1, ("1", "SHOP"): 1, ("2", "TRIP"): 1, ("3", "TRIP"): 1, ("3", "SAME"): 1, ("4", "KEPT"): 1,
    }
    assert merchants < {tuple(r) for r in after.star()[DIM_MERCHANT].collect()}
    assert {r.arquivo_origem[-5] for r in after.manifest().collect()} == set("12345")
    assert correct_statements(spark, files, scratch).count() == 0
    assert Warehouse(spark, scratch).current_generation() == after.current_generation()
