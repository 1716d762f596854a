"""One name for all spellings of a merchant, against a direct version."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter

from spendlake import jobs
from spendlake.operators.merchants import merchant_master


def direct(names):
    lines = Counter(names)
    groups = {}
    for name in lines:
        letters = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M")
        form = re.sub(" +", " ", "".join(c if unicodedata.category(c)[0] in "LN" else " " for c in letters)).strip()
        groups.setdefault(form or ("", name), []).append(name)
    return {(n, min(group, key=lambda g: (-lines[g], g)), lines[n]) for group in groups.values() for n in group}


def test_spellings_share_a_name(spark):
    names = ["CAFÉ SOL"] * 3 + ["CAFE SOL"] * 4 + ["CAFE*SOL", "CAFÉ  SOL", "-CAFE SOL-", "CAFESOL", "***", "* *", "Ç", "C", "½ LITRO", "½-LITRO"]
    got = {tuple(r) for r in merchant_master(spark.createDataFrame([(n,) for n in names], "descricao string")).collect()}
    assert got == direct(names)
    assert ("CAFÉ SOL", "CAFE SOL", 3) in got and ("CAFESOL", "CAFESOL", 1) in got and ("***", "***", 1) in got


def test_equals_direct_version_on_statements(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    names = [r.descricao for r in jobs.clean_statements(spark, folder).select("descricao").collect()]
    assert {tuple(r) for r in jobs.merchant_master(spark, folder).collect()} == direct(names)
