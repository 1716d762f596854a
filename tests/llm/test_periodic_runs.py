"""Periodic runs against a direct search over all periods."""

from __future__ import annotations

import random

from spendlake.llm.periodic_runs import periodic_runs


def direct(text, least=6, exponent=4):
    ws = (text or "").split()
    n, found = len(ws), {}
    for q in range(1, n // exponent + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and ws[j] == ws[j + q]:
                j += 1
            if j - i + q >= max(least, exponent * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    runs = sorted((s, length, q) for (s, length), q in found.items())
    gone = {k for s, length, q in runs for k in range(s + q, s + length)}
    return n, runs, " ".join(w for k, w in enumerate(ws) if k not in gone)


def test_equals_direct_search(spark):
    rng = random.Random(5)
    texts = [None, "", "  \n ", "a", "a " * 5, "a " * 6, "b\n" + "a  " * 700 + "c", "é ü " * 40, "x y x y x y x z"]
    for size in (1, 2, 3, 50):
        letters = [f"w{i}" for i in range(size)]
        for _ in range(60):
            parts = []
            for _ in range(rng.randint(1, 6)):
                unit = rng.choices(letters, k=rng.randint(1, 7))
                parts += unit * rng.randint(1, 9) + unit[: rng.randint(0, len(unit))]
            texts.append(rng.choice([" ", "\t", " \n"]).join(parts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = periodic_runs(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, [tuple(x) for x in r.runs], r.collapsed) == direct(texts[r.doc_id]), texts[r.doc_id]


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    rows = [(None, "a " * 8, 1), (1, "a " * 8, 2), (1, "a " * 8, 2)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, runs int")
    got = periodic_runs(docs).collect()
    assert [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got] == [(i, [(0, 8, 1)], "a") for i in (None, "1", "1")]
    assert periodic_runs(docs.limit(0)).count() == 0


def test_a_long_text_of_one_word(spark):
    docs = spark.createDataFrame([(0, "ab " * 300_000 + "c " + "d e " * 100_000)], "doc_id long, text string")
    (row,) = periodic_runs(docs).collect()
    assert [tuple(x) for x in row.runs] == [(0, 300_000, 1), (300_001, 200_000, 2)]
    assert row.collapsed == "ab c d e"
