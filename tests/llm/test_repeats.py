"""Removal of repeated passages against a direct version of the rule."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from spendlake.llm.repeats import _mark, _pack, remove_repeats


def direct(rows, size):
    texts = {k: (t or "").split() for k, t in rows}
    first = {}
    for k in sorted(texts):
        for i in range(len(texts[k]) - size + 1):
            first.setdefault(tuple(texts[k][i : i + size]), (k, i))
    kept = {}
    for k, ws in texts.items():
        gone = set()
        for i in range(len(ws) - size + 1):
            if first[tuple(ws[i : i + size])] != (k, i):
                gone.update(range(i, i + size))
        kept[k] = " ".join(w for i, w in enumerate(ws) if i not in gone)
    return kept


def test_equals_direct_version(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    passages = [" ".join(rng.choices(vocabulary, k=rng.randint(15, 60))) for _ in range(12)]
    rows = []
    for k in range(150):
        parts = [rng.choice(passages) if rng.random() < 0.4 else " ".join(rng.choices(vocabulary, k=30)) for _ in range(rng.randint(0, 5))]
        rows.append((k, "  \n".join(parts)))
    rows += [(200, None), (201, ""), (202, "a " * 100), (203, passages[0]), (204, passages[0]), (205, "b"), (206, "é " * 25 + passages[1])]
    docs = spark.createDataFrame([(k, t, 7) for k, t in rows], "doc_id long, text string, tag int").repartition(5)
    got = remove_repeats(docs, one_line=True).collect()
    want = direct(rows, 20)
    assert {r.doc_id: r.text for r in got} == want
    assert all(r.n_words - r.n_removed == len(want[r.doc_id].split()) and r.tag == 7 for r in got)


def test_repeated_rows_and_null_ids(spark):
    text = " ".join(f"x{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text + " y"), (2, "p\nq " + text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text) for r in remove_repeats(docs).collect())
    assert got == [(0, text + " y"), (1, ""), (1, ""), (2, "p\nq")]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_large_bucket_needs_little_memory():
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["ab", "cde", "fghi", "jklmn"], k=400)) for _ in range(1500)]
    texts += texts[:300]
    n = len(texts)
    batch = pa.record_batch({"doc": np.arange(n), "tag": np.zeros(n, np.int64), "text": pa.array(texts, pa.binary())})
    bucket = pa.Table.from_batches(_pack(iter([batch]), 20, 1))
    tracemalloc.start()
    marked = _mark(bucket, 20, most=50_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25 * sum(map(len, texts))
    gone = {(d, w) for d, a, b in zip(*(marked[c].to_pylist() for c in ("doc", "start", "stop")), strict=True) for w in range(a, b)}
    assert gone == {(d, w) for d in range(1500, 1800) for w in range(400)}
