"""Line probabilities against all labellings, and held-out accuracy on made-up texts."""

from __future__ import annotations

import itertools
import random

import numpy as np

from spendlake.llm import labelled, line_quality


def test_marginals_equal_those_of_all_labellings():
    rng = np.random.default_rng(6)
    sizes = [1, 5, 0, 3, 7]
    first = np.append(0, np.cumsum(sizes))
    odds, stay = rng.normal(0, 2, first[-1]), 0.8
    got = labelled.sigmoid(line_quality.good_lines(odds, first, stay))
    inner, agree = line_quality.agreement(odds, first, stay)
    agree = dict(zip(inner.tolist(), agree.tolist(), strict=True))
    for a, b in itertools.pairwise(first):
        total, good, same = 0.0, np.zeros(b - a), np.zeros(max(b - a - 1, 0))
        for labels in itertools.product((0, 1), repeat=int(b - a)):
            y = np.array(labels, float)
            weight = np.exp(y @ odds[a:b] + stay * (y[1:] == y[:-1]).sum())
            total, good, same = total + weight, good + weight * y, same + weight * (y[1:] == y[:-1])
        assert np.allclose(got[a:b], good / total)
        assert np.allclose([agree[k] for k in range(a, b - 1)], same / total)


def test_held_out_texts(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))) for _ in range(300)]

    def line(good):
        if good:
            return " ".join(rng.choices(words, k=rng.randint(8, 20))).capitalize() + "."
        return rng.choice(["| Home | Login | 404 |", "$$$ CLICK HERE $$$ !!!", "#### 12 %% 99 ##", "MENU > TOP > 3"])

    rows = [
        (k, "\n".join(line((rng.random() < 0.9) == bool(k % 2)) for _ in range(rng.randint(4, 50)))) for k in range(240)
    ]
    marks = [(k, k % 2) for k in range(240)]
    rows += [(900, None), (901, ""), (902, "\n\n"), (None, "One line."), (1, rows[1][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, label int")
    labels = spark.createDataFrame([*marks, (7, None)], "doc_id long, quality int")
    model = line_quality.fit(labelled.sample(docs, labels, "quality", 3, 1))
    got = line_quality.rate(docs, model).withColumn("held_out", labelled.fold(3) == 1).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    texts = {(k, t) for k, t in rows}
    assert all(len(r.lines) in {len([x for x in (t or "").split("\n") if x]) for k, t in texts if k == r.doc_id} for r in got)
    held = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 240]
    right = sum((r.score >= 0.5) == bool(r.doc_id % 2) for r in held)
    assert len(held) > 50 and right >= 0.95 * len(held)
