"""Segments against all spans, and held-out accuracy on made-up texts."""

from __future__ import annotations

import random

import numpy as np

from spendlake.llm import labelled, toxicity


def test_best_segment_equals_that_of_all_spans():
    rng = random.Random(4)
    for _ in range(200):
        scores = [rng.choice([-0.2, -0.2, -0.2, 0.5, 1.3]) for _ in range(rng.randint(1, 60))]
        at = np.array([i for i, s in enumerate(scores) if s > 0], int)
        found = toxicity.segments(at, np.array([scores[i] for i in at]))
        best = max((sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=0)
        assert abs(max((s for s, _, _ in found), default=0) - max(best, 0)) < 1e-9
        assert all(abs(s - sum(scores[a : b + 1])) < 1e-9 and s > 0 for s, a, b in found)
        ordered = sorted((a, b) for _, a, b in found)
        assert all(b < c for (_, b), (c, _) in zip(ordered, ordered[1:], strict=False))


def test_segments_of_a_long_text_take_linear_work():
    at = np.arange(0, 1_200_000, 12)
    assert len(toxicity.segments(at, np.full(len(at), 1.0))) == len(at)


def test_log_odds_equal_the_direct_formula():
    toxic, other, n_words = np.array([30.0, 1.0]), np.array([2.0, 400.0]), 5
    n_toxic, n_other = 50, 900
    odds, deviation = toxicity.log_odds(toxic, other, n_toxic, n_other, n_words)
    for k in range(2):
        prior = toxicity.PRIOR_EACH + toxicity.PRIOR_TOKENS * (toxic[k] + other[k]) / 950
        shares = []
        for count, total in ((toxic[k], n_toxic), (other[k], n_other)):
            p = (count + prior) / (total + toxicity.PRIOR_TOKENS + n_words * toxicity.PRIOR_EACH)
            shares.append(np.log(p / (1 - p)))
        assert abs(odds[k] - (shares[0] - shares[1])) < 1e-9
        assert abs(deviation[k] ** 2 - 1 / (toxic[k] + prior) - 1 / (other[k] + prior)) < 1e-12


def test_held_out_texts(spark):
    rng = random.Random(5)
    plain, rude = [f"word{i}" for i in range(300)], [f"insult{i}" for i in range(12)]  # made-up stand-ins
    rows, marks = [], []
    for k in range(300):
        text = rng.choices(plain, k=rng.randint(20, 200))
        if k % 4 == 0:
            at = rng.randrange(len(text))
            text[at:at] = rng.choices(rude, k=8)
        rows.append((k, " ".join(text).capitalize()))
        marks.append((k, int(k % 4 == 0)))
    rows += [(900, None), (901, ""), (902, "..."), (None, "word1 word2"), (0, rows[0][1])]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([*marks, (None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit(labelled.sample(docs, labels, "toxic", 5, 0))
    got = toxicity.detect(docs, model).withColumn("held_out", labelled.fold(5) == 0).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 300]
    assert len(held) > 30 and all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in held)
    words = {k: (t or "").lower().split() for k, t in rows}
    for r in held:
        assert bool(r.passages) == (r.doc_id % 4 == 0)
        assert all(words[r.doc_id][p["first"]].startswith("insult") for p in r.passages)
    assert all(r.score < 0.5 for r in got if r.doc_id is None or r.doc_id >= 900)


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit(labelled.sample(docs, none, "toxic", 5, 0))
    assert [r.score < 0.5 for r in toxicity.detect(docs, model).collect()] == [True]
