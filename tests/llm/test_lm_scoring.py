"""Exact base scores against plain counts, and the model's score on held-out text."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spendlake.llm import lm_scoring


@pytest.mark.parametrize("frequent", [1 << 20, 30])
def test_scores(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm_scoring, "FREQUENT", frequent)
    monkeypatch.setattr(lm_scoring, "SEGMENT_BYTES", 1 << 10)
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(200)]
    follow = {w: rng.choices(vocabulary, k=3) for w in vocabulary}
    rows = []
    for k in range(400):
        text = [rng.choice(vocabulary)]
        while rng.random() > 0.02:
            text.append(rng.choice(follow[text[-1]]))
        rows.append((k, " ".join(text).title()))
    rows += [(500, None), (501, ""), (502, "never seen"), (502, "never seen")]
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, n int")
    model, exact = lm_scoring.train(docs.where("doc_id < 350"))
    got = lm_scoring.score(docs, model, exact).collect()
    tokens = {k: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for k, t in rows}
    counts = Counter(t for k in range(350) for t in tokens[k])
    total, share = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    assert len(got) == len(rows)
    for r in got:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / share) for t in own), rel_tol=1e-9)
    held_out = [r for r in got if 350 <= r.doc_id < 400]
    assert sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out)


def test_pairs_seen_once_keep_their_count(spark):
    rows = [(k, f"a{k} b{k} c{k} d{k}") for k in range(300)]
    model, exact = lm_scoring.train(spark.createDataFrame(rows, "doc_id long, text string"))
    asked = [(k, f"a{k} b{k}") for k in range(300)] + [(1000 + k, f"a{k} c{k}") for k in range(300)]
    got = {r.doc_id: r.score for r in lm_scoring.score(spark.createDataFrame(asked, "doc_id long, text string"), model, exact).collect()}
    # A few unseen pairs are found in the filter by chance.
    assert sum(got[k] > got[1000 + k] + 1 for k in range(300)) > 280


def test_probabilities_add_up(spark):
    """Over all words and an unseen one: first words exactly, words after a known one nearly."""
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    rows = [(k, " ".join(rng.choices(vocabulary, weights, k=40))) for k in range(300)]
    model, exact = lm_scoring.train(spark.createDataFrame(rows, "doc_id long, text string"))
    seen = sorted({w for _, t in rows for w in t.split()})
    counts = Counter(w for _, t in rows for w in t.split())
    hashes = lm_scoring._tokens(pa.record_batch({"text": [" ".join([*seen, "unseen"])]}))[0]
    single = model.filter.count(hashes, np.zeros(len(hashes), bool))
    assert math.isclose(single.sum(), model.tokens, rel_tol=0.02)
    sums = []
    for at in range(0, len(seen), 10):
        tokens = np.stack([np.full(len(hashes), hashes[at]), hashes], axis=1).ravel()
        first = np.array([0, len(tokens)])
        n = np.where(tokens == hashes[at], counts[seen[at]], 0)
        sums.append((10 ** lm_scoring.log_probs(model.filter, model.tokens, model.distinct, tokens, first, n)[1::2]).sum())
    assert abs(np.mean(sums) - 1) < 0.02 and max(abs(s - 1) for s in sums) < 0.1
