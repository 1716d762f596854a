"""Vector links against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from spendlake.llm import near_vectors as module
from spendlake.llm.near_vectors import near_vectors


def direct(rows, cosine):
    ok = {k: np.array(v, float) for k, v in enumerate(x for _, x in rows) if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    keys, ids = list(ok), [i for i, _ in rows]
    unit = np.array([ok[k] / np.linalg.norm(ok[k]) for k in keys])
    linked = unit @ unit.T >= cosine
    np.fill_diagonal(linked, False)
    least = {k: ids[k] for k in range(len(rows))}
    for _ in keys:
        for a, k in enumerate(keys):
            least[k] = min([least[k]] + [least[keys[b]] for b in np.flatnonzero(linked[a])])
    n = dict(zip(keys, linked.sum(axis=1).tolist(), strict=True))
    return sorted((ids[k], n.get(k, 0), least[k], least[k] == ids[k]) for k in range(len(rows)))


@pytest.mark.parametrize("width", [3, 24])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, width):
    monkeypatch.setattr(module, "FAN", 3)
    rng = np.random.default_rng(width)
    vectors = list(rng.normal(size=(150, width)) * rng.uniform(0.1, 9, (150, 1)))
    for centre in rng.normal(size=(4, width)):
        for noise in (0.01, 0.1, 0.3):
            vectors += list(centre + noise * rng.normal(size=(12, width)) * np.linalg.norm(centre) / width**0.5)
    vectors = [v.tolist() for v in vectors]
    vectors += [vectors[0]] * 5 + [None, [], [0.0] * width, [None] * width, [float("nan")] * width, [float("inf")] + [1.0] * (width - 1)]
    rows = [(int(i), v) for i, v in zip(rng.permutation(len(vectors)), vectors, strict=True)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3), 0.9, block=16, leaf=4).collect()
    assert sorted(tuple(r) for r in got) == direct(rows, 0.9)


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(1, [1.0, 0.0], 5), (1, [1.0, 0.0], 5), (None, [0.0, 2.0], 5), (2, [0.0, 1.0, 0.0], 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n_links int")
    got = sorted((tuple(r) for r in near_vectors(vectors).collect()), key=str)
    assert got == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 2, True), (None, 1, 2, False)]
    assert near_vectors(vectors.limit(0)).count() == 0
