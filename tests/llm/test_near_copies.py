"""Near copies against all pairs of small sets."""

from __future__ import annotations

import random

from spendlake.llm import near_copies as module
from spendlake.llm.components import components


def direct(rows, size):
    sets = {}
    for k, t in rows:
        ws = (t or "").lower().split()
        sets[k] = {tuple(ws[i : i + size]) for i in range(len(ws) - size + 1)} or ({tuple(ws)} if ws else set())
    root = {k: k for k in sets}
    keys = sorted(sets)
    for a in keys:
        for b in keys:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if r == old else r for k, r in root.items()}
    return {k: (len(sets[k]), root[k], root[k] == k) for k in sets}


def near_rows():
    rng = random.Random(1)
    rows = []
    for base in range(12):
        text = [f"w{rng.randrange(500)}" for _ in range(rng.choice([5, 12, 60, 200]))]
        for _ in range(15):
            copy = [w if rng.random() > rng.choice([0, 0.01, 0.03, 0.06]) else "new" for w in text]
            rows.append((len(rows), " ".join(copy).upper() if base % 2 else "\n".join(copy)))
    return [*rows, (900, None), (901, ""), (902, " "), (903, "a b"), (904, "A  B"), (905, "a"), (906, "b a")]


def test_equals_all_pairs(spark, monkeypatch):
    rows = near_rows()
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in rows], "doc_id long, text string, root int, band string")
    for sets, size in ((1000, 5), (6, 4)):
        monkeypatch.setattr(module, "BLOCK_SETS", sets)
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in module.near_copies(docs, size).collect()}
        assert got == direct(rows, size)


def test_common_frame_forms_no_group(spark, monkeypatch):
    """Pages with 120 common words and 60 of their own are not compared by their texts."""
    rng = random.Random(3)
    frame = [f"f{i}" for i in range(120)]
    rows = [(k, " ".join(frame + [f"w{rng.randrange(10**6)}" for _ in range(60)])) for k in range(600)]
    rows += [(600 + k, rows[k][1] + " more") for k in range(5)]
    groups = []
    whole = module._loose_groups
    monkeypatch.setattr(module, "BLOCK_SIGNATURES", 50)
    monkeypatch.setattr(module, "_loose_groups", lambda sets: groups.append(whole(sets)) or groups[-1])
    got = {r.doc_id: r.component_id for r in module.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {k: k % 600 for k in range(605)}
    assert groups[0].count() == 10


def test_repeated_and_null_ids(spark):
    rows = [(5, "a b c d e"), (5, "a b c d e"), (None, "a b c d e"), (None, "p q r s"), (7, "A B C D E"), (None, None)]
    got = module.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (0, 0, True), (0, 5, False), (5, 5, True), (5, 5, True), (7, 5, False)
    ]
    assert module.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_paths_and_stars(spark):
    rng = random.Random(2)
    names = [rng.getrandbits(62) for _ in range(400)]
    edges = [(names[i], names[i + 1]) for i in range(199)] + [(names[200], names[i]) for i in range(200, 300)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len(roots) == 300 and len({roots[n] for n in names[:200]}) == 1 == len({roots[n] for n in names[200:300]})
    assert roots[names[0]] != roots[names[200]]
