"""Spelling variants against a direct comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

from spendlake.llm.spelling_variants import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def direct(texts):
    counts = Counter()
    for text in texts:
        runs = re.findall("[A-Za-zÀ-ÿ]+", text or "")
        counts.update("".join(c.lower() if c.isascii() else c for c in run) for run in runs)
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, forms[w], root, counts[w], len(near[w]), counts.get(forms[w])))
    return rows


def test_equals_direct_comparison(spark):
    rng = random.Random(11)
    texts = [None, "", "a", "AbcdÉ abcdé ABCDé", "x1y2", "aaaaa aaaaaa aaaaaaa " * 3, "ÿÿÿÿÿ×÷ " * 4, "Z" * 900 + " " + ("z" * 900 + " ") * 3]
    for alphabet, size in (("ab", 7), ("abcé", 6), ("abcdefghijklmnop", 5)):
        stems = ["".join(rng.choices(alphabet, k=rng.randint(4, size + 5))) for _ in range(60)]
        for _ in range(80):
            chosen = []
            for stem in rng.choices(stems, k=60):
                k = rng.randrange(len(stem))
                chosen.append(rng.choice([stem, stem, stem[:k] + rng.choice(alphabet) + stem[k + rng.randint(0, 1) :]]))
            texts.append(rng.choice([" ", "-", "\n", "ł"]).join(chosen))
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(4)
    got = spelling_variants(docs).collect()
    want = direct(texts)
    assert len(got) == len(want) > 300
    assert {tuple(r) for r in got} == want


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([(None,)], "text string")).count() == 0
