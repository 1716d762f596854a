"""Rule counts against plain Python, the model's probabilities, and the verdict on noise."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from spendlake.llm import perplexity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def direct(text):
    text = text or ""
    words = WORD.findall(text)
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(triples)
    repeated = {i + k for i, t in enumerate(triples) if seen[t] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_counts_and_verdicts(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("aeiounrst", k=rng.randint(2, 8))) for _ in range(400)]
    rows = [(k, " ".join(rng.choices(vocabulary, k=rng.randint(60, 200))), "en") for k in range(80)]
    rows += [(80, "".join(rng.choices([chr(c) for c in range(33, 127)] + [" "] * 15, k=900)), "en")]  # noise
    rows += [
        (90, None, None), (91, "", "en"), (92, " \n\t", "en"), (93, "é#ü <b> |\nsame line\n\nsame line\n same line", "de"),
        (94, "a b c " * 40, "en"), (95, "x", None), (3, rows[3][1], "en"), (None, rows[4][1], None),
    ]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, lang string, median int")
    got = perplexity.judge(docs).collect()
    expected = Counter((k, *direct(t)) for k, t, _ in rows)
    assert Counter(
        (r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got
    ) == expected
    kept = {r.doc_id for r in got if r.kept}
    assert kept == {None, *range(80)}
    assert perplexity.judge(docs.limit(0)).count() == 0


def test_copies_do_not_move_the_band(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("aeiounrst", k=rng.randint(2, 8))) for _ in range(400)]
    rows = [(k, " ".join(rng.choices(vocabulary, k=rng.randint(60, 200))), "en") for k in range(60)]
    copied = " ".join("".join(rng.choices("bcdfghklm", k=rng.randint(2, 8))) for _ in range(150))
    once, often = (
        {r.doc_id: r for r in perplexity.judge(spark.createDataFrame(rows + [(100 + k, copied, "en") for k in range(n)], "doc_id long, text string, lang string")).collect()}
        for n in (1, 200)
    )
    assert all(often[k].kept for k in range(60))
    for k, r in often.items():
        same = once[min(k, 100)]
        assert r.kept == same.kept
        assert all(math.isclose(r[c], same[c], rel_tol=1e-9) for c in ("log_perplexity", "least", "most"))


def test_probabilities_of_every_context_sum_to_one():
    data = np.frombuffer(b"the cat sat on the mat and the dog sat on the cat", np.uint8)
    keys, counts = np.unique(
        data[:-2].astype(int) << 16 | data[1:-1].astype(int) << 8 | data[2:].astype(int), return_counts=True
    )
    model = perplexity.TrigramModel.fit(keys, counts)
    for context in (b"th", b"at", b"zz", b"tz"):
        every = (context[0] << 16 | context[1] << 8) + np.arange(256)
        assert math.isclose(np.exp(model.log_prob(every)).sum(), 1, rel_tol=1e-6), context
