"""Benchmark leaks against planted passages and a plain edit distance."""

from __future__ import annotations

import random

import numpy as np

from spendlake.llm.leaks import _pieces, _split, distance, find_leaks


def plain(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_distance():
    rng = random.Random(4)
    for _ in range(300):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 12))] for _ in range(2))
        assert distance(a, b) == plain(a, b)


def test_planted_passages_are_found_and_others_are_not(spark):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(2000)]
    items = [[rng.choice(vocabulary) for _ in range(rng.randint(10, 50))] for _ in range(40)]
    rows, planted = [], set()
    for k in range(300):
        text = rng.choices(vocabulary, k=rng.randint(0, 150))
        if k % 3 == 0:
            i = rng.randrange(len(items))
            passage = list(items[i])
            for _ in range(rng.randint(0, len(passage) // 10)):
                p = rng.randrange(len(passage))
                passage[p : p + 1] = rng.choice([[], ["new"], [passage[p], "new"]])
            text[len(text) // 2 : len(text) // 2] = [w.upper() for w in passage]
            planted.add((k, i))
        rows.append((k, " ".join(text), 1))
    rows += [(900, None, 1), (901, "", 1), (902, "word", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(i, "\n".join(w)) for i, w in enumerate(items)] + [(90, None), (91, "word")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()}
    assert (902, 91) in got
    got.remove((902, 91))
    assert got <= planted and len(got) >= 0.97 * len(planted)
    assert find_leaks(docs, bench.limit(0)).count() == 0 == find_leaks(docs.limit(0), bench).count()


def test_short_items_and_scripts_without_blanks(spark):
    items = ["Capital of Peru?", "Lima", "水的化学式是什么？", "น้ำคืออะไร", "", None]
    rows = [
        "the capital of Peru? It is lima.", "capital of Perugia? Limasol", "x 请问水的化学式是什么？答案", "水的化学式", "ถามว่าน้ำคืออะไรครับ", "", None, "of Peru? capital",
    ]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.start, r.n_words, r.edits) for r in find_leaks(docs, bench).collect()}
    assert got == {(0, 0, 1, 3, 0), (0, 1, 6, 1, 0), (2, 2, 1, 1, 0), (4, 3, 0, 1, 0)}


def test_changed_passages_in_scripts_without_blanks(spark):
    """Made-up questions, each with a few characters changed, taken out or put in."""
    chinese, thai = "请问世界上最长的河流是哪一条河流", "แม่น้ำที่ยาวที่สุดในโลกคือแม่น้ำอะไร"
    rows = [
        "序言 以下内容" + chinese.replace("世界", "全球") + "谢谢大家",
        "前 言 " + chinese[:5] + chinese[6:] + " end",
        "ก่อน" + thai.replace("โลก", "โลกา") + "หลัง",
        "这条河流的水很清，世界上有很多人喜欢在河边散步",
        "plain words only",
    ]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    bench = spark.createDataFrame([(0, chinese), (1, thai)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.start, r.n_words, r.edits) for r in find_leaks(docs, bench).collect()}
    assert set(got) == {(0, 0), (1, 0), (2, 1)}
    # Windows have the item's length, so where a character is missing the one before the passage belongs to it.
    assert got[0, 0] == (1, 1, 2) and got[1, 0] == (1, 2, 2) and got[2, 1][:2] == (0, 1)


def test_both_ways_of_cutting_agree():
    rng = random.Random(3)
    for _ in range(200):
        text = "".join(rng.choice("ab é\t\n水。ｆน้ก𠀀क한က,“") for _ in range(rng.randint(0, 30))).encode()
        spans = _pieces(np.frombuffer(text, np.uint8), np.array([0, len(text)]), False)
        assert [text[a:b] for a, b in zip(spans.starts, spans.ends, strict=True)] == _split(text)
