"""Packing against the tokenizer library and the rules of a packing."""

from __future__ import annotations

import itertools
import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from spendlake.llm import packing, words

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    "Hello world, it's a test.\n\nTwo  blanks   three. ", None, "", " ", "   ", "x", " lead", "tail ", "\t tab \n x", "a  b  c   d",
    "end<|endoftext|>more <|endoftext|> x", "ünïcödé 漢字 漢字  漢字", "12 345  678", "don't  we'll", "word " * 3000, "\n\n\n a", "a \x1c b", " a  ",
]


def test_ids_equal_the_tokenizer_library():
    whole = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    ids, first = packing.encode(*words.text_bytes(pa.array(TEXTS)), os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    for i, text in enumerate(TEXTS):
        assert ids[first[i] : first[i + 1]].tolist() == whole.encode(text or "", add_special_tokens=False).ids, repr(text)[:40]


def test_fill_is_closest_to_the_room():
    rng = np.random.default_rng(5)
    for _ in range(200):
        items = rng.integers(1, 15, rng.integers(0, 8)).tolist()
        room = int(rng.integers(0, 40))
        used = packing.fill({k: items.count(k) for k in items}, room)
        best = max(s for n in range(len(items) + 1) for c in itertools.combinations(items, n) if (s := sum(c)) <= room)
        assert sum(k * n for k, n in used.items()) == best
        assert all(n <= items.count(k) for k, n in used.items())


def test_every_id_has_one_place(spark):
    rows = [(i % 20 if i % 7 else None, t, "x") for i, t in enumerate(TEXTS + ["one two " * n for n in range(0, 900, 40)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    got = packing.pack(docs, os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).toPandas()
    whole = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    want = []
    for doc_id, text, _ in rows:
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(-1 if doc_id is None else doc_id, a, zlib.crc32(ids[a : a + 1024])) for a in range(0, len(ids), 1024)]
    assert sorted(zip(got.doc_id.fillna(-1), got.start, got.ids_crc32, strict=True)) == sorted(want)
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        ends = sequence.length.cumsum()
        assert sequence.offset.tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= 1024
    assert packing.pack(docs.limit(0), os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).count() == 0
