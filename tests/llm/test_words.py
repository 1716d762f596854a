"""Splitting and hashing of texts against plain string code."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from spendlake.llm import words

TEXTS = ["a b  c\n", None, "", "x", "y z", " lead\x0bünï  \t", "a b c a b c", "\n\n", "end", "€" * 50 + " a b"]


def test_split_hash_and_windows_match_plain_code():
    data, offsets = words.text_bytes(pa.array(TEXTS))
    spans = words.split(data, offsets)
    plain = [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode()) for t in TEXTS]
    flat = [w for ws in plain for w in ws]
    assert [data[a:b].tobytes() for a, b in zip(spans.starts, spans.ends, strict=True)] == flat
    assert spans.counts.tolist() == [len(ws) for ws in plain]
    hashes = words.hash_spans(data, spans)
    assert len(set(zip(flat, hashes.tolist(), strict=True))) == len(set(flat)) == len(set(hashes.tolist()))
    for size in (1, 2, 3, 5):
        got, at = words.windows(hashes, spans.first, size)
        want = [tuple(ws[i : i + size]) for ws in plain for i in range(len(ws) - size + 1)]
        assert [tuple(flat[i : i + size]) for i in at] == want
        assert len(set(got.tolist())) == len(set(want))


def test_slices_keep_every_row():
    batch = pa.record_batch({"text": TEXTS, "n": list(range(len(TEXTS)))})
    for most in (1, 5, 1000):
        assert [n for s in words.slices(batch, most=most) for n in s.column("n").to_pylist()] == list(range(len(TEXTS)))
    assert np.array_equal(words.sum_by(np.array([1, 2, 3]), np.array([0, 0, 2, 3])), [0, 3, 3])
