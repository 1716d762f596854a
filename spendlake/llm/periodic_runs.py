"""Periodic runs of words: stretches that repeat the same few words over and over.

Generated filler, broken templates and scraped menus often repeat a phrase many
times in a row. A run is a maximal stretch of consecutive words in which words
``period`` apart are equal. The search works on a suffix array with its longest
common prefixes and on no tree: every interval of suffixes that share exactly
``d`` words is split into two sides, and each suffix ``i`` of the smaller side
is checked for a suffix ``i + d`` or ``i - d`` on the other side. Such a pair is
a square (a stretch of ``d`` words standing twice in a row) that cannot move one
word to the right; moved to the left as far as it goes, it spans the whole run.

All documents of a slice share one suffix array: words carry their document, so
suffixes of different documents share nothing.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendlake.llm import words
from spendlake.llm.tasks import map_batches, texts

#: Suffixes looked up at once.
CHUNK = 1 << 20


class Runs(NamedTuple):
    """Runs ordered by start, then period; starts count over all documents' words."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def suffix_array(tokens: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes in order, each one's place, and the words that neighbours in that order share.

    ``tokens`` are small numbers, different in each document; ``ends`` is where the document of each word ends.
    Sorting doubles the compared length each turn and only moves suffixes that are still tied. One array of places is
    kept for each turn, so memory grows with the logarithm of the longest repeated stretch.
    """
    n = len(tokens)
    order = np.argsort(tokens, kind="stable")
    places = np.arange(n)

    def ranks(slots: np.ndarray, new: np.ndarray) -> np.ndarray:
        return np.maximum.accumulate(np.where(new, slots, 0))

    new = np.ones(n, bool)
    new[1:] = tokens[order[1:]] != tokens[order[:-1]]
    rank = np.empty(n, np.int32)
    rank[order] = ranks(places, new)
    levels, size = [rank], 1
    while True:
        alone = new & np.append(new[1:], True)
        slots = np.flatnonzero(~alone)
        if not len(slots):
            break
        tied = order[slots]
        after = tied + size
        second = np.where(after < ends[tied], rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[tied].astype(np.int64) * (n + 1) + second
        sorting = np.argsort(key, kind="stable")
        order[slots], key = tied[sorting], key[sorting]
        new[slots] = np.append(True, key[1:] != key[:-1])
        rank = rank.copy()
        rank[order[slots]] = ranks(slots, new[slots])
        levels.append(rank)
        size *= 2

    shared = np.zeros(n, np.int64)
    at = 1 + np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]])
    a, b = order[at - 1], order[at]
    length = np.zeros(len(at), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = a + length, b + length
        inside = np.flatnonzero((x < ends[a]) & (y < ends[b]))
        equal = inside[levels[k][x[inside]] == levels[k][y[inside]]]
        length[equal] += 1 << k
    shared[at] = length
    place = np.empty(n, np.int64)
    place[order] = places
    return order, place, shared


def _intervals(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place the last one before it that shares less and the next one that shares no more (or the end)."""
    left, right = array("q", bytes(8 * len(shared))), array("q", bytes(8 * len(shared)))
    open_places, open_values = [-1], [-1]
    for place, value in enumerate(array("q", shared.tobytes())):
        while open_values[-1] >= value:
            open_values.pop()
            right[open_places.pop()] = place
        left[place] = open_places[-1]
        open_places.append(place)
        open_values.append(value)
    for place in open_places[1:]:
        right[place] = len(shared)
    return np.frombuffer(left, np.int64), np.frombuffer(right, np.int64)


def squares(tokens: np.ndarray, first: np.ndarray, exponent: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of every square that cannot move to the right, of periods that fit ``exponent`` times."""
    ends = np.repeat(first[1:], np.diff(first))
    order, place, shared = suffix_array(tokens, ends)
    fits = shared * exponent <= np.repeat(np.diff(first), np.diff(first))[order]
    at = np.flatnonzero((shared > 0) & fits)
    left, right = (side[at] for side in _intervals(shared))
    small_left = at - left <= right - at
    low, high = np.where(small_left, left, at), np.where(small_left, at, right)
    other_low, other_high = np.where(small_left, at, left), np.where(small_left, right, at)
    total = np.cumsum(high - low)
    starts, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for begin in range(0, int(total[-1]) if len(total) else 0, CHUNK):
        flat = np.arange(begin, min(begin + CHUNK, int(total[-1])))
        node = np.searchsorted(total, flat, "right")
        suffix = order[high[node] - (total[node] - flat)]
        depth = shared[at[node]]
        for partner in (suffix + depth, suffix - depth):
            inside = np.flatnonzero((partner >= 0) & (partner < len(tokens)))
            where = place[partner[inside]]
            hit = inside[(where >= other_low[node[inside]]) & (where < other_high[node[inside]])]
            starts.append(np.minimum(suffix[hit], partner[hit]))
            periods.append(depth[hit])
    return np.concatenate(starts), np.concatenate(periods)


def _leftmost(tokens: np.ndarray, start: np.ndarray, period: np.ndarray, floor: np.ndarray) -> np.ndarray:
    """How far left each square moves, word by word, until words a period apart differ."""
    start, busy, step = start.copy(), np.arange(len(start)), 8
    while len(busy):
        moving = []
        for part in np.array_split(busy, 1 + len(busy) * step // CHUNK):
            back = start[part, None] - 1 - np.arange(step)
            equal = back >= floor[part, None]
            back = np.maximum(back, 0)
            equal &= tokens[back] == tokens[back + period[part, None]]
            moved = np.where(equal.all(axis=1), step, equal.argmin(axis=1))
            start[part] -= moved
            moving.append(part[moved == step])
        busy, step = np.concatenate(moving), min(2 * step, CHUNK)
    return start


def find_runs(tokens: np.ndarray, first: np.ndarray, least: int, exponent: int) -> Runs:
    """All runs of at least ``least`` words and ``exponent`` periods in documents first[i]:first[i + 1]."""
    start, period = squares(tokens, first, exponent)
    end = start + 2 * period
    order = np.lexsort((period, end))
    start, period, end = start[order], period[order], end[order]
    floor = first[np.searchsorted(first, start, "right") - 1]
    found = []
    while len(start):
        # The smallest period first; squares of its multiples lie within its run and go with it.
        head = np.append(True, end[1:] != end[:-1])
        begin = _leftmost(tokens, start[head], period[head], floor[head])
        found.append((begin, end[head] - begin, period[head]))
        rest = ~head & (start < begin[np.cumsum(head) - 1])
        start, period, end, floor = start[rest], period[rest], end[rest], floor[rest]
    begin, length, period = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
    long_enough = np.flatnonzero((length >= least) & (length >= exponent * period))
    long_enough = long_enough[np.lexsort((period[long_enough], begin[long_enough]))]
    return Runs(begin[long_enough], length[long_enough], period[long_enough])


def _numbered(data: np.ndarray, spans: words.Spans) -> np.ndarray:
    """Each word's number; equal words of one document share it, and no others do."""
    lengths = spans.ends - spans.starts
    inside = np.zeros(len(data) + 1, np.int8)
    inside[spans.starts] += 1
    inside[spans.ends] -= 1
    packed = data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int64)
    flat = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(packed)])
    codes = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    return spans.owner * (len(lengths) + 1) + codes


def _collapse(data: np.ndarray, offsets: np.ndarray, spans: words.Spans, runs: Runs) -> pa.Array:
    """Texts of the words outside all repetitions, joined by one blank."""
    change = np.zeros(len(spans.starts) + 1, np.int64)
    np.add.at(change, runs.start + runs.period, 1)
    np.add.at(change, runs.start + runs.length, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    last = np.append(spans.owner[kept][1:] != spans.owner[kept][:-1], True)[: len(kept)]
    # A kept word takes the byte behind it along as its blank, unless no kept word of its document follows.
    edges = np.zeros(len(data) + 2, np.int8)
    edges[spans.starts[kept]] += 1
    edges[spans.ends[kept] + ~last] -= 1
    taken = np.cumsum(edges[: len(data)], dtype=np.int8).astype(bool)
    blank = data.copy()
    blank[spans.ends[kept][~last]] = 0x20
    sizes = np.append(0, np.cumsum(taken))[offsets]
    return pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(blank[taken])]
    ).cast(pa.string())


def _search(batches: Iterator[pa.RecordBatch], least: int, exponent: int) -> Iterator[pa.RecordBatch]:
    kind = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
    for batch in batches:
        for part in words.slices(batch):
            data, offsets = words.text_bytes(part.column("text"))
            spans = words.split(data, offsets)
            runs = find_runs(_numbered(data, spans), spans.first, least, exponent)
            collapsed = _collapse(data, offsets, spans, runs)
            fields = [runs.start - spans.first[np.searchsorted(spans.first, runs.start, "right") - 1], runs.length, runs.period]
            listed = pa.StructArray.from_arrays([pa.array(f) for f in fields], fields=list(kind))
            places = pa.array(np.searchsorted(runs.start, spans.first).astype(np.int32))
            yield pa.record_batch(
                {
                    "doc_id": part.column("doc_id"),
                    "n_words": spans.counts,
                    "runs": pa.ListArray.from_arrays(places, listed),
                    "collapsed": collapsed,
                }
            )


def periodic_runs(docs: DataFrame, least: int = 6, exponent: int = 4) -> DataFrame:
    """Every row's doc_id, n_words, runs (start, length, period; by start, then period) and ``collapsed`` text.

    Words are separated by ASCII white space; a run has at least ``least`` words and ``exponent`` periods. ``collapsed``
    holds, joined by one blank, the words that no run repeats: of a run only its first period stays. Null and empty texts
    have no words, no runs and an empty ``collapsed``; repeated rows and null ids are kept as they are. A text is worked
    through in one task: a long one takes a few hundred bytes of memory for each of its words.
    """
    return map_batches(
        texts(docs, "doc_id"),
        partial(_search, least=least, exponent=exponent),
        f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, runs array<struct<start:long,length:long,period:long>>, "
        "collapsed string",
    )
