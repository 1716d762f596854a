"""Groups spelling variants: words that one inserted, deleted or replaced letter turns into a far more frequent word.

The vocabulary is an acceptor, a finite automaton that accepts exactly its
words. Composed with a transducer that makes one edit, and with the acceptor
again, it accepts exactly the pairs of words one edit apart, which a walk from
its initial states lists.

No task needs the whole vocabulary. Two words one edit apart, the shorter of m
letters, share their first m // 2 letters or their last m - m // 2. Every word is
therefore filed under both halves, for itself as the shorter or the longer word,
and each half is an initial state whose acceptor holds the words' other halves.
Spark deals the initial states out; a task builds the minimal acceptor of some
thousand words at a time, whole initial states together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm import words
from spendlake.llm.tasks import map_batches, settle, texts
from spendlake.session import stored

#: Letters that one acceptor is built from, unless a single initial state holds more.
LETTERS = 1 << 19
#: Distinct words that a task holds before it passes their counts on.
HELD_WORDS = 1 << 18

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


def _letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the runs of letters A-Z, a-z and U+00C0 to U+00FF in bytes, and their bytes one after another."""
    lead = np.append((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0xC0), False) if len(data) else np.zeros(0, bool)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _LETTER[data] | lead
    inside[2:-1] |= lead[:-1]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return ends - starts, words.LOWER[data][inside[1:-1]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, n_held = [], 0

    def summed() -> pa.Table:
        return pa.concat_tables(held).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])

    for batch in batches:
        for part in words.slices(batch, most=4 * words.SLICE_BYTES):
            lengths, packed = _letters(*words.text_bytes(part.column("text")))
            offsets = np.append(0, np.cumsum(lengths)).astype(np.int64)
            flat = pa.Array.from_buffers(pa.large_string(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(packed)])
            counts = flat.value_counts()
            held.append(pa.table({"word": counts.field("values").cast(pa.string()), "n": counts.field("counts")}))
            n_held += len(counts)
            if n_held > HELD_WORDS:
                held = [summed()]
                n_held = len(held[0])
                if n_held > HELD_WORDS // 2:
                    yield from held.pop().to_batches(10_000)
                    n_held = 0
    if held:
        yield from summed().to_batches(10_000)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): runs of Latin letters (up to U+00FF) in all texts, A-Z lower-cased, and how often they occur."""
    return map_batches(texts(docs), _count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor(NamedTuple):
    """A minimal acyclic automaton whose arcs are ordered by state and letter.

    ``skipped`` counts the words of an arc's state that come before the arc's own, so that its sum along a path is the
    place of the path's word among all words of the initial state.
    """

    first: np.ndarray
    letter: np.ndarray
    target: np.ndarray
    skipped: np.ndarray
    final: np.ndarray
    accepted: np.ndarray

    def arcs(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All arcs of the given states, and for each arc the place of its state in ``states``."""
        return _ranges(self.first[states], self.first[states + 1])


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of low[i]:high[i] one after another, and their i."""
    of = np.repeat(np.arange(len(low)), high - low)
    return np.arange(len(of)) + (high - np.cumsum(high - low))[of], of


def build(letters: np.ndarray, lengths: np.ndarray, groups: np.ndarray) -> tuple[Acceptor, np.ndarray]:
    """The minimal acceptor of ordered distinct words (rows of ``letters``, filled up with 0) and each group's initial state."""
    n, width = letters.shape
    same = np.zeros((n, width + 1), bool)
    same[1:, :-1] = (letters[1:] == letters[:-1]) & (letters[1:] > 0)
    shared = np.where(np.append(False, groups[1:] == groups[:-1]), same.argmin(axis=1), -1)
    # The prefix tree, level by level: a word has nodes of its own from where it leaves the word before.
    node, total = np.zeros((n, width + 1), np.int64), 0
    up, letter = [], []
    for t in range(width + 1):
        new = (shared < t) & (lengths >= t)
        node[:, t] = total + np.cumsum(new) - 1
        up.append(node[new, t - 1] if t else np.full(new.sum(), -1))
        letter.append(letters[new, t - 1].astype(np.int64) if t else np.zeros(new.sum(), np.int64))
        total += int(new.sum())
    up, letter = np.concatenate(up), np.concatenate(letter)
    used = np.arange(width + 1) <= lengths[:, None]
    accepted = np.bincount(node[used], minlength=total)
    final = np.zeros(total, bool)
    final[node[np.arange(n), lengths]] = True
    height = np.zeros(total, np.int64)
    np.maximum.at(height, node[used], (lengths[:, None] - np.arange(width + 1))[used])

    arcs = np.lexsort((letter, up))
    first = np.searchsorted(up[arcs], np.arange(total + 1))
    degree = np.diff(first)
    # Nodes with the same words ahead become one state, those with the shortest words first, as all below them are states by then.
    state, kept, n_states = np.zeros(total, np.int64), [], 0
    by_height = np.split(np.argsort(height, kind="stable"), np.cumsum(np.bincount(height))[:-1])
    for at in by_height:
        code = final[at].astype(np.int64)
        for k in range(int(degree[at].max())):
            more = np.flatnonzero(degree[at] > k)
            child = arcs[first[at[more]] + k]
            _, numbers = np.unique(code[more] << 40 | state[child] << 8 | letter[child], return_inverse=True)
            code[more] = code.max() + 1 + numbers
        _, chosen, numbers = np.unique(code, return_index=True, return_inverse=True)
        state[at] = n_states + numbers
        kept.append(at[chosen])
        n_states += len(chosen)
    kept = np.concatenate(kept)
    at, of = _ranges(first[kept], first[kept + 1])
    child = arcs[at]
    before = np.append(0, np.cumsum(accepted[child]))[:-1]
    offsets = np.append(0, np.cumsum(degree[kept]))
    skipped = before - before[np.minimum(offsets[of], len(before) - 1)] + final[kept][of]
    return Acceptor(offsets, letter[child], state[child], skipped, final[kept], accepted[kept]), state[node[shared < 0, 0]]


def compose(a: Acceptor, initial: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(initial state's number, place, place) of all pairs of words one edit apart; the second word is never shorter.

    A pair may come several times, since "aab" is "ab" with its first or its second letter inserted.
    """
    key = np.repeat(np.arange(len(a.final)), np.diff(a.first)) << 8 | a.letter
    found = []

    def equal_ends(group: np.ndarray, p: np.ndarray, i: np.ndarray, q: np.ndarray, j: np.ndarray) -> None:
        """Follow both sides by the same letters after the edit."""
        while len(p):
            one = p == q
            more, of = _ranges(np.zeros(one.sum(), np.int64), a.accepted[p[one]])
            found.append((group[one][of], i[one][of] + more, j[one][of] + more))
            group, p, i, q, j = (x[~one] for x in (group, p, i, q, j))
            both = a.final[p] & a.final[q]
            found.append((group[both], i[both], j[both]))
            arc, of = a.arcs(p)
            wanted = q[of] << 8 | a.letter[arc]
            other = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
            hit = key[other] == wanted if len(key) else np.zeros(0, bool)
            arc, of, other = arc[hit], of[hit], other[hit]
            group, p, q = group[of], a.target[arc], a.target[other]
            i, j = i[of] + a.skipped[arc], j[of] + a.skipped[other]

    group, state, place = np.arange(len(initial)), initial, np.zeros(len(initial), np.int64)
    while len(state):
        arc, of = a.arcs(state)
        target, after = a.target[arc], place[of] + a.skipped[arc]
        equal_ends(group[of], state[of], place[of], target, after)
        x, of_x = _ranges(np.arange(1, len(arc) + 1), np.cumsum(np.bincount(of, minlength=len(state)))[of])
        equal_ends(group[of][x], target[of_x], after[of_x], target[x], after[x])
        group, state, place = group[of], target, after
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _codes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Letters as one row of code points for each string, filled up with 0, and the strings' lengths."""
    data, offsets = words.text_bytes(strings)
    lead = data == 0xC3
    points = data + np.where(np.append(False, lead[:-1]), 0x40, 0).astype(np.uint8) if len(data) else data
    offsets = np.append(0, np.cumsum(~lead))[offsets]
    lengths = np.diff(offsets)
    table = np.zeros((len(lengths), int(lengths.max(initial=0))), np.uint8)
    at, of = _ranges(offsets[:-1], offsets[1:])
    table[of, at - offsets[:-1][of]] = points[~lead][at]
    return table, lengths


def _near(table: pa.Table) -> pa.RecordBatch:
    """Near words within whole initial states: how many each word has there, and the most frequent one."""
    half, rest, n = (table.column(c).combine_chunks() for c in ("half", "rest", "n"))
    shorter = table.column("shorter").to_numpy()
    letters, lengths = _codes(rest)
    new = np.append(True, (shorter[1:] != shorter[:-1]) | pc.not_equal(half[1:], half[:-1]).to_numpy(zero_copy_only=False))
    start = np.flatnonzero(new)
    group, i, j = compose(*build(letters, lengths, np.cumsum(new)))
    pairs = np.unique((start[group] + i) * len(rest) + start[group] + j)
    i, j = np.divmod(pairs, len(rest))
    # Two longer words meet again as shorter ones, and a pair that shares both halves meets under its beginning too.
    ending = pc.starts_with(half, "-").to_numpy(zero_copy_only=False)
    begins = ((letters[i] == letters[j]) | (np.arange(letters.shape[1]) >= lengths[i][:, None])).all(axis=1)
    once = (lengths[i] == (shorter[i] + ~ending[i]) // 2) & ~(ending[i] & begins)
    i, j = np.concatenate([i[once], j[once]]), np.concatenate([j[once], i[once]])

    rows, at = np.unique(i, return_inverse=True)
    part = pc.replace_substring(half.take(pa.array(rows)), "-", "")
    ends = pa.array(ending[rows])
    names = pc.binary_join_element_wise(pc.if_else(ends, "", part), rest.take(pa.array(rows)), pc.if_else(ends, part, ""), "")
    rank = np.empty(len(rows), np.int64)
    rank[pc.sort_indices(names).to_numpy()] = np.arange(len(rows))
    other, often = np.searchsorted(rows, j), n.to_numpy()[j]
    order = np.lexsort((rank[other], -often, at))
    best = order[np.append(True, at[order][1:] != at[order][:-1])[: len(order)]]
    return pa.record_batch(
        {"word": names, "n_near": np.bincount(at, minlength=len(rows)), "rarity": -often[best], "form": names.take(pa.array(other[best]))}
    )


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.column("rest").nbytes
        if size > LETTERS:
            table = pa.Table.from_batches(held)
            keys = [table.column(c) for c in ("shorter", "half")]
            last = pc.and_(*[pc.equal(k, k[-1]) for k in keys])
            cut = len(table) - pc.sum(last).as_py()
            if cut:
                yield _near(table[:cut])
            held = table[cut:].combine_chunks().to_batches()
            size = sum(b.column("rest").nbytes for b in held)
    if held:
        yield _near(pa.Table.from_batches(held))


def near_words(vocabulary: DataFrame, least: int) -> DataFrame:
    """(word, n_near, best): number of words one edit apart and the most frequent of them, for words that have any.

    ``vocabulary`` has distinct words of at least ``least`` letters and their counts (word, n); ``best`` holds the near
    word's negative count (rarity) and the word (form).
    """
    length = F.length("word")

    def filed(shorter: F.Column) -> list[F.Column]:
        begin, end = F.floor(shorter / 2).cast("int"), F.ceil(shorter / 2).cast("int")
        return [
            F.struct(shorter.alias("shorter"), half.alias("half"), rest.alias("rest"))
            for half, rest in (
                (F.concat(F.left("word", begin), F.lit("-")), F.right("word", length - begin)),
                (F.concat(F.lit("-"), F.right("word", end)), F.left("word", length - end)),
            )
        ]

    places = F.when(length > least, F.array(*filed(length), *filed(length - 1))).otherwise(F.array(*filed(length)))
    halves = vocabulary.select("n", F.explode(places).alias("place")).select("place.*", "n")
    dealt = halves.repartition("shorter", "half").sortWithinPartitions("shorter", "half", "rest")
    found = map_batches(dealt, _search, "word string, n_near long, rarity long, form string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rarity", "form")).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last form reached from each word of (word, form); every turn doubles the steps taken."""
    links = settle(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("later"))
        moved = links.join(ahead, "root", "left")
        links = settle(moved.select("word", F.coalesce("later", "root").alias("root"), F.col("later").isNotNull().alias("moved")))
        if links.where("moved").isEmpty():
            return links.select("word", "root")


def spelling_variants(docs: DataFrame, letters: int = 5, count: int = 3, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of at least ``letters`` letters that occurs ``count`` times.

    Words are runs of Latin letters up to U+00FF, A-Z lower-cased. Words one inserted, deleted or replaced letter apart
    are near. A word's form is its most frequent near word (of equals the first in code-point order) if that occurs at
    least ``times`` times as often (``times`` above 1); ``root`` follows forms to the last and is the word itself where
    there is none. Null and empty texts have no words; repeated rows count each time.
    """
    vocabulary = stored(word_counts(docs).where((F.length("word") >= letters) & (F.col("n") >= count)), "vocabulary")
    form_n = -F.col("best.rarity")
    near = vocabulary.join(near_words(vocabulary, letters), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        *[F.when(form_n >= times * F.col("n"), c).alias(name) for c, name in ((F.col("best.form"), "form"), (form_n, "form_n"))],
    )
    near = stored(near, "near-words")
    rooted = near.join(_roots(near.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
