"""Benchmark passages in documents, found within a word edit distance.

A window of a document is compared with benchmark items of its own length. A
random walk embeds its words so that edit distance becomes Hamming distance:
each step copies the current word and moves on or stays, as a hash of step and
word says. Sampled positions of the copies form the keys under which windows
and items meet; many walks and samples together reach the recall wanted. Pairs
that meet are checked by their exact edit distance.

Only windows that hold enough word pairs of items of their length are embedded.
An item within distance d of a window of n words shares at least n - 1 - 2d
pairs with it, so this test loses nothing.

In scripts that write no blanks each character counts as a word of its own. Items
of few words are found where they stand exactly, as whole words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm import words
from spendlake.llm.tasks import map_batches, row_key, settle, texts

#: Shorter items have too few words for edits and are searched for exactly.
LEAST_WORDS = 5
#: What a character of a script without blanks tells, in words: a letter (Thai, Lao, Burmese, Khmer) or a sign (Chinese, Japanese).
LETTER, SIGN = 0.25, 0.5
#: Edits allowed per word of the item.
SHARE = 0.2
#: Walks, keys from each, and positions in a key. A pair with half of its copies equal meets with 98.6 %.
WALKS, KEYS, POSITIONS = 8, 4, 3
#: Words of windows that a task embeds together.
HELD_WORDS = 1_000_000
#: Bits of the table of word pairs; its size does not depend on the benchmark's.
PAIR_BITS = 26
#: Punctuation that is no part of a word.
MARKS = np.zeros(256, bool)
MARKS[list(b"!\"#$%&()*+,./:;<=>?@[\\]^`{|}~")] = True
#: The same characters as in ``_alone``, in bytes.
ALONE = re.compile(rb"(?:\xe0[\xb8-\xbb]|\xe1[\x80-\x82\x9e\x9f]|[\xe3-\xe9].|\xef[\xbc-\xbe]|\xf0[\xa0-\xbf].).", re.DOTALL)


def _pair_places(pairs: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    return words.mix(pairs + np.uint64(0x9E37) * np.asarray(length, np.uint64)) >> np.uint64(64 - PAIR_BITS)


def keys(windows: np.ndarray) -> np.ndarray:
    """Keys of windows of equal length, given as rows of word hashes."""
    count, n = windows.shape
    padded = np.hstack([windows, np.zeros((count, 1), np.uint64)])
    rows, out = np.arange(count), []
    for walk in range(WALKS):
        picks = np.random.default_rng([n, walk]).integers(0, n, (KEYS, POSITIONS))
        at, steps = np.zeros(count, np.int64), int(picks.max()) + 1
        copies = np.empty((steps, count), np.uint64)
        for step in range(steps):
            copies[step] = padded[rows, at]
            moves = words.mix(copies[step] + np.uint64(walk << 32 | step)) >> np.uint64(63)
            at = np.minimum(at + moves.astype(np.int64), n)
        for k, pick in enumerate(picks):
            key = np.full(count, n << 16 | walk << 8 | k, np.uint64)
            for p in pick:
                key = words.mix(key * np.uint64(31) + copies[p])
            out.append(key)
    return np.stack(out, 1).view(np.int64)


def distance(a: list[bytes], b: list[bytes]) -> int:
    """Edit distance of two word lists, one bit per word of ``a``."""
    masks: dict[bytes, int] = {}
    for i, word in enumerate(a):
        masks[word] = masks.get(word, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << max(len(a) - 1, 0)
    plus, minus, score = full, 0, len(a)
    if not a:
        return len(b)
    for word in b:
        equal = masks.get(word, 0)
        cross = (((equal & plus) + plus) ^ plus) | equal | minus
        up, down = minus | (full & ~(cross | plus)), plus & cross
        score += bool(up & top) - bool(down & top)
        up, down = (up << 1 | 1) & full, down << 1 & full
        equal |= minus
        plus, minus = down | (full & ~(equal | up)), up & equal
    return score


def _alone(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where characters of scripts without blanks begin: letters, signs of three bytes, signs of four."""
    at = np.flatnonzero(data >= 0xE0)
    lead, after = data[at], data[np.minimum(at + 1, len(data) - 1)]
    # Thai and Lao; Burmese; Khmer.
    letters = (lead == 0xE0) & (after >= 0xB8) & (after <= 0xBB) | (lead == 0xE1) & np.isin(after, [0x80, 0x81, 0x82, 0x9E, 0x9F])
    # Chinese and Japanese with their marks, full-width forms; rare characters.
    signs = (lead >= 0xE3) & (lead <= 0xE9) | (lead == 0xEF) & (after >= 0xBC) & (after <= 0xBE)
    return at[letters], at[signs], at[(lead == 0xF0) & (after >= 0xA0)]


def _pieces(data: np.ndarray, offsets: np.ndarray, marks: bool) -> words.Spans:
    """Words, cut at characters of scripts without blanks and, with ``marks``, at punctuation; each of these stands alone."""
    letters, signs, rare = _alone(data)
    if not (marks or len(letters) or len(signs) or len(rare)):
        return words.split(data, offsets)
    inside = np.append(~words.WHITE_SPACE[data], False)
    # A new piece begins at such a character and right after it.
    begins = np.zeros(len(data) + 5, bool)
    for at, size in ((letters, 3), (signs, 3), (rare, 4), *([(np.flatnonzero(MARKS[data]), 1)] if marks else [])):
        begins[at] = begins[at + size] = True
    begins[offsets] = True
    begins = begins[: len(data) + 1]
    begins[1:] |= ~inside[:-1]
    starts = np.flatnonzero(begins & inside)
    ends = np.flatnonzero(inside[:-1] & (begins | ~inside)[1:]) + 1
    return words.Spans(starts, ends, np.searchsorted(starts, offsets))


def _hashed(part: pa.RecordBatch, marks: bool = False) -> tuple[np.ndarray, words.Spans, words.Spans, np.ndarray]:
    """Lower-cased bytes, blank-separated words, pieces and their hashes."""
    data, offsets = words.text_bytes(part.column("text"))
    data = words.LOWER[data]
    pieces = _pieces(data, offsets, marks)
    return data, words.split(data, offsets), pieces, words.hash_spans(data, pieces)


def _bears_edits(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text is long enough to be recognised with edits."""
    letters, signs, rare = _alone(data)
    pieces = _pieces(data, offsets, False)
    told = np.ones(len(data))
    told[letters], told[signs], told[rare] = LETTER, SIGN, SIGN
    return words.sum_by(told[pieces.starts], pieces.first) >= LEAST_WORDS


def _split(text: bytes) -> list[bytes]:
    """The pieces of one text, as ``_pieces`` cuts them without marks."""
    return ALONE.sub(rb" \g<0> ", text).split()


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.slices(batch):
            _, _, pieces, hashes = _hashed(part)
            long = _bears_edits(*words.text_bytes(part.column("text")))
            for i, n in enumerate(pieces.counts.tolist()):
                if long[i]:
                    own = hashes[pieces.first[i] : pieces.first[i + 1]]
                    pairs, _ = words.windows(own, np.array([0, n]), 2)
                    yield pa.record_batch(
                        {
                            "item_id": part.column("item_id").slice(i, 1),
                            "item": part.column("text").slice(i, 1),
                            "n": [n],
                            "keys": pa.array([keys(own[None, :])[0]], pa.list_(pa.int64())),
                            "places": pa.array([_pair_places(pairs, n).astype(np.int64)], pa.list_(pa.int64())),
                            "any_places": pa.array([_pair_places(pairs, 0).astype(np.int64)], pa.list_(pa.int64())),
                        }
                    )


def _bit_table(items: DataFrame, column: str) -> np.ndarray:
    """The bits at all places in the column, in 64-bit cells; Spark joins them, so the driver gets no more than the table."""
    bits = (
        items.select(F.explode(column).alias("place"))
        .groupBy(F.shiftright("place", 6).cast("int").alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(1 << PAIR_BITS - 6, np.uint64)
    cells[bits["cell"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return cells


def _candidates(hits: np.ndarray, n: int, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of windows of n words within one document that hold enough of the word pairs at ``hits``, and the documents."""
    needed = max(1, n - 1 - 2 * int(SHARE * n))
    if len(hits) < needed:
        return hits[:0], hits[:0]
    heads, tails = hits[: len(hits) - needed + 1], hits[needed - 1 :]
    starts = np.unique((heads[tails - heads <= n - 2][:, None] - np.arange(n)).ravel())
    starts = starts[(starts >= 0) & (starts + n <= first[-1])]
    owner = np.searchsorted(first, starts, "right") - 1
    enough = np.searchsorted(hits, starts + n - 1) - np.searchsorted(hits, starts) >= needed
    fit = enough & (starts + n <= first[owner + 1])
    return starts[fit], owner[fit]


def _run_hash(hashes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    total = np.full(len(at), n, np.uint64)
    for k in range(n):
        total = words.mix(total * np.uint64(31) + hashes[at + k])
    return total


def _short_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.slices(batch):
            _, spans, pieces, hashes = _hashed(part, marks=True)
            long = _bears_edits(*words.text_bytes(part.column("text")))
            for i in np.flatnonzero((spans.counts > 0) & ~long).tolist():
                at, n = pieces.first[i : i + 1], int(pieces.counts[i])
                yield pa.record_batch(
                    {
                        "item_id": part.column("item_id").slice(i, 1),
                        "n_words": spans.counts[i : i + 1],
                        "n": [n],
                        "head": _run_hash(hashes, at, min(n, LEAST_WORDS)).view(np.int64),
                        "whole": _run_hash(hashes, at, n).view(np.int64),
                    }
                )


def _short_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """Exact places of the items too short for edits, in the columns of ``find_leaks``; none without such items."""
    kind, item_kind = dict(docs.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
    schema = f"item_id {item_kind}, n_words long, n long, head long, whole long"
    items = settle(map_batches(texts(benchmark, "item_id"), _short_items, schema))
    table = items.select("n", "head", "whole").distinct().toArrow()
    if not table.num_rows:
        return None
    n, head, whole = (table[c].to_numpy() for c in ("n", "head", "whole"))
    wanted = {int(k): (np.unique(head[n == k]), np.unique(whole[n == k])) for k in np.unique(n)}
    heads = {size: np.unique(head[np.minimum(n, LEAST_WORDS) == size]) for size in np.unique(np.minimum(n, LEAST_WORDS)).tolist()}
    shared = docs.sparkSession.sparkContext.broadcast((wanted, heads))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, heads = shared.value
        for batch in batches:
            for part in words.slices(batch):
                _, spans, pieces, hashes = _hashed(part, marks=True)
                left = pieces.first[1:][pieces.owner] - np.arange(len(hashes))
                for size, known in heads.items():
                    begin = np.flatnonzero(left >= size)
                    found = _run_hash(hashes, begin, size).view(np.int64)
                    hit = np.isin(found, known)
                    begin, found = begin[hit], found[hit]
                    for n, (own, whole) in wanted.items():
                        if min(n, LEAST_WORDS) != size:
                            continue
                        at = begin[np.isin(found, own) & (left[begin] >= n)]
                        runs = _run_hash(hashes, at, n).view(np.int64)
                        at, runs = at[np.isin(runs, whole)], runs[np.isin(runs, whole)]
                        owner = pieces.owner[at]
                        word = np.searchsorted(spans.starts, pieces.starts[at], "right") - 1 - spans.first[owner]
                        columns = {c: part.column(c).take(pa.array(owner)) for c in ("doc_id", "row_key")}
                        yield pa.record_batch(columns | {"start": word, "whole": runs})

    keyed = texts(docs.withColumn("row_key", row_key()), "doc_id", "row_key")
    places = map_batches(keyed, search, f"doc_id {kind}, row_key long, start long, whole long")
    first = places.groupBy("row_key", "whole").agg(F.min(F.struct("start", "doc_id")).alias("best"))
    return first.join(items, "whole").groupBy("row_key", "item_id").agg(
        F.min(F.struct("best.start", "n_words", "best.doc_id")).alias("best")
    ).select("best.doc_id", "row_key", "item_id", "best.start", "best.n_words", F.lit(0).cast("long").alias("edits"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, row_key, item_id, start, n_words, edits): the best place of each item in each document.

    ``benchmark`` has item_id and text. Letters A-Z match in either case. Null
    and empty texts match nothing; repeated items and rows are each reported.
    ``start`` and ``n_words`` count blank-separated words, so a passage within a
    long run of Chinese has one word; ``edits`` counts its characters.
    """
    spark = docs.sparkSession
    kind, item_kind = dict(docs.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
    items = settle(
        map_batches(
            texts(benchmark, "item_id"),
            _items,
            f"item_id {item_kind}, item binary, n long, keys array<long>, places array<long>, any_places array<long>",
        )
    )
    # Any length's pairs are tested first, so that few words are tested for each length.
    cells, whole = _bit_table(items, "places"), _bit_table(items, "any_places")
    lengths = sorted(r.n for r in items.select("n").distinct().collect())
    shared = spark.sparkContext.broadcast((cells, whole, lengths))

    def has(table: np.ndarray, places: np.ndarray) -> np.ndarray:
        return (table[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).astype(bool)

    def embedded(held: dict[int, list[tuple[np.ndarray, pa.RecordBatch]]]) -> Iterator[pa.RecordBatch]:
        """Windows with their keys; windows of one length are embedded together."""
        for parts in held.values():
            found = keys(np.concatenate([rows for rows, _ in parts]))
            table = pa.Table.from_batches([windows for _, windows in parts]).combine_chunks()
            offsets = pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))
            yield from table.append_column("keys", lists).to_batches()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, whole, lengths = shared.value
        held: dict[int, list[tuple[np.ndarray, pa.RecordBatch]]] = {}
        waiting = 0
        for batch in batches:
            for part in words.slices(batch):
                data, spans, pieces, hashes = _hashed(part)
                pairs, at = words.windows(hashes, pieces.first, 2)
                known = np.flatnonzero(has(whole, _pair_places(pairs, 0)))
                pairs, at = pairs[known], at[known]
                for n in lengths if len(at) else []:
                    starts, owner = _candidates(at[has(cells, _pair_places(pairs, n))], n, pieces.first)
                    if not len(starts):
                        continue
                    begin, end = pieces.starts[starts], pieces.ends[starts + n - 1]
                    cut = [data[a:b].tobytes() for a, b in zip(begin, end, strict=True)]
                    word = np.searchsorted(spans.starts, begin, "right") - 1
                    own = {c: part.column(c).take(pa.array(owner)) for c in ("doc_id", "row_key")}
                    own |= {"piece": starts - pieces.first[owner], "n": np.full(len(starts), n), "start": word - spans.first[owner]}
                    own |= {"n_words": np.searchsorted(spans.starts, end) - word, "passage": pa.array(cut, pa.binary())}
                    held.setdefault(n, []).append((hashes[starts[:, None] + np.arange(n)], pa.record_batch(own)))
                    waiting += len(starts) * n
                if waiting > HELD_WORDS:
                    yield from embedded(held)
                    held, waiting = {}, 0
        yield from embedded(held)

    keyed = texts(docs.withColumn("row_key", row_key()), "doc_id", "row_key")
    place_columns = f"doc_id {kind}, row_key long, piece long, n long, start long, n_words long"
    found = settle(map_batches(keyed, search, f"{place_columns}, passage binary, keys array<long>"))
    wanted = items.select("item_id", "item", F.explode("keys").alias("key"))
    windows = found.dropDuplicates(["row_key", "piece", "n"])
    met = (
        windows.select("row_key", "piece", "n", F.explode("keys").alias("key"))
        .join(wanted, "key")
        .select("row_key", "piece", "n", "item_id", "item")
        .distinct()
        .join(windows.drop("keys"), ["row_key", "piece", "n"])
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("item").to_pylist(), batch.column("passage").to_pylist(), strict=True)
            edits = [distance(_split(a.lower()), _split(b)) for a, b in pairs]
            columns = ("doc_id", "row_key", "piece", "n", "start", "n_words", "item_id")
            yield pa.record_batch({c: batch.column(c) for c in columns} | {"edits": edits})

    checked = map_batches(met, verify, f"{place_columns}, item_id {item_kind}, edits long")
    close = (
        checked.where(F.col("edits") <= F.floor(SHARE * F.col("n")))
        .groupBy("row_key", "item_id")
        .agg(F.min(F.struct("edits", "piece", "n", "start", "n_words", "doc_id")).alias("best"))
        .select("best.doc_id", "row_key", "item_id", "best.start", "best.n_words", "best.edits")
    )
    short = _short_leaks(docs, benchmark)
    return close if short is None else close.unionByName(short)


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with place and number of edits."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_leaks(docs, benchmark).drop("row_key")
