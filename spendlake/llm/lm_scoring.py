"""Language-model scores from a Bloom filter that holds quantised n-gram counts.

Spark counts words and word pairs over all training texts. Each count is reduced
to its level, the number of doublings, and an n-gram enters the filter once for
every level up to its own; probing level after level until one is missing gives
the level back, which stands for the mean count of its n-grams. So the counts of all
words add up to the number of tokens, and their probabilities to 1. The filter grows with the number of entries, so every word and pair
keeps its count at the same error rate whatever the corpus. It goes to the workers
in segments of bounded size; a worker looks up many tokens together and holds one
segment at a time.

``base_score`` is an exact unigram score. Its counts come from a broadcast table
of the most frequent words, and for all other words by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm import words
from spendlake.llm.labelled import fold
from spendlake.llm.tasks import map_batches, row_key, settle, texts

#: The filter's bits for each entry, and the bits that an entry sets.
ENTRY_BITS, PROBES = 16, 8
#: The share of absent entries that are found all the same.
FALSE_HITS = (1 - np.exp(-PROBES / ENTRY_BITS)) ** PROBES
#: Most bytes of a segment, unless one bucket alone has more.
SEGMENT_BYTES = 1 << 24
#: Levels that counts can reach.
LEVELS = 40
#: Weight of pairs against single words.
PAIR_WEIGHT = 0.3
#: Most words of the broadcast table of exact counts.
FREQUENT = 1 << 20
#: Tokens counted together before they are sent, and looked up together.
HELD_TOKENS = 1_500_000
END = np.uint64(0x5E17D0F7EC7)


def _tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case, each text's followed by the end token; each text's first token."""
    data, offsets = words.text_bytes(part.column("text"))
    data = words.LOWER[data]
    spans = words.split(data, offsets)
    hashes = np.insert(words.hash_spans(data, spans), spans.first[1:], END)
    return hashes, spans.first + np.arange(len(spans.first))


def _pairs(tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's pair with the one before it, and that one; texts begin after an end token."""
    before = np.roll(tokens, 1)
    before[first[:-1]] = END
    return words.mix(before * np.uint64(31) + tokens), before


def _count(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def sent() -> Iterator[pa.RecordBatch]:
        for pair, parts in enumerate(zip(*held, strict=True)):
            grams, n = np.unique(np.concatenate(parts), return_counts=True)
            edges = np.searchsorted(grams, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
            edges = np.append(edges, len(grams))
            n = n.astype("<u4")
            cuts = [(b, edges[b], edges[b + 1]) for b in range(1 << bits) if edges[b + 1] > edges[b]]
            yield pa.record_batch(
                {
                    "bucket": pa.array([b for b, _, _ in cuts], pa.int32()),
                    "pair": pa.array([bool(pair)] * len(cuts)),
                    "grams": pa.array([grams[a:z].tobytes() for _, a, z in cuts], pa.binary()),
                    "counts": pa.array([n[a:z].tobytes() for _, a, z in cuts], pa.binary()),
                }
            )

    for batch in batches:
        for part in words.slices(batch):
            tokens, first = _tokens(part)
            held.append((tokens, _pairs(tokens, first)[0]))
            if sum(len(t) for t, _ in held) > HELD_TOKENS:
                yield from sent()
                held = []
    if held:
        yield from sent()


def _merge(table: pa.Table) -> pa.Table:
    """One bucket's part of the filter; for single words also their total counts."""
    grams = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in table["grams"]])
    n = np.concatenate([np.frombuffer(x.as_py(), "<u4") for x in table["counts"]])
    grams, where = np.unique(grams, return_inverse=True)
    n = np.bincount(where, n, len(grams)).astype(np.int64)
    pair, level = table["pair"][0].as_py(), _level(n)
    return pa.table(
        {
            "bucket": table["bucket"][:1],
            "pair": [pair],
            "grams": pa.array([b"" if pair else grams.tobytes()], pa.binary()),
            "counts": pa.array([b"" if pair else n.tobytes()], pa.binary()),
            "total": [int(n.sum())],
            "sizes": [np.bincount(level, minlength=LEVELS + 1).tolist()],
            "sums": [np.bincount(level, n, minlength=LEVELS + 1).astype(np.int64).tolist()],
            "cells": pa.array([_fill(grams, level).tobytes()], pa.binary()),
        }
    )


def _level(n: np.ndarray) -> np.ndarray:
    """1 for a count of 1, 2 for 2 and 3, 3 for 4 to 7, and so on."""
    return np.minimum(np.frexp(n.astype(float))[1], LEVELS)


def _places(grams: np.ndarray, level: int, bits: np.ndarray | np.uint64) -> Iterator[np.ndarray]:
    """The places of the n-grams' entries for a level in buckets of so many bits."""
    value = words.mix(grams + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
    for _ in range(PROBES):
        yield value % bits
        value = words.mix(value + np.uint64(1))


def _fill(grams: np.ndarray, level: np.ndarray) -> np.ndarray:
    """A bucket's bits, packed to whole 64-bit cells, with room for all of its entries."""
    bits = -(-int(level.sum()) * ENTRY_BITS // 64) * 64
    inside = np.zeros(bits, bool)
    for k in range(1, int(level.max()) + 1):
        for at in _places(grams[level >= k], k, np.uint64(bits)):
            inside[at.astype(np.int64)] = True
    return np.packbits(inside, bitorder="little")


def _load(segment: Broadcast) -> np.ndarray:
    """A segment's cells, which the worker does not keep when it can read them again."""
    cells = segment.value
    if hasattr(segment, "_path"):
        vars(segment).pop("_value", None)
    return cells


class Filter(NamedTuple):
    """Segments of 64-bit cells; of each bucket, words' before pairs', its segment, first cell and number of cells; each level's mean count."""

    segments: list[Broadcast]
    bucket_bits: int
    segment: np.ndarray
    start: np.ndarray
    size: np.ndarray
    means: np.ndarray

    @classmethod
    def collect(cls, counted: DataFrame, bits: int, means: np.ndarray) -> Filter:
        """Join the buckets' cells to segments; the driver holds one at a time."""
        context = counted.sparkSession.sparkContext
        own = cls([], bits, np.full(2 << bits, -1), np.zeros(2 << bits, np.uint64), np.ones(2 << bits, np.uint64), means)
        held, n = [], 0
        for r in counted.select("bucket", "pair", "cells").toLocalIterator():
            cells, at = np.frombuffer(r.cells, np.uint64), int(r.pair) << bits | r.bucket
            if held and (n + len(cells)) * 8 > SEGMENT_BYTES:
                own.segments.append(context.broadcast(np.concatenate(held)))
                held, n = [], 0
            own.segment[at], own.start[at], own.size[at] = len(own.segments), n, len(cells)
            held.append(cells)
            n += len(cells)
        if held:
            own.segments.append(context.broadcast(np.concatenate(held)))
        return own

    def count(self, grams: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """The mean count of each n-gram's level, 0 for n-grams not in the filter."""
        bucket = (grams >> np.uint64(64 - self.bucket_bits)).astype(np.int64) + (pair.astype(np.int64) << self.bucket_bits)
        segment, level = self.segment[bucket], np.zeros(len(grams), np.int64)
        order = np.argsort(segment, kind="stable")
        edges = np.searchsorted(segment[order], np.arange(len(self.segments) + 1))
        for part, a, z in zip(self.segments, edges, edges[1:], strict=False):
            if a == z:
                continue
            cells, left = _load(part), order[a:z]
            for k in range(1, LEVELS + 1):
                found, at = np.ones(len(left), bool), bucket[left]
                for place in _places(grams[left], k, self.size[at] * np.uint64(64)):
                    found &= (cells[self.start[at] + (place >> np.uint64(6))] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
                left = left[found]
                if not len(left):
                    break
                level[left] = k
        return self.means[pair.astype(np.int64), level]


class Model(NamedTuple):
    """The filter, exact counts of the most frequent words, and the numbers of training tokens and words."""

    filter: Filter
    frequent: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int


def train(docs: DataFrame) -> tuple[Model, DataFrame]:
    """The model, and the exact (word, n) of all words."""
    spark = docs.sparkSession
    bits = max(6, int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count(batches, bits)

    packed = "bucket int, pair boolean, grams binary, counts binary"
    counted = settle(
        map_batches(texts(docs), count, packed)
        .groupBy("bucket", "pair")
        .applyInArrow(_merge, f"{packed}, total long, sizes array<long>, sums array<long>, cells binary")
    )
    sizes, sums = np.zeros((2, 2, LEVELS + 1), np.int64)
    by_level = counted.select("pair", F.posexplode(F.arrays_zip("sizes", "sums")).alias("level", "both"))
    for r in by_level.groupBy("pair", "level").agg(F.sum("both.sizes").alias("n"), F.sum("both.sums").alias("total")).collect():
        sizes[int(r.pair), r.level], sums[int(r.pair), r.level] = r.n, r.total
    # A level without n-grams is only met by chance, one above that of the n-gram asked for.
    means = np.where(sizes > 0, sums / np.maximum(sizes, 1), 1.5 * 2.0 ** (np.arange(LEVELS + 1) - 1))
    means[:, 0] = 0
    sizes, total = sizes[0], int(sums[0].sum())

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for grams, n in zip(batch.column("grams"), batch.column("counts"), strict=True):
                yield pa.record_batch({"word": np.frombuffer(grams.as_py(), np.int64), "n": np.frombuffer(n.as_py(), np.int64)})

    exact = map_batches(counted.where("not pair").select("grams", "counts"), unpack, "word long, n long")
    reach = np.cumsum(sizes[::-1])[::-1]
    level = next(k for k in range(1, LEVELS + 1) if reach[k] <= FREQUENT or k == LEVELS)
    table = exact.where(F.col("n") >= 2 ** (level - 1)).toArrow()
    frequent, n = table["word"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(frequent)
    return Model(Filter.collect(counted, bits, means), frequent[order], n[order], total, int(sizes.sum())), exact


def log_probs(
    known: Filter, n_tokens: int, n_words: int, tokens: np.ndarray, first: np.ndarray, exact: np.ndarray
) -> np.ndarray:
    """log10 P(token | the one before it) from the filter.

    ``exact`` holds the tokens' own counts where they are known, else 0. Pairs are divided by the count of their first
    token and the pairs that the filter is expected to find by chance behind it, so that probabilities still add up to 1.
    """
    single, word_at = np.unique(tokens, return_inverse=True)
    pairs, pair_at = np.unique(_pairs(tokens, first)[0], return_inverse=True)
    # One call for both, so that each segment is read once.
    counts = known.count(np.concatenate([single, pairs]), np.arange(len(single) + len(pairs)) >= len(single))
    word, together = counts[: len(single)][word_at], counts[len(single) :][pair_at]
    # Every text ends with the end token, which is also what stands before the next one's first.
    context = np.roll(np.where((exact > 0) & (word > 0), exact, word), 1)
    alone = (word + 0.5) / (n_tokens + 0.5 * (n_words + 1))
    together = np.where(word > 0, np.minimum(together, context), 0)
    paired = np.divide(together, context + FALSE_HITS * n_words, out=alone.copy(), where=context > 0)
    return np.log10((1 - PAIR_WEIGHT) * alone + PAIR_WEIGHT * paired)


def score(docs: DataFrame, model: Model, exact: DataFrame) -> DataFrame:
    """Every row's doc_id, row_key, token counts, exact ``base_score`` and the model's ``score``.

    Null and empty texts hold the end token alone.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model.frequent, model.counts))
    known, n_tokens, n_words = model.filter, model.tokens, model.distinct

    def scores(held: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        frequent, counts = shared.value
        tokens = np.concatenate([t for _, t, _ in held])
        first = np.append(0, np.cumsum(np.concatenate([np.diff(f) for _, _, f in held])))
        if len(frequent):
            distinct, where = np.unique(tokens, return_inverse=True)
            at = np.minimum(np.searchsorted(frequent, distinct), len(frequent) - 1)
            n = np.where(frequent[at] == distinct, counts[at], 0)[where]
        else:
            n = np.zeros(len(tokens), np.int64)
        values = log_probs(known, n_tokens, n_words, tokens, first, n)
        rare = pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(words.sum_by(n == 0, first))), pa.int32()), pa.array(tokens[n == 0].view(np.int64))
        )
        return pa.record_batch(
            {c: pa.concat_arrays([part.column(c) for part, _, _ in held]) for c in ("doc_id", "row_key")}
            | {
                "n_tokens": np.diff(first),
                "found": words.sum_by(n > 0, first),
                "logs": words.sum_by(np.log10(n + 1.0), first),
                "score": words.sum_by(values, first),
                "rare": rare,
            }
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]] = []
        for batch in batches:
            for part in words.slices(batch):
                held.append((part.select(["doc_id", "row_key"]), *_tokens(part)))
                if sum(len(t) for _, t, _ in held) > HELD_TOKENS:
                    yield scores(held)
                    held = []
        if held:
            yield scores(held)

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, row_key long, n_tokens long, found long, logs double, score double, rare array<long>"
    scored = settle(map_batches(texts(docs.withColumn("row_key", row_key()), "doc_id", "row_key"), run, schema))
    rest = (
        scored.dropDuplicates(["row_key"])
        .select("row_key", F.explode("rare").alias("word"))
        .join(exact, "word")
        .groupBy("row_key")
        .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_logs"))
    )
    share = float(np.log10(model.tokens + model.distinct + 1))
    return scored.drop("rare").join(rest, "row_key", "left").select(
        "doc_id",
        "row_key",
        "n_tokens",
        (F.col("found") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * F.lit(share)).alias("base_score"),
        "score",
    )


def document_scores(spark, folder: str) -> DataFrame:
    """Model and unigram scores of every document, learned from all outside the held-out seventh."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model, exact = train(docs.where(fold(7) != 2))
    out = score(docs, model, exact).withColumn("held_out", fold(7) == 2)
    return out.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
