"""Packing of tokenised documents into training sequences by minimum bin slack.

Each document is cut into full windows and one shorter rest. The rests are
packed by length only: a bitset subset-sum over the lengths still left finds the
multiset that fills a window closest to its capacity, and that pattern is
repeated as long as the counts allow. The plan therefore depends on at most
``capacity`` counts, however many documents there are; Spark then numbers the
pieces of each length and looks their places up in the plan.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.llm import words
from spendlake.llm.tasks import map_batches, row_key, settle, texts

CAPACITY = 1024
END_ID = 0
#: How this vocabulary's tokenizer cuts a text before merging bytes, and its one special token.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPECIAL = {"<|endoftext|>": 50256}
#: After a blank, bytes that may belong to white space; no text is cut before such a pair.
_MAYBE_WHITE = np.zeros(256, bool)
_MAYBE_WHITE[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True


@cache
def encoder(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The byte-level BPE of a rank file, and each id's length in bytes; loaded once per worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(SPECIAL.values()) + 1, np.int64)
    for token, rank in [*ranks.items(), *((k.encode(), v) for k, v in SPECIAL.items())]:
        sizes[rank] = len(token)
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL), sizes


class Known:
    """Ids of cuts that a worker has met, found by hash; it stops growing at ``most`` cuts."""

    most = 500_000

    def __init__(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.first, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash would stand, and whether it is there."""
        at = np.searchsorted(self.hashes, hashes)
        return at, np.append(self.hashes, np.uint64(0))[at] == hashes if len(self.hashes) else np.zeros(len(at), bool)

    def add(self, at: np.ndarray, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        if len(self.hashes) < self.most:
            first = len(self.ids) + np.cumsum(counts) - counts
            self.hashes, self.first, self.counts = (
                np.insert(old, at, new)
                for old, new in ((self.hashes, hashes), (self.first, first), (self.counts, counts))
            )
            self.ids = np.append(self.ids, ids)


@cache
def _known(path: str) -> Known:
    return Known()


def _spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indexes of runs that begin at ``first`` and have ``counts`` members, one run after another."""
    ends = np.cumsum(counts)
    return np.repeat(first - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


def encode(data: np.ndarray, offsets: np.ndarray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, and each text's first id.

    The tokenizer never joins bytes across a blank that precedes a visible
    character, so texts are cut there and each distinct cut is encoded once.
    """
    if not len(data):
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    known = _known(path)
    begins = np.zeros(len(data) + 1, bool)
    begins[:-2] = (data[:-1] == 0x20) & ~_MAYBE_WHITE[data[1:]]
    begins[offsets] = True
    starts = np.flatnonzero(begins[:-1])
    cuts = words.Spans(starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets))
    hashes, one, which = np.unique(words.hash_spans(data, cuts), return_index=True, return_inverse=True)

    at, found = known.find(hashes)
    first, counts = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
    first[found], counts[found] = known.first[at[found]], known.counts[at[found]]
    new, counts[~found] = _encode_cuts(data, starts[one[~found]], cuts.ends[one[~found]], path)
    first[~found] = len(known.ids) + np.cumsum(counts[~found]) - counts[~found]
    ids = np.append(known.ids, new) if len(new) else known.ids
    known.add(at[~found], hashes[~found], new, counts[~found])
    return ids[_spread(first[which], counts[which])], np.append(0, np.cumsum(counts[which]))[cuts.first]


def _encode_cuts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the cuts, one after another, and their numbers.

    Cuts that begin with a blank and a visible character stay apart when
    joined, so they are encoded in one call; the others, mostly at the start
    of a text, get a call each.
    """
    encoding, sizes = encoder(path)
    if not len(starts):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    joint = (ends - starts > 1) & (data[starts] == 0x20) & ~_MAYBE_WHITE[data[np.minimum(starts + 1, len(data) - 1)]]
    lengths = (ends - starts)[joint]
    together = data[_spread(starts[joint], lengths)].tobytes().decode()
    joined = np.array(encoding.encode(together, allowed_special="all"), np.uint32)
    counts = np.zeros(len(starts), np.int64)
    counts[joint] = np.diff(np.searchsorted(np.cumsum(sizes[joined]), np.cumsum(lengths)) + 1, prepend=0)
    alone = [
        np.array(encoding.encode(data[a:b].tobytes().decode(), allowed_special="all"), np.uint32)
        for a, b in zip(starts[~joint].tolist(), ends[~joint].tolist(), strict=True)
    ]
    counts[~joint] = [len(ids) for ids in alone]
    parts = np.concatenate([joined, *alone])
    first = np.zeros(len(starts), np.int64)
    first[joint] = np.cumsum(counts[joint]) - counts[joint]
    first[~joint] = len(joined) + np.cumsum(counts[~joint]) - counts[~joint]
    return parts[_spread(first, counts)], counts


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` ids: doc_id, row_key, start, length, ids_crc32, doc_tokens.

    Every text ends with one end id, so null and empty texts have one piece of
    length 1. ``ids_crc32`` covers the piece's ids as little-endian 32-bit
    integers, to tell whether a token store still matches this plan.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                ids, first = encode(*words.text_bytes(part.column("text")), vocabulary)
                ids = np.insert(ids, first[1:], END_ID).astype("<u4")
                first = first + np.arange(len(first))
                tokens = np.diff(first)
                n = -(-tokens // capacity)
                owner = np.repeat(np.arange(len(n)), n)
                start = (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)) * capacity
                length = np.minimum(tokens[owner] - start, capacity)
                at = first[owner] + start
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
                own = {c: part.column(c).take(pa.array(owner)) for c in ("doc_id", "row_key")}
                yield pa.record_batch(
                    own | {"start": start, "length": length, "ids_crc32": pa.array(sums, pa.int64()), "doc_tokens": tokens[owner]}
                )

    keyed = texts(docs.withColumn("row_key", row_key()), "doc_id", "row_key")
    kind = dict(docs.dtypes)["doc_id"]
    return map_batches(
        keyed, run, f"doc_id {kind}, row_key long, start long, length long, ids_crc32 long, doc_tokens long"
    )


class Step(NamedTuple):
    """``times`` sequences that each hold ``each`` pieces of one length from ``offset`` on."""

    length: int
    rank: int
    times: int
    each: int
    sequence: int
    offset: int


def fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of the given lengths whose sum is at most ``room`` and closest to it."""
    mask, reach, states = (1 << room + 1) - 1, 1, []
    for length in sorted((k for k, n in counts.items() if n and k <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            take = min(take, left)
            states.append((reach, length, take))
            reach |= reach << length * take & mask
            left -= take
            take *= 2
    total, used = reach.bit_length() - 1, {}
    for before, length, take in reversed(states):
        if not before >> total & 1:
            total -= length * take
            used[length] = used.get(length, 0) + take
    return used


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[Step]:
    """Fill sequences one pattern at a time, longest piece first, until no piece is left."""
    left, ranks, steps, sequence = {k: n for k, n in counts.items() if n}, dict.fromkeys(counts, 0), [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        used = fill(left, capacity - longest)
        left[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        times, offset = min(left[k] // n for k, n in used.items()), 0
        for length, n in sorted(used.items(), reverse=True):
            steps.append(Step(length, ranks[length], times, n, sequence, offset))
            offset += length * n
            ranks[length] += times * n
            left[length] -= times * n
            if not left[length]:
                del left[length]
        sequence += times
    return steps


def pack(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents with their ``sequence_id`` and ``offset`` in it.

    Rows with repeated or null ids are packed like any other.
    """
    spark = docs.sparkSession
    pieces = settle(cut_pieces(docs, vocabulary, capacity))
    # Numbering runs within (length, share), so that a common length is dealt to many tasks.
    shares = max(16, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("row_key", "start"), F.lit(shares)))
    sizes = pieces.groupBy("length", "share").agg(F.count("*").alias("n"))
    before = sizes.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("share")) - F.col("n"))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    steps = sorted(plan(counts, capacity), key=lambda s: (s.length, s.rank))
    table = spark.sparkContext.broadcast(np.array(steps, np.int64).reshape(-1, 6).T)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, _, each, sequences, offsets = table.value
        keys = lengths << 44 | ranks
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            k = np.searchsorted(keys, length << 44 | rank, "right") - 1
            turn, slot = np.divmod(rank - ranks[k], each[k])
            out = {c: batch.column(c) for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")}
            yield pa.record_batch(out | {"sequence_id": sequences[k] + turn, "offset": offsets[k] + slot * length})

    order = Window.partitionBy("length", "share").orderBy("row_key", "start")
    ranked = (
        pieces.withColumn("rank", F.row_number().over(order) - 1)
        .join(before.drop("n"), ["length", "share"])
        .withColumn("rank", F.col("rank") + F.col("before"))
    )
    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return map_batches(ranked.drop("row_key", "share", "before"), place, schema)


def packed_documents(spark, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary)
