"""Removal of word passages that occur earlier in the corpus.

A window is ``size`` consecutive words. Neighbouring windows mostly share their
minimiser, the least hash of a short word run inside them; such a run of windows
travels as one packed string to the bucket of its minimiser, so equal windows
meet and few words travel twice. A bucket sorts its windows by hash and marks
all but the first of each kind. Documents then lose the words that marked
windows cover.

Where one passage fills much of the corpus, each task sends only the first of
the equal windows in a slice of its input and marks the others itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from spendlake.llm import words
from spendlake.llm.tasks import map_batches, row_key, small_batches, texts

SIZE = 20
#: Words of a minimiser; single words or pairs would send much of the corpus to the bucket of a frequent one.
MINIMISER = 4
#: Packed bytes that a task holds back to send larger parts.
HELD_BYTES = 12 << 20
#: Windows compared at once within a bucket.
SORTED_WINDOWS = 1 << 20
NULL_ID = -(2**63)
_PLACE = "doc long, tag long, start long"


def _least(hashes: np.ndarray, span: int) -> np.ndarray:
    """The least of every ``span`` consecutive hashes."""
    done = 1
    while done < span:
        step = min(done, span - done)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        done += step
    return hashes


def _earliest(hashes: np.ndarray, doc: np.ndarray, tag: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows have an equal one earlier, and which are the first of their kind."""
    order = np.argsort(hashes)
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = hashes[order[1:]] == hashes[order[:-1]]
    group = np.cumsum(~same[:-1])
    shared = same[:-1] | same[1:]
    some, group = order[shared], group[shared]
    by = np.lexsort((start[some], tag[some], doc[some], group))
    some, group = some[by], group[by]
    head = np.ones(len(some), bool)
    head[1:] = group[1:] != group[:-1]
    first = some[np.maximum.accumulate(np.where(head, np.arange(len(some)), 0))]
    later = np.zeros(len(hashes), bool)
    later[some] = (doc[some] != doc[first]) | (tag[some] != tag[first]) | (start[some] != start[first])
    alone = np.ones(len(hashes), bool)
    alone[some[~head]] = False
    return later, alone


def _runs(doc: np.ndarray, tag: np.ndarray, start: np.ndarray, size: int) -> dict[str, np.ndarray]:
    """Neighbouring windows as spans of words: doc, tag, start, stop."""
    order = np.lexsort((start, tag, doc))
    doc, tag, start = doc[order], tag[order], start[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (tag[1:] != tag[:-1]) | (start[1:] > start[:-1] + size)
    last = np.append(np.flatnonzero(new)[1:], len(doc)) - 1 if len(doc) else np.zeros(0, int)
    return {"doc": doc[new], "tag": tag[new], "start": start[new], "stop": start[last] + size}


def _pack(batches: Iterator[pa.RecordBatch], size: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Rows (bucket, part) of packed window runs, and rows with a null part for what is marked already."""
    held: dict[int, list[tuple[bytes, bytes]]] = {}
    weight = 0
    packer = zstandard.ZstdCompressor(3)

    def sent() -> pa.RecordBatch:
        parts = [packer.compress(_join(held[b])) for b in held]
        none = pa.nulls(len(parts), pa.int64())
        return pa.record_batch(
            {"bucket": pa.array(list(held), pa.int32()), "part": pa.array(parts, pa.binary())}
            | dict.fromkeys(("doc", "tag", "start", "stop"), none)
        )

    for batch in batches:
        for part in words.slices(batch):
            data, offsets = words.text_bytes(part.column("text"))
            spans = words.split(data, offsets)
            hashes = words.hash_spans(data, spans)
            whole, at = words.windows(hashes, spans.first, size)
            if not len(at):
                continue
            own = spans.owner[at]
            doc, tag = (part.column(c).to_numpy()[own] for c in ("doc", "tag"))
            start = at - spans.first[own]
            later, alone = _earliest(whole, doc, tag, start)
            done = _runs(doc[later], tag[later], start[later], size)
            if len(done["doc"]):
                n = len(done["doc"])
                bucket = pa.array(np.arange(n, dtype=np.int32) % buckets)
                yield pa.record_batch({"bucket": bucket, "part": pa.nulls(n, pa.binary())} | done)

            small, _ = words.windows(hashes, np.array([0, len(hashes)]), MINIMISER)
            key = _least(small, size - MINIMISER + 1)[at]
            new = np.ones(len(at), bool)
            new[1:] = (key[1:] != key[:-1]) | (at[1:] != at[:-1] + 1) | ~alone[:-1]
            heads = np.flatnonzero(new & alone)
            if not len(heads):
                continue
            tails = np.append(np.flatnonzero(new | ~alone), len(at))
            tails = tails[np.searchsorted(tails, heads, "right")] - 1
            where = (key[heads] % np.uint64(buckets)).astype(np.int64)
            begin, end = spans.starts[at[heads]], spans.ends[at[tails] + size - 1]
            order = np.argsort(where, kind="stable")
            edges = np.flatnonzero(np.diff(where[order], prepend=-1, append=-1))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                k = order[a:b]
                length = end[k] - begin[k]
                ends = np.cumsum(length)
                text = data[np.repeat(begin[k] - (ends - length), length) + np.arange(ends[-1])].tobytes()
                head = np.stack([doc[heads[k]], tag[heads[k]], start[heads[k]], length])
                held.setdefault(int(where[k[0]]), []).append((head.tobytes(), text))
                weight += len(text) + head.nbytes
            if weight > HELD_BYTES:
                yield sent()
                held, weight = {}, 0
    if held:
        yield sent()


def _join(parts: list[tuple[bytes, bytes]]) -> bytes:
    heads = np.concatenate([np.frombuffer(h, np.int64).reshape(4, -1) for h, _ in parts], axis=1)
    return np.int64(heads.shape[1]).tobytes() + heads.tobytes() + b"".join(t for _, t in parts)


def _mark(table: pa.Table, size: int, most: int = SORTED_WINDOWS) -> pa.Table:
    """Of one bucket: the word spans covered by windows that have an equal one earlier.

    Buckets grow with the corpus. So parts are read one after another, leaving a hash and a place for each window, and
    windows are compared in classes of about ``most``; equal ones are always in the same class.
    """
    marked = {c: table.column(c).drop_null().to_numpy() for c in ("doc", "tag", "start", "stop")}
    heads, hashes, owners, places, n_runs = [], [], [], [], 0
    for packed in table.column("part").drop_null():
        part = zstandard.decompress(packed.as_py())
        n = int(np.frombuffer(part, np.int64, 1)[0])
        head = np.frombuffer(part, np.int64, 4 * n, 8).reshape(4, n)
        data, edges = np.frombuffer(part, np.uint8, -1, 8 + 32 * n), np.append(0, np.cumsum(head[3]))
        heads.append(head[:3].copy())
        at = 0
        while at < n:
            end = max(at + 1, int(np.searchsorted(edges, edges[at] + words.SLICE_BYTES, "right")) - 1)
            spans = words.split(data[edges[at] : edges[end]], edges[at : end + 1] - edges[at])
            found, first = words.windows(words.hash_spans(data[edges[at] : edges[end]], spans), spans.first, size)
            own = spans.owner[first]
            hashes.append(found)
            owners.append((own + at + n_runs).astype(np.int32))
            places.append((first - spans.first[own]).astype(np.int32))
            at = end
        n_runs += n
    if not n_runs:
        return pa.table(marked)
    doc, tag, start = np.concatenate(heads, axis=1)
    hashes, owner, place = np.concatenate(hashes), np.concatenate(owners), np.concatenate(places)
    classes = len(hashes) // most + 1
    later = np.zeros(len(hashes), bool)
    for k in range(classes):
        # The low bits of a hash are as good as random; the bucket was chosen by another hash.
        some = np.flatnonzero(hashes % np.uint64(classes) == k) if classes > 1 else np.arange(len(hashes))
        own = owner[some]
        later[some] = _earliest(hashes[some], doc[own], tag[own], start[own] + place[some])[0]
    owner, place = owner[later], place[later]
    # Windows of a run still follow one another here.
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (place[1:] > place[:-1] + size)
    last = np.append(np.flatnonzero(new)[1:], len(owner)) - 1 if len(owner) else np.zeros(0, int)
    own = owner[new]
    more = {"doc": doc[own], "tag": tag[own], "start": start[own] + place[new], "stop": start[own] + place[last] + size}
    return pa.table({c: np.concatenate([marked[c], more[c]]) for c in marked})


def repeated_spans(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """(doc, tag, start, stop): spans of words to remove; they may overlap. ``docs`` has doc, tag, text."""
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = map_batches(
        texts(docs, "doc", "tag"),
        partial(_pack, size=size, buckets=buckets),
        f"bucket int, part binary, {_PLACE}, stop long",
    )

    def mark(table: pa.Table) -> pa.Table:
        return _mark(table, size)

    return packed.groupBy("bucket").applyInArrow(mark, f"{_PLACE}, stop long")


def _cut(batches: Iterator[pa.RecordBatch], one_line: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts_, n_words, n_removed = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            text, spans = text.as_py() or b"", spans.as_py() or []
            parts = text.split()
            kept, at = [], 0
            for span in sorted(spans, key=lambda s: s["start"]):
                kept.append((at, span["start"])) if span["start"] > at else None
                at = max(at, span["stop"])
            kept.append((at, len(parts)))
            n_words.append(len(parts))
            n_removed.append(len(parts) - sum(b - a for a, b in kept))
            if one_line:
                text = b" ".join(w for a, b in kept for w in parts[a:b])
            elif spans:
                where = words.split(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
                text = b"\n".join(text[where.starts[a] : where.ends[b - 1]] for a, b in kept if b > a)
            texts_.append(text)
        rest = {c: batch.column(c) for c in batch.schema.names if c not in ("text", "spans")}
        yield pa.record_batch({"text": pa.array(texts_, pa.binary())} | rest | {"n_words": n_words, "n_removed": n_removed})


def remove_repeats(docs: DataFrame, size: int = SIZE, one_line: bool = False) -> DataFrame:
    """All rows of ``docs`` with ``text`` less repeated passages, ``n_words`` (before) and ``n_removed``.

    A word goes if a window of ``size`` words covers it that also starts earlier:
    in a smaller doc_id (null is smallest), or earlier in the same document. Equal
    rows count as one document and are cut alike; different texts under one id
    follow one another in the order of a hash. Null texts come back empty. Kept
    passages keep their white space and are joined by line breaks, or with
    ``one_line`` all words are joined by single blanks. The counts take the place
    of columns of ``docs`` that have their names.
    """
    small_batches(docs.sparkSession)
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc")
    tag = F.shiftrightunsigned(row_key(), 32).alias("tag")
    spans = (
        repeated_spans(docs.select(doc, tag, "text"), size)
        .groupBy("doc", "tag")
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )
    own = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("own"), "text", doc, tag)
    joined = own.join(spans, ["doc", "tag"], "left").select("own", F.col("text").cast("binary").alias("text"), "spans")
    schema = StructType().add("text", BinaryType()).add("own", joined.schema["own"].dataType)
    schema = schema.add("n_words", LongType()).add("n_removed", LongType())
    cut = joined.mapInArrow(partial(_cut, one_line=one_line), schema)
    back = [
        F.col("text").cast("string").alias("text") if c == "text" else F.col("own")[c].alias(c)
        for c in docs.columns
        if c.lower() not in ("n_words", "n_removed")
    ]
    return cut.select(*back, "n_words", "n_removed")


def repeats_removed(spark, folder: str) -> DataFrame:
    """Per document: words, removed words and the SHA-256 of the kept words joined by blanks."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    cut = remove_repeats(docs, one_line=True)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
