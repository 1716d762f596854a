"""Near-duplicate documents by HyperMinHash signatures and exact verification.

A document's set holds its distinct shingles of a few consecutive words. Each of the
signature's registers keeps, of the least value under its own hash function,
only the number of leading zeros and the ten bits after them. Only sets with an
equal band of registers are compared, first by the share of all their registers
that are equal, corrected for chance collisions. This needs no text and tells
pages that only share a frame from near copies. Sets that pass form loose groups,
whose members are compared on their full sets. Equal sets are compared once. Bands
and groups beyond a task's size are cut into blocks, and each two blocks meet in
one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm import words
from spendlake.llm.components import components
from spendlake.llm.tasks import map_batches, row_key, settle, texts

#: Words of a shingle.
WORDS = 5
#: Two sets are linked from this percentage of shared shingles on.
PERCENT = 80
#: A pair at the threshold shares no band with a probability of 0.00001.
BANDS, ROWS = 48, 7
#: Registers compared before full sets; the margin is five standard deviations.
COMPARED, MARGIN = 128, 0.18
#: Chance that different least values leave the same register.
COLLISION = 2.0**-10 / 3
#: All registers, cut to a byte each, decide which sets texts are read for: their chance collisions, and a
#: margin of 4.6 standard deviations.
BYTE_COLLISION, BYTE_MARGIN = 2.0**-5 / 3, 0.1
#: Most shingles and sets of one block, and most signatures.
BLOCK_SHINGLES, BLOCK_SETS, BLOCK_SIGNATURES = 500_000, 1000, 4000

_FACTORS = np.random.default_rng(7).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document, ascending, and each document's first."""
    data = words.LOWER[data]
    spans = words.split(data, offsets)
    hashes = words.hash_spans(data, spans)
    whole, at = words.windows(hashes, spans.first, size)
    owner = spans.owner[at]
    for i in np.flatnonzero((spans.counts > 0) & (spans.counts < size)):
        short = hashes[spans.first[i] : spans.first[i + 1]]
        one, _ = words.windows(short, np.array([0, len(short)]), len(short))
        whole, owner = np.append(whole, one ^ np.uint64(len(short))), np.append(owner, i)
    order = np.lexsort((whole, owner))
    whole, owner = whole[order], owner[order]
    new = np.ones(len(whole), bool)
    new[1:] = (whole[1:] != whole[:-1]) | (owner[1:] != owner[:-1])
    return whole[new], np.searchsorted(owner[new], np.arange(len(offsets)))


def registers(hashes: np.ndarray, first: np.ndarray, count: int) -> np.ndarray:
    """``count`` 16-bit registers of each non-empty set: leading zeros and ten bits after the leading one."""
    least = np.empty((count, len(first) - 1), np.uint64)
    for k in range(count):
        least[k] = np.minimum.reduceat(hashes * _FACTORS[k], first[:-1])
    exponent = np.frexp(least.astype(np.float64))[1].astype(np.int64)
    shift = np.maximum(exponent - 11, 0).astype(np.uint64)
    return ((64 - exponent).clip(0, 63).astype(np.uint16) << 10 | (least >> shift).astype(np.uint16) & 0x3FF).T


def _sign(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.slices(batch, most=words.SLICE_BYTES // 2):
            hashes, first = shingles(*words.text_bytes(part.column("text")), size)
            sizes = np.diff(first)
            filled = sizes > 0
            ids, bands = np.zeros(len(sizes), np.int64), np.zeros((len(sizes), BANDS), np.int64)
            signature = np.zeros((len(sizes), BANDS * ROWS), np.uint8)
            if filled.any():
                edges = np.append(first[:-1][filled], len(hashes))
                ids[filled] = words.mix(np.add.reduceat(words.mix(hashes), edges[:-1]) + sizes[filled].astype(np.uint64)).view(np.int64)
                rows = registers(hashes, edges, BANDS * ROWS)
                # Three bits of the number of zeros and five of those after them.
                signature[filled] = (rows >> 10 & 7) << 5 | rows >> 5 & 31
                rows = rows.reshape(-1, BANDS, ROWS).astype(np.uint64)
                key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
                for k in range(ROWS):
                    key = words.mix(key * np.uint64(31) + rows[:, :, k] + np.uint64(1))
                bands[filled] = key.view(np.int64)
            keys = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(filled * BANDS)), pa.int32()), pa.array(bands[filled].ravel())
            )
            own = {c: part.column(c) for c in ("doc_id", "row_key")}
            signed = pa.array([row.tobytes() for row in signature], pa.binary())
            yield pa.record_batch(
                own | {"n_shingles": sizes, "set_id": pa.array(ids, mask=~filled), "bands": keys, "signature": signed}
            )


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sets with these signatures may reach the threshold."""
    return ((a == b).mean(axis=-1) - BYTE_COLLISION) / (1 - BYTE_COLLISION) >= PERCENT / 100 - BYTE_MARGIN


def _signatures(column: pa.Array) -> np.ndarray:
    return words.text_bytes(column)[0].reshape(-1, BANDS * ROWS)


def _alike_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = _alike(_signatures(batch.column("a_signature")), _signatures(batch.column("b_signature")))
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _sift(table: pa.Table) -> pa.Table:
    """Links that join the alike sets of each band, but for sets that a ``root`` already joins."""
    table = table.sort_by("band").combine_chunks()
    ids, signature = table["set_id"].to_numpy(), _signatures(table["signature"].combine_chunks())
    _, group = np.unique(table["root"].to_numpy(), return_inverse=True)
    _, first = np.unique(table["band"].to_numpy(), return_index=True)
    links = []
    for start, end in zip(first, np.append(first[1:], len(ids)), strict=True):
        own = group[start:end]
        for i in range(end - start - 1):
            other = i + 1 + np.flatnonzero(own[i + 1 :] != own[i])
            for j in other[_alike(signature[start + other], signature[start + i])]:
                if own[j] != own[i]:
                    links.append((ids[start + i], ids[start + j]))
                    own[own == own[j]] = own[i]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _loose_groups(sets: DataFrame) -> DataFrame:
    """(node, root) of sets that alike sets with an equal band join; sets alike to none are left out.

    Each band's sets are first compared with its least one. That joins most near copies, so that only
    bands whose sets are still apart are compared throughout.
    """
    bands = sets.select("set_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("set_id").alias("a"), F.max("set_id").alias("last")).where("a < last")
    bands = settle(bands.join(shared.drop("last"), "band"))
    pairs = bands.where("a != set_id").select("a", F.col("set_id").alias("b")).distinct()
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(end), F.col("signature").alias(f"{end}_signature")), end)
    links = settle(map_batches(pairs, _alike_pairs, "a long, b long"))

    joined = bands.drop("a").join(components(links).withColumnRenamed("node", "set_id"), "set_id", "left")
    joined = joined.withColumn("root", F.coalesce("root", "set_id"))
    apart = joined.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count("*").alias("n"))
    apart = apart.where("least < most and n > 2").select("band", F.ceil(F.col("n") / BLOCK_SIGNATURES).cast("int").alias("blocks"))
    left = settle(joined.join(apart, "band"))
    # Small bands share a task.
    tasks = left.count() // BLOCK_SIGNATURES + 1
    task = F.when(F.col("blocks") == 1, F.pmod("band", F.lit(tasks))).otherwise(F.col("band"))
    placed = _meetings(left, "set_id").withColumn("task", task).join(sets.select("set_id", "signature"), "set_id")
    more = (
        placed.select("task", "i", "j", "band", "set_id", "root", "signature")
        .groupBy("task", "i", "j")
        .applyInArrow(_sift, "a long, b long")
    )
    return components(links.unionByName(more))


def _meetings(rows: DataFrame, key: str) -> DataFrame:
    """Each row once for every two of its group's ``blocks``, i and j, that meet with its own among them."""
    own = F.pmod(F.xxhash64(key), F.col("blocks")).cast("int")
    meets = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own"))
    )
    placed = rows.withColumn("own", own).withColumn("other", F.explode(meets))
    return placed.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).drop("own", "other")


def _link(table: pa.Table, size: int) -> pa.Table:
    """Links of one block of sets that join all sets connected within it."""
    hashes, first = shingles(*words.text_bytes(table.column("text").combine_chunks()), size)
    ids, sizes = table.column("set_id").to_numpy(), np.diff(first)
    _, hashes = np.unique(hashes, return_inverse=True)
    signature = registers(words.mix(hashes.astype(np.uint64) + np.uint64(1)), first, COMPARED)
    group, present = np.arange(len(ids)), np.zeros(len(hashes), bool)
    links = []
    for i in range(len(ids) - 1):
        other = i + 1 + np.flatnonzero(group[i + 1 :] != group[i])
        equal = (signature[other] == signature[i]).mean(axis=1)
        other = other[(equal - COLLISION) / (1 - COLLISION) >= PERCENT / 100 - MARGIN]
        if not len(other):
            continue
        present[hashes[first[i] : first[i + 1]]] = True
        n = sizes[other]
        ends = np.cumsum(n)
        at = np.repeat(first[other] - (ends - n), n) + np.arange(ends[-1])
        common = np.add.reduceat(present[hashes[at]].astype(np.int64), ends - n)
        present[hashes[first[i] : first[i + 1]]] = False
        for j in other[100 * common >= PERCENT * (n + sizes[i] - common)]:
            if group[j] != group[i]:
                links.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def near_copies(docs: DataFrame, size: int = WORDS) -> DataFrame:
    """Every row's doc_id, row_key, root (its component's key), n_shingles, component_id (least doc_id of its component) and ``kept``.

    Sets hold shingles of ``size`` words. ``kept`` rows carry their component's id. Texts without words are linked with
    nothing and kept. Texts shorter than a shingle form one shingle. Equal rows
    get equal results; a component whose ids are all null has a null id, and of
    its rows those are kept whose row_key is least.
    """
    kind = dict(docs.dtypes)["doc_id"]
    keyed = texts(docs.withColumn("row_key", row_key()), "doc_id", "row_key")
    signed = settle(
        map_batches(keyed, partial(_sign, size=size), f"doc_id {kind}, row_key long, n_shingles long, set_id long, bands array<long>, signature binary")
    )
    sets = signed.where("set_id is not null").groupBy("set_id")
    sets = settle(
        sets.agg(F.min("row_key").alias("row_key"), *[F.first(c).alias(c) for c in ("n_shingles", "bands", "signature")])
    )
    loose = _loose_groups(sets)

    members = loose.join(sets, loose.node == sets.set_id).select("root", "set_id", "row_key", F.col("n_shingles").alias("n"))
    blocks = members.groupBy("root").agg(
        F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count("*") / BLOCK_SETS)).cast("int").alias("blocks")
    )
    placed = _meetings(members.join(blocks, "root"), "set_id").select("row_key", "set_id", "root", "i", "j")

    def link(table: pa.Table) -> pa.Table:
        return _link(table, size)

    bodies = texts(docs.withColumn("row_key", row_key()), "row_key")
    links = bodies.join(placed, "row_key").groupBy("root", "i", "j").applyInArrow(link, "a long, b long")
    final = components(links)

    labelled = signed.drop("bands", "signature").join(final, signed.set_id == final.node, "left")
    labelled = labelled.withColumn("root", F.coalesce("root", "set_id"))
    least = labelled.groupBy("root").agg(F.min("doc_id").alias("least_id"), F.min("row_key").alias("least_key"))
    alone = F.col("set_id").isNull()
    return (
        labelled.join(least, "root", "left")
        .withColumn("component_id", F.when(alone, F.col("doc_id")).otherwise(F.col("least_id")))
        .withColumn(
            "kept",
            alone
            | F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
            | (F.col("component_id").isNull() & (F.col("row_key") == F.col("least_key"))),
        )
        .select("doc_id", "row_key", "root", "n_shingles", "component_id", "kept")
    )


def near_copy_components(spark, folder: str) -> DataFrame:
    """Set size, component and verdict of every document, on shingles of four words."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"), size=4).drop("row_key", "root")
