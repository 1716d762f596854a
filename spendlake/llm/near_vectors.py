"""Links embedding vectors whose cosine reaches a threshold, by an epsilon grid order join.

Vectors of length 1 with cosine c lie sqrt(2 - 2c) apart; call the distance at the threshold epsilon. Vectors are sorted
by their cells in a grid of that width on the leading principal directions, so that an interval of the sequence covers a
small part of space. The join starts with the whole sequence against itself and splits intervals again and again: two
intervals whose bounding boxes lie more than epsilon apart are skipped, two that lie within balls so close that every
pair links are counted at once, and the rest is compared directly. Spark splits down to blocks of the sequence and
deals out the surviving pairs of blocks; each task goes on from there.

Every link is found. Where the leading directions tell little, as with vectors spread evenly in all directions, few
intervals can be skipped and the work approaches that of comparing all blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.llm.components import components
from spendlake.llm.tasks import map_batches
from spendlake.llm.words import mix
from spendlake.session import stored

#: Principal directions in use, and the number of vectors they are fitted on; both only change the speed.
DIRECTIONS, SAMPLE = 16, 4096
#: Intervals that one interval of the next level holds.
FAN = 16
#: Slack for rounding in distances, and in products of single precision.
SLACK, SINGLE = 1e-9, 1e-3


def _unit(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of length 1, one a row; shorter ones are filled up with 0."""
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _place(batches: Iterator[pa.RecordBatch], axes: np.ndarray, epsilon: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = np.floor(_unit(batch.column("embedding"), len(axes)) @ axes / epsilon).astype(np.int32)
        listed = pa.FixedSizeListArray.from_arrays(pa.array(cells.ravel()), cells.shape[1]).cast(pa.list_(pa.int32()))
        yield batch.append_column("cell", listed)


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each vector its place in the sequence and a number of its own in random order."""
    place = TaskContext.get().partitionId() << 40
    for batch in batches:
        places = np.arange(place, place + batch.num_rows)
        place += batch.num_rows
        yield batch.append_column("place", pa.array(places)).append_column("node", pa.array(mix(places.view(np.uint64)).view(np.int64)))


def _pack(batches: Iterator[pa.RecordBatch], axes: np.ndarray, block: int) -> Iterator[pa.RecordBatch]:
    """Blocks of neighbouring vectors with their bounding boxes."""

    def packed(table: pa.Table) -> pa.RecordBatch:
        unit = _unit(table.column("embedding").combine_chunks(), len(axes))
        along = unit @ axes
        columns = {"vectors": unit, "copies": table.column("copies").to_numpy(), "nodes": table.column("node").to_numpy()}
        return pa.record_batch(
            {"first": [table.column("place")[0].as_py()], "low": [along.min(axis=0).tolist()], "high": [along.max(axis=0).tolist()]}
            | {name: [np.ascontiguousarray(c).tobytes()] for name, c in columns.items()}
        )

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        while len(held) >= block:
            yield packed(held[:block])
            held = held[block:]
    if held is not None and len(held):
        yield packed(held)


class _Join:
    """Links between two blocks, or within one: weighted link counts and groups of linked vectors."""

    def __init__(self, vectors: np.ndarray, copies: np.ndarray, axes: np.ndarray, cosine: float, leaf: int):
        self.vectors, self.copies, self.cosine, self.leaf = vectors, copies, cosine, leaf
        self.single, self.along = vectors.astype(np.float32), vectors @ axes
        self.epsilon = math.sqrt(2 - 2 * cosine)
        self.links = np.zeros(len(vectors), np.int64)
        self.root = np.arange(len(vectors))

    def connect(self, i: np.ndarray, j: np.ndarray) -> None:
        while True:
            a, b = self.root[i], self.root[j]
            apart = a != b
            if not apart.any():
                return
            i, j = i[apart], j[apart]
            np.minimum.at(self.root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]

    def join(self, a: slice, b: slice) -> None:
        """Count the links between two intervals that are equal or apart."""
        n, m = a.stop - a.start, b.stop - b.start
        if not n or not m:
            return
        if a != b:
            p, q = self.along[a], self.along[b]
            gap = np.maximum(0, np.maximum(p.min(axis=0) - q.max(axis=0), q.min(axis=0) - p.max(axis=0)))
            if gap @ gap > (self.epsilon + SLACK) ** 2:
                return
        x, y = self.vectors[a], self.vectors[b]
        at, to = x.mean(axis=0), y.mean(axis=0)
        reach = np.linalg.norm(x - at, axis=1).max() + np.linalg.norm(y - to, axis=1).max() + np.linalg.norm(at - to)
        if reach < self.epsilon - SLACK:
            self.links[a] += self.copies[b].sum()
            if a != b:
                self.links[b] += self.copies[a].sum()
            else:
                self.links[a] -= self.copies[a]
            every = np.r_[a, b]
            self.connect(every, np.full(len(every), a.start))
        elif max(n, m) > self.leaf:
            (a1, a2), (b1, b2) = ((slice(s.start, k := (s.start + s.stop) // 2), slice(k, s.stop)) for s in (a, b))
            for one, two in ((a1, b1), (a1, b2), (a2, b2)) + (((a2, b1),) if a != b else ()):
                self.join(one, two)
        elif (self.single[a] @ self.single[b].T).max() >= self.cosine - SINGLE:
            linked = x @ y.T >= self.cosine
            if a == b:
                np.fill_diagonal(linked, False)
            else:
                self.links[b] += self.copies[a] @ linked
            self.links[a] += linked @ self.copies[b]
            i, j = np.nonzero(linked)
            self.connect(i + a.start, j + b.start)


def _link(batches: Iterator[pa.RecordBatch], axes: np.ndarray, cosine: float, leaf: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            sides = ("a", "b") if batch.column("i")[row] != batch.column("j")[row] else ("a",)

            def both(name: str, kind: type, sides: tuple = sides, row: int = row, batch: pa.RecordBatch = batch) -> list[np.ndarray]:
                return [np.frombuffer(batch.column(f"{name}_{s}")[row].as_buffer(), kind) for s in sides]

            copies, nodes = both("copies", np.int64), np.concatenate(both("nodes", np.int64))
            vectors = np.concatenate(both("vectors", np.float64)).reshape(-1, len(axes))
            work = _Join(vectors, np.concatenate(copies), axes, cosine, leaf)
            cut = len(copies[0])
            work.join(slice(0, cut), slice(0, cut) if len(sides) == 1 else slice(cut, len(nodes)))
            linked = np.flatnonzero(work.links)
            yield pa.record_batch({"node": nodes[linked], "links": work.links[linked], "root": nodes[work.root[linked]]})


def _close_blocks(boxes: DataFrame, n: int, epsilon: float) -> DataFrame:
    """(i, j), i <= j: pairs of blocks whose boxes (block, low, high) are no further apart than epsilon."""
    levels = [boxes]
    while n > 1:
        def corner(name: str, pick) -> F.Column:
            return F.array(*[pick(F.col(name)[k]) for k in range(DIRECTIONS)]).alias(name)

        n = -(-n // FAN)
        grouped = levels[-1].groupBy(F.floor(F.col("block") / FAN).alias("block"))
        levels.append(grouped.agg(corner("low", F.min), corner("high", F.max)))
    pairs = levels[-1].select(F.col("block").alias("i"), F.col("block").alias("j"))

    def inner(name: str) -> F.Column:
        return F.explode(F.transform(F.sequence(F.lit(0), F.lit(FAN - 1)), lambda k: F.col(name) * FAN + k)).alias(name)

    gaps = [
        F.greatest(F.lit(0.0), F.col("low_i")[k] - F.col("high_j")[k], F.col("low_j")[k] - F.col("high_i")[k])
        for k in range(DIRECTIONS)
    ]
    for level in levels[-2::-1]:
        pairs = pairs.select(inner("i"), "j").select("i", inner("j")).where("i <= j")
        for side in ("i", "j"):
            pairs = pairs.join(level.select(F.col("block").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("low", "high")]), side)
        pairs = pairs.where(reduce(lambda s, g: s + g * g, gaps, F.lit(0.0)) <= (epsilon + SLACK) ** 2).select("i", "j")
    return pairs


def near_vectors(vectors: DataFrame, cosine: float = 0.95, block: int = 8192, leaf: int = 1024) -> DataFrame:
    """Every row's vec_id, n_links, component_id (least vec_id reachable by links) and ``kept`` (whether that is its own).

    Links join vectors of (vec_id, embedding) whose cosine, in double precision, is at least ``cosine`` (between 0 and 1).
    Null, empty and zero vectors and those with null or non-finite components link with nothing. Shorter vectors are
    filled up with 0. Equal vectors are compared once and count as often as they occur, so repeated rows link too; a
    component without any id has a null id and keeps all its rows. Tasks compare blocks of ``block`` vectors and split them
    down to intervals of ``leaf``.
    """
    vectors = vectors.select("vec_id", "embedding")
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid = vectors.where(whole & F.exists("embedding", lambda x: x != 0))
    groups = valid.groupBy("embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
    n, width = groups.agg(F.count("*"), F.max(F.size("embedding"))).first()
    epsilon = math.sqrt(2 - 2 * cosine)
    if n:
        sample = groups.where(F.pmod(F.xxhash64("embedding"), F.lit(n // SAMPLE + 1)) == 0).select("embedding").toArrow()
        unit = _unit(sample.column(0).combine_chunks(), width) if len(sample) else np.eye(width)
        axes = np.linalg.eigh(np.cov(unit.T).reshape(width, width) if len(unit) > 1 else np.eye(width))[1][:, ::-1][:, :DIRECTIONS]
        axes = np.ascontiguousarray(np.pad(axes, ((0, 0), (0, DIRECTIONS - axes.shape[1]))))
    else:
        width, axes = 1, np.zeros((1, DIRECTIONS))

    kinds = dict(groups.dtypes)
    schema = f"embedding {kinds['embedding']}, copies long, least {kinds['least']}, cell array<int>"
    ordered = map_batches(groups, partial(_place, axes=axes, epsilon=epsilon), schema)
    ordered = ordered.repartitionByRange("cell", F.xxhash64("embedding")).sortWithinPartitions("cell")
    nodes = stored(map_batches(ordered, _number, f"{schema}, place long, node long").drop("cell"), "vectors")
    blocks = stored(
        map_batches(
            nodes, partial(_pack, axes=axes, block=block),
            "first long, low array<double>, high array<double>, vectors binary, copies binary, nodes binary",
        ),
        "vector-blocks",
    )
    # One short row for each block goes through this window.
    boxes = stored(blocks.select("first", "low", "high", (F.row_number().over(Window.orderBy("first")) - 1).cast("long").alias("block")), "boxes")
    pairs = _close_blocks(boxes.drop("first"), boxes.count(), epsilon)
    body = blocks.drop("low", "high").join(boxes.select("first", "block"), "first").drop("first")
    for side, end in (("i", "a"), ("j", "b")):
        pairs = pairs.join(body.select(F.col("block").alias(side), *[F.col(c).alias(f"{c}_{end}") for c in ("vectors", "copies", "nodes")]), side)
    found = stored(map_batches(pairs, partial(_link, axes=axes, cosine=cosine, leaf=leaf), "node long, links long, root long"), "vector-links")

    roots = components(found.select(F.col("root").alias("a"), F.col("node").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = nodes.join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    ids = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    joined = joined.join(ids, "root").select(
        "embedding", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.lit(True).alias("linked")
    )
    least = F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("vec_id"))
    return vectors.join(joined, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        least.alias("component_id"),
        F.coalesce(F.col("vec_id") == least, least.isNull()).alias("kept"),
    )


def vector_components(spark, folder: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.95 or more."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
