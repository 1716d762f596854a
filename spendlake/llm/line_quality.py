"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. Its features describe its own characters and words
and those of the lines beside it; a transition weight ties neighbouring labels.
Forward-backward gives each line's probability of being good; their mean,
weighted by line length, is calibrated to the document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm import words
from spendlake.llm.labelled import fold, logistic, sample, sigmoid
from spendlake.llm.perplexity import LINE_BREAK
from spendlake.llm.tasks import map_batches, texts

#: Lines of one training chain; longer texts give several chains.
CHAIN = 32
STEPS, RATE, RIDGE = 150, 0.1, 1e-3
_CLASSES = np.zeros((9, 256), bool)
for _row, _bytes in enumerate(
    (range(0x41, 0x5B), range(0x61, 0x7B), range(0x30, 0x3A), b" \t", b"#*$%&<>@^~=_+\\/", b"!?", b"|", b".,;:", range(0xC0, 0x100))
):
    _CLASSES[_row, list(_bytes)] = True


def line_features(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, words.Spans]:
    """Features of every non-empty line, with those of its neighbours; the lines' lengths; the lines."""
    data, offsets = words.text_bytes(part.column("text"))
    lines = words.split(data, offsets, LINE_BREAK)
    length = (lines.ends - lines.starts).astype(float)
    if not len(length):
        return np.zeros((0, 1)), length, lines
    own = []
    for inside in _CLASSES:
        sums = np.append(0, np.cumsum(inside[data], dtype=np.int32))
        own.append((sums[lines.ends] - sums[lines.starts]) / length)
    spans = words.split(data, offsets)
    n = np.searchsorted(spans.starts, lines.ends) - np.searchsorted(spans.starts, lines.starts)
    ids = words.mix(words.hash_spans(data, lines) + words.mix(lines.owner.astype(np.uint64)))
    repeated = np.ones(len(ids), bool)
    repeated[np.unique(ids, return_index=True)[1]] = False
    closed = np.isin(data[lines.ends - 1], list(b'.!?:;"'))
    own += [np.log1p(length) / 5, np.log1p(n) / 5, np.minimum(length / np.maximum(n, 1), 30) / 10, repeated, closed]
    own = np.stack(own, 1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    inner = lines.owner[1:] == lines.owner[:-1]
    before[1:][inner], after[:-1][inner] = own[:-1][inner], own[1:][inner]
    edge = np.ones((len(own), 3))
    edge[1:, 0], edge[:-1, 1] = ~inner, ~inner
    return np.hstack([own, before, after, edge]), length, lines


def messages(odds: np.ndarray, first: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """What the lines before and those behind say about each line, as log-odds, for all chains side by side.

    ``odds`` are the lines' log-odds on their own, ``stay`` the log weight of equal neighbouring labels.
    """
    sizes = np.diff(first)
    longest = np.argsort(-sizes, kind="stable")
    first, sizes = first[:-1][longest], sizes[longest]

    def passed(message: np.ndarray) -> np.ndarray:
        """Log-odds that a neighbour with these log-odds suggests."""
        return np.logaddexp(message + stay, 0) - np.logaddexp(message, stay)

    forward, backward = np.zeros(len(odds)), np.zeros(len(odds))
    steps = sizes.max(initial=0)
    active = np.searchsorted(-sizes, -np.arange(steps), "left")
    for k in range(1, steps):
        at = first[: active[k]] + k
        forward[at] = passed(forward[at - 1] + odds[at - 1])
        end = first[: active[k]] + sizes[: active[k]] - 1 - k
        backward[end] = passed(backward[end + 1] + odds[end + 1])
    return forward, backward


def good_lines(odds: np.ndarray, first: np.ndarray, stay: float) -> np.ndarray:
    """Log-odds of each line being good, given its whole chain."""
    forward, backward = messages(odds, first, stay)
    return forward + odds + backward


def agreement(odds: np.ndarray, first: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """Lines that another one of their chain follows, and the probability that both have the same label."""
    forward, backward = messages(odds, first, stay)
    inner = np.ones(len(odds), bool)
    inner[first[1:] - 1] = False
    inner = np.flatnonzero(inner)
    a, b = forward[inner] + odds[inner], odds[inner + 1] + backward[inner + 1]
    same, different = np.logaddexp(a + b, 0) + stay, np.logaddexp(a, b)
    return inner, sigmoid(same - different)


@dataclass
class LineModel:
    """Means and scales of the features, their weights, the transition weight, and the calibration."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    stay: float
    ends: np.ndarray

    def judge(self, part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: length-weighted mean probability and log-odds of its lines, emptiness, and one; the lines' probabilities
        and each text's first line.
        """
        x, length, lines = line_features(part)
        out = np.zeros((part.num_rows, 4))
        out[:, 3] = 1
        total = words.sum_by(length, lines.first)
        out[:, 2] = total == 0
        good = np.zeros(len(length))
        if len(x):
            odds = good_lines(((x - self.mean) / self.scale) @ self.weights, lines.first, self.stay)
            good = sigmoid(odds)
            for k, value in enumerate((good, np.clip(odds, -10, 10) / 5)):
                out[:, k] = words.sum_by(value * length, lines.first) / np.maximum(total, 1)
        return out, good, lines.first


def _train(x: np.ndarray, first: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Maximise the chains' conditional likelihood, all lines of a text having its label."""
    w, stay = np.zeros(x.shape[1]), 0.5
    moment, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, STEPS + 1):
        odds = x @ w
        p = sigmoid(good_lines(odds, first, stay))
        inner, agree = agreement(odds, first, stay)
        slope = np.append(x.T @ (weight * (y - p)) - RIDGE * w, (weight[inner] * (1 - agree)).sum() - 0.05 * stay)
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        change = RATE * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, stay = w + change[:-1], float(np.clip(stay + change[-1], 0, 3))
    return w, stay


def fit(texts_: DataFrame) -> LineModel:
    """From (text, label, weight), a sample of bounded size; workers reduce it to features."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                x, _, lines = line_features(part)
                keep = np.diff(lines.first) > 0
                rows = [x[a:b].astype(np.float32).tobytes() for a, b in zip(lines.first[:-1], lines.first[1:], strict=True) if b > a]
                mask = pa.array(keep)
                yield pa.record_batch(
                    {"x": pa.array(rows, pa.binary()), "label": part.column("label").filter(mask), "weight": part.column("weight").filter(mask)}
                )

    table = map_batches(texts_, features, "x binary, label int, weight double").toArrow()
    width = 3 * (len(_CLASSES) + 5) + 3
    labels, weights = table["label"].to_numpy(), table["weight"].to_numpy()
    if len(set(labels.tolist())) < 2:
        sure = 10.0 if len(labels) and labels[0] else -10.0
        return LineModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0, np.array([0, 0, 0, sure]))
    rows = [np.frombuffer(r.as_py(), np.float32).reshape(-1, width).astype(float) for r in table["x"]]
    x = np.concatenate(rows)
    sizes = np.array([len(r) for r in rows])
    first = np.unique(np.concatenate([np.arange(a, a + n, CHAIN) for a, n in zip(np.cumsum(sizes) - sizes, sizes, strict=True)] + [[len(x)]]))
    mean, scale = x.mean(0), x.std(0) + 1e-3
    share = np.repeat(1 / sizes / len(sizes), sizes)
    w, stay = _train((x - mean) / scale, first.astype(int), np.repeat(labels, sizes), share)
    model = LineModel(mean, scale, w, stay, np.zeros(4))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                a, b, c, d = model.judge(part)[0].T
                yield pa.record_batch({"a": a, "b": b, "c": c, "d": d, "label": part.column("label"), "weight": part.column("weight")})

    seen = map_batches(texts_, judge, "a double, b double, c double, d double, label int, weight double").toPandas()
    model.ends = logistic(seen[["a", "b", "c", "d"]].to_numpy(), seen.label.to_numpy(), seen.weight.to_numpy())
    return model


def rate(docs: DataFrame, model: LineModel) -> DataFrame:
    """Every row's doc_id, quality ``score`` and ``lines``, the probability of each non-empty line to be good.

    Null and empty texts have no lines and a score of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                x, good, first = shared.value.judge(part)
                lines = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(good.astype(np.float32)))
                yield pa.record_batch({"doc_id": part.column("doc_id"), "score": sigmoid(x @ shared.value.ends), "lines": lines})

    return map_batches(texts(docs, "doc_id"), run, f"doc_id {dict(docs.dtypes)['doc_id']}, score double, lines array<float>")


def document_quality(spark, folder: str) -> DataFrame:
    """Quality of every document, learned from labelled documents outside the held-out third."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(sample(docs, spark.read.parquet(f"{folder}/labels.parquet"), "quality", 3, 1))
    return rate(docs, model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
