"""Toxic passages as maximum-scoring segments of token log-odds.

Words get their log-odds between toxic and other texts under a Dirichlet prior
that follows the words' overall frequencies; words without clear evidence for
toxicity count slightly against it. One linear scan finds all maximal segments
of each text. Segment scores of harmless texts follow an extreme-value law, which
turns a text's best segments into the chance of meeting them by accident, and
that chance is calibrated to a probability.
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
from spendlake.llm.tasks import map_batches, settle, texts

#: The prior: tokens spread by the words' frequencies, and a part that all words get.
PRIOR_TOKENS, PRIOR_EACH = 500.0, 0.5
#: A word counts as toxic if its log-odds less this many standard deviations exceed the least log-odds.
DEVIATIONS, LEAST_ODDS = 2.0, 1.0
#: Score of all other words.
OTHER = -0.2
#: Passages that chance makes less often than this per text are reported.
SIGNIFICANT = 0.05
#: A word ends at any ASCII character that is no letter or digit.
_ENDS = np.ones(256, bool)
_ENDS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def _tokens(part: pa.RecordBatch) -> tuple[np.ndarray, words.Spans]:
    data, offsets = words.text_bytes(part.column("text"))
    data = words.LOWER[data]
    spans = words.split(data, offsets, _ENDS)
    return words.hash_spans(data, spans), spans


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.slices(batch):
            hashes, spans = _tokens(part)
            toxic = part.column("label").to_numpy()[spans.owner]
            for label in (0, 1):
                # A word counts once per text, or one ranting text would decide for all its words.
                own = np.unique(np.stack([hashes[toxic == label], spans.owner[toxic == label].astype(np.uint64)]), axis=1)
                word, n = np.unique(own[0], return_counts=True)
                yield pa.record_batch({"word": word.view(np.int64), "label": np.full(len(n), label, np.int32), "n": n})


def segments(position: np.ndarray, score: np.ndarray, other: float = OTHER) -> list[tuple[float, int, int]]:
    """All maximal scoring segments (score, first word, last word), given only the words of positive score."""
    # Totals before and after, first, last, and the place of the nearest earlier segment that begins lower.
    found: list[tuple[float, float, int, int, int]] = []
    total, at = 0.0, 0
    for p, s in zip(position.tolist(), score.tolist(), strict=True):
        total += other * (p - at)
        before, first = total, p
        total += s
        at = p + 1
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][0] >= before:
                k = found[k][4]
            if k < 0 or found[k][1] >= total:
                found.append((before, total, first, p, k))
                break
            before, first = found[k][0], found[k][2]
            del found[k:]
    return [(b - a, first, last) for a, b, first, last, _ in found]


def log_odds(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Words' log-odds between the two classes, and their standard deviations, from counts and the classes' totals."""
    prior = PRIOR_EACH + PRIOR_TOKENS * (toxic + other) / max(1, n_toxic + n_other)
    all_prior = PRIOR_EACH * n_words + PRIOR_TOKENS
    y1, y0 = toxic + prior, other + prior
    odds = np.log(y1 / (n_toxic + all_prior - y1)) - np.log(y0 / (n_other + all_prior - y0))
    return odds, np.sqrt(1 / y1 + 1 / y0)


@dataclass
class ToxicModel:
    """Sorted word hashes and scores; the extreme-value law's rate and decay; the calibration."""

    words: np.ndarray
    scores: np.ndarray
    rate: float = 1e-6
    decay: float = 1.0
    weights: np.ndarray = None

    def passages(self, part: pa.RecordBatch) -> tuple[np.ndarray, dict[int, list[tuple[float, int, int]]]]:
        """Words of each text, and the segments of texts that have any."""
        hashes, spans = _tokens(part)
        if not len(self.words) or not len(hashes):
            return spans.counts, {}
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        hit = np.flatnonzero(self.words[at] == hashes)
        owner = np.searchsorted(spans.first, hit, "right") - 1
        edges = np.flatnonzero(np.diff(owner, prepend=-1, append=-1))
        return spans.counts, {
            int(owner[a]): segments(hit[a:b] - spans.first[owner[a]], self.scores[at[hit[a:b]]])
            for a, b in zip(edges[:-1], edges[1:], strict=True)
        }

    def chance(self, score: np.ndarray | float, n: np.ndarray | int) -> np.ndarray | float:
        """Expected number of segments at least this good in a harmless text of n words."""
        return self.rate * np.maximum(n, 1) * np.exp(-self.decay * score)

    def features(self, n: np.ndarray, found: dict[int, list[tuple[float, int, int]]]) -> np.ndarray:
        """Per text: the best segment's and all significant segments' surprise, length, and one."""
        x = np.zeros((len(n), 4))
        x[:, 2], x[:, 3] = np.log1p(n) / 10, 1
        for i, parts in found.items():
            surprise = -np.log10(self.chance(np.array([s for s, _, _ in parts]), n[i]))
            best = -np.log10(-np.expm1(-(10.0 ** -surprise.max())) + 1e-30)
            x[i, 0], x[i, 1] = min(best, 12) + 1, np.log1p(np.minimum(surprise[surprise > 0], 12).sum())
        return x


def fit(texts_: DataFrame) -> ToxicModel:
    """From (text, label, weight), a sample of bounded size."""
    counts = map_batches(texts_.select("text", "label"), _count, "word long, label int, n long")
    by_word = settle(counts.groupBy("word").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("other"),
    ))
    totals = by_word.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum("other"), F.lit(0)), F.count("*")).first()
    table = by_word.where("toxic > 0").toPandas()
    odds, deviation = log_odds(table.toxic, table.other, *totals)
    clear = odds - DEVIATIONS * deviation > LEAST_ODDS
    hashes, scores = table.word[clear].to_numpy().view(np.uint64), odds[clear].to_numpy()
    order = np.argsort(hashes)
    model = ToxicModel(hashes[order], scores[order])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                n, found = model.passages(part)
                best = [[s for s, _, _ in found.get(i, [])] for i in range(len(n))]
                yield pa.record_batch(
                    {"label": part.column("label"), "weight": part.column("weight"), "n": n, "scores": pa.array(best, pa.list_(pa.float64()))}
                )

    seen = map_batches(texts_, scan, "label int, weight double, n long, scores array<double>").toPandas()
    if seen.label.nunique() < 2:
        model.weights = np.array([0, 0, 0, 10.0 if len(seen) and seen.label.iloc[0] else -10.0])
        return model
    harmless = np.concatenate([[], *seen.scores[seen.label == 0]])
    if len(harmless) > 1:
        least = harmless.min()
        model.decay = 1 / max(harmless.mean() - least, 0.1)
        model.rate = len(harmless) * np.exp(model.decay * least) / max(1, seen.n[seen.label == 0].sum())
    found = {i: [(s, 0, 0) for s in scores] for i, scores in enumerate(seen.scores) if len(scores)}
    x = model.features(seen.n.to_numpy(), found)
    model.weights = logistic(x, seen.label.to_numpy(), seen.weight.to_numpy())
    return model


def detect(docs: DataFrame, model: ToxicModel) -> DataFrame:
    """Every row's doc_id, ``score`` and its significant ``passages`` (first word, last word, score).

    Null and empty texts get the score of a text without any toxic word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct({"first": pa.int64(), "last": pa.int64(), "score": pa.float64()}))
        for batch in batches:
            for part in words.slices(batch):
                n, found = shared.value.passages(part)
                score = sigmoid(shared.value.features(n, found) @ shared.value.weights)
                out = [
                    [
                        {"first": a, "last": b, "score": s}
                        for s, a, b in found.get(i, [])
                        if shared.value.chance(s, n[i]) < SIGNIFICANT
                    ]
                    for i in range(len(n))
                ]
                yield pa.record_batch({"doc_id": part.column("doc_id"), "score": score, "passages": pa.array(out, kind)})

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, score double, passages array<struct<first:long,last:long,score:double>>"
    return map_batches(texts(docs, "doc_id"), run, schema)


def toxic_documents(spark, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents outside the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(sample(docs, spark.read.parquet(f"{folder}/labels.parquet"), "toxic", 5, 0))
    return detect(docs, model).select(
        "doc_id",
        (fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").cast("long").alias("n_passages"),
    )
