"""Bounded samples of labelled texts, and calibration of scores to them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm.tasks import settle

#: Texts of each class that a classifier is fitted on.
PER_CLASS = 3000


def fold(folds: int) -> F.Column:
    """The document's fold, from the CRC-32 of its id as text; a null id counts as empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, per_class: int = PER_CLASS) -> DataFrame:
    """(text, label, weight): at most ``per_class`` distinct texts of each class outside the held-out fold.

    The hash of the id picks them. ``weight`` makes up for the classes' true sizes.
    """
    known = labels.where(F.col(label).isNotNull() & (fold(folds) != held_out))
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    sizes = {r.label: r.n for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    picked = None
    for value in (0, 1):
        some = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        some = some.withColumn("weight", F.lit(sizes.get(value, 0) / min(per_class, max(1, sizes.get(value, 0)))))
        picked = some if picked is None else picked.unionByName(some)
    # At most two rows for each of per_class, whatever the input: small enough for every executor.
    own = docs.where(F.col("text").isNotNull()).select("doc_id", F.col("text").cast("binary").alias("text"))
    return settle(own.join(F.broadcast(picked), "doc_id").drop("doc_id").dropDuplicates(["text"]))


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; ``x`` has a column of ones last."""
    w = np.zeros(x.shape[1])
    weight = weight / max(weight.sum(), 1e-9)
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    for _ in range(30):
        p = sigmoid(x @ w)
        step = np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + penalty, x.T @ (weight * (y - p)) - penalty @ w)
        w += np.clip(step, -5, 5)
    return w


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
