"""Quality rules: a few fixed text rules, then perplexity bands per language.

The model is an interpolated modified Kneser-Ney model over byte trigrams. Byte
trigrams need no tokenizer, suit every language, and there can be at most 2**24
of them, which bounds the broadcast model whatever the corpus. Spark counts them
over all distinct texts; the model keeps them as sorted key arrays that are searched.
Texts of a language whose mean log perplexity lies outside that language's band
are rejected: far above it they are noise, far below it they repeat themselves. Copies of a text
count once in the model and the bands, so that a text copied often does not decide
what is usual; every copy gets the verdict of its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm import words
from spendlake.llm.tasks import map_batches, row_key, settle, texts

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
LINE_BREAK = np.zeros(256, bool)
LINE_BREAK[0x0A] = True

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Band width above and below the language's median, in robust standard deviations.
UPPER_WIDTH, LOWER_WIDTH = 6.0, 8.0
#: Least half width in nats per byte, so that a very even corpus rejects nothing by chance.
LEAST_WIDTH = 0.25


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct trigram's key; each position's index into them; the positions' first per document."""
    present = np.flatnonzero(np.bincount(data, minlength=256))
    code = np.zeros(256, np.int64)
    code[present] = np.arange(len(present))
    n, c = len(present), code[data]
    lengths = np.maximum(np.diff(offsets) - 2, 0)
    first = np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(first[-1]) + np.repeat(offsets[:-1] - first[:-1], lengths)
    packed = (c[at] * n + c[at + 1]) * n + c[at + 2]
    counts = np.bincount(packed, minlength=1)
    used = np.flatnonzero(counts)
    index = np.zeros(len(counts), np.int32)
    index[used] = np.arange(len(used))
    keys = present[used // (n * n)] << 16 | present[used // n % n] << 8 | present[used % n]
    return keys, counts[used], index[packed], first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        for part in words.slices(batch):
            data, offsets = words.text_bytes(part.column("text"))
            if len(data) < 3:
                continue
            more, n, _, _ = _trigrams(data, offsets)
            keys, where = np.unique(np.concatenate([keys, more]), return_inverse=True)
            total = np.zeros(len(keys), np.int64)
            np.add.at(total, where, np.concatenate([counts, n]))
            counts = total
    yield pa.record_batch({"key": keys.astype(np.int32), "n": counts})


def count_trigrams(docs: DataFrame) -> DataFrame:
    """(key, n): how often each byte trigram occurs in all texts. Null and short texts have none."""
    return map_batches(texts(docs), _count, "key int, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _discounted(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts less the modified Kneser-Ney discounts, and the discounts."""
    n1, n2, n3, n4 = (max(1, int(np.sum(counts == k))) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    steps = np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [0.05, 0.95, 1.9, 2.9])
    cut = steps[np.minimum(counts, 3)]
    return counts - cut, cut


@dataclass
class TrigramModel:
    """Sorted keys of each order with their probabilities, and of each context its weight for the shorter one."""

    keys3: np.ndarray
    p3: np.ndarray
    keys2: np.ndarray
    p2: np.ndarray
    rest2: np.ndarray
    p1: np.ndarray
    rest1: np.ndarray

    @classmethod
    def fit(cls, keys: np.ndarray, counts: np.ndarray) -> TrigramModel:
        """From distinct trigram keys and their counts."""
        order = np.argsort(keys)
        keys, counts = keys[order].astype(np.int64), counts[order].astype(np.int64)
        # Shorter orders count in how many contexts a continuation occurs.
        keys2, n2 = np.unique(keys & 0xFFFF, return_counts=True)
        last, n1 = np.unique(keys2 & 0xFF, return_counts=True)
        p1 = np.full(256, 0.5 / 256)
        p1[last] += 0.5 * n1 / max(1, n1.sum())
        p1 /= p1.sum()

        left, cut = _discounted(n2)
        total, lost = (np.bincount(keys2 >> 8, x, 256) for x in (n2, cut))
        rest1 = np.where(total > 0, lost / np.maximum(total, 1), 1.0)
        p2 = left / total[keys2 >> 8] + rest1[keys2 >> 8] * p1[keys2 & 0xFF]

        left, cut = _discounted(counts)
        contexts, at = np.unique(keys >> 8, return_inverse=True)
        total, lost = (np.bincount(at, x, len(contexts)) for x in (counts, cut))
        model = cls(keys, np.zeros(len(keys)), keys2, p2, np.ones(len(keys2)), p1, rest1)
        model.p3 = left / total[at] + (lost / total)[at] * model.shorter(keys & 0xFFFF)
        known = np.isin(keys2, contexts)
        model.rest2[known] = (lost / total)[np.isin(contexts, keys2)]
        return model

    def shorter(self, keys: np.ndarray) -> np.ndarray:
        """P(c | b) of bigram keys."""
        unseen = self.rest1[keys >> 8] * self.p1[keys & 0xFF]
        return _find(self.keys2, self.p2, keys, unseen)

    def log_prob(self, keys: np.ndarray) -> np.ndarray:
        """Natural log P(c | a, b) of trigram keys."""
        unseen = _find(self.keys2, self.rest2, keys >> 8, 1.0) * self.shorter(keys & 0xFFFF)
        return np.log(_find(self.keys3, self.p3, keys, unseen))


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
    if not len(keys):
        return np.broadcast_to(np.asarray(otherwise, float), wanted.shape)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], otherwise)


def train(docs: DataFrame) -> TrigramModel:
    """The model of all distinct texts; what reaches the driver is bounded by the number of byte trigrams."""
    table = count_trigrams(docs.select("text").distinct()).toArrow()
    return TrigramModel.fit(table["key"].to_numpy(), table["n"].to_numpy())


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """How often each element's hash occurs in its own document."""
    _, where, counts = np.unique(
        words.mix(hashes + words.mix(owner.astype(np.uint64))), return_inverse=True, return_counts=True
    )
    return counts[where]


def rule_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Per document the counts that the fixed rules use."""
    spans = words.split(data, offsets)
    n = len(offsets) - 1
    in_word = ~words.WHITE_SPACE[data] & ((data & 0xC0) != 0x80)

    lines = words.split(data, offsets, LINE_BREAK)
    filled = np.searchsorted(spans.starts, lines.ends) > np.searchsorted(spans.starts, lines.starts)
    owner = lines.owner[filled]
    ids = words.mix(words.hash_spans(data, lines)[filled] + words.mix(owner.astype(np.uint64)))
    _, seen = np.unique(ids, return_index=True)
    dup_lines = np.bincount(owner, minlength=n) - np.bincount(owner[seen], minlength=n)

    triples, at = words.windows(words.hash_spans(data, spans), spans.first, 3)
    edges = np.zeros(len(spans.starts) + 1, np.int64)
    if len(at):
        again = at[_repeats(triples, spans.owner[at]) > 1]
        edges[again] += 1
        edges[again + 3] -= 1
    return {
        "n_words": spans.counts,
        "word_chars": words.sum_by(in_word, offsets),
        "n_symbols": words.sum_by(SYMBOLS[data], offsets),
        "n_dup_lines": dup_lines,
        "n_repeat_words": words.sum_by(np.cumsum(edges[:-1]) > 0, spans.first),
    }


def score(docs: DataFrame, model: TrigramModel) -> DataFrame:
    """Per row: doc_id, lang, the rule counts and ``log_perplexity`` (nats per byte; null under three bytes).

    ``row_key`` tells rows apart, ``text_key`` texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                data, offsets = words.text_bytes(part.column("text"))
                mean = np.full(part.num_rows, np.nan)
                if len(data) >= 3:
                    keys, _, where, first = _trigrams(data, offsets)
                    n = np.diff(first)
                    total = words.sum_by(-shared.value.log_prob(keys)[where], first)
                    np.divide(total, n, out=mean, where=n > 0)
                yield pa.record_batch(
                    {c: part.column(c) for c in ("doc_id", "row_key", "text_key", "lang")}
                    | rule_counts(data, offsets)
                    | {"log_perplexity": pa.array(mean, from_pandas=True)}
                )

    columns = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    lang, text_key = F.col("lang").cast("string").alias("lang"), F.xxhash64("text").alias("text_key")
    rows = docs.select("doc_id", "text", lang, row_key().alias("row_key"), text_key)
    return map_batches(
        texts(rows, "doc_id", "row_key", "text_key", "lang"),
        run,
        f"doc_id {dict(docs.dtypes)['doc_id']}, row_key long, text_key long, lang string, {columns}, log_perplexity double",
    )


def _median(column: str | F.Column) -> F.Column:
    return F.percentile_approx(column, 0.5, 10000)


def judge(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, lang) with its counts, perplexity, language band and verdict.

    ``base_failed``: fewer than 50 words, or over half of them in repeated
    three-word runs; null and empty texts fail so. ``kept``: passed that and lies
    in its language's band. Rows with a null language form a language of their
    own. Repeated rows each get a verdict.
    """
    scored = settle(score(docs, train(docs)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    scored = scored.withColumn("base_failed", failed)
    passed = (
        scored.where(~failed & F.col("log_perplexity").isNotNull())
        .groupBy("lang", "text_key")
        .agg(F.min("log_perplexity").alias("log_perplexity"))
    )
    middle = passed.groupBy(F.col("lang").alias("band_lang")).agg(_median("log_perplexity").alias("median"))
    distance = F.abs(F.col("log_perplexity") - F.col("median"))
    bands = (
        passed.join(middle, F.col("lang").eqNullSafe(F.col("band_lang")))
        .groupBy("band_lang", "median")
        .agg((1.4826 * _median(distance)).alias("spread"))
        .select(
            "band_lang",
            (F.col("median") - F.greatest(LOWER_WIDTH * F.col("spread"), F.lit(LEAST_WIDTH))).alias("least"),
            (F.col("median") + F.greatest(UPPER_WIDTH * F.col("spread"), F.lit(LEAST_WIDTH))).alias("most"),
        )
    )
    in_band = F.col("log_perplexity").between(F.col("least"), F.col("most"))
    return (
        scored.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
        .withColumn("kept", F.coalesce(~F.col("base_failed") & in_band, F.lit(False)))
        .drop("band_lang", "text_key")
    )


def perplexity_rules(spark, folder: str) -> DataFrame:
    """Rule counts, perplexity and verdict of every document."""
    judged = judge(spark.read.parquet(f"{folder}/documents.parquet"))
    return judged.drop("row_key")
