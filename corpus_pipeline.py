"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns them in the
same columns; the last returns the pieces of the training sequences. ``run`` writes
every stage's result as Parquet to the cluster's shared folder, so that a lost
executor costs at most the work of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm import leaks, near_copies, packing, perplexity, repeats
from spendlake.llm.tasks import row_key
from spendlake.session import new_run_dir


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row's key, and the row in one column, so that none of its columns can clash with others."""
    return docs.select(row_key().alias("row_key"), F.struct(*docs.columns).alias("own"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows whose key is not among the rejected ones."""
    return _keyed(docs).join(rejected.select("row_key").distinct(), "row_key", "left_anti").select("own.*")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the text rules and lie in their language's perplexity band."""
    return _without(docs, perplexity.judge(docs).where(~F.col("kept")))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the least id."""
    found = near_copies.near_copies(docs)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    chosen = found.where("root is not null").groupBy("root").agg(first.alias("first")).select("first.row_key")
    chosen = chosen.unionByName(found.where("root is null").select("row_key").distinct())
    return _keyed(docs).join(chosen, "row_key").dropDuplicates(["row_key"]).select("own.*")


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur earlier; those of which nothing is left go."""
    rest = [c for c in docs.columns if c != "text"]
    cut = repeats.remove_repeats(docs.select("doc_id", "text", F.struct(*rest).alias("own")))
    left = cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    columns = {c: F.col("own")[c] for c in rest} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return left.select(*[columns[c].alias(c) for c in docs.columns])


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, leaks.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents' tokens and their places in training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
