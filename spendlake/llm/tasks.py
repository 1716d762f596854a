"""Running vectorised text functions as Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.session import shared_dir

#: Bytes of one Arrow batch; with long texts a batch of the default row count would not fit a worker.
BATCH_BYTES = 4 << 20


def small_batches(spark: SparkSession) -> None:
    """Bound Arrow batches by bytes."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def map_batches(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``mapInArrow`` over batches of bounded bytes."""
    small_batches(df.sparkSession)
    return df.mapInArrow(function, schema)


def texts(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns and the text as bytes, so that workers need not decode it."""
    return docs.select(*columns, F.col("text").cast("binary").alias("text"))


def row_key() -> F.Column:
    """Tells rows apart where ids repeat or are null; equal rows share it."""
    return F.xxhash64("doc_id", "text")


def settle(df: DataFrame) -> DataFrame:
    """Compute once and keep in the cluster's shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
