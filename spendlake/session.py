"""Session-level helpers: the shared scratch space.

Jobs never use a machine-local temporary folder. What a job writes for itself
(staging tables, checkpoints, warehouses of one run) goes under the folder that
the cluster names in ``spark.checkpoint.dir``. Where that is unset, it goes
beside Spark's own tables, under ``spark.sql.warehouse.dir``, which every
executor can reach as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide scratch folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch")
    return sc.getCheckpointDir().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared scratch space for one run of a job."""
    return f"{shared_dir(spark)}/spendlake/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared scratch space and read back, for steps that use it several times.

    Unlike a cached table it survives the loss of executors, and each use reads only its columns.
    """
    folder = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
