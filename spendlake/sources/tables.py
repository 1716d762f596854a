"""Read the landed input tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STATEMENT_ROWS = "statement_rows"
STATEMENT_FILES = "statement_files"
LOADED_FILES = "loaded_files"
DASHBOARD_REQUESTS = "dashboard_requests"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def statement_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Statement lines already split into text fields, one row per line."""
    return read_table(spark, folder, STATEMENT_ROWS)


def statement_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw statement files as a binary-file listing (path, modification_time, size_bytes, content)."""
    return read_table(spark, folder, STATEMENT_FILES)


def loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of files earlier loads wrote (batch_id, arquivo_origem, loaded_at)."""
    return read_table(spark, folder, LOADED_FILES)


def dashboard_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Logged dashboard filter selections."""
    return read_table(spark, folder, DASHBOARD_REQUESTS)
