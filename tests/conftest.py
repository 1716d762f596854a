"""Shared fixtures: a local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("spendlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spendlake-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return folder


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


ROW_SCHEMA = (
    "arquivo_origem string, linha int, data_compra string, nome_titular string, final_cartao string, "
    "categoria string, descricao string, parcela string, valor_usd string, cotacao string, valor_brl string"
)


def landed_rows(spark, rows):
    """A statement_rows-shaped DataFrame from tuples."""
    return spark.createDataFrame(rows, ROW_SCHEMA)
