"""Loads, checks, exports and streams on tables without lines or without new files."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import ROW_SCHEMA
from test_warehouse import HEADER

from spendlake import jobs

FILE_SCHEMA = "path string, modification_time timestamp_ntz, size_bytes bigint, content binary"
MANIFEST = "batch_id bigint, arquivo_origem string, loaded_at timestamp_ntz"
LINE = "05/01/2025;ANA;1234;Casa;LOJA A;Única;0;0;10,00\n"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """No landed lines, and two made-up files: one already loaded, one whose header names a column twice."""
    path = str(tmp_path_factory.mktemp("empty"))
    twice = HEADER.replace("Categoria", "Descrição") + LINE
    day = dt.datetime(2025, 1, 2)
    files = [
        ("/landing/Fatura_2025-01-01_1.csv", day, 1, bytearray((HEADER + LINE).encode())),
        ("/landing/Fatura_2025-01-01_2.csv", day, 1, bytearray(twice.encode())),
    ]
    spark.createDataFrame([], ROW_SCHEMA).write.parquet(f"{path}/statement_rows.parquet")
    spark.createDataFrame(files, FILE_SCHEMA).write.parquet(f"{path}/statement_files.parquet")
    spark.createDataFrame([(1, "Fatura_2025-01-01_1.csv", day)], MANIFEST).write.parquet(f"{path}/loaded_files.parquet")
    return path


@pytest.mark.parametrize("name", ["missing_date_key", "missing_holder_key", "missing_category_key", "missing_merchant_key"])
def test_key_checks_count_nothing(spark, folder, name):
    assert [r[0] for r in getattr(jobs, f"check_{name}")(spark, folder).collect()] == [0]


def test_loads_of_nothing(spark, folder):
    assert {r.linhas for r in jobs.load_warehouse(spark, folder).collect()} == {0}
    assert jobs.landed_rows_load(spark, folder).count() == 0
    assert jobs.incremental_dimension_merge(spark, folder).count() == 0
    summary = jobs.load_summary(spark, folder).first()
    assert (summary.total_transacoes, summary.total_datas, summary.soma_compras_brl) == (0, 0, None)
    described = jobs.create_warehouse(spark, folder).collect()
    assert jobs.spend_forecast(spark, folder).count() == 0
    assert jobs.correct_resent_statements(spark, folder).count() == 0
    assert len(described) == 27 and {(r.linhas, r.nulos) for r in described} == {(0, 0)}


def test_reports_of_nothing(spark, folder):
    assert jobs.quality_report(spark, folder).where("Status = 'ERRO'").count() == 0
    assert jobs.quality_gate(spark, folder).count() == 10
    assert jobs.report_run(spark, folder).where("status = 'ERRO'").count() == 0
    assert jobs.export_reports_csv(spark, folder).count() == 12
    assert jobs.export_report_csv(spark, folder).first().linhas == 0
    assert jobs.category_classifier(spark, folder).count() == 0


def test_only_rejected_files(spark, folder, tmp_path):
    files = spark.read.parquet(f"{folder}/statement_files.parquet").where("path like '%_2.csv'")
    files.write.parquet(f"{tmp_path}/statement_files.parquet")
    spark.read.parquet(f"{folder}/loaded_files.parquet").write.parquet(f"{tmp_path}/loaded_files.parquet")
    assert jobs.etl_full_load(spark, str(tmp_path)).count() == 0
    assert jobs.full_reload(spark, str(tmp_path)).count() == 0


def test_streams_without_anything_new(spark, folder):
    assert jobs.stream_statement_ingest(spark, folder).count() == 0
    assert jobs.stream_monthly_spend(spark, folder).count() == 0
