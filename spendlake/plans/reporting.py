"""Report runs: the report registry, the quality gate, and CSV export.

A report run validates the warehouse first, then runs every registered
report in order, prints the first rows of each and optionally exports each
in full to ``<out>/resultados_analiticos/<name>.csv``. A report that fails
is reported and skipped; the others still run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendlake.operators import quality, reports
from spendlake.session import stored

EXPORT_FOLDER = "resultados_analiticos"
COPY_BLOCK = 1 << 20  # bytes held at a time while parts are appended
BOM = "\ufeff"  # byte-order mark, written before the first header name

# Registered report names, in run order, and the job that computes each from
# clean transactions. ``kpis`` is exported in its two-column form.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "kpis": reports.overall_kpis_long,
    "gasto_titular": reports.spend_by_card,
    "gasto_titular_mensal": reports.spend_by_holder_month,
    "top_categorias": reports.top_categories,
    "categorias_por_titular": reports.categories_by_holder,
    "evolucao_mensal": reports.monthly_trend,
    "comparativo_titulares": reports.holder_comparison,
    "top_estabelecimentos": reports.top_merchants,
    "parcelamento": reports.installment_bands,
    "dia_semana": reports.weekday_profile,
    "estornos": reports.refunds,
    "internacionais": reports.international_spend,
}


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_csv_with_bom(df: DataFrame, target_file: str) -> int:
    """Write ``df`` as one ';'-separated UTF-8 file with a byte-order mark and a header; the number of data lines.

    Fields holding ';', '"' or line breaks are quoted, quotes doubled; NULL
    and empty text are written as empty fields. Tasks write their parts in
    parallel, in the order of ``df``, and count the lines. The parts' bytes are
    then appended to the target in blocks, so no task or buffer holds the
    whole report. The parts' folder, made by this call, is removed.
    """
    spark = df.sparkSession
    scratch = f"{target_file}.parts-{uuid.uuid4().hex[:8]}"
    written = Observation()
    df.observe(written, F.count(F.lit(1)).alias("lines")).write.csv(
        scratch, sep=";", quote='"', escape='"', emptyValue="", encoding="UTF-8"
    )
    parts_dir, fs = _hadoop_fs(spark, scratch)
    parts = sorted(
        (s.getPath() for s in fs.listStatus(parts_dir) if s.getPath().getName().startswith("part-")),
        key=lambda path: path.getName(),
    )
    target, _ = _hadoop_fs(spark, target_file)
    out = fs.create(target, True)
    try:
        out.write(bytearray((BOM + ";".join(df.columns) + "\n").encode("utf-8")))
        for part in parts:
            source = fs.open(part)
            try:
                spark.sparkContext._jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, COPY_BLOCK, False)
            finally:
                source.close()
    finally:
        out.close()
    fs.delete(parts_dir, True)
    return written.get["lines"]


def export_report_csv(spark: SparkSession, report: DataFrame, name: str, out_dir: str) -> DataFrame:
    """Export one report and describe the file: arquivo, cabecalho, linhas, bom."""
    relative = f"{EXPORT_FOLDER}/{name}.csv"
    target = f"{out_dir.rstrip('/')}/{relative}"
    lines = write_csv_with_bom(report, target)
    header = first_line(spark, target)
    return spark.createDataFrame(
        [(relative, header.removeprefix(BOM), lines, header.startswith(BOM))],
        "arquivo string, cabecalho string, linhas bigint, bom boolean",
    )


def first_line(spark: SparkSession, file: str) -> str:
    """The first line of a UTF-8 file, with its byte-order mark; the rest is not read."""
    path, fs = _hadoop_fs(spark, file)
    java_io = spark.sparkContext._jvm.java.io
    reader = java_io.BufferedReader(java_io.InputStreamReader(fs.open(path), "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def _read_once(t: DataFrame) -> DataFrame:
    """The transactions stored, so that several reports do not each join them from the warehouse.

    Where a value cannot be read they stay as they are, and only the reports that need it fail.
    """
    try:
        return stored(t, "transactions")
    except Exception as exc:
        print(f"transactions not stored: {str(exc).splitlines()[0]}")
        return t


def export_reports_csv(spark: SparkSession, t: DataFrame, out_dir: str) -> DataFrame:
    """Export every registered report in full; a failing report is skipped. Rows: nome, arquivo, linhas."""
    rows = []
    t = _read_once(t)
    for name, job in REPORTS.items():
        try:
            d = export_report_csv(spark, job(t), name, out_dir).first()
            rows.append((name, d["arquivo"], d["linhas"]))
        except Exception as exc:  # one failing report must not stop the export
            print(f"report {name} failed: {str(exc).splitlines()[0]}")
    return spark.createDataFrame(rows, "nome string, arquivo string, linhas bigint")


def quality_gate(t: DataFrame, star: dict[str, DataFrame]) -> tuple[DataFrame, bool]:
    """The quality report and whether the run passes (no FALHA or ERRO)."""
    report = quality.quality_report(t, star).cache()
    return report, quality.quality_passed(report)


def report_run(
    spark: SparkSession,
    t: DataFrame,
    star: dict[str, DataFrame],
    only: str | None = None,
    out_dir: str | None = None,
    max_rows: int = 20,
) -> DataFrame:
    """Validate, then run the registered reports in order (or only ``only``), printing and optionally exporting.

    Returns one row per step: ordem, nome, linhas, status ('OK', 'FALHA', 'ERRO').
    """
    steps = []
    report, passed = quality_gate(t, star)
    report.show(truncate=False)
    steps.append((0, "validacoes", report.count(), "OK" if passed else "FALHA"))
    names = [only] if only else list(REPORTS)
    if not only:
        t = _read_once(t)
    for i, name in enumerate(names, start=1):
        try:
            df = stored(REPORTS[name](t).withColumn("_place", F.monotonically_increasing_id()), "report")
            df = df.orderBy("_place").drop("_place")
            print(f"== {name}")
            df.show(max_rows, truncate=False)
            n = df.count()
            if out_dir:
                export_report_csv(spark, df, name, out_dir)
            steps.append((i, name, n, "OK"))
        except Exception as exc:  # one failing report must not stop the run
            print(f"report {name} failed: {str(exc).splitlines()[0]}")
            steps.append((i, name, None, "ERRO"))
    return spark.createDataFrame(steps, "ordem int, nome string, linhas bigint, status string")
