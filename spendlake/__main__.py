"""Command line: load statements, run reports, validate.

    python -m spendlake load --files /landing/faturas --warehouse /wh [--incremental]
    python -m spendlake load --rows /data/landed --warehouse /wh
    python -m spendlake report --warehouse /wh [--query top_categorias] [--export /out] [--validate-only]
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from spendlake.operators import dimensions
from spendlake.plans import etl, reporting
from spendlake.plans.warehouse import Warehouse
from spendlake.sources import statement_files, tables


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    if args.rows:
        result = etl.landed_rows_load(spark, tables.statement_rows(spark, args.rows), args.warehouse)
    else:
        files = statement_files.read_landing(spark, args.files)
        run = etl.incremental_load if args.incremental else etl.full_load
        result = run(spark, files, args.warehouse)
    if result.rule_counts is None:
        print("No new statement file; nothing to load.")
        return 0
    result.rule_counts.show(truncate=False)
    if result.summary is not None and not args.skip_validate:
        result.summary.show(truncate=False)
    return 0


def _report(spark: SparkSession, args: argparse.Namespace) -> int:
    star = Warehouse(spark, args.warehouse).star()
    if star[dimensions.FACTS].isEmpty():
        print("The warehouse is empty.")
        return 1
    t = dimensions.as_transactions(dimensions.transactions_view(star))
    if args.validate_only:
        report, passed = reporting.quality_gate(t, star)
        report.show(truncate=False)
        return 0 if passed else 1
    reporting.report_run(spark, t, star, only=args.query, out_dir=args.export, max_rows=args.max_rows).show()
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spendlake")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="load statements into the warehouse")
    src = load.add_mutually_exclusive_group(required=True)
    src.add_argument("--files", help="landing folder of Fatura_*.csv files")
    src.add_argument("--rows", help="folder holding the statement_rows table")
    load.add_argument("--warehouse", required=True)
    load.add_argument("--incremental", action="store_true", help="skip files already in the manifest")
    load.add_argument("--skip-validate", action="store_true", help="skip the post-load summary")
    rep = sub.add_parser("report", help="validate and run the reports")
    rep.add_argument("--warehouse", required=True)
    rep.add_argument("--query", choices=sorted(reporting.REPORTS))
    rep.add_argument("--export", help="folder for resultados_analiticos/<name>.csv")
    rep.add_argument("--validate-only", action="store_true")
    rep.add_argument("--max-rows", type=int, default=20)
    create = sub.add_parser("create", help="create the warehouse tables that do not exist yet")
    create.add_argument("--warehouse", required=True)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("spendlake").getOrCreate()
    if args.command == "create":
        Warehouse(spark, args.warehouse).create()
        return 0
    return _load(spark, args) if args.command == "load" else _report(spark, args)


if __name__ == "__main__":
    sys.exit(main())
