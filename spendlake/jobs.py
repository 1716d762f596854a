"""Runnable jobs: each takes a SparkSession and the folder holding the landed
tables (``statement_rows``, ``statement_files``, ``loaded_files``,
``dashboard_requests``) and returns a DataFrame.

Jobs that write (loads, quarantine, exports, streams) write under a fresh
folder in the cluster's shared scratch space (``spark.checkpoint.dir``) and
return what they read back. Production callers use the functions in
``spendlake.operators`` and ``spendlake.plans`` directly, with their own
warehouse and output locations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.operators import (
    analysis,
    charges,
    classifier,
    cleaning,
    dashboard_requests,
    dimensions,
    forecast,
    merchants,
    quality,
    reports,
    sharing,
    slices,
    statements,
)
from spendlake.plans import corrections, dashboard, etl, reporting
from spendlake.plans.warehouse import Warehouse
from spendlake.session import new_run_dir, stored
from spendlake.streaming import ingest, monthly
from spendlake.sources import statement_files as sf
from spendlake.sources import tables


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return tables.statement_rows(spark, folder)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return tables.statement_files(spark, folder)


def _t(spark: SparkSession, folder: str) -> DataFrame:
    """Clean transactions of the landed lines."""
    rows = _rows(spark, folder)
    return cleaning.clean_statements(rows, rows.count())


# -- cleaning, rule by rule ------------------------------------------------------

def drop_blank_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_blank_rows(_rows(spark, folder))


def parse_purchase_dates(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.parse_purchase_dates(_rows(spark, folder))


def clean_text_fields(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_text_fields(_rows(spark, folder))


def default_category(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.default_category_column(_rows(spark, folder))


def normalize_merchant(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.normalize_merchant_column(_rows(spark, folder))


def exclude_bill_payments(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.exclude_bill_payments(_rows(spark, folder))


def normalize_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.normalize_amounts(_rows(spark, folder))


def drop_foreign_fee_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = _rows(spark, folder)
    return cleaning.drop_foreign_fee_rows(rows, rows.count())


def parse_installments(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.parse_installments(_rows(spark, folder))


def calendar_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.calendar_attributes(_rows(spark, folder))


def clean_statements(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder)


def cleaning_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    rows = _rows(spark, folder)
    return cleaning.cleaning_rule_counts(rows, rows.count())


def quarantine_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the removed lines to their own table and return it."""
    out = new_run_dir(spark, "quarantine")
    rows = _rows(spark, folder)
    cleaning.quarantine_rejected_rows(rows, rows.count()).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def foreign_fee_audit(spark: SparkSession, folder: str) -> DataFrame:
    rows = _rows(spark, folder)
    return cleaning.foreign_fee_audit(rows, rows.count())


def file_load_stats(spark: SparkSession, folder: str) -> DataFrame:
    rows = _rows(spark, folder)
    return cleaning.file_load_stats(rows, rows.count())


def duplicate_fact_groups(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_fact_groups(_t(spark, folder))


def installment_plans(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.installment_plans(_t(spark, folder))


def merchant_category_suggest(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.merchant_category_suggest(_t(spark, folder))


def category_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted categories for uncategorized lines, from a model fitted on the categorized ones."""
    return classifier.category_classifier(stored(_t(spark, folder), "transactions"))


def refund_purchase_match(spark: SparkSession, folder: str) -> DataFrame:
    return charges.refund_purchase_match(_t(spark, folder))


def international_cost(spark: SparkSession, folder: str) -> DataFrame:
    return charges.international_cost(cleaning.live_lines(_rows(spark, folder)))


def recurring_charges(spark: SparkSession, folder: str) -> DataFrame:
    return charges.recurring_charges(_t(spark, folder))


def unusual_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return charges.unusual_purchases(_t(spark, folder))


def installment_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return charges.installment_forecast(_t(spark, folder))


def spend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.spend_forecast(_t(spark, folder))


def late_installment_lines(spark: SparkSession, folder: str) -> DataFrame:
    return charges.late_installment_lines(_t(spark, folder))


def merchant_master(spark: SparkSession, folder: str) -> DataFrame:
    return merchants.merchant_master(_t(spark, folder))


def merchant_spend_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return merchants.merchant_spend_share_by_month(_t(spark, folder))


def missing_statements(spark: SparkSession, folder: str) -> DataFrame:
    return statements.missing_statements(_rows(spark, folder), _files(spark, folder), tables.loaded_files(spark, folder))


def month_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.month_revisions(_t(spark, folder), tables.loaded_files(spark, folder))


def shareable_transactions(spark: SparkSession, folder: str, segredo: str | None = None) -> DataFrame:
    """Write the transactions without names, cards and accounts to their own table and return it."""
    return stored(sharing.shareable_transactions(_t(spark, folder), segredo), "shareable")


def statement_file_check(spark: SparkSession, folder: str) -> DataFrame:
    return sf.statement_file_check(_files(spark, folder))


def account_balances(spark: SparkSession, folder: str) -> DataFrame:
    return statements.account_balances(_rows(spark, folder))


def incremental_vs_full_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.incremental_vs_full_reconcile(_rows(spark, folder), tables.loaded_files(spark, folder))


# -- raw files ---------------------------------------------------------------------

def scan_statements(spark: SparkSession, folder: str) -> DataFrame:
    return sf.scan_statements(_files(spark, folder)).drop("modification_time")


def scan_mixed_encoding(spark: SparkSession, folder: str) -> DataFrame:
    return sf.scan_mixed_encoding(_files(spark, folder))


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    return sf.normalize_headers(_files(spark, folder))


def source_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return sf.source_lineage(_files(spark, folder))


def incremental_file_selection(spark: SparkSession, folder: str) -> DataFrame:
    return sf.incremental_file_selection(_files(spark, folder), tables.loaded_files(spark, folder))


# -- warehouse ---------------------------------------------------------------------

def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_date(_t(spark, folder))


def dim_cardholder(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_cardholder(_t(spark, folder))


def dim_category(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_category(_t(spark, folder))


def dim_merchant(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_merchant(_t(spark, folder))


def fact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Facts with their natural keys; the clean transactions are stored, since all five tables are made from them."""
    return dimensions.fact_transactions(stored(_t(spark, folder), "transactions"))


def _loaded(result: etl.LoadResult) -> DataFrame:
    return result.transactions.select(*etl.LOADED_COLUMNS)


def etl_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every statement file into a fresh warehouse; returns the loaded transactions."""
    result = etl.full_load(spark, _files(spark, folder), new_run_dir(spark, "warehouse"))
    result.rule_counts.show(truncate=False)
    result.summary.show(truncate=False)
    return _loaded(result)


def etl_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the files not in the manifest into a warehouse whose manifest is ``loaded_files``."""
    root = new_run_dir(spark, "warehouse")
    wh = Warehouse(spark, root)
    wh.seed_manifest(tables.loaded_files(spark, folder), 1)
    wh.publish(1)
    result = etl.incremental_load(spark, _files(spark, folder), root)
    return _loaded(result)


def full_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Replace a warehouse that holds the ``loaded_files`` manifest with a reload of every file."""
    root = new_run_dir(spark, "warehouse")
    wh = Warehouse(spark, root)
    wh.seed_manifest(tables.loaded_files(spark, folder), 1)
    wh.publish(1)
    result = etl.full_reload(spark, _files(spark, folder), root)
    return _loaded(result)


def create_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Create the warehouse's tables, load the landed lines, and describe every column of the tables."""
    root = new_run_dir(spark, "warehouse")
    Warehouse(spark, root).create()
    return etl.landed_rows_load(spark, _rows(spark, folder), root, summarise=False).warehouse.describe()


def reclaim_storage(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed lines twice, the second load replacing the first, and free what the first one occupies."""
    root = new_run_dir(spark, "warehouse")
    for _ in range(2):
        load = etl.landed_rows_load(spark, _rows(spark, folder), root, summarise=False)
    return load.warehouse.reclaim()


def consolidated_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load each statement once, from its newest file or its landed lines; the loaded transactions and their origin."""
    load = etl.consolidated_load(spark, _rows(spark, folder), _files(spark, folder), new_run_dir(spark, "warehouse"))
    load.result.rule_counts.show(truncate=False)
    load.superseded.show(truncate=False)
    load.rejected.show(truncate=False)
    return load.transactions


def correct_resent_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Load each statement's earliest file, then correct the warehouse by the latest ones; the changed transactions."""
    files, root = _files(spark, folder), new_run_dir(spark, "warehouse")
    earliest = stored(corrections.offered_copies(files, latest=False), "copies")
    etl.incremental_load(spark, files.join(earliest.select("path"), "path", "left_semi"), root, summarise=False)
    return corrections.correct_statements(spark, files, root)


def _landed_load(spark: SparkSession, folder: str, summarise: bool = False) -> etl.LoadResult:
    return etl.landed_rows_load(spark, _rows(spark, folder), new_run_dir(spark, "warehouse"), summarise)


def landed_rows_load(spark: SparkSession, folder: str) -> DataFrame:
    """Full load of the landed lines into a fresh warehouse; the loaded transactions with their line."""
    result = _landed_load(spark, folder)
    result.rule_counts.show(truncate=False)
    return result.transactions.select(*etl.LOADED_COLUMNS, "linha")


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load clean transactions into an empty warehouse; (tabela, linhas) afterwards."""
    return etl.table_sizes(_landed_load(spark, folder).warehouse)


def incremental_dimension_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Two loads (manifest files first, then the rest); the load that first inserted each dimension key."""
    first, rest = analysis.split_by_manifest(_rows(spark, folder), tables.loaded_files(spark, folder))
    root = new_run_dir(spark, "warehouse")
    load1 = etl.incremental_rows_load(spark, first, root)
    etl.incremental_rows_load(spark, rest, root)
    wh = Warehouse(spark, root)
    lote = F.when(F.col("lote") == F.lit(load1.batch), F.lit(1)).otherwise(F.lit(2)).cast("int").alias("lote")

    def dim(name: str) -> DataFrame:
        return wh.table(name, with_load=True)

    null = F.lit(None).cast("string")
    return (
        dim(dimensions.DIM_DATE).select(F.lit("data").alias("dimensao"), F.date_format("data", "yyyy-MM-dd").alias("chave"), null.alias("cartao"), lote)
        .unionByName(dim(dimensions.DIM_CARDHOLDER).select(F.lit("titular").alias("dimensao"), F.col("nome_titular").alias("chave"), F.col("final_cartao").alias("cartao"), lote))
        .unionByName(dim(dimensions.DIM_CATEGORY).select(F.lit("categoria").alias("dimensao"), F.col("nome_categoria").alias("chave"), null.alias("cartao"), lote))
        .unionByName(dim(dimensions.DIM_MERCHANT).select(F.lit("estabelecimento").alias("dimensao"), F.col("nome_estabelecimento").alias("chave"), null.alias("cartao"), lote))
    )


# -- quality ---------------------------------------------------------------------

def check_missing_date_key(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_missing_date_key(_landed_load(spark, folder).warehouse.star())


def check_missing_holder_key(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_missing_holder_key(_landed_load(spark, folder).warehouse.star())


def check_missing_category_key(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_missing_category_key(_landed_load(spark, folder).warehouse.star())


def check_missing_merchant_key(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_missing_merchant_key(_landed_load(spark, folder).warehouse.star())


def check_uncategorized(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_uncategorized(_t(spark, folder))


def check_zero_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_zero_amounts(_t(spark, folder))


def check_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_date_range(_t(spark, folder))


def check_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_duplicates(_t(spark, folder))


def check_source_files(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_source_files(_t(spark, folder))


def check_min_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_min_purchase(_t(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten checks on the warehouse loaded from the landed lines."""
    return quality.quality_report(*_warehouse_transactions(spark, folder))


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The ten checks, as the gate before a report run sees them."""
    report, passed = reporting.quality_gate(*_warehouse_transactions(spark, folder))
    print("quality gate:", "passed" if passed else "failed")
    return report


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _landed_load(spark, folder, summarise=True).summary


# -- reports -------------------------------------------------------------------------

def spend_by_card(spark: SparkSession, folder: str) -> DataFrame:
    return reports.spend_by_card(_t(spark, folder))


def spend_by_holder_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.spend_by_holder_month(_t(spark, folder))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_categories(_t(spark, folder))


def categories_by_holder(spark: SparkSession, folder: str) -> DataFrame:
    return reports.categories_by_holder(_t(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_trend(_t(spark, folder))


def holder_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return reports.holder_comparison(_t(spark, folder))


def holder_comparison_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.holder_comparison_approx(_t(spark, folder))


def top_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_merchants(_t(spark, folder))


def installment_bands(spark: SparkSession, folder: str) -> DataFrame:
    return reports.installment_bands(_t(spark, folder))


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekday_profile(_t(spark, folder))


def refunds(spark: SparkSession, folder: str) -> DataFrame:
    return reports.refunds(_t(spark, folder))


def international_spend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.international_spend(_t(spark, folder))


def overall_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.overall_kpis(_t(spark, folder))


def overall_kpis_long(spark: SparkSession, folder: str) -> DataFrame:
    return reports.overall_kpis_long(_t(spark, folder))


def overall_kpis_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.overall_kpis_approx(stored(_t(spark, folder), "transactions"))


def _warehouse_transactions(spark: SparkSession, folder: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Load the landed lines and read the transactions back from the warehouse, as reports do."""
    result = _landed_load(spark, folder)
    star = result.warehouse.star()
    return dimensions.as_transactions(dimensions.transactions_view(star)), star


def report_run(spark: SparkSession, folder: str) -> DataFrame:
    t, star = _warehouse_transactions(spark, folder)
    return reporting.report_run(spark, t, star, out_dir=new_run_dir(spark, "reports"))


def export_report_csv(spark: SparkSession, folder: str, nome: str = "top_categorias") -> DataFrame:
    t, _ = _warehouse_transactions(spark, folder)
    return reporting.export_report_csv(spark, reporting.REPORTS[nome](t), nome, new_run_dir(spark, "reports"))


def export_reports_csv(spark: SparkSession, folder: str) -> DataFrame:
    t, _ = _warehouse_transactions(spark, folder)
    return reporting.export_reports_csv(spark, t, new_run_dir(spark, "reports"))


# -- dashboard --------------------------------------------------------------------------

def slice_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return slices.slice_transactions(_t(spark, folder))


def slice_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return slices.slice_kpis(slices.slice_transactions(_t(spark, folder)))


def slice_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return slices.slice_monthly(slices.slice_transactions(_t(spark, folder)))


def slice_categories(spark: SparkSession, folder: str) -> DataFrame:
    return slices.slice_categories(slices.slice_transactions(_t(spark, folder)))


def slice_holders(spark: SparkSession, folder: str) -> DataFrame:
    return slices.slice_holders(slices.slice_transactions(_t(spark, folder)))


def slice_weekdays(spark: SparkSession, folder: str) -> DataFrame:
    return slices.slice_weekdays(slices.slice_transactions(_t(spark, folder)))


def slice_top_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return slices.slice_top_merchants(slices.slice_transactions(_t(spark, folder)))


def slice_installments(spark: SparkSession, folder: str) -> DataFrame:
    return slices.slice_installments(slices.slice_transactions(_t(spark, folder)))


def filter_domains(spark: SparkSession, folder: str) -> DataFrame:
    return slices.filter_domains(_t(spark, folder))


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    return slices.category_share(slices.slice_transactions(_t(spark, folder)))


def monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    return slices.monthly_series(slices.slice_transactions(_t(spark, folder)))


def localized_report(spark: SparkSession, folder: str) -> DataFrame:
    return slices.localized_report(slices.slice_transactions(stored(_t(spark, folder), "transactions")))


def dashboard_kpis_per_request(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard_requests.dashboard_kpis_per_request(_t(spark, folder), tables.dashboard_requests(spark, folder))


def dashboard_top_merchants_per_request(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard_requests.dashboard_top_merchants_per_request(_t(spark, folder), tables.dashboard_requests(spark, folder))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the dashboard for the first logged request's filters; all its datasets in one table (conjunto, dados)."""
    req = tables.dashboard_requests(spark, folder).orderBy("request_id").limit(1).first()
    kwargs = {}
    if req is not None:
        kwargs = dict(titulares=req["holders"], categorias=req["categories"], ano_inicio=req["year_from"],
                      ano_fim=req["year_to"], top_n=req["top_n"])
    views = dashboard.dashboard_refresh(stored(_t(spark, folder), "transactions"), **kwargs)
    datasets = stored(dashboard.as_one_table(views), "dashboard")
    views["slice"].unpersist()
    return datasets


# -- streams ------------------------------------------------------------------------------

def _table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A landed table read as a file stream (its Parquet file picked by name in the folder)."""
    schema = tables.read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def stream_statement_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed files as a stream on top of the ``loaded_files`` manifest; all ingested transactions."""
    run = new_run_dir(spark, "stream-ingest")
    root = f"{run}/warehouse"
    wh = Warehouse(spark, root)
    wh.seed_manifest(tables.loaded_files(spark, folder), 1)
    wh.publish(1)
    query = ingest.start_ingest(spark, _table_stream(spark, folder, tables.STATEMENT_FILES), root, f"{run}/checkpoint")
    query.awaitTermination()
    return ingest.ingested(spark, root)


def stream_monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly series maintained by a stream over the landed lines."""
    run = new_run_dir(spark, "stream-monthly")
    query = monthly.start_monthly_spend(
        spark, _table_stream(spark, folder, tables.STATEMENT_ROWS), f"{run}/state", f"{run}/checkpoint"
    )
    query.awaitTermination()
    return monthly.monthly_spend(spark, f"{run}/state")
