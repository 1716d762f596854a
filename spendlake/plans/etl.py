"""Warehouse loads: full, incremental, full reload, and from landed lines.

Each load runs the same steps:

1. read and clean the batch (statement files: scan, decode, map headers;
   landed lines: de-duplicate copies), keeping every line with the rule that
   removes it, and stage that as a table so later steps do not recompute it;
2. report lines read, removed per rule and kept;
3. write dimension keys the warehouse lacks, then the facts, then the
   manifest rows that commit the batch (see ``Warehouse``);
4. summarise the warehouse (``load_summary``).

The fee rule sees exactly the batch being loaded, so a fee line arriving one
load after its USD purchase survives an incremental load but not a full
reload of the same files (see ``incremental_vs_full_reconcile``).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.constants import STATEMENT_FIELDS
from spendlake.operators import cleaning
from spendlake.operators.dimensions import (
    DIM_CARDHOLDER,
    DIM_CATEGORY,
    DIM_DATE,
    DIM_MERCHANT,
    FACTS,
    build_star,
    check_unique_ids,
    fact_table,
    transactions_view,
)
from spendlake.operators.quality import load_summary
from spendlake.plans.warehouse import Warehouse
from spendlake.session import stored
from spendlake.sources import statement_files as sf

NATURAL_KEY = {
    DIM_DATE: ["data"],
    DIM_CARDHOLDER: ["nome_titular", "final_cartao"],
    DIM_CATEGORY: ["nome_categoria"],
    DIM_MERCHANT: ["nome_estabelecimento"],
}

LOADED_COLUMNS = [
    "data_compra", "nome_titular", "final_cartao", "categoria", "descricao", "parcela",
    "valor_usd", "cotacao", "valor_brl", "arquivo_origem", "num_parcela", "total_parcelas",
]

LOADED_SCHEMA = (
    "data_compra date, nome_titular string, final_cartao string, categoria string, descricao string, "
    "parcela string, valor_usd decimal(15,2), cotacao decimal(10,4), valor_brl decimal(15,2), "
    "arquivo_origem string, num_parcela int, total_parcelas int, id_transacao bigint, linha int"
)


@dataclass
class LoadResult:
    """What a load produced: the appended transactions and its reports."""

    warehouse: Warehouse
    generation: int | None
    batch: int | None
    transactions: DataFrame
    rule_counts: DataFrame | None
    summary: DataFrame | None


def lines_from_files(files: DataFrame, fail_if_none: bool = True, lines: int | None = None) -> DataFrame:
    """Every record of the matching files (about ``lines``, if known), cleaned, with ``regra`` (each record counts)."""
    records = sf.scan_statements(files, fail_if_none)
    return cleaning.annotate_lines(records.drop("modification_time"), key=None, lines=lines).drop("landed")


def lines_from_rows(rows: DataFrame, lines: int | None = None) -> DataFrame:
    """Landed lines (``lines`` in number, if known), copies of one (arquivo_origem, linha) counted once, with ``regra``."""
    return cleaning.annotate_lines(rows, cleaning.LINE_KEY, lines=lines).drop("landed")


def _rule_counts(staged: DataFrame) -> DataFrame:
    wide = staged.agg(
        F.sum("_copies").alias("lidas"),
        F.sum(F.col("_copies") - 1).alias("repetidas"),
        *[F.count_if(F.col("regra") == r).alias(r) for r in ("em_branco", "data_invalida", "pagamento_fatura", "taxa_estrangeira")],
        F.count_if(F.col("regra").isNull()).alias("mantidas"),
    )
    return wide.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cleaning.RULE_ORDER]).unpivot(
        [], cleaning.RULE_ORDER, "regra", "linhas"
    )


DIMENSIONS = [DIM_DATE, DIM_CARDHOLDER, DIM_CATEGORY, DIM_MERCHANT]


def write_star(
    wh: Warehouse, star: dict[str, DataFrame], known: dict[str, DataFrame] | None, names: DataFrame, gen: int, batch: int
) -> None:
    """Dimensions and facts side by side, then, once the new ids are checked, the manifest."""
    # The tables do not depend on each other, and no reader sees them before the manifest.
    with ThreadPoolExecutor(len(star)) as pool:
        list(pool.map(lambda name: wh.write_table(star[name], name, gen, batch), star))
    check_unique_ids({dim: wh.batch_table(dim, gen, batch) for dim in DIMENSIONS}, known)
    wh.write_manifest(names, gen, batch)


def _write_batch(wh: Warehouse, t: DataFrame, names: DataFrame, gen: int, batch: int, line_cols: list[str]) -> None:
    """The batch's facts and the dimension keys that the warehouse lacks."""
    star = build_star(t)
    star[FACTS] = fact_table(t, line_cols)
    known = None if wh.manifest(gen).isEmpty() else wh.star(gen)
    if known:
        for dim in DIMENSIONS:
            star[dim] = star[dim].join(known[dim].select(*NATURAL_KEY[dim]), NATURAL_KEY[dim], "left_anti")
    write_star(wh, star, known, names, gen, batch)


def _loaded_transactions(wh: Warehouse, gen: int, batch: int) -> DataFrame:
    star = wh.star(gen)
    facts = wh.batch_table(FACTS, gen, batch)
    view = transactions_view({**star, FACTS: facts})
    return view.select(
        F.col("data").alias("data_compra"), "nome_titular", "final_cartao",
        F.col("nome_categoria").alias("categoria"), F.col("nome_estabelecimento").alias("descricao"),
        F.col("parcela_texto").alias("parcela"), "valor_usd", "cotacao", "valor_brl", "arquivo_origem",
        "num_parcela", "total_parcelas", "id_transacao", F.col("linha_origem").alias("linha"),
    )


def _load(wh: Warehouse, lines: DataFrame, names: DataFrame, passthrough: list[str], line_cols: list[str],
          gen: int, batch: int, publish: bool, summarise: bool) -> LoadResult:
    """Stage, count, write and commit one batch; ``names`` are every base name the batch read."""
    staged = wh.stage(lines, gen, batch)
    counts = _rule_counts(staged)
    t = cleaning.finish_clean(staged, passthrough)
    _write_batch(wh, t, names, gen, batch, line_cols)
    if publish:
        wh.publish(gen)
    summary = load_summary(wh.star(gen)) if summarise else None
    return LoadResult(wh, gen, batch, _loaded_transactions(wh, gen, batch), counts, summary)


FILE_LINE = ["path", "arquivo_origem", "registro"]


def full_load(spark: SparkSession, files: DataFrame, root: str, summarise: bool = True) -> LoadResult:
    """Load every matching statement file into a new generation, published when complete.

    Whatever the warehouse held before stays on disk but is no longer visible.
    """
    wh = Warehouse(spark, root)
    gen = wh.new_generation()
    names = sf.accepted_files(files).select("arquivo_origem")
    lines = lines_from_files(files, lines=sf.expected_lines(files))
    return _load(wh, lines, names, FILE_LINE, ["path", "registro"], gen, wh.next_batch(gen), True, summarise)


def full_reload(spark: SparkSession, files: DataFrame, root: str, summarise: bool = True) -> LoadResult:
    """Empty all tables and the manifest, then reload every file; readers switch atomically."""
    return full_load(spark, files, root, summarise)


def incremental_load(spark: SparkSession, files: DataFrame, root: str, summarise: bool = True) -> LoadResult:
    """Load only files whose base name is not in the manifest, appending to the current generation.

    Files rejected for their header stay out of the manifest, so that a corrected copy loads later.
    """
    wh = Warehouse(spark, root)
    gen = wh.current_generation()
    first = gen is None
    gen = gen or 1
    todo = sf.incremental_file_selection(files, wh.manifest(gen))
    # Finding rejected files reads them all, so the choice is made once.
    todo = stored(todo.join(sf.rejected_files(files.join(todo.select("path"), "path", "left_semi")), "path", "left_anti"), "new-files")
    if todo.isEmpty():
        if first and not wh.manifest(gen).isEmpty():
            wh.publish(gen)  # an earlier first load was stopped just before this
        empty = spark.createDataFrame([], LOADED_SCHEMA)
        return LoadResult(wh, gen, None, empty, None, None)
    batch = wh.next_batch(gen)
    new_files = files.join(todo.select("path"), "path", "left_semi")
    lines = lines_from_files(new_files, lines=sf.expected_lines(files))
    return _load(wh, lines, todo.select("arquivo_origem"), FILE_LINE, ["path", "registro"], gen, batch, first, summarise)


def landed_rows_load(spark: SparkSession, rows: DataFrame, root: str, summarise: bool = True) -> LoadResult:
    """Full load from already-split landed lines (copies of a line count once)."""
    wh = Warehouse(spark, root)
    gen = wh.new_generation()
    names = rows.select("arquivo_origem")
    lines = lines_from_rows(rows, rows.count())
    return _load(wh, lines, names, cleaning.LINE_KEY, cleaning.LINE_KEY, gen, wh.next_batch(gen), True, summarise)


@dataclass
class ConsolidatedLoad:
    """A load from lines and files: the transactions with their origin, and the copies that were left out."""

    result: LoadResult
    transactions: DataFrame
    superseded: DataFrame
    rejected: DataFrame


def choose_copies(rows: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For each statement name the copy to load, and every other copy; names and times decide, content is not read.

    The newest file of a name (of equal times, the greatest path) comes before landed lines. Both results have
    (arquivo_origem, origem, path, modification_time), the last two NULL for landed lines.
    """
    listed = sf.statement_files(files.select("path", "modification_time"))
    newest = listed.groupBy("arquivo_origem").agg(F.max(F.struct("modification_time", "path")).alias("newest"))
    landed = rows.select("arquivo_origem").distinct()
    copies = (
        listed.select("arquivo_origem", F.lit("arquivo").alias("origem"), "path", "modification_time")
        .unionByName(landed.withColumn("origem", F.lit("linhas")), allowMissingColumns=True)
        .join(newest, "arquivo_origem", "left")
        .withColumn("chosen", F.col("path").eqNullSafe(F.col("newest.path")))
        .drop("newest")
    )
    copies = stored(copies, "copies")
    return copies.where("chosen").drop("chosen"), copies.where("not chosen").drop("chosen")


def consolidated_load(spark: SparkSession, rows: DataFrame, files: DataFrame, root: str) -> ConsolidatedLoad:
    """Load every statement once into a new generation, from landed lines and statement files together.

    A statement that arrived several times loads from the copy that ``choose_copies`` picks. All lines are cleaned
    together, so the fee rule sees both sources. A chosen file that is rejected for its header adds no lines, and its
    name stays out of the manifest.
    """
    chosen, superseded = choose_copies(rows, files)
    from_files, from_rows = chosen.where("origem = 'arquivo'"), chosen.where("origem = 'linhas'")
    kept_files = files.join(from_files.select("path"), "path", "left_semi")
    rejected = stored(sf.rejected_files(kept_files), "rejected-files")
    records = sf.scan_statements(kept_files, fail_if_none=False)
    # Names are few beside lines: they are hashed in both joins, so that the lines need no sorting.
    lines = (
        records.select("arquivo_origem", F.col("registro").alias("linha"), *STATEMENT_FIELDS)
        .unionByName(
            rows.join(from_rows.select("arquivo_origem").hint("shuffle_hash"), "arquivo_origem", "left_semi")
            .select("arquivo_origem", "linha", *STATEMENT_FIELDS)
        )
    )
    names = chosen.join(rejected, "path", "left_anti").select("arquivo_origem")
    wh = Warehouse(spark, root)
    gen = wh.new_generation()
    expected = rows.count() + sf.expected_lines(files)
    result = _load(wh, lines_from_rows(lines, expected), names, cleaning.LINE_KEY, cleaning.LINE_KEY, gen, wh.next_batch(gen), True, False)
    origin = chosen.select("arquivo_origem", "origem").hint("shuffle_hash")
    columns = ["origem", "arquivo_origem", "linha", *[c for c in LOADED_COLUMNS if c != "arquivo_origem"]]
    return ConsolidatedLoad(result, result.transactions.join(origin, "arquivo_origem").select(*columns), superseded, rejected)


def incremental_rows_load(spark: SparkSession, rows: DataFrame, root: str, summarise: bool = False) -> LoadResult:
    """Append landed lines of files whose base name is not yet in the manifest, as one new batch."""
    wh = Warehouse(spark, root)
    gen = wh.current_generation()
    first = gen is None
    gen = gen or 1
    given, loaded = rows.select("arquivo_origem").distinct(), wh.manifest(gen).select("arquivo_origem")
    names = given.join(loaded, "arquivo_origem", "left_anti")
    if names.isEmpty():
        if first and not wh.manifest(gen).isEmpty():
            wh.publish(gen)  # an earlier first load was stopped just before this
        return LoadResult(wh, gen, None, spark.createDataFrame([], LOADED_SCHEMA), None, None)
    batch = wh.next_batch(gen)
    # Where every file is new, the lines need not be moved to their names.
    all_new = given.join(loaded, "arquivo_origem", "left_semi").isEmpty()
    new_rows = rows if all_new else rows.join(names, "arquivo_origem", "left_semi")
    lines = lines_from_rows(new_rows, rows.count())
    return _load(wh, lines, names, cleaning.LINE_KEY, cleaning.LINE_KEY, gen, batch, first, summarise)


def table_sizes(wh: Warehouse) -> DataFrame:
    """(tabela, linhas): row counts of the five tables as readers see them."""
    star = wh.star()
    rows = [(name, star[name].count()) for name in (*DIMENSIONS, FACTS)]
    return wh.spark.createDataFrame(rows, "tabela string, linhas bigint")


__all__ = [
    "ConsolidatedLoad", "LoadResult", "choose_copies", "consolidated_load", "full_load", "full_reload", "incremental_load", "incremental_rows_load", "landed_rows_load",
    "table_sizes",
    "lines_from_files", "lines_from_rows", "write_star",
]
