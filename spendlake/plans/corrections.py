"""Correct statements that were loaded and then sent again with changed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.operators import cleaning
from spendlake.operators.dimensions import FACTS, ID_COLUMN, as_transactions, build_star, fact_table, transactions_view
from spendlake.plans import etl
from spendlake.plans.warehouse import Warehouse
from spendlake.session import stored
from spendlake.sources import statement_files as sf

#: What makes two transactions of a statement the same.
TRANSACTION = [
    "arquivo_origem", "data_compra", "nome_titular", "final_cartao", "categoria", "descricao", "parcela",
    "valor_usd", "cotacao", "valor_brl",
]

#: The same, by the facts' own keys.
FACT = ["arquivo_origem", *ID_COLUMN.values(), "parcela_texto", "valor_usd", "cotacao", "valor_brl"]


def offered_copies(files: DataFrame, latest: bool) -> DataFrame:
    """(arquivo_origem, path) of each statement's latest or earliest file; of equal times, the greatest or least path.

    Files rejected for their header are no copies.
    """
    listed = sf.accepted_files(files).join(files.select("path", "modification_time"), "path")
    pick = F.max if latest else F.min
    copy = pick(F.struct("modification_time", "path")).alias("copy")
    return listed.groupBy("arquivo_origem").agg(copy).select("arquivo_origem", "copy.path")


def changed_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct facts whose number differs, with their number ``antes`` and ``depois``; order does not matter."""
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = before.select(*FACT, one.alias("antes"), none.alias("depois")).unionByName(
        after.select(*FACT, none.alias("antes"), one.alias("depois"))
    )
    return both.groupBy(*FACT).agg(F.sum("antes").alias("antes"), F.sum("depois").alias("depois")).where("antes != depois")


def _named(facts: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """Changed facts with the names of their keys instead of ids."""
    facts = facts.withColumns(dict.fromkeys(("num_parcela", "total_parcelas"), F.lit(None).cast("int")))
    return as_transactions(transactions_view({**star, FACTS: facts}), ["antes", "depois"]).select(*TRANSACTION, "antes", "depois")


def correct_statements(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Replace loaded statements by their latest offered copy; what changed, as in ``changed_facts``.

    All offered statements are cleaned together, so a correction can also remove or restore fee lines of others.
    Statements that are loaded but not offered keep their transactions; those offered but not loaded are left to the
    next load. The corrected tables become visible in one step, as a new generation with the old dimension rows and
    the keys they lacked. Where nothing changed, nothing is written to them, so a second run has no effect.

    Facts are compared by their keys; only changed ones are joined with the dimensions for their names.
    """
    wh = Warehouse(spark, root)
    known, names = wh.star(), wh.manifest().select("arquivo_origem").distinct()
    copies = stored(offered_copies(files, latest=True).join(names, "arquivo_origem", "left_semi"), "copies")
    offered = copies.select("arquivo_origem")
    gen = wh.new_generation()
    batch = wh.next_batch(gen)
    latest = files.join(copies.select("path"), "path", "left_semi")
    lines = etl.lines_from_files(latest, fail_if_none=False, lines=sf.expected_lines(files))
    t = cleaning.finish_clean(wh.stage(lines, gen, batch), etl.FILE_LINE)

    facts = fact_table(t, ["path", "registro"])
    changed = stored(changed_facts(known[FACTS].join(offered, "arquivo_origem", "left_semi"), facts), "changed-facts")
    if changed.isEmpty():
        return _named(changed, known)
    star = build_star(t)
    for dim, key in etl.NATURAL_KEY.items():
        star[dim] = stored(known[dim].unionByName(star[dim].join(known[dim].select(*key), key, "left_anti")), dim)
    changes = _named(changed, star)
    others = known[FACTS].join(offered, "arquivo_origem", "left_anti")
    star[FACTS] = others.unionByName(facts, allowMissingColumns=True)
    etl.write_star(wh, star, None, names, gen, batch)
    wh.publish(gen)
    return changes
