"""Analyses built on clean transactions: installment plans, category suggestions,
and comparisons between load strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.constants import UNCATEGORIZED
from spendlake.functions.statement_names import first_of_month
from spendlake.operators import cleaning
from spendlake.operators.joins import flag_membership
from spendlake.operators.measures import TOTAL
from spendlake.session import stored

FEE_GROUP = ["data_compra", "descricao"]
PLAN_KEY = ["nome_titular", "final_cartao", "data_compra", "descricao", "valor_brl", "total_parcelas"]


def installment_plans(t: DataFrame) -> DataFrame:
    """Installment lines grouped into purchase plans across monthly statements.

    A plan is (holder, card, purchase date, merchant, installment amount,
    installment count); each monthly statement repeats the plan's line with
    the next installment number.
    """
    plans = t.where(F.col("total_parcelas") > 1).groupBy(*PLAN_KEY).agg(
        F.countDistinct("num_parcela").alias("parcelas_vistas"),
        F.max("num_parcela").alias("ultima_parcela"),
        F.countDistinct("arquivo_origem").alias("arquivos"),
    )
    return plans.select(
        *PLAN_KEY,
        F.col("parcelas_vistas").cast("long").alias("parcelas_vistas"),
        F.col("ultima_parcela").cast("int").alias("ultima_parcela"),
        F.col("arquivos").cast("long").alias("arquivos"),
        (F.col("valor_brl") * F.col("total_parcelas")).cast("decimal(25,2)").alias("valor_previsto"),
        (F.col("total_parcelas") - F.col("ultima_parcela")).cast("int").alias("parcelas_restantes"),
    )


def merchant_category_suggest(t: DataFrame) -> DataFrame:
    """For merchants with uncategorized lines, the category most used on their other lines.

    Counts per (merchant, category) are combined map-side, so a merchant
    holding much of the data costs one row per category; the pick is an
    aggregate (most lines, then smallest name), not a window.
    """
    per_cat = t.groupBy("descricao", "categoria").agg(F.count(F.lit(1)).alias("n"))
    uncategorized = F.col("categoria") == UNCATEGORIZED
    best = F.min(F.when(~uncategorized, F.struct((-F.col("n")).alias("neg_n"), F.col("categoria").alias("cat"))))
    picked = per_cat.groupBy("descricao").agg(
        F.sum(F.when(uncategorized, F.col("n"))).alias("linhas_sem_categoria"),
        best.alias("_best"),
    )
    return picked.where(F.col("linhas_sem_categoria").isNotNull() & F.col("_best").isNotNull()).select(
        F.col("descricao").alias("nome_estabelecimento"),
        F.col("_best.cat").alias("categoria_sugerida"),
        F.col("linhas_sem_categoria").cast("long").alias("linhas_sem_categoria"),
        (-F.col("_best.neg_n")).cast("long").alias("apoio"),
    )


def split_by_manifest(rows: DataFrame, manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines of files in the manifest, the other lines); decided by base name only.

    The lines meet the manifest once and are stored with the answer. The few names are hashed, so lines need no sorting.
    """
    names = manifest.select("arquivo_origem").distinct().withColumn("_listed", F.lit(True)).hint("shuffle_hash")
    lines = stored(rows.join(names, "arquivo_origem", "left"), "split-lines")
    return lines.where("_listed").drop("_listed"), lines.where("_listed is null").drop("_listed")


def incremental_vs_full_reconcile(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines kept by exactly one of: two loads (manifest files, then the rest) or one full reload.

    Only the fee rule looks beyond a single line. A line without USD amount is
    dropped by a load that also sees a USD line of its (date, merchant). Two
    loads keep it, and a reload drops it, when all such USD lines belong to the
    other load. No line is kept by the reload alone.
    """
    lines = cleaning.live_lines(rows).select(*cleaning.LINE_KEY, *FEE_GROUP, "valor_usd", "valor_brl")
    names = manifest.select("arquivo_origem")
    lines = stored(flag_membership(lines, names, ["arquivo_origem"], "first_load"), "live-lines")
    has_usd = F.coalesce(F.col("valor_usd"), F.lit(0)) > 0
    no_usd = F.coalesce(F.col("valor_usd"), F.lit(0)) == 0
    one_load = (
        lines.where(has_usd).groupBy(*FEE_GROUP)
        .agg(F.bool_or("first_load").alias("in_first"), F.bool_and("first_load").alias("only_first"))
        .where(F.col("in_first") == F.col("only_first"))
    )
    other_load = lines.where(no_usd).join(one_load, FEE_GROUP).where(F.col("first_load") != F.col("in_first"))
    return other_load.select(
        *cleaning.LINE_KEY, F.lit("so_historico").alias("lado"), *FEE_GROUP, "valor_usd", "valor_brl"
    )


def month_revisions(t: DataFrame, manifest: DataFrame) -> DataFrame:
    """How each purchase month's line count and net total grew with the months in which its files were loaded.

    A file arrives when it is first loaded; lines of files never loaded are left out. Lines are summed per file and
    month before they meet the manifest, so that a large file or month moves as a few rows.
    """
    arrived = manifest.groupBy("arquivo_origem").agg(F.min("loaded_at").alias("em"))
    value = F.coalesce("valor_brl", F.lit(0))
    per_file = t.groupBy("arquivo_origem", first_of_month(F.col("data_compra")).alias("mes_compra")).agg(
        F.count("*").alias("linhas"), F.sum(value).alias("valor")
    )
    new = per_file.join(arrived, "arquivo_origem").groupBy("mes_compra", first_of_month(F.col("em")).alias("mes_carga")).agg(
        F.sum("linhas").alias("linhas_novas"), F.sum("valor").cast(TOTAL).alias("valor_novo")
    )
    so_far = Window.partitionBy("mes_compra").orderBy("mes_carga").rowsBetween(Window.unboundedPreceding, 0)
    return new.select(
        "*",
        F.sum("linhas_novas").over(so_far).alias("linhas_total"),
        F.sum("valor_novo").over(so_far).cast(TOTAL).alias("valor_total"),
    )
