"""Merchants under one name, and their weight in each month's spending."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spendlake.operators.measures import amount, is_purchase, total


@F.pandas_udf(StringType())
def decomposed(names: pd.Series) -> pd.Series:
    """Canonical decomposition: letters and their accents as characters of their own."""
    return names.map(lambda name: unicodedata.normalize("NFD", name), na_action="ignore")


def merchant_master(t: DataFrame) -> DataFrame:
    """Every merchant name with the spelling that stands for all names differing in accents and punctuation only.

    That spelling is the one on most lines, of equals the first in code-point order. Names without any letter or number
    stand for themselves. Lines are counted by name first, so each name is compared once however often it occurs.
    """
    names = t.groupBy(F.col("descricao").alias("nome_estabelecimento")).agg(F.count(F.lit(1)).alias("linhas"))
    letters = F.regexp_replace(decomposed("nome_estabelecimento"), r"\p{M}+", "")
    form = F.trim(F.regexp_replace(letters, r"[^\p{L}\p{N}]+", " "))
    names = names.withColumn("forma", form)
    # A merchant has few spellings; names without a form are told apart by themselves.
    merchant = Window.partitionBy("forma", F.when(F.col("forma") == "", F.col("nome_estabelecimento")))
    best = F.min(F.struct((-F.col("linhas")).alias("menos"), F.col("nome_estabelecimento").alias("nome"))).over(merchant)
    return names.select("nome_estabelecimento", best["nome"].alias("nome_unificado"), "linhas")


def merchant_spend_share_by_month(t: DataFrame) -> DataFrame:
    """Each merchant's purchases in each month, and their share of all purchases of that month in percent."""
    merchants = t.where(is_purchase()).groupBy("ano", "mes", F.col("descricao").alias("nome_estabelecimento")).agg(
        F.count(F.lit(1)).alias("total_transacoes"), total(amount()).alias("gasto_total_brl")
    )
    months = merchants.groupBy("ano", "mes").agg(F.sum("gasto_total_brl").alias("todos"))
    share = 100 * F.col("gasto_total_brl").cast("double") / F.col("todos").cast("double")
    return merchants.join(months, ["ano", "mes"]).select(*merchants.columns, share.alias("pct_mes"))
