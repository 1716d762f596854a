"""The twelve spending reports over clean transactions.

Every function takes clean transactions (the output of ``clean_statements``
or the warehouse's transaction view) and returns a lazy DataFrame. Group
keys are natural values, never surrogate ids. ``pos`` means valor_brl > 0
(a purchase), ``neg`` valor_brl < 0 (a refund or credit).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.constants import MONTH_NAMES
from spendlake.functions.dates import weekday_order
from spendlake.functions.installments import installment_band, installment_band_order
from spendlake.operators.median import exact_median
from spendlake.operators.measures import (
    TOTAL,
    amount,
    is_purchase,
    is_refund,
    cents_half_up_mean,
    mean,
    percent_half_up,
    refunds_abs,
    total,
)


def _purchases(t: DataFrame) -> DataFrame:
    return t.where(is_purchase())


def spend_by_card(t: DataFrame) -> DataFrame:
    """Purchases per card (holder name and card digits): count, total, mean, first and last date."""
    return (
        _purchases(t)
        .groupBy("nome_titular", "final_cartao")
        .agg(
            F.count(F.lit(1)).alias("total_transacoes"),
            total(amount()).alias("gasto_total_brl"),
            mean(amount()).alias("ticket_medio_brl"),
            F.min("data_compra").alias("primeira_compra"),
            F.max("data_compra").alias("ultima_compra"),
        )
        .orderBy(F.desc("gasto_total_brl"), "nome_titular", "final_cartao")
    )


def spend_by_holder_month(t: DataFrame) -> DataFrame:
    """Purchases per holder name and purchase month, the holder's cards merged."""
    return (
        _purchases(t)
        .groupBy("nome_titular", "ano", "mes", "nome_mes")
        .agg(F.count(F.lit(1)).alias("total_transacoes"), total(amount()).alias("gasto_brl"))
        .orderBy("nome_titular", "ano", "mes")
    )


def category_totals(t: DataFrame) -> DataFrame:
    """Purchase count, total and mean per category (all categories)."""
    return (
        _purchases(t)
        .groupBy(F.col("categoria").alias("nome_categoria"))
        .agg(
            F.count(F.lit(1)).alias("total_transacoes"),
            total(amount()).alias("gasto_total_brl"),
            mean(amount()).alias("ticket_medio"),
        )
    )


def top_categories(t: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with the largest purchase totals and their share of all purchases.

    The share's denominator is the total over every category, not only the
    ``k`` shown. Ties at the cut go to the smaller name.
    """
    per_cat = category_totals(t)
    # The window runs over one row per category, after aggregation.
    with_total = per_cat.withColumn("_all", F.sum("gasto_total_brl").over(Window.partitionBy()))
    return (
        with_total.select(
            "nome_categoria",
            "total_transacoes",
            "gasto_total_brl",
            percent_half_up("gasto_total_brl", "_all").alias("pct_total"),
            "ticket_medio",
        )
        .orderBy(F.desc("gasto_total_brl"), "nome_categoria")
        .limit(k)
    )


def categories_by_holder(t: DataFrame) -> DataFrame:
    """Purchase count and total per holder name and category."""
    return (
        _purchases(t)
        .groupBy("nome_titular", F.col("categoria").alias("nome_categoria"))
        .agg(F.count(F.lit(1)).alias("total_transacoes"), total(amount()).alias("gasto_total_brl"))
        .orderBy("nome_titular", F.desc("gasto_total_brl"), "nome_categoria")
    )


def monthly_trend(t: DataFrame) -> DataFrame:
    """Monthly series over all transactions: count, net total, mean of all amounts, refunds (0.00 if none)."""
    return (
        t.groupBy("ano", "mes")
        .agg(
            F.count(F.lit(1)).alias("total_transacoes"),
            total(amount()).alias("gasto_total_brl"),
            mean(amount()).alias("ticket_medio"),
            refunds_abs(otherwise_zero=True).alias("total_estornos_brl"),
        )
        .select(
            "ano", "mes",
            F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.col("mes")).alias("nome_mes"),
            F.make_date("ano", "mes", F.lit(1)).alias("periodo"),
            "total_transacoes", "gasto_total_brl", "ticket_medio", "total_estornos_brl",
        )
        .orderBy("ano", "mes")
    )


def holder_comparison(t: DataFrame) -> DataFrame:
    """Per holder name: count, total, mean, exact median, max, min, active month numbers, categories, merchants."""
    p = _purchases(t)
    base = p.groupBy("nome_titular").agg(
        F.count(F.lit(1)).alias("qtd_transacoes"),
        total(amount()).alias("gasto_total_brl"),
        mean(amount()).alias("ticket_medio"),
        F.max(amount()).alias("maior_compra"),
        F.min(amount()).alias("menor_compra"),
        F.countDistinct("mes").alias("meses_ativos"),
        F.countDistinct("categoria").alias("categorias_distintas"),
        F.countDistinct("descricao").alias("estabelecimentos_distintos"),
    )
    med = exact_median(p, ["nome_titular"], "valor_brl", "mediana_brl")
    return (
        base.join(med, ["nome_titular"], "left")
        .select(
            "nome_titular", "qtd_transacoes", "gasto_total_brl", "ticket_medio", "mediana_brl",
            "maior_compra", "menor_compra",
            F.col("meses_ativos").cast("long").alias("meses_ativos"),
            F.col("categorias_distintas").cast("long").alias("categorias_distintas"),
            F.col("estabelecimentos_distintos").cast("long").alias("estabelecimentos_distintos"),
        )
        .orderBy(F.desc("gasto_total_brl"), "nome_titular")
    )


def holder_comparison_approx(t: DataFrame, rank_accuracy: int = 10_000, sketch_bits: int = 14) -> DataFrame:
    """``holder_comparison`` with a sketch median and sketched distinct counts (bounded memory per holder).

    The sketches start small and grow with what a holder has, up to some tens of kilobytes, so many small holders stay
    cheap. The median's rank is off by at most n / ``rank_accuracy``. Months are exact: one bit for each.
    """
    p = _purchases(t)
    months = F.bit_count(F.bit_or(F.expr("shiftleft(1, mes)")))
    return (
        p.groupBy("nome_titular")
        .agg(
            F.count(F.lit(1)).alias("qtd_transacoes"),
            total(amount()).alias("gasto_total_brl"),
            mean(amount()).alias("ticket_medio"),
            F.percentile_approx(amount().cast("double"), 0.5, rank_accuracy).alias("mediana_brl"),
            F.max(amount()).alias("maior_compra"),
            F.min(amount()).alias("menor_compra"),
            months.cast("long").alias("meses_ativos"),
            F.hll_sketch_estimate(F.hll_sketch_agg("categoria", sketch_bits)).alias("categorias_distintas"),
            F.hll_sketch_estimate(F.hll_sketch_agg("descricao", sketch_bits)).alias("estabelecimentos_distintos"),
        )
    )


def top_merchants(t: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` merchants with the largest purchase totals, with mean ticket and distinct cards."""
    return (
        _purchases(t)
        .groupBy(F.col("descricao").alias("nome_estabelecimento"))
        .agg(
            F.count(F.lit(1)).alias("total_transacoes"),
            total(amount()).alias("gasto_total_brl"),
            mean(amount()).alias("ticket_medio"),
            F.countDistinct("nome_titular", "final_cartao").cast("long").alias("titulares_distintos"),
        )
        .orderBy(F.desc("gasto_total_brl"), "nome_estabelecimento")
        .limit(k)
    )


def installment_bands(t: DataFrame) -> DataFrame:
    """Purchases with a known installment count, per band, with each band's share of their count."""
    p = _purchases(t).where(F.col("total_parcelas").isNotNull())
    per_band = p.groupBy(
        installment_band(F.col("total_parcelas")).alias("faixa_parcelamento"),
        installment_band_order(F.col("total_parcelas")).alias("_ord"),
    ).agg(
        F.count(F.lit(1)).alias("total_transacoes"),
        total(amount()).alias("gasto_total_brl"),
        mean(amount()).alias("ticket_medio"),
    )
    # At most five rows reach this window.
    with_all = per_band.withColumn("_all", F.sum("total_transacoes").over(Window.partitionBy()))
    return (
        with_all.select(
            "faixa_parcelamento", "total_transacoes", "gasto_total_brl", "ticket_medio",
            percent_half_up("total_transacoes", "_all").alias("pct_transacoes"), "_ord",
        )
        .orderBy("_ord")
        .drop("_ord")
    )


def weekday_profile(t: DataFrame) -> DataFrame:
    """Purchase count, total and mean per weekday of the purchase date, Monday first."""
    return (
        _purchases(t)
        .groupBy("dia_semana")
        .agg(
            F.count(F.lit(1)).alias("total_transacoes"),
            total(amount()).alias("gasto_total_brl"),
            mean(amount()).alias("ticket_medio"),
        )
        .orderBy(weekday_order(F.col("dia_semana")))
    )


def refunds(t: DataFrame) -> DataFrame:
    """Refunds and credits per holder name and category: count, |total|, first and last date."""
    return (
        t.where(is_refund())
        .groupBy("nome_titular", F.col("categoria").alias("nome_categoria"))
        .agg(
            F.count(F.lit(1)).alias("qtd_estornos"),
            F.sum(F.abs(amount())).cast(TOTAL).alias("total_estornado_brl"),
            F.min("data_compra").alias("primeiro_estorno"),
            F.max("data_compra").alias("ultimo_estorno"),
        )
        .orderBy(F.desc("total_estornado_brl"), "nome_titular", "nome_categoria")
    )


def international_spend(t: DataFrame) -> DataFrame:
    """International purchases (valor_usd > 0) per holder name and category."""
    return (
        t.where(F.col("valor_usd") > 0)
        .groupBy("nome_titular", F.col("categoria").alias("nome_categoria"))
        .agg(
            F.count(F.lit(1)).alias("qtd_transacoes"),
            total(F.col("valor_usd")).alias("total_usd"),
            total(amount()).alias("total_brl"),
            mean(F.col("cotacao")).alias("cotacao_media"),
        )
        .orderBy(F.desc_nulls_first("total_brl"), "nome_titular", "nome_categoria")
    )


_COUNT_KPIS = {"total_transacoes", "total_titulares", "total_categorias", "total_estabelecimentos", "dias_com_transacao"}

KPI_COLUMNS = [
    "total_transacoes", "total_titulares", "total_categorias", "total_estabelecimentos",
    "dias_com_transacao", "receita_bruta_brl", "total_estornos_brl", "saldo_liquido_brl",
    "ticket_medio_brl", "maior_compra_brl", "inicio_periodo", "fim_periodo",
]


def _kpi_row(t: DataFrame, distinct) -> DataFrame:
    return t.agg(
        F.count(F.lit(1)).alias("total_transacoes"),
        distinct("nome_titular", "final_cartao").alias("total_titulares"),
        distinct("categoria").alias("total_categorias"),
        distinct("descricao").alias("total_estabelecimentos"),
        distinct("data_compra").alias("dias_com_transacao"),
        F.sum(F.when(is_purchase(), amount())).cast(TOTAL).alias("receita_bruta_brl"),
        refunds_abs().alias("total_estornos_brl"),
        total(amount()).alias("saldo_liquido_brl"),
        mean(F.when(is_purchase(), amount())).alias("ticket_medio_brl"),
        F.max(amount()).alias("maior_compra_brl"),
        F.min("data_compra").alias("inicio_periodo"),
        F.max("data_compra").alias("fim_periodo"),
        F.count(F.when(is_purchase(), amount())).alias("_n_pos"),
    )


def overall_kpis(t: DataFrame) -> DataFrame:
    """Twelve headline figures over all transactions, as one typed row."""
    row = _kpi_row(t, lambda *c: F.countDistinct(*c))
    return row.select(*[F.col(c).cast("long").alias(c) if c in _COUNT_KPIS else F.col(c) for c in KPI_COLUMNS])


def overall_kpis_approx(t: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Headline figures with HyperLogLog distinct counts; the other figures are exact.

    The four sketches are computed over one exploded stream, one sketch per
    group, so no single aggregation buffer holds four large sketches.
    """
    exact = overall_kpis(t.limit(0)).schema  # column types of the exact row
    wide = _kpi_row(t, lambda *c: F.lit(None).cast("long")).drop(*_SKETCHED).first().asDict()
    kinds = F.explode(F.array(
        F.struct(F.lit("total_titulares").alias("k"), F.xxhash64("nome_titular", "final_cartao").alias("v")),
        F.struct(F.lit("total_categorias").alias("k"), F.xxhash64("categoria").alias("v")),
        F.struct(F.lit("total_estabelecimentos").alias("k"), F.xxhash64("descricao").alias("v")),
        F.struct(F.lit("dias_com_transacao").alias("k"), F.xxhash64("data_compra").alias("v")),
    ))
    sketches = t.select(kinds.alias("s")).groupBy("s.k").agg(F.approx_count_distinct("s.v", rsd).alias("n"))
    wide.update({k: 0 for k in _SKETCHED})
    for r in sketches.collect():
        wide[r["k"]] = r["n"]
    row = tuple(wide.get(c) for c in KPI_COLUMNS)
    return t.sparkSession.createDataFrame([row], exact)


_SKETCHED = ["total_titulares", "total_categorias", "total_estabelecimentos", "dias_com_transacao"]


def overall_kpis_long(t: DataFrame) -> DataFrame:
    """The twelve figures as (KPI, Valor) text rows: plain digits, two decimals, ISO dates."""
    row = _kpi_row(t, lambda *c: F.countDistinct(*c))
    texts = []
    for c in KPI_COLUMNS:
        if c in _COUNT_KPIS:
            texts.append(F.col(c).cast("long").cast("string").alias(c))
        elif c == "ticket_medio_brl":
            texts.append(cents_half_up_mean("receita_bruta_brl", "_n_pos").cast("string").alias(c))
        elif c in ("inicio_periodo", "fim_periodo"):
            texts.append(F.date_format(F.col(c), "yyyy-MM-dd").alias(c))
        else:
            texts.append(F.col(c).cast(TOTAL).cast("string").alias(c))
    return row.select(*texts).unpivot([], KPI_COLUMNS, "KPI", "Valor")
