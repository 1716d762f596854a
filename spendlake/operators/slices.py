"""Dashboard datasets for one filter selection (a "slice" of the transactions).

A slice is: holder names in a list AND category names in a list AND purchase
year within an inclusive range. An empty list means no filter on that field;
a reversed range selects nothing. ``slice_transactions`` applies the filter;
the other functions take its output, so one slice can be persisted by the
caller and shared by every dataset of a dashboard refresh.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.constants import MONTH_NAMES
from spendlake.functions.dates import weekday_name, weekday_order
from spendlake.functions.installments import installment_band
from spendlake.operators.measures import TOTAL, amount, is_purchase, mean, refunds_abs, total

SLICE_COLUMNS = [
    "arquivo_origem", "linha", "data_compra", "nome_titular", "final_cartao", "categoria",
    "descricao", "valor_brl", "valor_usd", "total_parcelas",
]


def slice_filter(
    titulares: Iterable[str] | None = None,
    categorias: Iterable[str] | None = None,
    ano_inicio: int | None = None,
    ano_fim: int | None = None,
) -> Column:
    """The slice predicate. A missing year bound means no bound on that side."""
    cond = F.lit(True)
    holders = sorted(set(titulares or []))
    cats = sorted(set(categorias or []))
    if holders:
        cond = cond & F.col("nome_titular").isin(holders)
    if cats:
        cond = cond & F.col("categoria").isin(cats)
    year = F.year("data_compra")
    if ano_inicio is not None:
        cond = cond & (year >= F.lit(int(ano_inicio)))
    if ano_fim is not None:
        cond = cond & (year <= F.lit(int(ano_fim)))
    return cond


def slice_transactions(
    t: DataFrame,
    titulares: Iterable[str] | None = None,
    categorias: Iterable[str] | None = None,
    ano_inicio: int | None = None,
    ano_fim: int | None = None,
) -> DataFrame:
    """Clean transactions inside the slice (defaults: every holder, category and year)."""
    cols = [c for c in SLICE_COLUMNS if c in t.columns]
    return t.where(slice_filter(titulares, categorias, ano_inicio, ano_fim)).select(*cols)


def slice_kpis(s: DataFrame) -> DataFrame:
    """Eight headline figures; an empty slice gives zero counts and NULL amounts."""
    return s.agg(
        F.count(F.lit(1)).alias("total_transacoes"),
        F.countDistinct("nome_titular", "final_cartao").cast("long").alias("total_titulares"),
        F.sum(F.when(is_purchase(), amount())).cast(TOTAL).alias("receita_bruta"),
        refunds_abs().alias("total_estornos"),
        total(amount()).alias("saldo_liquido"),
        mean(F.when(is_purchase(), amount())).alias("ticket_medio"),
        F.max(amount()).alias("maior_compra"),
        F.countDistinct("categoria").cast("long").alias("categorias_ativas"),
    )


def slice_monthly(s: DataFrame) -> DataFrame:
    """Per purchase month: count, net total, purchases, refunds (NULL if none), mean purchase."""
    ano, mes = F.year("data_compra"), F.month("data_compra")
    return (
        s.groupBy(ano.alias("ano"), mes.alias("mes"))
        .agg(
            F.count(F.lit(1)).alias("total_transacoes"),
            total(amount()).alias("gasto_total"),
            F.sum(F.when(is_purchase(), amount())).cast(TOTAL).alias("compras"),
            refunds_abs().alias("estornos"),
            mean(F.when(is_purchase(), amount())).alias("ticket_medio"),
        )
        .select(
            F.make_date("ano", "mes", F.lit(1)).alias("periodo"),
            "ano", "mes",
            F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.col("mes")).alias("nome_mes"),
            "total_transacoes", "gasto_total", "compras", "estornos", "ticket_medio",
        )
        .orderBy("periodo")
    )


def slice_categories(s: DataFrame) -> DataFrame:
    """Purchase count and total per category, all categories, largest first."""
    return (
        s.where(is_purchase())
        .groupBy(F.col("categoria").alias("nome_categoria"))
        .agg(F.count(F.lit(1)).alias("total_transacoes"), total(amount()).alias("gasto_total"))
        .orderBy(F.desc("gasto_total"), "nome_categoria")
    )


def slice_holders(s: DataFrame) -> DataFrame:
    """Purchase count, total and mean per holder name (cards merged), largest first."""
    return (
        s.where(is_purchase())
        .groupBy("nome_titular")
        .agg(F.count(F.lit(1)).alias("total_transacoes"), total(amount()).alias("gasto_total"), mean(amount()).alias("ticket_medio"))
        .orderBy(F.desc("gasto_total"), "nome_titular")
    )


def slice_weekdays(s: DataFrame) -> DataFrame:
    """Purchase count and total per weekday, Monday first."""
    return (
        s.where(is_purchase())
        .groupBy(weekday_name(F.col("data_compra")).alias("dia_semana"))
        .agg(F.count(F.lit(1)).alias("total_transacoes"), total(amount()).alias("gasto_total"))
        .orderBy(weekday_order(F.col("dia_semana")))
    )


def slice_top_merchants(s: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` merchants with the largest purchase totals; ties go to the smaller name."""
    return (
        s.where(is_purchase())
        .groupBy(F.col("descricao").alias("nome_estabelecimento"))
        .agg(F.count(F.lit(1)).alias("total_transacoes"), total(amount()).alias("gasto_total"))
        .orderBy(F.desc("gasto_total"), "nome_estabelecimento")
        .limit(int(n))
    )


def slice_installments(s: DataFrame) -> DataFrame:
    """Purchases with a known installment count per dashboard band, in band order."""
    tp = F.col("total_parcelas")
    return (
        s.where(is_purchase() & tp.isNotNull())
        .groupBy(installment_band(tp, report_labels=False).alias("faixa"))
        .agg(F.count(F.lit(1)).alias("total_transacoes"), total(amount()).alias("gasto_total"), F.min(tp).alias("_min"))
        .orderBy("_min")
        .drop("_min")
    )


def filter_domains(t: DataFrame) -> DataFrame:
    """(lista, valor): distinct holder names, category names and purchase years offered as filters."""
    holders = t.select(F.lit("titulares").alias("lista"), F.col("nome_titular").alias("valor")).distinct()
    cats = t.select(F.lit("categorias").alias("lista"), F.col("categoria").alias("valor")).distinct()
    years = t.select(F.lit("anos").alias("lista"), F.year("data_compra").cast("string").alias("valor")).distinct()
    return holders.unionByName(cats).unionByName(years)


def category_share(s: DataFrame, shown: int = 10, pie: int = 8) -> DataFrame:
    """Top ``shown`` categories by purchases, and each of the top ``pie`` as a share of those ``pie``."""
    top = slice_categories(s).limit(shown)
    # At most ``shown`` rows reach these windows.
    ranked = top.withColumn(
        "posicao", F.row_number().over(Window.orderBy(F.desc("gasto_total"), "nome_categoria")).cast("int")
    )
    in_pie = F.col("posicao") <= pie
    pie_total = F.sum(F.when(in_pie, F.col("gasto_total"))).over(Window.partitionBy())
    return ranked.select(
        "posicao", "nome_categoria", "total_transacoes", "gasto_total",
        F.when(in_pie, F.col("gasto_total").cast("double") * 100 / pie_total.cast("double")).alias("pct_top8"),
    ).orderBy("posicao")


def monthly_series(s: DataFrame) -> DataFrame:
    """Chart series: label like 'Fev/25', purchases, refunds as negatives (0.00 if none), mean, count."""
    m = slice_monthly(s)
    label = F.concat(
        F.substring("nome_mes", 1, 3), F.lit("/"), F.substring(F.col("ano").cast("string"), -2, 2)
    )
    return m.select(
        "periodo",
        label.alias("rotulo"),
        "compras",
        (-F.coalesce(F.col("estornos"), F.lit(0).cast(TOTAL))).cast(TOTAL).alias("estornos_negativos"),
        "ticket_medio",
        "total_transacoes",
    )


def brl_money(c: Column) -> Column:
    """'R$ 1.234,56' (half-to-even to cents); NULL becomes 'R$ —'."""
    text = F.translate(F.format_number(c, 2), ",.", ".,")
    return F.when(c.isNull(), F.lit("R$ —")).otherwise(F.concat(F.lit("R$ "), text))


def brl_count(c: Column) -> Column:
    """'1.234'; NULL becomes '—'."""
    return F.when(c.isNull(), F.lit("—")).otherwise(F.translate(F.format_number(c.cast("long"), 0), ",", "."))


KPI_LABELS = [
    ("Total de Transações", "total_transacoes", brl_count),
    ("Receita Bruta", "receita_bruta", brl_money),
    ("Ticket Médio", "ticket_medio", brl_money),
    ("Total de Estornos", "total_estornos", brl_money),
    ("Titulares Ativos", "total_titulares", brl_count),
    ("Categorias Ativas", "categorias_ativas", brl_count),
    ("Maior Compra", "maior_compra", brl_money),
    ("Saldo Líquido", "saldo_liquido", brl_money),
]


def localized_report(s: DataFrame) -> DataFrame:
    """Headline figures, holder table and category table formatted for Brazilian readers."""
    null = F.lit(None).cast("string")
    k = slice_kpis(s)
    kpi = k.select(
        F.explode(
            F.array(*[F.struct(F.lit(label).alias("nome"), fmt(F.col(col)).alias("valor")) for label, col, fmt in KPI_LABELS])
        ).alias("r")
    ).select(F.lit("kpi").alias("secao"), "r.nome", null.alias("qtd"), "r.valor", null.alias("ticket"))
    holders = slice_holders(s).select(
        F.lit("titular").alias("secao"),
        F.col("nome_titular").alias("nome"),
        brl_count(F.col("total_transacoes")).alias("qtd"),
        brl_money(F.col("gasto_total")).alias("valor"),
        brl_money(F.col("ticket_medio")).alias("ticket"),
    )
    cats = slice_categories(s).select(
        F.lit("categoria").alias("secao"),
        F.col("nome_categoria").alias("nome"),
        brl_count(F.col("total_transacoes")).alias("qtd"),
        brl_money(F.col("gasto_total")).alias("valor"),
        null.alias("ticket"),
    )
    return kpi.unionByName(holders).unionByName(cats)
