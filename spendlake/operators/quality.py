"""Data-quality checks over the warehouse and the load summary.

Pass/fail checks ("expect 0") and informational figures. ``quality_report``
runs all ten into (Check, Resultado, Status) rows: a check that raises gets
status ERRO with the error text while the others still run.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.constants import UNCATEGORIZED
from spendlake.operators.dimensions import (
    DIM_CARDHOLDER,
    DIM_CATEGORY,
    DIM_DATE,
    DIM_MERCHANT,
    FACTS,
    ID_COLUMN,
    category_id,
)
from spendlake.operators.measures import TOTAL, amount, is_purchase, is_refund

DEFAULT_YEARS = (2025, 2026)

_KEY_CHECK = {
    DIM_DATE: "check_missing_date_key",
    DIM_CARDHOLDER: "check_missing_holder_key",
    DIM_CATEGORY: "check_missing_category_key",
    DIM_MERCHANT: "check_missing_merchant_key",
}


def _orphans(star: dict[str, DataFrame], dim: str) -> DataFrame:
    """Facts whose key is NULL or has no row in the dimension."""
    return _orphan_counts(star, [dim]).select(F.col(_KEY_CHECK[dim]).alias("n"))


def _orphan_counts(star: dict[str, DataFrame], dims: list[str]) -> DataFrame:
    """One row with the number of orphan facts for each dimension.

    Facts are counted by key before they meet the dimensions, so that only keys are moved, and a frequent key as few rows.
    """
    used = F.explode(F.array(*[F.struct(F.lit(d).alias("dim"), F.col(ID_COLUMN[d]).cast("long").alias("id")) for d in dims]))
    facts = star[FACTS].select(used.alias("k")).groupBy("k.dim", "k.id").agg(F.count(F.lit(1)).alias("facts"))
    known = reduce(DataFrame.unionByName, [
        star[d].select(F.lit(d).alias("dim"), F.col(ID_COLUMN[d]).cast("long").alias("id")) for d in dims
    ])
    orphans = facts.join(known, ["dim", "id"], "left_anti")
    return orphans.agg(*[
        F.coalesce(F.sum(F.when(F.col("dim") == d, F.col("facts"))), F.lit(0)).cast("long").alias(_KEY_CHECK[d]) for d in dims
    ])


def check_missing_date_key(star: dict[str, DataFrame]) -> DataFrame:
    """Facts whose id_data is NULL or matches no date row; expected 0."""
    return _orphans(star, DIM_DATE)


def check_missing_holder_key(star: dict[str, DataFrame]) -> DataFrame:
    """Facts whose id_titular is NULL or matches no cardholder row; expected 0."""
    return _orphans(star, DIM_CARDHOLDER)


def check_missing_category_key(star: dict[str, DataFrame]) -> DataFrame:
    """Facts whose id_categoria is NULL or matches no category row; expected 0."""
    return _orphans(star, DIM_CATEGORY)


def check_missing_merchant_key(star: dict[str, DataFrame]) -> DataFrame:
    """Facts whose id_estabelecimento is NULL or matches no merchant row; expected 0."""
    return _orphans(star, DIM_MERCHANT)


def check_uncategorized(t: DataFrame) -> DataFrame:
    """Transactions in exactly 'Não Categorizado'; informational."""
    return t.agg(F.count_if(F.col("categoria") == UNCATEGORIZED).cast("long").alias("n"))


def check_zero_amounts(t: DataFrame) -> DataFrame:
    """Transactions whose valor_brl is 0 or NULL; informational."""
    return t.agg(F.count_if(F.coalesce(amount(), F.lit(0)) == 0).cast("long").alias("n"))


def check_date_range(t: DataFrame, ano_min: int = DEFAULT_YEARS[0], ano_max: int = DEFAULT_YEARS[1]) -> DataFrame:
    """Distinct purchase dates (date-dimension rows) outside [ano_min, ano_max]; expected 0."""
    y = F.year("data_compra")
    return (
        t.where((y < ano_min) | (y > ano_max))
        .agg(F.countDistinct("data_compra").cast("long").alias("n"))
    )


DUPLICATE_KEY = ["data_compra", "nome_titular", "final_cartao", "descricao", "valor_brl"]


def duplicate_fact_groups(t: DataFrame) -> DataFrame:
    """Groups of transactions sharing date, card, merchant and amount() (NULL amounts together).

    Distinct values are counted where they first occur in the sorted group, so each transaction is shuffled once.
    """

    def first_seen(c: str) -> Column:
        before = F.lag(c).over(Window.partitionBy(*DUPLICATE_KEY).orderBy(c))
        return (F.col(c).isNotNull() & ~F.col(c).eqNullSafe(before)).alias(f"_new_{c}")

    return (
        t.select(*DUPLICATE_KEY, first_seen("arquivo_origem"), first_seen("num_parcela"))
        .groupBy(*DUPLICATE_KEY)
        .agg(
            F.count(F.lit(1)).alias("linhas"),
            F.count_if("_new_arquivo_origem").alias("arquivos"),
            F.count_if("_new_num_parcela").alias("parcelas_distintas"),
        )
        .where(F.col("linhas") > 1)
        .select(*DUPLICATE_KEY, *[F.col(c).cast("long").alias(c) for c in ("linhas", "arquivos", "parcelas_distintas")])
    )


def check_duplicates(t: DataFrame) -> DataFrame:
    """Number of duplicate groups (not surplus rows); expected 0."""
    groups = t.groupBy(*DUPLICATE_KEY).agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1)
    return groups.agg(F.count(F.lit(1)).cast("long").alias("n"))


def check_source_files(t: DataFrame) -> DataFrame:
    """Distinct source files among the transactions; informational."""
    return t.agg(F.countDistinct("arquivo_origem").cast("long").alias("n"))


def check_min_purchase(t: DataFrame) -> DataFrame:
    """Smallest positive valor_brl; NULL when there is none; informational."""
    return t.agg(F.min(F.when(is_purchase(), amount())).cast("decimal(15,2)").alias("valor"))


CHECK_LABELS = [
    ("Fato sem id_data (FK órfã)", "check_missing_date_key", True),
    ("Fato sem id_titular (FK órfã)", "check_missing_holder_key", True),
    ("Fato sem id_categoria (FK órfã)", "check_missing_category_key", True),
    ("Fato sem id_estabelecimento (FK órfã)", "check_missing_merchant_key", True),
    ("Categoria 'Não Categorizado' presente", "check_uncategorized", False),
    ("Transações com valor_brl zerado ou nulo", "check_zero_amounts", False),
    ("Datas fora do intervalo esperado (2025-2026)", "check_date_range", True),
    ("Duplicatas exatas na fato (mesma data+titular+estabelec+valor)", "check_duplicates", True),
    ("Arquivos CSV carregados (distintos)", "check_source_files", False),
    ("Menor valor_brl em transações positivas (sanidade)", "check_min_purchase", False),
]


def _status(value, expect_zero: bool) -> str:
    return ("OK" if value == 0 else "FALHA") if expect_zero else "INFO"


def _text(value) -> str | None:
    if value is None:
        return None
    if hasattr(value, "quantize"):
        return f"{value:.2f}"
    return str(value)


def run_checks(spark: SparkSession, checks: list[tuple[str, Callable[[], DataFrame], bool]]) -> DataFrame:
    """Run each check as its own small job; an exception marks only that check ERRO."""
    rows = []
    for label, make, expect_zero in checks:
        try:
            value = make().first()[0]
            rows.append((label, _text(value), _status(value, expect_zero)))
        except Exception as exc:  # a failing check must not stop the others
            rows.append((label, str(exc), "ERRO"))
    return spark.createDataFrame(rows, "Check string, Resultado string, Status string")


def fact_checks(star: dict[str, DataFrame]) -> DataFrame:
    """The checks on single transactions in one pass over the facts.

    Facts carry the default category's id, so no name has to be joined back.
    """
    return star[FACTS].agg(
        F.count_if(F.col("id_categoria") == category_id(F.lit(UNCATEGORIZED))).cast("long").alias("check_uncategorized"),
        F.count_if(F.coalesce(amount(), F.lit(0)) == 0).cast("long").alias("check_zero_amounts"),
        F.countDistinct("arquivo_origem").cast("long").alias("check_source_files"),
        F.min(F.when(is_purchase(), amount())).cast("decimal(15,2)").alias("check_min_purchase"),
    )


def dimension_date_range(star: dict[str, DataFrame], ano_min: int = DEFAULT_YEARS[0], ano_max: int = DEFAULT_YEARS[1]) -> DataFrame:
    """``check_date_range`` read from the date dimension."""
    outside = ~F.col("ano").between(ano_min, ano_max)
    return star[DIM_DATE].agg(F.count_if(outside).cast("long").alias("check_date_range"))


def fact_duplicates(star: dict[str, DataFrame]) -> DataFrame:
    """``check_duplicates`` by the facts' own keys."""
    groups = star[FACTS].groupBy("id_data", "id_titular", "id_estabelecimento", "valor_brl").agg(F.count(F.lit(1)).alias("c"))
    return groups.agg(F.count_if(F.col("c") > 1).cast("long").alias("check_duplicates"))


def quality_report(t: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """The ten checks as (Check, Resultado, Status) rows.

    The checks run fused on the warehouse's tables (one job for missing keys,
    one over the facts, one over the date dimension, one for duplicate groups). If a fused job
    fails, its checks are rerun one by one, those on transactions with ``t``,
    so that only the failing check is marked ERRO.
    """
    single = {
        "check_missing_date_key": lambda: check_missing_date_key(star),
        "check_missing_holder_key": lambda: check_missing_holder_key(star),
        "check_missing_category_key": lambda: check_missing_category_key(star),
        "check_missing_merchant_key": lambda: check_missing_merchant_key(star),
        "check_uncategorized": lambda: check_uncategorized(t),
        "check_zero_amounts": lambda: check_zero_amounts(t),
        "check_date_range": lambda: check_date_range(t),
        "check_duplicates": lambda: check_duplicates(t),
        "check_source_files": lambda: check_source_files(t),
        "check_min_purchase": lambda: check_min_purchase(t),
    }
    fused_jobs = [
        lambda: _orphan_counts(star, list(_KEY_CHECK)),
        lambda: fact_checks(star),
        lambda: dimension_date_range(star),
        lambda: fact_duplicates(star),
    ]
    values: dict[str, object] = {}
    for job in fused_jobs:
        try:
            values.update(job().first().asDict())
        except Exception:  # the checks of a failed job are rerun one by one below
            pass
    rows = []
    for label, name, expect_zero in CHECK_LABELS:
        if name in values:
            rows.append((label, _text(values[name]), _status(values[name], expect_zero)))
        else:
            rows.append(tuple(run_checks(t.sparkSession, [(label, single[name], expect_zero)]).first()))
    return t.sparkSession.createDataFrame(rows, "Check string, Resultado string, Status string")


def quality_passed(report: DataFrame) -> bool:
    """True when no check is FALHA or ERRO."""
    return report.where(F.col("Status").isin("FALHA", "ERRO")).limit(1).count() == 0


LOAD_SUMMARY_SCHEMA = (
    "total_transacoes bigint, total_datas bigint, total_titulares bigint, total_categorias bigint, "
    "total_estabelecimentos bigint, soma_compras_brl decimal(25,2), soma_estornos_brl decimal(25,2), "
    "periodo_inicio date, periodo_fim date, fatos_sem_data bigint, fatos_sem_titular bigint"
)


def load_summary(star: dict[str, DataFrame]) -> DataFrame:
    """Eleven post-load figures: table sizes, purchase and (signed) refund sums, date span, NULL keys.

    Each table is aggregated once; only the resulting scalars reach the driver.
    """
    facts = star[FACTS]
    f = facts.agg(
        F.count(F.lit(1)).alias("total_transacoes"),
        F.round(F.sum(F.when(is_purchase(), amount())), 2).cast(TOTAL).alias("soma_compras_brl"),
        F.round(F.sum(F.when(is_refund(), amount())), 2).cast(TOTAL).alias("soma_estornos_brl"),
        F.count_if(F.col("id_data").isNull()).alias("fatos_sem_data"),
        F.count_if(F.col("id_titular").isNull()).alias("fatos_sem_titular"),
    ).first()
    d = star[DIM_DATE].agg(F.count(F.lit(1)), F.min("data"), F.max("data")).first()
    sizes = [star[name].count() for name in (DIM_CARDHOLDER, DIM_CATEGORY, DIM_MERCHANT)]
    row = (
        f["total_transacoes"], d[0], *sizes, f["soma_compras_brl"], f["soma_estornos_brl"], d[1], d[2],
        f["fatos_sem_data"], f["fatos_sem_titular"],
    )
    return facts.sparkSession.createDataFrame([row], LOAD_SUMMARY_SCHEMA)
