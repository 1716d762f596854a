"""Star schema: four insert-only dimensions and the transaction fact table.

Surrogate keys are derived from the natural key, so facts resolve their keys
with a projection instead of four joins, and every load (full or incremental)
gives a key the same id:

* ``id_data``: the date as ``yyyyMMdd``;
* ``id_titular``, ``id_categoria``, ``id_estabelecimento``: 64-bit xxhash of
  the cleaned natural key. ``check_unique_ids`` verifies there is no
  collision before a dimension is written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.dates import calendar_columns

DIM_DATE = "dim_data"
DIM_CARDHOLDER = "dim_titular"
DIM_CATEGORY = "dim_categoria"
DIM_MERCHANT = "dim_estabelecimento"
FACTS = "fato_transacao"


def date_id(d: Column) -> Column:
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def cardholder_id(name: Column, card: Column) -> Column:
    return F.xxhash64(name, card)


def category_id(name: Column) -> Column:
    return F.xxhash64(name)


def merchant_id(name: Column) -> Column:
    return F.xxhash64(name)


def dim_date(t: DataFrame) -> DataFrame:
    """One row per purchase date that occurs, with calendar attributes."""
    d = t.select(F.col("data_compra").alias("data")).distinct()
    cal = calendar_columns(F.col("data"))
    return d.select(date_id(F.col("data")).alias("id_data"), "data", *[c.alias(n) for n, c in cal.items()])


def dim_cardholder(t: DataFrame) -> DataFrame:
    """One row per (holder name, card digits): one per card."""
    d = t.select("nome_titular", "final_cartao").distinct()
    return d.select(cardholder_id(F.col("nome_titular"), F.col("final_cartao")).alias("id_titular"), "nome_titular", "final_cartao")


def dim_category(t: DataFrame) -> DataFrame:
    """One row per distinct category name (exact text)."""
    d = t.select(F.col("categoria").alias("nome_categoria")).where(F.col("nome_categoria").isNotNull()).distinct()
    return d.select(category_id(F.col("nome_categoria")).alias("id_categoria"), "nome_categoria")


def dim_merchant(t: DataFrame) -> DataFrame:
    """One row per distinct merchant descriptor (already upper-cased)."""
    d = t.select(F.col("descricao").alias("nome_estabelecimento")).where(F.col("nome_estabelecimento").isNotNull()).distinct()
    return d.select(merchant_id(F.col("nome_estabelecimento")).alias("id_estabelecimento"), "nome_estabelecimento")


def fact_table(t: DataFrame, line_cols: list[str] | None = None) -> DataFrame:
    """One fact per clean transaction (identical lines are all kept), keys resolved by projection.

    ``line_cols`` identify the source line (file and line or record number);
    they feed ``id_transacao``, and the line number is kept as
    ``linha_origem`` so every fact traces back to its statement line.
    """
    line_cols = line_cols or [c for c in ("arquivo_origem", "linha") if c in t.columns]
    number = next((c for c in ("linha", "registro") if c in t.columns), None)
    line_no = F.col(number).cast("int") if number else F.lit(None).cast("int")
    return t.select(
        F.xxhash64(*[F.col(c) for c in line_cols]).alias("id_transacao"),
        date_id(F.col("data_compra")).alias("id_data"),
        cardholder_id(F.col("nome_titular"), F.col("final_cartao")).alias("id_titular"),
        category_id(F.col("categoria")).alias("id_categoria"),
        merchant_id(F.col("descricao")).alias("id_estabelecimento"),
        "valor_brl", "valor_usd", "cotacao",
        F.col("parcela").alias("parcela_texto"),
        "num_parcela", "total_parcelas", "arquivo_origem",
        line_no.alias("linha_origem"),
    )


def build_star(t: DataFrame) -> dict[str, DataFrame]:
    """The five warehouse tables of a set of clean transactions."""
    return {
        DIM_DATE: dim_date(t),
        DIM_CARDHOLDER: dim_cardholder(t),
        DIM_CATEGORY: dim_category(t),
        DIM_MERCHANT: dim_merchant(t),
        FACTS: fact_table(t),
    }


ID_COLUMN = {
    DIM_DATE: "id_data",
    DIM_CARDHOLDER: "id_titular",
    DIM_CATEGORY: "id_categoria",
    DIM_MERCHANT: "id_estabelecimento",
}


def check_unique_ids(new: dict[str, DataFrame], known: dict[str, DataFrame] | None = None) -> None:
    """Fail when two natural keys share a surrogate id (a hash collision).

    ``new`` holds keys that a load adds to each dimension, ``known`` the dimensions they are added to. All dimensions are
    checked in one job, and only ids of new keys are counted.
    """
    ids = []
    for dim, rows in new.items():
        key = ID_COLUMN[dim]
        ids.append(rows.select(F.lit(dim).alias("dim"), F.col(key).cast("long").alias("id")))
        if known:
            met = known[dim].join(rows.select(key), key, "left_semi")
            ids.append(met.select(F.lit(dim).alias("dim"), F.col(key).cast("long").alias("id")))
    clash = reduce(DataFrame.unionByName, ids).groupBy("dim", "id").count().where("count > 1").limit(1).collect()
    if clash:
        raise ValueError(f"surrogate id collision in {ID_COLUMN[clash[0]['dim']]}: {clash[0]['id']}")


def transactions_view(star: dict[str, DataFrame]) -> DataFrame:
    """Facts joined back to their four dimensions, with natural keys instead of ids.

    Dimensions are joined by id; Spark's adaptive execution turns a join into
    a broadcast when a dimension turns out small and splits a hot fact key
    (a merchant holding much of the data) across tasks otherwise. Ids are
    unique; saying so lets Spark leave out the join with a dimension of which
    a query uses no column.
    """
    view = star[FACTS]
    for dim, key in ID_COLUMN.items():
        view = view.join(star[dim].dropDuplicates([key]), key, "left")
    return view


def fact_transactions(t: DataFrame) -> DataFrame:
    """Facts joined back to dimensions: natural keys, amounts and installment columns, no ids."""
    v = transactions_view(build_star(t))
    return v.select(
        "data", "nome_titular", "final_cartao", "nome_categoria", "nome_estabelecimento",
        "valor_brl", "valor_usd", "cotacao", "parcela_texto", "num_parcela", "total_parcelas", "arquivo_origem",
    )


def as_transactions(view: DataFrame, passthrough: list[str] | None = None) -> DataFrame:
    """A transactions view in the clean-transaction column names reports expect, and the ``passthrough`` columns as they are."""
    cal = calendar_columns(F.col("data"))
    return view.select(
        "arquivo_origem",
        F.col("data").alias("data_compra"),
        "nome_titular", "final_cartao",
        F.col("nome_categoria").alias("categoria"),
        F.col("nome_estabelecimento").alias("descricao"),
        F.col("parcela_texto").alias("parcela"),
        "valor_usd", "cotacao", "valor_brl", "num_parcela", "total_parcelas",
        *[c.alias(n) for n, c in cal.items()],
        *(passthrough or []),
    )
