"""Precompute dashboard figures for every logged filter selection.

Evaluating each request against the raw transactions would cost
(requests x transactions). Instead:

1. Transactions are pre-aggregated once into *cells* at the grain the filters
   can see (holder, card, category, year [, merchant]) and stored. Map-side
   combining makes hot holders or merchants harmless.
2. Requests are reduced to distinct *signatures* (sorted de-duplicated holder
   list, sorted category list, year range): equal filters are computed once.
3. Signatures that name holders meet only those holders' cells.
4. Signatures that name none meet cells without holders. Sums are kept per
   (category, year). Cards are counted exactly by combining bitmaps. Merchant
   lists are kept per (year range, category) and hold only merchants that can
   reach some request's list (see ``_contenders``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.constants import MAX_PURCHASE_DATE, MIN_PURCHASE_DATE
from spendlake.operators.measures import TOTAL, amount, is_purchase, is_refund
from spendlake.session import stored

RANGE = ["_yf", "_yt"]
SIG = ["_h", "_c", *RANGE]
_MIN_YEAR = int(MIN_PURCHASE_DATE[:4])
_MAX_YEAR = int(MAX_PURCHASE_DATE[:4])
# Cards per bitmap at most half of what one holds, so that each group of cards fits in one.
_CARDS_PER_GROUP = 16_384


def request_signatures(requests: DataFrame) -> DataFrame:
    """request_id, top_n and its normalised filter signature (_h, _c, _yf, _yt).

    Years are cut to those a purchase can have; a missing bound is no bound.
    """
    def norm(c):
        return F.array_sort(F.array_distinct(F.coalesce(F.col(c), F.array().cast("array<string>"))))

    return requests.select(
        "request_id", "top_n",
        norm("holders").alias("_h"),
        norm("categories").alias("_c"),
        F.greatest(F.col("year_from"), F.lit(_MIN_YEAR)).alias("_yf"),
        F.least(F.col("year_to"), F.lit(_MAX_YEAR)).alias("_yt"),
    )


def _years() -> Column:
    """The years of a signature's range; a reversed range has none."""
    return F.when(F.col("_yf") <= F.col("_yt"), F.sequence("_yf", "_yt")).otherwise(F.array().cast("array<int>"))


def _of_holders(sigs: DataFrame, cells: DataFrame) -> DataFrame:
    """(signature, cell) pairs of the signatures that name holders."""
    return (
        sigs.where(F.size("_h") > 0)
        .select(*SIG, F.explode("_h").alias("nome_titular"))
        .join(cells, "nome_titular")
        .where(F.col("ano").between(F.col("_yf"), F.col("_yt")))
        .where((F.size("_c") == 0) | F.array_contains(F.col("_c"), F.col("categoria")))
    )


def _of_all_holders(sigs: DataFrame, cells: DataFrame) -> DataFrame:
    """(signature, cell) pairs of the signatures that name no holder; cells are per (category, year)."""
    free = sigs.where(F.size("_h") == 0).select(*SIG, F.explode(_years()).alias("ano"))
    by_category = free.where(F.size("_c") > 0).withColumn("categoria", F.explode("_c")).join(cells, ["categoria", "ano"])
    return by_category.unionByName(free.where(F.size("_c") == 0).join(cells, "ano"))


def kpi_cells(t: DataFrame) -> DataFrame:
    """Additive KPI measures per (holder, card, category, year)."""
    return t.groupBy("nome_titular", "final_cartao", "categoria", F.year("data_compra").alias("ano")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(is_purchase(), amount())).alias("n_pos"),
        F.sum(F.when(is_purchase(), amount())).alias("sum_pos"),
        F.sum(F.when(is_refund(), F.abs(amount()))).alias("sum_neg"),
        F.sum(amount()).alias("sum_all"),
        F.max(amount()).alias("max_v"),
    )


def _combined() -> list[Column]:
    """The measures of ``kpi_cells``, combined over several cells."""
    sums = [F.sum(c).alias(c) for c in ("n", "n_pos", "sum_pos", "sum_neg", "sum_all")]
    return [*sums, F.max("max_v").alias("max_v")]


def card_bitmaps(cells: DataFrame) -> DataFrame:
    """The cards active in each (category, year), as one bitmap for each group of cards.

    Cards are hashed into groups of about ``_CARDS_PER_GROUP`` and numbered
    within their group, in the order of their names, so that a recomputed task
    gives every card the same number.
    """
    cards = cells.select("nome_titular", "final_cartao").distinct()
    groups = cards.count() // _CARDS_PER_GROUP + 1
    group = F.pmod(F.xxhash64("nome_titular", "final_cartao"), F.lit(groups))
    place = F.row_number().over(Window.partitionBy("_group").orderBy("nome_titular", "final_cartao"))
    # A group has room for 2**32 numbers; those beyond one bitmap's size go to its next bitmap.
    numbered = cards.withColumn("_group", group).withColumn("_card", F.shiftleft("_group", 32) + place)
    active = cells.select("nome_titular", "final_cartao", "categoria", "ano").join(
        numbered.drop("_group"), ["nome_titular", "final_cartao"]
    )
    return active.groupBy("categoria", "ano", F.bitmap_bucket_number("_card").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_card")).alias("_cards")
    )


def dashboard_kpis_per_request(t: DataFrame, requests: DataFrame) -> DataFrame:
    """The eight slice KPIs for every request; an empty slice gives zero counts and NULL amounts."""
    reqs = request_signatures(requests)
    sigs = reqs.select(*SIG).distinct()
    cells = stored(kpi_cells(t), "kpi-cells")
    categories = F.countDistinct("categoria").alias("categories")
    named = _of_holders(sigs, cells).groupBy(*SIG).agg(
        *_combined(), categories, F.countDistinct("nome_titular", "final_cartao").alias("cards")
    )
    cards = (
        _of_all_holders(sigs, card_bitmaps(cells))
        .groupBy(*SIG, "_part").agg(F.bitmap_count(F.bitmap_or_agg("_cards")).alias("_n"))
        .groupBy(*SIG).agg(F.sum("_n").alias("cards"))
    )
    free = _of_all_holders(sigs, cells.groupBy("categoria", "ano").agg(*_combined()))
    free = free.groupBy(*SIG).agg(*_combined(), categories).join(cards, SIG)
    joined = reqs.join(named.unionByName(free), SIG, "left")
    return joined.select(
        "request_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("total_transacoes"),
        F.coalesce("cards", F.lit(0)).cast("long").alias("total_titulares"),
        F.col("sum_pos").cast(TOTAL).alias("receita_bruta"),
        F.col("sum_neg").cast(TOTAL).alias("total_estornos"),
        F.col("sum_all").cast(TOTAL).alias("saldo_liquido"),
        F.when(F.col("n_pos") > 0, F.col("sum_pos").cast("double") / F.col("n_pos")).alias("ticket_medio"),
        F.col("max_v").cast("decimal(15,2)").alias("maior_compra"),
        F.coalesce("categories", F.lit(0)).cast("long").alias("categorias_ativas"),
    )


def merchant_cells(t: DataFrame) -> DataFrame:
    """Purchase count and total per (holder, category, year, merchant)."""
    return (
        t.where(is_purchase())
        .groupBy("nome_titular", "categoria", F.year("data_compra").alias("ano"), "descricao")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(amount()).alias("s"))
    )


def _contenders(sigs: DataFrame, cells: DataFrame, longest: int) -> DataFrame:
    """(year range, category, merchant) sums of the merchants that can enter a list of ``longest``.

    Let f be the ``longest``-th largest sum within one category. That many
    merchants reach f in any selection with this category, so a merchant whose
    sum over all categories is below f is in no such selection's list. All
    other merchants stay, with every category in which they can matter, and
    so their sums are complete. ``all_n`` and ``all_s`` are over all categories.
    """
    ranges = sigs.where(F.size("_h") == 0).select(*RANGE).distinct().select(*RANGE, F.explode(_years()).alias("ano"))
    per_year = cells.groupBy("categoria", "ano", "descricao").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    lists = per_year.join(ranges, "ano").groupBy(*RANGE, "categoria", "descricao").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s")
    )
    ranked = F.row_number().over(Window.partitionBy(*RANGE, "categoria").orderBy(F.desc("s")))
    floors = lists.select(*RANGE, "categoria", "s", ranked.alias("_place")).where(F.col("_place") <= F.lit(longest))
    floors = floors.where(F.col("_place") == longest).select(*RANGE, "categoria", F.col("s").alias("_floor"))
    # One merchant has at most one row for each category here.
    everywhere = Window.partitionBy(*RANGE, "descricao")
    lists = lists.select("*", F.sum("n").over(everywhere).alias("all_n"), F.sum("s").over(everywhere).alias("all_s"))
    return lists.join(floors, [*RANGE, "categoria"], "left").where(
        F.col("_floor").isNull() | (F.col("all_s") >= F.col("_floor"))
    ).drop("_floor")


def _first(df: DataFrame, group: list[str], longest: int) -> DataFrame:
    """The ``longest`` merchants with the largest ``s`` in each group, with their place.

    The literal bound lets Spark keep only the top rows of a group before the
    window's shuffle.
    """
    w = Window.partitionBy(*group).orderBy(F.desc("s"), F.asc("descricao"))
    return df.withColumn("posicao", F.row_number().over(w)).where(F.col("posicao") <= F.lit(longest))


def dashboard_top_merchants_per_request(t: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request's top ``top_n`` merchants by purchase total (ties to the smaller name)."""
    reqs = request_signatures(requests)
    sigs = reqs.select(*SIG).distinct()
    longest = int(reqs.agg(F.max("top_n")).first()[0] or 0)
    cells = stored(merchant_cells(t), "merchant-cells")
    contenders = stored(_contenders(sigs, cells, longest), "contenders")
    free = sigs.where(F.size("_h") == 0)
    in_categories = free.where(F.size("_c") > 0).withColumn("categoria", F.explode("_c")).join(
        contenders, [*RANGE, "categoria"]
    )
    summed = _of_holders(sigs, cells).select(*SIG, "descricao", "n", "s").unionByName(
        in_categories.select(*SIG, "descricao", "n", "s")
    ).groupBy(*SIG, "descricao").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    overall = contenders.select(*RANGE, "descricao", F.col("all_n").alias("n"), F.col("all_s").alias("s")).distinct()
    anywhere = free.where(F.size("_c") == 0).join(_first(overall, RANGE, longest), RANGE)
    ranked = _first(summed, SIG, longest).unionByName(anywhere.select(*SIG, "descricao", "n", "s", "posicao"))
    return (
        reqs.join(ranked, SIG, "inner")
        .where(F.col("posicao") <= F.col("top_n"))
        .select(
            "request_id",
            F.col("posicao").cast("int").alias("posicao"),
            F.col("descricao").alias("nome_estabelecimento"),
            F.col("n").cast("long").alias("total_transacoes"),
            F.col("s").cast(TOTAL).alias("gasto_total"),
        )
    )
