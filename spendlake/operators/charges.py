"""Reviews of single charges: refunds and their purchases, standing charges, outliers, and installments still to come.

All functions take clean transactions. Those that need them twice keep the few columns in use in the cluster's shared
scratch space instead of cleaning the lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.statement_names import closing_date, first_of_month
from spendlake.operators.analysis import PLAN_KEY
from spendlake.operators.measures import TOTAL, amount, is_purchase, is_refund, total
from spendlake.operators.median import quartiles
from spendlake.session import stored

CARD = ["nome_titular", "final_cartao"]
CARD_MERCHANT = [*CARD, "descricao"]


def refund_purchase_match(t: DataFrame) -> DataFrame:
    """Each refund with the purchase it most likely reverses.

    That is the latest purchase of the same card and merchant, on or before the refund's day, of at least the refunded
    amount; of several on that day, the smallest. Refunds without one keep NULLs.

    No refund meets all purchases of a busy merchant. Each card and merchant is first reduced to its largest purchase of
    every day, a list bounded by the calendar, in which a refund finds its day. A window over the refunds and purchases
    of that day, from the largest amount down, then carries the last purchase seen to each refund.
    """
    t = stored(t.where(is_purchase() | is_refund()).select("arquivo_origem", "linha", *CARD_MERCHANT, "data_compra", "valor_brl"), "charges")
    purchases = t.where(is_purchase()).select(*CARD_MERCHANT, F.col("data_compra").alias("dia"), F.col("valor_brl").alias("valor"))
    refunds = t.where(is_refund()).withColumn("valor", -F.col("valor_brl"))

    largest = purchases.groupBy(*CARD_MERCHANT, "dia").agg(F.max("valor").alias("maior"))
    days = largest.groupBy(*CARD_MERCHANT).agg(F.collect_list(F.struct("dia", "maior")).alias("dias"))
    fits = F.filter("dias", lambda d: (d["dia"] <= F.col("data_compra")) & (d["maior"] >= F.col("valor")))
    dated = refunds.join(days, CARD_MERCHANT, "left").withColumn("dia", F.array_max(F.transform(fits, lambda d: d["dia"])))

    line = F.struct("arquivo_origem", "linha", "data_compra")
    searched = dated.where("dia is not null")
    both = searched.select(*CARD_MERCHANT, "dia", "valor", line.alias("estorno")).unionByName(
        purchases.distinct(), allowMissingColumns=True
    )
    downwards = Window.partitionBy(*CARD_MERCHANT, "dia").orderBy(F.desc("valor"), F.col("estorno").isNotNull())
    last = F.last(F.when(F.col("estorno").isNull(), F.col("valor")), ignorenulls=True).over(downwards.rowsBetween(Window.unboundedPreceding, 0))
    found = both.withColumn("valor_compra", last).where("estorno is not null").select("estorno.*", *CARD_MERCHANT, "dia", "valor", "valor_compra")
    alone = dated.where("dia is null").select("arquivo_origem", "linha", "data_compra", *CARD_MERCHANT, "dia", "valor")
    return found.unionByName(alone, allowMissingColumns=True).select(
        "arquivo_origem", "linha", *CARD_MERCHANT,
        F.col("data_compra").alias("data_estorno"),
        F.col("valor").cast("decimal(15,2)").alias("valor_estorno"),
        F.col("dia").alias("data_compra"),
        "valor_compra",
        F.date_diff("data_compra", "dia").alias("dias"),
    )


def international_cost(lines: DataFrame) -> DataFrame:
    """International purchases of a card, day and merchant with the fees charged for them, which cleaning drops.

    ``lines`` are those the fee rule decides on (``cleaning.live_lines``). A card's local purchase at the same merchant on
    the same day cannot be told from a fee and counts as one.
    """
    abroad = F.coalesce(F.col("valor_usd") > 0, F.lit(False))
    fee = ~abroad & (F.coalesce("valor_usd", F.lit(0)) == 0) & is_purchase()
    zero = F.lit(0).cast(TOTAL)
    groups = lines.groupBy(*CARD, "data_compra", "descricao").agg(
        F.count_if(abroad).alias("compras"),
        total(F.when(abroad, F.col("valor_usd"))).alias("total_usd"),
        F.coalesce(total(F.when(abroad, amount())), zero).alias("compra_brl"),
        F.count_if(fee).alias("taxas"),
        F.coalesce(total(F.when(fee, amount())), zero).alias("taxa_brl"),
    )
    bought, fees = F.col("compra_brl"), F.col("taxa_brl")
    return groups.where("compras > 0").select(
        "*",
        (bought + fees).cast(TOTAL).alias("custo_brl"),
        F.when(bought != 0, 100 * fees.cast("double") / bought.cast("double")).alias("pct_taxa"),
    )


def recurring_charges(t: DataFrame, meses_minimos: int = 3) -> DataFrame:
    """Unbroken runs of at least ``meses_minimos`` months in which a merchant charged a card, installments aside.

    Charges are summed by month first, so that splitting the months at their gaps only handles one row a month.
    """
    months = t.where(is_purchase() & (F.col("total_parcelas") == 1)).groupBy(*CARD_MERCHANT, "ano", "mes").agg(
        F.count(F.lit(1)).alias("n"), F.sum("valor_brl").alias("soma"), F.min("valor_brl").alias("menor"), F.max("valor_brl").alias("maior")
    )
    number = F.col("ano") * 12 + F.col("mes")
    order = Window.partitionBy(*CARD_MERCHANT).orderBy("ano", "mes")
    # Month number and rank grow alike until a month is missing.
    runs = months.withColumn("serie", number - F.row_number().over(order)).groupBy(*CARD_MERCHANT, "serie").agg(
        F.min(F.make_date("ano", "mes", F.lit(1))).alias("mes_inicio"),
        F.max(F.make_date("ano", "mes", F.lit(1))).alias("mes_fim"),
        F.count(F.lit(1)).cast("int").alias("meses"),
        F.sum("n").alias("cobrancas"),
        total(F.col("soma")).alias("total_brl"),
        F.min("menor").alias("menor_valor"),
        F.max("maior").alias("maior_valor"),
    )
    return runs.where(F.col("meses") >= meses_minimos).drop("serie")


def unusual_purchases(t: DataFrame, fator: int = 3) -> DataFrame:
    """Purchases above their card's third quartile by more than ``fator`` times the distance between its quartiles."""
    purchases = stored(
        t.where(is_purchase()).select("arquivo_origem", "linha", *CARD, "data_compra", "descricao", "valor_brl"), "purchases"
    )
    limits = quartiles(purchases, CARD, "valor_brl").select(
        *CARD, (F.col("q3") + fator * (F.col("q3") - F.col("q1"))).cast("decimal(25,4)").alias("limite")
    )
    return purchases.join(limits, CARD).where(amount() > F.col("limite")).select(*purchases.columns, "limite")


def installment_forecast(t: DataFrame) -> DataFrame:
    """What each card will still be billed, month by month, for installment purchases already made.

    A plan goes on from its last seen installment, one a month. Months up to the newest statement are past: what was
    not seen by then is not expected any more.
    """
    month = first_of_month(closing_date(F.col("arquivo_origem")))
    lines = stored(t.select(*PLAN_KEY, "num_parcela", month.alias("mes")).where("mes is not null"), "installments")
    newest = lines.agg(F.max("mes")).first()[0]
    plans = lines.where(is_purchase() & (F.col("total_parcelas") > 1)).groupBy(*PLAN_KEY).agg(
        F.max(F.struct("num_parcela", "mes")).alias("vista")
    )
    past = F.months_between(F.lit(newest).cast("date"), F.col("vista.mes")).cast("int")
    left = F.col("total_parcelas") - F.col("vista.num_parcela")
    due = plans.where(left > past).select(*CARD, "valor_brl", "vista.mes", F.explode(F.sequence(past + 1, left)).alias("k"))
    return due.groupBy(*CARD, F.add_months("mes", F.col("k")).alias("mes_fatura")).agg(
        F.count(F.lit(1)).alias("parcelas"), total(amount()).alias("valor_previsto")
    )


def late_installment_lines(t: DataFrame, meses_minimos: int = 12) -> DataFrame:
    """Installment lines whose statement closed at least ``meses_minimos`` months after the month of purchase."""
    closed = closing_date(F.col("arquivo_origem"))
    months = F.months_between(first_of_month(F.col("data_fechamento")), first_of_month(F.col("data_compra"))).cast("int")
    lines = t.where(F.col("total_parcelas") > 1).withColumn("data_fechamento", closed).withColumn("meses_atraso", months)
    return lines.where(F.col("meses_atraso") >= meses_minimos).select(
        "arquivo_origem", "linha", "data_fechamento", "data_compra", *CARD_MERCHANT, "num_parcela", "total_parcelas", "valor_brl",
        "meses_atraso", (F.col("meses_atraso") - (F.col("num_parcela") - 1)).alias("meses_sem_explicacao"),
    )
