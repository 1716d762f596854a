"""Whole statements: those that never arrived, and each account's balance from one to the next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.amounts import MONEY, parse_amount
from spendlake.functions.statement_names import account, closing_date, first_of_month
from spendlake.functions.text import clean_text
from spendlake.operators.cleaning import LINE_KEY, dedupe_lines, is_bill_payment, normalize_merchant
from spendlake.operators.measures import TOTAL
from spendlake.sources.statement_files import base_name


def missing_statements(rows: DataFrame, files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Months without a statement between an account's first and last, with the closing dates around them.

    Only names count: of landed lines, of offered files and of files loaded earlier.
    """
    names = [rows.select("arquivo_origem"), files.select(base_name(F.col("path")).alias("arquivo_origem")), manifest.select("arquivo_origem")]
    name = F.col("arquivo_origem")
    closed = reduce(DataFrame.unionByName, [n.distinct() for n in names]).select(account(name).alias("conta"), closing_date(name).alias("dia"))
    months = closed.where("conta is not null").groupBy("conta", first_of_month(F.col("dia")).alias("mes")).agg(
        F.min("dia").alias("primeiro"), F.max("dia").alias("ultimo")
    )
    order = Window.partitionBy("conta").orderBy("mes")
    pairs = months.select(
        "conta", "mes", F.col("ultimo").alias("fechamento_anterior"),
        F.lead("mes").over(order).alias("seguinte"), F.lead("primeiro").over(order).alias("fechamento_seguinte"),
    )
    gap = F.sequence(F.add_months("mes", F.lit(1)), F.add_months("seguinte", F.lit(-1)), F.expr("interval 1 month"))
    return pairs.where(F.months_between("seguinte", "mes") > 1).select(
        "conta", F.explode(gap).alias("mes"), "fechamento_anterior", "fechamento_seguinte"
    )


def account_balances(rows: DataFrame) -> DataFrame:
    """Each account's statements with charges, credits, bill payments and what remains owed afterwards.

    Every landed line counts once, also those that cleaning removes, since they were billed. Amounts that are no numbers
    count as 0.
    """
    lines = dedupe_lines(rows.select(*LINE_KEY, "descricao", "valor_brl"))
    name = F.col("arquivo_origem")
    lines = lines.select(
        account(name).alias("conta"), closing_date(name).alias("data_fechamento"),
        F.coalesce(parse_amount(F.col("valor_brl"), MONEY), F.lit(0)).alias("valor"),
        is_bill_payment(normalize_merchant(clean_text(F.col("descricao")))).alias("pagamento"),
    ).where("conta is not null")
    valor, billed = F.col("valor"), ~F.col("pagamento")

    def summed(condition, value):
        return F.sum(F.when(condition, value).otherwise(0)).cast(TOTAL)

    statements = lines.groupBy("conta", "data_fechamento").agg(
        summed(billed & (valor > 0), valor).alias("cobrancas"),
        summed(billed & (valor < 0), -valor).alias("creditos"),
        summed(~billed, -valor).alias("pagamentos"),
    )
    change = F.col("cobrancas") - F.col("creditos") - F.col("pagamentos")
    so_far = Window.partitionBy("conta").orderBy("data_fechamento").rowsBetween(Window.unboundedPreceding, 0)
    balance = F.sum(change).over(so_far)
    return statements.select("*", (balance - change).cast(TOTAL).alias("saldo_anterior"), balance.cast(TOTAL).alias("saldo"))
