"""What each category will cost in the coming months, and how well that could be foretold lately."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.statement_names import closing_date, first_of_month
from spendlake.operators.measures import TOTAL, amount, is_purchase, total
from spendlake.session import stored

#: Months foretold at a time.
AHEAD = 3
#: A forecast is the mean of this many last months.
SPANS = [1, 2, 3, 6, 12]


def _best_span(errors: dict[dt.date, list[float]], until: dt.date) -> int:
    """The span whose forecasts made up to the month ``until`` were nearest; the last month alone if there are none."""
    made = [e for month, e in errors.items() if month <= until]
    return min(SPANS, key=lambda n: sum(e[SPANS.index(n)] for e in made))


def spend_forecast(t: DataFrame) -> DataFrame:
    """(categoria, mes, real, previsto) for the last three statement months and the three after them.

    A purchase belongs to the month in which its statement closes. The forecast is the mean of a category's last months;
    how many of them count is decided by the errors of earlier forecasts, all categories together. Forecasts of past
    months use only what was known before all three. Without older months they have no rows.
    """
    month = first_of_month(closing_date(F.col("arquivo_origem"))).alias("mes")
    bought = t.where(is_purchase()).select("categoria", "valor_brl", month).where("mes is not null")
    sums = stored(bought.groupBy("categoria", "mes").agg(total(amount()).alias("real")), "category-months")
    first, last = F.min("mes"), F.max("mes")
    oldest, newest, cut, before = sums.agg(first, last, F.add_months(last, -AHEAD), F.add_months(last, -2 * AHEAD)).first()
    months = F.sequence(F.lit(oldest).cast("date"), F.lit(newest).cast("date"), F.expr("interval 1 month"))
    series = sums.select("categoria").distinct().withColumn("mes", F.explode(months)).join(sums, ["categoria", "mes"], "left")
    order = Window.partitionBy("categoria").orderBy("mes")
    real = F.coalesce("real", F.lit(0)).cast(TOTAL)
    series = series.withColumn("real", real).select(
        "categoria", "mes",
        *[F.avg(F.col("real").cast("double")).over(order.rowsBetween(1 - n, 0)).alias(f"media_{n}") for n in SPANS],
        F.array(*[F.lead("real", h).over(order) for h in range(1, AHEAD + 1)]).alias("seguintes"),
    )

    def missed(n: int):
        return F.aggregate("seguintes", F.lit(0.0), lambda sum_, x: sum_ + F.abs(x.cast("double") - F.col(f"media_{n}")))

    # One row for each month of the calendar.
    past = series.groupBy("mes").agg(*[F.sum(missed(n)) for n in SPANS]).collect()
    errors = {month: e for month, *e in past if None not in e}
    tested = F.col("mes") == F.lit(cut).cast("date")
    # Three months ahead of a month were over three months after it.
    foretold = F.when(tested, F.col(f"media_{_best_span(errors, before)}")).otherwise(F.col(f"media_{_best_span(errors, cut)}"))
    return series.where(tested | (F.col("mes") == F.lit(newest).cast("date"))).select(
        "categoria", F.col("mes").alias("ate"), foretold.alias("previsto"), F.posexplode("seguintes").alias("h", "real")
    ).select("categoria", F.add_months("ate", F.col("h") + 1).alias("mes"), "real", "previsto")
