"""Purchase-date parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlake.constants import MAX_PURCHASE_DATE, MIN_PURCHASE_DATE, MONTH_NAMES, WEEKDAY_NAMES
from spendlake.functions.text import is_missing, strip

_DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_purchase_date(raw: Column) -> Column:
    """Day-first ``d/M/yyyy`` text to DATE; NULL when missing, malformed, impossible or out of range."""
    return parse_stripped_date(strip(raw), is_missing(raw))


def parse_stripped_date(text: Column, missing: Column) -> Column:
    """``parse_purchase_date`` for text already stripped, given whether the landed field was missing."""
    day_month = F.substring_index(text, "/", 2)
    parts = [F.substring_index(text, "/", -1), F.substring_index(day_month, "/", -1), F.substring_index(day_month, "/", 1)]
    # With two digits for day and month, each part has a fixed place.
    padded = F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 4, 2), F.lit("-"), F.substring(text, 1, 2))
    year_first = F.when(F.octet_length(text) == 10, padded).otherwise(F.concat_ws("-", *parts))
    # Dates in this order are read several times faster than by a pattern.
    parsed = F.when(~missing & text.rlike(_DAY_FIRST), year_first.try_cast("date"))
    lo, hi = F.lit(MIN_PURCHASE_DATE).cast("date"), F.lit(MAX_PURCHASE_DATE).cast("date")
    return F.when(parsed.between(lo, hi), parsed)


def weekday_name(d: Column) -> Column:
    """Portuguese weekday name (Monday = Segunda-feira)."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.weekday(d) + 1)


def month_name(month: Column) -> Column:
    """Portuguese month name for a month number 1-12."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), month)


def calendar_columns(d: Column) -> dict[str, Column]:
    """dia, mes, trimestre, ano, dia_semana and nome_mes of a date."""
    return {
        "dia": F.dayofmonth(d),
        "mes": F.month(d),
        "trimestre": F.quarter(d),
        "ano": F.year(d),
        "dia_semana": weekday_name(d),
        "nome_mes": month_name(F.month(d)),
    }


def weekday_order(name: Column) -> Column:
    """Position 0-6 of a Portuguese weekday name, for Monday-first sorting."""
    return F.array_position(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), name) - 1
