"""What a statement's file name says: ``Fatura_<closing date>_<account>.csv``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATED = r"^Fatura_([0-9]{4}-[0-9]{2}-[0-9]{2})"
# Some senders write a plus sign before the account, and add text behind it.
_WHOLE = rf"(?s){_DATED}[_+]([0-9]+).*\.csv\z"


def closing_date(name: Column) -> Column:
    """The date after ``Fatura_``; NULL where there is none or it does not exist."""
    return F.try_to_date(F.nullif(F.regexp_extract(name, _DATED, 1), F.lit("")), "yyyy-MM-dd")


def account(name: Column) -> Column:
    """The account number of a whole statement name with a valid date, as text; else NULL."""
    return F.when(closing_date(name).isNotNull(), F.nullif(F.regexp_extract(name, _WHOLE, 2), F.lit("")))


def first_of_month(d: Column) -> Column:
    return F.trunc(d, "month")
