"""Money text in Brazilian or US notation to decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlake.functions.text import is_missing

MONEY = "decimal(15,2)"
RATE = "decimal(10,4)"

_NUMBER = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def keep_number_chars(raw: Column) -> Column:
    """Delete every character except digits, '.', ',' and '-'."""
    return F.regexp_replace(raw, r"[^0-9.,\-]", "")


def decimal_mark_to_dot(kept: Column) -> Column:
    """Resolve the decimal mark of text holding only digits, '.', ',' and '-'."""
    comma, dot = F.lit(","), F.lit(".")
    # Only text with both marks needs the slower look at their order.
    brazilian = kept.contains(comma) & (~kept.contains(dot) | kept.rlike(r",[^.]*$"))
    return F.when(brazilian, F.replace(F.replace(kept, dot, F.lit("")), comma, dot)).otherwise(F.replace(kept, comma, F.lit("")))


def number_from_text(text: Column, decimal_type: str = MONEY) -> Column:
    """Normalized number text to ``decimal_type``; NULL when malformed, an error when out of range."""
    return checked_number(text, text.try_cast(decimal_type), decimal_type)


def checked_number(text: Column, value: Column, decimal_type: str) -> Column:
    """``value``, the number read from ``text``, with an error where well-formed text gave none."""
    out_of_range = F.raise_error(F.concat(F.lit(f"amount out of range for {decimal_type}: "), text)).cast(decimal_type)
    return F.when(value.isNotNull(), value).when(text.rlike(_NUMBER), out_of_range)


def normalize_number_text(raw: Column) -> Column:
    """Keep digits, '.', ',' and '-'; the later of ',' and '.' is the decimal mark.

    If the last comma comes after the last dot the text is Brazilian: dots are
    thousands separators and the comma is the decimal mark. Otherwise commas
    are thousands separators. A lone separator is therefore always decimal.
    """
    return decimal_mark_to_dot(keep_number_chars(raw))


def parse_amount(raw: Column, decimal_type: str = MONEY) -> Column:
    """Parse amount text; NULL when missing or unparsable, rounded half away from zero.

    A well-formed number too large for ``decimal_type`` raises an error instead
    of silently turning into NULL.
    """
    return F.when(~is_missing(raw), number_from_text(normalize_number_text(raw), decimal_type))
