"""Text helpers: missing-value detection and Unicode-aware stripping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlake.constants import NULL_TOKENS, WHITESPACE_CHARS


def col_or_null(name: str, columns: list[str]) -> Column:
    """``name`` if present, else a NULL string (files may lack optional columns)."""
    return F.col(name) if name in columns else F.lit(None).cast("string")


_LONGEST_TOKEN = max(len(t) for t in NULL_TOKENS)


def is_missing(c: Column) -> Column:
    """NULL, empty, or exactly one of the NA tokens; only text as short as a token is compared with them."""
    return c.isNull() | ((F.octet_length(c) <= _LONGEST_TOKEN) & c.isin("", *NULL_TOKENS))


def null_if_missing(c: Column) -> Column:
    """The field, or NULL when it is missing."""
    return F.when(~is_missing(c), c)


def strip(c: Column) -> Column:
    """Remove Unicode white space (tabs, no-break spaces, line breaks) at both ends.

    Trimming by a set of characters is slow, so text that begins and ends with other characters is left alone. No white
    space lies between ``!`` and ``~`` or between U+00A1 and U+167F, which comparing whole texts tells of the first character.
    """
    begins_with_text = ((c >= F.lit("!")) & (c < F.lit("\x7f"))) | ((c >= F.lit("\u00a1")) & (c < F.lit("\u1680")))
    plain = begins_with_text & ~F.right(c, F.lit(1)).isin(*WHITESPACE_CHARS)
    return F.when(plain, c).otherwise(F.trim(c, F.lit(WHITESPACE_CHARS)))


def clean_text(c: Column) -> Column:
    """Missing text becomes '', anything else is stripped; case and accents are kept."""
    return F.when(is_missing(c), F.lit("")).otherwise(strip(c))
