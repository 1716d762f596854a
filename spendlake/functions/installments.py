"""Installment text ('Única', 'n/N') to installment number and count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlake.constants import INSTALLMENT_BANDS, SINGLE_PAYMENT_TOKENS, WHITESPACE_CHARS

_WS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE_CHARS) + "]"
_PLAN = rf"^([0-9]+){_WS}*/{_WS}*([0-9]+)"


def installment_parts(cleaned: Column) -> tuple[Column, Column]:
    """(num_parcela, total_parcelas) of cleaned installment text.

    Single-payment spellings give (1, 1); a leading ``n/N`` gives (n, N) with
    trailing text ignored; anything else gives NULLs.
    """
    single = F.lower(cleaned).isin(SINGLE_PAYMENT_TOKENS)
    matches = cleaned.rlike(_PLAN)

    def part(i: int) -> Column:
        return F.when(single, F.lit(1)).when(
            matches, F.regexp_extract(cleaned, _PLAN, i).try_cast("int")
        )

    return part(1), part(2)


def installment_band(total: Column, report_labels: bool = True) -> Column:
    """Band label of an installment count; NULL count gives NULL."""
    idx = 1 if report_labels else 2
    expr = None
    for band in INSTALLMENT_BANDS:
        bound, label = band[0], band[idx]
        cond = total <= bound if bound is not None else total.isNotNull()
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def installment_band_order(total: Column) -> Column:
    """Position of the band of ``total`` in band order (0 = paid at once)."""
    expr = None
    for pos, band in enumerate(INSTALLMENT_BANDS):
        bound = band[0]
        cond = total <= bound if bound is not None else total.isNotNull()
        expr = F.when(cond, F.lit(pos)) if expr is None else expr.when(cond, F.lit(pos))
    return expr
